"""Pack documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length pieces and a shorter remainder. The pieces are hash
partitioned into groups of bounded size, and each group is packed independently. A group has the
same length distribution as the corpus, so it packs almost as tightly, regardless of source skew.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starcast.llm import tasks
from starcast.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    numbers,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.tasks import Batches, Columns
from starcast.llm.tokenizing import Encoder
from starcast.sources.scratch import materialize_with_metrics

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 50_000

_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, its ``start`` and ``length`` in the document, ``ids_crc32``
    (of its token ids as little-endian uint32), ``doc_tokens``, ``ids`` if ``with_ids`` is set, its
    ``sequence_id`` and its ``offset`` in that sequence. Sequence ids are unique but not consecutive.

    Null or empty text produces a piece with only the end-of-document token. Every row is packed,
    including duplicates and rows with a null id. Pieces of equal length are ordered by doc_id and
    start. Other columns are ignored. Empty input gives an empty result.
    """
    split_docs = tasks.map_partitions(
        docs.select("doc_id", "text"),
        partial(_split_documents, encoder, capacity),
        _PIECE_SCHEMA + ", ids array<int>" * with_ids,
    )
    pieces, metrics = materialize_with_metrics(
        split_docs.withColumn("piece", monotonically_increasing_id()), count=count("*")
    )
    num_groups = max(1, -(-metrics["count"] // group_pieces))
    # Include start in the hash to spread the full-length pieces of a long document across groups.
    group = pmod(xxhash64("doc_id", "start", lit(seed)), lit(num_groups)).alias("group")
    assignments = tasks.map_groups(
        pieces.select(group, "piece", "length", "doc_id", "start", "ids_crc32"),
        "group",
        partial(_pack_pieces, capacity),
        "piece long, sequence_id long, offset long",
    )
    return pieces.join(assignments, "piece").drop("piece")


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces with token ids into one row per sequence.

    Each row has the ``ids`` padded to ``capacity``, and the ``doc_ids`` and ``lengths`` of its
    pieces in order, which a trainer uses to build the attention mask.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = flatten("parts.ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concat(ids, array_repeat(lit(pad_id), capacity - size(ids))).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin it fits in, yielding its bin index and offset.

    A tournament tree stores each bin's remaining capacity in a leaf, and the maximum of its
    children in each internal node, so lookups and updates both take O(log n) time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        yield node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])


def _split_documents(
    encoder: Encoder, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for batch, ids, doc_offsets in encoder.encode(batches):
        token_counts = np.diff(doc_offsets)
        piece_counts = -(-token_counts // capacity)
        doc_idx = segment_ids(piece_counts)
        start = concat_ranges(0, piece_counts) * capacity
        length = np.minimum(token_counts[doc_idx] - start, capacity)
        piece_offsets = sizes_to_offsets(length)
        ids_uint32 = ids.astype("<u4")
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids_crc32": [
                zlib.crc32(ids_uint32[a:b]) for a, b in pairwise(piece_offsets.tolist())
            ],
            "doc_tokens": token_counts[doc_idx],
            "ids": to_list_array(ids, piece_offsets),
        }


def _pack_pieces(capacity: int, batches: Batches) -> Iterator[Columns]:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "ids_crc32")]
    for batch in batches:
        for start, end in pairwise(run_offsets(numbers(batch["group"])).tolist()):
            group = batch[start:end].sort_by([("length", "descending"), *tie_breakers])
            bins, offsets = np.array(
                list(first_fit(group["length"].to_pylist(), capacity))
            ).T
            yield {
                "piece": group["piece"],
                "sequence_id": (numbers(group["group"]) << 32) + bins,
                "offset": offsets,
            }
