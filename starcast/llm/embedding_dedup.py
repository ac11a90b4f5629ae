"""Near-duplicate embedding detection using binary codes and multi-index Hamming tables.

Only the codes are shuffled to the hash tables. Two codes in a bucket form a candidate pair if they
are close in Hamming distance and did not collide in an earlier table, so no link is counted twice.
Full vectors are joined only to buckets where they have candidates, then compared exactly. Large
buckets are split into tiles, each emitting a count and one link per vector rather than all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    size,
)

from starcast.llm import tasks
from starcast.llm.arrays import (
    numbers,
    segment_ids,
    slices_by_size,
    concat_ranges,
    matrix_to_list_array,
    run_offsets,
)
from starcast.llm.binary_codes import Quantiser, learn_quantiser
from starcast.llm.tasks import Batches, Columns
from starcast.llm.vectors import (
    Points,
    sample_unit_vectors,
    most_common_dimension,
    select_valid_vectors,
)
from starcast.operators.components import find_connected_components
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize, materialize_with_metrics

_LINKS_SCHEMA = "id long, links long, peer long"
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LinkSettings:
    """The cosine similarity threshold for a link and the target recall at that threshold.

    More similar pairs have higher recall. The codes are trained on ``sample_rows`` vectors. Code
    substrings have at least ``bits`` bits, or more if tables would otherwise average over 256 rows
    per bucket. Each task compares blocks of about ``tile_rows`` rows.
    """

    cosine: float = 0.9
    recall: float = 0.98
    bits: int = 16
    sample_rows: int = 4096
    tile_rows: int = 256
    seed: int = 0


DEFAULT_SETTINGS = LinkSettings()


def find_embedding_groups(
    embeddings: DataFrame, settings: LinkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per vec_id.

    Each connected component is identified by its smallest id, which is the one kept. A vector has
    no links if it is null, zero, contains a null or non-finite value, or does not have the most
    common dimension. Rows with a null id are dropped. Rows sharing an id are deduplicated to their
    minimum valid vector. Other columns are ignored, and empty input produces empty output.
    """
    return tasks.run_and_materialize(
        embeddings.sparkSession, lambda: _build_groups(embeddings, settings)
    )


def _build_groups(embeddings: DataFrame, settings: LinkSettings) -> DataFrame:
    valid_df = select_valid_vectors(embeddings)
    vectors_df = materialize(
        valid_df.filter(size("vector") == most_common_dimension(valid_df))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    distinct_df, metrics = materialize_with_metrics(
        vectors_df.groupBy("vector").agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        ),
        count=count("*"),
    )
    links_df = materialize(_find_links(distinct_df, metrics["count"], settings))
    groups_df = (
        distinct_df.join(
            links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(
            find_connected_components(links_df.select("id", "peer")).toDF("id", "root"),
            "id",
            "left",
        )
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 AS n",
            "coalesce(root, id) AS root",
        )
    )
    return (
        embeddings.select(col("vec_id").cast("long"))
        .dropna()
        .distinct()
        .join(vectors_df.join(groups_df, "vector"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _find_links(
    distinct_df: DataFrame, num_rows: int, settings: LinkSettings
) -> DataFrame:
    """Return the link count and one connected ``peer`` for each linked vector in each tile."""
    if not num_rows:
        return distinct_df.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    sample = sample_unit_vectors(
        distinct_df.withColumnRenamed("id", "vec_id"), num_rows, settings.sample_rows
    )
    bits = min(32, max(settings.bits, math.ceil(math.log2(num_rows / 256))))
    quantiser = learn_quantiser(
        sample, settings.cosine, settings.recall, bits, settings.seed
    )
    codes_df = materialize(
        tasks.map_batches(
            distinct_df,
            partial(_encode, quantiser),
            "id long, code binary, buckets array<long>",
        )
    )
    candidates_df = tasks.map_groups(
        _build_tiles(codes_df, settings.tile_rows),
        "tile",
        partial(_filter_candidate_rows, quantiser),
        "tile long, side int, table int, id long, code binary",
    )
    rerank = partial(_rerank, quantiser, settings.cosine)
    return tasks.map_groups(
        candidates_df.join(distinct_df, "id"), "tile", rerank, _LINKS_SCHEMA
    )


def _build_tiles(codes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split buckets into tiles of either one block (side 0) or two blocks (sides -1 and 1)."""
    entries_df = codes_df.select(
        "id", "code", posexplode("buckets").alias("table", "bucket")
    )
    large_buckets_df = (
        entries_df.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    return (
        skew_safe_join(entries_df, materialize(large_buckets_df), "bucket")
        .withColumn("blocks", coalesce(ceil(col("count") / tile_rows), lit(1)))
        .withColumn("own", expr("pmod(xxhash64(id), blocks)"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
            "table",
            "id",
            "code",
        )
    )


def _encode(quantiser: Quantiser, batch: pa.RecordBatch) -> Columns:
    codes = quantiser.codes(Points.of(batch["vector"]).units)
    buckets = matrix_to_list_array(np.arange(quantiser.tables) << 32 | codes)
    return {
        "id": batch["id"],
        "code": [row.tobytes() for row in codes],
        "buckets": buckets,
    }


def _candidate_pairs(
    quantiser: Quantiser, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of candidate pairs within each tile, based on their binary codes."""
    codes = np.frombuffer(b"".join(numbers(batch["code"])), quantiser.substring_type)
    codes = codes.reshape(len(batch), -1)
    table = numbers(batch["table"])
    order = np.lexsort((numbers(batch["side"]), numbers(batch["tile"])))
    tile = numbers(batch["tile"])[order]
    side = numbers(batch["side"])[order]
    tile_end, side_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(tile), run_offsets(tile, side))
    )
    pair_starts = np.where(side == 0, np.arange(len(batch)) + 1, side_end)
    pair_counts = tile_end - pair_starts
    for chunk in slices_by_size(pair_counts, _PAIRS_PER_BATCH):
        a = order[chunk][segment_ids(pair_counts[chunk])]
        b = order[concat_ranges(pair_starts[chunk], pair_counts[chunk])]
        # Near-duplicates collide in most tables, so the first few cheaply prune most repeated pairs.
        for table_idx in range(min(3, quantiser.tables)):
            keep_mask = (table[a] <= table_idx) | (
                codes[a, table_idx] != codes[b, table_idx]
            )
            a, b = a[keep_mask], b[keep_mask]
        diff_bits = codes[a] ^ codes[b]
        within_radius = np.bitwise_count(diff_bits).sum(axis=1) <= quantiser.radius
        is_candidate = within_radius & (np.argmin(diff_bits, axis=1) == table[a])
        yield a[is_candidate], b[is_candidate]


def _filter_candidate_rows(quantiser: Quantiser, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        is_candidate = np.zeros(len(batch), bool)
        for a, b in _candidate_pairs(quantiser, batch):
            is_candidate[a] = is_candidate[b] = True
        yield batch.filter(is_candidate)


def _rerank(quantiser: Quantiser, cosine: float, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        points = Points.of(batch["vector"])
        ids = numbers(batch["id"])
        copies = numbers(batch["copies"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for a, b in _candidate_pairs(quantiser, batch):
            is_linked = points.cosines(a, b) >= cosine
            a, b = a[is_linked], b[is_linked]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_sets(roots, a, b)
        yield {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "peer": ids[roots[link_counts > 0]],
        }


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked indices in place, using union-find with full path compression."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
