"""Near-duplicate document detection using banded DartMinHash signatures of word shingles.

Shingles are weighted by their frequency in the document. Documents that share a band are linked if
their exact weighted Jaccard similarity meets the threshold. Identical texts are searched only once.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_hexdigest

from starcast.llm import dart_minhash, documents, linking, tasks
from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.tasks import Columns
from starcast.llm.words import ngram_hashes, hashes, split_words
from starcast.operators.skew import skew_safe_join, top_k
from starcast.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class ShingleMatching:
    """Similarity threshold and LSH parameters for near-duplicate document matching.

    With the default bands, the false negative rate for a pair at the threshold is 2 in 10,000.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 28
    band_hashes: int = 6


DEFAULT_MATCHING = ShingleMatching()


def find_near_duplicate_groups(
    docs: DataFrame,
    matching: ShingleMatching = DEFAULT_MATCHING,
    held_items: int = linking.ITEMS_PER_INDEX,
) -> DataFrame:
    """Return each doc_id with its ``group_id`` (the smallest id in its group) and a ``kept`` flag.

    Text is lowercased and split on whitespace. A text shorter than a shingle counts as one shingle.
    Documents with null or blank text match nothing and are kept. Rows with a null id are omitted.
    Rows that share an id produce one output row, with the smallest group id among their texts.
    Other columns are ignored. Empty input produces empty output.
    """
    return tasks.run_and_materialize(
        docs.sparkSession, lambda: _build_groups(docs, matching, held_items)
    )


def remove_near_duplicates(
    docs: DataFrame, matching: ShingleMatching = DEFAULT_MATCHING
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``.

    All columns are preserved, and rows with a null id are always kept.
    """
    retained_ids = (
        find_near_duplicate_groups(docs, matching).filter("kept").select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = top_k(
        rows.join(retained_ids, "doc_id", "left_semi"),
        ["doc_id"],
        ["row.text"],
        1,
        "copy",
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _build_groups(
    docs: DataFrame, matching: ShingleMatching, held_items: int
) -> DataFrame:
    texts = documents.select_keyed_texts(docs)
    sketches = materialize(
        tasks.map_texts(
            texts,
            partial(_compute_sketches, matching),
            "doc_id long, version int, digest string, signature binary",
        )
    )
    distinct_sketches, metrics = materialize_with_metrics(
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest", "signature")
        .agg(F.min(struct(*documents.KEY_COLUMNS)).alias("first"))
        .select(
            "digest", "signature", "first.*", monotonically_increasing_id().alias("id")
        ),
        texts=count("*"),
    )
    buckets = linking.find_signature_collisions(
        distinct_sketches, metrics["texts"], matching.bands
    )
    candidates = texts.join(
        distinct_sketches.join(buckets, "id", "left_semi"), documents.KEY_COLUMNS
    )
    payloads = materialize(
        tasks.map_texts(
            candidates.select("id", "text"),
            partial(_payloads, matching),
            "id long, payload binary",
        )
    )
    index_factory = partial(_ShingleIndex, matching.similarity)
    roots = linking.find_components(buckets, payloads, index_factory, held_items)

    components = distinct_sketches.join(roots, "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    min_doc_ids = components.groupBy("root").agg(F.min("doc_id").alias("first"))
    return (
        skew_safe_join(
            sketches,
            skew_safe_join(components, min_doc_ids, "root").select("digest", "first"),
            "digest",
        )
        .groupBy("doc_id")
        .agg(F.min(coalesce("first", "doc_id")).alias("group_id"))
        .withColumn("kept", col("doc_id") == col("group_id"))
    )


def _shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes sorted within each text, text offsets, and offsets of equal-hash runs."""
    words = split_words(pc.utf8_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(shingle_size - words.counts, 0), 0)
    padded = np.insert(
        hashes(words.vocabulary)[words.ids], np.repeat(words.bounds[1:], padding), 0
    )
    counts = np.maximum(words.counts + padding - shingle_size + 1, 0)
    shingles = ngram_hashes(
        padded,
        concat_ranges(sizes_to_offsets(words.counts + padding)[:-1], counts),
        shingle_size,
    )
    text_offsets = sizes_to_offsets(counts)
    for start, end in pairwise(text_offsets.tolist()):
        shingles[start:end].sort()
    return shingles, text_offsets, run_offsets(segment_ids(counts), shingles)


def _compute_sketches(matching: ShingleMatching, batch: pa.RecordBatch) -> Columns:
    shingles, text_offsets, unique_offsets = _shingles(
        batch["text"], matching.shingle_words
    )
    signatures = dart_minhash.compute_signatures(
        shingles[unique_offsets[:-1]],
        np.diff(unique_offsets).astype(np.float64),
        np.searchsorted(unique_offsets, text_offsets),
        matching.bands * matching.band_hashes,
    )
    bands = mix64(signatures).reshape(len(batch), matching.bands, -1).sum(axis=2)
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "digest": [
            xxh3_128_hexdigest(shingles[start:end]) if end > start else None
            for start, end in pairwise(text_offsets.tolist())
        ],
        "signature": [row.tobytes() for row in bands],
    }


def _payloads(matching: ShingleMatching, batch: pa.RecordBatch) -> Columns:
    shingles, text_offsets, unique_offsets = _shingles(
        batch["text"], matching.shingle_words
    )
    # Numbering each occurrence of a shingle reduces weighted Jaccard to plain set Jaccard.
    occurrence_hashes = (
        shingles
        + concat_ranges(0, np.diff(unique_offsets)).view(np.uint64) * GOLDEN_GAMMA
    )
    shingle_sets = [
        occurrence_hashes[start:end].tobytes()
        for start, end in pairwise(text_offsets.tolist())
    ]
    return {"id": batch["id"], "payload": shingle_sets}


class _ShingleIndex:
    """An inverted index that computes a document's exact overlap with all indexed documents at once."""

    def __init__(self, similarity: float, payloads: list[bytes]) -> None:
        self._similarity = similarity - 1e-12
        self._sizes = np.array([len(payload) // 8 for payload in payloads])
        shingles = np.frombuffer(b"".join(payloads), np.uint64)
        order = np.argsort(shingles)
        self._shingles, self._holders = shingles[order], segment_ids(self._sizes)[order]

    def candidates(self, payload: bytes) -> np.ndarray:
        shingles = np.frombuffer(payload, np.uint64)
        starts, ends = (
            np.searchsorted(self._shingles, shingles, side)
            for side in ("left", "right")
        )
        overlap = np.bincount(
            self._holders[concat_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return np.flatnonzero(
            overlap >= self._similarity * (self._sizes + len(shingles) - overlap)
        )

    def confirms(self, position: int, payload: bytes) -> bool:
        return True
