"""Exact substring deduplication using a prefix-partitioned suffix tree.

1. Count prefixes and replace hot ones (those with too many suffixes) with longer prefixes. Hash
   partition the resulting variable-length prefixes into groups that fit in a task's memory.
2. Keep the tree sparse by anchoring each window at its minimizer, the n-gram with the smallest
   hash. Identical windows select the same anchor, so no repeat is missed. Only the anchored
   suffixes are shuffled, along with the words of their windows. That is about three times the
   input size, whereas shuffling every suffix would multiply it by the window length.
3. Build each group's subtree from the actual words and read the repeats from its deep nodes.

A passage may be so frequent that its prefixes are hot at every length. Its windows are then known
repeats, and are marked directly without being shuffled to a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, desc, struct

from starcast.llm import documents, tasks
from starcast.llm.arrays import (
    sizes_to_offsets,
    group_indices,
    to_list_array,
    numbers,
    segment_ids,
    slices_by_size,
    concat_ranges,
    run_offsets,
)
from starcast.llm.suffix_tree import find_maximal_repeats
from starcast.llm.tasks import Batches, Columns
from starcast.llm.words import (
    Words,
    from_bytes,
    ngram_hashes,
    hashes,
    split_words,
    text_bytes,
    word_extents,
)

MIN_WORDS = 35
WORDS_PER_GROUP = 1_000_000
# Length of the n-grams that are hashed to select each window's anchor.
ANCHOR_WORDS = 8
# Maximum number of hot prefixes to split, most frequent first. Affects load balance, not results.
MAX_SPLIT_PREFIXES = 1_000_000

_SAMPLES_PER_GROUP = 64
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("end", "<i4")]
)
_SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("position", "<i4"),
        ("lead_words", "<i4"),
        ("bytes", "<i4"),
        ("branch", "<u4"),
    ]
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,length:long>>"


@dataclass(frozen=True)
class _Partitioning:
    """Plan for assigning suffixes to groups.

    ``crowded`` maps a prefix length in words to the sorted hashes of the hot prefixes of that
    length, which are too frequent for a single group.
    """

    min_words: int
    groups: int
    crowded: dict[int, np.ndarray]

    @property
    def anchor_words(self) -> int:
        return min(ANCHOR_WORDS, self.min_words)

    def is_crowded(self, prefixes: np.ndarray, length: int) -> np.ndarray:
        hot_prefixes = self.crowded[length]
        if not len(hot_prefixes):
            return np.zeros(len(prefixes), bool)
        return (
            hot_prefixes.take(np.searchsorted(hot_prefixes, prefixes), mode="clip")
            == prefixes
        )

    def groups_of(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each suffix's group, based on its shortest non-hot prefix, or -1 if all are hot."""
        groups = np.full(len(starts), -1)
        pending = np.arange(len(starts))
        for length in sorted(self.crowded):
            prefixes = ngram_hashes(word_hashes, starts[pending], length)
            is_hot = self.is_crowded(prefixes, length)
            groups[pending[~is_hot]] = prefixes[~is_hot] % np.uint64(self.groups)
            pending = pending[is_hot]
        return groups


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_words: int = WORDS_PER_GROUP
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document, along with each word's trailing whitespace. Adds ``n_words``,
    ``n_removed`` and the ``removed`` spans as start and length in words. ``group_words`` controls
    memory use per task and does not affect the result.

    Null text stays null and has no words. Rows with a null id are excluded from matching and keep
    their text. Duplicate rows count as separate occurrences. Other columns are preserved, unless
    they share a name with one of the three new columns. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    spans = tasks.run_and_materialize(
        spark, lambda: _find_repeated_spans(docs, min_words, group_words)
    )
    result_col = arrow_udf(_remove_spans, _RESULT_SCHEMA)("text", "spans")
    joined = documents.join_decisions(docs, spans).withColumn("cut", result_col)
    changes = {
        name: col("cut")[name] for name in ("text", "n_words", "n_removed", "removed")
    }
    return documents.apply_changes(docs, joined, changes)


def _find_repeated_spans(
    docs: DataFrame, min_words: int, group_words: int
) -> DataFrame:
    texts = documents.select_keyed_texts(docs)
    plan = docs.sparkSession.sparkContext.broadcast(
        _plan_partitioning(texts, min_words, group_words)
    )
    payloads = tasks.map_texts(
        texts,
        partial(_partition_suffixes, plan),
        "group int, suffixes binary, excerpts binary, certain binary",
        4 * tasks.TEXT_BYTES,
    )
    spans = tasks.map_groups(
        payloads,
        "group",
        partial(_find_repeats, plan),
        "doc_id long, version int, start int, end int",
    )
    return spans.groupBy(documents.KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )


def _plan_partitioning(
    texts: DataFrame, min_words: int, group_words: int
) -> _Partitioning:
    """Detect hot prefixes from a uniform sample of suffixes, similar to a range partitioner."""
    lengths = sorted(
        {min(length, min_words) for length in (1, 2, 4, ANCHOR_WORDS, min_words)}
    )
    rate = min(1.0, _SAMPLES_PER_GROUP / group_words)
    sample = tasks.map_texts(
        texts, partial(_sample_prefixes, lengths, rate), "length int, hash long"
    )
    hot_prefixes = (
        sample.groupBy("length", "hash")
        .count()
        .filter(col("count") > max(1, rate * group_words / 2))
        .orderBy(desc("count"), "length", "hash")
        .limit(MAX_SPLIT_PREFIXES)
        .toArrow()
    )
    length, prefix, count = (column.to_numpy() for column in hot_prefixes.columns)
    num_windows = int(count[length == 0].sum() / rate)
    return _Partitioning(
        min_words,
        tasks.group_count(texts.sparkSession, num_windows, group_words),
        {size: np.sort(prefix[length == size].view(np.uint64)) for size in lengths},
    )


def _window_starts(words: Words, length: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - length + 1, 0))


def _sample_prefixes(lengths: list[int], rate: float, batch: pa.RecordBatch) -> Columns:
    """Sample suffixes and hash their prefixes of each length. Length-0 rows count the samples."""
    data, byte_offsets = text_bytes(batch["text"])
    starts, ends = word_extents(batch["text"])
    word_offsets = np.searchsorted(starts, byte_offsets)
    windows = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - lengths[-1] + 1, 0)
    )
    rng = np.random.default_rng(abs(batch["doc_id"][0].as_py()))
    sample = rng.choice(windows, rng.binomial(len(windows), rate), replace=False)
    sizes = ends[sample + lengths[-1] - 1] - starts[sample]
    words = split_words(
        from_bytes(
            _concat_excerpts(data, starts[sample], sizes), sizes_to_offsets(sizes)
        )
    )
    word_hashes = hashes(words.vocabulary)[words.ids]
    prefixes = [
        ngram_hashes(word_hashes, words.bounds[:-1], length) for length in lengths
    ]
    return {
        "length": np.repeat([0, *lengths], len(sample)),
        "hash": np.concatenate([np.zeros(len(sample), np.uint64), *prefixes]).view(
            np.int64
        ),
    }


def _select_anchors(
    plan: _Partitioning, word_hashes: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return each window's minimizer position, or the window start if all its n-grams are hot."""
    all_starts = slice(len(word_hashes) - plan.anchor_words + 1)
    ngrams = ngram_hashes(word_hashes, all_starts, plan.anchor_words)
    # Pack the sort key into one uint64: hot flag, then hash, then position.
    keys = ngrams >> np.uint64(33) << np.uint64(32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    keys[plan.is_crowded(ngrams, plan.anchor_words)] |= np.uint64(1 << 63)
    covered = 1
    num_candidates = plan.min_words - plan.anchor_words + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    min_keys = keys[windows].view(np.int64)
    return np.where(min_keys < 0, windows, min_keys & 0xFFFFFFFF)


def _partition_suffixes(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Serialize suffixes and excerpts into one row per group, plus one row for any known repeats."""
    plan: _Partitioning = shared.value
    payloads = {"group": [], "suffixes": [], "excerpts": [], "certain": []}
    words = split_words(batch["text"])
    windows = _window_starts(words, plan.min_words)
    if not len(windows):
        return payloads
    word_hashes = hashes(words.vocabulary)[words.ids]
    window_anchors = _select_anchors(plan, word_hashes, windows)
    runs = run_offsets(window_anchors)
    anchors = window_anchors[runs[:-1]]
    start_word = windows[runs[:-1]]
    end_word = windows[runs[1:] - 1] + plan.min_words
    groups = plan.groups_of(word_hashes, anchors)

    data, _ = text_bytes(batch["text"])
    starts, ends = word_extents(batch["text"])
    doc_idx = np.searchsorted(words.bounds, anchors, "right") - 1
    suffixes = _to_structured_array(
        _SUFFIX_DTYPE,
        doc_id=numbers(batch["doc_id"])[doc_idx],
        version=numbers(batch["version"])[doc_idx],
        position=anchors - words.bounds[doc_idx],
        lead_words=anchors - start_word,
        bytes=ends[end_word - 1] - starts[start_word],
        branch=ngram_hashes(word_hashes, anchors, plan.anchor_words),
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    for bucket, indices in group_indices(groups + 1):
        group_suffixes = suffixes.take(indices)
        if bucket:
            excerpts = _concat_excerpts(
                data, starts[start_word[indices]], group_suffixes["bytes"]
            )
            payload = (
                bucket - 1,
                compress(group_suffixes.tobytes()),
                compress(excerpts),
                None,
            )
        else:
            arbitrary_group = int(group_suffixes["doc_id"][0]) % plan.groups
            payload = (
                arbitrary_group,
                None,
                None,
                _merge_window_spans(group_suffixes, plan.min_words).tobytes(),
            )
        for column, value in zip(payloads.values(), payload):
            column.append(value)
    return payloads


def _merge_window_spans(suffixes: np.ndarray, min_words: int) -> np.ndarray:
    """Return the spans of the windows starting at ``suffixes``, merging consecutive windows."""
    run_keys = suffixes["position"] - np.arange(len(suffixes))
    runs = run_offsets(suffixes["doc_id"], suffixes["version"], run_keys)
    return _build_spans(suffixes[runs[:-1]], 0, np.diff(runs) - 1 + min_words)


def _find_repeats(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, end in pairwise(run_offsets(numbers(batch["group"])).tolist()):
            payloads = batch[start:end]
            known_spans = np.frombuffer(
                b"".join(payloads["certain"].drop_null().to_pylist()), _SPAN_DTYPE
            )
            spans = np.concatenate(
                [known_spans, _find_subtree_repeats(shared.value, payloads)]
            )
            yield {name: spans[name].copy() for name in _SPAN_DTYPE.names}


def _find_subtree_repeats(plan: _Partitioning, payloads: pa.RecordBatch) -> np.ndarray:
    def decompress_column(column: str) -> bytes:
        decompress = zstandard.ZstdDecompressor().decompress
        return b"".join(map(decompress, payloads[column].drop_null().to_pylist()))

    suffixes = np.frombuffer(decompress_column("suffixes"), _SUFFIX_DTYPE)
    # Skip suffixes with a unique anchor hash, since they cannot match any other suffix.
    _, branch_idx, leaf_counts = np.unique(
        suffixes["branch"], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(leaf_counts[branch_idx] > 1)
    if not len(candidates):
        return np.empty(0, _SPAN_DTYPE)
    words = split_words(
        from_bytes(
            decompress_column("excerpts"), sizes_to_offsets(suffixes["bytes"])
        ).take(candidates)
    )
    anchors = words.bounds[:-1] + suffixes["lead_words"][candidates]
    words_before, words_after = find_maximal_repeats(
        words.ids, words.bounds, anchors, plan.anchor_words, plan.min_words
    )
    return _build_spans(suffixes[candidates], words_before, words_after)[
        words_after > 0
    ]


def _build_spans(
    suffixes: np.ndarray, words_before: np.ndarray | int, words_after: np.ndarray
) -> np.ndarray:
    key = {name: suffixes[name] for name in documents.KEY_COLUMNS}
    positions = suffixes["position"]
    return _to_structured_array(
        _SPAN_DTYPE, **key, start=positions - words_before, end=positions + words_after
    )


def _to_structured_array(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns["doc_id"]), kind)
    for name, values in columns.items():
        records[name] = values
    return records


def _concat_excerpts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    view = data.data
    return b"".join(
        [
            view[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    sizes = numbers(pc.binary_length(texts).fill_null(0))
    chunks = list(slices_by_size(sizes, tasks.TEXT_BYTES)) or [slice(0)]
    return pa.concat_arrays(
        [_remove_spans_in_chunk(texts[chunk], spans[chunk]) for chunk in chunks]
    )


def _remove_spans_in_chunk(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, byte_offsets = text_bytes(texts)
    starts, _ = word_extents(texts)
    word_offsets = np.searchsorted(starts, byte_offsets)
    base_offsets = np.repeat(
        word_offsets[:-1], numbers(spans.value_lengths().fill_null(0))
    )
    start_counts, end_counts = (
        np.bincount(base_offsets + numbers(endpoints), minlength=len(starts) + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    word_to_doc = segment_ids(np.diff(word_offsets))
    runs = run_offsets(word_to_doc, is_removed)
    start_word = runs[:-1][is_removed[runs[:-1]]]
    end_word = runs[1:][is_removed[runs[:-1]]]
    doc_idx = word_to_doc[start_word]
    sizes = (
        np.minimum(np.append(starts, len(data))[end_word], byte_offsets[doc_idx + 1])
        - starts[start_word]
    )
    span_offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    cleaned_texts = from_bytes(
        np.delete(data, concat_ranges(starts[start_word], sizes)),
        byte_offsets - sizes_to_offsets(sizes)[span_offsets],
    )
    removed_spans = pa.StructArray.from_arrays(
        [start_word - word_offsets[doc_idx], end_word - start_word], ["start", "length"]
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": np.diff(word_offsets),
        "n_removed": np.diff(sizes_to_offsets(end_word - start_word)[span_offsets]),
        "removed": to_list_array(removed_spans, span_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
