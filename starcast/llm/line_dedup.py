"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised and exact duplicates are collapsed. The words of each distinct line are
hash-partitioned, and each SimHash block is computed from a subset of the partitions. By the
pigeonhole principle, a few changed words leave at least one block intact, even in a short line,
where they would flip bits in every block of a standard SimHash. Many changes affect every block,
but still leave parts of a long line intact, so word shingles are also used as bucket keys. Lines
that share a block or a key are linked if their edit similarity meets the threshold, and only the
first occurrence in each connected component is kept.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    octet_length,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest, xxh3_128_intdigest

from starcast.llm import documents, line_linking, line_screen, linking, tasks
from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    numbers,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from starcast.llm.edit_distance import are_within_tolerance, is_within_distance
from starcast.llm.linking import BucketKeys
from starcast.llm.tasks import Batches, Columns
from starcast.llm.words import (
    Words,
    from_bytes,
    ngram_hashes,
    hash_words,
    hashes,
    normalise_alphanumeric,
    split_words,
    text_bytes,
)
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize, materialize_with_metrics

_CHAR_REPLACEMENTS = dict.fromkeys(digits, "0") | {"\n": "\n"}
# A word's weight is its length in characters, capped at this value.
_MAX_WORD_WEIGHT = 8
# Row 256 * weight + byte holds the signed SimHash bit votes for that word weight and hash byte.
_SIGNS = (
    2 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int16)
    - 1
)
_WEIGHTED_SIGNS = np.vstack([weight * _SIGNS for weight in range(_MAX_WORD_WEIGHT + 1)])
# There is roughly one key per word, so the keys are shuffled sequentially in this many shards.
_KEY_SHARDS = 4
# Lines with a common passage collide in many buckets, so cache this many comparison results.
_PAIR_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class LineMatching:
    """Configuration for near-duplicate line matching.

    Two lines match if they share a SimHash block or one of their ``shingle_keys``, and their edit
    distance is at most ``1 - similarity`` times the longer length. Lines with fewer than
    ``min_chars`` normalised characters only match exactly, and those with none are always kept.

    Each (n, k) in ``splits`` hashes the words into n partitions and produces one block for each
    combination of k, so at least one block is unchanged if up to n - k words appear in only one of
    the lines. A block with total word weight below ``min_weight`` would make unrelated lines
    collide, so it is computed from the whole line instead. Blocks also collide by chance, so set
    ``block_bytes`` to 5 for more than a few billion lines.

    Lines that share a shingle of weight at least ``min_weight`` become candidates however many
    words differ. Similar lines can still be missed if dense edits leave no such shingle intact.
    """

    similarity: float = 0.85
    min_chars: int = 10
    splits: tuple[tuple[int, int], ...] = ((5, 3), (6, 1))
    min_weight: int = 20
    block_bytes: int = 4

    @property
    def blocks(self) -> int:
        """The number of SimHash blocks per line."""
        return sum(comb(*split) for split in self.splits)

    @property
    def tolerance(self) -> float:
        """The maximum edit distance, as a fraction of the longer line's length."""
        return 1 - self.similarity + 1e-12


DEFAULT_MATCHING = LineMatching()


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatching = DEFAULT_MATCHING
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Text is split on line feeds. Lines are compared in lower case, ignoring punctuation and treating
    all digits as equal. The earliest occurrence in the document with the smallest doc_id is kept
    verbatim. If all of a document's lines are removed, its text becomes empty.

    Null text stays null and, like empty text, has zero lines. Rows with a null id are excluded from
    deduplication and returned unchanged. Rows with the same id and text count as one document and
    get the same result. Existing ``n_lines`` and ``n_removed`` columns are overwritten, and other
    columns are preserved. Empty input produces empty output.
    """
    lines_to_drop = tasks.run_and_materialize(
        docs.sparkSession, lambda: _find_lines_to_drop(docs, matching)
    )
    # Without the explode, a downstream filter on the text would repeat the split for every line.
    lines = explode(array(F.split("text", "\n")))
    joined = documents.join_decisions(docs, lines_to_drop).withColumn("lines", lines)
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    is_unchanged = col("dropped").isNull()
    changes = {
        "text": when(is_unchanged, col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": when(col("text") != "", size("lines")).otherwise(0).cast("long"),
        "n_removed": when(is_unchanged, 0).otherwise(size("dropped")).cast("long"),
    }
    return documents.apply_changes(docs, joined, changes)


def normalise_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array, Words]:
    """Return the line count of each text, the flattened normalised lines, and their words."""
    counts, lines = _split_normalised_lines(texts)
    return counts, lines, split_words(lines)


def simhash_blocks(lines: Words, matching: LineMatching) -> np.ndarray:
    """Return the concatenated SimHash blocks as one row of bytes per line."""
    word_hashes, blocks = hashes(lines.vocabulary), []
    for num_parts, parts_per_block in matching.splits:
        word_hashes = mix64(word_hashes ^ GOLDEN_GAMMA)
        tallies, weights = _tally_bit_votes(
            lines, word_hashes, num_parts, matching.block_bytes
        )
        full_line_block = _majority_bits(sum(tallies))
        for subset in combinations(range(num_parts), parts_per_block):
            block = _majority_bits(sum(tallies[part] for part in subset))
            below_min_weight = (
                sum(weights[part] for part in subset) < matching.min_weight
            )
            blocks.append(np.where(below_min_weight[:, None], full_line_block, block))
    return np.hstack(blocks)


def shingle_keys(lines: pa.Array, matching: LineMatching) -> BucketKeys:
    """Return shingle hashes to use as bucket keys, each paired with its line index.

    At each word position, the shortest shingle whose weight reaches ``min_weight`` is a key. Lines
    short enough for one edit to break every shingle also get a full-line key and one leave-one-out
    key for each word that accounts for less than half of the line's weight.
    """
    word_hashes, lengths, offsets = hash_words(lines)
    counts = np.diff(offsets)
    weights = np.minimum(lengths, _MAX_WORD_WEIGHT)
    line_ids = segment_ids(counts)
    cum_weights = sizes_to_offsets(weights)
    end_by_weight = np.repeat(
        np.arange(len(cum_weights) + 1), np.r_[1, weights, matching.min_weight]
    )
    ends = end_by_weight.take(cum_weights[:-1] + max(matching.min_weight, 1))
    starts = np.flatnonzero(ends <= offsets[1:].take(line_ids))
    # Summing bigram hashes makes the keys sensitive to word order.
    bigram_sums = sizes_to_offsets(
        ngram_hashes(word_hashes, slice(len(line_ids) - 1), 2).view(np.int64)
    )
    word_hashes = word_hashes.view(np.int64)
    shingles = (
        word_hashes.take(starts)
        + bigram_sums.take(ends.take(starts) - 1)
        - bigram_sums.take(starts)
    )

    line_weights = np.diff(cum_weights[offsets])
    line_hashes = np.diff(sizes_to_offsets(word_hashes)[offsets])
    short = np.flatnonzero(line_weights < 2 * matching.min_weight + _MAX_WORD_WEIGHT)
    omitted = concat_ranges(offsets[short], counts[short])
    omitted = omitted[2 * weights[omitted] < line_weights[line_ids[omitted]]]
    leave_one_out = line_hashes[line_ids[omitted]] - word_hashes[omitted]
    return BucketKeys(
        np.r_[shingles, line_hashes[short], leave_one_out],
        np.r_[line_ids.take(starts), short, line_ids[omitted]],
    )


def _find_lines_to_drop(docs: DataFrame, matching: LineMatching) -> DataFrame:
    texts = documents.select_keyed_texts(docs)
    schema = "doc_id long, version int, line int, digest binary, length int"
    occurrences = materialize(tasks.map_texts(texts, _line_occurrences, schema))
    occurrence_key = struct(*documents.KEY_COLUMNS, "line")
    distinct_lines = materialize(
        occurrences.groupBy("digest", "length")
        .agg(F.min(occurrence_key).alias("first"), count("*").alias("copies"))
        .withColumn("id", line_linking.line_id(col("length")))
    )
    eligible_lines = distinct_lines.filter(col("length") >= matching.min_chars)
    components = _group_similar_lines(_fetch_lines(texts, eligible_lines), matching)

    duplicates = materialize(
        distinct_lines.join(components, "id", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("digest", "first", "coalesce(root, id) AS root")
    )
    first_occurrences = duplicates.groupBy("root").agg(F.min("first").alias("keeper"))
    return (
        occurrences.join(
            skew_safe_join(duplicates, first_occurrences, "root"), "digest"
        )
        .filter(occurrence_key != col("keeper"))
        .groupBy(documents.KEY_COLUMNS)
        .agg(collect_set("line").alias("dropped"))
    )


def _group_similar_lines(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the ``id`` and component ``root`` of each distinct line that has a near-duplicate."""
    schema = "id long, text string, words long, signature binary"
    lines, metrics = materialize_with_metrics(
        tasks.map_texts(lines, partial(_compute_signatures, matching), schema),
        lines=count("*"),
        words=F.sum("words"),
        bytes=F.sum(octet_length("text")),
    )
    texts = lines.select("id", "text")
    keys_per_shard = (metrics["words"] or 0) // _KEY_SHARDS

    def find_buckets() -> DataFrame:
        collisions = [
            linking.find_signature_collisions(lines, metrics["lines"], matching.blocks)
        ]
        for shard in range(_KEY_SHARDS):
            key_fn = partial(_shingle_keys_for_shard, matching, shard)
            collisions.append(
                linking.find_key_collisions(
                    texts, keys_per_shard, key_fn, by_members=True
                )
            )
        return linking.deduplicate_buckets(reduce(DataFrame.union, collisions))

    buckets = tasks.run_and_materialize(lines.sparkSession, find_buckets)
    return line_linking.find_line_components(
        buckets,
        texts,
        metrics["bytes"] or 0,
        matching.tolerance,
        partial(_LineIndex, matching, {}),
    )


def _fetch_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return each given line's id and the original text of its first occurrence."""
    by_document = distinct_lines.groupBy("first.doc_id", "first.version").agg(
        collect_list(struct("id", "first.line")).alias("wanted")
    )
    return (
        texts.join(by_document, documents.KEY_COLUMNS)
        .selectExpr("wanted", "explode(array(split(text, '\\n'))) AS lines")
        .selectExpr(
            "inline(transform(wanted, one -> struct(one.id, lines[one.line] AS text)))"
        )
    )


def _split_normalised_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    data, offsets = text_bytes(normalise_alphanumeric(texts, _CHAR_REPLACEMENTS))
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed = from_bytes(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    lines = pc.split_pattern(collapsed, "\n")
    return numbers(lines.value_lengths()), pc.ascii_trim(lines.flatten(), " ")


def _line_occurrences(batch: pa.RecordBatch) -> Columns:
    counts, lines = _split_normalised_lines(batch["text"])
    lengths = numbers(pc.utf8_length(lines))
    non_empty = np.flatnonzero(lengths)
    rows = segment_ids(counts)[non_empty]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "line": concat_ranges(0, counts)[non_empty],
        "digest": list(
            map(xxh3_128_digest, numbers(lines.cast(pa.binary()))[non_empty])
        ),
        "length": lengths[non_empty],
    }


def _compute_signatures(matching: LineMatching, batch: pa.RecordBatch) -> Columns:
    _, lines, words = normalise_lines(batch["text"])
    signatures = [blocks.tobytes() for blocks in simhash_blocks(words, matching)]
    return {
        "id": batch["id"],
        "text": lines,
        "words": words.counts,
        "signature": signatures,
    }


def _shingle_keys_for_shard(
    matching: LineMatching, share: int, batches: Batches
) -> Iterator[BucketKeys]:
    for batch in tasks.split_text_batches(batches, tasks.TEXT_BYTES):
        buckets, rows = shingle_keys(batch["text"], matching)
        # Shard on the high bits: the low bits assign keys to tasks and must vary within a shard.
        in_shard = np.flatnonzero((buckets >> 48) % _KEY_SHARDS == share)
        yield BucketKeys(buckets[in_shard], numbers(batch["id"])[rows[in_shard]])


def _word_weights(lines: Words) -> np.ndarray:
    return np.minimum(numbers(pc.utf8_length(lines.vocabulary)), _MAX_WORD_WEIGHT)


def _tally_bit_votes(
    lines: Words, word_hashes: np.ndarray, num_parts: int, block_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SimHash bit tallies and total word weights, indexed by partition and line.

    Each distinct word in a line adds its weight to, or subtracts it from, each of its partition's
    ``8 * block_bytes`` tallies, depending on its hash.
    """
    seeds = word_hashes[:, None] + GOLDEN_GAMMA * np.arange(
        -(-block_bytes // 8), dtype=np.uint64
    )
    weights = _word_weights(lines)
    lookup_rows = 256 * weights[:, None] + mix64(seeds).view(np.uint8)[:, :block_bytes]
    votes = _WEIGHTED_SIGNS.take(lookup_rows, axis=0).reshape(
        len(weights), 8 * block_bytes
    )

    shape = num_parts, len(lines.counts)
    part_ids = (word_hashes % np.uint64(num_parts)).view(np.int64)
    pairs = (part_ids * shape[1] << 32 | np.arange(len(part_ids))).take(lines.ids)
    pairs += np.repeat(np.arange(shape[1]) << 32, lines.counts)
    pairs.sort()
    pairs = pairs.take(run_offsets(pairs)[:-1])
    group_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    counts = np.bincount(group_ids, minlength=num_parts * shape[1])

    # Sort (partition, line) groups by descending size so those with an n-th word form a prefix.
    order = np.argsort(-counts)
    starts = sizes_to_offsets(counts)[order]
    active_counts = len(counts) - np.cumsum(np.bincount(counts))
    tally = np.zeros((len(counts), 8 * block_bytes), np.int16)
    for position, num_active in enumerate(active_counts.tolist()):
        tally[:num_active] += votes.take(
            word_ids[position:].take(starts[:num_active]), axis=0
        )
    return (
        tally.take(np.argsort(order), axis=0).reshape(*shape, 8 * block_bytes),
        np.bincount(group_ids, weights.take(word_ids), len(counts)).reshape(shape),
    )


def _majority_bits(tally: np.ndarray) -> np.ndarray:
    return np.packbits(tally > 0).reshape(len(tally), tally.shape[1] // 8)


class _LineIndex(line_screen.NgramFilter):
    """Line index with cached edit distance checks and a prefilter that has no false negatives."""

    def __init__(
        self, matching: LineMatching, cache: dict[int, bool], payloads: list[bytes]
    ) -> None:
        super().__init__(payloads, matching.tolerance)
        self._tolerance = matching.tolerance
        self._verdicts = cache
        self._payloads = payloads

    def candidates(self, payload: bytes) -> np.ndarray:
        return self.passing(next(line_screen.build_probes([payload], self._tolerance)))

    def confirms(self, position: int, payload: bytes) -> bool:
        key = _pair_key(self._payloads[position], payload)
        if key not in self._verdicts:
            indexed_line = self._payloads[position].decode()
            query_line = payload.decode()
            max_edits = self._tolerance * max(len(indexed_line), len(query_line))
            self._remember(
                {key: is_within_distance(indexed_line, query_line, max_edits)}
            )
        return self._verdicts[key]

    def recalls(self, position: int, payload: bytes) -> bool | None:
        return self._verdicts.get(_pair_key(self._payloads[position], payload))

    def confirm_all(self, pairs: Sequence[tuple[bytes, bytes]]) -> list[bool]:
        keys = [_pair_key(*pair) for pair in pairs]
        unique_pairs = {
            key: (a.decode(), b.decode()) for key, (a, b) in zip(keys, pairs)
        }
        self._remember(
            dict(
                zip(
                    unique_pairs,
                    are_within_tolerance(list(unique_pairs.values()), self._tolerance),
                )
            )
        )
        return [self._verdicts[key] for key in keys]

    def _remember(self, results: dict[int, bool]) -> None:
        if len(self._verdicts) >= _PAIR_CACHE_SIZE:
            self._verdicts.clear()
        self._verdicts.update(results)


def _pair_key(first: bytes, second: bytes) -> int:
    return xxh3_128_intdigest(first) ^ xxh3_128_intdigest(second)
