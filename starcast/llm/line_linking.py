"""Candidate verification for line buckets.

Each line belongs to many buckets, and most buckets contain unrelated lines. A length filter prunes
most pairs before any text is read. A line is shuffled to a tile only once, even if it is both
indexed (``held``) and streamed there, and the tiles are shuffled one shard at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    concat,
    exp,
    expr,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)

from starcast.llm import linking, tasks
from starcast.llm.arrays import numbers, segment_ids, slices_by_size, run_offsets
from starcast.llm.line_screen import Probe, build_probes
from starcast.llm.tasks import Columns
from starcast.sources.scratch import materialize, materialize_with_metrics

# Target size of one shuffle: a fraction of the total line text, with a lower bound in bytes.
SHUFFLE_FRACTION = 0.4
MIN_SHUFFLED_BYTES = 32 << 20

# The low bits of a line id store the log of the line's length, scaled by this resolution.
_LENGTH_BITS = 10
_LENGTH_RESOLUTION = 32
# Line and character limits per n-gram filter, so that its table fits in the CPU cache.
_SCREEN_LINES = 256
_SCREEN_CHARS = 1 << 18
# Exact edit distance checks are far cheaper in batches, so buffer this many pairs.
_PAIRS_PER_BATCH = 1024
# On this attempt against a component, verify the line immediately: a match skips its other members.
_URGENT_TRY = 12


class LineIndex(linking.ItemIndex, Protocol):
    """An item index that can also filter a range of positions using a precomputed probe."""

    def passing(self, probe: Probe, start: int, end: int) -> np.ndarray:
        """Return the candidate positions in ``[start, end)``."""

    def recalls(self, position: int, payload: bytes) -> bool | None:
        """Return the cached match result for a candidate, or None on a cache miss."""

    def confirm_all(self, pairs: Sequence[tuple[bytes, bytes]]) -> list[bool]:
        """Return whether each pair of lines is similar. The lines need not be in the index."""


IndexFactory = Callable[[list[bytes]], LineIndex]


def line_id(length: Column) -> Column:
    """Generate a unique id that encodes the line's approximate length in its low bits."""
    length_bin = floor(_LENGTH_RESOLUTION * log(length))
    return shiftleft(monotonically_increasing_id(), _LENGTH_BITS) + length_bin


def find_line_components(
    buckets: DataFrame,
    lines: DataFrame,
    text_bytes: int,
    tolerance: float,
    hold: IndexFactory,
) -> DataFrame:
    """Find connected components of similar lines, as ``linking.find_components`` does for items.

    ``lines`` must be materialized, with a ``text`` column and an ``id`` generated by ``line_id``.
    Linked lines differ in length by at most ``tolerance`` times the longer length.
    """
    bytes_per_shuffle = max(SHUFFLE_FRACTION * text_bytes, MIN_SHUFFLED_BYTES)

    def split_into_shards(
        df: DataFrame, key: str, total_bytes: int | None
    ) -> list[DataFrame]:
        num_shards = max(1, math.ceil((total_bytes or 0) / bytes_per_shuffle))
        return [
            df.filter(pmod(xxhash64(key), lit(num_shards)) == n)
            for n in range(num_shards)
        ]

    def find_links(assignments: DataFrame) -> DataFrame:
        tiles = materialize(_group_tiles_by_line(assignments))
        shuffle_bytes = F.sum(octet_length("text").cast("long") * size("seats"))
        sides = (split_into_shards(side, "id", text_bytes) for side in (lines, tiles))
        joined_shards = [
            materialize_with_metrics(a.join(b, "id"), load=shuffle_bytes)
            for a, b in zip(*sides)
        ]
        tile_members = _union(shard for shard, _ in joined_shards).select(
            inline("seats"), "label", "text"
        )
        verify = partial(map, partial(_batch_links, tolerance, hold))
        return _union(
            materialize(tasks.map_groups(shard, "tile", verify, "a long, b long"))
            for shard in split_into_shards(
                tile_members,
                "tile",
                sum(metrics["load"] or 0 for _, metrics in joined_shards),
            )
        )

    def have_similar_length(first_id: Column, second_id: Column) -> Column:
        bin_distance = F.abs(
            first_id % (1 << _LENGTH_BITS) - second_id % (1 << _LENGTH_BITS)
        )
        return exp((1 - bin_distance) / _LENGTH_RESOLUTION) >= 1 - tolerance

    def materialize_links(assignments: DataFrame) -> DataFrame:
        return tasks.run_and_materialize(
            lines.sparkSession, lambda: find_links(assignments).distinct()
        )

    return linking.find_verified_components(
        buckets, materialize_links, linking.STREAMED_ITEMS, have_similar_length
    )


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _group_tiles_by_line(assignments: DataFrame) -> DataFrame:
    """Return each line's label and a ``seats`` array of (tile, held, streamed), one per tile."""

    def tag_tiles(tiles: Column, is_indexed: bool, is_streamed: bool) -> Column:
        flags = lit(is_indexed).alias("held"), lit(is_streamed).alias("streamed")
        return transform(tiles, lambda tile: struct(tile.alias("tile"), *flags))

    tagged_tiles = concat(
        tag_tiles(array_intersect("holding", "streaming"), True, True),
        tag_tiles(array_except("holding", "streaming"), True, False),
        tag_tiles(array_except("streaming", "holding"), False, True),
    )
    return (
        assignments.repartition("id")
        .groupBy("id", "label")
        .agg(
            expr("collect_list(if(held, tile, NULL)) AS holding"),
            expr("collect_list(if(held, NULL, tile)) AS streaming"),
        )
        .select("id", "label", tagged_tiles.alias("seats"))
    )


def _batch_links(
    tolerance: float, hold: IndexFactory, batch: pa.RecordBatch
) -> Columns:
    links = list(_find_spanning_links(tolerance, hold, batch))
    return {"a": [a for a, _ in links], "b": [b for _, b in links]}


def _find_spanning_links(
    tolerance: float, hold: IndexFactory, batch: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield links between labels in a batch of complete tiles, skipping already connected pairs."""
    lengths = numbers(pc.utf8_length(batch["text"])).astype(np.int64)
    texts = numbers(batch["text"].cast(pa.binary()))
    labels = numbers(batch["label"])
    indexed, streamed, starts, ends = _candidate_ranges(tolerance, batch, lengths)
    probes = (
        probe
        for chunk in slices_by_size(lengths[streamed], _SCREEN_CHARS)
        for probe in build_probes(texts[streamed[chunk]].tolist(), tolerance)
    )
    columns = texts[streamed], labels[streamed], starts, ends
    queries = list(zip(probes, *(column.tolist() for column in columns)))
    parents: dict[int, int] = {}
    pending: list[tuple[int, int, tuple[bytes, bytes]]] = []

    def find_root(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = parents.get(parent, parent)
            label = parent
        return label

    def merge_components(first: int, second: int) -> Iterator[tuple[int, int]]:
        first = find_root(first)
        second = find_root(second)
        if first != second:
            parents[max(first, second)] = min(first, second)
            yield first, second

    def flush_pending(index: LineIndex) -> Iterator[tuple[int, int]]:
        unconnected = [
            (a, b, pair) for a, b, pair in pending if find_root(a) != find_root(b)
        ]
        pending.clear()
        for (a, b, _), is_similar in zip(
            unconnected, index.confirm_all([pair for *_, pair in unconnected])
        ):
            if is_similar:
                yield from merge_components(a, b)

    for chunk in slices_by_size(
        np.maximum(lengths[indexed], _SCREEN_CHARS // _SCREEN_LINES), _SCREEN_CHARS
    ):
        indexed_texts = texts[indexed[chunk]].tolist()
        indexed_labels = labels[indexed[chunk]]
        index = hold(indexed_texts)
        for query_idx in np.flatnonzero(
            (starts < chunk.stop) & (ends > chunk.start)
        ).tolist():
            probe, text, label, start, end = queries[query_idx]
            candidates = index.passing(
                probe, max(start - chunk.start, 0), end - chunk.start
            )
            if not len(candidates):
                continue
            attempts: dict[int, int] = {}
            for position in candidates[
                indexed_labels[candidates] != find_root(label)
            ].tolist():
                indexed_labels[position] = candidate_root = find_root(
                    int(indexed_labels[position])
                )
                if candidate_root == find_root(label):
                    continue
                attempts[candidate_root] = attempts.get(candidate_root, 0) + 1
                check_match = (
                    index.confirms
                    if attempts[candidate_root] == _URGENT_TRY
                    else index.recalls
                )
                is_similar = check_match(position, text)
                if is_similar is None:
                    pending.append(
                        (label, candidate_root, (indexed_texts[position], text))
                    )
                elif is_similar:
                    yield from merge_components(label, candidate_root)
            if len(pending) >= _PAIRS_PER_BATCH:
                yield from flush_pending(index)
    if pending:
        yield from flush_pending(index)


def _candidate_ranges(
    tolerance: float, batch: pa.RecordBatch, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the range of indexed rows that each streamed row must be compared with.

    Returns the indexed rows sorted by tile and length, the streamed rows that have candidates, and
    the start and end of each range.
    """
    tile_offsets = run_offsets(numbers(batch["tile"]))
    tile_ids = segment_ids(np.diff(tile_offsets))
    is_indexed = numbers(batch["held"])
    is_streamed = numbers(batch["streamed"])
    sort_keys = tile_ids << 32 | lengths
    indexed = np.flatnonzero(is_indexed)[np.argsort(sort_keys[is_indexed])]
    ratio = max(1 - tolerance, 2**-32)
    min_lengths = (lengths * ratio).astype(np.int64)
    max_lengths = np.minimum(lengths / ratio + 1, 2**32 - 1).astype(np.int64)
    starts = np.searchsorted(sort_keys[indexed], tile_ids << 32 | min_lengths)
    ends = np.searchsorted(sort_keys[indexed], tile_ids << 32 | max_lengths, "right")
    # If all of a tile's indexed lines are also streamed, each only needs comparing with earlier ones.
    is_asymmetric = np.logical_or.reduceat(is_indexed & ~is_streamed, tile_offsets[:-1])
    ends[indexed] = np.where(
        is_asymmetric[tile_ids[indexed]], ends[indexed], np.arange(len(indexed))
    )
    streamed = np.flatnonzero(is_streamed & (starts < ends))
    return indexed, streamed, starts[streamed], ends[streamed]
