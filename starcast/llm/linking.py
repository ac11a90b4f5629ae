"""Connected components of similar items, using signature bands to bucket candidates.

The result is equivalent to verifying all pairs in every bucket, without enumerating those pairs.
The first pass verifies each item against the leader (smallest id) of each of its buckets, which
connects a group of duplicates in linear time. The second pass revisits only the buckets that still
span multiple components: items outside the largest component are verified against all others, in
tiles of bounded size. Each task emits only the links that merge two components.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat,
    desc,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starcast.llm import tasks
from starcast.llm.arrays import GOLDEN_GAMMA, group_indices, mix64, numbers, run_offsets
from starcast.llm.tasks import Batches, Columns
from starcast.operators.components import find_connected_components
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize, materialize_with_metrics

KEYS_PER_GROUP = 1_000_000
# Approximate item counts per tile: those indexed in memory (``held``) and those streamed against them.
ITEMS_PER_INDEX = 512
STREAMED_ITEMS = 2048

_MEMBERSHIP_DTYPE = np.dtype([("bucket", "<i8"), ("id", "<i8"), ("shared", "?")])


class ItemIndex(Protocol):
    """An in-memory index of item payloads for repeated similarity lookups."""

    def candidates(self, payload: bytes) -> np.ndarray:
        """Return the positions of the indexed items that may be similar to ``payload``."""

    def confirms(self, position: int, payload: bytes) -> bool:
        """Return whether the candidate at ``position`` is similar to ``payload``."""


class BucketKeys(NamedTuple):
    """Parallel arrays that assign item ``ids[i]`` to bucket ``buckets[i]``."""

    buckets: np.ndarray
    ids: np.ndarray


class _TileMember(NamedTuple):
    tile: int
    held: bool
    id: int
    label: int
    payload: bytes


def find_signature_collisions(items: DataFrame, count: int, parts: int) -> DataFrame:
    """Return the (bucket, id) rows of the buckets that contain more than one item.

    ``items`` has ``count`` rows of (id, signature). A signature consists of ``parts`` bands of up to
    eight bytes, and each value of a band defines a bucket. Most buckets have a single item, so
    memberships are shuffled as packed arrays rather than as rows.
    """
    signatures = items.select("id", "signature")
    return find_key_collisions(
        signatures, count * parts, partial(map, partial(_signature_keys, parts))
    )


def find_key_collisions(
    items: DataFrame,
    count: int,
    key_fn: Callable[[Batches], Iterable[BucketKeys]],
    by_members: bool = False,
) -> DataFrame:
    """Like ``find_signature_collisions``, but ``key_fn`` generates the keys, about ``count`` in total.

    With ``by_members``, a bucket that is fully contained in one task gets an id derived from its
    members. Items that share many keys then produce duplicate rows, which the first step of
    ``deduplicate_buckets`` removes.
    """
    num_groups = tasks.group_count(items.sparkSession, count, KEYS_PER_GROUP)
    partitioned = tasks.map_partitions(
        items,
        lambda batches: (
            _partition_memberships(num_groups, *keys) for keys in key_fn(batches)
        ),
        "group int, packed binary",
    )
    filter_buckets = partial(_filter_shared_buckets, by_members)
    return materialize(
        tasks.map_groups(partitioned, "group", filter_buckets, "bucket long, id long")
    )


def band_keys(bands: np.ndarray, ids: np.ndarray) -> BucketKeys:
    """Hash signature bands, given as an array indexed by (item, band, byte), into bucket keys."""
    _, num_bands, band_bytes = bands.shape
    values = np.pad(bands, [(0, 0), (0, 0), (0, 8 - band_bytes)]).view("<u8")[:, :, 0]
    buckets = mix64(mix64(values) + np.arange(num_bands, dtype=np.uint64))
    return BucketKeys(buckets.ravel().view(np.int64), np.repeat(ids, num_bands))


def deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Return the (bucket, id) rows of one bucket per distinct set of two or more items."""
    members = materialize(buckets.distinct())
    unique_buckets = (
        members.groupBy("bucket")
        .agg(bit_xor(xxhash64("id")).alias("items"), F.count("*").alias("size"))
        .filter("size > 1")
        .groupBy("items", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    return materialize(
        skew_safe_join(members, unique_buckets.select("bucket"), "bucket", "left_semi")
    )


def find_components(
    buckets: DataFrame,
    payloads: DataFrame,
    hold: Callable[[list[bytes]], ItemIndex],
    held_items: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """Return the ``id`` and component ``root`` (smallest id) of each item with a verified link.

    ``payloads`` must contain the id and payload of every item in ``buckets``.
    """
    return find_verified_components(
        buckets,
        lambda assignments: _find_verified_links(assignments, payloads, hold),
        held_items,
    )


def find_verified_components(
    buckets: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    held_items: int,
    pair_filter: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Like ``find_components``, but with a custom verification function.

    ``verify`` maps tile assignments (tile, held, id, label) to links. It must connect the labels of
    every similar pair of indexed and streamed items in a tile. ``pair_filter`` prunes item-leader
    pairs using only their ids.
    """
    leaders = buckets.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    non_leaders = materialize(
        skew_safe_join(buckets, leaders, "bucket").filter("id != leader")
    )
    candidates = (
        non_leaders.filter(pair_filter(col("id"), col("leader")))
        if pair_filter
        else non_leaders
    )
    roots = find_connected_components(verify(_build_leader_tiles(candidates)))
    assignments = _build_cross_group_tiles(
        non_leaders, roots.toDF("id", "label"), held_items
    )
    new_links, metrics = materialize_with_metrics(
        verify(assignments), links=F.count("*")
    )
    if metrics["links"]:
        roots = find_connected_components(roots.union(new_links))
    return roots.toDF("id", "root").union(
        roots.selectExpr("root AS id", "root").distinct()
    )


def _build_leader_tiles(non_leaders: DataFrame) -> DataFrame:
    pairs = non_leaders.groupBy("leader", "id").agg(F.max("size").alias("size"))
    tile = xxhash64("leader", _shard_id(ceil(col("size") / STREAMED_ITEMS))).alias(
        "tile"
    )

    def assign_tiles(id_col: str, is_indexed: bool) -> DataFrame:
        return pairs.select(tile, lit(is_indexed), id_col, id_col).toDF(
            "tile", "held", "id", "label"
        )

    return assign_tiles("leader", True).distinct().union(assign_tiles("id", False))


def _build_cross_group_tiles(
    non_leaders: DataFrame, labels: DataFrame, held_items: int
) -> DataFrame:
    members = materialize(
        skew_safe_join(non_leaders.filter("size > 2"), labels, "id").selectExpr(
            "bucket", "id", "coalesce(label, id) AS label"
        )
    )
    unresolved_buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .filter("size > largest.count")
        .selectExpr(
            "bucket",
            "largest.label AS largest",
            f"ceil((size - largest.count) / {held_items}) AS blocks",
            f"ceil(size / {STREAMED_ITEMS}) AS slices",
        )
    )
    num_blocks = col("blocks")
    num_slices = col("slices")

    def assign_tile(block_id: Column, slice_id: Column, is_indexed: bool) -> Column:
        return struct(
            xxhash64("bucket", block_id, slice_id).alias("tile"),
            lit(is_indexed).alias("held"),
        )

    block_ids, slice_ids = (
        sequence(lit(0), count - 1) for count in (num_blocks, num_slices)
    )
    streamed = transform(
        block_ids, lambda block_id: assign_tile(block_id, _shard_id(num_slices), False)
    )
    indexed = transform(
        slice_ids, lambda slice_id: assign_tile(_shard_id(num_blocks), slice_id, True)
    )
    assignments = when(col("label") == col("largest"), streamed).otherwise(
        concat(streamed, indexed)
    )
    return skew_safe_join(members, unresolved_buckets, "bucket", "inner").select(
        inline(assignments), "id", "label"
    )


def _shard_id(num_shards: Column) -> Column:
    return pmod(xxhash64("id"), num_shards)


def _find_verified_links(
    assignments: DataFrame,
    payloads: DataFrame,
    hold: Callable[[list[bytes]], ItemIndex],
) -> DataFrame:
    tiles = (
        skew_safe_join(assignments, payloads, "id", "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("held"), "id")
    )
    return tasks.map_partitions(tiles, partial(_verify_tiles, hold), "a long, b long")


def _verify_tiles(
    hold: Callable[[list[bytes]], ItemIndex], batches: Batches
) -> Iterator[Columns]:
    members = (
        _TileMember(**row)
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start : start + 256].to_pylist()
    )
    links: list[tuple[int, int]] = []
    for _, tile in groupby(members, attrgetter("tile")):
        links += _find_spanning_links(hold, tile)
        if len(links) >= 10_000:
            yield dict(zip("ab", zip(*links)))
            links = []
    if links:
        yield dict(zip("ab", zip(*links)))


def _find_spanning_links(
    hold: Callable[[list[bytes]], ItemIndex], tile: Iterable[_TileMember]
) -> Iterator[tuple[int, int]]:
    """Yield links between the labels of a tile, skipping pairs that are already connected."""
    parents: dict[int, int] = {}
    sides = groupby(tile, attrgetter("held"))
    has_indexed, first_side = next(sides)
    if not has_indexed:
        return
    indexed = list(first_side)
    index = hold([member.payload for member in indexed])
    labels = np.array([member.label for member in indexed])
    for member in next(sides, (False, ()))[1]:
        label = member.label
        while label in parents:
            label = parents[label]
        if (labels == label).all():
            continue
        candidates = index.candidates(member.payload)
        for position in candidates[labels[candidates] != label].tolist():
            candidate_label = int(labels[position])
            if candidate_label != label and index.confirms(position, member.payload):
                yield label, candidate_label
                label, child_label = sorted((label, candidate_label))
                labels[labels == child_label] = label
                parents[child_label] = label


def _signature_keys(parts: int, batch: pa.RecordBatch) -> BucketKeys:
    signature_bytes = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
    return band_keys(
        signature_bytes.reshape(len(batch), parts, -1), numbers(batch["id"])
    )


def _partition_memberships(
    num_groups: int, buckets: np.ndarray, ids: np.ndarray
) -> Columns:
    order = np.argsort(buckets)
    memberships = np.empty(len(buckets), _MEMBERSHIP_DTYPE)
    memberships["bucket"] = buckets[order]
    memberships["id"] = ids = ids[order]
    offsets = run_offsets(memberships["bucket"])
    memberships["shared"] = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    # Only one item per bucket and batch must be routed by bucket. Spread the rest by id to avoid skew.
    targets = (mix64(ids.view(np.uint64)) % np.uint64(num_groups)).astype(np.int64)
    targets[offsets[:-1]] = memberships["bucket"][offsets[:-1]] % num_groups
    packed_by_group = {
        group: memberships.take(rows).tobytes()
        for group, rows in group_indices(targets)
    }
    return {"group": list(packed_by_group), "packed": list(packed_by_group.values())}


def _filter_shared_buckets(by_members: bool, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for start, end in pairwise(run_offsets(numbers(batch["group"])).tolist()):
            memberships = np.frombuffer(
                b"".join(batch["packed"][start:end].to_pylist()), _MEMBERSHIP_DTYPE
            )
            order = np.argsort(memberships["bucket"])
            sizes = np.diff(run_offsets(memberships["bucket"][order]))
            collisions = memberships.take(
                order[np.repeat(sizes > 1, sizes) | memberships["shared"][order]]
            )
            bucket_ids = (
                _bucket_ids_from_members(collisions)
                if by_members
                else collisions["bucket"].copy()
            )
            yield {"bucket": bucket_ids, "id": collisions["id"].copy()}


def _bucket_ids_from_members(memberships: np.ndarray) -> np.ndarray:
    offsets = run_offsets(memberships["bucket"])
    may_span_tasks = np.logical_or.reduceat(memberships["shared"], offsets[:-1])
    member_set_hashes = np.add.reduceat(
        mix64(memberships["id"].astype(np.uint64) + GOLDEN_GAMMA), offsets[:-1]
    )
    bucket_ids = np.where(
        may_span_tasks,
        memberships["bucket"][offsets[:-1]],
        member_set_hashes.view(np.int64),
    )
    return np.repeat(bucket_ids, np.diff(offsets))
