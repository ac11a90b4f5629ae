"""Cache training rows as blocks of bin indices and residuals for distributed histogram aggregation.

Each row takes one byte per feature with no per-row object, and aggregation never shuffles rows.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from starcast.shipping import ship_library
from starcast.sources import files
from starcast.sources.scratch import new_scratch_path

BLOCK_ROWS = 100_000
# Update cached residuals after this many trees. In between, each pass applies the pending trees.
TREES_PER_UPDATE = 3
# Checkpoint the blocks after this many updates to truncate their lineage.
UPDATES_PER_CHECKPOINT = 30

_SUMS_PER_BATCH = 64
_MIN_ROWS_PER_CELL = 3
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_CHUNK_SCHEMA = "bins binary, residuals binary, keys binary, aside boolean"

# Node ID -> (split feature, highest bin sent to the left child), ordered parents first.
Splits = Mapping[int, tuple[int, int]]


class BinnedTree(NamedTuple):
    """A decision tree over binned features, with leaf values indexed by node ID."""

    splits: Splits
    values: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.values.take(_assign_nodes(bins, self.splits))


class RowSample(NamedTuple):
    """A sampling fraction (``share``) and the two 32-bit parameters used to hash row keys."""

    share: float = 1.0
    factor: int = 1
    offset: int = 0


class LevelRequest(NamedTuple):
    """A request for histograms of the sampled rows at the given nodes of a partial tree."""

    splits: Splits
    nodes: Sequence[int]
    draw: RowSample


class LevelHistograms(NamedTuple):
    """Histograms by node, feature and bin: residual sums (real) and row counts (imaginary)."""

    histograms: np.ndarray
    aside_error: float


class _Block(NamedTuple):
    bins: np.ndarray
    residuals: np.ndarray
    keys: np.ndarray
    aside: bool


# Model index -> block with that model's residuals. The bin and key arrays are shared.
_Blocks = Mapping[int, _Block]


class BinnedRows:
    """Binned (stars, key, aside, features...) rows with the current residuals of each model.

    Stars and leaf values are quantized to multiples of ``unit``, a power of two that keeps sums of
    ``size`` residuals exact. Trees are therefore independent of row order and partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: int,
        thresholds: Sequence[np.ndarray],
        num_tasks: int,
        num_models: int,
    ) -> None:
        self._spark = rows.sparkSession
        self._tasks = num_tasks
        ship_library(self._spark)
        self.unit = 2.0 ** (size.bit_length() - 49)
        self._shape = len(thresholds), max(2, *(len(edges) + 1 for edges in thresholds))
        bin_dtype = np.min_scalar_type(self._shape[1] - 1)
        chunks = rows.mapInArrow(
            partial(_encode_chunks, thresholds, bin_dtype, self.unit), _CHUNK_SCHEMA
        )
        assemble = partial(_assemble_blocks, len(thresholds), bin_dtype)
        blocks = chunks.repartition(num_tasks).rdd.mapPartitions(assemble)
        self._blocks = blocks.map(partial(dict.fromkeys, range(num_models))).persist(
            _STORAGE_LEVEL
        )
        self._outdated: list[RDD] = []
        self._pending: dict[int, tuple[BinnedTree, ...]] = dict.fromkeys(
            range(num_models), ()
        )
        self._updates = 0
        self._folder = new_scratch_path(self._spark, "blocks")
        self._stored = ExitStack()

    def sums(self, levels: Mapping[int, LevelRequest]) -> dict[int, LevelHistograms]:
        """Compute each model's level histograms in one pass, plus validation error at the root.

        Models omitted from ``levels`` are treated as finished.
        """
        self._pending = {model: self._pending[model] for model in levels}
        if max(map(len, self._pending.values())) >= TREES_PER_UPDATE:
            self._update()
        compute_histograms = partial(
            _compute_histograms_by_model, self._shape, dict(self._pending), levels
        )
        depth = max(1, math.ceil(math.log(self._tasks, _SUMS_PER_BATCH)))
        partials = self._blocks.map(compute_histograms)
        totals = (
            partials.treeReduce(_merge_histograms, depth)
            if depth > 1
            else partials.reduce(_merge_histograms)
        )
        while self._outdated:
            self._outdated.pop().unpersist()
        return totals

    def subtract(self, model: int, tree: BinnedTree) -> None:
        """Queue a fitted tree's predictions for subtraction from the model's residuals."""
        self._pending[model] += (tree,)

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoint."""
        for blocks in (*self._outdated, self._blocks):
            blocks.unpersist()
        self._stored.close()

    def _update(self) -> None:
        updated = self._blocks.map(partial(_update_residuals_by_model, self._pending))
        self._pending, self._updates = (
            dict.fromkeys(self._pending, ()),
            self._updates + 1,
        )
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            updated = self._store(updated)
        self._outdated.append(self._blocks)
        self._blocks = updated.persist(_STORAGE_LEVEL)

    def _store(self, blocks: RDD) -> RDD:
        with self._stored.pop_all():
            path = self._stored.enter_context(
                files.temporary_path(self._spark, self._folder, "at")
            )
            blocks.saveAsPickleFile(path, batchSize=1)
        return self._spark.sparkContext.pickleFile(path, 1).coalesce(self._tasks)


def _encode_chunks(
    thresholds: Sequence[np.ndarray],
    kind: np.dtype,
    unit: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stars, keys, is_validation, *values = (
            x.to_numpy(zero_copy_only=False) for x in batch.columns
        )
        bins = np.array(list(map(np.searchsorted, thresholds, values))).astype(kind)
        columns = bins, np.rint(stars / unit) * unit, keys
        for flag in np.unique(is_validation).tolist():
            packed = [
                [column[..., is_validation == flag].tobytes()] for column in columns
            ]
            yield pa.RecordBatch.from_pydict(
                dict(zip(_Block._fields, [*packed, [flag]]))
            )


def _assemble_blocks(
    features: int, kind: np.dtype, pieces: Iterable[Row]
) -> Iterator[_Block]:
    def concat_chunks(chunks: list[Row]) -> _Block:
        return _Block(
            np.hstack(
                [
                    np.frombuffer(chunk.bins, kind).reshape(features, -1)
                    for chunk in chunks
                ]
            ),
            np.hstack([np.frombuffer(chunk.residuals) for chunk in chunks]),
            np.hstack([np.frombuffer(chunk.keys, np.uint32) for chunk in chunks]),
            chunks[0].aside,
        )

    buffers: dict[bool, list[Row]] = {}
    for chunk in pieces:
        buffers.setdefault(chunk.aside, []).append(chunk)
        if (
            sum(len(buffered.keys) // 4 for buffered in buffers[chunk.aside])
            >= BLOCK_ROWS
        ):
            yield concat_chunks(buffers.pop(chunk.aside))
    yield from map(concat_chunks, buffers.values())


def _assign_nodes(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's node ID. Vectorized byte comparisons are faster than split lookups."""
    node_dtype = np.min_scalar_type(2 * max(splits, default=0) + 1).type
    node_ids = np.ones(bins.shape[1], node_dtype)
    for node_id, (feature, split_bin) in splits.items():
        child_offsets = (bins[feature] > split_bin).view(np.uint8) + node_dtype(node_id)
        node_ids += child_offsets * (node_ids == node_id).view(np.uint8)
    return node_ids


def _update_residuals(trees: Iterable[BinnedTree], block: _Block) -> _Block:
    residuals = block.residuals
    for tree in trees:
        residuals = residuals - tree.predict(block.bins)
    return block._replace(residuals=residuals)


def _update_residuals_by_model(
    pending: Mapping[int, Sequence[BinnedTree]], blocks: _Blocks
) -> _Blocks:
    return {
        model: _update_residuals(trees, blocks[model])
        for model, trees in pending.items()
    }


@cache
def _freeze_gc_once() -> None:
    """Exclude the worker's existing objects from garbage collection, once per process.

    Workers run GC after every task, and traversing loaded modules takes longer than computing a
    level's histograms.
    """
    gc.collect()
    gc.freeze()


def _compute_histograms_by_model(
    shape: tuple[int, int],
    pending: Mapping[int, Sequence[BinnedTree]],
    levels: Mapping[int, LevelRequest],
    blocks: _Blocks,
) -> dict[int, LevelHistograms]:
    _freeze_gc_once()
    return {
        model: _compute_level_histograms(
            shape, pending[model], levels[model], blocks[model]
        )
        for model in levels
    }


def _compute_level_histograms(
    shape: tuple[int, int],
    pending: Sequence[BinnedTree],
    level: LevelRequest,
    block: _Block,
) -> LevelHistograms:
    (num_features, num_bins), (splits, nodes, sample) = shape, level
    if block.aside:
        error = (
            0.0
            if splits
            else np.square(_update_residuals(pending, block).residuals).sum()
        )
        return LevelHistograms(
            np.zeros((len(nodes), num_features, num_bins), complex), error
        )
    node_ids = _assign_nodes(block.bins, splits)
    mask = np.logical_or.reduce([node_ids == node_id for node_id in nodes])
    if sample.share < 1:
        hashes = block.keys * np.uint32(sample.factor | 1) + np.uint32(sample.offset)
        mask &= hashes < int(sample.share * 2**32)
    node_indices = None
    if splits:
        row_indices = np.flatnonzero(mask)
        block = block._replace(
            bins=block.bins.take(row_indices, 1), residuals=block.residuals[row_indices]
        )
        mask = True
        if len(nodes) > 1:
            index_by_node_id = np.zeros(max(nodes) + 1, np.intp)
            index_by_node_id[list(nodes)] = np.arange(len(nodes))
            node_indices = index_by_node_id.take(node_ids.take(row_indices))
    weights = np.empty(len(block.residuals), complex)
    weights.real, weights.imag = (
        _update_residuals(pending, block).residuals * mask,
        mask,
    )
    return LevelHistograms(
        _build_histograms(len(nodes), num_bins, node_indices, block.bins, weights), 0.0
    )


def _build_histograms(
    num_nodes: int,
    bins: int,
    node_indices: np.ndarray | None,
    columns: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the weights by node index, feature and bin.

    With enough rows, features are processed in pairs: one pass builds their joint histogram, whose
    marginals are the per-feature histograms.
    """
    histograms = np.empty((num_nodes, len(columns), bins), complex)
    group_size = 2 if len(weights) >= _MIN_ROWS_PER_CELL * num_nodes * bins**2 else 1
    index_dtype = np.min_scalar_type(num_nodes * bins**group_size)
    base_indices = (
        index_dtype.type(0)
        if node_indices is None
        else node_indices.astype(index_dtype)
    )
    for start in range(0, len(columns), group_size):
        flat_indices = base_indices
        group = columns[start : start + group_size]
        for column in group:
            flat_indices = flat_indices * index_dtype.type(bins) + column
        joint_histogram = np.zeros((num_nodes, bins, bins ** (len(group) - 1)), complex)
        np.add.at(joint_histogram.ravel(), flat_indices.astype(np.intp), weights)
        for feature, axis in zip(range(start, start + len(group)), (2, 1)):
            histograms[:, feature] = joint_histogram.sum(axis)
    return histograms


def _merge_histograms(
    first: Mapping[int, LevelHistograms], second: Mapping[int, LevelHistograms]
) -> dict[int, LevelHistograms]:
    return {
        model: LevelHistograms(*map(np.add, sums, second[model]))
        for model, sums in first.items()
    }
