"""Aggregate all co-ratings by business pair without shuffling ids with every co-rating.

Businesses are partitioned into groups by index, and a tile holds the pairs between two groups.
Co-ratings are shuffled to their tile as compressed numeric columns. Ids and means are sent to a
tile once per business, and their cardinality per tile is low enough for dictionary encoding on
write. Long histories are shuffled with their businesses and only expanded into pairs in the tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from starcast.operators import long_raters, stripes
from starcast.operators.long_raters import LONG_RATERS_COL
from starcast.shipping import ship_library

_COLUMN_DTYPES = {
    "business_a": np.int64,
    "business_b": np.int64,
    "stars_a": float,
    "stars_b": float,
}
_CHUNK_SCHEMA = ", ".join(
    ["tile int", "pairs long", *(f"{name} binary" for name in _COLUMN_DTYPES)]
)
_SUM_COLUMNS = ("sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
_BATCH_SIZE = 20_000

# Builds output rows from a tile's businesses, each pair's two row indices, and the pair sums.
TileMapper = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]

# Parallel arrays: each co-rating's tile-local pair key and its stars for both businesses.
_CoRatings = tuple[np.ndarray, ...]


def aggregate_pair_sums(
    packed_stripes: DataFrame,
    businesses: DataFrame,
    facts: Sequence[str],
    num_tasks: int,
    min_common: int = 1,
) -> DataFrame:
    """Sum packed stripes per index pair, adding both businesses' ``facts``, smaller id first."""
    dtypes = dict(businesses.dtypes)
    profile_fields = (
        f"{_pair_column_name(name, side)} {dtypes[name]}"
        for name in facts
        for side in "ab"
    )
    schema = ", ".join(
        [
            *profile_fields,
            "common_raters long",
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    tile_mapper = partial(_build_pair_table, facts, min_common)
    return map_pair_sums(
        packed_stripes, businesses, facts, num_tasks, tile_mapper, schema
    )


def map_pair_sums(
    packed_stripes: DataFrame,
    businesses: DataFrame,
    facts: Sequence[str],
    num_tasks: int,
    describe: TileMapper,
    schema: str,
) -> DataFrame:
    """Sum packed stripes per index pair, then call ``describe`` to build each tile's output rows.

    If ``businesses`` has ``LONG_RATERS_COL``, those users' co-ratings are included too.
    """
    ship_library(packed_stripes.sparkSession)
    groups = math.ceil(math.sqrt(num_tasks))
    pairs_per_batch = 2 * stripes.PAIRS_PER_TASK
    chunks = packed_stripes.select(*_COLUMN_DTYPES).mapInArrow(
        partial(_encode_tile_chunks, groups, pairs_per_batch), _CHUNK_SCHEMA
    )
    business_group = f"int(business_no % {groups})"
    all_groups = f"sequence(0, {groups - 1})"
    tiles = expr(
        f"array_union(transform({all_groups}, other -> {business_group} * {groups} + other),"
        f" transform({all_groups}, other -> other * {groups} + {business_group}))"
    )
    payload_cols = (
        [*facts, LONG_RATERS_COL] if LONG_RATERS_COL in businesses.columns else facts
    )
    members = businesses.select(
        explode(tiles).alias("tile"), "business_no", *payload_cols
    )
    # Hash partitioning would put several tiles in one file and overflow its id dictionaries.
    chunks, members = (
        df.repartitionById(groups**2, "tile") for df in (chunks, members)
    )
    members = members.selectExpr(
        "*",
        f"tile DIV {groups} = {business_group} AS is_a",
        f"tile % {groups} = {business_group} AS is_b",
    )
    cogrouped = chunks.groupBy("tile").cogroup(members.groupBy("tile"))
    return cogrouped.applyInArrow(
        partial(_aggregate_tile, pairs_per_batch, describe), schema
    )


def _pair_column_name(profile_col: str, side: str) -> str:
    return f"{stripes.COLUMN_PREFIXES.get(profile_col, profile_col.removeprefix('business_'))}_{side}"


def _slice_by_size(sizes: np.ndarray, at_once: int) -> list[slice]:
    """Split rows into contiguous slices, each with a total size of about ``at_once``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // at_once, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def _compress_column(column: np.ndarray) -> bytes:
    """Byte-shuffle and compress a column, exploiting that most byte positions are constant."""
    return pa.compress(
        column.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_column(pieces: pa.Table, name: str) -> np.ndarray:
    byte_planes = (
        np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.uint8).reshape(
            8, size
        )
        for compressed, size in zip(
            pieces[name].to_pylist(), pieces["pairs"].to_pylist()
        )
    )
    return np.hstack(list(byte_planes)).T.ravel().view(_COLUMN_DTYPES[name])


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Merge stripe batches until even a small tile's chunk is large enough to compress well."""
    buffer, pair_count = [], 0
    for batch in batches:
        buffer.append(batch)
        pair_count += len(batch["business_b"].flatten())
        if 2 * pair_count >= at_once:
            yield pa.concat_batches(buffer)
            buffer, pair_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_tile_chunks(
    groups: int, at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, at_once):
        sizes = batch["business_b"].value_lengths().to_numpy()
        for row_slice in _slice_by_size(sizes, at_once):
            a, b, x, y = batch[row_slice].columns
            a, x = (
                np.repeat(scalar_col.to_numpy(), sizes[row_slice])
                for scalar_col in (a, x)
            )
            b, y = (list_col.flatten().to_numpy() for list_col in (b, y))
            sides = ((a, b), (b, a), (x, y), (y, x))
            columns = [np.where(a < b, first, second) for first, second in sides]
            tile_ids = columns[0] % groups * groups + columns[1] % groups
            order = np.argsort(
                tile_ids.astype(np.min_scalar_type(groups**2)), kind="stable"
            )
            unique_tiles, counts = np.unique(tile_ids, return_counts=True)
            if not len(unique_tiles):
                continue
            chunks = {"tile": unique_tiles.astype(np.int32), "pairs": counts}
            for (name, dtype), column in zip(_COLUMN_DTYPES.items(), columns):
                values_by_tile = np.split(
                    column[order].astype(dtype), np.cumsum(counts)[:-1]
                )
                chunks[name] = list(map(_compress_column, values_by_tile))
            yield pa.record_batch(chunks)


def _aggregate_tile(
    at_once: int, describe: TileMapper, pieces: pa.Table, members: pa.Table
) -> pa.Table:
    members = members.sort_by("business_no").combine_chunks()
    keys = np.empty(0, np.int64)
    sums = np.empty((1 + len(_SUM_COLUMNS), 0))
    for batch_keys, x, y in _batch_co_ratings(
        _iter_co_ratings(at_once, pieces, members), at_once
    ):
        keys, key_indices = np.unique(
            np.concatenate([keys, batch_keys]), return_inverse=True
        )
        previous_sums = sums
        sums = np.empty((len(sums), len(keys)))
        for row, term in enumerate((np.ones(len(x)), x, y, x * x, y * y, x * y)):
            sums[row] = np.bincount(
                key_indices, np.concatenate([previous_sums[row], term])
            )
    table = describe(members, *np.divmod(keys, len(members)), sums)
    return pa.Table.from_batches(table.to_batches(_BATCH_SIZE), table.schema)


def _iter_co_ratings(
    at_once: int, pieces: pa.Table, members: pa.Table
) -> Iterator[_CoRatings]:
    """Yield co-ratings from the compressed chunks, then generate those of long-history users."""
    business_indices = members["business_no"].to_numpy()
    for row_slice in _slice_by_size(pieces["pairs"].to_numpy(), at_once):
        a, b, x, y = (
            _decompress_column(pieces[row_slice], name) for name in _COLUMN_DTYPES
        )
        yield np.searchsorted(business_indices, a) * len(
            business_indices
        ) + np.searchsorted(business_indices, b), x, y
    if LONG_RATERS_COL not in members.column_names:
        return
    is_a = members["is_a"].to_numpy()
    is_b = members["is_b"].to_numpy()
    for row_indices, stars in long_raters.index_by_rater(
        members[LONG_RATERS_COL]
    ).values():
        (a, x), (b, y) = (
            (row_indices[mask[row_indices]], stars[mask[row_indices]])
            for mask in (is_a, is_b)
        )
        a_idx, b_idx = np.nonzero(a[:, None] < b)
        yield a[a_idx] * len(business_indices) + b[b_idx], x[a_idx], y[b_idx]


def _batch_co_ratings(
    chunks: Iterable[_CoRatings], at_once: int
) -> Iterator[_CoRatings]:
    """Batch co-ratings for incremental summing, so memory does not grow with a pair's raters."""
    buffer, pair_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        pair_count += len(chunk[0])
        if pair_count >= at_once:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, pair_count = [], 0
    if pair_count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _build_pair_table(
    facts: Sequence[str],
    min_common: int,
    members: pa.Table,
    a: np.ndarray,
    b: np.ndarray,
    sums: np.ndarray,
) -> pa.Table:
    """Build the output table for pairs with at least ``min_common`` common raters.

    Most pairs have one rater. Sorting those by stars lets their sums be run-length encoded.
    """
    sort_keys = np.where(sums[0] == 1, 32 * sums[1] + 2 * sums[2], 0).astype(np.uint8)
    order = np.flatnonzero(sums[0] >= min_common)
    order = order[np.argsort(sort_keys[order], kind="stable")]
    profile_cols = {
        _pair_column_name(name, side): members[name].take(row_indices[order])
        for name in facts
        for side, row_indices in zip("ab", (a, b))
    }
    counts, *totals = sums.take(order, axis=1)
    return pa.table(
        profile_cols
        | {"common_raters": counts.astype(np.int64), **dict(zip(_SUM_COLUMNS, totals))}
    )
