"""Approximate nearest neighbour search by cosine similarity, using a random-projection forest.

The forest is built from a bounded sample, and every vector is indexed by its leaf in each tree. A
query selects leaves from the forest's priority queue, is compared with their vectors in tiles of
bounded size, and the candidates are reranked by exact cosine similarity. The number of leaves to
search is calibrated to the target recall, using brute-force results for some sampled vectors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starcast.llm import tasks
from starcast.llm.arrays import (
    numbers,
    concat_ranges,
    matrix_to_list_array,
    run_offsets,
)
from starcast.llm.projection_forest import Forest
from starcast.llm.tasks import Batches, Columns
from starcast.llm.vectors import (
    Points,
    sample_unit_vectors,
    most_common_dimension,
    select_valid_vectors,
)
from starcast.operators.skew import top_k
from starcast.sources.scratch import materialize, materialize_with_metrics

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCHES_PER_BATCH = 200_000


@dataclass(frozen=True)
class SearchSettings:
    """Forest size and target recall for the search.

    The forest is built from ``sample_rows`` vectors and has at most an eighth as many leaves per
    tree, which bounds the broadcast size. ``probe_rows`` of them are used to estimate recall. A
    task compares about ``tile_rows`` queries with ``tile_rows`` vectors at a time.
    """

    trees: int = 12
    recall: float = 0.97
    sample_rows: int = 32_768
    probe_rows: int = 200
    tile_rows: int = 1024
    seed: int = 0


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbors(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need vec_id and embedding columns. The result has query_id, rank (1-based), vec_id
    and the exact score. A query never matches its own id and gets all candidates if there are
    fewer than ``k``. Ties are broken by the smaller id.

    Rows are skipped if their id is null, or their vector is null, zero, has a null or non-finite
    component, or differs from the most common dimension in ``embeddings``. Matches are deduplicated
    by id, keeping the best score. Other columns are ignored. Empty input gives an empty result.
    """
    return tasks.run_and_materialize(
        embeddings.sparkSession, lambda: _search(embeddings, queries, k, settings)
    )


def _search(
    embeddings: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    spark = embeddings.sparkSession
    has_expected_dim = size("vector") == most_common_dimension(
        select_valid_vectors(embeddings)
    )
    # Identical vectors tie, so keep only the k smallest ids, plus one in case the query is included.
    valid_df = select_valid_vectors(embeddings).filter(has_expected_dim).distinct()
    vectors, metrics = materialize_with_metrics(
        top_k(valid_df, ["vector"], ["vec_id"], k + 1, "copy").drop("copy"),
        count=count("*"),
    )
    if not metrics["count"]:
        return _rank_top_k(spark.createDataFrame([], _MATCH_SCHEMA), k)

    sample = sample_unit_vectors(vectors, metrics["count"], settings.sample_rows)
    depth = int(
        math.log2(max(1, min(2 * math.sqrt(metrics["count"]), len(sample) / 8)))
    )
    forest = spark.sparkContext.broadcast(
        Forest.grow(sample, settings.trees, depth, settings.seed)
    )
    index = _with_leaves(vectors, partial(_assign_leaves, forest))
    sizes = _leaf_sizes(index, forest.value)

    budget = _estimate_leaf_budget(
        index, forest.value, sample[: settings.probe_rows], k, settings.recall
    )
    query_leaves = _with_leaves(
        select_valid_vectors(queries).filter(has_expected_dim),
        partial(_select_leaves, forest, sizes, budget, settings.trees * (k + 1)),
    )
    tiles = _build_tiles(
        index,
        query_leaves,
        sizes,
        _leaf_sizes(query_leaves, forest.value),
        settings.tile_rows,
    )
    return _rank_top_k(
        tasks.map_groups(tiles, "tile", partial(_rerank, k), _MATCH_SCHEMA), k
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _with_leaves(
    vectors: DataFrame, get_leaves: Callable[[np.ndarray], Any]
) -> DataFrame:
    def add_leaves(batch: pa.RecordBatch) -> Columns:
        leaves = get_leaves(Points.of(batch["vector"]).units)
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "leaves": leaves}

    schema = f"vec_id long, vector {dict(vectors.dtypes)['vector']}, leaves array<int>"
    return materialize(tasks.map_batches(vectors, add_leaves, schema))


def _assign_leaves(forest: Broadcast, points: np.ndarray) -> pa.ListArray:
    return matrix_to_list_array(forest.value.leaves_of(points))


def _select_leaves(
    forest: Broadcast,
    sizes: np.ndarray,
    budget: int,
    min_rows: int,
    queries: np.ndarray,
) -> list[np.ndarray]:
    """Select each query's first ``budget`` leaves, adding more until they hold ``min_rows`` rows."""

    def iter_leaves(query: np.ndarray) -> Iterator[int]:
        num_rows = 0
        for num_leaves, leaf in enumerate(forest.value.leaves_near(query)):
            if num_leaves >= budget and num_rows >= min_rows:
                return
            num_rows += sizes[leaf]
            yield leaf

    return [np.fromiter(iter_leaves(query), np.int32) for query in queries]


def _leaf_sizes(df: DataFrame, forest: Forest) -> np.ndarray:
    counts = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    sizes = np.zeros(forest.leaf_count, np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _estimate_leaf_budget(
    index: DataFrame, forest: Forest, probes: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many leaves to search per query to reach ``recall`` on the probe vectors."""

    def brute_force_search(batch: pa.RecordBatch) -> Columns:
        scores = probes @ Points.of(batch["vector"]).units.T
        top_indices = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
            :, : k + 1
        ]
        return {
            "probe": np.repeat(np.arange(len(probes)), top_indices.shape[1]),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            "leaves": batch["leaves"].take(top_indices.ravel()),
        }

    candidates = tasks.map_batches(
        index, brute_force_search, "probe int, score double, leaves array<int>"
    )
    # Drop rank 1, since a probe's nearest neighbour is the probe itself.
    ground_truth = top_k(
        candidates, ["probe"], [desc("score"), "leaves"], k + 1, "rank"
    ).filter("rank > 1")
    leaves_needed = []
    for probe, neighbors in (
        ground_truth.groupBy("probe").agg(collect_list("leaves")).collect()
    ):
        for num_leaves, leaf in enumerate(forest.leaves_near(probes[probe]), 1):
            missing = [leaves for leaves in neighbors if leaf not in leaves]
            leaves_needed += [num_leaves] * (len(neighbors) - len(missing))
            neighbors = missing
            if not neighbors:
                break
    return int(np.quantile(leaves_needed or [1], recall, method="higher"))


def _build_tiles(
    index: DataFrame,
    query_leaves: DataFrame,
    sizes: np.ndarray,
    query_counts: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Split each leaf's vectors into blocks and its queries into slices, with one tile per pair."""
    leaves = np.flatnonzero((sizes > 0) & (query_counts > 0))
    num_blocks, num_slices = (
        -(-counts[leaves] // tile_rows) for counts in (sizes, query_counts)
    )
    grid_shapes = index.sparkSession.createDataFrame(
        pa.table({"leaf": leaves, "blocks": num_blocks, "slices": num_slices})
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replicate_col: str) -> DataFrame:
        return (
            df.select("vec_id", "vector", explode("leaves").alias("leaf"))
            .join(broadcast(grid_shapes), "leaf")
            .withColumn(bucket_col, pmod(xxhash64("vec_id"), col(bucket_col)))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .select(
                xxhash64("leaf", "blocks", "slices").alias("tile"), "vec_id", "vector"
            )
            .withColumn("asks", lit(bucket_col == "slices"))
        )

    return assign_tiles(index, "blocks", "slices").union(
        assign_tiles(query_leaves, "slices", "blocks")
    )


def _rerank(k: int, batches: Batches) -> Iterator[Columns]:
    matches, num_matches = [], 0
    for batch in batches:
        points = Points.of(batch["vector"])
        unit_vectors = points.units
        ids = numbers(batch["vec_id"])
        is_query = numbers(batch["asks"])
        for start, end in pairwise(run_offsets(numbers(batch["tile"])).tolist()):
            rows = np.arange(start, end)
            query_idx, vec_idx = _select_candidates(
                unit_vectors, rows[is_query[rows]], rows[~is_query[rows]], k + 1
            )
            matches.append(
                (ids[query_idx], ids[vec_idx], points.cosines(query_idx, vec_idx))
            )
            num_matches += len(query_idx)
            if num_matches >= _MATCHES_PER_BATCH:
                yield _select_top_k(matches, k)
                matches, num_matches = [], 0
    if matches:
        yield _select_top_k(matches, k)


def _select_candidates(
    unit_vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top ``k`` by dot product, plus any within rounding error of the cutoff."""
    scores = unit_vectors[queries] @ unit_vectors[candidates].T
    cutoff = (
        np.partition(scores, -k, axis=1)[:, [-k]] if len(candidates) > k else -np.inf
    )
    query_idx, candidate_idx = np.nonzero(scores >= cutoff - 1e-12)
    return queries[query_idx], candidates[candidate_idx]


def _select_top_k(matches: list[tuple[np.ndarray, ...]], k: int) -> Columns:
    query_ids, vec_ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[run_offsets(query_ids[order], vec_ids[order])[:-1]]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return {
        "query_id": query_ids[order],
        "vec_id": vec_ids[order],
        "score": scores[order],
    }
