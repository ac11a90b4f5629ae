"""Embedding table and cosine similarity helpers for the vector operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, size

from starcast.llm import tasks
from starcast.llm.arrays import as_matrix

_VALUES_PER_BATCH = 1 << 20


class Points(NamedTuple):
    """Double-precision vectors and their L2 norms."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ListArray) -> "Points":
        """Convert vectors, scaling each by a power of two to avoid overflow and preserve cosines."""
        values = as_matrix(vectors).astype(np.float64)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(values, np.sqrt((values * values).sum(axis=1)))

    @property
    def units(self) -> np.ndarray:
        """The vectors normalised to unit length."""
        return self.values / self.norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return cosine similarity per index pair. Equal vector pairs give bit-identical results."""
        dot_products = np.empty(len(left))
        batch_size = max(1, _VALUES_PER_BATCH // self.values.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            dot_products[batch] = (
                self.values[left[batch]] * self.values[right[batch]]
            ).sum(axis=1)
        return dot_products / (self.norms[left] * self.norms[right])


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select vec_id and ``vector`` from rows with a non-null id and a finite, nonzero embedding."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    ).selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector dimension (the smallest on ties), or 0 for empty input."""
    counts_df = vectors.groupBy(size("vector").alias("size")).count()
    most_common = counts_df.orderBy(desc("count"), "size").first()
    return most_common["size"] if most_common else 0


def sample_unit_vectors(vectors: DataFrame, total: int, limit: int) -> np.ndarray:
    """Sample and normalise up to ``limit`` of ``total`` vectors, in deterministic hash order."""
    sample = (
        tasks.bounded_sample(vectors, "vec_id", total, limit).select("vector").toArrow()
    )
    return Points.of(sample["vector"].combine_chunks()).units
