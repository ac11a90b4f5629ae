"""Helpers for running vectorised Python in Spark tasks on size-limited Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.arrays import numbers, slices_by_size
from starcast.shipping import ship_library
from starcast.sources import scratch

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Bytes of text processed per call. Small enough for temporary arrays to fit in the CPU cache.
TEXT_BYTES = 2 << 20

# Size limit for Arrow batches sent to Python. The executor and worker each hold several copies.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and cast the named output columns to ``schema``."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            arrays = [
                _as_array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each record batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_bytes: int = TEXT_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches holding about ``text_bytes`` of ``text``, without splitting rows."""
    return map_partitions(
        df, lambda batches: map(func, split_text_batches(batches, text_bytes)), schema
    )


def split_text_batches(batches: Iterable[pa.RecordBatch], text_bytes: int) -> Batches:
    """Split batches after the row at which the cumulative ``text`` size reaches ``text_bytes``."""
    for batch in batches:
        sizes = numbers(pc.binary_length(batch["text"]).fill_null(0))
        yield from (batch[row_slice] for row_slice in slices_by_size(sizes, text_bytes))


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but batches are sorted by a numeric ``key`` and never split a group.

    Each batch holds many small groups to avoid per-group call overhead. Callers must limit group size.
    """
    clustered_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        clustered_df,
        lambda batches: func(_align_batches_to_groups(batches, key)),
        schema,
    )


def group_count(spark: SparkSession, total: int | None, per_group: int) -> int:
    """Return enough groups to average at most ``per_group`` items each and to use every core."""
    return max(
        math.ceil((total or 0) / per_group), spark.sparkContext.defaultParallelism
    )


def bounded_sample(df: DataFrame, key: str, total: int, limit: int) -> DataFrame:
    """Sample up to ``limit`` of ``total`` rows by key hash, prefiltering to reduce data movement."""
    key_hash = pmod(xxhash64(key), lit(1 << 53))
    fraction = min(1.0, (1.1 * limit + 100) / max(total, 1))
    return (
        df.where(key_hash < int(fraction * (1 << 53)))
        .orderBy(key_hash, key)
        .limit(limit)
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes Spark delete shuffle files after each action."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches near ``BATCH_BYTES`` for any row size."""
    return _override_conf(spark, _BATCH_BYTES_CONF, str(BATCH_BYTES))


def run_and_materialize(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job eagerly, keeping only its result in the shared scratch directory."""
    with shuffle_cleanup(spark), limit_batch_bytes(spark):
        return scratch.materialize_and_clean_up(spark, build)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = numbers(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
