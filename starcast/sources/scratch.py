"""Materialize intermediate tables in the shared folder set by ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the planner its true size.
Each application writes these tables to its own folder, which is deleted when it exits.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import cycle
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

_lock = threading.RLock()
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the SparkContext for MLlib if unset.

    Only a local session may omit the setting, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    with _lock:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            folder = files.make_application_folder(
                spark, f"file:{tempfile.gettempdir()}"
            )
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, scoped to the ``short_lived`` block or the application."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so long-running streams don't fill a disk."""
    with files.temporary_path(spark, _get_application_folder(spark), "block") as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch Parquet table and read it back, so they are computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, "table")
    with short_lived(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> DataFrameWithMetrics:
    """Materialize rows and compute the named aggregate metrics in the same pass."""
    return _store_with_metrics(materialize, rows, metrics)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's auto-broadcast join threshold."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


class IterationCheckpointer:
    """Checkpoints the state of each iteration, alternating between two scratch paths.

    A state may depend only on the previous one, because older states are overwritten.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._own_paths = cycle(
            [new_scratch_path(spark, "state"), new_scratch_path(spark, "state")]
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and return it."""
        path = next(self._own_paths)
        rows.write.parquet(path, mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> DataFrameWithMetrics:
        """Checkpoint the next state and compute the named aggregate metrics in the same pass."""
        return _store_with_metrics(self.store, rows, metrics)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_folder = ensure_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_folder)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = files.make_application_folder(
                spark, checkpoint_folder
            )
        return _application_folders[key]


def _store_with_metrics(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict[str, Column]
) -> DataFrameWithMetrics:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_columns)), observation.get
