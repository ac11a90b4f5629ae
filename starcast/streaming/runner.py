"""Run streaming queries with exactly-once semantics.

Spark's checkpoint records each micro-batch's input and replays the last batch on restart. The sinks
are idempotent: each commits a batch by id in one atomic rename and skips ids already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starcast.sources import files
from starcast.sources.inputs import TableStream
from starcast.sources.scratch import new_scratch_path, short_lived
from starcast.sources.store import Commit, Table, TableStore

BatchHandler = Callable[[DataFrame, Commit], None]


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    ``state`` is the checkpoint and output folder; without it, both are deleted on application exit.
    With a trigger ``interval`` such as "1 minute", the job polls for new files until it is stopped.
    """

    state: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None


ONE_OFF = StreamOptions()


class StreamRun:
    """One run of a streaming job over an input folder."""

    def __init__(
        self, spark: SparkSession, folder: str, options: StreamOptions
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._options = options
        self.state = options.state or new_scratch_path(spark, "stream")
        self.store = TableStore(spark, f"{self.state}/tables")

    def source(self, table: str) -> TableStream:
        """Open the named input table as a stream. Raises if it is missing from the input folder."""
        return TableStream.open(
            self._spark, self._folder, table, self._options.files_per_batch
        )

    def commit_batches(self, source: TableStream, handler: BatchHandler) -> None:
        """Commit one store version per batch using ``handler``. Version 0 is the initial state."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if self.store.version() <= batch_id:
                with short_lived(self._spark), self.store.commit(
                    batch_id + 1
                ) as commit:
                    handler(source.rows_of(batch, batch_id), commit)

        self._run(source.arrivals, write_batch, "append")

    def commit_changes(self, aggregates: DataFrame, handler: BatchHandler) -> None:
        """Like ``commit_batches``, but pass ``handler`` the aggregate rows each batch updated."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if self.store.version() > batch_id:
                # A replayed batch must still be computed, or the aggregation would lose its state.
                batch.write.format("noop").mode("append").save()
                return
            with short_lived(self._spark), self.store.commit(batch_id + 1) as commit:
                handler(batch, commit)

        self._run(aggregates, write_batch, "update")

    def keep_current(self, aggregates: DataFrame, table: Table) -> DataFrame:
        """Upsert the rows of a streaming aggregation as they change, and return the table."""
        self.commit_changes(aggregates, lambda rows, commit: commit.upsert(table, rows))
        return self.store.read(table)

    def append_batches(
        self,
        source: TableStream,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Write each transformed batch to ``<state>/output/batch-<n>`` and return all output."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived(self._spark):
                rows = transform(source.rows_of(batch, batch_id))
                files.write_once(rows, f"{self.state}/output/batch-{batch_id:012d}")

        self._run(source.arrivals, write_batch, "append")
        batch_paths = files.glob_paths(self._spark, f"{self.state}/output/batch-*")
        return self._spark.read.schema(schema).parquet(*batch_paths)

    def _run(
        self, stream: DataFrame, sink: Callable[[DataFrame, int], None], mode: str
    ) -> None:
        interval = self._options.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(sink)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.state}/checkpoint")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
