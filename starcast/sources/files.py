"""File and folder operations on any Hadoop-compatible file system.

Outputs are published by renaming a staging folder, so readers never see partial results. Like
streaming checkpoints, this requires a file system with atomic renames.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    fs, app_folder = _resolve(spark, f"{parent}/starcast-{uuid4().hex}")
    fs.mkdirs(app_folder)
    fs.deleteOnExit(app_folder)
    return fs.makeQualified(app_folder).toString()


@contextmanager
def temporary_path(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    fs, temp_path = _resolve(spark, f"{parent}/{label}-{uuid4().hex}")
    try:
        yield temp_path.toString()
    finally:
        fs.delete(temp_path, True)


@contextmanager
def staged(spark: SparkSession, path: str, *, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging folder to write to, and rename it to ``path`` on success.

    With ``replace``, an existing Spark output at ``path`` is backed up alongside it as
    ``<name>.replaced-<id>`` and restored if the final rename fails. Any other content at
    ``path`` is left untouched and raises an error.
    """
    fs, target = _resolve(spark, path)
    target = fs.makeQualified(target)
    check_output_path(spark, path, replace=replace)
    with temporary_path(spark, target.getParent().toString(), "_draft") as staging_path:
        yield staging_path
        check_output_path(spark, path, replace=replace)
        backup = target.suffix(f".replaced-{uuid4().hex}")
        if fs.exists(target):
            _rename(fs, target, backup)
        try:
            _rename(fs, _resolve(spark, staging_path)[1], target)
        except BaseException:
            if fs.exists(backup) and not fs.exists(target):
                _rename(fs, backup, target)
            raise


def check_output_path(spark: SparkSession, path: str, *, replace: bool = False) -> None:
    """Raise if ``path`` exists. With ``replace``, allow an empty folder or a Spark output."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return
    if not replace:
        raise FileExistsError(f"{path} already exists")
    if not fs.exists(hadoop_path.suffix("/_SUCCESS")) and len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet unless ``path`` already exists, and return the stored table."""
    spark = rows.sparkSession
    if not exists(spark, path):
        with staged(spark, path) as staging_path:
            rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet, replacing any previous output, and return the stored table."""
    spark = rows.sparkSession
    with staged(spark, path, replace=True) as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(system: JavaObject, source: JavaObject, target: JavaObject) -> None:
    if not system.rename(source, target):
        raise OSError(f"could not rename {source} to {target}")
