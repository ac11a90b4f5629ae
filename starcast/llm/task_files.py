"""Byte-range reads and file writes for Spark tasks, on any filesystem that Arrow supports."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starcast.sources import files

MANIFEST = "_manifest"


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` of non-hidden, non-empty files matching a glob pattern."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return listing.select("path", "length")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def part_name(file_index: int, extension: str) -> str:
    """Return the name of the current task's n-th part file. It is stable across task retries."""
    return f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}{extension}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed tasks expose no partial file."""
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")


def write_with_manifest(
    spark: SparkSession, folder: str, write: Callable[[str], DataFrame]
) -> DataFrame:
    """Create ``folder`` by running ``write`` against a staging directory.

    ``write`` returns a DataFrame that writes the files when evaluated and whose rows describe them.
    These rows are saved in the folder as its manifest and returned.
    """
    with files.staged(spark, folder) as staging_dir:
        manifest = write(staging_dir)
        manifest.write.parquet(f"{staging_dir}/{MANIFEST}/rows")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}/rows")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )
