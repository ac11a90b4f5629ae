"""Distribute this library to executors so that Spark tasks can import it."""

import io
import threading
import zipfile
from importlib.resources import files as package_files
from weakref import WeakSet

from pyspark.sql import SparkSession

from starcast.sources import files, scratch

_lock = threading.Lock()
_shipped_contexts: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip, once per SparkContext, so executors need not install it."""
    context = spark.sparkContext
    with _lock:
        if context in _shipped_contexts:
            return
        folder = files.make_application_folder(
            spark, scratch.ensure_checkpoint_folder(spark)
        )
        files.write_bytes(spark, f"{folder}/starcast-library.zip", _zip_library())
        context.addPyFile(f"{folder}/starcast-library.zip")
        _shipped_contexts.add(context)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        stack = [("starcast", package_files("starcast"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
