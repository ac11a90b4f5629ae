"""Helpers for joining decisions back to their documents while preserving all other columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

# The join key includes a text hash so a decision is not applied to different text with the same id.
KEY_COLUMNS = ["doc_id", "version"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join key and text of documents with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(*_key_columns(), "text")


def join_decisions(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Left join decisions to documents by key, packing all non-text columns into a ``row`` struct."""
    row = struct("*").dropFields("text").alias("row")
    return docs.select(*_key_columns(), "text", row).join(
        decisions_df, KEY_COLUMNS, "left"
    )


def apply_changes(
    docs: DataFrame, joined_df: DataFrame, changes: Mapping[str, Column]
) -> DataFrame:
    """Restore the ``docs`` columns from ``join_decisions`` output, overlaid with ``changes``."""
    columns = {name: col("row")[name] for name in docs.columns} | dict(changes)
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def _key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash("text").alias("version")]
