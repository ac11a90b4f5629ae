"""Readers for CSV, JSON Lines and plain text inputs.

Deduplication keeps the last line per id, so it needs line numbers, which Spark's readers lack.
``line_no`` starts at 1 and continues across files in name order, regardless of input splits. The
readers take the output of ``scan``. Streaming input is numbered only within a micro-batch.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StructField, StructType

from starcast.functions import json_values
from starcast.sources.scratch import materialize

PAIR_HEADER = "user_id,business_id"
RATING_HEADER = "user_id,business_id,stars"
RATING_FIELDS = "user_id string, business_id string, stars double"

# RFC 4180 quoting. With a null marker that matches no id, an empty field is null but "" is not.
CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\0"}

# A line is identified by its input split and its sequential position within that split.
_SPLIT_KEY = ["file_path", "file_block_start"]
_POSITION_KEY = [*_SPLIT_KEY, "scan_position"]


def scan(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as one row per line, with file and input split metadata."""
    return reader.text(path).select(
        *(f"_metadata.{name}" for name in (*_SPLIT_KEY, "file_name")),
        col("value").alias("raw_line"),
    )


def read_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_no``, ``file_name``, ``raw_line`` and ``starts_file`` for each line."""
    return _with_line_numbers(_with_scan_position(lines)).select(
        "line_no", "file_name", "raw_line", "starts_file"
    )


def read_rating_csv(lines: DataFrame) -> DataFrame:
    """Parse ratings or pairs to score, adding ``line_no``. Missing or malformed stars are null.

    Skips each file's first line as its header, as well as blank lines and repeated headers.
    """
    line = col("raw_line")
    is_data = ~line.isin("", PAIR_HEADER, RATING_HEADER)
    fields = when(is_data, from_csv(line, RATING_FIELDS, CSV_READ_OPTIONS))
    return (
        _with_line_numbers(
            _with_scan_position(lines).select(*_POSITION_KEY, fields.alias("fields"))
        )
        .filter("fields IS NOT NULL AND NOT starts_file")
        .select("line_no", "fields.*")
    )


def read_json_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse JSON lines into the fields of ``schema``, adding ``line_no`` if it is one of them.

    Numeric fields are parsed as doubles, even when quoted. A malformed line yields a row of nulls.
    """
    fields = StructType([field for field in schema if field.name != "line_no"])
    records = with_json_record(
        _with_scan_position(lines), list(_leaf_paths(fields))
    ).select(
        *_POSITION_KEY,
        expr("trim(raw_line) = '' AS is_blank"),
        *map(_extract_typed_field, fields),
    )
    if "line_no" in schema.names:
        records = _with_line_numbers(records)
    return records.filter("NOT is_blank").select(schema.names)


def with_json_record(lines: DataFrame, paths: Collection[str]) -> DataFrame:
    """Parse the dotted paths of ``raw_line`` into ``record``; null unless it is one JSON object."""
    line = col("raw_line")
    # Without the explode, Spark would re-parse the line for every reference in a downstream filter.
    parsed_once = explode(array(json_values.parse_line(line, paths)))
    return (
        lines.withColumn("parsed", parsed_once)
        .withColumn(
            "record", json_values.extract_single_object(col("parsed"), line, paths)
        )
        .drop("parsed")
    )


def _with_scan_position(lines: DataFrame) -> DataFrame:
    position = lit(0) if lines.isStreaming else monotonically_increasing_id()
    return lines.withColumn("scan_position", position)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``starts_file`` to a DataFrame with one row per line.

    The rows are materialized first, because a second scan might split the files differently. Only
    the split summary, roughly one row per 128 MB, is sorted.
    """
    if lines.isStreaming:
        return lines.selectExpr("*", "bigint(NULL) AS line_no", "false AS starts_file")
    rows = materialize(lines)
    splits = materialize(
        rows.groupBy(_SPLIT_KEY)
        .agg(
            F.min("scan_position").alias("split_start"), count("*").alias("split_lines")
        )
        .withColumn(
            "lines_so_far", F.sum("split_lines").over(Window.orderBy(*_SPLIT_KEY))
        )
    )
    return rows.join(splits, _SPLIT_KEY).selectExpr(
        "*",
        "lines_so_far - split_lines + scan_position - split_start + 1 AS line_no",
        "file_block_start = 0 AND scan_position = split_start AS starts_file",
    )


def _leaf_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in _leaf_paths(field.dataType))
        else:
            yield field.name


def _extract_typed_field(field: StructField, parent: str = "") -> Column:
    path = parent + field.name
    if isinstance(field.dataType, StructType):
        children = (_extract_typed_field(child, f"{path}.") for child in field.dataType)
        return struct(*children).alias(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    convert = json_values.json_number if is_numeric else json_values.json_text
    return convert(json_values.get_path(col("record"), path)).alias(field.name)
