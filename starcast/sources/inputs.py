"""Schemas and readers for all input tables, stored as typed Parquet or as raw text files."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from starcast.sources import files, text_files

TextReader = Callable[[DataFrame, StructType], DataFrame]

# Size of the line number range reserved for each micro-batch of a text stream.
MAX_LINES_PER_BATCH = 1 << 40


@dataclass(frozen=True)
class InputTable:
    """An input table's schema (the columns jobs use), text file glob and text reader."""

    schema: str
    text_pattern: str
    read_text: TextReader


def _read_rating_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    return text_files.read_rating_csv(lines).select(schema.names)


def _read_feed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    return (
        text_files.read_lines(lines).withColumnRenamed("raw_line", "user_id").to(schema)
    )


def _read_delivered_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    kind = regexp_extract("file_name", "^(user|business|review|tip|photo)", 1)
    return text_files.read_lines(lines).withColumn("kind", kind).select(schema.names)


_RATINGS_SCHEMA = f"line_no bigint, {text_files.RATING_FIELDS}"
_CSV_LINES_SCHEMA = "line_no bigint, file_name string, raw_line string"

TABLES = {
    "ratings": InputTable(_RATINGS_SCHEMA, "{ratings,*train}.csv*", _read_rating_csv),
    "test_pairs": InputTable(_RATINGS_SCHEMA, "test_pairs.csv*", _read_rating_csv),
    "user_profiles": InputTable(
        "line_no bigint, user_id string, average_stars double, review_count bigint, fans bigint,"
        " member_since string",
        "user.json*",
        text_files.read_json_records,
    ),
    "businesses": InputTable(
        "line_no bigint, business_id string, stars double, review_count bigint, attributes"
        " struct<price_range: string, takes_cards: string, takeout: string, wifi: string,"
        " parking: struct<lot: string, street: string>>",
        "business.json*",
        text_files.read_json_records,
    ),
    "reviews": InputTable(
        "user_id string, business_id string, useful bigint, funny bigint, cool bigint",
        "{review,review_train}.json*",
        text_files.read_json_records,
    ),
    "tips": InputTable(
        "user_id string, business_id string", "tip.json*", text_files.read_json_records
    ),
    "photos": InputTable(
        "business_id string", "photo.json*", text_files.read_json_records
    ),
    "user_feed": InputTable(
        "line_no bigint, user_id string, seen_at timestamp_ntz",
        "user_feed.txt*",
        _read_feed_lines,
    ),
    "rating_lines": InputTable(
        _CSV_LINES_SCHEMA, "deliveries/ratings", _read_delivered_lines
    ),
    "pair_lines": InputTable(
        _CSV_LINES_SCHEMA, "deliveries/pairs", _read_delivered_lines
    ),
    "json_lines": InputTable(
        "line_no bigint, kind string, raw_line string",
        "deliveries/records",
        _read_delivered_lines,
    ),
}


def read_table(
    spark: SparkSession,
    folder: str | None,
    name: str,
    *,
    file: str | None = None,
    fields: Iterable[str] = (),
) -> DataFrame:
    """Read one of ``TABLES`` from ``file`` if given, else from the folder's Parquet or text files.

    ``fields`` are dotted paths that the caller needs, which may extend the declared schema.
    """
    table = TABLES[name]
    base_schema = schema = StructType.fromDDL(table.schema)
    for field in fields:
        schema = _with_text_field(schema, field.split("."))
    path = file
    if not path:
        pattern, matches = _locate_table(spark, folder, name)
        path = matches[0] if len(matches) == 1 else pattern
    if not path.rstrip("/").endswith(".parquet"):
        return table.read_text(text_files.scan(spark.read, path), schema)
    return (
        spark.read.schema(base_schema) if schema == base_schema else spark.read
    ).parquet(path)


@dataclass(frozen=True)
class TableStream:
    """A streaming file source for one of ``TABLES``, in Parquet or text format."""

    name: str
    arrivals: DataFrame
    is_text: bool

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        name: str,
        files_per_batch: int | None = None,
    ) -> "TableStream":
        """Open a table as a stream. It must exist in either format; an empty folder is enough."""
        pattern, _ = _locate_table(spark, folder, name)
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not pattern.endswith(".parquet"):
            return cls(name, text_files.scan(reader, pattern), True)
        # File streams require a folder or a glob; using a glob also supports single-file tables.
        stream = reader.schema(TABLES[name].schema).parquet(
            f"{folder}/{{{name}.parquet}}"
        )
        return cls(name, stream, False)

    def rows(self) -> DataFrame:
        """Return the table as a streaming DataFrame. For text input, ``line_no`` is null."""
        return self._typed(self.arrivals)

    def rows_of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Parse a micro-batch of ``arrivals``. Text line numbers increase across batches."""
        rows = self._typed(batch)
        if self.is_text and "line_no" in rows.columns:
            return rows.withColumn(
                "line_no", col("line_no") + batch_id * MAX_LINES_PER_BATCH
            )
        return rows

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        table = TABLES[self.name]
        schema = StructType.fromDDL(table.schema)
        return table.read_text(raw_df, schema) if self.is_text else raw_df


def _locate_table(
    spark: SparkSession, folder: str | None, name: str
) -> tuple[str, list[str]]:
    """Return a table's glob pattern and matching paths, preferring Parquet over text."""
    if folder is None:
        raise ValueError(f"give an input folder or a file for {name}")
    candidates = [f"{folder}/{name}.parquet", f"{folder}/{TABLES[name].text_pattern}"]
    for pattern in candidates:
        if matches := files.glob_paths(spark, pattern):
            return pattern, matches
    raise FileNotFoundError(f"found neither {' nor '.join(candidates)}")


def _with_text_field(schema: StructType, path: list[str]) -> StructType:
    """Return the schema with a string field added at ``path``, unless that field exists."""
    name, *subpath = path
    types = {field.name: field.dataType for field in schema}
    if subpath:
        parent = types.get(name, StructType())
        if not isinstance(parent, StructType):
            raise ValueError(f"{name} has no nested fields")
        types[name] = _with_text_field(parent, subpath)
    else:
        types.setdefault(name, StringType())
    return StructType([StructField(*field) for field in types.items()])
