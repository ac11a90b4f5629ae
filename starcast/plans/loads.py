"""Ingestion jobs that parse raw text into typed tables.

Each job writes valid lines to ``<output>/table=<name>`` and rejected lines to
``<output>/table=quarantine``. Quarantined rows retain their line number and raw text, with the
rejection reason in ``status``. The job returns the status and typed fields of every line, read
back from the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from starcast.sources import deliveries
from starcast.sources.inputs import read_table
from starcast.sources.scratch import new_scratch_path

_CSV_REPORT_COLUMNS = [
    "line_no",
    "file_name",
    "status",
    "user_id",
    "business_id",
    "stars",
]


def ratings_csv_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load ratings CSV files, routing headers and invalid lines to separate tables."""
    parsed = deliveries.parse_rating_lines(read_table(spark, folder, "rating_lines"))
    target_table = expr(
        "CASE status WHEN 'ok' THEN 'ratings' WHEN 'header' THEN 'headers' END"
    )
    return _route_lines(parsed, target_table, output).select(_CSV_REPORT_COLUMNS)


def pairs_csv_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load CSV files of user-business pairs to score, keeping labels where present."""
    parsed = deliveries.parse_pair_lines(read_table(spark, folder, "pair_lines"))
    target_table = when(col("status") != "rejected", "pairs")
    return _route_lines(parsed, target_table, output).select(_CSV_REPORT_COLUMNS)


def users_json_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load user JSON records, extracting profile statistics and the membership date."""
    return _load_records(spark, folder, "user", "users", output)


def businesses_json_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load business JSON records, flattening nested attributes into numeric columns."""
    return _load_records(spark, folder, "business", "businesses", output)


def reviews_json_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load review JSON records, extracting the business ID and vote counts."""
    return _load_records(spark, folder, "review", "reviews", output)


def tips_photos_json_load(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load tips and photos into separate tables with the IDs needed for count features."""
    lines = read_table(spark, folder, "json_lines")
    tips, photos = (
        deliveries.parse_json_lines(lines, kind) for kind in ("tip", "photo")
    )
    target_table = expr(
        "CASE WHEN status = 'ok' THEN if(kind = 'tip', 'tips', 'photos') END"
    )
    routed = _route_lines(
        tips.unionByName(photos, allowMissingColumns=True), target_table, output
    )
    return routed.select("line_no", "kind", "status", "user_id", "business_id")


def _load_records(
    spark: SparkSession, folder: str, kind: str, table_name: str, output: str | None
) -> DataFrame:
    parsed = deliveries.parse_json_lines(
        read_table(spark, folder, "json_lines"), kind
    ).drop("kind")
    return _route_lines(parsed, when(col("status") == "ok", table_name), output).drop(
        "raw_line", "table"
    )


def _route_lines(
    parsed: DataFrame, target_table: Column, output: str | None
) -> DataFrame:
    return deliveries.route_lines(
        parsed, target_table, output or new_scratch_path(parsed.sparkSession, "load")
    )
