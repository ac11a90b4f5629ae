"""Test helpers for writing input datasets and comparing results."""

import json
import math
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.concurrency import run_concurrently
from starcast.operators.boosting import BoostingSettings
from starcast.plans.ratings_sql import RATINGS_LATEST

# A few shallow trees, for tests that do not depend on model accuracy.
FAST_SETTINGS = BoostingSettings(rounds=3, max_depth=2, learning_rate=0.5)

# Disable automatic broadcast joins so that small tables are joined like large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}

_TEXT = pa.string()
_COUNT = pa.int64()
_REAL = pa.float64()
_RATING_SCHEMA = {
    "line_no": _COUNT,
    "user_id": _TEXT,
    "business_id": _TEXT,
    "stars": _REAL,
}
_LINE_SCHEMA = {"line_no": _COUNT, "file_name": _TEXT, "raw_line": _TEXT}
_ATTRIBUTES_TYPE = pa.struct(
    {
        **dict.fromkeys(("price_range", "takes_cards", "takeout", "wifi"), _TEXT),
        "parking": pa.struct({"lot": _TEXT, "street": _TEXT}),
    }
)

TABLE_SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "test_pairs": _RATING_SCHEMA,
    "user_profiles": {
        "line_no": _COUNT,
        "user_id": _TEXT,
        "average_stars": _REAL,
        "review_count": _COUNT,
        "fans": _COUNT,
        "member_since": _TEXT,
    },
    "businesses": {
        "line_no": _COUNT,
        "business_id": _TEXT,
        "stars": _REAL,
        "review_count": _COUNT,
        "attributes": _ATTRIBUTES_TYPE,
    },
    "reviews": {
        "user_id": _TEXT,
        "business_id": _TEXT,
        **dict.fromkeys(("useful", "funny", "cool"), _COUNT),
    },
    "tips": {"user_id": _TEXT, "business_id": _TEXT},
    "photos": {"business_id": _TEXT},
    "user_feed": {"line_no": _COUNT, "user_id": _TEXT, "seen_at": pa.timestamp("us")},
    "rating_lines": _LINE_SCHEMA,
    "pair_lines": _LINE_SCHEMA,
    "json_lines": {"line_no": _COUNT, "kind": _TEXT, "raw_line": _TEXT},
}

_JSON_FILES = {
    "user_profiles": "user.json",
    "businesses": "business.json",
    "reviews": "review.json",
    "tips": "tip.json",
    "photos": "photo.json",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def numbered(rows, start=1):
    """Prepend a line number to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start)]


def write_input_tables(path, **tables):
    """Write all input tables from tuples in ``TABLE_SCHEMAS`` order. Omitted tables are empty."""
    Path(path).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def write_raw_input_tables(path, source_dir):
    """Write the tables in ``source_dir`` in their raw CSV and JSON Lines formats."""
    path = Path(path)
    path.mkdir(parents=True, exist_ok=True)
    for name, file_name in (
        ("ratings", "ratings.csv"),
        ("test_pairs", "test_pairs.csv"),
    ):
        rows = sql(
            source_dir,
            f"SELECT user_id, business_id, stars FROM {name} ORDER BY line_no",
        )
        lines = [
            "user_id,business_id,stars",
            *(",".join(map(_format_csv_field, row)) for row in rows),
        ]
        write_lines(path / file_name, lines)
    for name, file_name in _JSON_FILES.items():
        records = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        records.sort(key=lambda record: record.pop("line_no", 0))
        write_lines(
            path / file_name, (json.dumps(record, default=str) for record in records)
        )
    return str(path)


def write_lines(path, lines):
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def create_input_df(spark, table_name, rows):
    """Create an input DataFrame from tuples in ``TABLE_SCHEMAS`` column order."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_arrow_table(table_name, rows):
    """Create an Arrow input table from tuples in ``TABLE_SCHEMAS`` column order."""
    columns = TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def read_input_tables(input_dir):
    """Read all input tables in the format that ``write_input_tables`` accepts."""
    return {
        name: sql(input_dir, f"SELECT {', '.join(TABLE_SCHEMAS[name])} FROM {name}")
        for name in TABLE_SCHEMAS
    }


def for_each(spark, func, values):
    """Apply ``func`` to all values concurrently, since small Spark jobs mostly wait."""
    return run_concurrently(spark, (partial(func, value) for value in values))


def sql(input_dir, query):
    """Run a DuckDB query against the tables in ``input_dir`` and return its rows."""
    with _create_database(input_dir) as conn:
        return conn.execute(query).fetchall()


def assert_matches_sql(result_df, input_dir, query):
    """Assert that column names, types and rows match the DuckDB query result."""
    with _create_database(input_dir) as conn:
        expected_schema = conn.sql(f"DESCRIBE {query}").fetchall()
    assert result_df.dtypes == [
        (name, _SPARK_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(result_df.collect(), sql(input_dir, query))


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            _is_close(x, y, tolerance) for x, y in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def compute_test_rmse(input_dir, predictions):
    """Compute the RMSE of predictions, keyed by line number, against the valid test labels."""
    labels = sql(
        input_dir, "SELECT line_no, stars FROM test_pairs WHERE stars BETWEEN 1 AND 5"
    )
    return math.sqrt(
        fmean((predictions[line_no] - stars) ** 2 for line_no, stars in labels)
    )


def compute_relative_rmse(input_dir, predictions):
    """Compute the test RMSE relative to a baseline that predicts the mean training rating."""
    [(mean,)] = sql(
        input_dir, "SELECT avg(stars) FROM ratings WHERE stars BETWEEN 1 AND 5"
    )
    baseline_rmse = compute_test_rmse(input_dir, dict.fromkeys(predictions, mean))
    return compute_test_rmse(input_dir, predictions) / baseline_rmse


def collect_by_line_number(df, column="prediction"):
    """Collect a column into a dict keyed by line number, asserting that the keys are unique."""
    rows = df.select("line_no", column).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(monkeypatch, owner, name, after_calls=0):
    """Patch a function to fail after ``after_calls`` calls and assert that the block raises."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_modification_times(directory):
    """Return the mtime of each file under ``directory``, to detect rewrites of completed output."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_latest_ratings(input_dir):
    """Return the latest rating for each (user, business) pair."""
    rows = sql(input_dir, RATINGS_LATEST)
    return {(user, business): stars for user, business, stars, *_ in rows}


def _format_csv_field(value):
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"' if not value.isalnum() else value
    return "" if value is None else str(value)


def _create_database(input_dir):
    conn = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        if path.stem in TABLE_SCHEMAS:
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return conn


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(x, y, tolerance):
    if isinstance(x, float) and isinstance(y, (int, float)):
        both_nan = math.isnan(x) and math.isnan(y)
        return both_nan or math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance)
    return x == y
