"""Tests for the typed tables and quarantine table written by the load jobs."""

import pytest

from starcast.plans import loads, loads_sql
from tests.support import assert_same_rows, numbered, sql, write_input_tables


@pytest.mark.parametrize(
    "job, statement, source, tables",
    [
        (
            loads.ratings_csv_load,
            loads_sql.RATINGS_CSV_LOAD,
            "rating_lines",
            ["ratings"],
        ),
        (loads.pairs_csv_load, loads_sql.PAIRS_CSV_LOAD, "pair_lines", ["pairs"]),
        (loads.users_json_load, loads_sql.USERS_JSON_LOAD, "json_lines", ["users"]),
        (
            loads.businesses_json_load,
            loads_sql.BUSINESSES_JSON_LOAD,
            "json_lines",
            ["businesses"],
        ),
        (
            loads.reviews_json_load,
            loads_sql.REVIEWS_JSON_LOAD,
            "json_lines",
            ["reviews"],
        ),
        (
            loads.tips_photos_json_load,
            loads_sql.TIPS_PHOTOS_JSON_LOAD,
            "json_lines",
            ["tips", "photos"],
        ),
    ],
    ids=["ratings", "pairs", "users", "businesses", "reviews", "tips_and_photos"],
)
def test_every_line_is_loaded_or_quarantined(
    spark, odd, tmp_path, job, statement, source, tables
):
    job(spark, odd, output=f"{tmp_path}/loaded")
    from_clause = f"FROM ({statement}) JOIN {source} USING (line_no)"
    is_accepted = "status IN ('ok', 'labelled', 'unlabelled')"

    loaded_df = spark.read.parquet(
        *(f"{tmp_path}/loaded/table={name}" for name in tables)
    )
    assert_same_rows(
        loaded_df.select("line_no").collect(),
        sql(odd, f"SELECT line_no {from_clause} WHERE {is_accepted}"),
    )

    quarantine_df = spark.read.parquet(f"{tmp_path}/loaded/table=quarantine")
    rejected_sql = f"{from_clause} WHERE NOT {is_accepted} AND status != 'header'"
    assert_same_rows(
        quarantine_df.select("line_no", "status", "raw_line").collect(),
        sql(odd, f"SELECT line_no, status, raw_line {rejected_sql}"),
    )


def test_attributes_make_line_malformed_only_on_syntax_errors(spark, tmp_path):
    # Synthetic attributes; the last three are intentionally malformed.
    cases = {
        '{"wifi": "a", "wifi": "b", "price_range": "2"}': ("ok", 2.0),
        '{"parking": "none", "price_range": 3}': ("ok", 3.0),
        '{"parking": [{"lot": 1}], "price_range": true}': ("ok", 1.0),
        '"{\\"price_range\\": 2}"': ("ok", None),
        '""': ("ok", None),
        '[{"price_range": 2}]': ("ok", None),
        '{"parking": 7, "wifi": nope, "price_range": 2}': ("malformed", None),
        '{"price_range": 2,}': ("malformed", None),
        '{"price_range": "\\q"}': ("malformed", None),
    }
    lines = [
        ("business", f'{{"attributes": {text}, "business_id": "b"}}') for text in cases
    ]
    loaded_df = loads.businesses_json_load(
        spark, write_input_tables(tmp_path, json_lines=numbered(lines))
    )
    assert sorted(
        loaded_df.select("line_no", "status", "price_range").collect()
    ) == numbered(cases.values())
