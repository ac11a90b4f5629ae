"""Tests for reading raw text files. All input lines are synthetic."""

import gzip

import pytest

from starcast.plans import features, loads, ratings
from starcast.sources import text_files
from starcast.sources.inputs import read_table
from tests.support import (
    settings,
    sql,
    write_lines,
)


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(900)]
    write_lines(tmp_path / "a.txt", lines[:700])
    write_lines(tmp_path / "b.txt", lines[700:710])
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[710:]).encode()))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 999,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_split_conf):
        rows = sorted(
            text_files.read_lines(text_files.scan(spark.read, str(tmp_path))).collect()
        )
    assert [(row.line_no, row.raw_line) for row in rows] == list(
        enumerate(lines, start=1)
    )
    assert [row.line_no for row in rows if row.starts_file] == [1, 701, 711]


def test_csv_skips_headers_and_accepts_two_or_three_columns(spark, tmp_path):
    lines = [
        "any,header",
        "u,b,4.5",
        "",
        "user_id,business_id,stars",
        "u,c",
        '"x,y", b ,four',
    ]
    csv_path = write_lines(tmp_path / "pairs.csv", lines)
    rows = read_table(spark, None, "test_pairs", file=csv_path).collect()
    assert sorted(rows) == [
        (2, "u", "b", 4.5),
        (5, "u", "c", None),
        (6, "x,y", " b ", None),
    ]


def test_nested_and_date_fields_can_be_used_as_features(spark, tmp_path):
    records = [
        '{"business_id": "a", "open_since": "2024-12-31", "extras": {"deck": {"heated": true}}}',
        '{"business_id": "b", "extras": {"deck": null, "twice": 1, "twice": 2}}',
        '{"business_id": "c", "extras": "None"}',
        '{"business_id": "cut',
    ]
    write_lines(tmp_path / "business.json", records)
    write_lines(tmp_path / "tip.json", [])
    write_lines(tmp_path / "photo.json", ['{"business_id": "a"}'] * 2)
    fields = ["open_since", "extras.deck.heated"]
    features_df = features.business_feature_table(spark, str(tmp_path), fields=fields)
    assert features_df.columns[1:3] == ["open_seconds", "extras_deck_heated"]
    assert sorted(features_df.collect()) == [
        ("a", 86_400.0, 1.0, None, 2.0),
        ("b", None, None, None, 2.0),
        ("c", None, None, None, 2.0),
    ]


def test_deliveries_and_feed_load_from_text_files(spark, tmp_path):
    write_lines(
        tmp_path / "deliveries/pairs/monday.csv", ["user_id,business_id", "u,b", "u"]
    )
    write_lines(
        tmp_path / "deliveries/records/user-1.json", ['{"user_id": "u", "fans": "3"}']
    )
    write_lines(tmp_path / "deliveries/records/tip-1.json", ['{"user_id": "other"}'])
    write_lines(tmp_path / "user_feed.txt", ["u"])
    input_dir = str(tmp_path)
    assert sorted(loads.pairs_csv_load(spark, input_dir).collect()) == [
        (2, "monday.csv", "unlabelled", "u", "b", None),
        (3, "monday.csv", "rejected", None, None, None),
    ]
    assert loads.users_json_load(spark, input_dir).select(
        "user_id", "fans"
    ).collect() == [("u", 3.0)]
    draws = ratings.user_feed_sample(spark, input_dir, size=2).collect()
    assert sorted(draws) == [(1, 1, "u"), (2, 1, "u")]


def test_missing_table_error_lists_searched_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"tips\.parquet nor .*tip\.json"):
        read_table(spark, str(tmp_path), "tips")
