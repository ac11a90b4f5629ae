"""Tests for web archives: round trips, third-party archives and corrupt input."""

import gzip
import json
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest

from starcast.llm import queries, queries_sql, warc_records, zip_directory
from starcast.llm.archive_reader import Archives, describe_pages
from starcast.llm.archive_writer import write_archives
from tests.llm.corpus import assert_matches_corpus_sql, generate_text, table
from tests.support import assert_same_rows

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}


def write_synthetic_archive(
    path, index_name, index_compression, warc_compression=zipfile.ZIP_STORED
):
    """Write an archive with a plain and a gzipped WARC member and return its payloads by URL."""
    payloads = {}
    index_lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as archive:
        for name, compress in (
            ("plain.warc", bytes),
            ("packed.warc.gz", gzip.compress),
        ):
            content = b""
            for i in range(30):
                url, payload = (
                    f"http://example.com/{name}/{i}",
                    generate_text(i, i).encode(),
                )
                header = (
                    f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\n"
                )
                header += f"Content-Length: {len(payload)}\r\n\r\n"
                record = compress(header.encode() + payload + b"\r\n\r\n")
                entry = {"url": url, "offset": str(len(content)), "length": len(record)}
                index_lines.append(
                    f"key 20200101000000 {json.dumps(entry | {'filename': name})}"
                )
                payloads[url], content = payload, content + record
            archive.writestr(f"archive/{name}", content, warc_compression)
        index = "\n".join(index_lines).encode()
        if index_name.endswith(".gz"):
            index = gzip.compress(index[:500]) + gzip.compress(index[500:])
        archive.writestr(f"indexes/{index_name}", index, index_compression)
    return payloads


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    # The third payload mimics WARC record framing.
    large = "é" * 50
    small = "x" * 99
    warc_like = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
    rows = [
        (5, "http://example.com/a b\r\nWARC-Type: forged", large, 2),
        (2, None, large, None),
        (2, None, large, None),
        (7, "", large, 2),
        (7, "", large, 2),
        (None, "http://example.com/", large, None),
        (10, "http://example.com/small", small, None),
        (11, "http://example.com/small", small, None),
        (12, "http://example.com/null", None, None),
        (13, "http://example.com/empty", "", None),
        (14, "http://例え.example/", warc_like, None),
        (15, "http://example.com/long", generate_text(0, 300_000), None),
        *((100 + n, f"http://example.com/{n}", warc_like, 14) for n in range(40)),
    ]
    archive_dir = f"{tmp_path}/archives"
    written_archives = write_archives(
        table(spark, rows, PAGE_SCHEMA), archive_dir, archive_records=10
    ).collect()
    assert max(row.records for row in written_archives) == 10

    expected = []
    for page_id, _, html, refers_to in rows:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), record_type, refers_to)
        )
    records_df = Archives(spark, archive_dir).records(range_bytes=300)
    assert_same_rows(describe_pages(records_df).collect(), expected)

    with zipfile.ZipFile(f"{archive_dir}/{written_archives[0].archive}") as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"][7:]
                == sha256(archive.read(resource["path"])).hexdigest()
            )


def test_archive_round_trip_matches_sql(spark, medium):
    result_df = queries.archive_round_trip(spark, medium)
    assert_matches_corpus_sql(
        result_df, medium, "pages", queries_sql.ARCHIVE_ROUND_TRIP
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/archives").collect()
        == []
    )
    assert (
        describe_pages(Archives(spark, f"{tmp_path}/archives").records()).collect()
        == []
    )


def test_reader_supports_all_index_formats_and_filtered_reads(spark, tmp_path):
    write_synthetic_archive(tmp_path / "a.wacz", "index.cdx.gz", zipfile.ZIP_STORED)
    write_synthetic_archive(tmp_path / "b.zip", "index.cdxj", zipfile.ZIP_DEFLATED)
    payloads = write_synthetic_archive(
        tmp_path / "c.wacz", "index.cdxj", zipfile.ZIP_STORED
    )
    archives = Archives(spark, str(tmp_path))
    assert_same_rows(
        archives.records().select("url", "payload").collect(), [*payloads.items()] * 3
    )

    filtered_index_df = archives.index().filter(
        "url LIKE '%7' AND archive LIKE '%a.wacz'"
    )
    expected = [item for item in payloads.items() if item[0].endswith("7")]
    assert_same_rows(
        archives.records(filtered_index_df).select("url", "payload").collect(), expected
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_all_members(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    contents = {
        "empty": b"",
        "süß.txt": b"x" * 3_000_000,
        "a": b"abc",
        "b/c": b"PK\x05\x06" * 20,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment, which is no directory"
        for i, (name, content) in enumerate(contents.items()):
            archive.writestr(name, content, zipfile.ZIP_DEFLATED if i == 1 else None)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(f"{tmp_path}/a.zip") as file:
        members = zip_directory.members(file)
        assert {
            member.name: b"".join(zip_directory.read_member(file, member))
            for member in members
        } == contents


def test_rejects_archives_that_do_not_support_range_reads(spark, tmp_path):
    write_synthetic_archive(
        tmp_path / "deflated.wacz", "index.cdxj", None, zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="deflated.wacz has no stored member"):
        Archives(spark, str(tmp_path)).records().collect()
    (tmp_path / "cut.zip").write_bytes((tmp_path / "deflated.wacz").read_bytes()[:-30])
    with pytest.raises(Exception, match="cut.zip: no ZIP directory"):
        Archives(spark, str(tmp_path), "*.zip")


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "stored",
    [
        b"",
        b"\x1f\x8bcut",
        b"HTTP/1.1\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab",
    ],
)
def test_rejects_corrupt_records(stored):
    with pytest.raises(ValueError):
        warc_records.parse(stored)
