"""Write web pages to ZIP-packaged WARC archives using the WACZ layout."""

import hashlib
import json
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, sha2

from starcast.llm import task_files, tasks, warc_records
from starcast.llm.tasks import Batches, Columns
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
ARCHIVE_RECORDS = 100_000
UNKNOWN_DATE = datetime(1980, 1, 1, tzinfo=timezone.utc)
UNKNOWN_URL = "about:invalid"

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_records: int = ARCHIVE_RECORDS,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page (page_id, url, html) to archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response and the rest as revisits that reference it. Returns a manifest of
    ``archive`` names and their ``records`` counts.

    Null html becomes an empty payload, and a null or empty url becomes ``about:invalid``. A page
    with a null ID is written as a response and never referenced. Duplicate rows are all written,
    with the same record ID. Extra columns are ignored. Empty input produces a folder with no
    archives.
    """
    spark = pages_df.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    revisits_df = tasks.run_and_materialize(
        spark, lambda: _find_revisits(captures_df, min_revisit_bytes)
    )
    # Sort so that task retries write identical archives.
    records_df = captures_df.join(
        revisits_df, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest")

    def write(staging_dir: str) -> DataFrame:
        captured_utc = captured_at.astimezone(timezone.utc)
        writer = partial(
            _write_partition, staging_dir, captured_utc, archive_records, gzip_level
        )
        return tasks.map_partitions(records_df, writer, "archive string, records long")

    with tasks.shuffle_cleanup(spark):
        return task_files.write_with_manifest(spark, folder, write)


def _find_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    eligible_df = captures_df.filter(octet_length("payload") >= min_bytes)
    digests_df = materialize(eligible_df.select("page_id", "digest"))
    duplicates_df = (
        digests_df.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    return (
        skew_safe_join(digests_df, duplicates_df, "digest", "inner")
        .filter("page_id > refers_to")
        .distinct()
    )


def _write_partition(
    folder: str, moment: datetime, archive_records: int, level: int, batches: Batches
) -> Iterator[Columns]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch[start : start + 256].to_pylist()
    )
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    for part_number, first_page in enumerate(pages):
        name, index = task_files.part_name(part_number, ".wacz"), []

        def iter_records(offset: int = 0) -> Iterator[bytes]:
            for page in chain([first_page], pages):
                url = warc_records.escape_url(page["url"] or UNKNOWN_URL)
                record = _build_record(page, url, date, level)
                index.append(_index_line(page, url, timestamp, offset, len(record)))
                offset += len(record)
                yield record
                if len(index) == archive_records:
                    return

        with task_files.new_file(folder, name) as file, zipfile.ZipFile(
            file, "w"
        ) as archive:
            resources = [_add_member(archive, f"archive/{_WARC_NAME}", iter_records())]
            resources.append(
                _add_member(archive, "indexes/index.cdxj", iter(sorted(index)))
            )
            package = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(
                archive, "datapackage.json", iter([json.dumps(package).encode()])
            )
        yield {"archive": [name], "records": [len(index)]}


def _add_member(archive: zipfile.ZipFile, path: str, chunks: Iterator[bytes]) -> dict:
    """Write a ZIP member uncompressed to allow range reads, and return its resource metadata."""
    digest, size = hashlib.sha256(), 0
    with archive.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: dict, url: str, date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    return warc_records.serialize(fields, block, level)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _index_line(
    page: dict, url: str, timestamp: str, offset: int, length: int
) -> bytes:
    entry = {
        "url": url,
        "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
        "status": "200",
        "digest": f"sha256:{page['digest']}",
        "offset": offset,
        "length": length,
        "filename": _WARC_NAME,
    }
    return f"{warc_records.index_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
