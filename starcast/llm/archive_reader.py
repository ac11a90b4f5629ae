"""Read WARC records from ZIP-packaged archives (WACZ) without extracting them.

The ZIP directory holds each member's offset, and the index members hold each record's offset
within an uncompressed WARC member. Together they locate a record's byte range in the archive.
Index and record range reads are distributed across the cluster, so one large archive is read as
fast as many small ones, and filtering the index skips unneeded reads.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    least,
    lit,
    raise_error,
    sequence,
    substring_index,
    when,
)

from starcast.llm import task_files, tasks, warc_records, zip_directory
from starcast.llm.arrays import numbers, run_offsets
from starcast.llm.tasks import Batches, Columns
from starcast.llm.zip_directory import STORED, Member
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize, materialize_with_metrics

RANGE_BYTES = 4 << 20
TASK_BYTES = 64 << 20
# Requested records at most this far apart are coalesced into a single read.
MAX_GAP_BYTES = 256 << 10

_INDEX_NAME_PATTERN = r"\.cdxj?(\.gz)?$"
_ENTRY_FIELDS = ("url", "mime", "status", "digest", "offset", "length", "filename")
_RECORD_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "page": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
}


class Archives:
    """Reader for the archives in a folder.

    A corrupt archive, index or record raises an error that identifies it. ``members`` has one row
    per ZIP member, with columns archive, name, method, size, header_offset and data_offset.
    """

    def __init__(
        self, spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
    ) -> None:
        members_df = tasks.map_partitions(
            task_files.list_files(spark, folder, pattern),
            _list_members,
            "archive string, name string, method int, size long, header_offset long,"
            " data_offset long",
        )
        self.members, metrics = materialize_with_metrics(members_df, size=F.sum("size"))
        self._tasks = tasks.group_count(spark, metrics["size"], TASK_BYTES)

    def index(self, range_bytes: int = RANGE_BYTES) -> DataFrame:
        """Read the archive indexes, returning one row per record.

        Columns are url, timestamp, mime, status, digest, archive, offset and length. Offsets are
        relative to the start of the archive. Each compressed index is read by a single task.
        """
        is_compressed = (col("method") != STORED) | col("name").endswith(".gz")
        step = when(is_compressed, col("size")).otherwise(range_bytes)
        splits_df = (
            self.members.filter(
                col("name").rlike(_INDEX_NAME_PATTERN) & (col("size") > 0)
            )
            .withColumn("start", explode(sequence(lit(0), col("size") - 1, step)))
            .withColumns(
                {"end": least(col("start") + step, "size"), "whole": is_compressed}
            )
            .repartition(self._tasks, "archive", "name", "start")
        )
        lines_df = tasks.map_partitions(
            splits_df, _read_index, "archive string, line string"
        )
        parts = F.split("line", " ", 3)
        entry_schema = ", ".join(f"{name} string" for name in _ENTRY_FIELDS)
        entries_df = lines_df.select(
            "archive",
            parts[1].alias("timestamp"),
            from_json(parts[2], entry_schema, {"mode": "FAILFAST"}).alias("entry"),
        ).select("archive", "timestamp", "entry.*")
        member_offsets_df = (
            self.members.filter(col("method") == STORED)
            .groupBy("archive", substring_index("name", "/", -1).alias("filename"))
            .agg(F.min("data_offset").alias("data_offset"))
        )
        error_msg = format_string("%s has no stored member %s", "archive", "filename")
        offset = coalesce("data_offset", raise_error(error_msg)) + col("offset").cast(
            "long"
        )
        return skew_safe_join(
            entries_df, member_offsets_df, ["archive", "filename"]
        ).select(
            *("url", "timestamp", "mime", "status", "digest", "archive"),
            offset.alias("offset"),
            col("length").cast("long"),
        )

    def records(
        self, entries_df: DataFrame | None = None, range_bytes: int = RANGE_BYTES
    ) -> DataFrame:
        """Read the records for the given ``index`` entries, or all records by default.

        Columns are archive, offset, record_type, record_id, refers_to_id, page, url, date,
        declared_digest, http_header and payload. Missing fields are null.
        """
        ranges_df = (
            (self.index(range_bytes) if entries_df is None else entries_df)
            .selectExpr(
                "archive", f"offset DIV {range_bytes} AS range", "offset", "length"
            )
            .repartition(self._tasks, "archive", "range")
            .sortWithinPartitions("archive", "offset")
        )
        warc_ddl = ", ".join(f"{name} string" for name in _RECORD_FIELDS)
        schema = f"archive string, offset long, {warc_ddl}, http_header binary, payload binary"
        return tasks.map_partitions(ranges_df, _read_records, schema)


def describe_pages(records_df: DataFrame) -> DataFrame:
    """Summarize each response and revisit record, dropping other record types.

    Columns are page_id, payload_bytes, payload_digest, record_type and refers_to. Size and SHA-256
    are computed from the actual payload. A revisit inherits both from the referenced response, and
    ``refers_to`` holds that response's page ID. All three are null if the response is missing
    from the input.
    """
    summaries_df = materialize(
        records_df.filter("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(page AS long) AS page_id",
            "bigint(octet_length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "if(record_type = 'revisit', refers_to_id, record_id) AS response",
        )
    )
    responses_df = summaries_df.filter("record_type = 'response'")
    originals_df = responses_df.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits_df = skew_safe_join(
        summaries_df.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "response"
        ),
        originals_df.distinct(),
        "response",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).drop(
        "response"
    )


def _list_members(batches: Batches) -> Iterator[Columns]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with task_files.open_file(path) as file:
            try:
                members = zip_directory.members(file)
                offsets = [
                    zip_directory.data_offset(file, member) for member in members
                ]
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
        if not any(re.search(_INDEX_NAME_PATTERN, member.name) for member in members):
            raise ValueError(f"{path} has no index")
        columns = dict(zip(Member._fields, zip(*members)))
        yield columns | {"archive": [path] * len(members), "data_offset": offsets}


def _read_index(batches: Batches) -> Iterator[Columns]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with task_files.open_file(split["archive"]) as file:
            if split["whole"]:
                chunks = zip_directory.read_member(
                    file, Member(*map(split.get, Member._fields))
                )
                if split["name"].endswith(".gz"):
                    chunks = zip_directory.inflate(chunks, warc_records.GZIP_WINDOW)
            else:
                chunks = [_read_lines_in_range(file, split)]
            for lines in _split_lines(chunks):
                entries = [
                    line for line in lines if line.strip() and not line.startswith(b"!")
                ]
                yield {
                    "archive": pa.repeat(split["archive"], len(entries)),
                    "line": entries,
                }


def _read_lines_in_range(file: pa.NativeFile, split: dict) -> bytes:
    """Read the complete lines that start within a byte range of an uncompressed member."""

    def find_line_start(position: int) -> int:
        while 0 < position < split["size"]:
            size = min(4096, split["size"] - position)
            newline_index = file.read_at(
                size, split["data_offset"] + position - 1
            ).find(b"\n")
            if newline_index >= 0:
                return position + newline_index
            position += size
        return position

    start = find_line_start(split["start"])
    end = find_line_start(split["end"])
    return file.read_at(end - start, split["data_offset"] + start)


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line]


def _read_records(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        starts = numbers(batch["offset"])
        ends = starts + numbers(batch["length"])
        span_ids = np.cumsum(starts - np.append(starts[0], ends[:-1]) > MAX_GAP_BYTES)
        paths = numbers(batch["archive"])
        for lo, hi in pairwise(
            run_offsets(paths, numbers(batch["range"]), span_ids).tolist()
        ):
            row_slice = slice(lo, hi)
            records = list(
                _read_coalesced_ranges(paths[lo], starts[row_slice], ends[row_slice])
            )
            yield {
                "archive": batch["archive"][row_slice],
                "offset": starts[row_slice],
                "http_header": [record.http_header for record in records],
                "payload": [record.payload for record in records],
            } | {
                column: [record.fields.get(name) for record in records]
                for column, name in _RECORD_FIELDS.items()
            }


def _read_coalesced_ranges(
    path: str, starts: np.ndarray, ends: np.ndarray
) -> Iterator[warc_records.Record]:
    base_offset = int(starts[0])
    with task_files.open_file(path) as file:
        data = file.read_at(int(ends.max()) - base_offset, base_offset)
    for start, end in zip(starts.tolist(), ends.tolist()):
        try:
            yield warc_records.parse(data[start - base_offset : end - base_offset])
        except ValueError as error:
            raise ValueError(f"{path} at byte {start}: {error}") from error
