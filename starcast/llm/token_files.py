"""Write flat token files and count the tokens of each document in them.

A token file holds only little-endian token ids, with an end id after each document and no index.
Files are read in blocks, and each block is searched for end ids independently. A document may span
any number of blocks, so a prefix scan over one summary row per block finds the start offset of each
block's first document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

from starcast.llm import task_files, tasks
from starcast.llm.arrays import to_list_array
from starcast.llm.tasks import Batches, Columns
from starcast.llm.tokenizing import Encoder
from starcast.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22
FILE_TOKENS = 1 << 29
BLOCKS_PER_TASK = 16
# Blocks per group in the first level of the prefix scan. The second level scans the group totals.
STRETCH_BLOCKS = 4096


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    token_bytes: int = 2,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and write them as ``*.bin`` files in a new ``folder``.

    Returns a manifest with each row's doc_id, ``file`` name and ``ordinal`` in that file. Null or
    empty text is written as just the end id. Duplicate rows and rows with a null id are kept.
    """
    # Sort so that a retried task writes identical files.
    sorted_df = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")

    def write(staging_dir: str) -> DataFrame:
        writer = partial(
            _write_partition,
            staging_dir,
            encoder,
            np.dtype(f"<u{token_bytes}"),
            file_tokens,
        )
        return tasks.map_partitions(
            sorted_df, writer, "doc_id long, file string, ordinal long"
        )

    return task_files.write_with_manifest(docs.sparkSession, folder, write)


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    token_bytes: int = 2,
    pattern: str = "*.bin",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the token files under ``folder``.

    Returns one row per document: the ``file`` name, zero-based ``ordinal`` and ``first_token``
    offset in that file, ``n_tokens`` excluding the end id, and a ``terminated`` flag. Consecutive
    end ids produce an empty document, and tokens after the last end id produce an unterminated one.
    Empty files and folders produce no rows. A file truncated mid-token raises an error.
    """
    files_df = task_files.list_files(spark, folder, pattern)
    is_aligned = col("length") % token_bytes == 0
    truncation_error = raise_error(
        concat("path", lit(" ends in the middle of a token"))
    )
    token_count = when(is_aligned, expr(f"length DIV {token_bytes}")).otherwise(
        truncation_error
    )
    blocks_df = files_df.select("path", token_count.alias("tokens")).selectExpr(
        "*", f"explode(sequence(0, (tokens - 1) DIV {block_tokens})) AS block"
    )
    repartitioned_df = blocks_df.repartition(
        tasks.group_count(spark, blocks_df.count(), BLOCKS_PER_TASK), "path", "block"
    )
    summaries_df = materialize(
        tasks.map_partitions(
            repartitioned_df,
            partial(
                _find_document_ends, end_id, np.dtype(f"<u{token_bytes}"), block_tokens
            ),
            "path string, tokens long, block long, ends array<long>, documents long, last_end long",
        )
    )
    return (
        summaries_df.join(_block_prefix_totals(summaries_df), ["path", "block"])
        .selectExpr(
            "path",
            "tokens",
            """inline(transform(ends, (at, n) -> struct(
                documents_before + n AS ordinal,
                coalesce(get(ends, n - 1), end_before) + 1 AS first_token,
                at AS end)))""",
        )
        .selectExpr(
            "substring_index(path, '/', -1) AS file",
            "ordinal",
            "first_token",
            "end - first_token AS n_tokens",
            "end < tokens AS terminated",
        )
    )


def _block_prefix_totals(summaries_df: DataFrame) -> DataFrame:
    """Return the count and last end offset of the documents ending before each block of a file.

    Uses a two-level prefix scan so that a very large file is not processed by a single task.
    """

    def prefix_scan(
        df: DataFrame, partition_cols: list[str], order_col: str, prefix: str
    ) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.select(
            *partition_cols,
            order_col,
            coalesce(F.sum("documents").over(window), lit(0)).alias(
                f"{prefix}_documents"
            ),
            F.max("last_end").over(window).alias(f"{prefix}_end"),
        )

    blocks_df = summaries_df.withColumn("stretch", expr(f"block DIV {STRETCH_BLOCKS}"))
    group_totals_df = blocks_df.groupBy("path", "stretch").agg(
        F.sum("documents").alias("documents"), F.max("last_end").alias("last_end")
    )
    return (
        prefix_scan(blocks_df, ["path", "stretch"], "block", "near")
        .join(
            prefix_scan(group_totals_df, ["path"], "stretch", "far"),
            ["path", "stretch"],
        )
        .selectExpr(
            "path",
            "block",
            "near_documents + far_documents AS documents_before",
            "coalesce(near_end, far_end, -1) AS end_before",
        )
    )


def _find_document_ends(
    end_id: int, kind: np.dtype, block_tokens: int, batches: Batches
) -> Iterator[Columns]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["block"] * block_tokens
        size = min(block_tokens, block["tokens"] - start)
        with task_files.open_file(block["path"]) as file:
            ids = np.frombuffer(
                file.read_at(size * kind.itemsize, start * kind.itemsize), kind
            )
        ends = np.flatnonzero(ids == end_id) + start
        if start + size == block["tokens"] and ids[-1] != end_id:
            ends = np.append(ends, block["tokens"])
        yield {name: [value] for name, value in block.items()} | {
            "ends": to_list_array(ends, np.array([0, len(ends)])),
            "documents": [len(ends)],
            "last_end": [ends[-1] if len(ends) else None],
        }


def _write_partition(
    folder: str, encoder: Encoder, kind: np.dtype, file_tokens: int, batches: Batches
) -> Iterator[Columns]:
    chunks = encoder.encode(batches)
    chunk = next(chunks, None)
    for file_index in count():
        if chunk is None:
            return
        file_name = task_files.part_name(file_index, ".bin")
        doc_count = 0
        token_count = 0
        with task_files.new_file(folder, file_name) as file:
            while chunk is not None and token_count < file_tokens:
                batch, ids, _ = chunk
                if ids.max() > np.iinfo(kind).max:
                    raise ValueError(
                        f"id {ids.max()} does not fit in {kind.itemsize} bytes"
                    )
                file.write(ids.astype(kind).tobytes())
                yield {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "ordinal": doc_count + np.arange(len(batch)),
                }
                doc_count, token_count = doc_count + len(batch), token_count + len(ids)
                chunk = next(chunks, None)
