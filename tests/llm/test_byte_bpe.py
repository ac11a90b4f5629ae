"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql.functions import concat_ws, expr

from starcast.llm import byte_bpe, queries
from starcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from starcast.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encode(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, rank_file, encode
):
    runs = " ".join(
        unit * size for unit in ("a", "-", "é", "ab", "\n") for size in range(1, 80)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        runs,
        "a" * 20_001,
        generate_text(1, 200).replace(" ", ""),
        generate_text(2, 20_000),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    vocabulary = ByteBpe.from_file(rank_file)
    encoded_df = encode_documents(documents(spark, rows), vocabulary, block_bytes=1000)
    encoded_rows = encoded_df.collect()
    assert_same_rows(encoded_rows, [(doc_id, encode(text)) for doc_id, text in rows])

    ids_df = spark.createDataFrame(
        [*encoded_rows, (-1, None), (-2, [7, None])], encoded_df.schema
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows] + [
        (-1, None),
        (-2, None),
    ]
    assert_same_rows(decode_documents(ids_df, vocabulary).collect(), expected)


def test_round_trip_query_returns_expected_digests_without_shuffle(
    spark, small, encode, capsys
):
    expected = []
    for row in pq.read_table(f"{small}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result = queries.byte_bpe_round_trip(spark, small)
    assert_same_rows(result.collect(), expected)
    result.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), ByteBpe(BYTE_VOCAB)).collect() == []


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
    with pytest.raises(ValueError, match="no sequence of merges"):
        encode_documents(documents(spark, []), ByteBpe(BYTE_VOCAB | {b"abc": 256}))


def test_merge_updates_adjacent_pairs_including_at_word_boundaries(spark):
    merges = expr("map('1 1', 4, '4 2', 5, '3 5', 6, '4 4', 7)")
    expected = {
        (1,): [1],
        (1, 1, 1): [4, 1],
        (1, 1, 1, 1): [7],
        (3, 1, 1, 2, 3): [6, 3],
        (): [],
    }
    words_df = spark.createDataFrame(
        [(list(ids),) for ids in expected], "ids array<int>"
    )
    merged = byte_bpe._encode_short_word(
        words_df.ids,
        words_df.ids,
        lambda left, right: merges[concat_ws(" ", left, right)],
        8,
    )
    assert {
        tuple(ids): actual for ids, actual in words_df.select("ids", merged).collect()
    } == expected
