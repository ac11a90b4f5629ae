"""Tests for substring deduplication against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pytest

from starcast.llm import queries, queries_sql, substring_dedup
from starcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def brute_force_dedup(rows, length):
    def get_ngrams(doc_id, words):
        count = 0 if doc_id is None else len(words) - length + 1
        return [tuple(words[start : start + length]) for start in range(count)]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(ngram for doc in tokenized_docs for ngram in get_ngrams(*doc))
    for doc_id, words in tokenized_docs:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(doc_id, words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(length)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, retained_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


def collect_results(result):
    for row in result.collect():
        removed_positions = [
            pos for start, length in row.removed for pos in range(start, start + length)
        ]
        yield row.doc_id, split_words(
            row.text
        ), row.n_words, row.n_removed, removed_positions


@pytest.fixture(scope="module")
def planted():
    common = generate_text("common", 80)
    at_threshold = generate_text("exact", 35)
    below_threshold = generate_text("short", 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {common} {generate_text(-n - 1000, n % 7)}"
            for n in range(60)
        ),
        *(
            f"{generate_text(n + 100, 40)}\n{at_threshold} {generate_text(n + 200, 9)} {below_threshold}"
            for n in range(2)
        ),
        at_threshold.replace(" ", " \t\n"),
        at_threshold.upper(),
        " ".join(common.split()[30:70]),
        f"{generate_text('own', 50)} between {generate_text('own', 50)}",
        "again " * 35,
        "echo " * 36,
        "to and fro " * 500,
        f"{generate_text('long', 60_000)} {common}",
    ]
    duplicate_row = (900, generate_text("twice", 40))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, generate_text("other", 50)),
        (None, common),
    ]


@pytest.mark.parametrize("group_words", [substring_dedup.WORDS_PER_GROUP, 300, 20])
def test_removes_repeated_passages_regardless_of_prefix_group_size(
    spark, planted, group_words
):
    result = remove_repeated_passages(
        documents(spark, planted), group_words=group_words
    )
    assert_same_rows(collect_results(result), brute_force_dedup(planted, 35))


@pytest.mark.parametrize(
    "length, group_words", [(1, 50), (11, 10_000), (14, 60), (17, 8)]
)
def test_matches_brute_force_on_random_text_with_two_word_vocabulary(
    spark, length, group_words
):
    rng = random.Random(length)
    rows = [
        (n, " ".join(rng.choices(["o", "oo"], k=10 * n)) + f" {n}") for n in range(40)
    ]
    result = remove_repeated_passages(documents(spark, rows), length, group_words)
    assert_same_rows(collect_results(result), brute_force_dedup(rows, length))


def test_preserves_remaining_text_and_other_columns(spark):
    docs_df = documents(
        spark, [(1, " one\ttwo a b c\n\nthree "), (2, "a b  c"), (3, None), (4, "")]
    )
    result = remove_repeated_passages(docs_df, 3)
    assert result.columns == [*docs_df.columns, "n_words", "removed"]
    assert sorted(result.select("doc_id", "text", "spans", "n_removed").collect()) == [
        (1, " one\ttwo three ", "extra", 3),
        (2, "", "extra", 3),
        (3, None, "extra", 0),
        (4, "", "extra", 0),
    ]


def test_report_query_matches_sql_on_typical_and_edge_case_texts(
    spark, medium, planted, tmp_path
):
    edge_case_df = documents(spark, planted[:75]).select("doc_id", "text")
    edge_case_df.write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (medium, str(tmp_path)):
        result = queries.repeated_passage_report(spark, data_dir)
        assert_matches_corpus_sql(
            result, data_dir, "documents", queries_sql.REPEATED_PASSAGE_REPORT
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
