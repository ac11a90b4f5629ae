"""Tests for the word splitting, batching and sampling helpers used by Spark tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import tasks
from starcast.llm.words import split_spaced_words, split_words, text_bytes, word_extents
from tests import support

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c\u00a0\u2003", max_size=12), min_size=1
)


def decode_words(words):
    decoded = words.vocabulary.take(words.ids).to_pylist()
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    column = pa.array(["sliced off", *texts], pa.string())[1:]
    expected = [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]
    assert decode_words(split_words(column)) == expected
    data = text_bytes(column)[0].tobytes()
    assert [
        data[start:end].decode() for start, end in zip(*word_extents(column))
    ] == sum(expected, [])


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_spaced_words_is_lossless(texts):
    words_per_text = decode_words(split_spaced_words(pa.array(texts, pa.string())))
    assert ["".join(words) for words in words_per_text] == [
        text or "" for text in texts
    ]


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_rows_per_key(batches):
        for batch in batches:
            keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            yield {"key": keys, "size": counts}

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = tasks.map_groups(
            df, "key", count_rows_per_key, "key long, size long"
        ).collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(20)]


def test_bounded_sample_has_requested_size_regardless_of_partitioning(spark):
    def collect_sample(n_partitions, n_rows):
        df = spark.range(0, n_rows, 1, n_partitions)
        return tasks.bounded_sample(df, "id", n_rows, 50).collect()

    assert len(collect_sample(1, 5000)) == 50
    assert collect_sample(1, 5000) == collect_sample(7, 5000)
    assert len(collect_sample(2, 30)) == 30
