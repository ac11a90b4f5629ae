"""Tests for toxicity fuzzy matching, context and held-out accuracy. The insults are made up."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.lexicon import Lexicon, allowed_edits
from starcast.llm.toxicity import ToxicityModel, score_documents
from starcast.llm.toxicity_training import fit_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    levenshtein,
    generate_text,
    table,
)

WORDS = st.text("abé", min_size=1, max_size=10)
LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def score_texts(spark, model, texts):
    rows = score_documents(documents(spark, enumerate(texts)), model).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    return [row.score for row in sorted(rows)]


@given(
    st.lists(WORDS, unique=True, max_size=12), st.lists(WORDS | st.text(max_size=40))
)
@settings(deadline=None, database=None)
def test_lexicon_finds_same_nearest_term_as_brute_force(terms, words):
    words = [*words, *(term[1:] + "b" for term in terms)]
    expected = []
    for word in words:
        candidates = [(levenshtein(word, term), i) for i, term in enumerate(terms)]
        matches = [
            (edits, i) for edits, i in candidates if edits <= allowed_edits(terms[i])
        ]
        expected.append(min(matches, default=(-1, -1)))
    term_indices, distances = Lexicon(terms).match(pa.array(words, pa.string()))
    assert list(zip(distances, term_indices)) == expected


def test_context_separates_quotation_from_abuse(spark):
    model = ToxicityModel.from_terms(["grobnak", "snorfwit"], ordinary=["grobnam"])
    texts = {
        "aimed": "You are a grobnak.",
        "plain": "What a GROBNAK that was.",
        "misspelled": "you gr0bnak, snorffwitt!",
        "unclosed": 'He left "early. What a grobnak.',
        "between": 'A "fine" grobnak and a "fine" day.',
        "quoted": "The post read “you are a grobnak” and was removed.",
        "single": "It's 'you grobnak', isn't it?",
        "reported": "The word grobnak is unkind.",
        "ordinary": "You like grobnam.",
        "clean": "You are kind.",
    }
    scores = dict(zip(texts, score_texts(spark, model, texts.values())))
    assert (
        scores["aimed"]
        > scores["plain"]
        == scores["unclosed"]
        == scores["between"]
        > 0.5
    )
    assert scores["misspelled"] > 0.5
    assert (
        0.5
        > scores["quoted"]
        == scores["single"]
        == scores["reported"]
        > scores["clean"]
    )
    assert scores["ordinary"] == scores["clean"]


def test_scores_all_edge_case_rows_without_truncating_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "grobnak"),
        (0, None),
        (9, generate_text(0, 99_999) + " grobnak"),
    ]
    docs_df = documents(spark, rows)
    result = score_documents(docs_df, ToxicityModel.from_terms(["grobnak"]))
    assert result.columns == docs_df.columns
    scored_rows = result.collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.predicted} == {None, 9}


def test_training_learns_toxic_terms_and_ignores_words_from_duplicated_text(spark):
    rng = random.Random(0)
    terms = ["grobnak", "snorfwit", "blug"]
    toxic = [
        f"{generate_text(n, 30)} {' so '.join(rng.sample(terms, 1 + n % 2))}"
        for n in range(90)
    ]
    near_duplicates = [f"{generate_text('copied', 30)} grobnak {n}" for n in range(20)]
    clean = [
        f"{generate_text(n, 30)} so" + " grobnam" * (n % 9 == 0)
        for n in range(100, 700)
    ]
    quoted = [f'{generate_text(n, 30)} "snorfwit" so' for n in range(700, 760)]
    texts = [*toxic, *near_duplicates, *clean, *quoted, None]
    labels = [(n, int(n < 110)) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
        (0, 1),
    ]
    model = fit_model(
        documents(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert sorted(model.lexicon.terms) == sorted(terms)
    unseen = ["a blug", "a snorfwitt and a snorrfwit", "some grobnam", 'a "blug" b', ""]
    assert [score >= 0.5 for score in score_texts(spark, model, unseen)] == [
        1,
        1,
        0,
        0,
        0,
    ]


def test_training_learns_rare_term_among_thousands_of_more_frequent_words(spark):
    passage = generate_text("copied", 7000)
    toxic = [f"{passage} {n}" for n in range(20)] + [
        f"{generate_text(n, 30)} grobnak" for n in range(8)
    ]
    texts = toxic + [generate_text(n, 30) for n in range(100, 400)]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    model = fit_model(
        documents(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )
    assert set(model.lexicon.terms) - set(passage.split()) == {"grobnak"}


@pytest.mark.parametrize(
    "rows", [[], [(1, "only toxic words"), (2, "more toxic words")]]
)
def test_training_without_both_classes_yields_empty_lexicon(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_model(
        docs_df, table(spark, [(doc_id, 1) for doc_id, _ in rows], LABEL_SCHEMA)
    )
    assert model.lexicon.terms == ()
    assert len(score_documents(docs_df, model).collect()) == len(rows)


def test_toxicity_query_has_high_precision_and_recall_on_held_out_documents(
    spark, large
):
    labels = {
        x["doc_id"]: x["toxic"]
        for x in pq.read_table(f"{large}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, large).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[x.doc_id], x.predicted)
        for x in rows
        if x.held_out and x.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives > 9 * false_negatives and true_positives > 19 * false_positives
    )
