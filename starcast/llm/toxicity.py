"""Score text toxicity from fuzzy lexicon matches and their context.

A mention is a word within a small edit distance of a lexicon term. Its context window determines
its kind: quoted or reported, aimed at the reader, or plain. A logistic model converts the total
weight of each kind into a score. ``toxicity_training`` fits the model from labelled documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starcast.llm.arrays import numbers, slices_by_size
from starcast.llm.lexicon import Lexicon
from starcast.llm.words import Words, normalise_alphanumeric, split_words
from starcast.shipping import ship_library

PLAIN, MISSPELLED, AIMED, QUOTED = range(4)

# Maximum distance, in words, from a mention to a cue word or to its enclosing quotation marks.
CUE_WORDS = 4
QUOTATION_WORDS = 25

# Second-person and reported-speech cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dir dein deine toi vous votre tú usted ustedes"
).split()
REPORTING_WORDS = (
    "said says wrote called quoted quote word term insult slur sagte schrieb nannte wort begriff"
    " dit écrit traité mot terme dijo escribió llamó palabra término"
).split()

# Priors for the match weights at edit distances 0, 1 and 2, and for the coefficients: the intercept
# (log-odds of a text without mentions) followed by one coefficient per mention kind.
PRIOR_TRUST = (1.0, 0.7, 0.4)
PRIOR_COEFFICIENTS = (-3.0, 5.0, 5.0, 9.0, 1.0)

BLOCK_BYTES = 4 << 20

_OPENS, _CLOSES = "\x02", "\x03"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, match weights by term and edit distance (``trust``), and logistic coefficients.

    ``ordinary`` is an allowlist of words that resemble a term by chance and are not scored.
    """

    lexicon: Lexicon
    trust: np.ndarray
    ordinary: frozenset[str]
    coefficients: np.ndarray

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], ordinary: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model from single lower-case words, using the priors instead of training."""
        lexicon = Lexicon(list(dict.fromkeys(terms)))
        match_weights = np.tile(PRIOR_TRUST, (len(lexicon.terms), 1))
        return cls(
            lexicon, match_weights, frozenset(ordinary), np.array(PRIOR_COEFFICIENTS)
        )


class Mentions(NamedTuple):
    """Lexicon matches as parallel arrays of text index, word, term index, edit distance and kind."""

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray
    distance: np.ndarray
    kind: np.ndarray


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label (1 if the score is >= 0.5).

    Each row is scored independently on its full ``text`` alone, regardless of id. Null or empty
    text scores the same as any text without mentions. Existing ``score`` and ``predicted`` columns
    are overwritten and all others are kept. Empty input produces empty output.
    """
    ship_library(docs.sparkSession)
    scorer = partial(_score_texts, docs.sparkSession.sparkContext.broadcast(model))

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return scorer(texts)

    # Mark the UDF nondeterministic, or Spark would run it twice: in a score filter and in the output.
    scored_df = docs.withColumn("score", toxicity.asNondeterministic()("text"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def tokenize_with_quotes(texts: pa.Array) -> Words:
    """Split texts into lower-case words, with separate tokens for opening and closing quotes."""
    opening_marked = pc.replace_substring_regex(
        texts, r"""[„«‘]|(?:^|[\s(\[:])["'“]""", f" {_OPENS} "
    )
    all_marked = pc.replace_substring_regex(
        opening_marked, r"""["“”»]|['’](?:$|[\s,.;:!?)])""", f" {_CLOSES} "
    )
    return split_words(
        normalise_alphanumeric(all_marked, {_OPENS: _OPENS, _CLOSES: _CLOSES})
    )


def classify_usage(words: Words, positions: np.ndarray) -> np.ndarray:
    """Classify the word at each position as quoted, aimed at the reader or plain."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    first_pos = words.bounds[text_indices]
    last_pos = words.bounds[text_indices + 1] - 1

    def get_cue_distances(cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances to the previous and next cue in the same text, or inf if none."""
        is_cue = numbers(pc.is_in(words.vocabulary, pa.array(cues)))
        cue_positions = np.concatenate(
            [[-1], np.flatnonzero(is_cue[words.ids]), [len(words.ids)]]
        )
        next_indices = np.searchsorted(cue_positions, positions)
        prev_cue = cue_positions[next_indices - 1]
        next_cue = cue_positions[next_indices]
        return (
            np.where(prev_cue >= first_pos, positions - prev_cue, np.inf),
            np.where(next_cue <= last_pos, next_cue - positions, np.inf),
        )

    (prev_open, next_open), (prev_close, next_close) = get_cue_distances(
        [_OPENS]
    ), get_cue_distances([_CLOSES])
    is_enclosed = (prev_open < prev_close) & (next_close < next_open)
    in_quotes = is_enclosed & (np.maximum(prev_open, next_close) <= QUOTATION_WORDS)
    is_aimed = np.minimum(*get_cue_distances(SECOND_PERSON_WORDS)) <= CUE_WORDS
    is_reported = get_cue_distances(REPORTING_WORDS)[0] <= CUE_WORDS
    return np.select([in_quotes, is_aimed, is_reported], [QUOTED, AIMED, QUOTED], PLAIN)


def find_mentions(texts: pa.Array, lexicon: Lexicon) -> Mentions:
    """Find all exact and fuzzy lexicon matches, looking up each distinct word once."""
    words = tokenize_with_quotes(texts)
    terms, distances = lexicon.match(words.vocabulary)
    positions = np.flatnonzero((terms >= 0)[words.ids])
    word_ids = words.ids[positions]
    kinds = classify_usage(words, positions)
    return Mentions(
        np.searchsorted(words.bounds, positions, "right") - 1,
        numbers(words.vocabulary.take(word_ids)),
        terms[word_ids],
        distances[word_ids],
        np.where((kinds == PLAIN) & (distances[word_ids] > 0), MISSPELLED, kinds),
    )


def features(mentions: Mentions, weights: np.ndarray, texts: int) -> np.ndarray:
    """Build one feature row per text: an intercept and log1p of the total weight per mention kind."""
    totals = np.zeros((texts, QUOTED + 1))
    np.add.at(totals, (mentions.text, mentions.kind), weights)
    return np.column_stack([np.ones(texts), np.log1p(totals)])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: ToxicityModel = shared.value
    scores = np.empty(len(texts))
    for block in slices_by_size(
        numbers(pc.binary_length(texts).fill_null(0)), BLOCK_BYTES
    ):
        mentions = find_mentions(texts[block], model.lexicon)
        not_allowlisted = np.array(
            [word not in model.ordinary for word in mentions.word], bool
        )
        weights = model.trust[mentions.term, mentions.distance] * not_allowlisted
        log_odds = features(mentions, weights, len(texts[block])) @ model.coefficients
        scores[block] = logistic(log_odds)
    pa.default_memory_pool().release_unused()
    return pa.array(scores)
