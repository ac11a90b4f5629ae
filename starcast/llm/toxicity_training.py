"""Train a toxicity model on labelled documents.

Word counting and mention extraction run in Spark. The driver collects only the statistically
significant words and the mentions from a bounded sample of examples, then selects the lexicon and
fits five coefficients.
"""

import math
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, when, xxhash64

from starcast.llm import tasks, toxicity
from starcast.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    numbers,
    segment_ids,
    run_offsets,
)
from starcast.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from starcast.llm.tasks import Columns
from starcast.llm.toxicity import Mentions, ToxicityModel
from starcast.sources.scratch import materialize, materialize_with_metrics, short_lived

MAX_EXAMPLES = 30_000
# Minimum fraction of the examples containing a word that must be toxic for it to become a term.
MIN_PRECISION = 0.7

# Strength of regularisation towards the prior coefficients, as an equivalent number of examples.
_PRIOR_STRENGTH = 0.2
_NEWTON_STEPS = 50
# Tolerance for floating-point differences between Spark's and Python's logarithms.
_EPSILON = 1e-9


def fit_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples at most ``max_examples`` labelled ids by hash and skips null ids, labels and texts.
    Identical texts are deduplicated into one example, which is toxic if any of their labels is 1.
    Unless both classes are present, the lexicon is empty and every text gets the same score.
    """
    spark = docs.sparkSession
    with short_lived(spark), tasks.shuffle_cleanup(spark), tasks.limit_batch_bytes(
        spark
    ):
        valid_labels_df = (
            labels.select("doc_id", col("toxic").cast("int"))
            .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        sample_df = materialize(
            tasks.bounded_sample(
                valid_labels_df, "doc_id", valid_labels_df.count(), max_examples
            )
        )
        texts_df = docs.select("doc_id", "text").filter("text IS NOT NULL")
        examples_df = materialize(
            texts_df.join(broadcast(sample_df), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("example", xxhash64("text"))
        )
        label_table = (
            examples_df.select("example", "toxic").toArrow().sort_by("example")
        )
        example_ids, targets = (column.to_numpy() for column in label_table.columns)
        lexicon = Lexicon(
            _select_terms(examples_df, targets.mean())
            if 0 < targets.sum() < len(targets)
            else []
        )
        mention_table = _count_mentions(examples_df, lexicon).toArrow()
    columns = {
        name: mention_table[name].to_numpy() for name in mention_table.column_names
    }
    columns["text"] = np.searchsorted(example_ids, columns["example"])
    mentions = Mentions(*(columns[name] for name in Mentions._fields))
    return _fit_weights(lexicon, mentions, columns["count"], targets)


def _select_terms(examples_df: DataFrame, base_rate: float) -> list[str]:
    """Select the words whose unquoted use is significantly associated with toxic examples."""
    counts_df, metrics = materialize_with_metrics(
        tasks.map_texts(
            examples_df, _word_counts, "word string, toxic long, total long"
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter(
            f"total > 1 AND length(word) <= {MAX_TERM_LENGTH} AND word RLIKE '\\\\pL'"
        ),
        words=F.count("*"),
    )
    min_precision = max(MIN_PRECISION, (1 + base_rate) / 2)
    # Multiple-testing correction: the likelihood ratio must be at least the number of words tested.
    min_llr = math.log(max(metrics["words"], 2))
    candidates = (
        counts_df.filter(col("toxic") >= min_precision * col("total"))
        .filter(_log_likelihood_ratio_column(base_rate) >= min_llr - _EPSILON)
        .orderBy(desc("toxic"), "total", "word")
        .collect()
    )
    occurrences = tasks.map_texts(
        examples_df.filter("toxic = 1"),
        partial(
            _find_candidate_terms,
            pa.array([candidate.word for candidate in candidates], pa.string()),
        ),
        "example long, candidates array<int>",
    ).toArrow()
    candidate_lists = occurrences["candidates"].combine_chunks()
    candidate_indices = numbers(candidate_lists.flatten())
    example_indices = numbers(candidate_lists.value_parent_indices())
    order = np.argsort(candidate_indices)
    posting_lists = np.split(
        example_indices[order], run_offsets(candidate_indices[order])[1:-1]
    )

    terms: list[str] = []
    terms_by_example: dict[int, list[str]] = defaultdict(list)
    for (word, toxic_count, total), postings in zip(candidates, posting_lists):
        # Words in near-duplicate toxic texts co-occur, so discount examples a higher-ranked term covers.
        overlaps = Counter(
            term for example in postings.tolist() for term in terms_by_example[example]
        )
        residual_count = toxic_count - max(overlaps.values(), default=0)
        if _log_likelihood_ratio(
            residual_count, total - toxic_count, base_rate
        ) >= min_llr / 2 and (
            _log_likelihood_ratio(toxic_count, total - toxic_count, base_rate)
            >= min_llr
            and 4 * residual_count >= toxic_count
        ):
            terms.append(word)
            for example in postings.tolist():
                terms_by_example[example].append(word)
    return terms


def _log_likelihood_ratio(
    toxic_count: int, clean_count: int, base_rate: float
) -> float:
    """Return the one-sided log-likelihood ratio of a word's toxic rate against ``base_rate``."""
    total = toxic_count + clean_count
    if toxic_count <= base_rate * total:
        return 0.0
    outcomes = ((toxic_count, base_rate), (clean_count, 1 - base_rate))
    return sum(
        count * math.log(count / total / rate) for count, rate in outcomes if count
    )


def _log_likelihood_ratio_column(base_rate: float) -> Column:
    """Column version of ``_log_likelihood_ratio``, for rows where toxic / total > ``base_rate``."""
    toxic_count = col("toxic")
    total = col("total")
    outcomes = ((toxic_count, base_rate), (total - toxic_count, 1 - base_rate))
    return sum(
        when(count > 0, count * log(count / total / float(rate))).otherwise(0.0)
        for count, rate in outcomes
    )


def _unquoted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and distinct (text index, word id) pairs, excluding ``QUOTED`` uses."""
    words = toxicity.tokenize_with_quotes(texts)
    pairs = segment_ids(words.counts) << 32 | words.ids
    is_unquoted = (
        toxicity.classify_usage(words, np.arange(len(pairs))) != toxicity.QUOTED
    )
    pairs = np.sort(pairs[is_unquoted])
    pairs = pairs[run_offsets(pairs)[:-1]]
    return words.vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _word_counts(batch: pa.RecordBatch) -> Columns:
    vocabulary, text_indices, word_ids = _unquoted_words(batch["text"])
    is_toxic = numbers(batch["toxic"])[text_indices] == 1
    return {
        "word": vocabulary,
        "toxic": np.bincount(word_ids[is_toxic], minlength=len(vocabulary)),
        "total": np.bincount(word_ids, minlength=len(vocabulary)),
    }


def _find_candidate_terms(candidates: pa.Array, batch: pa.RecordBatch) -> Columns:
    vocabulary, text_indices, word_ids = _unquoted_words(batch["text"])
    candidate_indices = numbers(pc.index_in(vocabulary, candidates).fill_null(-1))[
        word_ids
    ]
    offsets = sizes_to_offsets(
        np.bincount(text_indices[candidate_indices >= 0], minlength=len(batch))
    )
    return {
        "example": batch["example"],
        "candidates": to_list_array(candidate_indices[candidate_indices >= 0], offsets),
    }


def _count_mentions(examples_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def extract_mentions(batch: pa.RecordBatch) -> Columns:
        mentions = toxicity.find_mentions(batch["text"], lexicon)
        return mentions._asdict() | {"example": batch["example"].take(mentions.text)}

    schema = "example long, word string, term long, distance long, kind long"
    mentions_df = tasks.map_texts(
        examples_df, extract_mentions, schema, toxicity.BLOCK_BYTES
    )
    return mentions_df.groupBy(mentions_df.columns).count()


def _fit_weights(
    lexicon: Lexicon, mentions: Mentions, counts: np.ndarray, targets: np.ndarray
) -> ToxicityModel:
    """Separate misspelled terms from false-positive fuzzy matches, then fit the coefficients."""
    words, word_ids = np.unique(mentions.word.astype(str), return_inverse=True)
    is_variant = (mentions.distance > 0) & (mentions.kind != toxicity.QUOTED)
    _, first_indices = np.unique(
        (mentions.text << 32 | word_ids)[is_variant], return_index=True
    )
    variant_indices = np.flatnonzero(is_variant)[first_indices]
    is_clean = 1 - targets[mentions.text]
    doc_freq = np.bincount(word_ids[variant_indices], minlength=len(words))
    clean_doc_freq = np.bincount(
        word_ids[variant_indices], is_clean[variant_indices], len(words)
    )

    # Estimate the weights of unseen spellings from those that occur in only one example.
    singletons = variant_indices[doc_freq[word_ids[variant_indices]] == 1]
    total_counts, toxic_counts = np.zeros(
        (2, len(lexicon.terms), len(toxicity.PRIOR_TRUST))
    )
    np.add.at(
        total_counts, (mentions.term[singletons], mentions.distance[singletons]), 1
    )
    np.add.at(
        toxic_counts,
        (mentions.term[singletons], mentions.distance[singletons]),
        1 - is_clean[singletons],
    )
    match_weights = (toxic_counts + toxicity.PRIOR_TRUST) / (total_counts + 1)

    # Use leave-one-out counts to avoid label leakage: a text's own label is unknown at scoring time.
    max_clean_rate = 1 - MIN_PRECISION
    is_allowlisted = clean_doc_freq[
        word_ids
    ] - is_clean * is_variant > max_clean_rate * (doc_freq[word_ids] - is_variant)
    weights = counts * match_weights[mentions.term, mentions.distance] * ~is_allowlisted
    coefficients = _fit_logistic_regression(
        toxicity.features(mentions, weights, len(targets)), targets
    )
    allowlist = frozenset(words[clean_doc_freq > max_clean_rate * doc_freq].tolist())
    return ToxicityModel(lexicon, match_weights, allowlist, coefficients)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, which determines unseen mention kinds.

    Scaling all coefficients together is penalised less than changing their ratios, so unseen kinds
    keep their relative weight.
    """
    prior = np.array(toxicity.PRIOR_COEFFICIENTS)
    prior_precision = np.linalg.inv(
        np.eye(len(prior)) / _PRIOR_STRENGTH + np.outer(prior, prior)
    )
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = toxicity.logistic(features @ coefficients)
        gradient = features.T @ (targets - probabilities) - prior_precision @ (
            coefficients - prior
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        step = np.linalg.solve(hessian + prior_precision, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients
