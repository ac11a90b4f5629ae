"""Gradient-boosted trees for star ratings, trained on distributed histograms and scored by MLlib."""

import logging
import math
import sys
from collections.abc import Generator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, var_pop, xxhash64

from starcast.operators.binned_rows import (
    BinnedRows,
    RowSample,
    LevelRequest,
    LevelHistograms,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.tree_growth import (
    SplitConstraints,
    compute_bin_thresholds,
    grow_tree,
)
from starcast.operators.tree_passes import compute_staged_mse
from starcast.operators.trees import FittedNode, Node, to_mllib_model, read_trees
from starcast.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

# MLlib rejects nulls. This sentinel is below every real value, so a split can isolate it.
MISSING = -sys.float_info.max

# Fallback prediction when the training set is empty.
DEFAULT_PREDICTION = 3.0

# Every level of a tree is a Spark job, so tasks should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 4_000_000

# As in MLlib, bin thresholds come from a sample of about this size. Training uses all rows.
THRESHOLD_SAMPLE_ROWS = 10_000

_PREDICTION_COL = "predicted_stars"


@dataclass(frozen=True)
class BoostingSettings:
    """Standard hyperparameters for squared-loss gradient boosting, with one tree per round.

    ``learning_rate`` is the shrinkage applied to each tree's fit to the residuals,
    ``feature_share`` is the fraction of features considered per split, and ``min_split_gain`` is
    the minimum reduction in total squared error required to split.

    If ``stopping_share`` is set, that fraction of rated pairs is held out for validation, and
    training stops early as soon as a tree fails to reduce the validation error.
    """

    rounds: int
    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 5
    min_split_gain: float = 0.0
    max_bins: int = 64
    seed: int = 51
    stopping_share: float = 0.0

    def __post_init__(self) -> None:
        if self.rounds < 1:
            raise ValueError("rounds must be at least 1")
        if not 0 < self.learning_rate < 2:
            raise ValueError(
                "training stalls or diverges unless learning_rate is between 0 and 2"
            )
        if not (0 < self.row_share <= 1 and self.feature_share > 0):
            raise ValueError("row_share and feature_share must be shares above 0")
        if self.max_bins < 2 or self.min_leaf_rows < 1 or self.max_depth < 0:
            raise ValueError(
                "trees need two bins, a row per leaf and a depth of 0 or more"
            )

    def split_rules(self, num_rows: int) -> SplitConstraints:
        """Build the split constraints.

        Gain is measured per row, so its threshold is divided by the mean node size at the last
        split level.
        """
        rows_per_node = max(1.0, num_rows * self.row_share / 2 ** (self.max_depth - 1))
        min_gain = self.min_split_gain / rows_per_node
        return SplitConstraints(
            self.max_depth, self.feature_share, self.min_leaf_rows, min_gain
        )

    def model_parameters(self) -> dict[str, Any]:
        """Return the equivalent MLlib params. MLlib's ``stepSize`` is half the learning rate."""
        return {
            "labelCol": "stars",
            "predictionCol": _PREDICTION_COL,
            "lossType": "squared",
            "impurity": "variance",
            "maxIter": self.rounds,
            "stepSize": self.learning_rate / 2,
            "maxDepth": self.max_depth,
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": (
                str(self.feature_share) if self.feature_share < 1 else "all"
            ),
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "seed": self.seed,
        }


# Settings for the main job and any job that substitutes for it or reports on it. User and business
# effects are mostly additive, so shallow trees suffice.
BASIC_SETTINGS = BoostingSettings(rounds=100, max_depth=2, learning_rate=0.3)

# Tuned hyperparameters. The feature sampling fraction is 0.8 per tree times 0.7 per level.
TUNED_SETTINGS = BoostingSettings(
    rounds=1000,
    max_depth=5,
    learning_rate=0.07,
    row_share=0.9,
    feature_share=0.8 * 0.7,
    min_leaf_rows=5,
    min_split_gain=0.19,
    seed=51,
)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows with a unique ``line_no``, a ``stars`` label and nullable features."""

    rows: DataFrame
    features: Sequence[str]
    size: int

    @classmethod
    def store(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Materialize the rows so that upstream joins are not recomputed for each tree."""
        materialized_df, metrics = materialize_with_metrics(df, size=count("*"))
        return cls(materialized_df, features, metrics["size"])


@dataclass(frozen=True)
class StarModel:
    """A fitted pipeline: a VectorAssembler that fixes the feature order, then the GBT model."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, training: TrainingSet, settings: BoostingSettings) -> "StarModel":
        """Fit trees to ``stars``. Sampling is keyed on ``line_no``, so row order has no effect."""
        [model] = cls.train_grid(
            training, settings, [(settings.max_depth, settings.learning_rate)]
        )
        return model

    @classmethod
    def train_grid(
        cls,
        training: TrainingSet,
        settings: BoostingSettings,
        grid: Sequence[tuple[int, float]],
    ) -> list["StarModel"]:
        """Train one model per (depth, learning rate) pair, sharing passes over the data."""
        df = training.rows
        features = list(training.features)
        spark = df.sparkSession
        if not training.size:
            logger.warning(
                "no training rows: every prediction will be %s stars",
                DEFAULT_PREDICTION,
            )
            df = spark.createDataFrame([{"stars": DEFAULT_PREDICTION}], df.schema)
        is_validation = lit(False)
        if settings.stopping_share:
            in_holdout = (
                pmod(xxhash64(*PAIR_KEY), lit(1000)) < 1000 * settings.stopping_share
            )
            if df.select(in_holdout).distinct().count() == 2:
                is_validation = in_holdout
            else:
                # Too few rows for a train/validation split, so a second tree cannot be evaluated.
                settings = replace(settings, rounds=1, stopping_share=0.0)
        df = df.fillna(MISSING, features)
        num_rows = max(training.size, 1)
        feature_cols = [col(name).cast("double") for name in features]
        sample_size = max(THRESHOLD_SAMPLE_ROWS, settings.max_bins**2)
        sample_df = df.filter(
            pmod(xxhash64("line_no"), lit(num_rows)) < sample_size
        ).select(feature_cols)
        thresholds = [
            compute_bin_thresholds(column.to_numpy(), settings.max_bins)
            for column in sample_df.toArrow().columns
        ]
        sampling_cols = F.hash("line_no").alias("row_key"), is_validation.alias("aside")
        examples = df.select(col("stars").cast("double"), *sampling_cols, *feature_cols)
        num_tasks = _choose_task_count(num_rows, spark.sparkContext.defaultParallelism)
        variants = [
            replace(settings, max_depth=depth, learning_rate=rate)
            for depth, rate in grid
        ]
        with closing(
            BinnedRows(examples, num_rows, thresholds, num_tasks, len(variants))
        ) as binned:
            ensembles = _fit_ensembles(binned, variants, num_rows)
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        gbt_models = (
            to_mllib_model(spark, trees, thresholds, variant.model_parameters())
            for trees, variant in zip(ensembles, variants)
        )
        return [cls(PipelineModel([assembler, gbt_model])) for gbt_model in gbt_models]

    @classmethod
    def load(cls, path: str) -> "StarModel":
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the trees and their feature order to a new directory."""
        self.pipeline.save(path)

    @property
    def features(self) -> list[str]:
        """The feature column names in model input order."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def boosted(self) -> GBTRegressionModel:
        """The MLlib GBT model, in which each tree is fitted to the preceding trees' residuals."""
        return self.pipeline.stages[-1]

    @cached_property
    def trees(self) -> list[list[Node]]:
        """The nodes of each tree, parents first and left before right."""
        return read_trees(self.boosted, self.features)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Replace the feature columns of ``df`` with the predicted star rating."""
        features = self.features
        passthrough_cols = [column for column in df.columns if column not in features]
        scored_df = self.pipeline.transform(df.fillna(MISSING, features))
        return scored_df.select(
            *passthrough_cols, col(_PREDICTION_COL).alias(output_col)
        )

    def trace(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and a ``leaves`` array with the row's leaf index in each tree."""
        input_df = df.select(struct("*").alias("row"), *self.features)
        scored_df = self.boosted.transform(
            self._vectors(input_df), {self.boosted.leafCol: "leaves"}
        )
        leaves = vector_to_array("leaves").cast("array<int>").alias("leaves")
        return scored_df.select(
            "row.*", col(_PREDICTION_COL).alias("prediction"), leaves
        )

    def squared_error_by_round(self, df: DataFrame) -> list[float | None]:
        """Compute the MSE on labelled rows after each boosting round, in one pass."""
        return compute_staged_mse(
            self.trees, df.fillna(MISSING, self.features), self.features
        )

    def importances(self, training: TrainingSet) -> dict[str, float]:
        """Return each feature's fraction of the total reduction in training squared error.

        MLlib's ensemble importances ignore that shrinkage applies to every tree but the first.
        Here, each tree's importances are weighted by its error reduction.
        """
        features = self.features
        gains = dict.fromkeys(features, 0.0)
        if training.size:
            variance = training.rows.agg(var_pop("stars")).first()[0]
            errors = [variance, *self.squared_error_by_round(training.rows)]
            for tree, error_before, error_after in zip(
                self.boosted.trees, errors, errors[1:]
            ):
                for name, importance in zip(
                    features, tree.featureImportances.toArray()
                ):
                    gains[name] += max(error_before - error_after, 0.0) * float(
                        importance
                    )
        total = sum(gains.values())
        return {name: gain / total if total else 0.0 for name, gain in gains.items()}

    def _vectors(self, df: DataFrame) -> DataFrame:
        return self.pipeline.stages[0].transform(df.fillna(MISSING, self.features))


def _fit_ensembles(
    binned: BinnedRows, variants: Sequence[BoostingSettings], num_rows: int
) -> list[list[dict[int, FittedNode]]]:
    """Fit one ensemble per variant. Each pass aggregates the next level of every active model."""
    trainers = [
        _fit_ensemble(binned, model, x, x.split_rules(num_rows))
        for model, x in enumerate(variants)
    ]
    requests = dict(enumerate(map(next, trainers)))
    ensembles = {}
    while requests:
        histograms_by_model = binned.sums(requests)
        requests = {}
        for model, histograms in histograms_by_model.items():
            try:
                requests[model] = trainers[model].send(histograms)
            except StopIteration as stop:
                ensembles[model] = stop.value
    return [ensembles[model] for model in range(len(trainers))]


def _fit_ensemble(
    binned: BinnedRows,
    model: int,
    settings: BoostingSettings,
    constraints: SplitConstraints,
) -> Generator[LevelRequest, LevelHistograms, list[dict[int, FittedNode]]]:
    """Fit one tree per round to the current residuals, with no shrinkage on the first tree."""
    rng = np.random.default_rng(settings.seed % 2**64)
    trees: list[dict[int, FittedNode]] = []
    best_error, best_num_trees = math.inf, 0
    while len(trees) < settings.rounds or settings.stopping_share:
        sample = RowSample(settings.row_share, *rng.integers(2**32, size=2).tolist())
        [root_histogram], error = yield LevelRequest({}, [1], sample)
        if settings.stopping_share and trees:
            if error < best_error:
                best_error, best_num_trees = error, len(trees)
            if error > best_error or len(trees) == settings.rounds:
                return trees[:best_num_trees]
        if not root_histogram.any():
            # The sample can be empty on very small datasets, so fall back to all rows.
            [root_histogram], _ = yield LevelRequest({}, [1], sample := RowSample())
        rate = settings.learning_rate if trees else 1.0
        nodes, binned_tree = yield from grow_tree(
            binned.unit, root_histogram, sample, rate, constraints, rng
        )
        binned.subtract(model, binned_tree)
        trees.append(nodes)
    return trees


def _choose_task_count(num_rows: int, num_cores: int) -> int:
    num_waves = math.ceil(num_rows / (num_cores * MAX_ROWS_PER_TASK))
    return min(num_waves * num_cores, math.ceil(num_rows / MIN_ROWS_PER_TASK))
