"""Command-line interface. Run with ``python -m starcast COMMAND ...`` or ``spark-submit``."""

import argparse
import inspect
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import (
    evaluation,
    features,
    hybrid,
    loads,
    models,
    neighbors,
    ratings,
    recommendations,
    restartable,
    similar,
    upserts,
)
from starcast.sources import files
from starcast.sources.predictions import write_predictions
from starcast.sources.scratch import short_lived
from starcast.streaming import feed, scoring, tables
from starcast.streaming.runner import StreamOptions

Job = Callable[..., Any]
Sink = Callable[[DataFrame, str], Any]

_PATHS = {
    "folder": "the input folder",
    "train_file": "CSV or Parquet ratings: user_id,business_id,stars",
    "test_file": "CSV or Parquet pairs to score: user_id,business_id[,stars]",
    "output": "the folder to write to; an earlier output there is set aside",
    "model_path": "the folder of the stored model",
    "store": "the folder of the stored tables",
    "work": "the folder that keeps this job's progress",
    "state": "the folder that keeps this stream's checkpoint and results",
    "first": "a prediction file",
    "second": "another prediction file",
}

# argparse settings for each job keyword argument that can be exposed as a CLI option.
_OPTION_SPECS: dict[str, dict[str, Any]] = {
    **dict.fromkeys(
        (
            "neighbors",
            "min_raters",
            "size",
            "seed",
            "length",
            "folds",
            "parts",
            "max_parts",
        ),
        {"type": int},
    ),
    **dict.fromkeys(("cf_weight", "weight", "threshold", "penalty"), {"type": float}),
    **dict.fromkeys(
        ("fields", "user_fields", "business_fields", "paths"), {"nargs": "+"}
    ),
    **dict.fromkeys(
        ("counts", "thresholds", "lengths", "depths"), {"type": int, "nargs": "+"}
    ),
    "rates": {"type": float, "nargs": "+"},
    "as_of": {"type": date.fromisoformat},
}

# Boosting hyperparameters exposed as CLI options by jobs that train tree models.
_TREE_OPTIONS = {"rounds": int, "max_depth": int, "learning_rate": float}

# Jobs grouped by path arguments and sink. The sink is None for jobs that write their own output.
_JOBS: list[tuple[str, Sink | None, list[Job]]] = [
    (
        "folder test_file output",
        None,
        [hybrid.hybrid_rating_job, models.model_rating_job, hybrid.hybrid_alpha_job],
    ),
    ("folder test_file output", write_predictions, [models.tuned_model_job]),
    (
        "train_file test_file output",
        write_predictions,
        [neighbors.cf_pearson_job, neighbors.cf_centered_job],
    ),
    ("train_file output", None, [similar.similar_businesses_lsh]),
    ("folder model_path", None, [models.train_and_store_model]),
    ("model_path test_file output", None, [models.score_with_stored_model]),
    ("folder model_path output", None, [models.model_store_and_rescore]),
    ("first second output", None, [hybrid.blend_prediction_files]),
    (
        "folder work",
        None,
        [restartable.score_pair_files, restartable.pair_scoring_resume],
    ),
    ("folder work output", None, [restartable.delivery_refresh_job]),
    ("folder store", None, [upserts.ratings_upsert, upserts.profile_stats_upsert]),
    (
        "folder store output",
        None,
        [upserts.co_rating_stats_refresh, upserts.similar_businesses_refresh],
    ),
    (
        "folder output",
        None,
        [
            loads.ratings_csv_load,
            loads.pairs_csv_load,
            loads.users_json_load,
            loads.businesses_json_load,
            loads.reviews_json_load,
            loads.tips_photos_json_load,
            models.tuned_model_export,
            recommendations.hybrid_top_recommendations,
        ],
    ),
    (
        "folder output",
        files.publish_table,
        [
            ratings.ratings_latest,
            ratings.business_rating_profiles,
            ratings.user_rating_histories,
            ratings.supported_ratings,
            ratings.cold_start_pairs,
            ratings.input_integrity_report,
            ratings.user_feed_sample,
            features.business_review_votes,
            features.user_stats_latest,
            features.business_stats_latest,
            features.engagement_counts,
            features.user_feature_table,
            features.business_feature_table,
            features.basic_training_features,
            features.basic_test_features,
            features.extended_training_features,
            features.extended_test_features,
            features.business_attribute_coverage,
            features.feature_quantiles,
            features.feature_rating_correlations,
            features.feature_drift_report,
            neighbors.cf_predict_without_self,
            neighbors.cf_lsh_neighbors_predict,
            neighbors.co_rating_stats,
            neighbors.pearson_similarities,
            neighbors.centered_similarities,
            neighbors.business_top_similar,
            neighbors.pair_neighbors_signed,
            neighbors.pair_neighbors_absolute,
            similar.similar_businesses_exact,
            similar.similar_business_groups,
            similar.lsh_recall_report,
            models.model_param_search,
            models.model_cross_validation,
            models.model_feature_importance,
            models.model_round_curve,
            models.model_prediction_explanations,
            models.model_cold_start_report,
            models.latent_factor_predictions,
            models.rating_bias_fit,
            models.bias_baseline_predictions,
            evaluation.cf_rmse_by_segment,
            evaluation.cf_error_bands,
            evaluation.neighbor_count_sweep,
            evaluation.support_threshold_sweep,
            evaluation.blend_weight_fit,
            evaluation.predictor_rmse_report,
            recommendations.user_top_recommendations,
            recommendations.recommendation_hit_rate,
            recommendations.recommendation_coverage,
        ],
    ),
    (
        "folder state",
        None,
        [
            tables.stream_ratings_upsert,
            tables.stream_business_profiles,
            tables.stream_review_votes,
            tables.stream_engagement_counts,
            scoring.stream_pair_scoring,
            scoring.stream_model_scoring,
            feed.stream_feed_distinct_users,
            feed.stream_feed_sample,
            feed.stream_feed_cold_users,
        ],
    ),
]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that takes its name, description and options from a job function."""

    job: Job
    paths: Sequence[str]
    sink: Sink | None

    @property
    def name(self) -> str:
        return self.job.__name__

    @property
    def defaults(self) -> dict[str, Any]:
        parameters = inspect.signature(self.job).parameters
        return {name: parameter.default for name, parameter in parameters.items()}

    @property
    def tree_options(self) -> dict[str, type]:
        """Boosting options to expose, excluding depth and learning rate if the job tunes them."""
        tuned = ("max_depth", "learning_rate") if "depths" in self.defaults else ()
        return {
            name: arg_type
            for name, arg_type in _TREE_OPTIONS.items()
            if name not in tuned
        }

    def add_arguments(self, parser: argparse.ArgumentParser) -> None:
        """Add the job's path arguments and options to the parser."""
        defaults = self.defaults
        for name in self.paths:
            parser.add_argument(name, help=_PATHS[name])
        for name in filter(_OPTION_SPECS.get, defaults):
            _add_option(parser, name, defaults[name], **_OPTION_SPECS[name])
        if "settings" in defaults:
            for name, arg_type in self.tree_options.items():
                _add_option(
                    parser, name, getattr(defaults["settings"], name), type=arg_type
                )
        if "state" in self.paths:
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all that are there"
            )
            parser.add_argument(
                "--interval", help='keep running, a batch every e.g. "1 minute"'
            )

    def job_arguments(self, args: Mapping[str, Any]) -> dict[str, Any]:
        """Build the job's keyword arguments from the parsed CLI arguments."""
        defaults = self.defaults
        kwargs = {name: value for name, value in args.items() if name in defaults}
        if "settings" in defaults:
            overrides = {name: args[name] for name in self.tree_options}
            kwargs["settings"] = replace(defaults["settings"], **overrides)
        if "state" in self.paths:
            kwargs["options"] = StreamOptions(
                args["state"], args["files_per_batch"], args["interval"]
            )
        return kwargs

    def run(self, spark: SparkSession, args: Mapping[str, Any]) -> None:
        """Run the job and write its result, failing fast on an invalid output path."""
        if "output" in self.paths:
            files.check_output_path(spark, args["output"], replace=True)
        with short_lived(spark):
            result = self.job(spark, **self.job_arguments(args))
            if self.sink:
                self.sink(result, args["output"])


COMMANDS = [
    Command(job, paths.split(), sink) for paths, sink, jobs in _JOBS for job in jobs
]


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "starcast", description="Predict stars for businesses."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        description = inspect.getdoc(command.job)
        subparser = subparsers.add_parser(
            command.name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        command.add_arguments(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the elapsed time. Exit with a usage message on invalid arguments."""
    args = vars(build_parser().parse_args(argv))
    command = args["command"]
    spark = SparkSession.builder.appName(f"starcast {command.name}").getOrCreate()
    start_time = time.monotonic()
    command.run(spark, args)
    print(f"{command.name} finished in {time.monotonic() - start_time:.2f} seconds")


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: Any, **kwargs: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
