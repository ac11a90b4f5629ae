"""User and business features for the boosted-tree models."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit
from pyspark.sql.types import StringType

from starcast.concurrency import run_concurrently
from starcast.functions.numeric import finite
from starcast.functions.text_values import flag_or_numeral, iso_date, seconds_until
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize

VOTES = ("useful", "funny", "cool")
USER_METRICS = ("average_stars", "review_count", "fans")
BUSINESS_METRICS = ("stars", "review_count")

BASIC_FEATURES = (
    *(f"mean_{vote}" for vote in VOTES),
    *(f"user_{metric}" for metric in USER_METRICS),
    *(f"business_{metric}" for metric in BUSINESS_METRICS),
)

# Default dotted field paths for the extended features, and the reference date for computing ages.
USER_FIELDS = (*USER_METRICS, "member_since")
BUSINESS_FIELDS = (
    *BUSINESS_METRICS,
    "attributes.price_range",
    "attributes.takes_cards",
    "attributes.parking.lot",
)
AS_OF = date(2025, 1, 1)


def review_votes(reviews: DataFrame) -> DataFrame:
    """Return the review count and mean votes per business. Also supports streaming input."""
    means = (avg(vote).alias(f"mean_{vote}") for vote in VOTES)
    return (
        reviews.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(count("*").alias("review_rows"), *means)
    )


def get_latest_metrics(
    records: DataFrame, key: str, metrics: Sequence[str]
) -> DataFrame:
    """Return each id's latest metrics as doubles, even if null, and its ``records`` count."""
    latest_metrics = (
        expr(f"double(max_by({metric}, line_no)) AS {metric}") for metric in metrics
    )
    return (
        records.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*latest_metrics, count("*").alias("records"))
    )


@dataclass(frozen=True)
class BasicLookups:
    """User and business lookup tables for ``BASIC_FEATURES``, each with one row per id."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def from_records(
        cls, reviews: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> "BasicLookups":
        """Build the lookups from raw records, using the latest record for each id."""
        return cls.from_figures(
            review_votes(reviews),
            get_latest_metrics(users, "user_id", USER_METRICS),
            get_latest_metrics(businesses, "business_id", BUSINESS_METRICS),
        )

    @classmethod
    def from_figures(
        cls, votes: DataFrame, users: DataFrame, businesses: DataFrame
    ) -> "BasicLookups":
        """Build the lookups from tables that already have one row per id."""
        return cls(
            _select_finite_columns(users, "user_id", USER_METRICS, "user_"),
            _select_finite_columns(
                businesses, "business_id", BUSINESS_METRICS, "business_"
            ).join(
                _select_finite_columns(
                    votes, "business_id", [f"mean_{vote}" for vote in VOTES]
                ),
                "business_id",
                "full",
            ),
        )

    def stored(self) -> "BasicLookups":
        """Materialize both lookup tables, for jobs that read them more than once."""
        writes = (
            partial(materialize, table) for table in (self.users, self.businesses)
        )
        return BasicLookups(*run_concurrently(self.users.sparkSession, writes))

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Join the features to every row. Unknown ids get null features."""
        return skew_safe_join(
            skew_safe_join(pairs, self.users, "user_id"), self.businesses, "business_id"
        )


def path_to_column_name(path: str) -> str:
    """Convert a dotted path to a column name, such as ``parking_lot`` or ``member_seconds``."""
    name = path.removeprefix("attributes.").replace(".", "_")
    return name.removesuffix("_since") + "_seconds" if name.endswith("_since") else name


def average_fields(
    records: DataFrame, key: str, paths: Sequence[str], as_of: date = AS_OF
) -> DataFrame:
    """Average the fields at the given dotted paths per id, ignoring missing values.

    Fields named ``*_since`` are parsed as dates and converted to an age in seconds. Other strings
    are parsed as 1 for "True", 0 for "False", or their numeric value.
    """
    means = (
        avg(_parse_numeric_field(records, path, as_of)).alias(path_to_column_name(path))
        for path in paths
    )
    return records.filter(col(key).isNotNull()).groupBy(key).agg(*means)


def count_rows_by_key(events: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count rows per non-null key, returning the counts in ``count_col``."""
    return (
        events.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias(count_col))
    )


def with_counts(
    df: DataFrame, events: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Add event counts to rows with unique ids, imputing the mean count for ids without events."""
    counts = count_rows_by_key(events, key, count_col)
    mean_count = counts.agg(avg(count_col)).scalar()
    imputed_count = coalesce(col(count_col).cast("double"), mean_count)
    return df.join(counts, key, "left").withColumn(count_col, imputed_count)


@dataclass(frozen=True)
class ExtendedFeatures:
    """Averaged user and business fields plus tip and photo counts, built from raw records."""

    users: DataFrame
    businesses: DataFrame
    tips: DataFrame
    photos: DataFrame
    user_fields: Sequence[str] = USER_FIELDS
    business_fields: Sequence[str] = BUSINESS_FIELDS
    as_of: date = AS_OF

    @property
    def names(self) -> list[str]:
        """The feature column names, in model input order."""
        return [
            *(_feature_name("user", path) for path in self.user_fields),
            *(_feature_name("business", path) for path in self.business_fields),
            "user_tips",
            "business_tips",
            "business_photos",
        ]

    def for_training(self, ratings: DataFrame) -> DataFrame:
        """Add the features, keeping only ratings whose user and business both have records."""
        enriched = self._attach(ratings).filter("has_user AND has_business")
        return enriched.select(*ratings.columns, *self.names)

    def for_scoring(self, pairs: DataFrame) -> DataFrame:
        """Add the features to every pair. Fields default to zero for ids without records."""
        return self._attach(pairs).select(*pairs.columns, *self.names)

    def _attach(self, df: DataFrame) -> DataFrame:
        user_events = {"user_tips": self.tips}
        business_events = {"business_tips": self.tips, "business_photos": self.photos}
        df = self._attach_side(df, "user", self.users, self.user_fields, user_events)
        return self._attach_side(
            df, "business", self.businesses, self.business_fields, business_events
        )

    def _attach_side(
        self,
        df: DataFrame,
        entity: str,
        records: DataFrame,
        paths: Sequence[str],
        events: dict[str, DataFrame],
    ) -> DataFrame:
        """Add an entity's features through one lookup table, so ``df`` is joined only once."""
        key = f"{entity}_id"
        has_records_col = f"has_{entity}"
        feature_cols = [_feature_name(entity, path) for path in paths]
        lookup = average_fields(records, key, paths, self.as_of).toDF(
            key, *feature_cols
        )
        lookup = lookup.withColumn(has_records_col, lit(True))
        imputed_cols = {
            name: expr(f"if({has_records_col}, `{name}`, 0D)") for name in feature_cols
        }
        for name, source in events.items():
            counts = count_rows_by_key(source, key, name)
            lookup = lookup.join(counts, key, "full")
            imputed_cols[name] = coalesce(
                col(name).cast("double"), counts.agg(avg(name)).scalar()
            )
        return skew_safe_join(df, lookup, key).withColumns(imputed_cols)


def _feature_name(entity: str, path: str) -> str:
    """Prefix plain top-level fields with the entity, since both entities have ``review_count``."""
    name = path_to_column_name(path)
    return f"{entity}_{name}" if name == path else name


def _parse_numeric_field(records: DataFrame, path: str, as_of: date) -> Column:
    value = col(path)
    if path.endswith("_since"):
        return seconds_until(iso_date(value.cast("string")), as_of)
    is_string = isinstance(records.select(value).schema[0].dataType, StringType)
    return finite(flag_or_numeral(value) if is_string else value)


def _select_finite_columns(
    df: DataFrame, key: str, columns: Sequence[str], prefix: str = ""
) -> DataFrame:
    return df.select(key, *(finite(col(name)).alias(prefix + name) for name in columns))
