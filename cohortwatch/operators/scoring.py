"""Score prediction requests and stored treatments with a released model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.labels import predicted_class, risk_alert, risk_band
from cohortwatch.functions.numbers import round_probability
from cohortwatch.functions.text import MISSING_CATEGORY
from cohortwatch.models.trees import TreeEnsemble
from cohortwatch.operators.features import Preprocessor
from cohortwatch.operators.history import build_as_of_lookup, rate_series, usage_series
from cohortwatch.operators.requests import (
    REQUEST_DEFAULTS,
    REQUEST_ID,
    select_valid_requests,
    validate_requests,
)
from cohortwatch.operators.scaling import apply_scaler
from cohortwatch.schema import (
    DATE,
    RATE_HISTORY,
    RATE_KEYS,
    RECORD_ID,
    USAGE_HISTORY,
    USAGE_KEYS,
)
from cohortwatch.session import run_concurrently
from cohortwatch.sources.storage import materialize


@dataclass(frozen=True)
class Release:
    """A boosted model together with the vocabularies, scaler and feature order that it was trained with."""

    preprocessor: Preprocessor
    trees: TreeEnsemble

    def score(self, df: DataFrame, row_key: str = RECORD_ID) -> DataFrame:
        """Preprocess raw features and add ``margin``, ``probability``, ``prediction`` and ``risk_level``."""
        return self.score_scaled(self.preprocessor.transform(df, row_key))

    def score_scaled(self, scaled_df: DataFrame) -> DataFrame:
        """Like ``score``, but for features that are already encoded and scaled."""
        probability = F.col("probability")
        return self.trees.score(scaled_df).withColumns(
            {
                "prediction": predicted_class(probability),
                "risk_level": risk_band(probability),
            }
        )


def reported_probability(alias: str = "resistance_probability") -> Column:
    """Return the rounded probability reported to callers. The risk level always uses the unrounded value."""
    return round_probability("probability").alias(alias)


def score_requests(requests: DataFrame, release: Release) -> DataFrame:
    """Add each request's prediction, or its ``error`` if it is not ``valid``. Supports batch and streaming input."""
    is_valid = F.col("error").isNull()
    scored_df = release.score(validate_requests(requests), REQUEST_ID)
    return scored_df.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in ("probability", "risk_level")}
    ).select(
        *requests.columns,
        is_valid.alias("valid"),
        "error",
        "probability",
        reported_probability(),
        "risk_level",
        risk_alert(F.col("risk_level")).alias("alert"),
    )


def get_high_risk_requests(requests: DataFrame, release: Release) -> DataFrame:
    """Return the scaled features and scores of requests with risk level 'High'."""
    return release.score(select_valid_requests(requests), REQUEST_ID).filter(
        F.col("risk_level") == "High"
    )


def fill_request_histories(requests: DataFrame, treatments: DataFrame) -> DataFrame:
    """Return valid requests, filling omitted history features from the days before each request."""
    defaults = {
        key: None if key.lower() in (RATE_HISTORY, USAGE_HISTORY) else default
        for key, default in REQUEST_DEFAULTS.items()
    }
    valid_df = materialize(
        select_valid_requests(requests, defaults).withColumn(
            DATE, F.to_date("received_at")
        )
    )
    rate_lookup, usage_lookup = run_concurrently(
        requests.sparkSession,
        lambda: build_as_of_lookup(
            valid_df, rate_series(treatments), RATE_KEYS, "rolling_rate"
        ),
        lambda: build_as_of_lookup(
            valid_df, usage_series(treatments), USAGE_KEYS, "rolling_count"
        ),
    )
    history_exprs = {
        RATE_HISTORY: F.coalesce(RATE_HISTORY, "rolling_rate", F.lit(0.0)),
        USAGE_HISTORY: F.coalesce(USAGE_HISTORY, "rolling_count", F.lit(0.0)),
    }
    return (
        rate_lookup.join(usage_lookup.join(valid_df, REQUEST_ID), REQUEST_ID)
        .withColumns(history_exprs)
        .select(*valid_df.columns)
    )


def antibiotic_alternatives(
    requests: DataFrame, release: Release, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` alternative antibiotics with the lowest predicted resistance per high-risk request.

    Every other antibiotic in the model's vocabulary is scored with the remaining features held constant.
    """
    valid_df = select_valid_requests(requests).withColumn(
        "_prescribed", F.col("antibiotic")
    )
    fixed_features = [
        name for name in release.preprocessor.features if name != "antibiotic"
    ]
    vocabulary = release.preprocessor.vocabulary
    codes = F.sequence(F.lit(0), F.lit(vocabulary.columns["antibiotic"].categories - 1))
    exploded_df = (
        release.score(valid_df, REQUEST_ID)
        .filter(F.col("risk_level") == "High")
        .select(
            REQUEST_ID,
            "_prescribed",
            *fixed_features,
            reported_probability("current_probability"),
        )
        .withColumn("code", F.explode(codes))
    )
    candidates = (
        vocabulary.categories_by_code("antibiotic")
        .join(exploded_df, REQUEST_ID)
        .withColumnsRenamed({"code": "antibiotic", "category": "_candidate"})
        .filter(~F.col("_candidate").isin(F.col("_prescribed"), MISSING_CATEGORY))
    )
    antibiotic_scaler = [
        scale
        for scale in release.preprocessor.scaler
        if scale.feature_name == "antibiotic"
    ]
    scored_df = release.score_scaled(
        apply_scaler(candidates, antibiotic_scaler)
    ).select(
        REQUEST_ID,
        F.col("_candidate").alias("antibiotic"),
        reported_probability(),
        "risk_level",
        "current_probability",
    )
    rank = F.row_number().over(
        Window.partitionBy(REQUEST_ID).orderBy("resistance_probability", "antibiotic")
    )
    return scored_df.select(
        REQUEST_ID, rank.alias("place"), *scored_df.columns[1:]
    ).filter(F.col("place") <= top_n)


def compare_releases(
    requests: DataFrame, old_release: Release, new_release: Release
) -> DataFrame:
    """Score valid requests with two releases in one pass, each using its own encoding and scaling."""
    valid_df = select_valid_requests(requests).withColumn(
        "_raw", F.struct(*new_release.preprocessor.features)
    )
    old_scores = old_release.score(valid_df, REQUEST_ID).select(
        REQUEST_ID,
        reported_probability("old_probability"),
        F.col("risk_level").alias("old_level"),
        "_raw.*",
    )
    return new_release.score(old_scores, REQUEST_ID).select(
        REQUEST_ID,
        "old_probability",
        "old_level",
        F.col("probability").alias("new_probability"),
        F.col("risk_level").alias("new_level"),
    )


def hourly_activity(responses: DataFrame) -> DataFrame:
    """Count scored requests per hour by validity and risk level. Supports batch and streaming input."""
    received_at = F.col("received_at")
    # Avoid ``date_trunc``, which depends on the session time zone and its DST transitions.
    hour_start = F.timestamp_add(
        "HOUR", F.hour(received_at), F.to_date(received_at).cast("timestamp_ntz")
    )
    return responses.groupBy(hour_start.alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("valid")).alias("invalid"),
        *(
            F.count_if(F.col("risk_level") == level).alias(level.lower())
            for level in ("Low", "Medium", "High")
        ),
        F.avg("probability").alias("mean_probability"),
    )
