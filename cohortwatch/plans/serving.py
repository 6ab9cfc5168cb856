"""Model serving: respond to requests, and score and explain stored treatments with a released model."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.explain import (
    BACKGROUND_ROWS,
    attributions,
    shap_summary,
    shap_values,
)
from cohortwatch.operators.features import enrich
from cohortwatch.operators.requests import REQUEST_ID, validate_requests
from cohortwatch.operators.scoring import Release, score_requests
from cohortwatch.operators.split import Holdout, find_holdout
from cohortwatch.schema import RECORD_ID
from cohortwatch.session import run_concurrently
from cohortwatch.sources.storage import publish_table, get_published_table_folder

RESPONSE_SCHEMA = (
    "request_id long, received_at timestamp_ntz, request_body string, valid boolean, error string, "
    "resistance_probability double, risk_level string, alert string"
)

ReleaseLoader = Callable[[], Release]

# Which records an audit needs features for: the full table, the holdout set, or only the SHAP background set.
Coverage = Literal["table", "holdout", "background"]


def _keep_invalid_bodies(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "request_body", F.when(~F.col("valid"), F.col("request_body"))
    )


def store_validated(requests_df: DataFrame, path: str) -> DataFrame:
    """Publish parsed requests partitioned by ``valid``, retaining the body only for invalid requests."""
    validated_df = validate_requests(requests_df).withColumn(
        "valid", F.col("error").isNull()
    )
    return publish_table(_keep_invalid_bodies(validated_df), path, ["valid"])


def build_response_rows(requests_df: DataFrame, release: Release) -> DataFrame:
    """Score requests and return ``RESPONSE_SCHEMA`` rows, retaining the body only for invalid requests."""
    return _keep_invalid_bodies(
        score_requests(requests_df, release).drop("probability")
    )


def publish_responses(requests_df: DataFrame, release: Release, path: str) -> DataFrame:
    """Publish one response per request, partitioned by ``valid``. Only invalid requests retain their body."""
    return publish_table(build_response_rows(requests_df, release), path, ["valid"])


def format_responses(responses_df: DataFrame) -> DataFrame:
    """Select the client-facing columns from stored responses."""
    return responses_df.select(
        REQUEST_ID, "valid", "resistance_probability", "risk_level", "alert"
    )


def quarantined_requests(df: DataFrame) -> DataFrame:
    """Return the invalid rows of stored requests or responses, with their body and validation error."""
    return df.filter(~F.col("valid")).select(
        REQUEST_ID, "received_at", "request_body", "error"
    )


def predict_treatments(
    enriched_df: DataFrame, release: Release, path: str, source: str | None = None
) -> DataFrame:
    """Publish the model's prediction for every enriched record."""
    scored_df = release.score(enriched_df).select(
        RECORD_ID, "margin", "probability", "prediction", "risk_level"
    )
    return publish_table(scored_df, path, source=source)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest predictions published by ``predict_treatments``."""
    return spark.read.parquet(get_published_table_folder(spark, path))


@dataclass(frozen=True)
class ModelAudit:
    """A released model with the enriched treatments and holdout split used to evaluate and explain it."""

    release: Release
    enriched: DataFrame
    holdout: Holdout

    @classmethod
    def of(
        cls,
        treatments: DataFrame,
        load_release: ReleaseLoader,
        coverage: Coverage = "holdout",
    ) -> "ModelAudit":
        """Load the model, compute the holdout split, and enrich records on the dates required by ``coverage``."""
        spark = treatments.sparkSession
        compute_holdout = partial(find_holdout, treatments)
        if coverage == "table":
            return cls(
                *run_concurrently(
                    spark, load_release, partial(enrich, treatments), compute_holdout
                )
            )
        release, holdout = run_concurrently(spark, load_release, compute_holdout)
        date_filter = holdout.on_days(
            {"holdout": None, "background": BACKGROUND_ROWS}[coverage]
        )
        return cls(release, enrich(treatments, date_filter), holdout)

    @property
    def features(self) -> list[str]:
        """The model's feature names in feature vector order."""
        return self.release.preprocessor.features

    @cached_property
    def scaled(self) -> DataFrame:
        """The enriched records after encoding and scaling."""
        return self.release.preprocessor.transform(self.enriched)

    @property
    def test_rows(self) -> DataFrame:
        """The holdout records after encoding and scaling."""
        return self.scaled.filter(self.holdout.is_test)

    @property
    def background(self) -> DataFrame:
        """The earliest holdout records, used as the SHAP background set."""
        return self.holdout.first_rows(self.scaled, BACKGROUND_ROWS)

    def explain(self, scaled_df: DataFrame) -> DataFrame:
        """Add exact SHAP values to rows of scaled features."""
        return shap_values(self.release.trees, scaled_df, self.background)


def explain_holdout(audit: ModelAudit, path: str) -> DataFrame:
    """Publish a SHAP value for every holdout record and feature."""
    return publish_table(
        attributions(audit.explain(audit.test_rows), audit.features, "base_value"), path
    )


def summarise_holdout(audit: ModelAudit, path: str) -> DataFrame:
    """Publish the dashboard's SHAP feature importance ranking for the holdout set."""
    return publish_table(
        shap_summary(audit.explain(audit.test_rows), audit.features), path
    )
