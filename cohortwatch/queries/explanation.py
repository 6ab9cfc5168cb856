"""Queries that explain the deployed model's predictions with SHAP values in log-odds space."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators import explain
from cohortwatch.operators.features import REGION_NAME
from cohortwatch.operators.requests import REQUEST_ID
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.scoring import get_high_risk_requests
from cohortwatch.plans import serving
from cohortwatch.queries.inputs import load_deployed_audit, read_requests
from cohortwatch.sources.storage import output_path


def explain_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact SHAP value for every holdout record and feature."""
    return serving.explain_holdout(
        load_deployed_audit(spark, data_dir), output_path(spark, "explain_holdout")
    )


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value on the holdout set, and report each feature's spread."""
    return serving.summarise_holdout(
        load_deployed_audit(spark, data_dir), output_path(spark, "shap_summary")
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether low or high values of each feature increase predicted resistance on the holdout set."""
    audit = load_deployed_audit(spark, data_dir)
    return explain.shap_dependence(audit.explain(audit.test_rows), audit.features)


def regional_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean contribution to predicted resistance per region, over all its records."""
    audit = load_deployed_audit(spark, data_dir, "table")
    shap_df = audit.explain(filter_non_null(audit.scaled, REGION_NAME))
    return explain.mean_attributions(
        shap_df, audit.features, [REGION_NAME]
    ).withColumnRenamed(REGION_NAME, "region")


def shap_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance for the full table from a sample, to within 5% or 0.002."""
    audit = load_deployed_audit(spark, data_dir, "table")
    return explain.shap_importance_approx(
        audit.release.trees, audit.scaled, audit.background, audit.holdout.records
    )


def explain_high_risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each high-risk request."""
    audit = load_deployed_audit(spark, data_dir, "background")
    shap_df = audit.explain(
        get_high_risk_requests(read_requests(spark, data_dir), audit.release)
    )
    return explain.top_attributions(shap_df, audit.features, REQUEST_ID)
