"""Evaluation queries for past trials and for the deployed model on stored treatments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.functions.dates import month_label
from cohortwatch.functions.labels import predicted_class
from cohortwatch.functions.numbers import fill_null
from cohortwatch.functions.text import score_text
from cohortwatch.models.classifiers import BOOSTED
from cohortwatch.operators import metrics
from cohortwatch.operators.features import REGION_NAME
from cohortwatch.operators.metrics import METRICS
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.scorecard import rule_score as scorecard_score
from cohortwatch.plans.serving import ModelAudit
from cohortwatch.queries.inputs import (
    load_deployed_audit,
    read_treatments,
    load_release_and_records,
)
from cohortwatch.schema import DATE, LABEL, RECORD_ID
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.metric_reports import (
    lookup_metric,
    read_metrics,
    report_id,
    write_metrics,
)
from cohortwatch.sources.storage import job_folder, write_table
from cohortwatch.sources.tables import read_table

TRIAL_KEYS = ("run_name", "model")


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_cases")


def _report_trials(cases_df: DataFrame, folder: str) -> DataFrame:
    metrics_df = metrics.compare_models(cases_df, TRIAL_KEYS).select(
        *TRIAL_KEYS, "cases", "positives", *METRICS
    )
    saved_metrics_df = write_table(metrics_df, f"{folder}/metrics")
    write_metrics(saved_metrics_df, f"{folder}/reports")
    return saved_metrics_df


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven evaluation metrics per trial and model, and write them as JSON reports."""
    with job_folder(spark, "compare_models") as folder:
        return _report_trials(_cases(spark, data_dir), folder)


def metric_report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the boosted model's ROC AUC in each trial's JSON report, for display on the dashboard."""
    cases_df = _cases(spark, data_dir)
    with job_folder(spark, "metric_report_lookup") as folder:
        _report_trials(cases_df, folder)
    trials_df = (
        cases_df.select("run_name")
        .distinct()
        .withColumn("report_id", report_id("run_name"))
    )
    roc_auc = lookup_metric(F.col("report"), BOOSTED, "roc_auc")
    return trials_df.join(
        read_metrics(spark, f"{folder}/reports"), "report_id", "left"
    ).select(
        "run_name",
        fill_null(F.array_size(F.map_keys("report"))).alias("models"),
        roc_auc.alias("roc_auc"),
        score_text(roc_auc).alias("auc_text"),
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC and precision-recall curves across all trials."""
    return metrics.roc_curve(_cases(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC across all trials, to within 0.001."""
    return metrics.roc_auc_approx(_cases(spark, data_dir))


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk bands with lab-observed resistance, per trial and model."""
    return metrics.risk_band_outcomes(_cases(spark, data_dir), TRIAL_KEYS)


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each treatment with the additive resistance scorecard."""
    return read_treatments(spark, data_dir).select(
        RECORD_ID, scorecard_score().alias("score")
    )


def scorecard_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scorecard and deployed model metrics on the same labelled holdout records."""
    treatments = read_treatments(spark, data_dir).withColumn(
        "scorecard", scorecard_score()
    )
    audit = ModelAudit.of(treatments, lambda: deployed_release(spark, data_dir))
    scored_df = audit.release.score_scaled(
        filter_non_null(audit.test_rows, LABEL)
    ).withColumnRenamed("probability", "served")
    unpivoted_df = scored_df.unpivot(
        LABEL, ["scorecard", "served"], "model", "probability"
    )
    unpivoted_df = metrics.stored_scores(
        unpivoted_df.withColumn("prediction", predicted_class(F.col("probability"))),
        ["model"],
    )
    return metrics.compare_models(unpivoted_df).select("model", "cases", *METRICS)


def model_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's metrics by region and month."""
    release, enriched_df = load_release_and_records(spark, data_dir)
    scored_df = release.score(filter_non_null(enriched_df, REGION_NAME, DATE, LABEL))
    monthly_scores_df = metrics.stored_scores(
        scored_df.withColumn(DATE, F.trunc(DATE, "month")), [REGION_NAME, DATE]
    )
    return metrics.compare_models(monthly_scores_df, [REGION_NAME, DATE]).select(
        F.col(REGION_NAME).alias("region"),
        month_label(DATE).alias("month_label"),
        "cases",
        "positives",
        "mean_probability",
        *METRICS,
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's holdout log loss and accuracy after each boosting round."""
    audit = load_deployed_audit(spark, data_dir)
    return audit.release.trees.learning_curve(filter_non_null(audit.test_rows, LABEL))
