"""Build the dashboard table from the surveillance report, model metrics and feature importance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.models.classifiers import BOOSTED
from cohortwatch.operators.explain import mean_attributions
from cohortwatch.operators.metrics import compare_models, stored_scores
from cohortwatch.operators.rows import filter_non_null
from cohortwatch.operators.surveillance import ALL_SEGMENT, SEGMENT
from cohortwatch.plans.intake import accepted_records, ingest_csv
from cohortwatch.plans.reporting import REPORT_PARTS, publish_report, read_report
from cohortwatch.plans.serving import ModelAudit, ReleaseLoader
from cohortwatch.plans.training import (
    read_feature_ranking,
    store_feature_importance,
    store_metrics,
)
from cohortwatch.schema import LABEL
from cohortwatch.session import run_concurrently
from cohortwatch.sources.metric_reports import metric_rows, read_metrics
from cohortwatch.sources.storage import (
    exists,
    latest_version,
    materialize,
    publish,
    publish_table,
    get_published_table_folder,
)


def publish_audit(audit: ModelAudit, path: str) -> str:
    """Publish a released model's holdout metrics and feature importance in the evaluation output layout."""
    spark = audit.enriched.sparkSession
    test_df = materialize(audit.test_rows.select(LABEL, *audit.features))
    scored_df = audit.release.score_scaled(filter_non_null(test_df, LABEL)).withColumn(
        "model", F.lit(BOOSTED)
    )
    with publish(spark, path) as folder:
        run_concurrently(
            spark,
            lambda: store_metrics(
                compare_models(stored_scores(scored_df, ["model"])), folder
            ),
            lambda: store_feature_importance(
                mean_attributions(audit.explain(test_df), audit.features), folder
            ),
        )
    return folder


def _build_panel(
    name: str, df: DataFrame, records: str, value: str, **overrides: str
) -> DataFrame:
    """Project ``df`` to the dashboard schema. ``records``, ``value`` and ``overrides`` are SQL column expressions."""
    column_exprs = {
        SEGMENT: SEGMENT,
        "item": "''",
        "detail": "''",
        "records": records,
        "value": value,
    }
    column_exprs |= {"importance_rank": "int(NULL)"} | overrides
    return df.selectExpr(
        f"'{name}' AS panel",
        *(f"{expr} AS {column}" for column, expr in column_exprs.items()),
    )


def build_model_panels(spark: SparkSession, evaluation_path: str) -> list[DataFrame]:
    """Build the boosted model's ``quality`` and ``importance`` panels, skipping any whose input is missing."""
    folder = latest_version(spark, evaluation_path)
    panels = []
    if folder and exists(spark, f"{folder}/report"):
        case_counts_df = (
            spark.read.parquet(f"{folder}/metrics")
            .filter(F.col("model") == BOOSTED)
            .select("model", "cases")
        )
        metrics_df = case_counts_df.join(
            metric_rows(read_metrics(spark, f"{folder}/report")), "model"
        )
        panels.append(
            _build_panel(
                "quality",
                metrics_df,
                "cases",
                "roc_auc",
                segment=f"'{ALL_SEGMENT}'",
                item="'ROC-AUC'",
            )
        )
    if folder and exists(spark, f"{folder}/feature_importance"):
        overrides = {
            SEGMENT: f"'{ALL_SEGMENT}'",
            "item": "feature_name",
            "importance_rank": "importance_rank",
        }
        panels.append(
            _build_panel(
                "importance",
                read_feature_ranking(spark, folder),
                "records",
                "mean_abs_shap",
                **overrides,
            )
        )
    return panels


def publish_dashboard(
    spark: SparkSession, report_path: str, evaluation_path: str, path: str
) -> DataFrame:
    """Publish one row per dashboard metric from a stored report and, if available, the model evaluation."""
    summary_df, trend_df, crosstab_df = (
        read_report(spark, report_path, part) for part in REPORT_PARTS
    )
    panels = [
        _build_panel("overall", summary_df, "total", "resistant_pct"),
        _build_panel(
            "alert",
            filter_non_null(summary_df, "latest_date"),
            "recent_total",
            "recent_pct",
            item="alert_level",
        ),
        _build_panel("trend", trend_df, "total", "resistant_pct", item="month_label"),
        _build_panel(
            "heatmap",
            crosstab_df,
            "total",
            "resistant_pct",
            item="bacterial_strain",
            detail="antibiotic",
        ),
        *build_model_panels(spark, evaluation_path),
    ]
    return publish_table(
        reduce(DataFrame.unionByName, panels).orderBy(
            SEGMENT, "panel", "item", "detail"
        ),
        path,
    )


def read_dashboard(
    spark: SparkSession, path: str, segment: str = ALL_SEGMENT
) -> DataFrame:
    """Read the dashboard rows for one segment. The table is sorted by segment, which enables data skipping."""
    return spark.read.parquet(get_published_table_folder(spark, path)).filter(
        F.col(SEGMENT) == segment
    )


def dashboard_from_csv(
    spark: SparkSession,
    csv: DataFrame | str,
    path: str,
    load_release: ReleaseLoader | None = None,
) -> DataFrame:
    """Build the dashboard from a DataFrame of raw lines or a CSV path. Missing files are treated as empty input.

    Publishes ``ingest`` (including quarantined lines), ``report``, ``evaluation`` and ``dashboard`` under ``path``.
    Without ``load_release``, the dashboard uses the previously published evaluation, if any.
    """
    treatments = accepted_records(
        ingest_csv(spark, csv, f"{path}/ingest", missing_ok=True)
    )
    tasks = [lambda: publish_report(treatments, f"{path}/report")]
    if load_release:
        tasks.append(
            lambda: publish_audit(
                ModelAudit.of(treatments, load_release), f"{path}/evaluation"
            )
        )
    run_concurrently(spark, *tasks)
    return publish_dashboard(
        spark, f"{path}/report", f"{path}/evaluation", f"{path}/dashboard"
    )
