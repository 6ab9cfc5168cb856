"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.models.classifiers import SingleClassError
from cohortwatch.operators.features import enrich
from cohortwatch.operators.scoring import Release
from cohortwatch.operators.surveillance import (
    ALL_SEGMENT,
    filter_segment,
    format_kpis,
    rate_heatmap,
)
from cohortwatch.plans import corrections, offline, serving
from cohortwatch.plans.batch_scoring import predict_from_csv
from cohortwatch.plans.dashboard import (
    dashboard_from_csv,
    build_model_panels,
    read_dashboard,
)
from cohortwatch.plans.intake import (
    accepted_records,
    export_treatments,
    ingest_csv,
    load_csv,
)
from cohortwatch.plans.preparation import publish_inference
from cohortwatch.plans.reporting import REPORT_PARTS, publish_report, read_report
from cohortwatch.plans.training import publish_release
from cohortwatch.queries import (
    evaluation,
    explanation,
    features,
    intake,
    scoring,
    streams,
    surveillance,
    training,
)
from cohortwatch.queries.inputs import read_requests, read_treatments
from cohortwatch.session import build_session
from cohortwatch.sources.artifacts import deployed_release, is_deployed, load_release
from cohortwatch.sources.storage import MissingInputError, require_version
from cohortwatch.sources.tables import read_table, read_folder_stream
from cohortwatch.streaming.history import history_feature_stream
from cohortwatch.streaming.intake import ingest_csv_stream
from cohortwatch.streaming.requests import request_monitor_stream, score_stream
from cohortwatch.streaming.surveillance import alert_stream, corrected_trend_stream

QUERY_MODULES = (
    intake,
    features,
    surveillance,
    scoring,
    explanation,
    evaluation,
    training,
    streams,
)

# Input table for each streaming job.
STREAM_INPUT_TABLES = {
    "ingest": "treatment_lines",
    "alerts": "treatments",
    "histories": "treatments",
    "trend": "treatment_feed",
    "score": "scoring_requests",
    "monitor": "scoring_requests",
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _model(spark: SparkSession, options: Namespace) -> Release:
    if options.release:
        return load_release(spark, require_version(spark, options.release))
    return deployed_release(spark, options.data)


def _read_treatments(
    spark: SparkSession, options: Namespace, missing_ok: bool = False
) -> DataFrame:
    """Read treatments from CSV if given, else from the table. Invalid CSV rows are quarantined in the output folder."""
    if options.csv:
        return accepted_records(
            ingest_csv(spark, options.csv, f"{options.output}/ingest", missing_ok)
        )
    return read_table(spark, options.data, "treatments", missing_ok)


def load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files into a new data folder based on their headers, and print its path."""
    print(load_csv(spark, options.files, options.output))


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query, and show the first rows or save the full result."""
    result_df = get_named_queries()[options.name](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def train(spark: SparkSession, options: Namespace) -> None:
    """Run the offline training pipeline from CSV ingestion to the model report, or a single stage of it."""
    completed_stages = offline.run_offline(
        spark, options.work, options.csv, options.stage, options.settings
    )
    print(f"Stages run: {', '.join(completed_stages) or 'none'}")
    if not offline.get_pending_stages(spark, options.work):
        offline.model_report(spark, options.work).show(truncate=False)


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Prepare features, train the models and evaluate them, starting from the treatment table."""
    offline.retrain(
        read_treatments(spark, options.data), options.work, options.settings
    ).show(truncate=False)


def release(spark: SparkSession, options: Namespace) -> None:
    """Publish the boosted model from a train or retrain run for scoring."""
    prepare_path, train_path = (
        require_version(spark, f"{options.work}/{stage}")
        for stage in ("prepare", "train")
    )
    print(publish_release(spark, prepare_path, train_path, options.output))


def prepare(spark: SparkSession, options: Namespace) -> None:
    """Publish each treatment's features, both preprocessed for a released model and in human-readable form."""
    preprocessor = _model(spark, options).preprocessor
    print(
        publish_inference(
            _read_treatments(spark, options), preprocessor, options.output
        )
    )


def score(spark: SparkSession, options: Namespace) -> None:
    """Score the prediction request table and publish the responses."""
    serving.publish_responses(
        read_requests(spark, options.data), _model(spark, options), options.output
    )


def predict(spark: SparkSession, options: Namespace) -> None:
    """Batch-score the treatment table or the given CSV files."""
    model = _model(spark, options)
    if options.csv:
        predict_from_csv(spark, options.csv, model, options.output)
    else:
        serving.predict_treatments(
            enrich(read_treatments(spark, options.data)), model, options.output
        )


def explain(spark: SparkSession, options: Namespace) -> None:
    """Publish Shapley values and their summary for the holdout set."""
    audit = serving.ModelAudit.of(
        read_treatments(spark, options.data), lambda: _model(spark, options)
    )
    serving.explain_holdout(audit, f"{options.output}/attributions")
    serving.summarise_holdout(audit, f"{options.output}/summary").orderBy(
        "importance_rank"
    ).show(truncate=False)


def report(spark: SparkSession, options: Namespace) -> None:
    """Publish the surveillance report and show one segment, optionally with a trained model's saved metrics."""
    publish_report(_read_treatments(spark, options, missing_ok=True), options.output)
    summary, trend, crosstab = (
        read_report(spark, options.output, part, options.region)
        for part in REPORT_PARTS
    )
    format_kpis(summary).show(truncate=False, vertical=True)
    trend.orderBy("month_label", ascending=False).show()
    rate_heatmap(crosstab, options.region).show()
    for panel in (
        build_model_panels(spark, f"{options.trained}/evaluate")
        if options.trained
        else []
    ):
        panel.orderBy("importance_rank").select("panel", "item", "value").show(
            truncate=False
        )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Publish dashboard metrics from CSV files, with model performance and feature importance if a model exists."""
    has_model = options.release or is_deployed(spark, options.data)
    dashboard_from_csv(
        spark,
        options.files,
        options.output,
        partial(_model, spark, options) if has_model else None,
    )
    metrics_df = read_dashboard(spark, f"{options.output}/dashboard", options.region)
    metrics_df.filter("panel NOT IN ('trend', 'heatmap')").orderBy(
        "importance_rank", "panel"
    ).show(truncate=False)


def export(spark: SparkSession, options: Namespace) -> None:
    """Export treatments as CSV files sorted by date."""
    print(
        export_treatments(
            filter_segment(read_treatments(spark, options.data), options.region),
            options.output,
        )
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the change feed into the treatment and usage series stores, creating them on the first run."""
    treatments = read_treatments(spark, options.data)
    feed = read_table(spark, options.data, "treatment_feed")
    records_path = f"{options.output}/treatments"
    usage_path = f"{options.output}/usage"
    corrections.init_treatment_store(treatments, records_path)
    corrections.merge_feed(feed, records_path)
    corrections.init_usage_series_store(treatments, usage_path)
    corrections.refresh_usage_series(feed, usage_path)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the Parquet files in a landing folder."""
    stream_df = read_folder_stream(
        spark, options.landing, STREAM_INPUT_TABLES[options.job]
    )
    sink_args = options.output, options.interval
    jobs = {
        "ingest": lambda: ingest_csv_stream(stream_df, *sink_args),
        "alerts": lambda: alert_stream(stream_df, *sink_args),
        "histories": lambda: history_feature_stream(stream_df, *sink_args),
        "trend": lambda: corrected_trend_stream(
            read_treatments(spark, options.data), stream_df, *sink_args
        ),
        "score": lambda: score_stream(stream_df, _model(spark, options), *sink_args),
        "monitor": lambda: request_monitor_stream(
            stream_df, _model(spark, options), *sink_args
        ),
    }
    jobs[options.job]().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": sorted(get_named_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "job": {"choices": list(STREAM_INPUT_TABLES)},
        "files": {"help": "CSV file or folder"},
        "--data": {
            "default": ".",
            "help": "folder of the input tables (default: the current folder)",
        },
        "--output": {"required": True, "help": "where to publish the result"},
        "--save": {"help": "new folder for the result as Parquet"},
        "--work": {"required": True, "help": "folder of the offline job's stages"},
        "--csv": {"help": "CSV file or folder to ingest"},
        "--stage": {"choices": offline.STAGES, "help": "run only this stage"},
        "--settings": {
            "type": json.loads,
            "default": {},
            "help": 'JSON of fit arguments by model, such as {"random_forest": {"depth": 14}}',
        },
        "--release": {
            "help": "published release to use in place of the data folder's deployed model"
        },
        "--region": {"default": ALL_SEGMENT, "help": "one region in place of all"},
        "--trained": {
            "help": "work folder of a train or retrain run whose evaluation to show"
        },
        "--landing": {"required": True, "help": "folder in which new files arrive"},
        "--interval": {
            "help": "such as '1 minute'; without it the job ends when it has caught up"
        },
    }
    command_args = {
        query: ("name", "--data", "--save"),
        load: ("files", "--output"),
        train: ("--work", "--csv", "--stage", "--settings"),
        retrain: ("--work", "--data", "--settings"),
        release: ("--work", "--output"),
        prepare: ("--data", "--csv", "--output", "--release"),
        score: ("--data", "--output", "--release"),
        predict: ("--data", "--csv", "--output", "--release"),
        explain: ("--data", "--output", "--release"),
        report: ("--data", "--csv", "--output", "--region", "--trained"),
        dashboard: ("files", "--data", "--output", "--region", "--release"),
        export: ("--data", "--output", "--region"),
        merge: ("--data", "--output"),
        stream: ("job", "--landing", "--output", "--data", "--release", "--interval"),
    }
    parser = argparse.ArgumentParser(
        prog="cohortwatch", description="Antibiotic resistance jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in command_args.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortwatch").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (MissingInputError, SingleClassError) as error:
        print(f"cohortwatch: {error}", file=sys.stderr)
        return 1
    return 0
