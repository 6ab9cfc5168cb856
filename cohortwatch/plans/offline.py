"""Resumable offline pipeline: CSV ingestion, feature preparation, model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.models.classifiers import complete_rows
from cohortwatch.operators.metrics import METRICS
from cohortwatch.operators.split import TRAIN
from cohortwatch.plans.intake import (
    accepted_records,
    ingest_csv,
    quarantined_lines,
    read_ingested,
)
from cohortwatch.plans.preparation import prepare_training
from cohortwatch.plans.training import (
    DEFAULT_SETTINGS,
    Settings,
    evaluate_models,
    read_evaluation,
    train_all,
)
from cohortwatch.sources.artifacts import load_splits
from cohortwatch.sources.csv_files import files_fingerprint
from cohortwatch.sources.storage import (
    MissingInputError,
    is_built_from,
    latest_version,
    require_version,
)

STAGES = ("ingest", "prepare", "train", "evaluate")


def get_pending_stages(
    spark: SparkSession, path: str, csv_path: str | None = None
) -> tuple[str, ...]:
    """Return the first stage with missing, incomplete or stale output, and all downstream stages."""
    source = csv_path and files_fingerprint(spark, csv_path)
    for index, stage in enumerate(STAGES):
        folder = latest_version(spark, f"{path}/{stage}")
        if folder is None or (source and not is_built_from(spark, folder, source)):
            return STAGES[index:]
        source = folder
    return ()


def _run_stage(
    spark: SparkSession,
    stage: str,
    path: str,
    csv: DataFrame | str | None,
    settings: Settings,
) -> None:
    def get_stage_folder(upstream_stage: str) -> str:
        return require_version(spark, f"{path}/{upstream_stage}")

    output_path = f"{path}/{stage}"
    match stage:
        case "ingest":
            if csv is None:
                raise MissingInputError("The ingest stage needs CSV lines.")
            ingest_csv(spark, csv, output_path)
        case "prepare":
            treatments = accepted_records(read_ingested(spark, f"{path}/ingest"))
            prepare_training(treatments, output_path, source=get_stage_folder("ingest"))
        case "train":
            train_all(
                spark, get_stage_folder("prepare"), output_path, settings=settings
            )
        case "evaluate":
            evaluate_models(
                spark,
                get_stage_folder("prepare"),
                get_stage_folder("train"),
                output_path,
            )
        case _:
            raise ValueError(
                f"There is no stage {stage!r}; the stages are {', '.join(STAGES)}."
            )


def run_offline(
    spark: SparkSession,
    path: str,
    csv: DataFrame | str | None = None,
    stage: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[str, ...]:
    """Run ``stage``, or all pending stages if it is omitted, and return the stages that ran.

    ``csv`` is a DataFrame of raw lines or a CSV path. The pipeline restarts if the files differ from those last ingested.
    To ingest a new DataFrame, run the ingest stage explicitly; the downstream stages then become pending.
    """
    stages = (
        (stage,)
        if stage
        else get_pending_stages(spark, path, csv if isinstance(csv, str) else None)
    )
    for stage_name in stages:
        _run_stage(spark, stage_name, path, csv, settings)
    return stages


def retrain(
    treatments: DataFrame, path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the prepare, train and evaluate stages on typed records, and return each model's metrics."""
    spark = treatments.sparkSession
    prepare_training(treatments, f"{path}/prepare")
    for stage in ("train", "evaluate"):
        _run_stage(spark, stage, path, None, settings)
    return read_evaluation(spark, require_version(spark, f"{path}/evaluate"))


def model_report(spark: SparkSession, path: str) -> DataFrame:
    """Return each model's metrics with the line and row counts of a completed pipeline run."""
    if pending_stages := get_pending_stages(spark, path):
        raise MissingInputError(
            f"The job in {path} has not finished its {pending_stages[0]} stage."
        )
    ingested_df = read_ingested(spark, f"{path}/ingest")
    dfs_to_count = {
        "accepted_lines": accepted_records(ingested_df),
        "rejected_lines": quarantined_lines(ingested_df),
        "train_rows": complete_rows(
            load_splits(spark, require_version(spark, f"{path}/prepare"), TRAIN)
        ),
    }
    count_columns = (
        df.agg(F.count("*")).scalar().alias(name) for name, df in dfs_to_count.items()
    )
    metrics_df = read_evaluation(spark, require_version(spark, f"{path}/evaluate"))
    return metrics_df.select(
        "model", *count_columns, "test_rows", "positives", *METRICS
    )
