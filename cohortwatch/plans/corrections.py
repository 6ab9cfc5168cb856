"""Apply a change feed of new and corrected records to stored tables.

Tables are bucketed by key, so only the affected buckets are read and rewritten. Each update is published
atomically, so an interrupted run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortwatch.operators.features import enrich
from cohortwatch.operators.history import usage_series
from cohortwatch.operators.revisions import (
    SERIES_KEYS,
    VERSION_COLUMNS,
    with_initial_version,
    find_revisions,
    to_signed_records,
    compute_usage_changes,
)
from cohortwatch.operators.scoring import Release
from cohortwatch.plans.serving import predict_treatments, read_predictions
from cohortwatch.schema import DATE, RECORD_ID, TABLES, USAGE_KEYS, struct_of
from cohortwatch.session import run_concurrently
from cohortwatch.sources.buckets import BucketedTable
from cohortwatch.sources.storage import (
    is_built_from,
    latest_version,
    materialize,
    publish,
    require_version,
    write_table,
)

RECORD_SCHEMA = StructType([*TABLES["treatment_feed"], *struct_of(change=StringType())])
COUNTED_VERSIONS_SCHEMA = StructType(
    [RECORD_SCHEMA[name] for name in (RECORD_ID, *VERSION_COLUMNS, *SERIES_KEYS)]
)
SERIES_SCHEMA = f"hospital_id string, antibiotic string, {DATE} date, daily_count long, rolling_count long, prior_count long"


def _records_table(path: str) -> BucketedTable:
    return BucketedTable(path, "records", RECORD_SCHEMA, [RECORD_ID])


def init_treatment_store(treatments: DataFrame, path: str) -> None:
    """Initialize a treatment store at ``path`` if none exists."""
    spark = treatments.sparkSession
    if latest_version(spark, path) is None:
        with publish(spark, path) as version_dir:
            initial_df = with_initial_version(treatments).withColumn(
                "change", F.lit("kept")
            )
            _records_table(path).create(initial_df, treatments.count(), version_dir)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each record, with its ``change`` type: 'kept', 'updated' or 'inserted'."""
    return _records_table(path).read(spark, require_version(spark, path))


def merge_feed(feed: DataFrame, path: str) -> None:
    """Upsert feed records by record ID, ignoring any that are not newer than the stored version."""
    spark = feed.sparkSession
    records_table = _records_table(path)
    affected_buckets = records_table.part(spark, require_version(spark, path), feed)
    change_type = F.when(F.col("previous.change") != "inserted", "updated").otherwise(
        "inserted"
    )
    revisions = find_revisions(
        affected_buckets.rows.select(RECORD_ID, *VERSION_COLUMNS, "change"), feed
    )
    upserts = materialize(revisions.withColumn("change", change_type).drop("previous"))
    if not upserts.isEmpty():
        with publish(spark, path) as version_dir:
            records_table.upsert(affected_buckets, upserts, [RECORD_ID], version_dir)


def _usage_tables(path: str) -> tuple[BucketedTable, BucketedTable]:
    """Return the usage series table and the table that tracks which version of each record was counted."""
    series_table = BucketedTable(path, "series", SERIES_SCHEMA, USAGE_KEYS)
    return series_table, BucketedTable(
        path, "counted", COUNTED_VERSIONS_SCHEMA, [RECORD_ID]
    )


def init_usage_series_store(treatments: DataFrame, path: str) -> None:
    """Initialize a usage series store at ``path`` if none exists."""
    spark, (series_table, counted_table) = treatments.sparkSession, _usage_tables(path)
    if latest_version(spark, path) is None:
        row_count = treatments.count()
        with publish(spark, path) as version_dir:
            run_concurrently(
                spark,
                lambda: series_table.create(
                    usage_series(treatments), row_count, version_dir
                ),
                lambda: counted_table.create(
                    with_initial_version(treatments).select(
                        *COUNTED_VERSIONS_SCHEMA.names
                    ),
                    row_count,
                    version_dir,
                ),
            )


def read_usage_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored usage series with all changes applied."""
    return _usage_tables(path)[0].read(spark, require_version(spark, path))


def refresh_usage_series(feed: DataFrame, path: str) -> DataFrame:
    """Incrementally update the stored usage series from a feed and return the changed rows.

    The counted record versions are published together with the series, so replayed records are never double-counted.
    """
    spark, (series_table, counted_table) = feed.sparkSession, _usage_tables(path)
    previous_version = require_version(spark, path)
    incoming_df = feed.select(*COUNTED_VERSIONS_SCHEMA.names)
    counted_buckets = counted_table.part(spark, previous_version, incoming_df)
    revisions = materialize(find_revisions(counted_buckets.rows, incoming_df))
    deltas = to_signed_records(revisions, SERIES_KEYS)
    series_buckets = series_table.part(spark, previous_version, deltas)
    with publish(spark, path) as version_dir:
        changes = write_table(
            compute_usage_changes(series_buckets.rows, deltas),
            f"{version_dir}/last_refresh",
        )
        run_concurrently(
            spark,
            lambda: series_table.upsert(
                series_buckets,
                changes.drop("change"),
                SERIES_KEYS,
                version_dir,
                "daily_count IS NOT NULL",
            ),
            lambda: counted_table.upsert(
                counted_buckets, revisions.drop("previous"), [RECORD_ID], version_dir
            ),
        )
    return changes


def _score_store(spark: SparkSession, release: Release, path: str) -> DataFrame:
    """Return predictions for the current stored treatments, recomputing only if the treatments have changed."""
    treatments_version = require_version(spark, f"{path}/treatments")
    predictions_path = f"{path}/predictions"
    if is_built_from(
        spark, latest_version(spark, predictions_path), treatments_version
    ):
        return read_predictions(spark, predictions_path)
    merged_df = read_merged(spark, f"{path}/treatments").select(
        *TABLES["treatments"].names
    )
    return predict_treatments(
        enrich(merged_df), release, predictions_path, source=treatments_version
    )


def init_prediction_store(treatments: DataFrame, release: Release, path: str) -> None:
    """Initialize a store of treatments and their predictions for one release at ``path`` if none exists."""
    init_treatment_store(treatments, f"{path}/treatments")
    if latest_version(treatments.sparkSession, f"{path}/predictions") is None:
        _score_store(treatments.sparkSession, release, path)


def refresh_predictions(feed: DataFrame, release: Release, path: str) -> DataFrame:
    """Update the stored predictions from a feed and return the records that are new or changed risk level.

    A single feed record can change the imputed values for the whole table, so every record is rescored.
    """
    spark = feed.sparkSession

    def prefix_score_columns(prefix: str, predictions: DataFrame) -> DataFrame:
        return predictions.selectExpr(
            RECORD_ID,
            f"probability AS {prefix}_probability",
            f"risk_level AS {prefix}_level",
        )

    old_scores = prefix_score_columns(
        "old", read_predictions(spark, f"{path}/predictions")
    )
    merge_feed(feed, f"{path}/treatments")
    new_scores = prefix_score_columns("new", _score_store(spark, release, path))
    risk_changes = old_scores.join(new_scores, RECORD_ID, "right").filter(
        "old_level IS DISTINCT FROM new_level"
    )
    return (
        read_merged(spark, f"{path}/treatments")
        .select(RECORD_ID, "change")
        .join(risk_changes, RECORD_ID)
    )
