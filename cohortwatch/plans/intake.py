"""CSV ingestion and export of treatment records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortwatch.operators.ingest import (
    ACCEPTED,
    HEADER,
    REJECTED,
    parse_treatment_lines,
)
from cohortwatch.operators.split import chronological_order
from cohortwatch.schema import RECORD_ID, TABLES, TREATMENT_COLUMNS, struct_of
from cohortwatch.session import ensure_min_partitions, create_small_dataframe
from cohortwatch.sources.csv_files import (
    group_files_by_header,
    files_fingerprint,
    read_csv,
    read_csv_lines,
    read_exported_csv,
    write_csv,
)
from cohortwatch.sources.storage import (
    exists,
    latest_version,
    publish,
    publish_table,
    require_version,
    get_published_table_folder,
)
from cohortwatch.sources.tables import table_path

LINE_COLUMNS = TABLES["treatment_lines"].names
INGESTED_SCHEMA = StructType(
    [
        *TABLES["treatment_lines"],
        *struct_of(outcome=StringType(), error=StringType(), **TREATMENT_COLUMNS),
    ]
)


def prepare_lines_for_storage(lines_df: DataFrame) -> DataFrame:
    """Parse and validate lines, retaining the raw text only for rejected lines."""
    is_rejected = F.col("outcome") == REJECTED
    return parse_treatment_lines(lines_df).withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    )


def ingest_lines(
    lines_df: DataFrame, path: str, source: str | None = None
) -> DataFrame:
    """Validate lines and publish them partitioned by ``outcome``.

    Accepted and quarantined rows are partitions of a single write, so each line is parsed once and the two
    stay consistent. A rerun replaces both.
    """
    return publish_table(
        prepare_lines_for_storage(ensure_min_partitions(lines_df, "line_id")),
        path,
        ["outcome"],
        source,
    )


def ingest_csv(
    spark: SparkSession, csv: DataFrame | str, path: str, missing_ok: bool = False
) -> DataFrame:
    """Ingest a DataFrame of raw lines or a CSV path, with the same output layout as ``ingest_lines``.

    Files with the standard header are validated line by line. If any header differs, as in an export, all files
    are read by header instead: every record is accepted, with its record ID as ``line_id``.
    With ``missing_ok``, missing files are treated as empty input.
    """
    if isinstance(csv, DataFrame):
        return ingest_lines(csv, path)
    if missing_ok and not exists(spark, csv):
        return ingest_lines(
            create_small_dataframe(spark, [], TABLES["treatment_lines"]), path
        )
    fingerprint = files_fingerprint(spark, csv)
    if {header.removesuffix("\r") for header in group_files_by_header(spark, csv)} <= {
        HEADER,
        "",
    }:
        return ingest_lines(read_csv_lines(spark, csv), path, fingerprint)
    accepted_df = read_csv(spark, csv).withColumns(
        {"line_id": F.col(RECORD_ID), "outcome": F.lit(ACCEPTED)}
    )
    return publish_table(
        accepted_df.to(INGESTED_SCHEMA), path, ["outcome"], fingerprint
    )


def load_csv(spark: SparkSession, csv_path: str, path: str) -> str:
    """Read CSV files by header, publish them as the ``treatments`` table, and return the new data folder."""
    with publish(spark, path, files_fingerprint(spark, csv_path)) as folder:
        read_csv(spark, csv_path).write.parquet(table_path(folder, "treatments"))
    return folder


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from the latest ingestion run."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(
        get_published_table_folder(spark, path)
    )


def accepted_records(ingested_df: DataFrame) -> DataFrame:
    """Return accepted lines as typed treatment records, using ``line_id`` as the record ID."""
    return ingested_df.filter(F.col("outcome") == ACCEPTED).select(
        F.col("line_id").alias(RECORD_ID), *TREATMENT_COLUMNS
    )


def quarantined_lines(ingested_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and validation error."""
    return ingested_df.filter(F.col("outcome") == REJECTED).select(
        *LINE_COLUMNS, "error"
    )


def export_treatments(treatments: DataFrame, path: str) -> str:
    """Publish records in chronological order as CSV files with headers, and return the version folder."""
    with publish(treatments.sparkSession, path) as folder:
        write_csv(treatments, folder, chronological_order())
    return folder


def read_export(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the latest export as a treatment table. With ``missing_ok``, return an empty table if none exists."""
    if missing_ok and latest_version(spark, path) is None:
        return create_small_dataframe(spark, [], TABLES["treatments"])
    return read_exported_csv(spark, require_version(spark, path))
