"""Publish and read the per-segment surveillance report used by the resistance dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.operators.surveillance import (
    SEGMENT,
    count_daily_cases,
    monthly_trend,
    rate_crosstab,
    surveillance_report,
)
from cohortwatch.session import cached, run_concurrently
from cohortwatch.sources.storage import publish, require_version, write_table

REPORT_PARTS = ("summary", "monthly_trend", "rate_crosstab")


def publish_report(treatments: DataFrame, path: str) -> DataFrame:
    """Publish all ``REPORT_PARTS`` as one version, and return the summary."""
    spark = treatments.sparkSession
    with publish(spark, path) as folder, cached(
        count_daily_cases(treatments)
    ) as daily_df:
        builders = (
            partial(surveillance_report, daily_df),
            partial(monthly_trend, daily_df),
            partial(rate_crosstab, treatments),
        )

        def write_part(name: str, builder: partial) -> DataFrame:
            return write_table(
                builder().sortWithinPartitions(SEGMENT), f"{folder}/{name}"
            )

        return run_concurrently(
            spark, *(partial(write_part, *part) for part in zip(REPORT_PARTS, builders))
        )[0]


def read_report(
    spark: SparkSession, path: str, part: str = "summary", segment: str | None = None
) -> DataFrame:
    """Read one part of the latest report, optionally filtered by segment."""
    if part not in REPORT_PARTS:
        raise ValueError(
            f"There is no part {part!r}; the parts are {', '.join(REPORT_PARTS)}."
        )
    df = spark.read.parquet(f"{require_version(spark, path)}/{part}")
    return df if segment is None else df.filter(F.col(SEGMENT) == segment)
