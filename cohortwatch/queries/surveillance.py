"""Queries for resistance metrics, trends and early-warning alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.labels import flag_equals
from cohortwatch.operators import stewardship, surveillance
from cohortwatch.operators.surveillance import (
    STRAIN_ANTIBIOTIC_KEYS,
    SEGMENT,
    count_daily_cases,
    explode_segments,
)
from cohortwatch.plans.dashboard import dashboard_from_csv
from cohortwatch.plans.reporting import publish_report
from cohortwatch.queries.inputs import read_treatments
from cohortwatch.schema import DATE, RECORD_ID
from cohortwatch.sources.artifacts import deployed_release, is_deployed
from cohortwatch.sources.storage import job_folder, output_path
from cohortwatch.sources.tables import read_table


def surveillance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prescriptions, resistant cases and the current alert per segment, treating missing input as empty."""
    treatments_df = read_table(spark, data_dir, "treatments", missing_ok=True)
    return publish_report(treatments_df, output_path(spark, "surveillance_report"))


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from the valid CSV lines.

    If a model is deployed, include its evaluation metrics and feature importances.
    """
    lines_df = read_table(spark, data_dir, "treatment_lines", missing_ok=True)
    load_release = (
        partial(deployed_release, spark, data_dir)
        if is_deployed(spark, data_dir)
        else None
    )
    with job_folder(spark, "csv_to_dashboard") as path:
        return dashboard_from_csv(spark, lines_df, path, load_release)


def dashboard_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each segment's KPIs and alert message for display."""
    return surveillance.format_kpis(
        surveillance.surveillance_report(
            count_daily_cases(read_treatments(spark, data_dir))
        )
    )


def region_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions available as report filters, in order of first appearance."""
    return surveillance.distinct_values(read_treatments(spark, data_dir), "region")


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resistance rate per segment and calendar month."""
    return surveillance.monthly_trend(
        count_daily_cases(read_treatments(spark, data_dir))
    )


def rate_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full strain-by-antibiotic crosstab of resistance rates for each segment."""
    return surveillance.rate_crosstab(read_treatments(spark, data_dir))


def recent_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in each segment's current alert window."""
    recent_df = surveillance.filter_recent(
        explode_segments(read_treatments(spark, data_dir)), SEGMENT
    )
    return recent_df.select(
        SEGMENT,
        RECORD_ID,
        DATE,
        "days_back",
        "hospital_id",
        *STRAIN_ANTIBIOTIC_KEYS,
        flag_equals().alias("resistant")
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's early-warning alert as of every past day."""
    alerts_df = surveillance.alert_history(
        count_daily_cases(read_treatments(spark, data_dir))
    )
    return alerts_df.withColumnRenamed(DATE, "as_of_date")


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of treated patients and those with a resistant infection, per segment and year."""
    return surveillance.estimate_distinct_patients(read_treatments(spark, data_dir))


def hospital_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day early-warning alert and data staleness for each hospital."""
    return stewardship.hospital_alerts(read_treatments(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contiguous period of critical resistance per hospital, with its duration and peak."""
    return stewardship.alert_episodes(read_treatments(spark, data_dir))


def strain_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five strain-antibiotic pairs contributing to each region's current alert."""
    return stewardship.strain_hotspots(read_treatments(spark, data_dir))


def hospital_antibiogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's yearly resistance rates with the all-hospital rates and its own prior-year rates."""
    return stewardship.hospital_antibiogram(read_treatments(spark, data_dir))


def usage_resistance_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between resistance and recent usage in the same hospital, per antibiotic."""
    return stewardship.usage_resistance_link(read_treatments(spark, data_dir))


def emerging_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resistance trend per segment, strain and antibiotic, and flag emerging resistance."""
    return stewardship.emerging_resistance(read_treatments(spark, data_dir))


def recovery_by_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery rates of resistant and sensitive cases per antibiotic, and estimate excess failures."""
    return stewardship.recovery_by_resistance(read_treatments(spark, data_dir))
