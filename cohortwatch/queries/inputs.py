"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.operators.features import enrich
from cohortwatch.operators.requests import REQUEST_ID
from cohortwatch.operators.scoring import Release
from cohortwatch.plans.serving import Coverage, ModelAudit
from cohortwatch.session import run_concurrently, ensure_min_partitions
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.tables import read_table


def read_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the treatments table."""
    return read_table(spark, data_dir, "treatments")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests table with enough partitions to parse it in parallel."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "scoring_requests"), REQUEST_ID
    )


def load_release_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[Release, DataFrame]:
    """Load the deployed model and enrich the treatments concurrently."""
    treatments_df = read_treatments(spark, data_dir)
    return run_concurrently(
        spark, lambda: deployed_release(spark, data_dir), lambda: enrich(treatments_df)
    )


def load_deployed_audit(
    spark: SparkSession, data_dir: str, coverage: Coverage = "holdout"
) -> ModelAudit:
    """Build an audit that evaluates the deployed model on the treatments table."""
    return ModelAudit.of(
        read_treatments(spark, data_dir),
        lambda: deployed_release(spark, data_dir),
        coverage,
    )
