"""Tests for job shuffle costs and persisted outputs."""

import re

import pytest
from cohortwatch.operators.lookup import Lookup
from cohortwatch.plans.preparation import read_inference
from cohortwatch.queries import features
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import OUTPUT_SETTING, require_version
from cohortwatch.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
def test_prepare_training_joins_usage_history_once(spark, small_data, written_plans):
    features.prepare_training(spark, small_data)
    assert (
        len(
            re.findall(
                r"Join \[_slice#\w+, hospital_id#\w+, antibiotic#",
                "".join(written_plans),
            )
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot", ["listed", "unlisted"])
def test_lookup_join_salts_key_skewed_only_in_input_records(spark, hot):
    lookup = Lookup.of(
        create_small_dataframe(
            spark,
            [("listed", 5, 1), ("rare", 6, 1)],
            "key string, code int, records long",
        ),
        ["key"],
    )
    records = spark.range(4000).selectExpr(
        "id AS record_id", f"if(id < 10, 'rare', '{hot}') AS key"
    )
    joined_pdf = (
        lookup.join(records, recount=True)
        .selectExpr("spark_partition_id() AS task", "code")
        .toPandas()
    )
    assert len(joined_pdf) == 4000 and joined_pdf["task"].value_counts().max() < 1500


def test_prepare_inference_writes_scaled_and_enriched_tables(
    spark, small_data, tmp_path, configure
):
    configure(OUTPUT_SETTING, str(tmp_path))
    scaled = features.prepare_inference(spark, small_data)
    stored = read_inference(
        spark, require_version(spark, f"{tmp_path}/prepare_inference")
    )
    assert_same_rows(stored.scaled, scaled)
    enriched = features.enrich_treatments(spark, small_data)
    assert_same_rows(stored.enriched.select(*enriched.columns), enriched)
