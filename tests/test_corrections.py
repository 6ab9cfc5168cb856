"""Tests that stored tables reach the same state regardless of feed batching, ordering, replays or interruptions."""

import random

import pyarrow.parquet as pq
import pytest

from cohortwatch.plans import corrections
from cohortwatch.queries.features_sql import usage_series_sql
from cohortwatch.queries.intake_sql import MERGE_TREATMENT_FEED, MERGED_CTES
from cohortwatch.queries.scoring_sql import PREDICT_TREATMENTS
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.buckets import BUCKET_ROWS_SETTING, BucketedTable
from cohortwatch.sources.storage import require_version
from cohortwatch.sources.tables import read_table, read_folder_stream
from cohortwatch.streaming.history import history_feature_stream
from cohortwatch.streaming.surveillance import corrected_trend_stream
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    run_sql,
    fail_before_publish,
    read_table_rows,
    write_tables,
)


@pytest.fixture
def batches(spark, awkward_data):
    feed_rows = read_table_rows(awkward_data, "treatment_feed")
    random.Random(1).shuffle(feed_rows)
    return [
        make_dataframe(spark, "treatment_feed", feed_rows[start::2])
        for start in range(2)
    ]


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_data, batches, tmp_path
):
    path = str(tmp_path)
    treatments_df = read_table(spark, awkward_data, "treatments")
    first_batch_df, second_batch_df = batches
    corrections.init_treatment_store(treatments_df, path)
    corrections.merge_feed(first_batch_df, path)
    with fail_before_publish(), pytest.raises(InterruptedError):
        corrections.merge_feed(second_batch_df, path)
    corrections.init_treatment_store(treatments_df, path)
    corrections.merge_feed(second_batch_df, path)
    expected = run_sql(MERGE_TREATMENT_FEED, awkward_data)
    assert_same_rows(
        corrections.read_merged(spark, path).select(*expected.column_names), expected
    )

    merged_version = require_version(spark, path)
    corrections.merge_feed(first_batch_df, path)
    assert require_version(spark, path) == merged_version
    assert_same_rows(
        corrections.read_merged(spark, path).select(*expected.column_names), expected
    )


def test_incremental_usage_series_matches_full_rebuild(
    spark, awkward_data, batches, tmp_path
):
    path = str(tmp_path)
    treatments_df = read_table(spark, awkward_data, "treatments")
    corrections.init_usage_series_store(treatments_df, path)
    with fail_before_publish(), pytest.raises(InterruptedError):
        corrections.refresh_usage_series(batches[1], path)
    for batch_df in batches:
        assert not corrections.refresh_usage_series(batch_df, path).isEmpty()
    full_feed_df = read_table(spark, awkward_data, "treatment_feed")
    assert corrections.refresh_usage_series(full_feed_df, path).isEmpty()

    expected = run_sql(f"WITH {MERGED_CTES} {usage_series_sql('merged')}", awkward_data)
    assert_same_rows(corrections.read_usage_series(spark, path), expected)


@pytest.mark.parametrize("job", ["merge", "usage", "trend", "histories"])
def test_small_batch_prunes_buckets_on_read_and_write(
    spark, small_data, tmp_path, configure, monkeypatch, job
):
    configure(BUCKET_ROWS_SETTING, "20")
    path = f"{tmp_path}/store"
    landing_dir = tmp_path / "landing"
    treatments_df = read_table(spark, small_data, "treatments")
    table = "treatments" if job == "histories" else "treatment_feed"

    def process_batch(rows, batch_name):
        make_dataframe(spark, table, rows).coalesce(1).write.parquet(
            f"{landing_dir}/{batch_name}"
        )
        batch_df = make_dataframe(spark, table, rows)
        stream_df = read_folder_stream(spark, f"{landing_dir}/*", table)
        if job == "merge":
            corrections.init_treatment_store(treatments_df, path)
            corrections.merge_feed(batch_df, path)
            assert "Exchange" not in physical_plan(corrections.read_merged(spark, path))
        elif job == "usage":
            corrections.init_usage_series_store(treatments_df, path)
            corrections.refresh_usage_series(batch_df, path)
        elif job == "trend":
            corrected_trend_stream(treatments_df, stream_df, path).awaitTermination()
        else:
            history_feature_stream(stream_df, path).awaitTermination()

    def list_bucket_files():
        return set(tmp_path.glob("store/*/*/bucket=*/*.parquet"))

    def count_rows(files):
        return sum(
            pq.read_metadata(str(file).removeprefix("file://")).num_rows
            for file in files
        )

    rows = read_table_rows(small_data, table)
    read_counts = []
    original_part = BucketedTable.part
    process_batch(rows[11:], "first")
    process_batch(rows[10:11], "second")
    files_before = list_bucket_files()

    def spy_on_part(self, session, version, touching=None):
        part = original_part(self, session, version, touching)
        read_counts.append(
            count_rows(part.rows.inputFiles()) if touching is not None else 0
        )
        return part

    monkeypatch.setattr(BucketedTable, "part", spy_on_part)
    process_batch(rows[:10], "third")
    assert 0 < max(read_counts) < 0.2 * treatments_df.count()
    assert 0 < count_rows(list_bucket_files() - files_before) <= sum(read_counts) + 30


def test_incremental_predictions_match_full_rescoring_of_merged_table(
    spark, small_data, tmp_path
):
    path = f"{tmp_path}/store"
    release = deployed_release(spark, small_data)
    feed_df = read_table(spark, small_data, "treatment_feed")
    merged_rows = run_sql(MERGE_TREATMENT_FEED, small_data).to_pylist()
    model_tables = {
        name: read_table_rows(small_data, name)
        for name in ("served_features", "served_trees")
    }
    expected_predictions = run_sql(
        PREDICT_TREATMENTS,
        write_tables(tmp_path / "merged", treatments=merged_rows, **model_tables),
    )
    old_levels, new_levels = (
        {row["record_id"]: row["risk_level"] for row in predictions.to_pylist()}
        for predictions in (
            run_sql(PREDICT_TREATMENTS, small_data),
            expected_predictions,
        )
    )
    expected = [
        (
            row["record_id"],
            row["change"],
            old_levels.get(row["record_id"]),
            new_levels[row["record_id"]],
        )
        for row in merged_rows
    ]

    corrections.init_prediction_store(
        read_table(spark, small_data, "treatments"), release, path
    )
    level_changes_df = corrections.refresh_predictions(feed_df, release, path).select(
        "record_id", "change", "old_level", "new_level"
    )
    assert sorted(level_changes_df.collect()) == sorted(
        row for row in expected if row[2] != row[3]
    )
    assert_same_rows(
        corrections.read_predictions(spark, f"{path}/predictions"), expected_predictions
    )

    files_before = set(tmp_path.rglob("*"))
    assert corrections.refresh_predictions(feed_df, release, path).isEmpty()
    assert set(tmp_path.rglob("*")) == files_before
