"""Check that streaming jobs match batch results after out-of-order input, a restart and a replayed micro-batch."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch.operators.ingest import summarise_files
from cohortwatch.plans.serving import format_responses
from cohortwatch.queries import streams, streams_sql
from cohortwatch.sources.artifacts import deployed_release
from cohortwatch.sources.storage import MissingInputError
from cohortwatch.sources.tables import read_table, replay_table, read_folder_stream
from cohortwatch.streaming import history, intake, requests, sinks, surveillance
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    run_sql,
    fail_before_publish,
    read_table_rows,
    make_treatment,
    write_tables,
)


class StreamingJob(NamedTuple):
    table: str
    start: Callable
    read: Callable


def jobs(spark, data_dir):
    def with_model(start_stream):
        return lambda stream_df, path: start_stream(
            stream_df, deployed_release(spark, data_dir), path
        )

    def start_trend_stream(feed, path):
        return surveillance.corrected_trend_stream(
            read_table(spark, data_dir, "treatments"), feed, path
        )

    def read_formatted_responses(spark, path):
        return format_responses(requests.read_responses(spark, path))

    def read_file_summaries(spark, path):
        return summarise_files(intake.read_streamed_lines(spark, path))

    return {
        "SCORE_STREAM": StreamingJob(
            "scoring_requests",
            with_model(requests.score_stream),
            read_formatted_responses,
        ),
        "REQUEST_MONITOR_STREAM": StreamingJob(
            "scoring_requests",
            with_model(requests.request_monitor_stream),
            requests.read_activity,
        ),
        "ALERT_STREAM": StreamingJob(
            "treatments", surveillance.alert_stream, surveillance.read_alerts
        ),
        "CORRECTED_TREND_STREAM": StreamingJob(
            "treatment_feed", start_trend_stream, surveillance.read_trend
        ),
        "HISTORY_FEATURE_STREAM": StreamingJob(
            "treatments", history.history_feature_stream, history.read_histories
        ),
        "INGEST_CSV_STREAM": StreamingJob(
            "treatment_lines", intake.ingest_csv_stream, read_file_summaries
        ),
    }


def write_input_batch(landing_dir, table, rows):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(streams_sql) if name.endswith("_STREAM")]
)
def test_restart_does_not_drop_or_duplicate_rows(spark, awkward_data, tmp_path, name):
    job = jobs(spark, awkward_data)[name]
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    rows = read_table_rows(awkward_data, job.table)
    random.Random(2).shuffle(rows)
    assert job.read(spark, str(output_dir)).isEmpty()

    write_input_batch(landing_dir, job.table, rows[::2])
    job.start(
        read_folder_stream(spark, str(landing_dir), job.table), str(output_dir)
    ).awaitTermination()
    # Simulate a crash after the first micro-batch is written but before it is committed to the checkpoint.
    for commit in (output_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    write_input_batch(landing_dir, job.table, rows[1::2])
    restarted = job.start(
        read_folder_stream(spark, str(landing_dir), job.table), str(output_dir)
    )
    restarted.awaitTermination()

    assert [progress.batchId for progress in restarted.recentProgress] == [0, 1]
    assert_same_rows(
        job.read(spark, str(output_dir)),
        run_sql(getattr(streams_sql, name), awkward_data),
    )


def test_correction_retracts_previous_record_and_stale_correction_is_ignored(
    spark, tmp_path
):
    treatments = make_dataframe(spark, "treatments", [make_treatment(1)])
    landing_dir = tmp_path / "landing"
    path = f"{tmp_path}/trend"

    def run_and_collect_trend():
        feed = read_folder_stream(spark, str(landing_dir), "treatment_feed")
        surveillance.corrected_trend_stream(treatments, feed, path).awaitTermination()
        return sorted(row[:4] for row in surveillance.read_trend(spark, path).collect())

    write_input_batch(
        landing_dir,
        "treatment_feed",
        [make_delivery(1, 1, hour=5, region="Cape", resistance_status="Resistant")],
    )
    with fail_before_publish(), pytest.raises(InterruptedError):
        run_and_collect_trend()
    assert run_and_collect_trend() == [
        ("All", "2021-01", 1, 1),
        ("Cape", "2021-01", 1, 1),
    ]
    write_input_batch(landing_dir, "treatment_feed", [make_delivery(2, 1, hour=4)])
    with fail_before_publish(), pytest.raises(StreamingQueryException):
        run_and_collect_trend()
    assert run_and_collect_trend() == [
        ("All", "2021-01", 1, 1),
        ("Cape", "2021-01", 1, 1),
    ]
    write_input_batch(
        landing_dir,
        "treatment_feed",
        [make_delivery(3, 1, hour=5, treatment_date=None)],
    )
    assert run_and_collect_trend() == []


def test_trend_is_correct_after_old_versions_and_buckets_are_removed(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "KEPT_VERSIONS", 3)
    job = jobs(spark, awkward_data)["CORRECTED_TREND_STREAM"]
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "trend"
    feed_rows = read_table_rows(awkward_data, job.table)
    for offset in range(6):
        write_input_batch(landing_dir, job.table, feed_rows[offset::6])
    job.start(
        read_folder_stream(spark, str(landing_dir), job.table, files_per_batch=1),
        str(output_dir),
    ).awaitTermination()

    assert len(list(output_dir.glob("v*/revisions"))) == 3
    assert len(list(output_dir.glob("cases/*"))) < 7
    assert_same_rows(
        job.read(spark, str(output_dir)),
        run_sql(streams_sql.CORRECTED_TREND_STREAM, awkward_data),
    )


def test_replay_table_streams_all_rows_in_multiple_batches(spark, small_data, tmp_path):
    read_table(spark, small_data, "treatments").repartition(6).write.parquet(
        f"{tmp_path}/treatments.parquet"
    )
    for i, data_dir in enumerate((small_data, str(tmp_path))):
        writer = (
            replay_table(spark, data_dir, "treatments")
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint{i}")
        query.awaitTermination()
        batch_sizes = [progress.numInputRows for progress in query.recentProgress]
        assert len(batch_sizes) == 3 and sum(batch_sizes) == 2000


def test_score_stream_raises_without_model(spark, tmp_path):
    with pytest.raises(MissingInputError):
        streams.score_stream(spark, write_tables(tmp_path, scoring_requests=[]))


def test_stream_sets_state_partitions_in_isolated_session(spark, tmp_path, configure):
    configure(sinks.STATE_PARTITIONS_SETTING, "3")
    write_input_batch(tmp_path / "landing", "treatments", [make_treatment(1)])
    query = surveillance.alert_stream(
        read_folder_stream(spark, f"{tmp_path}/landing", "treatments"),
        f"{tmp_path}/alerts",
    )
    assert not spark.streams.active
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
