import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortwatch.operators.split import chronological_order
from cohortwatch.plans import intake
from cohortwatch.schema import CSV_COLUMNS, TABLES
from cohortwatch.sources import storage
from cohortwatch.sources.csv_files import read_csv_lines
from cohortwatch.sources.storage import MissingInputError
from cohortwatch.sources.tables import read_table
from tests.awkward_tables import CSV_LINES
from tests.helpers import column


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    path = f"{tmp_path}/output"

    def simulate_failed_publish():
        with pytest.raises(InterruptedError), storage.publish(
            spark, path
        ) as version_dir:
            storage.write_table(spark.range(9), f"{version_dir}/rows")
            raise InterruptedError

    with pytest.raises(MissingInputError, match="is absent"):
        storage.require_version(spark, path)
    simulate_failed_publish()
    with pytest.raises(MissingInputError, match="half written"):
        storage.require_version(spark, path)
    for row_count in (1, 2):
        storage.publish_table(spark.range(row_count), path)
        simulate_failed_publish()
        assert (
            spark.read.parquet(storage.get_published_table_folder(spark, path)).count()
            == row_count
        )


def test_rolling_output_removes_only_its_own_old_versions(spark, tmp_path):
    def publish_empty_versions(count):
        output = storage.RollingOutput(str(tmp_path), kept=2)
        version_dirs = []
        for _ in range(count):
            with output.publish(spark) as version_dir:
                version_dirs.append(version_dir)
        return version_dirs

    previous_run = publish_empty_versions(1)
    current_run = publish_empty_versions(5)
    assert (
        storage.list_versions(spark, str(tmp_path)) == previous_run + current_run[-2:]
    )
    assert len(list(tmp_path.iterdir())) == 3


def session_stub(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        storage.get_checkpoint_folder(
            session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(storage.get_checkpoint_folder(session_stub("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(session_stub("yarn", {}))


@pytest.mark.usefixtures("as_if_large")
def test_export_writes_headers_and_sorts_rows_across_files(
    spark, awkward_data, tmp_path
):
    treatments = read_table(spark, awkward_data, "treatments")
    intake.export_treatments(treatments.limit(3), str(tmp_path))
    files = sorted(
        Path(intake.export_treatments(treatments, str(tmp_path))).glob("*.csv")
    )
    assert len(files) > 1

    ids = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as lines:
            header, *rows = csv.reader(lines)
        assert header == ["Record_ID", *CSV_COLUMNS]
        assert all(
            row[2] != "NaN" and (not row[11] or date.fromisoformat(row[11]))
            for row in rows
        )
        ids += [int(row[0]) for row in rows]
    assert ids == column(treatments, "record_id", chronological_order())
    assert intake.read_export(spark, str(tmp_path)).count() == len(ids)


def test_missing_export_raises_unless_missing_ok(spark, tmp_path):
    empty_df = intake.read_export(spark, f"{tmp_path}/absent", missing_ok=True)
    assert empty_df.isEmpty() and empty_df.schema == TABLES["treatments"]
    with pytest.raises(MissingInputError):
        intake.read_export(spark, f"{tmp_path}/absent")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "b.csv").write_text(
        "".join(f"{number}\r\n" for number in range(1, 3001))
    )
    (tmp_path / "a.csv").write_text("1\n\n3")
    lines = read_csv_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (1, "1"),
        (2, ""),
        (3, "3"),
        *((number, str(number)) for number in range(1, 3001)),
    ]
    assert [(line.line_no, line.line_text) for line in lines] == expected


def test_ingest_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        intake.ingest_lines(
            read_table(spark, awkward_data, "treatment_lines"), str(tmp_path)
        )
    ingested = intake.read_ingested(spark, str(tmp_path))
    assert column(ingested, "line_id", "line_id") == list(range(len(CSV_LINES)))
    assert intake.accepted_records(ingested).schema == TABLES["treatments"]
    assert column(intake.accepted_records(ingested), "record_id") == [
        3,
        4,
        6,
        8,
        10,
        11,
        12,
    ]
    quarantine = intake.quarantined_lines(ingested).orderBy("line_id").collect()
    assert [line.error for line in quarantine] == ["field_count"] * 4 + [
        "bad_number",
        "bad_date",
        "bad_date",
    ]
    assert all(line.line_text == CSV_LINES[line.line_id] for line in quarantine)
