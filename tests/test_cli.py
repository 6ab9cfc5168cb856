import json

from cohortwatch.cli import main
from cohortwatch.operators.features import select_features
from cohortwatch.plans.corrections import read_merged
from cohortwatch.plans.intake import accepted_records, read_export, read_ingested
from cohortwatch.plans.offline import STAGES, get_pending_stages
from cohortwatch.sources.artifacts import load_splits
from cohortwatch.sources.storage import require_version, get_published_table_folder
from cohortwatch.streaming.surveillance import read_alerts
from tests.awkward_tables import CSV_LINES
from tests.helpers import (
    FAST_MODEL_PARAMS,
    assert_same_rows,
    column,
    make_delivery,
    make_treatment,
    write_tables,
)


def test_query_command_saves_results(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "rule_score",
                "--data",
                small_data,
                "--save",
                f"{tmp_path}/scores",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 2000


def test_report_and_export_filter_by_region(spark, tmp_path, capsys):
    rows = [
        make_treatment(1),
        make_treatment(2, region="Cape", resistance_status="Resistant"),
    ]
    options = [
        "--data",
        write_tables(tmp_path, treatments=rows),
        "--region",
        "Cape",
        "--output",
    ]
    assert main(["report", *options, f"{tmp_path}/report"]) == 0
    assert "unusually high at 100.0%" in capsys.readouterr().out
    assert main(["export", *options, f"{tmp_path}/export"]) == 0
    assert column(read_export(spark, f"{tmp_path}/export"), "record_id") == [2]


def test_score_command_writes_responses(spark, small_data, tmp_path):
    assert main(["score", "--data", small_data, "--output", str(tmp_path)]) == 0
    assert (
        spark.read.parquet(get_published_table_folder(spark, str(tmp_path))).count()
        == 250
    )


def test_runs_single_stage_from_csv_and_reports_missing_input(spark, tmp_path, capsys):
    (tmp_path / "export.csv").write_text("\n".join(CSV_LINES))
    options = [
        "train",
        "--work",
        f"{tmp_path}/work",
        "--csv",
        f"{tmp_path}/export.csv",
        "--stage",
    ]
    assert main([*options, "ingest"]) == 0
    assert (
        accepted_records(read_ingested(spark, f"{tmp_path}/work/ingest")).count() == 7
    )
    assert main([*options, "train"]) == 1
    assert "prepare is absent" in capsys.readouterr().err


def test_trains_on_export_and_new_input_invalidates_all_stages(
    spark, small_data, tmp_path, capsys
):
    assert main(["export", "--data", small_data, "--output", f"{tmp_path}/export"]) == 0
    export_dir = require_version(spark, f"{tmp_path}/export")
    work_dir = f"{tmp_path}/work"
    for stages in ("ingest, prepare, train, evaluate", "none"):
        assert (
            main(
                [
                    "train",
                    "--work",
                    work_dir,
                    "--csv",
                    export_dir,
                    "--settings",
                    json.dumps(FAST_MODEL_PARAMS),
                ]
            )
            == 0
        )
        assert f"Stages run: {stages}" in capsys.readouterr().out
    assert_same_rows(
        accepted_records(read_ingested(spark, f"{work_dir}/ingest")),
        read_export(spark, f"{tmp_path}/export"),
    )

    assert (
        main(
            [
                "report",
                "--csv",
                export_dir,
                "--output",
                f"{tmp_path}/report",
                "--trained",
                work_dir,
            ]
        )
        == 0
    )
    assert {"ROC-AUC", "bacterial_strain", "2,000"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    (tmp_path / "new.csv").write_text("\n".join(CSV_LINES))
    assert get_pending_stages(spark, work_dir, f"{tmp_path}/new.csv") == STAGES


def test_csv_files_are_prepared_and_scored(spark, small_data, tmp_path):
    (tmp_path / "new.csv").write_text("\n".join(CSV_LINES))
    for command, table, expected_count in (
        ("prepare", "scaled", 7),
        ("predict", "predictions", 14),
    ):
        output_dir = f"{tmp_path}/{command}"
        assert (
            main(
                [
                    command,
                    "--csv",
                    f"{tmp_path}/new.csv",
                    "--data",
                    small_data,
                    "--output",
                    output_dir,
                ]
            )
            == 0
        )
        assert (
            spark.read.parquet(f"{require_version(spark, output_dir)}/{table}").count()
            == expected_count
        )


def test_retrained_model_is_released_and_used_for_inference(
    spark, small_data, tmp_path
):
    work_dir = f"{tmp_path}/work"
    release_dir = f"{tmp_path}/release"
    assert (
        main(
            [
                "retrain",
                "--data",
                small_data,
                "--work",
                work_dir,
                "--settings",
                json.dumps(FAST_MODEL_PARAMS),
            ]
        )
        == 0
    )
    assert main(["release", "--work", work_dir, "--output", release_dir]) == 0
    for command in ("prepare", "predict", "explain"):
        assert (
            main(
                [
                    command,
                    "--data",
                    small_data,
                    "--release",
                    release_dir,
                    "--output",
                    f"{tmp_path}/{command}",
                ]
            )
            == 0
        )

    batch_dir = require_version(spark, f"{tmp_path}/prepare")
    splits = load_splits(spark, require_version(spark, f"{work_dir}/prepare"))
    assert_same_rows(spark.read.parquet(f"{batch_dir}/scaled"), select_features(splits))
    assert spark.read.parquet(f"{batch_dir}/enriched").count() == 2000
    assert (
        spark.read.parquet(
            get_published_table_folder(spark, f"{tmp_path}/predict")
        ).count()
        == 2000
    )
    assert (
        spark.read.parquet(
            get_published_table_folder(spark, f"{tmp_path}/explain/attributions")
        ).count()
        == 400 * 14
    )


def test_merge_command_applies_feed_updates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        treatments=[make_treatment(1), make_treatment(2)],
        treatment_feed=[make_delivery(1, 2, age=7.0)],
    )
    assert main(["merge", "--data", data_dir, "--output", f"{tmp_path}/store"]) == 0
    assert column(read_merged(spark, f"{tmp_path}/store/treatments"), "age") == [40, 7]


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    landing_dir = write_tables(tmp_path / "landing", treatments=[make_treatment(1)])
    assert (
        main(
            [
                "stream",
                "alerts",
                "--landing",
                landing_dir,
                "--output",
                f"{tmp_path}/alerts",
            ]
        )
        == 0
    )
    assert column(read_alerts(spark, f"{tmp_path}/alerts"), "segment", "segment") == [
        "All",
        "Region_Delta",
    ]
