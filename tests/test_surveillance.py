from datetime import date

import pytest

from cohortwatch.operators import surveillance
from cohortwatch.plans.reporting import publish_report, read_report
from cohortwatch.queries import surveillance as queries
from cohortwatch.queries import surveillance_sql
from cohortwatch.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    column,
    make_dataframe,
    run_sql,
    make_treatment,
)


def test_trailing_30_day_window_is_computed_per_segment(spark):
    days = [
        date(2021, 1, 1),
        date(2021, 1, 2),
        date(2021, 1, 31),
        date(2021, 1, 31),
        date(2021, 1, 31),
    ]
    statuses = ["Resistant", "Resistant", "Sensitive", "Pending", None]
    rows = [
        make_treatment(i, treatment_date=day, resistance_status=statuses[i])
        for i, day in enumerate(days)
    ]
    records = make_dataframe(
        spark,
        "treatments",
        [*rows, make_treatment(9, region="Cape", treatment_date=date(2022, 1, 1))],
    )

    alerts = surveillance.recent_rate(surveillance.count_daily_cases(records))
    assert sorted(
        alerts.select("segment", "recent_total", "recent_pct", "alert_level").collect()
    ) == [
        ("All", 1, 0, "normal"),
        ("Cape", 1, 0, "normal"),
        ("Region_Delta", 4, 25, "warning"),
    ]
    assert column(surveillance.filter_recent(records, "region"), "record_id") == [
        1,
        2,
        3,
        4,
        9,
    ]
    assert column(surveillance.filter_segment(records, "Cape"), "record_id") == [9]
    assert surveillance.filter_segment(records, "All") is records


def test_missing_input_reports_zeros(spark, tmp_path):
    assert queries.surveillance_report(spark, str(tmp_path)).collect() == [
        ("All", 0, 0, 0, None, 0, 0, None, None)
    ]


def test_report_is_readable_per_segment_and_replaced_on_rerun(
    spark, awkward_data, tmp_path
):
    path = str(tmp_path)
    publish_report(
        make_dataframe(spark, "treatments", [make_treatment(1, region="Gone")]), path
    )
    publish_report(read_table(spark, awkward_data, "treatments"), path)
    assert read_report(spark, path, segment="Gone").isEmpty()
    for section, sql in [
        ("summary", surveillance_sql.SURVEILLANCE_REPORT),
        ("monthly_trend", surveillance_sql.MONTHLY_TREND),
        ("rate_crosstab", surveillance_sql.RATE_CROSSTAB),
    ]:
        expected = run_sql(f"SELECT * FROM ({sql}) WHERE segment = ''", awkward_data)
        assert len(expected)
        assert_same_rows(read_report(spark, path, section, segment=""), expected)


def test_heatmap_fills_missing_pairs_with_zero(spark):
    rows = [
        make_treatment(
            record_id,
            bacterial_strain=f"s{record_id}",
            antibiotic=drug,
            resistance_status="Resistant",
        )
        for record_id, drug in enumerate(["Drug.1", "drug.1"], start=1)
    ]
    heatmap = surveillance.rate_heatmap(
        surveillance.rate_crosstab(make_dataframe(spark, "treatments", rows))
    )
    assert heatmap.columns == ["bacterial_strain", "Drug.1", "drug.1"]
    assert sorted(heatmap.collect()) == [("s1", 100, 0), ("s2", 0, 100)]


def test_patient_estimates_are_close_to_exact_counts(spark, medium_data, awkward_data):
    exact_counts_sql = f"""
        WITH {surveillance_sql.SEGMENT_CTES}
        SELECT segment, year(treatment_date), count(*), count(DISTINCT patient_id),
               count(DISTINCT patient_id) FILTER (is_resistant)
        FROM segmented WHERE treatment_date IS NOT NULL GROUP BY ALL"""
    for data_dir in (medium_data, awkward_data):
        expected = sorted(
            zip(*run_sql(exact_counts_sql, data_dir).to_pydict().values())
        )
        estimates = sorted(queries.distinct_patients_approx(spark, data_dir).collect())
        for actual_row, expected_row in zip(estimates, expected, strict=True):
            assert actual_row[:3] == expected_row[:3]
            assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05)
