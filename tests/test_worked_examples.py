"""Test queries on small synthetic datasets against hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from cohortwatch.cli import get_named_queries
from cohortwatch.schema import CATEGORIES, FEATURES, RATE_HISTORY, USAGE_HISTORY
from tests.helpers import (
    DEFAULT_TREATMENT,
    request_body,
    make_request_rows,
    make_treatment,
    write_tables,
)

DRUGS = ["Amoxicillin", "nan", "Zeta", "Beta", "Gamma", "Alpha"]

# Test model with no feature scaling. The margin is 1 for the first two drugs and -1 otherwise, plus 1 if age >= 65.
SERVED_FEATURES = [
    {"feature_name": name, "slot": slot, "center": 0.0, "spread": 1.0}
    | (
        {"categories": DRUGS if name == "antibiotic" else [DEFAULT_TREATMENT[name]]}
        if name in CATEGORIES
        else {}
    )
    for slot, name in enumerate(FEATURES)
]
SERVED_TREES = [
    {
        "tree_id": tree_id,
        "nodes": [
            {
                "feature_name": name,
                "threshold": threshold,
                "if_below": 1,
                "if_not_below": 2,
                "if_missing": 1,
            },
            *({"leaf_value": value} for value in leaves),
        ],
    }
    for tree_id, (name, threshold, leaves) in enumerate(
        [("antibiotic", 1.5, (1.0, -1.0)), ("age", 65.0, (0.0, 1.0))]
    )
]
LOW, HIGH, HIGHER = (1 / (1 + math.exp(-margin)) for margin in (-1, 1, 2))


def date_from_offset(day_offset):
    return None if day_offset is None else date(2021, 1, 1) + timedelta(day_offset)


def cases(status_codes, day_offset=0, **overrides):
    """Build one record at ``day_offset`` per status code: R (Resistant), S (Sensitive) or P (Pending)."""
    statuses = {"R": "Resistant", "S": "Sensitive", "P": "Pending"}
    return [
        {
            "resistance_status": statuses[code],
            "treatment_date": date_from_offset(day_offset),
        }
        | overrides
        for code in status_codes
    ]


def make_scored_rows(*rows):
    columns = "label", "prediction", "probability"
    return [
        {"case_id": case_id, "run_name": "r", "model": "m"} | dict(zip(columns, row))
        for case_id, row in enumerate(rows)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name, records, expected, where="true", **tables):
        treatments = [
            make_treatment(index, **overrides)
            for index, overrides in enumerate(records)
        ]
        data_dir = write_tables(
            tmp_path,
            treatments=treatments,
            served_features=SERVED_FEATURES,
            served_trees=SERVED_TREES,
            **tables
        )
        result_df = get_named_queries()[query_name](spark, data_dir).filter(where)
        assert list(map(tuple, result_df.orderBy(*result_df.columns).collect())) == [
            pytest.approx(row) for row in expected
        ]

    return assert_query_result


def test_rule_score(expect):
    baseline = {"region": "Cape", "bacterial_strain": "Other"}
    records = [
        baseline | {"age": 65.0, "treatment_date": date_from_offset(-9)},
        baseline | {"age": 65.5, "treatment_date": date_from_offset(547)},
        {"age": math.nan, "treatment_date": None},
        {
            "bacterial_strain": "MRSA",
            "age": 90.0,
            "treatment_date": date_from_offset(2000),
        },
        *(
            {"bacterial_strain": "MRSA", "antibiotic": drug}
            for drug in ("Vancomycin", None)
        ),
    ]
    expect(
        "rule_score",
        records,
        enumerate([0.1, 0.1 + 0.075 + 0.05, 0.1 + 0.2 + 0.1, 1.0, 0.2, 0.2]),
    )


def test_hospital_alerts(expect):
    records = (
        cases("RRR")
        + cases("RSP", 1)
        + cases("S", 30)
        + cases("RS", 40, hospital_id="Z")
        + cases("S", 45, hospital_id=None)
    )
    expected = [
        ("HOSP_001", date_from_offset(30), 15, 4, 1, 25, "warning"),
        ("Z", date_from_offset(40), 5, 2, 1, 50, "critical"),
    ]
    expect("hospital_alerts", records, expected)


def test_alert_history(expect):
    records = (
        cases("RRR")
        + cases("S" * 17, 29, region=None)
        + cases("R", 30)
        + cases("R", None)
    )
    overall_rows = [
        (date_from_offset(0), 3, 3, 100, "critical"),
        (date_from_offset(29), 20, 3, 15, "normal"),
        (date_from_offset(30), 18, 1, 100 / 18, "normal"),
    ]
    region_rows = [
        (date_from_offset(0), 3, 3, 100, "critical"),
        (date_from_offset(30), 1, 1, 100, "critical"),
    ]
    expect(
        "alert_history",
        records,
        [("All", *row) for row in overall_rows]
        + [("Region_Delta", *row) for row in region_rows],
    )


def test_alert_episodes(expect):
    records = (
        cases("RS")
        + cases("RS", 1)
        + cases("SSSS", 2)
        + cases("RSS", 100)
        + cases("R", 200)
    )
    episodes = [
        (date_from_offset(0), date_from_offset(1), 2, 50, date_from_offset(0), False),
        (
            date_from_offset(100),
            date_from_offset(200),
            2,
            100,
            date_from_offset(200),
            True,
        ),
    ]
    expect("alert_episodes", records, [("HOSP_001", *episode) for episode in episodes])


def test_strain_hotspots(expect):
    records = (
        cases("R")
        + cases("RSSS", 30)
        + cases("RS", 31)
        + cases("RR", 60, antibiotic="Zeta")
        + cases("S", 60, antibiotic="Beta")
    )
    hotspots = [
        (1, "E. coli", "Zeta", 2, 2, 0, 0, None),
        (2, "E. coli", "Amoxicillin", 2, 1, 4, 1, 25),
    ]
    expect(
        "strain_hotspots", records, [("Region_Delta", *hotspot) for hotspot in hotspots]
    )


def test_hospital_antibiogram(expect):
    records = (
        cases("RP")
        + cases("R", 365)
        + cases("SS", hospital_id="Z")
        + cases("R", 730, hospital_id="Z")
    )
    yearly_stats = [
        ("HOSP_001", 2021, 2, 1, 50, 25, None),
        ("HOSP_001", 2022, 1, 1, 100, 100, 50),
        ("Z", 2021, 2, 0, 0, 25, None),
        ("Z", 2023, 1, 1, 100, 100, None),
    ]
    expect(
        "hospital_antibiogram",
        records,
        [(*row[:2], "E. coli", "Amoxicillin", *row[2:]) for row in yearly_stats],
    )


def test_usage_resistance_link(expect):
    # Usage counts 0, 2, 2 and 4 with labels 0, 0, 1 and 1: covariance 1/2, variances 2 and 1/4.
    records = cases("SP") + cases("SR", 1) + cases("R", 2)
    expect(
        "usage_resistance_link",
        records,
        [("Amoxicillin", 4, 2, 3, 1, 0.5 / math.sqrt(0.5))],
    )


def test_emerging_resistance(expect):
    # Resistance rises from 0% to 100% in 100 days. For a perfect step, the trend statistic is sqrt(case count).
    expected = [("All", "E. coli", "Amoxicillin", 16, 8, 365.25, 4, True)]
    expect(
        "emerging_resistance",
        cases("S" * 8, region=None) + cases("R" * 8, 100, region=None),
        expected,
    )


def test_recovery_by_resistance(expect):
    records = (
        cases("RSSSP")
        + cases("RRRS", treatment_outcome="Not Recovered")
        + cases("R", treatment_outcome=None)
    )
    expect("recovery_by_resistance", records, [("Amoxicillin", 4, 4, 25, 75, 2)])


def test_history_leakage(expect):
    records = (
        cases("R", region="A", hospital_id="A")
        + cases("RSSS", 1, region="A", hospital_id="A")
        + cases("SS")
        + cases("S", 1)
    )
    expect(
        "history_leakage",
        records,
        [(USAGE_HISTORY, 1, 2, 5, 5), (RATE_HISTORY, 1, 2, 0.625, 0.625)],
    )


def test_stale_histories(expect):
    expect(
        "stale_histories",
        cases("SS") + cases("S", 30) + cases("SSS", 61),
        [("HOSP_001", 6, 2, 3, 30.75, 31)],
    )


def test_region_choices(expect):
    records = [
        *cases("S", None, region="C"),
        *cases("S", 5, region="A"),
        *cases("SS", 2, region="a"),
        *cases("S", 2, region="A"),
    ]
    expect(
        "region_choices",
        records + cases("S", region=None),
        [
            ("A", date_from_offset(2), 4, 2),
            ("C", None, 0, 3),
            ("a", date_from_offset(2), 2, 1),
        ],
    )


def test_missing_value_profile(expect):
    records = [
        {"age": math.nan, "gender": ""},
        {"duration_days": None},
        *cases("P", None),
        {"hospital_id": None, "dosage_mg": None},
    ]
    expect(
        "missing_value_profile",
        records,
        [("HOSP_001", 3, 1, 0, 1, 1, 0, 1, 1), ("nan", 1, 0, 1, 0, 0, 1, 0, 1)],
    )


def test_unseen_categories(expect):
    records = (
        cases("S", 3, gender=None, antibiotic=None)
        + cases("S", 8, gender="nan")
        + cases("S", None, antibiotic="zeta")
    )
    expected = [
        ("antibiotic", "zeta", 1, None, None, "Amoxicillin"),
        ("gender", "nan", 2, date_from_offset(3), date_from_offset(8), "Female"),
    ]
    expect("unseen_categories", records, expected)


def test_feature_drift(expect):
    records = [
        {"age": 10.0, "duration_days": 3.0},
        {"age": None, "duration_days": None},
        {"age": 40.0},
    ]
    expected = [
        ("2021-01", "age", 3, 0, 25, math.sqrt(150)),
        ("2021-01", "duration_days", 2, 1, 5, 2),
    ]
    expect(
        "feature_drift", records, expected, "feature_name IN ('age', 'duration_days')"
    )


def test_request_error_summary(expect):
    bodies = [
        request_body(),
        "[]",
        request_body(Age=None, Month="1e-400"),
        request_body(Month=2.5, Year="x").replace("Gender", "gender"),
    ]
    errors = [
        ("Age", "null", 1),
        ("Gender", "absent", 1),
        ("Month", "fraction", 2),
        ("Year", "wrong_type", 1),
        ("body", "malformed", 1),
    ]
    expected = [(date(2023, 12, 1), *error, error[2] / 4) for error in errors]
    expect(
        "request_error_summary",
        [],
        expected,
        scoring_requests=make_request_rows(bodies),
    )


def test_score_requests_with_history(expect):
    bodies = [
        request_body(),
        request_body(
            Rolling_Region_Res_Rate_30d=0, Hospital_ID="new", Antibiotic="Zeta"
        ),
    ]
    records = cases("R") + cases("R", 1) + cases("RSSSP", 30) + cases("R", 31)
    expected = [(0, 0.625, 6, 0.8808, "High"), (1, 0, 0, 0.5, "Medium")]
    expect(
        "score_requests_with_history",
        records,
        expected,
        scoring_requests=make_request_rows(bodies, datetime(2021, 2, 1, 9)),
    )


def test_antibiotic_alternatives(expect):
    expected = [
        (0, rank, drug, 0.5, "Medium", 0.8808)
        for rank, drug in enumerate(["Alpha", "Beta", "Gamma"], start=1)
    ]
    expect(
        "antibiotic_alternatives",
        [],
        expected,
        scoring_requests=make_request_rows(
            [request_body(), request_body(Antibiotic="Zeta")]
        ),
    )


def test_roc_curve(expect):
    rows = make_scored_rows(
        (1, 1, None), (1, 1, 0.8), (0, 1, 0.8), (0, 0, 0.1), (0, 0, 0.1), (None, 1, 0.9)
    )
    points = [
        (0.1, 2, 3, 1, 1, 0.4),
        (0.8, 2, 1, 1, 1 / 3, 2 / 3),
        (1, 1, 0, 0.5, 0, 1),
    ]
    expect("roc_curve", [], [("m", *point) for point in points], scored_cases=rows)


def test_risk_band_outcomes(expect):
    rows = make_scored_rows(
        (0, 0, 0.3),
        (1, 1, 0.6),
        (0, 0, 0.4),
        (1, 1, 0.61),
        (1, 1, None),
        (math.nan, 1, 0.9),
    )
    bands = [
        ("High", 1, 1, 1, 0.61, 0.25),
        ("Low", 1, 0, 0, 0.3, 0.25),
        ("Medium", 2, 1, 0.5, 0.5, 0.5),
    ]
    expect(
        "risk_band_outcomes",
        [],
        [("r", "m", *band) for band in bands],
        scored_cases=rows,
    )


def test_scorecard_vs_model(expect):
    # The two holdout records score 0.8 and 0.2 on the scorecard; the served model misclassifies both.
    records = (
        cases("S" * 8)
        + cases("R", bacterial_strain="MRSA", antibiotic="Zeta")
        + cases("S", bacterial_strain="Other")
    )
    expect(
        "scorecard_vs_model",
        records,
        [
            ("scorecard", 2, 1, 1, 1, 1, 1, 0.2, 0.2),
            ("served", 2, 0, 0, 0, 0, 0, HIGH, HIGH),
        ],
    )


def test_model_metrics_by_segment(expect):
    records = (
        cases("R", age=70.0)
        + cases("RSP")
        + cases("S", antibiotic="Zeta")
        + cases("R", region=None)
    )
    errors = [1 - HIGHER, 1 - HIGH, HIGH, LOW]
    metrics = 0.75, 2 / 3, 1, 0.8, 3.5 / 4, math.hypot(*errors) / 2, sum(errors) / 4
    expect(
        "model_metrics_by_segment",
        records,
        [("Region_Delta", "2021-01", 4, 2, (HIGHER + 2 * HIGH + LOW) / 4, *metrics)],
    )
