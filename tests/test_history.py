"""Worked examples of the rate and usage history features, using the same key for region and hospital."""

from datetime import date

import pytest

from cohortwatch.operators import history
from cohortwatch.schema import RATE_HISTORY, USAGE_HISTORY
from tests.helpers import column, make_dataframe, make_treatment

EXAMPLE = [
    ("A", date(2021, 1, 1), "Resistant"),
    ("A", date(2021, 1, 1), "Sensitive"),
    ("A", date(2021, 1, 30), "Resistant"),
    ("A", date(2021, 1, 31), "Sensitive"),
    ("A", date(2021, 6, 1), "Resistant"),
    ("B", date(2021, 1, 5), "Sensitive"),
    ("B", date(2021, 1, 6), "Resistant"),
]


def make_records(spark, cases):
    rows = [
        make_treatment(
            record_id,
            region=key,
            hospital_id=key,
            treatment_date=day,
            resistance_status=status,
        )
        for record_id, (key, day, status) in enumerate(cases)
    ]
    return make_dataframe(spark, "treatments", rows)


def test_rolling_window_spans_30_days_and_weights_daily_rates_equally(spark):
    records = make_records(spark, EXAMPLE)
    rates = history.rate_series(records)
    usage = history.usage_series(records)
    assert column(rates, "rolling_rate", ["region", "treatment_date"]) == [
        0.5,
        0.75,
        0.5,
        1,
        0,
        0.5,
    ]
    assert column(usage, "rolling_count", ["hospital_id", "treatment_date"]) == [
        2,
        3,
        2,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("scope", "rates", "counts"),
    [
        ("group", [0.4375, 0.4375, 0.5, 0.75, 0.5, 0.4375, 0], [0, 0, 2, 3, 2, 0, 1]),
        ("global", [0.55, 0.55, 0.5, 0.75, 0.5, 1, 0], [0, 0, 2, 3, 2, 1, 1]),
    ],
)
def test_history_uses_window_of_previous_observed_day(spark, scope, rates, counts):
    records = make_records(spark, EXAMPLE)
    assert column(
        history.add_rate_history(records, scope=scope), RATE_HISTORY
    ) == pytest.approx(rates)
    assert (
        column(history.add_usage_history(records, scope=scope), USAGE_HISTORY) == counts
    )


def test_rate_history_ignores_same_day_and_future_labels(spark):
    relabelled = [
        (key, day, "Pending" if day >= date(2021, 1, 31) else status)
        for key, day, status in EXAMPLE
    ]
    assert column(
        history.add_rate_history(make_records(spark, relabelled)), RATE_HISTORY
    )[2:4] == [0.5, 0.75]


def test_rate_defaults_to_zero_when_no_record_has_history(spark):
    records = make_records(spark, [*EXAMPLE[:2], (None, None, None)])
    assert column(history.add_rate_history(records), RATE_HISTORY) == [0, 0, 0]


def test_unknown_scope_raises(spark):
    with pytest.raises(ValueError, match="scope"):
        history.rate_series(make_records(spark, EXAMPLE), scope="region")
