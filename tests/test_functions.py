import csv
import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cohortwatch.functions import dates, labels, numbers, text
from cohortwatch.functions.csv_fields import split_fields
from cohortwatch.session import create_small_dataframe


def apply_column_function(spark, function, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


def test_unknown_status_has_null_label_and_is_not_flagged_resistant(spark):
    statuses = ["Resistant", "Sensitive", "resistant", None]
    assert apply_column_function(
        spark, lambda _: labels.map_label("x"), "string", statuses
    ) == [1, 0, None, None]
    assert apply_column_function(
        spark, lambda _: labels.flag_equals("x"), "string", statuses
    ) == [1, 0, 0, 0]


def test_level_upper_bounds_are_inclusive(spark):
    bands = apply_column_function(
        spark, labels.risk_band, "double", [0.3, 0.30004, 0.6, 0.60004, None]
    )
    assert bands == ["Low", "Medium", "Medium", "High", None]
    levels = apply_column_function(
        spark, labels.alert_level, "double", [15.0, 15.1, 25.0, 25.1, None]
    )
    assert levels == ["normal", "warning", "warning", "critical", None]


def test_probabilities_round_half_to_even(spark):
    assert apply_column_function(
        spark, numbers.round_probability, "double", [0.03125, 0.09375, 0.60004]
    ) == [0.0312, 0.0938, 0.6]


def test_log_loss_is_finite_for_extreme_margins(spark):
    losses = apply_column_function(
        spark,
        lambda margin: numbers.log_loss(margin, F.lit(1)),
        "double",
        [-1000.0, 0.0, 1000.0],
    )
    assert losses == pytest.approx([1000, math.log(2), 0])


def test_decimal_text_accepts_only_decimal_literals(spark):
    valid = ["7", " -7. ", "+.5", "1E-3"]
    invalid = [
        "7d",
        "7f",
        "inf",
        "NaN",
        "0x10",
        "1,000",
        "1e",
        ".",
        "",
        "7\n",
        "\t7",
        "٧",
    ]
    assert apply_column_function(
        spark, numbers.decimal_text, "string", valid + invalid
    ) == valid + [None] * len(invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2022-1-05",
        "15/06/2022",
        "2022-06-15 ",
        "2022-06-15T00:00",
        "0000-01-01",
        None,
    ]
    assert apply_column_function(
        spark, dates.parse_date, "string", ["2024-02-29", *invalid]
    ) == [date(2024, 2, 29)] + [None] * len(invalid)
    with pytest.raises(SparkRuntimeException, match="Not a date: 2023-02-29"):
        apply_column_function(
            spark,
            lambda date_col: dates.parse_date(date_col, strict=True),
            "string",
            [None, "2023-02-29"],
        )


def test_calendar_fields_and_labels(spark):
    def build_calendar_struct(date_col):
        day_diff = dates.days_between(date_col, dates.shift_days(date_col, 30))
        return F.struct(
            *dates.extract_calendar_features(date_col).values(),
            dates.month_label(date_col),
            dates.format_quarter(date_col),
            day_diff,
        )

    assert apply_column_function(
        spark, build_calendar_struct, "date", [date(2024, 1, 1), date(2023, 12, 31)]
    ) == [
        (1, 0, 2024, "2024-01", "2024-Q1", 30),
        (12, 6, 2023, "2023-12", "2023-Q4", 30),
    ]


def test_percentages_round_from_the_exact_ratio(spark):
    ratios = [
        (1, 16),
        (3, 16),
        (1, 2000),
        (3, 2000),
        (1, 3),
        (7, 7),
        (0, 5),
        (10**12 + 1, 16 * 10**12),
    ]
    df = create_small_dataframe(spark, [*ratios, (0, 0)], "part long, whole long")
    expected = [
        f"{float(round(Fraction(100 * numerator, denominator), 1)):.1f}%"
        for numerator, denominator in ratios
    ]
    assert [
        row[0] for row in df.select(text.format_percent("part", "whole")).collect()
    ] == [*expected, "0.0%"]


def test_formats_counts_and_scores(spark):
    assert apply_column_function(spark, text.count_text, "long", [0, 999, 1234567]) == [
        "0",
        "999",
        "1,234,567",
    ]
    assert apply_column_function(
        spark, text.score_text, "double", [0.75, 0.5625, None]
    ) == ["0.750", "0.562", None]


def test_split_fields_matches_stdlib_csv_reader(spark):
    # Randomly generated lines consisting mostly of quotes and commas.
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('"",, a\\é', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    lines.append('a,"' + 'long ""text"", ' * 5000 + '",b')
    assert apply_column_function(spark, split_fields, "string", lines) == [
        next(csv.reader([line])) for line in lines
    ]
