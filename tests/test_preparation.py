import math
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cohortwatch.operators import impute, masking, split
from cohortwatch.operators.encoding import (
    Vocabulary,
    apply_label_codes,
    fit_label_codes,
)
from cohortwatch.operators.features import enrich, select_features
from cohortwatch.operators.scaling import apply_scaler, fit_scaler
from cohortwatch.plans.preparation import prepare_inference, prepare_training
from cohortwatch.queries import features
from cohortwatch.schema import FEATURES
from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.artifacts import load_preprocessor, load_splits
from cohortwatch.sources.storage import MissingInputError, require_version
from cohortwatch.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    column,
    make_dataframe,
    physical_plan,
    read_table_rows,
    make_treatment,
)


def make_numeric_dataframe(spark, *values):
    return create_small_dataframe(spark, enumerate(values), "record_id long, x double")


@pytest.mark.parametrize(
    ("imputer", "fill", "without_values"),
    [
        (impute.impute_median, 375, None),
        (impute.impute_mode, 250, None),
        (impute.impute_mean, 375, 0),
    ],
)
def test_imputers_fill_null_and_nan(spark, imputer, fill, without_values):
    df = make_numeric_dataframe(spark, 500, 250, 500, 250, None, math.nan)
    assert column(imputer(df, "x"), "x") == [500, 250, 500, 250, fill, fill]
    assert (
        column(imputer(make_numeric_dataframe(spark, None, math.nan), "x"), "x")
        == [without_values] * 2
    )
    assert imputer(df, "absent") is df


def test_approximate_median_is_observed_value_near_exact_median(spark, awkward_data):
    df = spark.range(200_001).select(
        F.when(F.col("id") > 0, F.col("id") * 1.0).alias("x"), "id"
    )
    fill_value = impute.impute_median_approx(df, "x").filter("id = 0").first().x
    assert fill_value.is_integer() and abs(fill_value - 100_000) <= 200

    ages = features.impute_median_approx(spark, awkward_data).collect()
    observed_ages = [row.age for row in ages if not row.was_missing]
    assert {row.age for row in ages if row.was_missing} == {
        statistics.median_low(observed_ages)
    }


@pytest.mark.parametrize(
    ("records", "masked"), [(0, 0), (10, 0), (30, 2), (50, 2), (4000, 200)]
)
def test_masks_exactly_5_percent_rounded_half_to_even(spark, records, masked):
    rows = masking.mask_values(
        make_numeric_dataframe(spark, *range(records)), ["x"]
    ).collect()
    assert sum(row.x_masked for row in rows) == masked
    assert all(row.x == (None if row.x_masked else row.record_id) for row in rows)


def test_masking_is_uniform_independent_per_column_and_order_invariant(spark):
    df = spark.range(40_000).selectExpr(
        "id AS record_id", "1D AS age", "1D AS dosage_mg"
    )
    masked = masking.mask_values(df)
    assert_same_rows(
        masked,
        masking.mask_values(
            df.repartition(3).sortWithinPartitions(F.desc("record_id"))
        ),
    )
    assert 60 < masked.filter("age_masked AND dosage_mg_masked").count() < 140
    assert 900 < masked.filter("age_masked AND record_id < 20000").count() < 1100


def test_imputation_error_fits_only_on_unmasked_values(spark, small_data):
    originals = {
        row["record_id"]: row for row in read_table_rows(small_data, "treatments")
    }
    masked = features.mask_values(spark, small_data).collect()
    metrics = {
        row.column_name: row[1:]
        for row in features.imputation_error(spark, small_data).collect()
    }
    for name, mask_column, compute_fill_value in [
        ("age", "age_masked", statistics.median),
        (
            "dosage_mg",
            "dosage_masked",
            lambda values: min(statistics.multimode(values)),
        ),
    ]:
        fill_value = compute_fill_value(
            [row[name] for row in masked if row[name] is not None]
        )
        true_values = [
            originals[row.record_id][name] for row in masked if row[mask_column]
        ]
        errors = [
            abs(value - fill_value)
            for value in true_values
            if value is not None and not math.isnan(value)
        ]
        assert metrics[name] == pytest.approx(
            (
                100,
                len(errors),
                fill_value,
                statistics.fmean(errors),
                errors.count(0) / len(errors),
            )
        )


@pytest.mark.parametrize(
    "days",
    [
        [],
        [0],
        [0] * 10,
        [None] * 10,
        [3, 2, 1, None, None, None, None],
        [*range(8, 0, -1), 9, 9],
        [0] * 8 + [None] * 2,
    ],
    ids=[
        "empty",
        "one",
        "one day",
        "undated",
        "cut among undated",
        "cut between days",
        "cut before undated",
    ],
)
def test_holdout_is_latest_20_percent(spark, days):
    dates = [None if day is None else date(2022, 1, 1) + timedelta(day) for day in days]
    records = make_dataframe(
        spark,
        "treatments",
        [make_treatment(-i, treatment_date=day) for i, day in enumerate(dates)],
    )
    ordered_ids = [
        record_id
        for _, record_id in sorted((day or date.max, -i) for i, day in enumerate(dates))
    ]
    expected = ordered_ids[len(days) * 4 // 5 :]

    holdout = split.find_holdout(records)
    assert column(records.filter(holdout.split == "test"), "record_id") == sorted(
        expected
    )
    assert column(holdout.first_rows(records, 1), "record_id") == expected[:1]
    assert (
        column(
            split.chronological_split(records).filter("split = 'test'"),
            "record_id",
            "row_index",
        )
        == expected
    )


def test_enrich_pushes_down_date_filter_without_changing_features(spark, awkward_data):
    treatments = read_table(spark, awkward_data, "treatments")
    holdout = split.find_holdout(treatments)
    full_df = enrich(treatments)
    for date_filter in (holdout.on_days(), holdout.on_days(3)):
        filtered_df = enrich(treatments, date_filter)
        assert "GreaterThanOrEqual(treatment_date" in physical_plan(filtered_df)
        assert_same_rows(filtered_df, full_df.filter(date_filter))


def test_whole_day_cutoff_is_80th_percentile_date(spark, small_data, awkward_data):
    for data_dir in (small_data, awkward_data):
        dates = [
            row["treatment_date"] for row in read_table_rows(data_dir, "treatments")
        ]
        non_null_dates = [day for day in dates if day]
        ((cutoff, n_train, n_test, n_total),) = features.split_cutoff_approx(
            spark, data_dir
        ).collect()
        assert (
            sum(day < cutoff for day in non_null_dates)
            <= 0.8 * len(non_null_dates)
            < n_train + 1
        )
        assert (n_train, n_train + n_test, n_total) == (
            sum(day <= cutoff for day in non_null_dates),
            len(dates),
            len(dates),
        )
    assert split.whole_day_cutoff(
        make_dataframe(spark, "treatments", [make_treatment(1, treatment_date=None)])
    ).isEmpty()
    assert split.whole_day_cutoff(
        make_dataframe(spark, "treatments", [make_treatment(1)])
    ).first()[1:] == (1, 0, 1)


def test_unseen_category_maps_to_first_label_code(spark):
    def make_gender_df(*genders):
        return create_small_dataframe(
            spark, enumerate(genders), "record_id long, gender string"
        )

    vocabulary = Vocabulary.of(
        fit_label_codes(
            make_gender_df("Other", "Male", "Male", "Female", None), ["gender"]
        )
    )
    encoded = apply_label_codes(
        make_gender_df("Male", "Other", "X", "nan"), vocabulary, ["gender"]
    )
    assert sorted(encoded.collect()) == [(0, 1, 0), (1, 2, 0), (2, 0, 1), (3, 3, 0)]


@pytest.mark.parametrize(
    ("train", "value", "scaled"),
    [
        ((1, 3, None), 5, 3),
        ((7, 7), 9, 2),
        ((0.1 + 0.2, 0.3), 1.3, 1),
        ((1, 3), None, None),
        ((), 1, None),
    ],
)
def test_scaler_uses_population_stddev_or_falls_back_to_one(
    spark, train, value, scaled
):
    assert column(
        apply_scaler(
            make_numeric_dataframe(spark, value),
            fit_scaler(make_numeric_dataframe(spark, *train), ["x"]),
        ),
        "x",
    ) == [scaled]


def test_saved_preprocessor_reproduces_splits_and_rerun_replaces_them(
    spark, small_data, tmp_path
):
    path = str(tmp_path)
    treatments = read_table(spark, small_data, "treatments")
    prepare_training(treatments.limit(10), path)
    prepare_training(treatments, path)
    version_dir = require_version(spark, path)

    assert [
        load_splits(spark, version_dir, name).count() for name in ("train", "test")
    ] == [1600, 400]
    preprocessor = load_preprocessor(spark, version_dir)
    assert preprocessor.features == list(FEATURES)
    inference = prepare_inference(
        treatments.drop("patient_id", "treatment_outcome"), preprocessor
    )
    assert_same_rows(inference.scaled, select_features(load_splits(spark, version_dir)))
    assert_same_rows(
        inference.enriched.select("record_id", "region"),
        treatments.select("record_id", "region"),
    )
    with pytest.raises(MissingInputError, match="no stored vocabulary"):
        load_preprocessor(spark, path)
