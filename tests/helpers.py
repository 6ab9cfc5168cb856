"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortwatch.schema import TABLES

# Synthetic defaults for a treatment and a request; tests override individual fields.
DEFAULT_TREATMENT = {
    "patient_id": "PAT_0000000001",
    "age": 40.0,
    "gender": "Female",
    "region": "Region_Delta",
    "hospital_id": "HOSP_001",
    "infection_type": "Blood",
    "bacterial_strain": "E. coli",
    "antibiotic": "Amoxicillin",
    "dosage_mg": 500.0,
    "duration_days": 7.0,
    "treatment_date": date(2021, 1, 1),
    "resistance_status": "Sensitive",
    "treatment_outcome": "Recovered",
}
DEFAULT_REQUEST = {
    "Age": 70,
    "Gender": "Male",
    "Region": "Region_Delta",
    "Hospital_ID": "HOSP_001",
    "Infection_Type": "Blood",
    "Bacterial_Strain": "MRSA",
    "Antibiotic": "Amoxicillin",
    "Dosage_mg": 500,
    "Duration_days": 7,
}

# Reduced hyperparameters for model workflow tests; model quality tests use the full settings.
FAST_MODEL_PARAMS = {
    "logistic_regression": {},
    "random_forest": {"trees": 3, "depth": 3},
    "gradient_boosted_trees": {"rounds": 3, "depth": 3},
    "mlp": {"max_iter": 3},
}


def make_treatment(record_id, **overrides):
    return {"record_id": record_id} | DEFAULT_TREATMENT | overrides


def make_delivery(delivery_id, record_id, hour=0, **overrides):
    version = {"delivery_id": delivery_id, "updated_at": datetime(2024, 1, 1, hour)}
    return version | make_treatment(record_id, **overrides)


def request_body(*raw_members, **overrides):
    """Return the default request as JSON, with ``overrides`` applied and ``raw_members`` appended verbatim."""
    return ",".join([json.dumps(DEFAULT_REQUEST | overrides)[:-1], *raw_members]) + "}"


def make_request_rows(bodies, received_at=datetime(2023, 12, 1, 8, 30)):
    return [
        {"request_id": request_id, "received_at": received_at, "request_body": body}
        for request_id, body in enumerate(bodies)
    ]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(output_dir, **tables):
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def column(df, column_name, order_by="record_id"):
    return [row[column_name] for row in df.orderBy(order_by).collect()]


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables are equal, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        np.mean((score_diffs > 0) + (score_diffs == 0) / 2)
        if score_diffs.size
        else None
    )


def fail_before_publish():
    """Simulate a job failure after all data is written but before the commit marker is created."""
    return mock.patch("cohortwatch.sources.storage._mark", side_effect=InterruptedError)
