"""Validation of JSON prediction requests. Invalid requests get an error value and never fail the job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.json_members import (
    has_fraction,
    is_json_null,
    is_object,
    get_member,
    number_text,
    parse_object,
    string_value,
)
from cohortwatch.operators.rows import compute_once

REQUEST_ID = "request_id"

# Request body fields and their types, in error reporting order.
REQUEST_FIELDS = {
    "Age": float,
    "Gender": str,
    "Region": str,
    "Hospital_ID": str,
    "Infection_Type": str,
    "Bacterial_Strain": str,
    "Antibiotic": str,
    "Dosage_mg": float,
    "Duration_days": float,
    "Rolling_Region_Res_Rate_30d": float,
    "Rolling_Hosp_Abx_Usage_30d": float,
    "Month": int,
    "DayOfWeek": int,
    "Year": int,
}

# Optional fields and the defaults used when they are absent.
REQUEST_DEFAULTS = {
    "Rolling_Region_Res_Rate_30d": 0.0,
    "Rolling_Hosp_Abx_Usage_30d": 0.0,
    "Month": 1,
    "DayOfWeek": 0,
    "Year": 2023,
}

Defaults = Mapping[str, float | None]


def _field_text_sql(key: str) -> str:
    """Return SQL that extracts the field's raw text, or null if its JSON type is incompatible."""
    extract = string_value if REQUEST_FIELDS[key] is str else number_text
    return extract(f"member_{key}")


def _field_value_sql(key: str) -> str:
    """Return SQL that casts the field to its declared type, or null if the cast fails."""
    text_col = f"text_{key}"
    double_sql = f"try_cast(text_{key} AS double)"
    integer_sql = f"""
        CASE WHEN {text_col} RLIKE '^[0-9]+$' THEN try_cast({text_col} AS bigint)
             WHEN {double_sql} IS NULL OR {has_fraction(text_col)} THEN NULL
             WHEN {double_sql} = 0 THEN 0
             WHEN abs({double_sql}) < 1e19 THEN try_cast(try_cast({text_col} AS decimal(38)) AS bigint) END"""
    return {str: text_col, float: double_sql, int: integer_sql}[REQUEST_FIELDS[key]]


def _field_error_sql(key: str, is_optional: bool) -> str:
    """Return SQL for the field's error code, or null if the field is valid."""
    is_number = f"try_cast(text_{key} AS double) IS NOT NULL"
    is_fraction = (
        f"{is_number} AND {has_fraction(f'text_{key}')}"
        if REQUEST_FIELDS[key] is int
        else "false"
    )
    return f"""
        CASE WHEN value_{key} IS NOT NULL THEN NULL
             WHEN member_{key} IS NULL THEN if({is_optional}, NULL, 'absent')
             WHEN {is_json_null(f"member_{key}")} THEN 'null'
             WHEN {is_fraction} THEN 'fraction'
             ELSE 'wrong_type' END"""


def validate_requests(
    requests: DataFrame, defaults: Defaults = REQUEST_DEFAULTS
) -> DataFrame:
    """Add the 14 typed fields as lowercase columns, or ``error`` and ``faults`` for an invalid request.

    ``error`` is 'body' or a comma-separated list of invalid fields; ``faults`` lists the matching error
    codes. Fields in ``defaults`` are optional. Supports batch and streaming, without a shuffle.
    """
    keys = list(REQUEST_FIELDS)
    parsed = requests.withColumn("parsed", parse_object("request_body", keys))
    invalid_fields_sql = ", ".join(
        f"if(fault_{key} IS NULL, NULL, '{key}')" for key in keys
    )
    error_codes_sql = ", ".join(f"fault_{key}" for key in keys)
    steps = (
        {"is_object": is_object("parsed")}
        | {f"member_{key}": get_member("parsed", key) for key in keys},
        {f"text_{key}": _field_text_sql(key) for key in keys},
        {f"value_{key}": _field_value_sql(key) for key in keys},
        {f"fault_{key}": _field_error_sql(key, key in defaults) for key in keys},
        {
            "failing": f"if(is_object, concat_ws(',', {invalid_fields_sql}), 'body')",
            "kinds": f"if(is_object, concat_ws(',', {error_codes_sql}), 'malformed')",
        },
    )
    default_literals = {
        key: "NULL" if defaults.get(key) is None else defaults[key] for key in keys
    }
    return reduce(compute_once, steps, parsed).selectExpr(
        *requests.columns,
        "if(failing = '', NULL, failing) AS error",
        "if(failing = '', NULL, kinds) AS faults",
        *(
            f"if(failing = '', coalesce(value_{key}, {default_literals[key]}), NULL) AS {key.lower()}"
            for key in keys
        ),
    )


def select_valid_requests(
    requests: DataFrame, defaults: Defaults = REQUEST_DEFAULTS
) -> DataFrame:
    """Return the typed fields of the requests that pass validation."""
    return (
        validate_requests(requests, defaults)
        .filter("error IS NULL")
        .drop("request_body", "error", "faults")
    )


def request_error_summary(validated: DataFrame) -> DataFrame:
    """Count invalid requests per day, field and error code, with their share of the day's requests."""
    outcomes = validated.groupBy(
        F.to_date("received_at").alias("received_date"), "error", "faults"
    ).count()
    field_errors = F.arrays_zip(
        F.split("error", ",").alias("field"), F.split("faults", ",").alias("fault")
    )
    # Count each request once in the daily total: under its first error, or under null if it is valid.
    counts = (
        outcomes.select(
            "received_date",
            "count",
            F.posexplode_outer(field_errors).alias("place", "found"),
        )
        .groupBy("received_date", "found.field", "found.fault")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.when(F.col("place") > 0, 0).otherwise(F.col("count"))).alias(
                "_first"
            ),
        )
    )
    day_total = F.sum("_first").over(Window.partitionBy("received_date"))
    return (
        counts.withColumn("day_share", F.col("requests") / day_total)
        .filter("field IS NOT NULL")
        .drop("_first")
    )
