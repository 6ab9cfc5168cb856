"""Validation of raw CSV lines against the declared treatment schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType

from cohortwatch.functions.csv_fields import split_fields
from cohortwatch.functions.dates import parse_date
from cohortwatch.functions.numbers import decimal_text
from cohortwatch.operators.rows import compute_once
from cohortwatch.schema import CSV_COLUMNS, DATE, TREATMENT_COLUMNS

HEADER = ",".join(CSV_COLUMNS)
NULL_MARKERS = ("", "NA", "NaN", "nan")
ERROR_CODES = ("field_count", "bad_number", "bad_date")
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == DoubleType():
        return decimal_text(text).cast(data_type)
    return parse_date(text) if data_type == DateType() else text


def parse_treatment_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, first ``error`` and 13 typed columns, which are null unless it is accepted.

    Empty lines and headers are skipped anywhere in the input. Supports batch and streaming, without a shuffle.
    """
    line = F.col("line_text")
    split_lines = lines.withColumns(
        {"_fields": split_fields(line), "_is_data": ~line.isin("", HEADER)}
    )
    raw_field_exprs = {
        f"_{name}": f"if(get(_fields, {i}) IN {NULL_MARKERS}, NULL, get(_fields, {i}))"
        for i, name in enumerate(TREATMENT_COLUMNS)
    }
    typed = compute_once(split_lines, raw_field_exprs).withColumns(
        {
            name: _cast_field(F.col(f"_{name}"), data_type)
            for name, data_type in TREATMENT_COLUMNS.items()
        }
    )

    def cast_failure_sql(target_type: DataType) -> str:
        names = [
            name
            for name, data_type in TREATMENT_COLUMNS.items()
            if data_type == target_type
        ]
        return " OR ".join(
            f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in names
        )

    error = f"""
        CASE WHEN NOT _is_data THEN NULL
             WHEN size(_fields) != {len(TREATMENT_COLUMNS)} THEN 'field_count'
             WHEN {cast_failure_sql(DoubleType())} THEN 'bad_number'
             WHEN {cast_failure_sql(DateType())} THEN 'bad_date' END"""
    return typed.withColumn("error", F.expr(error)).selectExpr(
        *lines.columns,
        f"if(_is_data, if(error IS NULL, '{ACCEPTED}', '{REJECTED}'), '{SKIPPED}') AS outcome",
        "error",
        *(
            f"if(_is_data AND error IS NULL, {name}, NULL) AS {name}"
            for name in TREATMENT_COLUMNS
        ),
    )


def summarise_files(parsed: DataFrame) -> DataFrame:
    """Summarise each file's line counts by outcome and error, and the date range of its accepted lines."""
    return parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (SKIPPED, ACCEPTED)
        ),
        *(F.count_if(F.col("error") == error).alias(error) for error in ERROR_CODES),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
