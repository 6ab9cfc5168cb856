"""DuckDB SQL for the ingestion and correction queries."""

from cohortwatch.queries.features_sql import (
    NUMBERS_WITHOUT_NAN,
    RECORD_CTES,
    format_each,
    usage_series_sql,
)
from cohortwatch.schema import CATEGORIES, CSV_COLUMNS, TREATMENT_COLUMNS

DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
TEXT_COLUMNS = ("patient_id", *CATEGORIES, "resistance_status", "treatment_outcome")

TYPED_FIELDS = ", ".join(
    f"CASE WHEN error IS NULL AND NOT is_skipped THEN fields[{position}]::{data_type.simpleString()} END AS {name}"
    for position, (name, data_type) in enumerate(TREATMENT_COLUMNS.items(), start=1)
)

LINE_CTES = f"""
split_lines AS (
    SELECT *, line_text IN ('', '{",".join(CSV_COLUMNS)}') AS is_skipped,
           [CASE WHEN text NOT IN ('', 'NA', 'NaN', 'nan') THEN text END FOR text IN
               [CASE WHEN starts_with(field, '"')
                     THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                          || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                     ELSE field END
                FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)]
           ] AS fields
    FROM treatment_lines),
checked_lines AS (
    SELECT *,
           CASE WHEN is_skipped THEN NULL
                WHEN len(fields) <> 13 THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[2], '{DECIMAL}')
                          AND regexp_full_match(fields[9], '{DECIMAL}')
                          AND regexp_full_match(fields[10], '{DECIMAL}')) THEN 'bad_number'
                WHEN fields[11] IS DISTINCT FROM left(try_cast(fields[11] AS DATE)::TEXT, 10) THEN 'bad_date'
           END AS error
    FROM split_lines),
typed_lines AS (SELECT line_id, file_name, line_no, is_skipped, error, {TYPED_FIELDS} FROM checked_lines)"""

MERGED_CTES = """
winners AS (
    SELECT * FROM treatment_feed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, delivery_id DESC) = 1),
merged AS (
    SELECT *, 'kept' AS change, NULL::BIGINT AS delivery_id FROM treatments ANTI JOIN winners USING (record_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (updated_at),
           CASE WHEN record_id IN (SELECT record_id FROM treatments) THEN 'updated' ELSE 'inserted' END
           AS change
    FROM winners)"""

INGEST_TREATMENT_CSV = f"WITH {LINE_CTES} SELECT * EXCLUDE (is_skipped) FROM typed_lines WHERE NOT is_skipped"

EXPORT_TREATMENTS_CSV = f"""
SELECT * REPLACE ({NUMBERS_WITHOUT_NAN}, {format_each("nullif({0}, '') AS {0}", TEXT_COLUMNS)})
FROM treatments"""

MERGE_TREATMENT_FEED = f"WITH {MERGED_CTES} SELECT * FROM merged"

REFRESH_USAGE_SERIES = f"""
WITH {MERGED_CTES}
SELECT hospital_id, antibiotic, treatment_date,
       CASE WHEN o.daily_count IS NULL THEN 'inserted' WHEN n.daily_count IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       n.daily_count, n.rolling_count, n.prior_count
FROM ({usage_series_sql("treatments")}) o
FULL JOIN ({usage_series_sql("merged")}) n USING (hospital_id, antibiotic, treatment_date)
WHERE [o.daily_count, o.rolling_count, o.prior_count]
      IS DISTINCT FROM [n.daily_count, n.rolling_count, n.prior_count]"""

MISSING_VALUE_PROFILE = f"""
WITH {RECORD_CTES}
SELECT coalesce(hospital_id, 'nan') AS hospital_id, count(*) AS records,
       count(*) - count(age) AS missing_age, count(*) - count(dosage_mg) AS missing_dosage,
       count(*) - count(duration_days) AS missing_duration, count(*) - count(treatment_date) AS missing_date,
       count(*) FILTER ({format_each("r.{0} IS NULL", CATEGORIES, " OR ")}) AS missing_category,
       count(*) - count(label) AS unlabelled,
       count(label) FILTER (duration_days IS NOT NULL AND treatment_date IS NOT NULL) AS usable
FROM records r GROUP BY 1"""
