"""DuckDB SQL that computes each streaming job's expected result from the full input tables."""

from cohortwatch.queries.features_sql import SERIES_CTES
from cohortwatch.queries.intake_sql import LINE_CTES, MERGED_CTES
from cohortwatch.queries.scoring_sql import ANSWER_CTES, SCORE_REQUESTS
from cohortwatch.queries.surveillance_sql import (
    SURVEILLANCE_REPORT,
    SEGMENT_TREND_SELECT,
    segment_ctes,
)

SCORE_STREAM = SCORE_REQUESTS

REQUEST_MONITOR_STREAM = f"""
WITH {ANSWER_CTES}
SELECT date_trunc('hour', r.received_at) AS hour_start, count(*) AS requests,
       count(*) - count(risk_level) AS invalid, count(*) FILTER (risk_level = 'Low') AS low,
       count(*) FILTER (risk_level = 'Medium') AS medium, count(*) FILTER (risk_level = 'High') AS high,
       avg(probability) AS mean_probability
FROM scoring_requests r LEFT JOIN answers USING (request_id) GROUP BY 1"""

ALERT_STREAM = f"""
SELECT * EXCLUDE (total, resistant, resistant_pct) FROM ({SURVEILLANCE_REPORT}) WHERE latest_date IS NOT NULL"""

CORRECTED_TREND_STREAM = (
    f"WITH {MERGED_CTES}, {segment_ctes('merged')} {SEGMENT_TREND_SELECT}"
)

HISTORY_FEATURE_STREAM = f"""
WITH {SERIES_CTES},
rates AS (
    SELECT region, treatment_date AS rate_date, rolling_rate AS rolling_region_res_rate_30d FROM rate_series
    QUALIFY treatment_date = max(treatment_date) OVER (PARTITION BY region)),
usages AS (
    SELECT hospital_id, antibiotic, treatment_date AS usage_date, rolling_count AS rolling_hosp_abx_usage_30d
    FROM usage_series
    QUALIFY treatment_date = max(treatment_date) OVER (PARTITION BY hospital_id, antibiotic))
SELECT *
FROM (SELECT DISTINCT region, hospital_id, antibiotic FROM treatments WHERE treatment_date IS NOT NULL)
JOIN rates USING (region) JOIN usages USING (hospital_id, antibiotic)"""

INGEST_CSV_STREAM = f"""
WITH {LINE_CTES}
SELECT file_name, count(*) AS lines, count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (NOT is_skipped AND error IS NULL) AS accepted,
       count(*) FILTER (error = 'field_count') AS field_count,
       count(*) FILTER (error = 'bad_number') AS bad_number, count(*) FILTER (error = 'bad_date') AS bad_date,
       min(treatment_date) AS first_date, max(treatment_date) AS last_date
FROM typed_lines GROUP BY file_name"""
