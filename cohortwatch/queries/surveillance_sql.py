"""The surveillance queries in DuckDB SQL."""

from cohortwatch.functions.text import ALERT_MESSAGES
from cohortwatch.queries.features_sql import (
    ENRICHED_CTES,
    ROLLING_30_DAY_WINDOW,
    RECORD_CTES,
)

ALERT = """
    100 * recent_resistant / nullif(recent_total, 0) AS recent_pct,
    CASE WHEN recent_pct > 25 THEN 'critical' WHEN recent_pct > 15 THEN 'warning'
         WHEN recent_pct >= 0 THEN 'normal' END AS alert_level"""

CASE_COUNTS = """
    count(*) AS total, count(*) FILTER (is_resistant) AS resistant,
    100 * count(*) FILTER (is_resistant) / count(*) AS resistant_pct"""


def segment_ctes(source: str) -> str:
    """Build CTEs over ``source``: ``cases`` adds a resistance flag, ``segmented`` repeats each case per segment."""
    return f"""
    cases AS (SELECT *, coalesce(resistance_status = 'Resistant', false) AS is_resistant FROM {source}),
    segmented AS (
        SELECT *, (max(treatment_date) OVER (PARTITION BY segment) - treatment_date)::INT AS days_back
        FROM (SELECT 'All' AS segment, * FROM cases
              UNION ALL SELECT region, * FROM cases WHERE region <> 'All'))"""


def format_percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL that formats a ratio as a one-decimal percentage, rounding half to even with integer arithmetic."""
    quotient = f"(1000 * {numerator} // {denominator})"
    twice_remainder = f"2 * (1000 * {numerator} % {denominator})"
    rounded = f"{quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT"
    return (
        f"printf('%.1f%%', CASE WHEN {denominator} > 0 THEN {rounded} ELSE 0 END / 10)"
    )


SEGMENT_CTES = segment_ctes("treatments")

SURVEILLANCE_REPORT = f"""
WITH {SEGMENT_CTES}
SELECT *, {ALERT}
FROM (SELECT segment, count(record_id) AS total, count(*) FILTER (is_resistant) AS resistant,
             coalesce(100 * resistant / nullif(total, 0), 0) AS resistant_pct,
             max(treatment_date) AS latest_date, count(*) FILTER (days_back < 30) AS recent_total,
             count(*) FILTER (days_back < 30 AND is_resistant) AS recent_resistant
      FROM (SELECT * FROM segmented UNION ALL BY NAME SELECT 'All' AS segment) GROUP BY segment)"""

DASHBOARD_TEXTS = f"""
SELECT segment, format('{{:,}}', total) AS total_text, format('{{:,}}', resistant) AS resistant_text,
       {format_percent_sql("resistant", "total")} AS rate_text,
       printf((MAP {ALERT_MESSAGES})[alert_level], {format_percent_sql("recent_resistant", "recent_total")})
       AS alert_message
FROM ({SURVEILLANCE_REPORT})"""

REGION_CHOICES = f"""
WITH {RECORD_CTES}
SELECT region, treatment_date AS first_date, record_id AS first_record_id,
       row_number() OVER (ORDER BY row_index)::INT AS list_position
FROM records
WHERE row_index IN (SELECT min(row_index) FROM records WHERE region IS NOT NULL GROUP BY region)"""

SEGMENT_TREND_SELECT = f"""
SELECT segment, strftime(treatment_date, '%Y-%m') AS month_label, {CASE_COUNTS}
FROM segmented WHERE treatment_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TREND = f"WITH {SEGMENT_CTES} {SEGMENT_TREND_SELECT}"

RATE_CROSSTAB = f"""
WITH {SEGMENT_CTES},
cells AS (
    SELECT segment, bacterial_strain, antibiotic, {CASE_COUNTS} FROM segmented
    WHERE bacterial_strain IS NOT NULL AND antibiotic IS NOT NULL GROUP BY 1, 2, 3)
SELECT segment, bacterial_strain, antibiotic, coalesce(total, 0) AS total,
       coalesce(resistant_pct, 0) AS resistant_pct
FROM (SELECT DISTINCT segment, bacterial_strain FROM cells)
JOIN (SELECT DISTINCT segment, antibiotic FROM cells) USING (segment)
LEFT JOIN cells USING (segment, bacterial_strain, antibiotic)"""

RECENT_TREATMENTS = f"""
WITH {SEGMENT_CTES}
SELECT segment, record_id, treatment_date, days_back, hospital_id, bacterial_strain, antibiotic,
       is_resistant::INT AS resistant
FROM segmented WHERE days_back < 30"""


def daily_alerts_sql(key: str, source: str) -> str:
    """Build a SELECT that computes the rolling 30-day alert level per ``key`` and treatment date."""
    return f"""
    SELECT *, {ALERT}
    FROM (SELECT DISTINCT {key}, treatment_date AS as_of_date, count(*) OVER recent AS recent_total,
                 count(*) FILTER (is_resistant) OVER recent AS recent_resistant
          FROM {source} WHERE {key} IS NOT NULL AND treatment_date IS NOT NULL
          WINDOW recent AS (PARTITION BY {key} {ROLLING_30_DAY_WINDOW}))"""


ALERT_HISTORY = f"WITH {SEGMENT_CTES} {daily_alerts_sql('segment', 'segmented')}"

HOSPITAL_ALERTS = f"""
WITH {SEGMENT_CTES}
SELECT hospital_id, as_of_date AS latest_date,
       ((SELECT max(treatment_date) FROM treatments) - as_of_date)::INT AS days_stale,
       recent_total, recent_resistant, recent_pct, alert_level
FROM ({daily_alerts_sql("hospital_id", "cases")})
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY hospital_id)"""

ALERT_EPISODES = f"""
WITH {SEGMENT_CTES},
runs AS (
    SELECT *, max(as_of_date) OVER (PARTITION BY hospital_id) AS last_date,
           row_number() OVER (PARTITION BY hospital_id ORDER BY as_of_date)
           - row_number() OVER (PARTITION BY hospital_id, alert_level ORDER BY as_of_date) AS run
    FROM ({daily_alerts_sql("hospital_id", "cases")}))
SELECT hospital_id, min(as_of_date) AS start_date, max(as_of_date) AS end_date, count(*) AS observed_days,
       max(recent_pct) AS peak_pct, first(as_of_date ORDER BY recent_pct DESC, as_of_date) AS peak_date,
       end_date = max(last_date) AS ongoing
FROM runs WHERE alert_level = 'critical' GROUP BY hospital_id, run"""

STRAIN_HOTSPOTS = f"""
WITH {SEGMENT_CTES},
pairs AS (
    SELECT region, bacterial_strain, antibiotic,
           count(*) FILTER (period = 0) AS recent_total,
           count(*) FILTER (period = 0 AND is_resistant) AS recent_resistant,
           count(*) FILTER (period = 1) AS earlier_total,
           count(*) FILTER (period = 1 AND is_resistant) AS earlier_resistant
    FROM (SELECT *, (max(treatment_date) OVER (PARTITION BY region) - treatment_date) // 30 AS period
          FROM cases)
    WHERE region IS NOT NULL AND bacterial_strain IS NOT NULL AND antibiotic IS NOT NULL GROUP BY ALL)
SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY recent_resistant DESC, bacterial_strain, antibiotic)::INT
       AS place,
       * EXCLUDE (region),
       100 * recent_resistant / recent_total - 100 * earlier_resistant / nullif(earlier_total, 0)
       AS change_points
FROM pairs WHERE recent_resistant > 0 QUALIFY place <= 5"""

HOSPITAL_ANTIBIOGRAM = f"""
WITH {SEGMENT_CTES},
cells AS (
    SELECT hospital_id, year(treatment_date)::INT AS year, bacterial_strain, antibiotic, {CASE_COUNTS}
    FROM cases
    WHERE hospital_id IS NOT NULL AND treatment_date IS NOT NULL
      AND bacterial_strain IS NOT NULL AND antibiotic IS NOT NULL
    GROUP BY 1, 2, 3, 4)
SELECT c.*, 100 * sum(c.resistant) OVER network / sum(c.total) OVER network AS network_pct,
       p.resistant_pct AS previous_year_pct
FROM cells c
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM cells) p
USING (hospital_id, year, bacterial_strain, antibiotic)
WINDOW network AS (PARTITION BY c.year, c.bacterial_strain, c.antibiotic)"""

USAGE_RESISTANCE_LINK = f"""
WITH {ENRICHED_CTES}
SELECT antibiotic, count(*) AS labelled, sum(label)::BIGINT AS resistant,
       avg(rolling_hosp_abx_usage_30d) FILTER (label = 1) AS mean_usage_resistant,
       avg(rolling_hosp_abx_usage_30d) FILTER (label = 0) AS mean_usage_sensitive,
       nullif(corr(rolling_hosp_abx_usage_30d, label), 'NaN') AS correlation
FROM enriched
WHERE hospital_id IS NOT NULL AND antibiotic IS NOT NULL AND treatment_date IS NOT NULL AND label IS NOT NULL
GROUP BY antibiotic"""

EMERGING_RESISTANCE = f"""
WITH {SEGMENT_CTES},
points AS (
    SELECT *, is_resistant::INT AS flag, treatment_date - DATE '1970-01-01' AS day_number FROM segmented
    WHERE treatment_date IS NOT NULL AND bacterial_strain IS NOT NULL AND antibiotic IS NOT NULL)
SELECT segment, bacterial_strain, antibiotic, count(*) AS total, sum(flag)::BIGINT AS resistant,
       nullif(regr_slope(flag, day_number), 'NaN') * 36525 AS points_per_year,
       nullif(corr(flag, day_number), 'NaN') * sqrt(count(*)) AS z_score,
       coalesce(z_score > 3.09, false) AS emerging
FROM points GROUP BY segment, bacterial_strain, antibiotic"""

RECOVERY_BY_RESISTANCE = """
WITH judged AS (
    SELECT antibiotic, resistance_status = 'Resistant' AS is_resistant,
           if(treatment_outcome = 'Recovered', 100, 0) AS points
    FROM treatments
    WHERE antibiotic IS NOT NULL AND resistance_status IN ('Resistant', 'Sensitive')
      AND treatment_outcome IN ('Recovered', 'Not Recovered'))
SELECT antibiotic, count(*) FILTER (is_resistant) AS resistant_cases,
       count(*) FILTER (NOT is_resistant) AS sensitive_cases,
       avg(points) FILTER (is_resistant) AS resistant_recovered_pct,
       avg(points) FILTER (NOT is_resistant) AS sensitive_recovered_pct,
       resistant_cases * (sensitive_recovered_pct - resistant_recovered_pct) / 100 AS excess_failures
FROM judged GROUP BY antibiotic"""
