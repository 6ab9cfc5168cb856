"""DuckDB SQL for the feature queries. Constants ending in ``_CTES`` are WITH clause fragments."""

from cohortwatch.schema import CATEGORIES, FEATURES

ROLLING_30_DAY_WINDOW = (
    "ORDER BY treatment_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW"
)
FEATURE_LIST = ", ".join(FEATURES)


def format_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def nan_to_null(column: str) -> str:
    """Build an expression that replaces NaN with NULL in a stored double column.

    Casting through TEXT prevents DuckDB from relying on file statistics, which omit NaN.
    """
    return f"if(isnan({column}::TEXT::DOUBLE), NULL, {column})"


def usage_series_sql(source: str) -> str:
    """Build a SELECT of daily and rolling 30-day usage counts per hospital and antibiotic in ``source``."""
    return f"""
    SELECT *, lag(rolling_count) OVER (PARTITION BY hospital_id, antibiotic ORDER BY treatment_date)
              AS prior_count
    FROM (SELECT hospital_id, antibiotic, treatment_date, count(*) AS daily_count,
                 sum(count(*)) OVER (PARTITION BY hospital_id, antibiotic {ROLLING_30_DAY_WINDOW})::BIGINT
                 AS rolling_count
          FROM {source}
          WHERE hospital_id IS NOT NULL AND antibiotic IS NOT NULL AND treatment_date IS NOT NULL
          GROUP BY hospital_id, antibiotic, treatment_date)"""


def encode_categories_sql(source: str, vocabulary: str) -> str:
    """Build a SELECT that label-encodes the categorical columns of ``source`` using ``vocabulary``."""
    lookup_template = (
        f"coalesce((SELECT code FROM {vocabulary} "
        "WHERE column_name = '{0}' AND category = coalesce(s.{0}, 'nan')), 0) AS {0}"
    )
    return (
        f"SELECT * REPLACE ({format_each(lookup_template, CATEGORIES)}) FROM {source} s"
    )


def scaled(source: str, scaler: str) -> str:
    """Build a SELECT that standardises each feature in ``source`` using the statistics in ``scaler``."""
    scale_template = (
        f"({{0}} - (SELECT center FROM {scaler} WHERE feature_name = '{{0}}')) "
        f"/ (SELECT spread FROM {scaler} WHERE feature_name = '{{0}}') AS {{0}}"
    )
    return f"SELECT * REPLACE ({format_each(scale_template, FEATURES)}) FROM {source}"


def unpivot_features_sql(source: str) -> str:
    """Build a SELECT that unpivots the features in ``source`` into ``feature_name`` and ``value`` columns."""
    return f"""
    SELECT *, unnest({list(FEATURES)}) AS feature_name, unnest([{FEATURE_LIST}]::DOUBLE[]) AS value
    FROM {source}"""


NUMBERS_WITHOUT_NAN = format_each(
    nan_to_null("{0}") + " AS {0}", ("age", "dosage_mg", "duration_days")
)

RECORD_CTES = f"""
records AS (
    SELECT * REPLACE ({NUMBERS_WITHOUT_NAN}),
           CASE resistance_status WHEN 'Resistant' THEN 1 WHEN 'Sensitive' THEN 0 END AS label,
           row_number() OVER (ORDER BY treatment_date NULLS LAST, record_id) - 1 AS row_index,
           CASE WHEN row_index < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split
    FROM treatments),
filled AS (
    SELECT * REPLACE (
               coalesce(age, (SELECT median(age) FROM records)) AS age,
               coalesce(dosage_mg, (SELECT dosage_mg FROM records WHERE dosage_mg IS NOT NULL
                                    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS dosage_mg),
           r.age IS NULL AS age_was_missing, r.dosage_mg IS NULL AS dosage_was_missing
    FROM records r)"""

SERIES_CTES = f"""{RECORD_CTES},
rate_series AS (
    SELECT *, lag(rolling_rate) OVER (PARTITION BY region ORDER BY treatment_date) AS prior_rate
    FROM (SELECT region, treatment_date, count(label) AS labelled, avg(label) AS daily_rate,
                 avg(avg(label)) OVER (PARTITION BY region {ROLLING_30_DAY_WINDOW}) AS rolling_rate
          FROM records WHERE region IS NOT NULL AND treatment_date IS NOT NULL
          GROUP BY region, treatment_date)),
usage_series AS ({usage_series_sql("records")})"""

ENRICHED_CTES = f"""{SERIES_CTES},
enriched AS (
    SELECT f.*, f.region AS region_name, month(treatment_date)::INT AS month,
           isodow(treatment_date)::INT - 1 AS dayofweek, year(treatment_date)::INT AS year,
           coalesce(prior_rate, avg(prior_rate) OVER (), 0) AS rolling_region_res_rate_30d,
           coalesce(prior_count, 0) AS rolling_hosp_abx_usage_30d
    FROM filled f
    LEFT JOIN rate_series USING (region, treatment_date)
    LEFT JOIN usage_series USING (hospital_id, antibiotic, treatment_date))"""

CATEGORY_VALUE = "SELECT '{0}' AS column_name, coalesce({0}, 'nan') AS category, treatment_date FROM treatments"

VOCABULARY_CTES = f"""
category_values AS ({format_each(CATEGORY_VALUE, CATEGORIES, " UNION ALL ")}),
vocabulary AS (
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           count(*) AS records
    FROM category_values GROUP BY column_name, category)"""

SERVED_VOCABULARY_CTES = """
served_vocabulary AS (
    SELECT feature_name AS column_name, unnest(categories) AS category,
           unnest(range(len(categories))) AS code
    FROM served_features)"""

TRAINING_CTES = f"""{ENRICHED_CTES}, {VOCABULARY_CTES},
features AS ({encode_categories_sql("enriched", "vocabulary")}),
scaler AS (
    SELECT feature_name, slot, count(value) AS train_values, avg(value) AS center,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
    FROM (SELECT unnest({list(FEATURES)}) AS feature_name, unnest(range({len(FEATURES)}))::INT AS slot)
    LEFT JOIN ({unpivot_features_sql("features")} WHERE split = 'train') USING (feature_name)
    GROUP BY feature_name, slot)"""

INFERENCE_CTES = f"""{ENRICHED_CTES}, {SERVED_VOCABULARY_CTES},
served_codes AS ({encode_categories_sql("enriched", "served_vocabulary")}),
model_inputs AS ({scaled("served_codes", "served_features")})"""

IMPUTE_TREATMENTS = f"""
WITH {RECORD_CTES}
SELECT record_id, age, dosage_mg, age_was_missing, dosage_was_missing FROM filled"""

REGION_RATE_SERIES = f"WITH {SERIES_CTES} SELECT * FROM rate_series"

HOSPITAL_USAGE_SERIES = usage_series_sql("treatments")

ADD_RATE_HISTORY = f"""
WITH {SERIES_CTES}
SELECT record_id, coalesce(prior_rate, avg(prior_rate) OVER (), 0) AS rolling_region_res_rate_30d,
       prior_rate IS NULL AS was_filled
FROM records LEFT JOIN rate_series USING (region, treatment_date)"""

ADD_USAGE_HISTORY = f"""
WITH {SERIES_CTES}
SELECT record_id, s.treatment_date AS history_date, coalesce(rolling_count, 0) AS rolling_hosp_abx_usage_30d
FROM records r ASOF LEFT JOIN usage_series s
  ON r.hospital_id = s.hospital_id AND r.antibiotic = s.antibiotic AND r.treatment_date > s.treatment_date"""

ADD_RATE_HISTORY_GLOBAL = f"""
WITH {SERIES_CTES}
SELECT record_id, coalesce(history, avg(history) OVER (), 0) AS rolling_region_res_rate_30d,
       history IS NULL AS was_filled
FROM records
LEFT JOIN (SELECT *, lag(rolling_rate) OVER (ORDER BY region, treatment_date) AS history FROM rate_series)
USING (region, treatment_date)"""

ADD_USAGE_HISTORY_GLOBAL = f"""
WITH {SERIES_CTES}
SELECT record_id, coalesce(history, 0) AS rolling_hosp_abx_usage_30d
FROM records
LEFT JOIN (SELECT *, lag(rolling_count) OVER (ORDER BY hospital_id, antibiotic, treatment_date) AS history
           FROM usage_series)
USING (hospital_id, antibiotic, treatment_date)"""

HISTORY_LEAKAGE = f"""
WITH {SERIES_CTES},
leaks AS (
    SELECT 'rolling_region_res_rate_30d' AS feature_name, [region] AS key, value
    FROM records JOIN (SELECT *, lag(rolling_rate) OVER everything AS value FROM rate_series
                       WINDOW everything AS (ORDER BY region, treatment_date)
                       QUALIFY lag(region) OVER everything <> region) USING (region, treatment_date)
    UNION ALL
    SELECT 'rolling_hosp_abx_usage_30d', [hospital_id, antibiotic], value
    FROM records JOIN (SELECT *, lag(rolling_count) OVER (ORDER BY hospital_id, antibiotic, treatment_date) AS value
                       FROM usage_series) USING (hospital_id, antibiotic, treatment_date)
    WHERE prior_count IS NULL)
SELECT feature_name, count(DISTINCT key) AS affected_keys, count(value) AS affected_records,
       avg(value) AS mean_value, max(value) AS max_value
FROM (VALUES ('rolling_region_res_rate_30d'), ('rolling_hosp_abx_usage_30d')) histories(feature_name)
LEFT JOIN (SELECT * FROM leaks WHERE value IS NOT NULL) USING (feature_name) GROUP BY feature_name"""

STALE_HISTORIES = """
WITH gaps AS (
    SELECT hospital_id,
           treatment_date - (SELECT max(e.treatment_date) FROM treatments e
                             WHERE e.hospital_id = t.hospital_id AND e.antibiotic = t.antibiotic
                               AND e.treatment_date < t.treatment_date) AS gap
    FROM treatments t
    WHERE hospital_id IS NOT NULL AND antibiotic IS NOT NULL AND treatment_date IS NOT NULL)
SELECT hospital_id, count(*) AS records, count(*) FILTER (gap IS NULL) AS without_history,
       count(*) FILTER (gap > 30) AS stale, avg(gap) AS mean_age_days, max(gap)::INT AS max_age_days
FROM gaps GROUP BY hospital_id"""

CHRONOLOGICAL_SPLIT = f"WITH {RECORD_CTES} SELECT record_id, treatment_date, row_index, split FROM records"

FIRST_ROWS = f"""
WITH {RECORD_CTES}
SELECT record_id, treatment_date, row_index - min(row_index) OVER () AS test_index,
       test_index < 100 AS is_background
FROM records WHERE split = 'test' QUALIFY test_index < 500"""

FIT_LABEL_CODES = f"WITH {VOCABULARY_CTES} SELECT * FROM vocabulary"

IS_UNSEEN = "(coalesce({0}, 'nan') NOT IN (SELECT category FROM vocabulary WHERE column_name = '{0}'))::INT"

APPLY_LABEL_CODES = f"""
WITH {VOCABULARY_CTES},
deliveries AS (
    SELECT DISTINCT delivery_id, record_id, {", ".join(CATEGORIES)},
           {format_each(IS_UNSEEN, CATEGORIES, " + ")} AS unseen
    FROM treatment_feed)
{encode_categories_sql("deliveries", "vocabulary")}"""

UNSEEN_CATEGORIES = f"""
WITH {VOCABULARY_CTES}
SELECT feature_name, category, count(*) AS records, min(treatment_date) AS first_date,
       max(treatment_date) AS last_date, categories[1] AS taken_for
FROM category_values JOIN served_features ON column_name = feature_name
WHERE NOT list_contains(categories, category) GROUP BY ALL"""

ENRICH_TREATMENTS = f"WITH {ENRICHED_CTES} SELECT record_id, treatment_date, label, {FEATURE_LIST} FROM enriched"

BUILD_FEATURES = f"""
WITH {TRAINING_CTES}
SELECT record_id, label, {format_each("{0}::DOUBLE AS {0}", FEATURES)} FROM features"""

FIT_SCALER = f"WITH {TRAINING_CTES} SELECT * FROM scaler"

PREPARE_TRAINING = f"""
WITH {TRAINING_CTES}
SELECT record_id, split, label, {FEATURE_LIST} FROM ({scaled("features", "scaler")})"""

PREPARE_INFERENCE = (
    f"WITH {INFERENCE_CTES} SELECT record_id, {FEATURE_LIST} FROM model_inputs"
)

FEATURE_DRIFT = f"""
WITH {INFERENCE_CTES}
SELECT strftime(treatment_date, '%Y-%m') AS month_label, feature_name, count(value) AS present,
       count(*) - count(value) AS missing, avg(value) AS scaled_mean, stddev_pop(value) AS scaled_deviation
FROM ({unpivot_features_sql("model_inputs")}) WHERE treatment_date IS NOT NULL GROUP BY ALL"""
