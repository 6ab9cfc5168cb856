"""DuckDB SQL for the scoring queries."""

from cohortwatch.functions.labels import HIGH_RISK_ALERT, NORMAL_RISK_ALERT
from cohortwatch.operators.requests import REQUEST_DEFAULTS, REQUEST_FIELDS
from cohortwatch.queries.features_sql import (
    FEATURE_LIST,
    INFERENCE_CTES,
    SERIES_CTES,
    SERVED_VOCABULARY_CTES,
    unpivot_features_sql,
    encode_categories_sql,
    scaled,
)
from cohortwatch.queries.intake_sql import DECIMAL

JSON_STRING = r'"([^"\\]|\\.)*"'

FIELD_ROWS = ", ".join(
    f"({position}, '{field}', '{field_type.__name__}', {REQUEST_DEFAULTS.get(field, 'NULL')})"
    for position, (field, field_type) in enumerate(REQUEST_FIELDS.items())
)
FIELD_VALUES = {
    str: "text",
    float: "number::DOUBLE",
    int: "number::DECIMAL(38, 0)::BIGINT",
}
FIELD_COLUMNS = ", ".join(
    f"max(CASE WHEN field = '{field}' AND is_valid THEN {FIELD_VALUES[field_type]} END) AS {field.lower()}"
    for field, field_type in REQUEST_FIELDS.items()
)

# DuckDB's json_valid accepts trailing commas, NaN and Infinity, so reject them explicitly.
REQUEST_CTES = rf"""
bodies AS (
    SELECT *, CASE WHEN json_valid(request_body) AND regexp_matches(request_body, '^\s*\{{')
                        AND NOT regexp_matches(regexp_replace(request_body, '{JSON_STRING}', '0', 'g'),
                                               '(?i),\s*[\]}}]|nan|inf')
                   THEN request_body END AS body
    FROM scoring_requests),
members AS (
    SELECT request_id, e.key AS field, e.type, e.value ->> '$' AS text
    FROM bodies, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY request_id, e.key ORDER BY e.id DESC) = 1),
fields AS (
    SELECT request_id, received_at, body, place, field, text,
           CASE WHEN type IS NULL THEN fallback::TEXT
                WHEN type = 'BOOLEAN' THEN (text = 'true')::INT::TEXT
                WHEN regexp_full_match(text, '{DECIMAL}') THEN trim(text) END AS number,
           CASE WHEN type IS NULL THEN CASE WHEN fallback IS NULL THEN 'absent' END
                WHEN type = 'NULL' THEN 'null'
                WHEN kind = 'str' THEN CASE WHEN type <> 'VARCHAR' THEN 'wrong_type' END
                WHEN number IS NULL THEN 'wrong_type'
                WHEN kind = 'int' AND number::DOUBLE <> floor(number::DOUBLE) THEN 'fraction'
                WHEN kind = 'int' AND try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT) IS NULL
                THEN 'wrong_type' END AS fault
    FROM (SELECT * FROM bodies, (VALUES {FIELD_ROWS}) expected(place, field, kind, fallback))
    LEFT JOIN members USING (request_id, field)),
validated AS (
    SELECT request_id, received_at,
           CASE WHEN body IS NULL THEN 'body'
                ELSE string_agg(field, ',' ORDER BY place) FILTER (fault IS NOT NULL) END AS error,
           {FIELD_COLUMNS}
    FROM (SELECT *, count(fault) OVER (PARTITION BY request_id) = 0 AS is_valid FROM fields)
    GROUP BY request_id, received_at, body),
accepted AS (SELECT * FROM validated WHERE error IS NULL)"""


def score_sql(source: str, keys: str) -> str:
    """Build a SELECT that evaluates the tree ensemble on the scaled rows of ``source``, identified by ``keys``."""
    return f"""
    WITH RECURSIVE
    inputs AS MATERIALIZED (SELECT *, [{FEATURE_LIST}] AS vector FROM {source}),
    tree_nodes AS MATERIALIZED (
        SELECT n.*, slot
        FROM (SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true)
              FROM served_trees) n
        LEFT JOIN served_features USING (feature_name)),
    visits AS (
        SELECT {keys}, tree_id, 0 AS node FROM inputs, served_trees
        UNION ALL
        SELECT {keys}, tree_id,
               CASE WHEN vector[slot + 1] IS NULL THEN if_missing
                    WHEN vector[slot + 1] < threshold THEN if_below ELSE if_not_below END
        FROM visits JOIN tree_nodes USING (tree_id, node) JOIN inputs USING ({keys})
        WHERE leaf_value IS NULL),
    margins AS (
        SELECT {keys}, list_sum(list(leaf_value ORDER BY tree_id)) AS margin
        FROM visits JOIN tree_nodes USING (tree_id, node) WHERE leaf_value IS NOT NULL GROUP BY {keys})
    SELECT *, 1 / (1 + exp(-margin)) AS probability, round(probability, 4) AS resistance_probability,
           (probability > 0.5)::INT AS prediction,
           CASE WHEN probability > 0.6 THEN 'High' WHEN probability > 0.3 THEN 'Medium' ELSE 'Low' END
           AS risk_level
    FROM inputs JOIN margins USING ({keys})"""


def encode_and_score_sql(source: str, keys: str = "request_id") -> str:
    """Build a SELECT that encodes, scales and scores the raw rows of ``source``."""
    encoded_sql = encode_categories_sql(source, "served_vocabulary")
    return score_sql(f"({scaled(f'({encoded_sql})', 'served_features')})", keys)


ANSWER_CTES = f"{REQUEST_CTES}, {SERVED_VOCABULARY_CTES}, answers AS ({encode_and_score_sql('accepted')})"

PREDICTION_CTES = (
    f"{INFERENCE_CTES}, predictions AS ({score_sql('model_inputs', 'record_id')})"
)

VALIDATE_REQUESTS = f"WITH {REQUEST_CTES} SELECT * EXCLUDE (received_at) FROM validated"

REQUEST_ERROR_SUMMARY = f"""
WITH {REQUEST_CTES},
faults AS (
    SELECT received_at, field, fault FROM fields WHERE body IS NOT NULL AND fault IS NOT NULL
    UNION ALL SELECT received_at, 'body', 'malformed' FROM bodies WHERE body IS NULL)
SELECT *, requests / (SELECT count(*) FROM bodies WHERE received_at::DATE = received_date) AS day_share
FROM (SELECT received_at::DATE AS received_date, field, fault, count(*) AS requests FROM faults GROUP BY ALL)"""

ALIGN_REQUEST_FEATURES = f"""
WITH {REQUEST_CTES}, {SERVED_VOCABULARY_CTES}, codes AS ({encode_categories_sql("accepted", "served_vocabulary")})
SELECT request_id, f.slot, feature_name, value AS raw_value, (value - center) / spread AS scaled_value
FROM ({unpivot_features_sql("codes")}) JOIN served_features f USING (feature_name)"""

SCORE_REQUESTS = f"""
WITH {ANSWER_CTES}
SELECT request_id, risk_level IS NOT NULL AS valid, resistance_probability, risk_level,
       CASE WHEN risk_level = 'High' THEN '{HIGH_RISK_ALERT}' WHEN valid THEN '{NORMAL_RISK_ALERT}' END AS alert
FROM scoring_requests LEFT JOIN answers USING (request_id)"""

SCORE_REQUESTS_WITH_HISTORY = f"""
WITH {REQUEST_CTES}, {SERVED_VOCABULARY_CTES}, {SERIES_CTES},
looked_up AS (
    SELECT a.*,
           CASE WHEN request_id IN (SELECT request_id FROM members WHERE field = 'Rolling_Region_Res_Rate_30d')
                THEN rolling_region_res_rate_30d ELSE coalesce(rolling_rate, 0) END AS rate,
           CASE WHEN request_id IN (SELECT request_id FROM members WHERE field = 'Rolling_Hosp_Abx_Usage_30d')
                THEN rolling_hosp_abx_usage_30d ELSE coalesce(rolling_count, 0) END AS usage
    FROM accepted a
    ASOF LEFT JOIN rate_series r ON a.region = r.region AND received_at::DATE > r.treatment_date
    ASOF LEFT JOIN usage_series u
      ON a.hospital_id = u.hospital_id AND a.antibiotic = u.antibiotic AND received_at::DATE > u.treatment_date),
completed AS (
    SELECT * REPLACE (rate AS rolling_region_res_rate_30d, usage AS rolling_hosp_abx_usage_30d) FROM looked_up)
SELECT request_id, rate AS rolling_region_res_rate_30d, usage AS rolling_hosp_abx_usage_30d,
       resistance_probability, risk_level
FROM ({encode_and_score_sql("completed")})"""

ANTIBIOTIC_ALTERNATIVES = f"""
WITH {ANSWER_CTES},
candidates AS (
    SELECT a.* REPLACE (category AS antibiotic), category AS candidate,
           resistance_probability AS current_probability
    FROM accepted a JOIN answers USING (request_id)
    JOIN served_vocabulary ON column_name = 'antibiotic' AND category NOT IN ('nan', a.antibiotic)
    WHERE risk_level = 'High')
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY resistance_probability, candidate)::INT AS place,
       candidate AS antibiotic, resistance_probability, risk_level, current_probability
FROM ({encode_and_score_sql("candidates", "request_id, candidate")}) QUALIFY place <= 3"""

PREDICT_TREATMENTS = f"""
WITH {PREDICTION_CTES}
SELECT record_id, margin, probability, prediction, risk_level FROM predictions"""
