"""DuckDB SQL reference implementations of the evaluation queries."""

from cohortwatch.queries.features_sql import nan_to_null
from cohortwatch.queries.scoring_sql import PREDICTION_CTES

METRIC_LIST = "accuracy, precision, recall, f1, roc_auc, rmse, mae"

SCORE_CTES = f"""
scores AS (
    SELECT *, coalesce({nan_to_null("probability")}, prediction) AS score
    FROM scored_cases WHERE {nan_to_null("label")} IS NOT NULL)"""


def metrics_sql(source: str, group_keys: str) -> str:
    """Build a SELECT of the metrics per ``group_keys``, computing ROC AUC from the positives' average ranks."""
    return f"""
    SELECT {group_keys}, count(*) AS cases, sum(label)::BIGINT AS positives, avg(score) AS mean_probability,
           avg((label = prediction)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1,
           (sum(mean_rank * label) - positives * (positives + 1) / 2)
           / nullif(positives * (cases - positives), 0) AS roc_auc,
           sqrt(avg((score - label) ** 2)) AS rmse, avg(abs(score - label)) AS mae
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank FROM {source}
          WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY score))
    GROUP BY {group_keys}"""


COMPARE_MODELS = f"""
WITH {SCORE_CTES}
SELECT * EXCLUDE (mean_probability) FROM ({metrics_sql("scores", "run_name, model")})"""

METRIC_REPORT_LOOKUP = f"""
SELECT *, printf('%.3f', roc_auc) AS auc_text
FROM (SELECT run_name, count(model)::INT AS models,
             max(roc_auc) FILTER (model = 'gradient_boosted_trees') AS roc_auc
      FROM (SELECT DISTINCT run_name FROM scored_cases) LEFT JOIN ({COMPARE_MODELS}) USING (run_name)
      GROUP BY run_name)"""

ROC_CURVE = f"""
WITH {SCORE_CTES}
SELECT *, coalesce(tp / nullif(max(tp) OVER whole, 0), 0) AS recall,
       coalesce(fp / nullif(max(fp) OVER whole, 0), 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM (SELECT DISTINCT model, score AS threshold, sum(label) OVER at_least::BIGINT AS tp,
             sum(1 - label) OVER at_least::BIGINT AS fp
      FROM scores WINDOW at_least AS (PARTITION BY model ORDER BY score DESC))
WINDOW whole AS (PARTITION BY model)"""

RISK_BAND_OUTCOMES = f"""
WITH {SCORE_CTES}
SELECT run_name, model,
       CASE WHEN score > 0.6 THEN 'High' WHEN score > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*) AS cases, sum(label)::BIGINT AS positives, avg(label) AS observed_rate,
       avg(score) AS mean_probability,
       count(*) / sum(count(*)) OVER (PARTITION BY run_name, model) AS case_share
FROM scores WHERE {nan_to_null("probability")} IS NOT NULL GROUP BY 1, 2, 3"""

RULE_SCORE = f"""
SELECT record_id,
       (15 * coalesce(least(greatest(treatment_date - DATE '2021-01-01', 0), 1094), 0)
        + 1094 * (10 + if(bacterial_strain = 'E. coli' AND antibiotic = 'Amoxicillin', 20, 0)
                     + if(bacterial_strain = 'MRSA' AND antibiotic <> 'Vancomycin', 60, 0)
                     + if(region = 'Region_Delta', 10, 0)
                     + if({nan_to_null("age")} > 65, 5, 0))) / 109400 AS score
FROM treatments"""

SCORECARD_VS_MODEL = f"""
WITH {PREDICTION_CTES},
contenders AS (
    SELECT *, (score > 0.5)::INT AS prediction
    FROM (SELECT label, unnest(['scorecard', 'served']) AS model, unnest([score, probability]) AS score
          FROM predictions JOIN ({RULE_SCORE}) USING (record_id) WHERE split = 'test' AND label IS NOT NULL))
SELECT model, cases, {METRIC_LIST} FROM ({metrics_sql("contenders", "model")})"""

MODEL_METRICS_BY_SEGMENT = f"""
WITH {PREDICTION_CTES},
kept AS (
    SELECT region_name AS region, strftime(treatment_date, '%Y-%m') AS month_label, label, prediction,
           probability AS score
    FROM predictions WHERE region_name IS NOT NULL AND treatment_date IS NOT NULL AND label IS NOT NULL)
{metrics_sql("kept", "region, month_label")}"""
