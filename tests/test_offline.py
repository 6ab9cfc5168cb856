"""Tests for the staged offline job. Models are tiny because the tests cover resuming, not accuracy."""

import pytest
from cohortwatch.plans.offline import (
    STAGES,
    model_report,
    run_offline,
    get_pending_stages,
)
from cohortwatch.queries.intake_sql import INGEST_TREATMENT_CSV
from cohortwatch.sources.tables import read_table

EXPECTED_COUNTS = f"""
WITH lines AS (
    SELECT error IS NULL AS accepted, resistance_status,
           resistance_status IN ('Resistant', 'Sensitive') AND duration_days IS NOT NULL
           AND treatment_date IS NOT NULL AS usable,
           row_number() OVER (PARTITION BY accepted ORDER BY treatment_date NULLS LAST, line_id)
           <= count(*) OVER (PARTITION BY accepted) * 4 // 5 AS is_train
    FROM ({INGEST_TREATMENT_CSV}))
SELECT count(*) FILTER (accepted), count(*) FILTER (NOT accepted), count(*) FILTER (usable AND is_train),
       count(*) FILTER (usable AND NOT is_train),
       count(*) FILTER (usable AND NOT is_train AND resistance_status = 'Resistant')
FROM lines"""


def test_unknown_stage_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no stage 'deploy'"):
        run_offline(spark, str(tmp_path), stage="deploy")
