"""An additive resistance scorecard, used as the baseline for evaluating trained models."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.functions.dates import days_between
from cohortwatch.schema import DATE

# Scorecard terms in percentage points: a base score, a linear increase over the trend period, and risk factors.
BASE_POINTS = 10
TREND_POINTS = 15
TREND_PERIOD = (date(2021, 1, 1), date(2023, 12, 31))
RISK_FACTORS = {
    "bacterial_strain = 'E. coli' AND antibiotic = 'Amoxicillin'": 20,
    "bacterial_strain = 'MRSA' AND antibiotic <> 'Vancomycin'": 60,
    "region = 'Region_Delta'": 10,
    "age > 65 AND NOT isnan(age)": 5,
}


def rule_score(
    base: int = BASE_POINTS,
    trend: int = TREND_POINTS,
    period: tuple[date, date] = TREND_PERIOD,
    rules: Mapping[str, int] = RISK_FACTORS,
) -> Column:
    """Score a raw record from 0 to 1. Terms that depend on a missing value contribute 0.

    Points are summed as integers and divided once, so mathematically equal scores tie exactly.
    """
    start, end = period
    period_days = (end - start).days
    elapsed_days = F.least(
        F.greatest(days_between(F.lit(start), DATE), F.lit(0)), F.lit(period_days)
    )
    points = sum(
        (F.when(F.expr(rule), weight).otherwise(0) for rule, weight in rules.items()),
        F.lit(base),
    )
    return (points * period_days + elapsed_days * trend) / (100 * period_days)
