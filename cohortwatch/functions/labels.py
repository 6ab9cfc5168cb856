"""Label encoding for lab results, and bucketing of probabilities and rates into named levels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwatch.schema import STATUS

# Lab results that map to a training label.
LABELS = {"Resistant": 1, "Sensitive": 0}

# Alert messages returned with a prediction.
HIGH_RISK_ALERT = "Warning: High likelihood of antibiotic resistance. Consider alternative treatments or cultures."
NORMAL_RISK_ALERT = "Normal risk."


def map_label(column: str = STATUS, mapping: Mapping[str, int] = LABELS) -> Column:
    """Map a lab result to its training label. Unknown results map to null so that models never train on them."""
    return F.coalesce(
        *(F.when(F.col(column) == status, label) for status, label in mapping.items())
    )


def flag_equals(column: str = STATUS, value: str = "Resistant") -> Column:
    """Return 1 if the column equals ``value``, else 0. Nulls map to 0 because reports count every prescription."""
    return F.col(column).eqNullSafe(value).cast("int")


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def risk_band(probability: Column, medium: float = 0.3, high: float = 0.6) -> Column:
    """Bucket an unrounded probability into 'Low', 'Medium' or 'High'. Upper bounds are inclusive."""
    return (
        F.when(probability <= medium, "Low")
        .when(probability <= high, "Medium")
        .when(probability > high, "High")
    )


def risk_alert(band: Column) -> Column:
    """Return the alert message for a risk band."""
    return F.when(band == "High", HIGH_RISK_ALERT).when(
        band.isNotNull(), NORMAL_RISK_ALERT
    )


def alert_level(percent: Column, warning: float = 15, critical: float = 25) -> Column:
    """Bucket a percentage into 'normal', 'warning' or 'critical'. Upper bounds are inclusive."""
    return (
        F.when(percent <= warning, "normal")
        .when(percent <= critical, "warning")
        .when(percent > critical, "critical")
    )
