"""Locale-independent formatting of categorical values and display strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = "nan"

# Dashboard message template for each alert level; %s is the recent resistance rate.
ALERT_MESSAGES = {
    "critical": (
        "Critical Alert: Resistance rate in the last 30 days is unusually high at %s. "
        "Immediate review of stewardship programs is advised."
    ),
    "warning": (
        "Warning: Resistance rate trending upwards (%s). Monitor specific regions and strains closely."
    ),
    "normal": "Status Normal: Resistance rates are stable (%s).",
}


def category_text(column: str) -> Column:
    """Cast a categorical column to string, mapping missing values to the category 'nan'."""
    return F.expr(f"coalesce(string(`{column}`), '{MISSING_CATEGORY}')")


def count_text(count: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)


def score_text(score: Column | str) -> Column:
    """Format a model score to three decimal places using half-even rounding."""
    return F.format_number(score, 3)


def format_percent(numerator: str, denominator: str) -> Column:
    """Format the ratio of two counts as a percentage, e.g. '6.2%', or '0.0%' if the denominator is 0.

    Decimal division represents ties exactly, so half-even rounding is correct; double division would not.
    """
    percent = F.try_divide(
        F.col(numerator).cast("decimal(15,0)") * 100,
        F.col(denominator).cast("decimal(18,0)"),
    )
    return F.concat(
        F.coalesce(F.bround(percent, 1).cast("string"), F.lit("0.0")), F.lit("%")
    )


def alert_message(level: Column, rate_text: Column) -> Column:
    """Return the dashboard message for an alert level, or null if the level is null."""
    return F.coalesce(
        *(
            F.when(level == name, F.format_string(template, rate_text))
            for name, template in ALERT_MESSAGES.items()
        )
    )
