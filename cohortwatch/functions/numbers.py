"""Column expressions for missing values, ratios and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Both represent missing data, but Spark aggregates skip only nulls."""
    return F.nanvl(value, F.lit(None))


def fill_null(value: Column | str, fill_value: float | None = 0) -> Column:
    """Replace null with ``fill_value``."""
    return F.coalesce(value, F.lit(fill_value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def percentage(numerator: str, denominator: str) -> Column:
    """Return the percentage, or null if the denominator is 0. Divides only once so equal fractions compare equal."""
    return F.try_divide(F.col(numerator) * 100, denominator)


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute log loss from a log-odds margin, using a numerically stable form that avoids overflow."""
    return (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )


def round_probability(probability: Column | str, digits: int = 4) -> Column:
    """Round a probability for output using half-even rounding."""
    return F.bround(probability, digits)


def decimal_text(text: Column) -> Column:
    """Return the string if it is a valid decimal number, else null. A plain cast would accept '7d' and 'inf'."""
    return F.when(text.rlike(DECIMAL_PATTERN), text)
