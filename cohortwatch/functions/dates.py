"""Date parsing, formatting and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a yyyy-MM-dd date. Invalid dates return null, or fail the job if ``strict`` is set."""
    parsed_date = F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))
    if not strict:
        return parsed_date
    return F.coalesce(
        parsed_date,
        F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("Not a date: "), text))),
    )


def extract_calendar_features(date: Column | str) -> dict[str, Column]:
    """Extract the month, day of week (Monday is 0) and year from a date."""
    return {"month": F.month(date), "dayofweek": F.weekday(date), "year": F.year(date)}


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. '2023-07'."""
    return F.date_format(date, "yyyy-MM")


def format_quarter(date: Column | str) -> Column:
    """Format a date as year and quarter, e.g. '2022-Q3'."""
    return F.date_format(date, "yyyy-'Q'Q")


def shift_days(date: Column | str, days: int) -> Column:
    """Add ``days`` to a date. Negative values shift it backwards."""
    return F.date_add(date, days)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return F.datediff(end, start)
