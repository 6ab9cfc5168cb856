"""Row-level helpers shared across operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_non_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def compute_once(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add columns from expensive SQL expressions, preventing downstream filters from re-evaluating them.

    Spark inlines a column's expression into each filter that it pushes below a projection. It does not push
    a filter below the generator that produces its columns, so a single-row generator blocks the pushdown.
    Each generator also gets its own codegen method, which keeps methods small enough for the JVM to compile.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def unpivot_by_slot(
    rows: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``slot`` (zero-based column index) and ``value``, keeping ``id_cols``.

    A few aggregates grouped by slot generate far less code than repeating them for each column.
    """
    values = ", ".join(f"double(`{name}`)" for name in columns)
    return rows.selectExpr(*id_cols, f"posexplode(array({values})) AS (slot, value)")


def slot_name(columns: Sequence[str]) -> Column:
    """Map a row's ``slot`` index back to its column name."""
    return F.get(F.lit(list(columns)), "slot")
