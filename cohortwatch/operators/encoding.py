"""Label encoding of categorical columns, with codes assigned in lexicographic order.

Vocabularies are kept as DataFrames because their cardinality can grow with the data: new clinics keep
appearing, and free text ends up in categorical columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.text import category_text
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup, TableSize, estimate_size
from cohortwatch.operators.ordering import add_running_totals
from cohortwatch.operators.rows import slot_name
from cohortwatch.schema import CATEGORIES, DATE, RECORD_ID

VOCABULARY_SCHEMA = (
    f"column_name string, category string, code int, {WEIGHT_COLUMN} long"
)
MAX_INLINE_CATEGORIES = 32


class ColumnCodes(NamedTuple):
    """Size statistics for one column's vocabulary, and its first few categories in code order."""

    categories: int
    size: TableSize
    first: list[str]


@dataclass(frozen=True)
class Vocabulary:
    """A ``VOCABULARY_SCHEMA`` table, with the statistics that determine each column's lookup strategy."""

    table: DataFrame
    columns: Mapping[str, ColumnCodes]

    @classmethod
    def of(cls, vocab_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a stored table by computing its per-column statistics."""
        inline_sql = f"sort_array(collect_list(if(code < {MAX_INLINE_CATEGORIES}, (code, category), NULL)))"
        aggs = F.count("*"), estimate_size(vocab_df), F.expr(f"{inline_sql}.category")
        stats = vocab_df.groupBy("column_name").agg(*aggs).collect()
        columns = {
            name: ColumnCodes(count, TableSize(*size), inline_values)
            for name, count, size, inline_values in stats
        }
        return cls(vocab_df, columns)

    def categories_by_code(self, column: str) -> Lookup:
        """Return a column's ``code`` to ``category`` lookup, assuming uniformly distributed codes in the joined rows."""
        entries_df = self.table.filter(F.col("column_name") == column).select(
            "code", "category", F.lit(1).alias(WEIGHT_COLUMN)
        )
        codes = self.columns[column]
        return Lookup(
            entries_df, ["code"], codes.size._replace(records=codes.categories)
        )

    def add_codes(
        self, df: DataFrame, columns: Sequence[str], row_key: str, recount: bool
    ) -> DataFrame:
        """Add ``<column>_code``, null for unseen categories. Small vocabularies are inlined; others are joined."""
        inline_lookups = {}
        for name in columns:
            codes = self.columns.get(name, ColumnCodes(0, TableSize(0, 0), []))
            if codes.categories == len(codes.first):
                code_array = F.expr(
                    f"array({', '.join(map(str, range(codes.categories)))})"
                )
                inline_lookups[f"{name}_code"] = F.try_element_at(
                    F.map_from_arrays(F.lit(codes.first), code_array), name
                )
            else:
                entries_df = self.table.filter(f"column_name = '{name}'")
                lookup_df = entries_df.selectExpr(
                    f"category AS {name}", f"code AS {name}_code", WEIGHT_COLUMN
                )
                df = Lookup(lookup_df, [name], codes.size).join(df, row_key, recount)
        return df.withColumns(inline_lookups)


def _count_categories(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the record count and any ``extra_aggs`` per column and category, in a single scan."""
    exploded = F.posexplode(F.array(*map(category_text, columns))).alias(
        "slot", "category"
    )
    counts_df = (
        df.select("*", exploded)
        .groupBy("slot", "category")
        .agg(F.count("*").alias(WEIGHT_COLUMN), *extra_aggs)
    )
    return counts_df.select(
        slot_name(columns).alias("column_name"), *counts_df.columns[1:]
    )


def fit_label_codes(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Build the vocabulary table: each column's distinct values, indexed from 0 in code-point order."""
    counts_df = _count_categories(df, columns)
    ranked_df = add_running_totals(
        counts_df, ["column_name"], ["category"], {"place": F.lit(1)}
    )
    return ranked_df.select(
        "column_name",
        "category",
        (F.col("place") - 1).cast("int").alias("code"),
        WEIGHT_COLUMN,
    )


def apply_label_codes(
    df: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str] = CATEGORIES,
    row_key: str = RECORD_ID,
    fitted_on_rows: bool = False,
) -> DataFrame:
    """Label-encode categorical columns. Unseen categories get code 0 and are counted in ``unseen``.

    The vocabulary's counts identify hot keys only if it was fitted on ``df`` (``fitted_on_rows``); otherwise recount.
    """
    text_df = df.withColumns({name: category_text(name) for name in columns})
    unseen_sql = " + ".join(f"int({name}_code IS NULL)" for name in columns)
    return vocabulary.add_codes(
        text_df, columns, row_key, recount=not fitted_on_rows
    ).selectExpr(
        *(
            f"coalesce({name}_code, 0) AS {name}" if name in columns else f"`{name}`"
            for name in df.columns
        ),
        f"{unseen_sql} AS unseen",
    )


def unseen_categories(
    df: DataFrame, vocab_df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return out-of-vocabulary values with their counts, date ranges and fallback categories."""
    observed_df = _count_categories(
        df, columns, F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    # One row per encoded column.
    defaults_df = vocab_df.filter("code = 0").select(
        "column_name", F.col("category").alias("taken_for")
    )
    return (
        observed_df.join(vocab_df, ["column_name", "category"], "left_anti")
        .join(F.broadcast(defaults_df), "column_name", "left")
        .withColumnRenamed("column_name", "feature_name")
    )
