"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.documents import build_key_columns, restore_columns, hide_columns
from cohortwatch.llm.words import WORD_PATTERN
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.ordering import add_row_numbers
from cohortwatch.sources.storage import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

DRAW_BITS = 53


def word_count() -> Column:
    """Count the words in ``text``, as a size measure for corpora without token counts."""
    return F.regexp_count("text", F.lit(WORD_PATTERN))


def weight_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default_weight)))
    return lambda sources: sources.withColumn("weight", weight)


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
        weight_index = (F.col("place") % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ).drop("place")

    return assign_weights


def _source_key() -> Column:
    """Build a null-safe join key for ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _with_targets(sources: DataFrame, total_share: float, max_rate: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until uncapped sources absorb the excess."""
    cap = max_rate * F.col("source_size")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= size_per_weight * weight
        budget, capped_total, uncapped_weight, min_weight = sources.agg(
            total_share * F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.min(weight),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("The weight of a source cannot be negative.")
        next_size_per_weight = (
            (budget - (capped_total or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(cap, size_per_weight * weight))
        size_per_weight = next_size_per_weight


def plan_mix(
    docs: DataFrame,
    size: Column,
    weighting: Weighting,
    total_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``source_size``, its source's ``target`` size, and its number of ``copies`` in the mix.

    A budget of ``total_share`` times the total size is split across sources by weight. Each target is capped at
    ``max_rate`` times its source's size, and the excess is redistributed by weight. A document gets
    floor(target / source_size) copies, plus one more with probability equal to the fractional part, decided by a hash
    of ``seed``, its id and its text. Sampling is therefore deterministic regardless of partitioning. Duplicate rows
    all count towards the size and get the same number of copies.

    A null source is its own group, and a null size counts as 0. A source of size 0 gets a target of 0 and is excluded.
    """
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(size, F.lit(0)).cast("long")).alias("source_size"),
        F.count("*").alias(WEIGHT_COLUMN),
    )
    targets = _with_targets(
        weighting(materialize(source_sizes)), float(total_share), float(max_rate)
    )
    lookup = Lookup.build(
        targets.select(_source_key(), "source_size", "target", WEIGHT_COLUMN),
        ["source_key"],
    )
    df = lookup.join(
        hide_columns(
            docs,
            _source_key(),
            F.xxhash64(F.lit(seed), *build_key_columns()).alias("draw"),
        ),
        "draw",
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform_draw = F.shiftrightunsigned("draw", 64 - DRAW_BITS) / float(1 << DRAW_BITS)
    copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
    return restore_columns(
        df.withColumn("copies", copies), "source_size", "target", "copies"
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Emit each row ``copies`` times."""
    return restore_columns(
        hide_columns(df, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    )


def mix_sources(
    docs: DataFrame, size: Column, weighting: Weighting, **settings: float
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, keeping only the input columns."""
    df = hide_columns(docs, "doc_id", "text", "source", size.alias("size"))
    return restore_columns(
        repeat_rows(plan_mix(df, F.col("size"), weighting, **settings), F.col("copies"))
    )
