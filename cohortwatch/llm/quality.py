"""Quality rules with adaptive thresholds per language and source, implemented entirely as Spark SQL expressions.

Each rule is a ratio computed over the whole text. Its distribution is summarized in a quantile sketch per stratum
(language and source). The sketches hold counts in logarithmic buckets (Masson, Rim and Lee 2019), so they merge by
addition and are independent of partitioning. A document fails a rule if it lies far outside its stratum's quartiles
(Tukey's fences), so no rows are dropped from a stratum without outliers.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    build_key_columns,
    restore_columns,
    hide_columns,
)
from cohortwatch.llm.sparse_join import split_by_keys
from cohortwatch.llm.words import WORD_PATTERN
from cohortwatch.operators.lookup import WEIGHT_COLUMN, Lookup
from cohortwatch.operators.rows import compute_once
from cohortwatch.sources.storage import materialize

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Adjacent buckets differ by 2%, and the offset avoids log(0). This gives fewer than 1,500 buckets in total.
BUCKET_RATIO = 1.02
BUCKET_OFFSET = 0.001

# The interquartile range understates the spread of skewed ratios and is zero for sparse ones, so use these tails.
TAIL_QUANTILES = (0.1, 0.01)


class QualityRule(NamedTuple):
    """An outlier rule on a ratio of ``METRIC_COLUMNS``. Its spread is p90 - p10, or p99 - p1 if that is zero.

    ``default_spread`` is the fallback when both ranges are zero. It also caps the range, since a large share of
    low-quality text would otherwise widen its own bounds. The spread is never less than the interquartile range.
    """

    name: str
    ratio: str
    default_spread: float
    two_sided: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "word_chars / n_words", 1.0, two_sided=True),
    QualityRule("symbols", "n_symbols / word_chars", 0.02),
    QualityRule("capitals", "n_capitals / word_chars", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.12),
)


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Count the ``words`` covered by repeated windows. Windows are sorted only for texts with a duplicate hash."""
    df = compute_once(df, {"hashes_1": "transform(words, word -> xxhash64(word))"})
    length = 1
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        hash_col = f"hashes_{length}"
        hash_expr = f"zip_with({hash_col}, slice({hash_col}, {step + 1}, size({hash_col})), (a, b) -> xxhash64(a, b))"
        length += step
        df = compute_once(df, {f"hashes_{length}": hash_expr})
    window_words = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WINDOW))
    windows_expr = f"""
        CASE WHEN size(words) > {REPEAT_WINDOW} AND size(array_distinct(hashes_{REPEAT_WINDOW})) < size(words)
        THEN sort_array(transform(
            sequence(0, size(words) - {REPEAT_WINDOW}), i -> struct(concat_ws(' ', {window_words}) AS phrase, i AS first)))
        END"""
    repeated_expr = """sort_array(filter(
        windows, (window, i) -> window.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)).first)"""
    coverage_expr = f"transform(repeated, (first, i) -> least({REPEAT_WINDOW}, get(repeated, i + 1) - first))"
    df = compute_once(
        compute_once(df, {"windows": windows_expr}), {"repeated": repeated_expr}
    )
    return compute_once(
        df,
        {
            "n_repeat_words": f"coalesce(aggregate({coverage_expr}, 0L, (sum, n) -> sum + n), 0L)"
        },
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` (all 0 for null or empty text) and ``base_failed``.

    Words are split on ASCII whitespace; ``word_chars`` counts their code points. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words`` counts the words in 8-word windows that occur
    more than once. A text fails the base check if it has under 20 words, or over 30% of them are in such windows.
    """
    df = compute_once(
        hide_columns(docs, F.coalesce("text", F.lit("")).alias("text")),
        {
            "spaced": r"regexp_replace(text, r'[\x09-\x0D]', ' ')",
            "lines": f"filter(split(text, chr(10)), line -> line RLIKE r'{WORD_PATTERN}')",
            "n_symbols": "bigint(regexp_count(text, '[#*$%&|<>]'))",
            "n_capitals": r"bigint(regexp_count(text, r'\p{Lu}'))",
        },
    )
    df = compute_once(
        df,
        {
            "words": "array_remove(split(spaced, ' '), '')",
            "word_chars": "bigint(length(replace(spaced, ' ', '')))",
            "n_lines": "bigint(size(lines))",
            "n_dup_lines": "bigint(size(lines) - size(array_distinct(lines)))",
        },
    )
    df = _with_repeat_words(df.withColumn("n_words", F.size("words").cast("long")))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return restore_columns(
        df.withColumn("base_failed", base_failed), *METRIC_COLUMNS, "base_failed"
    )


def _stratum_keys() -> list[Column]:
    """Return null-safe join keys for the language and for the (language, source) stratum."""
    return [
        F.to_json(F.struct("lang")).alias("language"),
        F.to_json(F.struct("lang", "source")).alias("stratum"),
    ]


def _build_quantile_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the documents that pass the base check by stratum, rule and logarithmic bucket."""
    buckets = [
        F.round(F.ln(F.expr(rule.ratio) + BUCKET_OFFSET) / math.log(BUCKET_RATIO))
        for rule in rules
    ]
    exploded = metrics.filter("NOT base_failed").select(
        "language", "stratum", F.posexplode(F.array(*buckets)).alias("rule", "bucket")
    )
    return exploded.groupBy(*exploded.columns).agg(F.count("*").alias("documents"))


def _compute_outlier_bounds(
    sketches: DataFrame,
    keys: Sequence[str],
    rules: Sequence[QualityRule],
    spread_multiplier: float,
) -> DataFrame:
    """Merge the sketches by ``keys`` and return each group's size and per-rule ``low`` and ``high`` bounds."""
    window = Window.partitionBy(*keys, "rule")
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    cumulative_counts = merged.withColumns(
        {
            "so_far": F.sum("documents").over(window.orderBy("bucket")),
            "total": F.sum("documents").over(window),
        }
    )

    def quantile(rule_index: int, probability: float) -> Column:
        reaches_quantile = (F.col("rule") == rule_index) & (
            F.col("so_far") >= probability * F.col("total")
        )
        return (
            F.pow(BUCKET_RATIO, F.min(F.when(reaches_quantile, F.col("bucket"))))
            - BUCKET_OFFSET
        )

    def compute_rule_bounds(rule_index: int, rule: QualityRule) -> Column:
        q1 = quantile(rule_index, 0.25)
        q3 = quantile(rule_index, 0.75)
        tail_spreads = (
            quantile(rule_index, 1 - tail) - quantile(rule_index, tail)
            for tail in TAIL_QUANTILES
        )
        observed_spread = F.coalesce(
            *(F.when(spread > 0, spread) for spread in tail_spreads)
        )
        margin = spread_multiplier * F.greatest(
            q3 - q1, F.least(observed_spread, F.lit(rule.default_spread))
        )
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    bounds = F.struct(
        *(
            compute_rule_bounds(rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias(WEIGHT_COLUMN), bounds.alias("fences")
    )


def _apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    reach: float = 3.0,
    min_stratum: int = 50,
) -> DataFrame:
    metrics = materialize(
        compute_text_metrics(
            docs.select("doc_id", "text", *build_key_columns(), *_stratum_keys())
        ).drop("text")
    )
    sketches = materialize(_build_quantile_sketches(metrics, rules))
    language_bounds = _compute_outlier_bounds(
        sketches, ["language"], rules, reach
    ).select("language", F.col("fences").alias("wider"))
    stratum_bounds = _compute_outlier_bounds(
        sketches, ["language", "stratum"], rules, reach
    ).join(language_bounds, "language")
    effective_bounds = F.when(
        F.col(WEIGHT_COLUMN) >= min_stratum, F.col("fences")
    ).otherwise(F.col("wider"))
    lookup = Lookup.build(
        stratum_bounds.select(
            "stratum", WEIGHT_COLUMN, effective_bounds.alias("fences")
        ),
        ["stratum"],
    )

    def get_violation(rule: QualityRule) -> Column:
        bounds = F.col("fences")[rule.name]
        return F.when(
            ~F.expr(rule.ratio).between(bounds["low"], bounds["high"]), rule.name
        )

    reasons = F.when(F.col("base_failed"), "base").otherwise(
        F.concat_ws(",", *map(get_violation, rules))
    )
    return (
        lookup.join(metrics, "rank")
        .withColumn("reasons", reasons)
        .withColumn("kept", F.col("reasons") == "")
    )


def evaluate_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_metrics`` columns, ``kept`` and rejection ``reasons`` for each row.

    ``docs`` must have ``lang`` and ``source``; null is a valid value for both. ``settings`` accepts ``rules``,
    ``reach`` (the spread multiplier for outlier bounds, default 3) and ``min_stratum`` (default 50; smaller strata
    fall back to their language's merged sketch). Documents that fail the base check, such as empty ones, are
    rejected and do not affect thresholds. Duplicate rows are all counted and get the same result. Bounds are inclusive.
    """
    return _apply_quality_rules(docs, **settings).select(
        "doc_id",
        *METRIC_COLUMNS[:5],
        "base_failed",
        "kept",
        *METRIC_COLUMNS[5:],
        "reasons",
    )


def filter_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input columns.

    Only texts that ``split_by_keys`` flags as possible matches for a rejected key are shuffled.
    """
    join_keys = [*DOC_KEY_COLUMNS, "stratum"]
    rejected_keys = materialize(
        _apply_quality_rules(docs, **settings)
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    candidates, passthrough = split_by_keys(
        hide_columns(docs, *build_key_columns(), *_stratum_keys()),
        rejected_keys,
        join_keys,
    )
    return restore_columns(passthrough).union(
        restore_columns(candidates.join(rejected_keys, join_keys, "left_anti"))
    )
