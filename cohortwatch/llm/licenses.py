"""Rule-based licence detection by sentence matching (after German, Manabe and Inoue 2010), in Spark SQL expressions.

Each text is split into sentences. Each sentence is normalised and replaced by the ids of the patterns it matches,
or by ``?``. Rules are then matched against the resulting sequence, such as ``? bsd_grant ? bsd_source bsd_binary``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.documents import restore_columns, hide_columns
from cohortwatch.llm.license_rules import (
    LICENSE_KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE_ID = "?"

# Don't split on a full stop before a digit (as in "v. 2.0"), or on a single newline, since notices are line-wrapped.
SENTENCE_END_PATTERN = r"[.!?]\s++(?!\d)|\n[ \t\r]*+\n"
NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|isn t)(?: be| been)? (?:licensed|released|distributed|available|placed) \w+"


def _with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through ``explode`` so that Spark does not inline its expression into every reference."""
    return df.withColumn(name, F.explode(F.array(value)))


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def _normalise_sentence(sentence: Column) -> Column:
    """Strip punctuation from a lowercased sentence, standardise on "license", and remove negated grants."""
    words = F.replace(
        F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "),
        F.lit("licenc"),
        F.lit("licens"),
    )
    return F.regexp_replace(words, NEGATED_GRANT_PATTERN, "not")


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids a normalised sentence matches. There can be several if no full stop separates its statements."""

    def get_sentence_id(statement: Column) -> Column:
        return F.coalesce(
            *(
                F.when(statement.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in patterns.items()
            )
        )

    statements = F.regexp_extract_all(
        sentence, F.lit(rf"\b(?:{'|'.join(patterns.values())})\b"), 0
    )
    return F.regexp_replace(
        F.concat_ws(" ", F.transform(statements, get_sentence_id)),
        "^$",
        UNKNOWN_SENTENCE_ID,
    )


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    max_gap: int = 2,
) -> DataFrame:
    """Add ``sentence_ids`` and ``licenses`` in order of appearance, plus the effective ``license`` and its ``category``.

    A rule matches if its sentences appear in order, with at most ``max_gap`` unknown sentences between neighbours. If
    several rules match, the first in ``rules`` takes precedence. Unmatched texts, including null or empty ones, get no
    licences, a null ``license`` and the category ``unstated``. Rows are scanned independently, without a shuffle.
    """

    def classify_sentence(sentence: Column) -> Column:
        return F.when(
            _contains_keyword(sentence, keywords),
            _match_sentence_ids(_normalise_sentence(sentence), patterns),
        ).otherwise(UNKNOWN_SENTENCE_ID)

    df = _with_column_no_inline(hide_columns(docs, "text"), "lowered", F.lower("text"))
    sequence = F.concat_ws(
        " ", F.transform(F.split("lowered", SENTENCE_END_PATTERN), classify_sentence)
    )
    df = _with_column_no_inline(
        df,
        "sequence",
        F.when(_contains_keyword(F.col("lowered"), keywords), sequence).otherwise(""),
    )

    tagged_sequence = F.col("sequence")
    gap_pattern = rf"(?: \{UNKNOWN_SENTENCE_ID}){{0,{max_gap}}} "
    for rule_index, rule in enumerate(rules):
        tagged_sequence = F.regexp_replace(
            tagged_sequence,
            rf"\b{gap_pattern.join(rule.sentences)}\b",
            f"<{rule_index}>",
        )
    df = _with_column_no_inline(
        df,
        "matched",
        F.regexp_extract_all(tagged_sequence, F.lit(r"<(\d+)>")).cast("array<int>"),
    )

    names = F.lit([rule.license for rule in rules])
    categories = F.lit([rule.category for rule in rules])
    result_cols = {
        "sentence_ids": F.regexp_extract_all("sequence", F.lit(r"\w+"), 0),
        "licenses": F.array_distinct(
            F.transform("matched", lambda rule_index: F.get(names, rule_index))
        ),
        "license": F.get(names, F.array_min("matched")),
        "category": F.coalesce(
            F.get(categories, F.array_min("matched")), F.lit("unstated")
        ),
    }
    return restore_columns(df.withColumns(result_cols), *result_cols)
