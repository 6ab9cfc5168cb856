import pyarrow.parquet as pq

from cohortwatch.llm import queries
from cohortwatch.llm.quality import (
    METRIC_COLUMNS,
    filter_quality,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def with_symbols(text):
    return text.replace(" ", "|# ")


def test_metrics_match_brute_force(spark, given_texts):
    eight_gram = generate_text(0, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        *given_texts.values(),
        *(generate_text(seed, 40 * seed, vocabulary=2) for seed in range(8)),
        *("x " * count for count in (7, 8, 9)),
        f"{eight_gram} between {eight_gram}",
        "a\n\n \na\na \nb\r\nb\r\n \n",
        generate_text(9, 100_000) + f" {eight_gram} {eight_gram}",
    ]
    actual = collect_by_id(
        compute_text_metrics(documents(spark, texts)),
        *METRIC_COLUMNS[:5],
        "base_failed",
    )
    assert actual == dict(enumerate(map(brute_force.quality_measures, texts)))


def test_base_rules_accept_exactly_30_percent_repetition_and_20_words(spark):
    nine_gram = generate_text(1, 9)
    texts = [
        f"{nine_gram} {generate_text(2, 42)} {nine_gram}",
        f"{nine_gram} {generate_text(2, 41)} {nine_gram}",
        generate_text(3, 20),
        generate_text(3, 19),
    ]
    assert collect_by_id(
        compute_text_metrics(documents(spark, texts)), "base_failed"
    ) == {0: (False,), 1: (True,), 2: (False,), 3: (True,)}


def test_thresholds_are_per_source_with_language_fallback_for_small_strata(
    spark, as_if_large
):
    rows = [(n, generate_text(n, 60), "en", None) for n in range(200)]
    rows += [
        (n, with_symbols(generate_text(n, 60)), "en", "tables") for n in range(200, 260)
    ]
    rows += [
        (300, with_symbols(generate_text(300, 60)), "en", None),
        (301, with_symbols(generate_text(301, 60)), "en", "tiny"),
    ]
    rows += [
        (302, generate_text(302, 60).replace("w", "WWWWW"), "en", None),
        (303, "short", "en", None),
    ]
    rows += [(304, with_symbols(generate_text(304, 60)), None, "tiny")]
    results = collect_by_id(evaluate_quality(documents(spark, rows)), "kept", "reasons")
    rejected = {
        doc_id: reasons for doc_id, (passed, reasons) in results.items() if not passed
    }
    assert len(results) == len(rows)
    assert rejected == {
        300: "word_length,symbols",
        301: "symbols",
        302: "word_length,capitals",
        303: "base",
    }


def test_outlier_bounds_scale_with_source_variability(spark):
    def make_text_with_capitals(seed, count):
        return generate_text(seed, 200).replace("w", "W", count)

    rows = [
        (n, make_text_with_capitals(n, 38 + n % 5), "en", "even") for n in range(100)
    ]
    rows += [
        (n, make_text_with_capitals(n, 20 * (n % 5)), "en", "varied")
        for n in range(100, 200)
    ]
    rows += [
        (200, make_text_with_capitals(200, 120), "en", "even"),
        (201, make_text_with_capitals(200, 120), "en", "varied"),
    ]
    assert collect_by_id(
        evaluate_quality(documents(spark, rows)).filter("NOT kept"), "reasons"
    ) == {200: ("capitals",)}


def test_outlier_bounds_use_wider_quantiles_when_iqr_is_zero(spark):
    # Synthetic 30-line texts with a controlled number of duplicate lines.
    def make_text_with_duplicates(seed, count):
        return "\n".join(
            [
                *(f"w{1000 + seed} w{1000 + line}" for line in range(29 - count)),
                *["again"] * (count + 1),
            ]
        )

    texts = [
        *(make_text_with_duplicates(n, int(n % 20 == 0)) for n in range(200)),
        make_text_with_duplicates(200, 10),
    ]
    assert collect_by_id(
        evaluate_quality(documents(spark, texts)).filter("NOT kept"), "reasons"
    ) == {200: ("duplicate_lines",)}


def test_filter_evaluates_rows_with_same_id_independently_and_preserves_duplicates(
    spark,
):
    valid_text = generate_text(1, 50)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
        (2, ""),
    ]
    valid_rows = filter_quality(documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.text) for row in valid_rows) == [
        (0, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]


def test_quality_results_agree_with_labels(spark, medium_data):
    results = collect_by_id(
        queries.quality_rules(spark, medium_data).filter("NOT base_failed"), "kept"
    )
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    passed_by_label = [
        [
            results[row["doc_id"]][0]
            for row in labels
            if row["doc_id"] in results and row["quality"] == label
        ]
        for label in (0, 1)
    ]
    assert sum(passed_by_label[1]) >= 0.98 * len(passed_by_label[1])
    assert sum(passed_by_label[0]) <= 0.3 * len(passed_by_label[0])
