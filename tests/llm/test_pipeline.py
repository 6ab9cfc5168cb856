from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortwatch.llm.context_mixing import score_texts, train_context_mixer
from cohortwatch.llm.licenses import scan_licenses
from cohortwatch.llm.queries import TOKENIZER_FILE
from cohortwatch.llm.repeated_passages import remove_repeated_passages
from cohortwatch.llm.token_counts import count_tokens
from cohortwatch.llm.tokenizing import Vocabulary
from cohortwatch.llm.unigrams import compute_baseline_scores, count_words
from cohortwatch.session import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    replace_random_words,
    generate_text,
)

# Standalone operators wrapped in the pipeline stage signature. Each preserves all input rows and columns.
OTHER_STEPS = {
    "token_counts": lambda spark, docs_df, data_dir: count_tokens(
        docs_df, Vocabulary.read(TOKENIZER_FILE)
    ),
    "repeated_passages": lambda spark, docs_df, data_dir: remove_repeated_passages(
        docs_df
    ),
    "language_model": lambda spark, docs_df, data_dir: score_texts(
        docs_df, train_context_mixer(docs_df, slot_bits=8)
    ),
    "word_baseline": lambda spark, docs_df, data_dir: compute_baseline_scores(
        docs_df, count_words(docs_df)
    ),
    "licenses": lambda spark, docs_df, data_dir: scan_licenses(docs_df),
}
STEPS = dict(corpus_pipeline.PIPELINE_STAGES) | OTHER_STEPS


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    benchmark_text = generate_text(999, 30)
    rejected_texts = {
        100: generate_text(100, 100).replace(" ", "### "),
        101: "too short",
        102: clean_texts[5],
        103: replace_random_words(clean_texts[6], 1, 1),
        104: f"{generate_text(104, 70)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", "rare" if doc_id < 10 else "usual")
        for doc_id, text in (clean_texts | rejected_texts).items()
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    output_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    copies = Counter(row.doc_id for row in output_rows)
    assert set(copies) == set(clean_texts)
    assert {copies[doc_id] for doc_id in range(10)} == {2} and {
        copies[doc_id] for doc_id in range(10, 60)
    } == {1, 2}
    assert [row.doc_id for row in output_rows] == sorted(copies.elements())
    assert all(
        row.n_tokens == len(library_ids(clean_texts[row.doc_id])) + 1
        for row in output_rows
    )
    assert [row.start for row in output_rows[1:]] == [
        row.start + row.n_tokens for row in output_rows[:-1]
    ]


def test_removes_near_duplicates_at_80_percent_similarity(spark, small_data):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs_df = documents(
        spark,
        [
            (1, make_text("a", 100)),
            (2, make_text("a", 80)),
            (3, make_text("b", 100)),
            (4, make_text("b", 79)),
        ],
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs_df, small_data)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4]


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output(spark, small_data, name):
    assert STEPS[name](spark, documents(spark, []), small_data).collect() == []


@pytest.mark.parametrize("name", STEPS)
def test_handles_nulls_duplicate_rows_and_column_name_conflicts(
    spark, small_data, name
):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50), None, None),
        (2, None),
        (3, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {column: F.lit(column) for column in CONFLICTING_COLUMN_NAMES}
    )
    result_df = STEPS[name](spark, docs_df, small_data)
    actual = result_df.collect()
    expected_counts = {
        "quality_rules": [4],
        "near_duplicates": [5],
        "source_mix": range(7, 13),
    }.get(name, [6])
    assert len(actual) in expected_counts
    if name != "token_shards":
        output_columns = (
            {"n_words", "n_tokens", "score", "license"}
            if name in OTHER_STEPS
            else set()
        )
        assert all(
            row[column] == column
            for row in actual
            for column in set(CONFLICTING_COLUMN_NAMES) - output_columns
        )
        assert name in OTHER_STEPS or result_df.dtypes == docs_df.dtypes
