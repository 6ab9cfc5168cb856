"""Tests that the bitmap join prefilter never drops rows, regardless of bitmap size."""

import pytest

from cohortwatch.llm.sparse_join import MAX_FILTER_WORDS, sparse_join, split_by_keys


def ids(rows):
    return sorted(row.id for row in rows.collect())


@pytest.mark.parametrize("max_words", [1, 2, MAX_FILTER_WORDS])
def test_split_preserves_all_rows_and_join_finds_all_matches(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr("cohortwatch.llm.sparse_join.MAX_FILTER_WORDS", max_words)
    left_df = spark.range(1000)
    right_df = spark.range(0, 1000, 10)
    candidate_ids, unmatched_ids = map(ids, split_by_keys(left_df, right_df, ["id"]))
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert ids(sparse_join(left_df, right_df, ["id"])) == list(range(0, 1000, 10))


def test_prefilter_has_few_false_positives(spark):
    candidates_df, _ = split_by_keys(
        spark.range(1000), spark.range(0, 1000, 10), ["id"]
    )
    assert 100 <= candidates_df.count() < 200


def test_empty_right_table_yields_no_candidates(spark):
    candidates_df, unmatched_df = split_by_keys(spark.range(5), spark.range(0), ["id"])
    assert (ids(candidates_df), ids(unmatched_df)) == ([], [0, 1, 2, 3, 4])
