import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm import queries
from cohortwatch.llm.arrays import hash_uint64
from cohortwatch.llm.recompression import find_anchors, recompress
from cohortwatch.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    alphabet_size=st.integers(1, 9),
    width=st.integers(1, 24),
)
def test_identical_windows_have_same_anchor_and_offset(seed, alphabet_size, width):
    rng = np.random.default_rng(seed)
    passage = rng.integers(0, alphabet_size, 30)
    parts = [
        part
        for _ in range(12)
        for part in (
            passage[rng.integers(9) :],
            rng.integers(0, alphabet_size, rng.integers(4)),
        )
    ]
    text = np.concatenate(parts)
    anchor_hashes, positions = find_anchors(
        hash_uint64((text + seed).astype(np.uint64)), width
    )
    anchor_by_window = {}
    for start, window in enumerate(brute_force.windows(text.tolist(), width)):
        anchor = anchor_hashes[start], positions[start] - start
        assert (
            0 <= anchor[1] < width
            and anchor_by_window.setdefault(window, anchor) == anchor
        )


def test_symbol_hashes_do_not_collide_and_anchors_are_sparse():
    words = hash_uint64(np.random.default_rng(1).zipf(1.3, 20_000).astype(np.uint64))
    sequence_by_hash = {}
    for symbols in recompress(words):
        for symbol_hash, start, end in zip(*symbols[:3]):
            assert (
                sequence_by_hash.setdefault(symbol_hash, words[start:end].tobytes())
                == words[start:end].tobytes()
            )
    assert len(set(find_anchors(words, 20)[1])) < len(words) / 4


@pytest.mark.parametrize("width", [3, 20])
def test_passage_deduplication_matches_brute_force(
    spark, as_if_large, configure, width
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(1)
    passage = generate_text(0, 90).split()
    long_text = generate_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    for seed in range(150):
        start = rng.randrange(60)
        excerpt = " ".join(passage[start : start + rng.choice([19, 20, 21, 30])])
        texts.append(
            f"{generate_text(seed + 10, rng.randrange(9))} {excerpt}\n{generate_text(seed + 500, rng.randrange(9))}"
        )
        texts.append(generate_text(seed, rng.randrange(120), vocabulary=2))
        texts.append(f"{generate_text(seed + 900, seed % 25 + 1)} " * 4)
    rng.shuffle(texts)
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), width),
        "text",
        "n_words",
        "n_removed",
    )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, brute_force.remove_duplicate_spans(texts, width))
    ):
        n_words = len(brute_force.words(text))
        assert (brute_force.words(actual[doc_id][0]), *actual[doc_id][1:]) == (
            expected_words,
            n_words,
            n_words - len(expected_words),
        )


def test_span_removal_handles_whitespace_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b c"),
        (2, "x\ta  b\nc\n\ny"),
        (2, "x\ta  b\nc\n\ny"),
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "p q"),
        (3, None),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [
        (row.doc_id, row.text, [tuple(span) for span in row.removed_spans])
        for row in actual
    ] == [
        (None, "", [(0, 3)]),
        *[(1, "a b c d", [])] * 2,
        (1, "p q", []),
        *[(2, "x\t\n\ny", [(1, 3)])] * 2,
        (3, None, []),
    ]


def test_substring_dedup_query_shuffles_texts_once(
    spark, small_data, given_texts, as_if_large
):
    result_df = queries.substring_dedup(spark, small_data)
    expected_words = brute_force.remove_duplicate_spans(given_texts.values(), 20)
    digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest() for words in expected_words
    ]
    assert {row.doc_id: row.kept_sha256 for row in result_df.collect()} == dict(
        zip(given_texts, digests)
    )
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_removes_excerpt_batched_with_later_duplicate_of_its_source(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = []
    for seed in range(20):
        source = generate_text(seed, 60)
        texts += [source, None, source, " ".join(source.split()[seed : seed + 20])]
    docs_df = (
        documents(spark, texts, partitions=1)
        .sortWithinPartitions("doc_id")
        .localCheckpoint()
    )
    actual = collect_by_id(remove_repeated_passages(docs_df, 20), "n_removed")
    assert [actual[doc_id][0] for doc_id in range(len(texts))] == [0, 0, 60, 20] * 20
