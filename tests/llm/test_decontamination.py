import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortwatch.llm import queries
from cohortwatch.llm.decontamination import (
    INDEX_BYTES,
    WindowIndex,
    decontaminate,
    find_contamination,
)
from cohortwatch.llm.words import ALPHANUMERIC_WORD_PATTERN, Words
from cohortwatch.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)

PASSAGE = generate_text(0, 40)
ITEMS = [
    (2, PASSAGE),
    (10, PASSAGE),
    (10, "Naïve café"),
    (None, "one"),
    (3, None),
    (4, "?!"),
    (5, "la la"),
    (5, "la la"),
]


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 4000])
def test_contamination_matches_brute_force_with_single_or_sharded_index(
    spark, index_bytes
):
    words = PASSAGE.split()
    texts = [
        *EDGE_CASE_TEXTS,
        PASSAGE.upper(),
        ",-".join(words[5:18]),
        " ".join(words[:12]),
        " ".join(words[12:24]),
    ]
    texts += [
        replace_random_words(PASSAGE, 1, 1),
        f"{generate_text(1, 100_000)} {PASSAGE}",
        "NAÏVE CAFÉ",
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, ITEMS), index_bytes=index_bytes
    )
    for row in result_df.collect():
        n_words, matched_positions, item_ids = brute_force.contamination(
            row.text, brute_force.build_benchmark_ngram_index(ITEMS)
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert {
            start + k for start, length in row.hit_spans for k in range(length)
        } == matched_positions
    assert result_df.count() == len(texts)


def test_hash_collisions_do_not_count_as_matches(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: np.ones(len(words), np.uint64))
    index = WindowIndex(pa.table({"phrase": [b"a b", b"c d"], "items": [["1"], ["2"]]}))
    start_positions, _, ngram_ids = index.occurrences(
        Words(pa.array(["x c d y"]), ALPHANUMERIC_WORD_PATTERN)
    )
    assert (start_positions.tolist(), ngram_ids.tolist()) == ([1], [1])


def test_drops_documents_at_five_percent_overlap_and_optionally_removes_spans_below_it(
    spark,
):
    docs = documents(
        spark,
        [
            f"One {generate_text(1, 19)}",
            f"(One) {generate_text(1, 20)}",
            None,
            "Clean,  text.",
        ],
    )
    unchanged_texts = {
        1: (f"(One) {generate_text(1, 20)}",),
        2: (None,),
        3: ("Clean,  text.",),
    }
    assert (
        collect_by_id(decontaminate(docs, benchmark(spark, ITEMS)), "text")
        == unchanged_texts
    )
    cleaned_texts = collect_by_id(
        decontaminate(docs, benchmark(spark, ITEMS), cut_spans=True), "text"
    )
    assert cleaned_texts == unchanged_texts | {1: (f"() {generate_text(1, 20)}",)}


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_contamination_query(spark, small_data, given_texts):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{small_data}/benchmark.parquet").to_pylist()
    ]
    ngram_index = brute_force.build_benchmark_ngram_index(items)
    rows = queries.benchmark_contamination(spark, small_data).collect()
    for doc_id, *actual in rows:
        n_words, matched_positions, item_ids = brute_force.contamination(
            given_texts[doc_id], ngram_index
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual == [
            n_words,
            len(matched_positions),
            len(item_ids),
            digest,
            0 < len(matched_positions) >= n_words / 20,
        ]
    assert len(rows) == len(given_texts) and any(row.contaminated for row in rows)
