from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwatch.llm import queries
from cohortwatch.llm.mixing import (
    weight_by_name,
    weight_round_robin,
    mix_sources,
    plan_mix,
    word_count,
)
from tests.llm import brute_force
from tests.llm.corpora import documents


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large):
    sizes = {"": 10, "B": 400, "a": 1000, "b": 900, "\uffff": 0, "🙂": 3000, None: 1500}
    rows = [
        (n, "w " * size or None, "en", source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        documents(spark, rows),
        word_count(),
        weight_round_robin([5, 2, 1]),
        total_share=1.5,
        max_rate=2,
    )
    expected = brute_force.mix_targets(sizes, dict(zip(sizes, [5, 2, 1] * 3)), 1.5, 2)
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        expected
    )


def test_copy_counts_round_rate_stochastically_regardless_of_partitioning(spark):
    rows = [(n, "three small words", "en", "abc"[n % 3]) for n in range(6000)]

    def count_copies(num_partitions, seed):
        mixed_df = mix_sources(
            documents(spark, rows, num_partitions),
            word_count(),
            weight_by_name({"a": 9, "b": 1}),
            seed=seed,
        )
        return Counter(row.doc_id for row in mixed_df.collect())

    copies = count_copies(2, seed=0)
    for first_id, (rate, expected_counts) in enumerate(
        [(2.7, {2, 3}), (0.3, {0, 1}), (0, {0})]
    ):
        counts = [copies[doc_id] for doc_id in range(first_id, 6000, 3)]
        assert set(counts) == expected_counts and sum(counts) / 2000 == pytest.approx(
            rate, abs=0.04
        )
    assert count_copies(5, seed=0) == copies != count_copies(2, seed=1)


def test_caps_all_sources_when_total_target_is_infeasible(spark):
    rows = [(1, "a", "en", "x"), (1, "a", "en", "x"), (None, None, None, None)]
    plan = plan_mix(
        documents(spark, rows),
        F.lit(7),
        weight_round_robin([1, 3]),
        total_share=9,
        max_rate=2,
    ).collect()
    assert sorted((row.source_size, row.target, row.copies) for row in plan) == [
        (7, 14, 2),
        (14, 28, 2),
        (14, 28, 2),
    ]


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, ["a"]), word_count(), weight_by_name({"web": -1}))


def test_source_mix_query(spark, medium_data):
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    variance = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(brute_force.words(doc["text"]))
    targets = brute_force.mix_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))), 1.5, 2
    )
    rows = queries.source_mix(spark, medium_data).collect()
    for row in rows:
        source, size = docs[row.doc_id]["source"], len(
            brute_force.words(docs[row.doc_id]["text"])
        )
        assert (row.size, row.source_size, row.target) == pytest.approx(
            (size, sizes[source], targets[source])
        )
        assert row.taken in (0, size, 2 * size)
        sampled_sizes[source] += row.taken
        variance[source] += size**2 / 4
    assert len(rows) == len(docs)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 3 * variance[source] ** 0.5
        for source in sizes
    )
