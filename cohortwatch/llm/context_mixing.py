"""Train a byte-level language model with online logistic context mixing, and score texts with it.

Each text is normalised to its words, ASCII-lowercased and each followed by a space, and terminated by an end byte.
Every prediction depends only on a six-byte n-gram, so identical n-grams are aggregated for counting, training and
scoring. Scoring does not update the model: scores are independent of each other, and held-out texts never leak in.

Counts are kept per context and broadcast while they are small enough. Otherwise the long contexts stay in a Spark
table, and each n-gram is shuffled to the *shard* that holds its contexts. Both strategies give the same scores.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    to_arrow_binary,
    to_arrow_list,
    to_arrow_struct,
    is_run_start,
    list_sums,
    lengths_to_offsets,
)
from cohortwatch.llm.bit_mixer import (
    COUNTS_PER_ORDER,
    LONG_ORDERS,
    MAX_ORDER,
    ORDERS,
    SHORT_ORDERS,
    Mixer,
    build_count_table,
    lookup_gram_counts,
    compute_bit_features,
)
from cohortwatch.llm.documents import WorkerSingleton, TextKernel
from cohortwatch.llm.slot_table import SlotTable
from cohortwatch.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    chunks,
    sliding_uint64_view,
    flatten,
)
from cohortwatch.sources.storage import materialize

SCORE_SCHEMA = "score double, n_coded_bytes long, bits_per_byte double"
END_BYTE = ord("\n")
MAX_BUFFERED_GRAMS = 1 << 21
GRAMS_PER_LEARNER = 1 << 15
GRAMS_PER_BATCH = 1 << 13
GRAMS_PER_SHARD = 1 << 13
CACHE_BITS = 22
CACHED_FLAG = np.uint64(1 << 63)

# Broadcast capacity is allocated in 8 KB slots. An entry is one key-value pair.
ENTRIES_PER_SLOT = 512


class ContextMixingModel(NamedTuple):
    """A trained model: the count table to broadcast, the mixer parameters and the broadcast entry limit (``room``).

    If the table has only the short orders, the long ones come from ``overflow``, which holds every ``gram`` and its
    count (``times``).
    """

    table: np.ndarray
    parameters: np.ndarray
    room: int
    overflow: DataFrame | None


def _extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each normalised byte, and per-text offsets. Texts are left-padded with end bytes."""
    words = Words(texts, lower=True)
    keep_mask = words.inside.copy()
    keep_mask[words.ends] = True
    spaced_bytes = np.frombuffer(words.data, np.uint8).copy()
    spaced_bytes[words.ends] = ord(" ")
    lengths = list_sums(words.ends - words.starts + 1, words.offsets)
    stream = np.insert(spaced_bytes[keep_mask], np.cumsum(lengths), END_BYTE)
    offsets = lengths_to_offsets(lengths + 1)
    grams = (
        sliding_uint64_view(bytes(MAX_ORDER) + stream.tobytes())[: len(stream)]
        & LOW_BYTE_MASKS[MAX_ORDER + 1]
    )
    padding = np.frombuffer(bytes([END_BYTE]) * 8, np.uint64)
    for position in range(MAX_ORDER):
        indices = offsets[:-1][lengths >= position] + position
        padding_mask = LOW_BYTE_MASKS[MAX_ORDER - position]
        grams[indices] = grams[indices] & ~padding_mask | padding & padding_mask
    return grams.view(np.int64), offsets


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing them whenever they outgrow a fixed-size buffer."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        grams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(grams, kind="stable")
        starts = np.flatnonzero(is_run_start(grams[order]))
        return grams[order[starts]], np.add.reduceat(counts[order], starts)

    buffer = []
    for batch in batches:
        for rows in chunks(batch["text"], MAX_BUFFERED_GRAMS):
            buffer.append(
                np.unique(_extract_grams(batch["text"][rows])[0], return_counts=True)
            )
            if sum(len(grams) for grams, _ in buffer) > MAX_BUFFERED_GRAMS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) > MAX_BUFFERED_GRAMS // 2:
                    yield pa.record_batch(list(buffer.pop()), ["gram", "times"])
    if buffer:
        yield pa.record_batch(list(merge_counts(buffer)), ["gram", "times"])


def _truncate_gram(order: int) -> Column:
    """Mask out the bytes of ``gram`` that precede its context of the given order."""
    return F.col("gram").bitwiseAND(-1 << 8 * (MAX_ORDER - order))


def _fits_in_broadcast(grams: DataFrame, max_entries: int) -> bool:
    """Return whether the count table for all orders would have at most ``max_entries`` entries."""
    lower_order_counts = grams.agg(
        *(F.count_distinct(_truncate_gram(order)) for order in ORDERS[:-1])
    )
    n_grams = grams.count()
    return (
        n_grams <= max_entries
        and n_grams + sum(lower_order_counts.first()) <= max_entries
    )


def _collect_count_table(grams: DataFrame, orders: Sequence[int]) -> np.ndarray:
    totals = (
        grams.groupBy(_truncate_gram(orders[-1]).alias("gram"))
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    return build_count_table(
        totals["gram"].to_numpy(), totals["times"].to_numpy(), orders
    )


def _query_shards(
    grams: DataFrame,
    compute: Callable[..., pa.Array | np.ndarray],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Apply ``compute`` to the n-grams flagged ``asked`` and their long-context counts.

    Returns ``gram``, ``times`` and the result in ``output_col``. N-grams that share any long context also share the
    shortest one, so hash partitioning on it co-locates all the counts they need.
    """

    def query_shard(shard: pa.Table) -> pa.Table:
        table = build_count_table(
            shard["gram"].to_numpy(), shard["times"].to_numpy(), LONG_ORDERS
        )
        queries = shard.filter(shard["asked"])
        query_grams = queries["gram"].to_numpy()
        batches = np.array_split(query_grams, len(query_grams) // GRAMS_PER_BATCH + 1)
        results = pa.chunked_array(
            [
                compute(batch, lookup_gram_counts(table, batch, LONG_ORDERS))
                for batch in batches
            ]
        )
        return queries.select(["gram", "times"]).append_column(output_col, results)

    context = _truncate_gram(LONG_ORDERS[0]) % (1 << 8 * MAX_ORDER)
    shard_id = F.pmod(F.xxhash64(context), F.lit(grams.count() // GRAMS_PER_SHARD + 1))
    by_shard = grams.withColumn("shard", shard_id).groupBy("shard")
    return by_shard.applyInArrow(
        query_shard, f"gram long, times long, {output_col} {output_type}"
    )


def _with_long_counts(grams: DataFrame) -> DataFrame:
    def serialize_counts(batch: np.ndarray, counts: np.ndarray) -> pa.Array:
        row_bytes = len(LONG_ORDERS) * COUNTS_PER_ORDER * counts.itemsize
        return to_arrow_binary(
            counts.tobytes(), np.arange(len(batch) + 1) * row_bytes
        ).cast(pa.binary())

    return _query_shards(
        grams.withColumn("asked", F.lit(True)),
        serialize_counts,
        "long_counts",
        "binary",
    )


def _get_long_counts(samples: pa.Table) -> np.ndarray | None:
    """Deserialize the counts added by ``_with_long_counts``, or return None if the column is absent."""
    if "long_counts" not in samples.column_names:
        return None
    data = flatten(samples["long_counts"].combine_chunks())[0]
    return np.frombuffer(data, np.float32).reshape(
        -1, len(LONG_ORDERS), COUNTS_PER_ORDER
    )


def _build_training_samples(grams: DataFrame, sharded: bool) -> DataFrame:
    """Convert n-gram counts to samples with a ``weight`` of at most 1, a hashed sort key (``turn``) and a ``learner``.

    An n-gram with an above-average count is split into several samples. Learners then see n-grams roughly in
    proportion to their corpus frequency, no sample dominates, and there are at most twice as many samples as n-grams.
    """
    n_grams, mean_count = grams.agg(
        F.count("*"), F.coalesce(F.avg("times"), F.lit(1))
    ).first()
    n_parts = F.col("parts")
    first_part = F.col("first")
    exploded = (
        (_with_long_counts(grams) if sharded else grams)
        .withColumn("parts", F.ceil(F.col("times") / mean_count))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), n_parts, F.lit(GRAMS_PER_BATCH)))
        )
        .withColumn(
            "part",
            F.explode(
                F.sequence(
                    first_part, F.least(first_part + GRAMS_PER_BATCH - 1, n_parts)
                )
            ),
        )
    )
    sort_key = F.xxhash64("gram", "part")
    weight = F.col("times") / n_parts / mean_count
    learner_id = F.pmod(sort_key, F.lit(n_grams // GRAMS_PER_LEARNER + 1))
    samples = exploded.withColumns(
        {"weight": weight, "turn": sort_key, "learner": learner_id}
    )
    return samples.drop("times", "parts", "first", "part")


def _fit_mixer_parameters(
    grams: DataFrame, table: np.ndarray, sharded: bool
) -> np.ndarray:
    """Train each learner online on its samples, and return the usage-weighted average of their parameters.

    Each learner's sample group has a fixed size, so the result is independent of the cluster and input partitioning.
    """
    broadcast_table = grams.sparkSession.sparkContext.broadcast(table)

    def train_learner(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("turn")
        mixer = Mixer.untrained()
        features = compute_bit_features(
            broadcast_table.value,
            samples["gram"].to_numpy(),
            leave_out=True,
            long_counts=_get_long_counts(samples),
        )
        usage = mixer.learn(features, samples["weight"].to_numpy())
        used_indices = np.flatnonzero(usage)
        return pa.table(
            {
                "place": used_indices,
                "usage": usage[used_indices],
                "value": mixer.parameters[used_indices],
            }
        )

    learner_params = (
        _build_training_samples(grams, sharded)
        .groupBy("learner")
        .applyInArrow(train_learner, "place long, usage double, value float")
    )
    parameters = Mixer.untrained().parameters
    for index, value in (
        learner_params.groupBy("place")
        .agg(F.expr("sum(usage * value) / sum(usage)"))
        .collect()
    ):
        parameters[index] = value
    broadcast_table.unpersist()
    return parameters


def train_context_mixer(docs: DataFrame, slot_bits: int = 12) -> ContextMixingModel:
    """Train on every byte of every text. Duplicate rows each count, and null texts are treated as empty.

    Counts are broadcast if they fit in ``2 ** slot_bits`` slots of 8 KB (32 MB by default), and sharded otherwise.
    This setting affects only the execution strategy, not the scores.
    Empty input yields a model that encodes every byte in 8 bits.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_grams, "gram long, times long"
    )
    grams = materialize(
        partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))
    )
    max_entries = ENTRIES_PER_SLOT << slot_bits
    sharded = not _fits_in_broadcast(grams, max_entries)
    table = _collect_count_table(grams, SHORT_ORDERS if sharded else ORDERS)
    return ContextMixingModel(
        table,
        _fit_mixer_parameters(grams, table, sharded),
        max_entries,
        grams if sharded else None,
    )


def _compute_code_lengths(
    table: np.ndarray,
    parameters: np.ndarray,
    grams: np.ndarray,
    long_counts: np.ndarray | None = None,
) -> np.ndarray:
    return Mixer(parameters).code_lengths(
        compute_bit_features(table, grams, long_counts=long_counts)
    )


def _lookup_code_lengths(
    listed: np.ndarray, lengths: np.ndarray, grams: np.ndarray
) -> np.ndarray:
    """Return the code length of each n-gram found in the sorted ``listed`` array, and NaN for the rest."""
    if not len(listed):
        return np.full(len(grams), np.nan)
    indices = listed[:-1].searchsorted(grams)
    return np.where(listed[indices] == grams, lengths[indices], np.nan)


class _CodeLengthCache:
    """A cache of n-gram code lengths that calls ``source(*arguments, grams)`` on a miss."""

    def __init__(self, source: Callable[..., np.ndarray], *arguments: np.ndarray):
        self._source = partial(source, *arguments)
        self._cache = SlotTable.empty(CACHE_BITS, 1)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        cached, misses = self._cache.find(grams.view(np.uint64)[None] | CACHED_FLAG)
        uncached_grams, inverse = np.unique(grams[misses], return_inverse=True)
        batches = np.array_split(
            uncached_grams, len(uncached_grams) // GRAMS_PER_BATCH + 1
        )
        lengths = np.concatenate([self._source(batch) for batch in batches])
        self._cache.put(
            uncached_grams.view(np.uint64)[None] | CACHED_FLAG, lengths.view(np.uint64)
        )
        cached.view(np.float64)[misses] = lengths[inverse]
        return cached.view(np.float64)


def _compute_scores(lengths: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    bits = list_sums(lengths, offsets, np.float64)
    n_bytes = np.diff(offsets)
    return {
        "score": -bits * math.log10(2),
        "n_coded_bytes": n_bytes,
        "bits_per_byte": bits / n_bytes,
    }


def _is_frequent(grams: DataFrame, max_entries: int) -> Column:
    """Return a predicate for at most ``max_entries`` n-grams, from the top log-scale count buckets (4 per doubling)."""
    bucket = F.floor(4 * F.log2("times"))
    histogram = sorted(grams.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = int(
        np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_entries, side="right"
        )
    )
    return bucket >= (histogram[n_top_buckets - 1][0] if n_top_buckets else math.inf)


def _build_sharded_kernel(spark: SparkSession, model: ContextMixingModel) -> TextKernel:
    """Build a kernel that broadcasts the code lengths of the most frequent n-grams and looks up the rest by a join."""
    train_grams = model.overflow
    broadcast_model = spark.sparkContext.broadcast((model.table, model.parameters))

    def query_code_lengths(grams: DataFrame) -> DataFrame:
        lengths = _query_shards(
            grams,
            lambda *args: _compute_code_lengths(*broadcast_model.value, *args),
            "bits",
            "double",
        )
        return lengths.drop("times")

    frequent_lengths = (
        query_code_lengths(
            train_grams.withColumn("asked", _is_frequent(train_grams, model.room))
        )
        .toArrow()
        .sort_by("gram")
    )
    cache = WorkerSingleton(
        spark,
        partial(_CodeLengthCache, _lookup_code_lengths),
        *(column.to_numpy() for column in frequent_lengths.columns),
    )

    def score_frequent_grams(texts: pa.Array) -> pa.StructArray:
        grams, offsets = _extract_grams(texts)
        lengths = cache.get().code_lengths(grams)
        rare_indices = np.flatnonzero(np.isnan(lengths))
        lengths[rare_indices] = 0
        rare_grams = to_arrow_list(
            grams[rare_indices], rare_indices.searchsorted(offsets)
        )
        return to_arrow_struct(
            **_compute_scores(lengths, offsets), rare_grams=rare_grams
        )

    def add_rare_gram_scores(df: DataFrame) -> DataFrame:
        rare_grams = df.select("number", F.explode("rare_grams").alias("gram"))
        queries = materialize(rare_grams.select("gram").distinct()).withColumns(
            {"times": F.lit(0), "asked": F.lit(True)}
        )
        lengths = query_code_lengths(
            train_grams.withColumn("asked", F.lit(False)).unionByName(queries)
        )
        rare_totals = (
            rare_grams.join(lengths, "gram")
            .groupBy("number")
            .agg(F.sum("bits").alias("rare_bits"))
        )
        bits = F.coalesce("rare_bits", F.lit(0.0))
        final_scores = {
            "score": F.col("score") - bits * math.log10(2),
            "bits_per_byte": F.col("bits_per_byte") + bits / F.col("n_coded_bytes"),
        }
        return (
            df.join(rare_totals, "number", "left")
            .withColumns(final_scores)
            .drop("rare_grams", "rare_bits")
        )

    return TextKernel(
        score_frequent_grams,
        f"{SCORE_SCHEMA}, rare_grams array<long>",
        joins=(add_rare_gram_scores,),
    )


def build_scoring_kernel(spark: SparkSession, model: ContextMixingModel) -> TextKernel:
    """Build the kernel used by ``score_texts``, for reuse in steps that already send the texts to Python."""
    if model.overflow is not None:
        return _build_sharded_kernel(spark, model)
    cache = WorkerSingleton(
        spark,
        partial(_CodeLengthCache, _compute_code_lengths),
        model.table,
        model.parameters,
    )

    def score(texts: pa.Array) -> pa.StructArray:
        grams, offsets = _extract_grams(texts)
        return to_arrow_struct(
            **_compute_scores(cache.get().code_lengths(grams), offsets)
        )

    return TextKernel(score, SCORE_SCHEMA)


def score_texts(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Add ``score`` (the model's log10 probability of the whole text), ``n_coded_bytes`` and ``bits_per_byte``.

    A null or empty text is scored as a single end byte. No shuffle is needed unless the model is sharded.
    """
    return build_scoring_kernel(docs.sparkSession, model).add_to(docs)
