"""A unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    to_arrow_list,
    to_arrow_struct,
    list_sums,
    lengths_to_offsets,
)
from cohortwatch.llm.documents import (
    TextKernel,
    get_hidden_columns,
    materialize_in_small_batches,
    restore_columns,
    hide_columns,
)
from cohortwatch.llm.words import Words, chunks
from cohortwatch.sources.storage import materialize

CHUNK_BYTES = 1 << 23
MAX_BROADCAST_WORD_BYTES = 32


def _split_words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all words with ASCII letters lowercased, and each text's offset into them."""
    parts = (
        (words.strings(), words.counts)
        for words in (
            Words(texts[row_slice], lower=True) for row_slice in chunks(texts)
        )
    )
    strings, counts = zip(*parts)
    return pa.chunked_array(strings).cast(pa.binary()), lengths_to_offsets(
        np.concatenate(counts)
    )


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return materialized word counts (``word``, ``times``). The empty word represents the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": [b""], "times": [len(batch)]})
            for row_slice in chunks(batch["text"], 2 * CHUNK_BYTES):
                yield pa.record_batch(
                    _split_words(batch["text"][row_slice])[0].value_counts().flatten(),
                    ["word", "times"],
                )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "word binary, times long"
    )
    return materialize(
        partial_counts_df.groupBy("word").agg(F.sum("times").alias("times"))
    )


def compute_baseline_scores(
    docs_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_words: int = 1 << 19,
    beside: TextKernel | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the words plus an end-of-text token, so null or empty text has one token. The score sums
    log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count in ``counts_df``, N the total count
    and V the vocabulary size. The most frequent words are broadcast to avoid hot keys; the rest are joined to their
    counts. An optional ``beside`` kernel adds its fields, such as another model's scores, in the same pass.
    """
    total_tokens, vocab_size = counts_df.agg(
        F.coalesce(F.sum("times"), F.lit(0)), F.count("*")
    ).first()
    short_words_df = counts_df.filter(F.length("word") <= MAX_BROADCAST_WORD_BYTES)
    # Collect a log-scale histogram of word counts: four buckets per doubling, so at most 256 rows.
    bucket = F.floor(4 * F.log2("times"))
    histogram = sorted(short_words_df.groupBy(bucket).count().collect(), reverse=True)
    n_top_buckets = int(
        np.searchsorted(
            np.cumsum([n_words for _, n_words in histogram]),
            max_broadcast_words,
            side="right",
        )
    )
    is_frequent = (
        bucket >= (histogram[n_top_buckets - 1][0] if n_top_buckets else math.inf)
    ) | (F.length("word") == 0)
    broadcast_counts = docs_df.sparkSession.sparkContext.broadcast(
        short_words_df.filter(is_frequent).toArrow().combine_chunks()
    )

    def score_frequent_words(texts: pa.Array) -> pa.StructArray:
        words, offsets = _split_words(texts)
        tokens = pa.chunked_array([*words.chunks, [b""]])
        token_counts = (
            broadcast_counts.value["times"]
            .take(pc.index_in(tokens, broadcast_counts.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        word_counts = token_counts[:-1]
        eos_count = token_counts[-1]
        n_rare = list_sums(word_counts == 0, offsets)
        return to_arrow_struct(
            n_tokens=np.diff(offsets) + 1,
            n_known=np.diff(offsets) - n_rare + (eos_count > 0),
            gain=list_sums(np.log10(word_counts + 1), offsets, np.float64)
            + math.log10(eos_count + 1),
            rare=to_arrow_list(
                words.filter(word_counts == 0).combine_chunks(),
                lengths_to_offsets(n_rare),
            ),
        )

    kernel = TextKernel(
        score_frequent_words,
        "n_tokens long, n_known long, gain double, rare array<binary>",
        CHUNK_BYTES,
    )
    kernel = kernel.beside(beside) if beside else kernel
    partial_df = kernel.begin(hide_columns(docs_df, "text"))
    partial_df = partial_df.drop(
        "text",
        *(
            alias
            for alias, name in get_hidden_columns(partial_df).items()
            if name == "text"
        )
    )
    partial_df = materialize_in_small_batches(
        partial_df.withColumn("number", F.monotonically_increasing_id())
    )
    rare_words_df = partial_df.select("number", F.explode("rare").alias("word")).join(
        counts_df, "word"
    )
    rare_scores_df = rare_words_df.groupBy("number").agg(
        F.count("*").alias("more_known"), F.expr("sum(log10(times + 1)) AS more_gain")
    )
    scored_df = (
        kernel.finish(partial_df)
        .join(rare_scores_df, "number", "left")
        .withColumns(
            {
                "n_known": F.expr("n_known + coalesce(more_known, 0)"),
                "train_tokens": F.lit(total_tokens).cast("long"),
                "base_score": F.expr("gain + coalesce(more_gain, 0)")
                - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1),
            }
        )
    )
    extra_columns = beside.fields_in(scored_df) if beside else []
    return restore_columns(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", *extra_columns
    )
