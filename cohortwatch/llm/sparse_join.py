"""Selective joins that pre-filter the large side to avoid shuffling most unmatched rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MAX_FILTER_WORDS = 1 << 22


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup_df`` and rows that definitely do not.

    ``lookup_df`` should be materialized. Its join keys are hashed into a broadcast bitmap (a single-hash Bloom
    filter) of at most ``MAX_FILTER_WORDS`` 64-bit words. With more keys than bits, the filter is not selective
    enough and all rows are returned as candidates.
    """
    n_keys = lookup_df.count()
    n_words = min(n_keys * BITS_PER_KEY // 64 + 1, MAX_FILTER_WORDS)
    if n_keys > 64 * n_words:
        return df, df.filter(F.lit(False))
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.filter(is_candidate).drop("_word", "_bits"), probed_df.filter(
        ~is_candidate
    ).drop("_word", "_bits")


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a materialized ``lookup_df``, filtering out most unmatched rows before the shuffle."""
    candidates_df, _ = split_by_keys(df, lookup_df, join_keys)
    return candidates_df.join(lookup_df, list(join_keys))
