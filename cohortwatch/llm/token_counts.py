"""Exact token counting with a two-tier, map-side cache.

The first tier is a broadcast table of token lengths for the corpus's frequent pre-tokens. The second is a
worker-local cache that falls back to the tokenizer on a miss. Caching never affects the counts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortwatch.llm.arrays import to_arrow_struct, list_sums
from cohortwatch.llm.documents import WorkerSingleton, apply_text_kernel
from cohortwatch.llm.slot_table import SlotTable
from cohortwatch.llm.tokenizing import (
    KEY_LIMBS,
    MAX_KEY_BYTES,
    Encoder,
    PreTokens,
    Vocabulary,
    decode_keys,
)
from cohortwatch.llm.words import chunks

SKETCH_CHUNK_BYTES = 1 << 22
SKETCHES_PER_MERGE = 8


def _build_sketch(pre_tokens: pa.Array, bits: int) -> np.ndarray:
    """Build a frequency sketch as hash table rows, each holding the slot's most frequent pre-token and its count."""
    counts = pre_tokens.value_counts()
    counts = counts.filter(
        pc.less_equal(pc.binary_length(counts.field("values")), MAX_KEY_BYTES)
    )
    counts = counts.filter(pc.greater(counts.field("counts"), 1)).sort(by="counts")
    table = SlotTable.empty(bits, KEY_LIMBS)
    table.put(
        PreTokens.uncut(counts.field("values")).keys(),
        counts.field("counts").to_numpy(),
    )
    return table.rows


def _merge_sketches(
    left: np.ndarray | None, right: np.ndarray | None
) -> np.ndarray | None:
    """Merge two sketches, summing counts for matching pre-tokens and keeping the more frequent one on collision."""
    if left is None or right is None:
        return right if left is None else left
    merged = np.where(left[:, -1:] >= right[:, -1:], left, right)
    keys_match = (left[:, :-1] == right[:, :-1]).all(axis=1)
    merged[keys_match, -1] = left[keys_match, -1] + right[keys_match, -1]
    return merged


def build_token_length_cache(
    docs_df: DataFrame, vocabulary: Vocabulary, bits: int = 16
) -> np.ndarray:
    """Build the first-tier cache: ``2 ** bits`` 32-byte slots mapping frequent pre-tokens to their token lengths.

    Each task aggregates its texts into one sketch of that size, and the sketches are merged by tree aggregation.
    This avoids shuffling a row per pre-token.
    """
    encoder = WorkerSingleton(docs_df.sparkSession, Encoder, *vocabulary)

    def build_partition_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = None
        for batch in batches:
            for row_slice in chunks(batch["text"], SKETCH_CHUNK_BYTES):
                sketch = _merge_sketches(
                    sketch,
                    _build_sketch(
                        encoder.get().split(batch["text"][row_slice]).strings(), bits
                    ),
                )
        if sketch is not None:
            yield pa.record_batch({"sketch": [sketch.tobytes()]})

    serialized_rdd = (
        docs_df.select("text").mapInArrow(build_partition_sketch, "sketch binary").rdd
    )
    sketches_rdd = serialized_rdd.map(
        lambda row: np.frombuffer(row.sketch, np.uint64).reshape(1 << bits, -1)
    )
    depth = math.ceil(
        math.log(max(sketches_rdd.getNumPartitions(), 2), SKETCHES_PER_MERGE)
    )
    table = _merge_sketches(
        SlotTable.empty(bits, KEY_LIMBS).rows,
        sketches_rdd.treeAggregate(None, _merge_sketches, _merge_sketches, depth),
    )
    is_occupied = table[:, -1] > 0
    keys = table[is_occupied, :-1].T
    table[is_occupied, -1] = Encoder(*vocabulary).look_up(keys, decode_keys(keys))[1]
    return table


def count_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, length_cache: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, which exactly matches the tokenizer's count for the full text.

    No BOS or EOS tokens are added, and special tokens in the text follow the tokenizer's default behaviour. Both
    counts are 0 for null or empty text. Rows are counted independently, so duplicates get equal counts. To save a
    pass over the data, supply the ``build_token_length_cache`` result for a similar corpus and the same vocabulary.
    """
    if length_cache is None:
        length_cache = build_token_length_cache(docs_df, vocabulary)
    broadcast_cache = WorkerSingleton(docs_df.sparkSession, SlotTable, length_cache)
    worker_encoder = WorkerSingleton(docs_df.sparkSession, Encoder, *vocabulary)

    def count_batch(texts: pa.Array) -> pa.StructArray:
        encoder = worker_encoder.get()
        pre_tokens = encoder.split(texts)
        keys = pre_tokens.keys()
        lengths, miss_indices = broadcast_cache.get().find(keys)
        lengths[miss_indices] = encoder.look_up(
            keys[:, miss_indices], pre_tokens.strings().take(miss_indices)
        )[1]
        n_tokens = list_sums(lengths.view(np.int64), pre_tokens.offsets)
        return to_arrow_struct(
            n_bytes=np.diff(pre_tokens.bounds[pre_tokens.offsets]), n_tokens=n_tokens
        )

    return apply_text_kernel(docs_df, count_batch, "n_bytes long, n_tokens long")
