"""Substring deduplication: remove passages that occur earlier in the corpus, using recompression symbols.

1. Each word window gets an *anchor*, its best interior symbol, which identical windows share. Consecutive
   windows with the same anchor form a *run*, so only about one row per six words is shuffled.
2. Runs are grouped by anchor. A run with a unique anchor contains no duplicates. A run whose content hash (``name``)
   matches an earlier run is a full duplicate. This resolves everything except the edges of long repeats.
3. Where different runs share an anchor, their windows are hashed and compared individually.

Equality is checked on 128 bits of hashes, so the texts are never shuffled for comparison. Each batch is deduplicated
locally first and emits one row per anchor, so even a passage in a third of all documents does not create a hot key.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    to_arrow_struct,
    is_run_start,
    list_parent_indices,
    concat_ranges,
    hash_uint64,
)
from cohortwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    build_key_columns,
    restore_columns,
    hide_columns,
    apply_text_kernel,
)
from cohortwatch.llm.recompression import find_anchors
from cohortwatch.llm.words import SPANS_TYPE, RunHasher, Spans, Words, chunks
from cohortwatch.sources.storage import materialize

# Run states: presumed first occurrence, ambiguous (shares its anchor with a different run), or confirmed duplicate.
FIRST, DOUBTFUL, REPEAT = range(3)

RUN_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("name", "i8"),
        ("rank", "i8"),
        ("variant", "i8"),
        ("first_word", "i4"),
        ("n_words", "i4"),
    ]
)
RUN_SCHEMA = "anchor long, name long, rank long, variant long, first_word int, n_words int, state byte"
RESOLVE_BATCH_BYTES = 1 << 24


def _build_run_records(
    docs: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    anchors: np.ndarray,
) -> np.ndarray:
    """Build ``RUN_DTYPE`` records for the given word runs."""
    doc_indices = words.text_of(starts)
    run_hashes = RunHasher(words.hashes(seed=1))(starts, lengths)
    keys = (docs[column].to_numpy()[doc_indices] for column in DOC_KEY_COLUMNS)
    fields = [
        anchors.view(np.int64),
        run_hashes.view(np.int64),
        *keys,
        starts - words.offsets[doc_indices],
        lengths,
    ]
    return np.rec.fromarrays(fields, dtype=RUN_DTYPE)


def _find_anchor_runs(docs: pa.RecordBatch, width: int) -> np.ndarray:
    words = Words(docs["text"])
    window_starts, counts = words.windows(width)
    if not len(window_starts):
        return np.empty(0, RUN_DTYPE)
    anchors, anchor_positions = (
        values[window_starts] for values in find_anchors(words.hashes(), width)
    )
    run_starts = np.flatnonzero(
        is_run_start(anchors, anchor_positions, list_parent_indices(counts))
    )
    return _build_run_records(
        docs,
        words,
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)) + width - 1,
        anchors[run_starts],
    )


def _find_ambiguous_windows(docs: pa.RecordBatch, width: int) -> np.ndarray:
    """Return one record per window in each document's ``spans``, using a second content hash as its anchor."""
    words = Words(docs["text"])
    starts, lengths = words.runs(docs["spans"])
    window_starts = concat_ranges(starts, lengths - width + 1)
    return _build_run_records(
        docs,
        words,
        window_starts,
        np.full(len(window_starts), width),
        RunHasher(words.hashes())(window_starts, width),
    )


def _resolve_batch_states(runs: np.ndarray) -> pa.RecordBatch:
    """Assign run states within one batch. For each anchor, only one first occurrence keeps the original key."""
    states = np.full(len(runs), FIRST, np.int8)
    order = np.argsort(runs["anchor"])
    is_group_start = is_run_start(runs["anchor"][order])
    shared_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
    shared_indices = shared_indices[
        np.lexsort(
            [runs[field][shared_indices] for field in reversed(RUN_DTYPE.names[:-1])]
        )
    ]
    anchors, run_hashes, *position_keys, _ = (
        runs[field][shared_indices] for field in RUN_DTYPE.names
    )
    is_new_anchor = is_run_start(anchors)
    is_new_hash = is_run_start(anchors, run_hashes)
    group_ids = np.cumsum(is_new_anchor) - 1
    states[
        shared_indices[
            is_new_hash & (np.bincount(group_ids, is_new_hash) > 1)[group_ids]
        ]
    ] = DOUBTFUL
    states[shared_indices[~is_new_hash & is_run_start(*position_keys)]] = REPEAT
    # The other runs need no further matching here. Salt their anchors with their position to avoid shuffle skew.
    salted_anchors = anchors.view(np.uint64)
    for key in position_keys:
        salted_anchors = hash_uint64(salted_anchors ^ key.astype(np.uint64))
    runs["anchor"][shared_indices[~is_new_anchor]] = salted_anchors[
        ~is_new_anchor
    ].view(np.int64)
    keep_mask = np.ones(len(runs), bool)
    keep_mask[shared_indices] = is_run_start(anchors, run_hashes, *position_keys)
    return pa.record_batch(
        {field: runs[field][keep_mask] for field in RUN_DTYPE.names}
        | {"state": states[keep_mask]}
    )


def _resolve_run_states(
    docs: DataFrame, find_runs: Callable[[pa.RecordBatch, int], np.ndarray], width: int
) -> DataFrame:
    """Extract runs with ``find_runs`` and resolve their states across the whole corpus."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[rows] for rows in chunks(batch["text"], RESOLVE_BATCH_BYTES)
            ):
                runs = [
                    find_runs(sub_batch[rows], width)
                    for rows in chunks(sub_batch["text"])
                ]
                yield _resolve_batch_states(np.concatenate(runs))

    run_key = F.struct("name", *DOC_KEY_COLUMNS, "first_word")
    ordered_window = Window.partitionBy("anchor").orderBy(
        "name", *DOC_KEY_COLUMNS, "first_word"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A run already marked DOUBTFUL represents others in its batch, which every run with this anchor must be compared to.
    is_ambiguous = F.max(F.col("state") == DOUBTFUL).over(unbounded_window)
    annotated_runs = docs.mapInArrow(resolve_partition, RUN_SCHEMA).withColumns(
        {
            "previous": F.lag(run_key).over(ordered_window),
            "last_name": F.max("name").over(unbounded_window),
            "contested": is_ambiguous,
        }
    )
    run_hash = F.col("name")
    previous = F.col("previous")
    state = (
        F.when(
            (F.col("state") == REPEAT)
            | (previous["name"] == run_hash) & (previous != run_key),
            REPEAT,
        )
        .when(
            (previous["name"] != run_hash)
            | (F.col("last_name") != run_hash)
            | F.col("contested"),
            DOUBTFUL,
        )
        .otherwise(F.col("state"))
    )
    return annotated_runs.select(
        *DOC_KEY_COLUMNS, "first_word", "n_words", state.alias("state")
    )


def _aggregate_spans(runs: DataFrame, state: int) -> DataFrame:
    """Collect each document's runs in the given state. The array size is bounded by the document length."""
    spans = (
        F.collect_set(F.struct("first_word", "n_words")).cast(SPANS_TYPE).alias("spans")
    )
    # Grouping by a struct forces a separate join shuffle for these few rows, which lets Spark split skewed partitions.
    grouped = runs.filter(F.col("state") == state).groupBy(
        F.struct(*DOC_KEY_COLUMNS).alias("key")
    )
    return grouped.agg(spans).select("key.*", "spans")


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove from ``text`` every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position. Windows are matched on the original text, before any
    removal. Words are split on ASCII whitespace and compared exactly. Whitespace around removed spans is preserved.
    Also adds ``n_words``, ``n_removed`` and ``removed_spans``.

    Null text stays null and has zero words; text shorter than a window is unchanged. Null ids sort last. Rows with
    the same id and text count as one document and are not deduplicated against each other.
    """
    anchor_runs = _resolve_run_states(
        docs.select(*build_key_columns(), "text"), _find_anchor_runs, width
    )
    anchor_runs = materialize(anchor_runs.filter(F.col("state") != FIRST))
    # Both joins read the id and text, so Spark can reuse one shuffle if the documents have no other columns.
    keyed_docs = hide_columns(docs, "doc_id", "text", *build_key_columns())
    ambiguous_docs = keyed_docs.join(
        _aggregate_spans(anchor_runs, DOUBTFUL), DOC_KEY_COLUMNS
    ).select("doc_id", "text", *DOC_KEY_COLUMNS, "spans")
    duplicate_spans = _aggregate_spans(
        anchor_runs.union(
            _resolve_run_states(ambiguous_docs, _find_ambiguous_windows, width)
        ),
        REPEAT,
    )

    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.StructArray:
        words = Words(texts)
        spans = Spans(words, *words.runs(runs))
        return to_arrow_struct(
            remainder=spans.remainders(),
            n_words=words.counts,
            n_removed=spans.covered(),
            removed_spans=spans.lists(),
        )

    schema = (
        f"remainder string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    cleaned_text = F.when(F.col("text").isNotNull(), F.col("remainder"))
    keyed_docs = apply_text_kernel(
        keyed_docs.join(duplicate_spans, DOC_KEY_COLUMNS, "left"),
        remove_spans,
        schema,
        "spans",
    ).withColumn("text", cleaned_text)
    return restore_columns(
        keyed_docs, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    )
