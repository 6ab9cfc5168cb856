"""Detect benchmark contamination in training texts using a broadcast index of the benchmark's word n-grams.

Both sides are normalised the same way: ASCII letters are lowercased, and a word is a run of letters, digits and
non-ASCII characters. A *window* is ``width`` consecutive words of a benchmark item, or all the words of a shorter
item. Each word n-gram of a document is hashed and looked up in the index, and hits are verified by exact comparison.
"""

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
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from cohortwatch.llm.documents import (
    WorkerSingleton,
    restore_columns,
    hide_columns,
    apply_text_kernel,
)
from cohortwatch.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    SPANS_TYPE,
    RunHasher,
    Spans,
    Words,
    chunks,
)
from cohortwatch.sources.storage import materialize

INDEX_BYTES = 128 * 1024 * 1024
BYTES_PER_WINDOW = 64
FILTER_SLOTS_PER_WINDOW = 16


def _normalise_words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC_WORD_PATTERN, lower=True)


def _phrases(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join the words of each span with single spaces."""
    word_lists = to_arrow_list(
        words.strings(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))


class WindowIndex:
    """An index of distinct windows, sorted by hash, mapping each to the benchmark items that contain it."""

    def __init__(self, windows: pa.Table):
        self._phrases = windows["phrase"].cast(pa.large_binary()).combine_chunks()
        items = windows["items"].combine_chunks()
        self._item_offsets = lengths_to_offsets(items.value_lengths().to_numpy())
        self._items = items.flatten().dictionary_encode()
        hashes, self._lengths = [], set()
        for rows in chunks(self._phrases):
            words = _normalise_words(self._phrases[rows])
            hashes.append(RunHasher(words.hashes())(words.offsets[:-1], words.counts))
            self._lengths.update(np.unique(words.counts).tolist())
        self._order = np.argsort(np.concatenate(hashes))
        self._hashes = np.concatenate(hashes)[self._order]
        # A single-hash Bloom filter rejects most non-matching n-grams in one lookup.
        self._filter = np.zeros(
            1 << max(FILTER_SLOTS_PER_WINDOW * len(self._hashes), 1).bit_length(), bool
        )
        self._filter[self._filter_slots(self._hashes)] = True

    def _filter_slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._filter) - 1

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, length and window id of every verified match."""
        hasher = RunHasher(words.hashes())
        matches = [np.empty((3, 0), np.int64)]
        for length in self._lengths:
            starts = words.windows(length)[0]
            hashes = hasher(starts, length)
            candidates = np.flatnonzero(self._filter[self._filter_slots(hashes)])
            low, high = (
                np.searchsorted(self._hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            starts = np.repeat(starts[candidates], high - low)
            window_ids = self._order[concat_ranges(low, high - low)]
            lengths = np.full(len(starts), length)
            is_match = np.asarray(
                pc.equal(
                    _phrases(words, starts, lengths), self._phrases.take(window_ids)
                )
            )
            matches.append(np.stack([starts, lengths, window_ids])[:, is_match])
        return tuple(np.concatenate(matches, axis=1))

    def items(
        self, text_ids: np.ndarray, window_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return the distinct benchmark items whose windows occur in each text."""
        pairs = np.unique(text_ids << 32 | window_ids)
        text_ids = pairs >> 32
        window_ids = pairs & 0xFFFFFFFF
        counts = self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        item_indices = self._items.indices.to_numpy()[
            concat_ranges(self._item_offsets[window_ids], counts)
        ]
        pairs = np.unique(np.repeat(text_ids, counts) << 32 | item_indices)
        offsets = np.searchsorted(pairs >> 32, np.arange(n_texts + 1))
        return to_arrow_list(self._items.dictionary.take(pairs & 0xFFFFFFFF), offsets)


def _build_window_tables(
    benchmark: DataFrame, width: int, index_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark's windows and their items, hash-partitioned into tables of about ``index_bytes`` each."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                words = _normalise_words(batch["text"][rows])
                starts, lengths, counts = words.shingles(width)
                phrases = _phrases(words, starts, lengths).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "phrase": phrases,
                        "item": batch["item"][rows].take(list_parent_indices(counts)),
                    }
                )

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    windows = materialize(
        items.mapInArrow(extract_windows, "phrase binary, item string")
    )
    row_bytes = (
        F.length("phrase")
        + F.coalesce(F.octet_length("item"), F.lit(0))
        + BYTES_PER_WINDOW
    )
    n_partitions = max(
        math.ceil((windows.agg(F.sum(row_bytes)).first()[0] or 0) / index_bytes), 1
    )
    for partition_id in range(n_partitions):
        partition = windows.filter(
            F.pmod(F.xxhash64("phrase", "item"), F.lit(n_partitions)) == partition_id
        )
        yield partition.groupBy("phrase").agg(
            F.collect_set("item").alias("items")
        ).toArrow()


def _add_hits(df: DataFrame, windows: pa.Table) -> DataFrame:
    """Merge the matches from one window table into the accumulated ``hit_spans`` and ``item_ids``."""
    index = WorkerSingleton(df.sparkSession, WindowIndex, windows)

    def scan(texts: pa.Array, previous_spans: pa.Array) -> pa.StructArray:
        words = _normalise_words(texts)
        starts, lengths, window_ids = index.get().occurrences(words)
        spans = Spans(
            words, *np.append([starts, lengths], words.runs(previous_spans), axis=1)
        )
        items = index.get().items(words.text_of(starts), window_ids, len(texts))
        return to_arrow_struct(
            n_words=words.counts,
            n_hit=spans.covered(),
            hit_spans=spans.lists(),
            items=items,
        )

    schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, items array<string>"
    scanned = apply_text_kernel(df, scan, schema, "hit_spans")
    return scanned.withColumn(
        "item_ids", F.sort_array(F.array_union("item_ids", "items"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    percent: int = 5,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (as sorted strings) and ``contaminated``.

    A word is a hit if any matched window covers it. A document is contaminated if it has at least one hit and at
    least ``percent`` percent of its words are hits. Null or empty texts on either side have no words. Rows are
    evaluated independently. Benchmark rows with the same ``item_id`` are one item; an item with a null id still
    matches but is omitted from ``item_ids``.

    Documents are never shuffled. If the benchmark's windows exceed ``index_bytes``, they are broadcast one
    partition at a time, with one pass over the documents per partition.
    """
    empty_hit_columns = [
        F.array().cast(SPANS_TYPE).alias("hit_spans"),
        F.array().cast("array<string>").alias("item_ids"),
    ]
    df = hide_columns(docs, "text", *empty_hit_columns)
    for partition_id, windows in enumerate(
        _build_window_tables(benchmark, width, index_bytes)
    ):
        if partition_id:
            df = materialize(df)
        df = _add_hits(df, windows)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= percent * F.col("n_words")
    )
    flagged = df.withColumn("contaminated", is_contaminated)
    return restore_columns(
        flagged, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, cut_spans: bool = False, **settings: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping only the input columns.

    The remaining rows are unchanged unless ``cut_spans`` is set, which removes any matched spans from their text.
    """
    clean_docs = find_contamination(
        hide_columns(docs, "text"), benchmark, **settings
    ).filter("NOT contaminated")
    if not cut_spans:
        return restore_columns(clean_docs)

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        words = _normalise_words(texts)
        return to_arrow_struct(remainder=Spans(words, *words.runs(spans)).remainders())

    text = F.when(F.col("text").isNotNull(), F.col("remainder"))
    stripped_docs = apply_text_kernel(
        clean_docs, remove_spans, "remainder string", "hit_spans"
    )
    return restore_columns(stripped_docs.withColumn("text", text), "text")
