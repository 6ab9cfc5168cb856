"""Vectorized tokenization, hashing and span removal on the UTF-8 bytes of a batch of texts."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwatch.llm.arrays import (
    GOLDEN_GAMMA,
    to_arrow_binary,
    to_arrow_list,
    to_arrow_struct,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    hash_uint64,
)

# Token patterns: anything delimited by ASCII whitespace; or only digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CHUNK_BYTES = 1 << 19
SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``chunk_bytes`` to bound intermediate array sizes."""
    start_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(start_offsets // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def flatten(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their offsets. Nulls count as empty."""
    empty, suffix = (pa.scalar(value, pa.large_binary()) for value in (b"", terminator))
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, suffix
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as a zero-padded little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``pattern`` must be a repeated character class that excludes the line feed and includes all non-ASCII characters.
    ``lower`` lowercases ASCII letters only. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, pattern: str = WORD_PATTERN, lower: bool = False
    ):
        self.original, self.text_offsets = flatten(texts, b"\n")
        self.data = self.original.lower() if lower else self.original
        is_word_byte = np.zeros(256, bool)
        is_word_byte[
            list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))
        ] = True
        self.inside = np.frombuffer(self.data.translate(is_word_byte.tobytes()), bool)
        self.edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.offsets = np.searchsorted(self.edges, self.text_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as byte strings."""
        words_and_gaps = to_arrow_binary(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word. Different seeds give independent hashes."""
        limbs = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        salts = hash_uint64(
            np.arange(lengths.max(initial=0) // 8 + 1, dtype=np.uint64)
            + np.uint64(seed << 32)
        )
        hashes = hash_uint64(
            (limbs[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ salts[0]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_limbs = (lengths[long_words] - 1) // 8
        limb_idx = concat_ranges(1, extra_limbs)
        word_idx = np.repeat(long_words, extra_limbs)
        tail = (
            limbs[self.starts[word_idx] + 8 * limb_idx]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * limb_idx, 8)]
        )
        np.add.at(hashes, word_idx, hash_uint64(tail ^ salts[limb_idx]))
        return hashes ^ lengths.view(np.uint64) * GOLDEN_GAMMA

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return shingle starts, lengths and counts per text. A non-empty text under ``width`` words is one shingle."""
        lengths = np.minimum(self.counts, width)
        counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        return (
            concat_ranges(self.offsets[:-1], counts),
            np.repeat(lengths, counts),
            counts,
        )

    def runs(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch-level start and length of each span in a ``SPANS_TYPE`` column, skipping null lists."""
        starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        return (
            starts
            + np.repeat(
                self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
            ),
            lengths,
        )

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, words, side="right") - 1


class RunHasher:
    """Polynomial rolling hash over word hashes. Uses prefix sums to hash any word range in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(
            np.full(len(hashes) + 1, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return hash_uint64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        )


class Spans:
    """Word spans built by merging overlapping or adjacent ranges within each text."""

    def __init__(self, words: Words, starts: np.ndarray, lengths: np.ndarray):
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate(
            (starts + lengths)[order]
        )
        text_idx = words.text_of(starts)
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        self.words = words
        self.text = text_idx[is_start]
        self.first = starts[is_start]
        self.end = max_ends[np.roll(is_start, -1)]
        self.offsets = np.searchsorted(self.text, np.arange(len(words.offsets)))

    def covered(self) -> np.ndarray:
        """Return the number of words covered by spans in each text."""
        return list_sums(self.end - self.first, self.offsets)

    def lists(self) -> pa.Array:
        """Return each text's spans as ``SPANS_TYPE``, with zero-based word indices relative to that text."""
        spans = to_arrow_struct(
            first_word=self.first - self.words.offsets[self.text],
            n_words=self.end - self.first,
        )
        return to_arrow_list(spans, self.offsets)

    def remainders(self) -> pa.Array:
        """Return each text with its spans removed, leaving the surrounding original text unchanged."""
        words = self.words
        starts = words.starts[self.first]
        ends = words.ends[self.end - 1]
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(words.original)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        keep_mask[words.text_offsets[1:] - 1] = False
        lengths = (
            np.diff(words.text_offsets) - 1 - list_sums(ends - starts, self.offsets)
        )
        data = np.frombuffer(words.original, np.uint8)[keep_mask]
        return (
            to_arrow_binary(data, lengths_to_offsets(lengths))
            .cast(pa.binary())
            .view(pa.string())
        )
