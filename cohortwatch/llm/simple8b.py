"""Simple-8b encoding (Anh and Moffat 2010) with escapes, for bit-packing token ids into 64-bit words.

The top four bits of a word are a *selector* that determines how the other 60 bits are divided into equal slots. An
all-ones slot marks an *escape*: the id is read from the next entry of a separate array, so an outlier does not
increase the bit width of its neighbours. Each block of ``BLOCK_SIZE`` ids is word-aligned and can be decoded
independently using its offsets.
"""

from typing import NamedTuple

import numpy as np

from cohortwatch.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 256

# Ids per word and bits per id for each selector. The first two encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE_MARKERS = np.where(
    SELECTOR_BIT_WIDTHS > 0, (1 << SELECTOR_BIT_WIDTHS) - 1, 1 << 62
).astype(np.uint64)
SELECTOR_SHIFT = np.uint64(60)

IDS_PER_BATCH = 1024 * BLOCK_SIZE


class PackedIds(NamedTuple):
    """Encoded ``words`` and ``escapes``, with one row of ``offsets`` into both per block plus a final end row."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def _window_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Count the set flags in each sliding window of ``window_size`` elements, per row."""
    if window_size == 1:
        return flags
    half_sums = _window_sums(flags, window_size // 2)
    sums = half_sums[:, : -(window_size // 2)] + half_sums[:, window_size // 2 :]
    return sums[:, :-1] + flags[:, window_size - 1 :] if window_size % 2 else sums


def _choose_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """Return the selector that minimises bits per id, including escapes, for a word starting at each position."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_SIZE)).reshape(-1, BLOCK_SIZE)
    min_costs = np.full(blocks.shape, np.iinfo(np.uint16).max, np.uint16)
    last_block_size = (len(ids) - 1) % BLOCK_SIZE + 1
    for selector, (count, width) in enumerate(
        zip(SELECTOR_COUNTS[:-1].tolist(), SELECTOR_BIT_WIDTHS.tolist())
    ):
        overflow_counts = _window_sums(
            (blocks >= max((1 << width) - 1, 1)).view(np.uint8), count
        ).astype(np.uint16)
        # Costs are in units of 1/32 bit, shifted left to store the selector in the low four bits.
        escape_costs = (
            overflow_counts * (32 * escape_bits // count << 4)
            if width
            else np.minimum(overflow_counts, 1) * 0xF000
        )
        costs = escape_costs + (32 * 64 // count << 4 | selector)
        costs[-1, max(last_block_size - count + 1, 0) :] = np.iinfo(np.uint16).max
        min_costs_view = min_costs[:, : BLOCK_SIZE - count + 1]
        np.minimum(min_costs_view, costs, out=min_costs_view)
    return (min_costs & 15).astype(np.uint8).ravel()[: len(ids)]


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing all blocks by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + SELECTOR_COUNTS.take(selectors.take(cursors))
        cursors = cursors[(cursors & BLOCK_SIZE - 1 > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_word_start)


def _pack_blocks(
    ids: np.ndarray, escape_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed words, the escaped ids, and the word and escape counts per block."""
    best_selectors = _choose_selectors(ids, escape_bits)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=16) * SELECTOR_BIT_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        values = np.minimum(
            ids.take(starts[word_indices] + slots), ESCAPE_MARKERS[selector]
        )
        words[word_indices] |= np.bitwise_or.reduce(
            values << (slots * SELECTOR_BIT_WIDTHS[selector]).astype(np.uint64)
        )
    escape_indices = np.flatnonzero(
        ids >= np.repeat(ESCAPE_MARKERS[selectors], SELECTOR_COUNTS[selectors])
    )
    block_bounds = np.arange(0, len(ids) + BLOCK_SIZE, BLOCK_SIZE)
    sizes = np.column_stack(
        [
            np.diff(np.searchsorted(indices, block_bounds))
            for indices in (starts, escape_indices)
        ]
    )
    return words, ids[escape_indices], sizes


def pack(ids: np.ndarray) -> PackedIds:
    """Pack a non-empty array of unsigned 32-bit ids. Escapes use 16 bits if all ids fit, otherwise 32."""
    ids = ids.astype(np.uint16 if ids.max() < 1 << 16 else np.uint32)
    batches = [
        _pack_blocks(ids[start : start + IDS_PER_BATCH], 8 * ids.itemsize)
        for start in range(0, len(ids), IDS_PER_BATCH)
    ]
    words, escapes, sizes = map(np.concatenate, zip(*batches))
    return PackedIds(
        words,
        escapes,
        np.column_stack([lengths_to_offsets(column) for column in sizes.T]).astype(
            np.uint32
        ),
    )


def _unpack_words(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint32)
    is_escaped = np.zeros(starts[-1], bool)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=16) * SELECTOR_BIT_WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        slots = np.arange(SELECTOR_COUNTS[selector])[:, None]
        values = (
            words[word_indices]
            >> (slots * SELECTOR_BIT_WIDTHS[selector]).astype(np.uint64)
            & ESCAPE_MARKERS[selector]
        )
        positions = starts[word_indices] + slots
        ids[positions] = values.astype(np.uint32)
        is_escaped[positions] = values == ESCAPE_MARKERS[selector]
    ids[np.flatnonzero(is_escaped)] = escapes
    return ids


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    batch_offsets = packed.offsets[
        [*range(start_block, stop_block, IDS_PER_BATCH // BLOCK_SIZE), stop_block]
    ]
    batches = [
        _unpack_words(
            packed.words[word_start:word_stop], packed.escapes[escape_start:escape_stop]
        )
        for (word_start, escape_start), (word_stop, escape_stop) in zip(
            batch_offsets, batch_offsets[1:]
        )
    ]
    return np.concatenate([np.empty(0, np.uint32), *batches])[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]
