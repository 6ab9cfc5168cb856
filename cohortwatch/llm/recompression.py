"""Recompression (Jeż 2013): each round replaces runs of equal symbols, then symbol pairs, with new symbols.

A symbol is identified by a hash of its parts, and its content determines whether it is the left or right side of a
pair. Every task therefore produces the same hashes and merges without having to shuffle a shared dictionary.

Each symbol also records its *context*: the range of words inspected to form it. The same context always produces
the same symbol. Identical word windows therefore have the same *interior* symbols (those whose context lies
entirely inside the window), regardless of the surrounding text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortwatch.llm.arrays import GOLDEN_GAMMA, hash_uint64

NUM_ROUNDS = 7

# A symbol of this many words rarely repeats by chance, so longer symbols do not make better anchors.
MIN_INFORMATIVE_WORDS = 5


class Symbols(NamedTuple):
    """Symbol hashes (``name``) with their word spans (``start`` to ``end``) and contexts (``low`` to ``high``)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field.take(indices) for field in self))

    def consult(
        self, lookahead_mask: np.ndarray, lookbehind_mask: np.ndarray
    ) -> "Symbols":
        """Extend each context to one word either side of its symbol and, where flagged, to a neighbour's context.

        The masks have one entry per adjacent pair: whether the left symbol depends on the right, and vice versa.
        """
        low = np.minimum(self.low, self.start - 1)
        high = np.maximum(self.high, self.end + 1)
        for indices, step in (
            (np.flatnonzero(lookahead_mask), 1),
            (np.flatnonzero(lookbehind_mask) + 1, -1),
        ):
            low[indices] = np.minimum(low[indices], self.low[indices + step])
            high[indices] = np.maximum(high[indices], self.high[indices + step])
        return self._replace(low=low, high=high)

    def merge(self, merge_mask: np.ndarray) -> tuple["Symbols", np.ndarray]:
        """Merge flagged adjacent symbols and return the compressed sequence and the indices of its new symbols."""
        merged = self.take(np.flatnonzero(np.append(True, ~merge_mask)))
        source_indices = np.flatnonzero(merge_mask) + 1
        target_indices = source_indices - np.arange(1, len(source_indices) + 1)
        new_indices = target_indices[np.diff(target_indices, prepend=-1) > 0]
        merged.name[new_indices] *= GOLDEN_GAMMA
        np.add.at(merged.name, target_indices, self.name[source_indices])
        merged.name[new_indices] = hash_uint64(merged.name[new_indices])
        np.maximum.at(merged.end, target_indices, self.end[source_indices])
        np.minimum.at(merged.low, target_indices, self.low[source_indices])
        np.maximum.at(merged.high, target_indices, self.high[source_indices])
        return merged, new_indices


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # A neighbour with a different first or last word must be a different symbol, so one word of context is enough.
    first = word_hashes.take(symbols.start)
    last = word_hashes.take(symbols.end - 1)
    with_context = symbols.consult(first[:-1] == first[1:], last[:-1] == last[1:])
    return with_context.merge(symbols.name[:-1] == symbols.name[1:])


def _compress_pairs(
    symbols: Symbols, word_hashes: np.ndarray, round_index: int
) -> tuple[Symbols, np.ndarray]:
    # Pick each symbol's side from one hash bit of its first word (last word in odd rounds) to limit context growth.
    use_last_word = round_index % 2 == 1
    is_left = (
        word_hashes.take(symbols.end - 1 if use_last_word else symbols.start)
        & np.uint64(1 << 32 + round_index)
        > 0
    )
    with_context = symbols.consult(
        is_left[:-1] & is_left[1:] & use_last_word,
        ~(is_left[:-1] | is_left[1:] | use_last_word),
    )
    return with_context.merge(is_left[:-1] & ~is_left[1:])


def recompress(word_hashes: np.ndarray) -> Iterator[Symbols]:
    """Yield one symbol per word, then the new symbols from each step. ``word_hashes`` must be non-empty."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    yield symbols
    for round_index in range(NUM_ROUNDS):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_indices)
        symbols, new_indices = _compress_pairs(symbols, word_hashes, round_index)
        yield symbols.take(new_indices)


def find_anchors(word_hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of the anchor (best interior symbol) of each ``width``-word sliding window.

    Identical windows have the same anchor at the same relative offset. Symbols are ranked by length, capped at
    ``MIN_INFORMATIVE_WORDS``; ties go to the narrowest context, which fits in the most windows.
    """
    symbols = Symbols(*map(np.concatenate, zip(*recompress(word_hashes))))
    context_widths = symbols.high - symbols.low
    candidates = np.flatnonzero(
        (context_widths <= width)
        & (symbols.low >= 0)
        & (symbols.high <= len(word_hashes))
    )
    candidates = candidates[
        np.argsort(
            context_widths[candidates].astype(np.min_scalar_type(width)), kind="stable"
        )
    ]
    symbols = symbols.take(candidates)
    context_widths = context_widths[candidates]
    scores = np.minimum(
        symbols.end - symbols.start, MIN_INFORMATIVE_WORDS
    ) << 8 | np.maximum(255 - context_widths, 0)
    sort_keys = (
        scores.astype(np.int64) << 52
        | symbols.name.view(np.int64) & 0xFFFFF << 32
        | np.arange(len(candidates))
    )
    # The best symbol in an n-word window has that whole window as its context, or is best in an (n - 1)-word subwindow.
    best_keys = np.zeros(len(word_hashes) + 1, np.int64)
    bounds = np.searchsorted(context_widths, np.arange(1, width + 2))
    for width_slice in map(slice, bounds, bounds[1:]):
        best_keys = np.maximum(best_keys[:-1], best_keys[1:])
        np.maximum.at(best_keys, symbols.low[width_slice], sort_keys[width_slice])
    anchor_indices = best_keys & 0xFFFFFFFF
    return symbols.name[anchor_indices], symbols.start[anchor_indices]
