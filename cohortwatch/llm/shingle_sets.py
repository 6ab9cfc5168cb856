"""Word shingle sets for batches of texts, with min-max hash signatures and exact Jaccard verification."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import (
    is_run_start,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    hash_uint64,
)
from cohortwatch.llm.words import RunHasher, Words, chunks

PARITY_BITS_PER_SHINGLE = 3
ROWS_PER_BATCH = 256


class ShingleSets(NamedTuple):
    """Sets of distinct 64-bit shingle hashes, where set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        values, sizes = [], []
        for rows in chunks(texts):
            words = Words(texts[rows], lower=True)
            starts, lengths, counts = words.shingles(width)
            hashes = RunHasher(words.hashes())(starts, lengths)
            offsets = lengths_to_offsets(counts)
            for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
                hashes[start:end].sort()
            distinct_mask = is_run_start(hashes, list_parent_indices(counts))
            values.append(hashes[distinct_mask])
            sizes.append(list_sums(distinct_mask, offsets))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set as two 64-bit integers."""
        lanes = self.values, hash_uint64(self.values)
        return np.column_stack(
            [list_sums(lane, self.offsets, np.uint64) for lane in lanes]
        )

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return the minimum and maximum hash of each non-empty set under each permutation (Ji et al. 2013).

        Each value matches between two sets with probability equal to their Jaccard similarity, so one permutation
        yields two samples, drawn without replacement.
        """
        starts = self.offsets[:-1][self.sizes > 0]
        values = (self.values >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((n_permutations, 2, len(starts)), np.uint32)
        odd_multipliers = hash_uint64(
            np.arange(n_permutations, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        for multiplier, (min_hashes, max_hashes) in zip(odd_multipliers, signatures):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        return signatures.reshape(2 * n_permutations, len(starts)).T

    def band_keys(self, bands: int, permutations_per_band: int) -> np.ndarray:
        """Return a 64-bit hash of each LSH signature band for each non-empty set."""
        signatures = self.signatures(bands * permutations_per_band).reshape(
            -1, bands, 2 * permutations_per_band
        )
        keys = hash_uint64(np.arange(bands, dtype=np.uint64))
        for samples in np.moveaxis(signatures, 2, 0):
            keys = hash_uint64(keys ^ samples)
        return keys.view(np.int64)


class JaccardVerifier:
    """Exact Jaccard similarity checks between the shingle sets in one bounded-size tile."""

    def __init__(self, shingle_sets: ShingleSets, threshold: Fraction):
        self._offsets = shingle_sets.offsets
        self._sizes = shingle_sets.sizes
        self._threshold = threshold
        _, self._shingles, doc_frequencies = np.unique(
            shingle_sets.values, return_inverse=True, return_counts=True
        )
        self._marks = np.zeros(len(doc_frequencies), bool)
        shared_counts = list_sums(
            doc_frequencies[self._shingles] > 1, shingle_sets.offsets
        )
        # Prune sets that share too few shingles with the rest of the tile to reach the threshold.
        self._hopeful = (
            shared_counts * threshold.denominator >= self._sizes * threshold.numerator
        )

    def _members(self, set_indices: np.ndarray) -> np.ndarray:
        return self._shingles[
            concat_ranges(self._offsets[set_indices], self._sizes[set_indices])
        ]

    def _parities(self, set_indices: np.ndarray, n_bits: int) -> np.ndarray:
        """Return a +1/-1 parity sketch per set. Hamming distance is a lower bound on the symmetric difference size."""
        counts = np.zeros(len(set_indices) * n_bits, np.uint8)
        np.add.at(
            counts,
            list_parent_indices(self._sizes[set_indices]) * n_bits
            + self._members(set_indices) % n_bits,
            np.uint8(1),
        )
        return (
            (1 - 2 * (counts & 1).view(np.int8))
            .astype(np.float32)
            .reshape(len(set_indices), n_bits)
        )

    def _similar(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self._shingles[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        self._marks[query_shingles] = True
        intersection_sizes = list_sums(
            self._marks[self._members(candidates)],
            lengths_to_offsets(self._sizes[candidates]),
        )
        self._marks[query_shingles] = False
        union_sizes = len(query_shingles) + self._sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        ]

    def connect(
        self, labels: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Merge the ``labels`` of similar sets across the ``left`` and ``right`` masks, keeping the smallest label.

        Sets that already share a label are not compared.
        """
        labels = labels.copy()
        left = np.flatnonzero(left & self._hopeful)
        right = np.flatnonzero(right & self._hopeful)
        if not len(left) or not len(right):
            return labels
        n_bits = min(
            PARITY_BITS_PER_SHINGLE * int(self._sizes[self._hopeful].mean()), 1 << 22
        )
        right_parities = self._parities(right, n_bits).T
        max_diff_ratio = float((1 - self._threshold) / (1 + self._threshold))
        for rows in np.array_split(left, len(left) // ROWS_PER_BATCH + 1):
            hamming_distances = (
                n_bits - self._parities(rows, n_bits) @ right_parities
            ) / 2
            candidate_masks = (
                hamming_distances
                <= max_diff_ratio * (self._sizes[rows, None] + self._sizes[right]) + 0.5
            )
            for query_index, mask in zip(rows, candidate_masks):
                candidates = right[mask]
                candidates = candidates[labels[candidates] != labels[query_index]]
                if len(candidates) and len(
                    matches := self._similar(query_index, candidates)
                ):
                    labels_to_merge = np.append(labels[matches], labels[query_index])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels
