"""Batch scoring with a stored ensemble of decision trees.

Each feature's thresholds split its range into bins, and a leaf is represented by the bins that it accepts per
feature. A row's leaves are found for all trees at once by intersecting one bitset per feature
(Lucchese et al., "QuickScorer", 2015), which is much cheaper than traversing the trees.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import iand

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import sigmoid
from cohortwatch.models.batches import Sums, map_rows, pack_blocks, tree_aggregate
from cohortwatch.schema import LABEL
from cohortwatch.session import create_small_dataframe

# Every task gets a copy of the model, so its size is checked on loading.
MAX_TREES = 1_000
MAX_NODES_PER_TREE = 511
MAX_TABLE_BYTES = 512 * 1024 * 1024

WORD_BITS = 64
WORDS_PER_STEP = 16_384

# A serialized tree: a list of nodes, root first, each with the fields of ``schema.TREE_NODE``.
Nodes = list[dict]

# Each feature's thresholds in ascending order, followed by NaN to give missing values a separate bin.
BinEdges = Sequence[np.ndarray]


@dataclass(frozen=True)
class Leaf:
    """A leaf's node index, its value, and a mask of accepted bins for each feature slot on its decision path."""

    place: int
    value: float
    accepts: dict[int, np.ndarray]


def compute_bin_indices(bin_edges: BinEdges, matrix: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, one row per feature. Missing values go in the feature's last bin."""
    return np.stack(
        [
            np.searchsorted(edges, column, side="right")
            for edges, column in zip(bin_edges, matrix.T)
        ]
    )


def check_table_size(size_bytes: int) -> None:
    """Raise ``ValueError`` if a model's lookup tables would be too large to send to every executor."""
    if size_bytes > MAX_TABLE_BYTES:
        raise ValueError(
            f"The model's lookup tables need {size_bytes} bytes; the limit is {MAX_TABLE_BYTES}."
        )


def collect_nodes(trees_df: DataFrame) -> list[Nodes]:
    """Collect the node lists from a table of ``tree_id`` and ``nodes``, in boosting order."""
    bounded_nodes = F.when(F.size("nodes") <= MAX_NODES_PER_TREE, F.col("nodes")).alias(
        "nodes"
    )
    trees = (
        trees_df.orderBy("tree_id")
        .limit(MAX_TREES + 1)
        .select(bounded_nodes)
        .toArrow()["nodes"]
        .to_pylist()
    )
    if len(trees) > MAX_TREES or None in trees:
        raise ValueError(
            f"A model may have {MAX_TREES} trees of {MAX_NODES_PER_TREE} nodes at most."
        )
    return trees


def extract_leaves(
    nodes: Nodes, features: Sequence[str], bin_edges: BinEdges
) -> list[Leaf]:
    """Return a tree's leaves from left to right. ``bin_edges`` must include all of its thresholds."""
    leaves, stack = [], [(0, {})]
    while stack:
        node_idx, bin_masks = stack.pop()
        node = nodes[node_idx]
        if node["feature_name"] is None:
            leaves.append(Leaf(node_idx, node["leaf_value"], bin_masks))
            continue
        slot = features.index(node["feature_name"])
        left_mask = np.concatenate(
            [
                bin_edges[slot] <= node["threshold"],
                [node["if_missing"] == node["if_below"]],
            ]
        )
        for child, mask in (
            (node["if_not_below"], ~left_mask),
            (node["if_below"], left_mask),
        ):
            stack.append(
                (
                    child,
                    bin_masks
                    | {slot: mask & bin_masks[slot] if slot in bin_masks else mask},
                )
            )
    return leaves


@dataclass(frozen=True)
class LeafIndex:
    """A bitset index of leaves, packed into words that each hold up to 64 leaves of one tree.

    ``reach`` holds, per feature, bin and word, the bitmask of leaves that accept the bin. ``values`` holds each
    word's leaf values, plus a trailing zero for rows whose leaf is in another word of the same tree.
    """

    reach: Sequence[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Sequence[Leaf]], bin_edges: BinEdges) -> "LeafIndex":
        """Build an index of the leaves of ``trees``, in tree order."""
        words = [word for leaves in trees for word in batched(leaves, WORD_BITS)]
        check_table_size(8 * len(words) * sum(len(edges) + 1 for edges in bin_edges))
        full_masks = np.array([2 ** len(word) - 1 for word in words], dtype=np.uint64)
        leaf_masks = [np.tile(full_masks, (len(edges) + 1, 1)) for edges in bin_edges]
        values = np.zeros((len(words), WORD_BITS + 1))
        for word_idx, word in enumerate(words):
            values[word_idx, : len(word)] = [leaf.value for leaf in word]
            for slot in {slot for leaf in word for slot in leaf.accepts}:
                bin_masks = {
                    1 << bit: leaf.accepts[slot]
                    for bit, leaf in enumerate(word)
                    if slot in leaf.accepts
                }
                leaf_masks[slot][:, word_idx] -= np.array(
                    list(bin_masks), dtype=np.uint64
                ) @ ~np.array(list(bin_masks.values()))
        return cls(leaf_masks, values)

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the exit leaf index per row and word, processing rows in chunks that fit the CPU cache."""
        chunks = np.array_split(
            bins, bins.shape[1] * len(self.values) // WORDS_PER_STEP + 1, axis=1
        )
        words = (
            reduce(
                iand, (masks.take(idx, axis=0) for masks, idx in zip(self.reach, chunk))
            )
            for chunk in chunks
        )
        return np.concatenate([np.bitwise_count(word - 1) for word in words])

    def values_at(self, leaf_indices: np.ndarray) -> np.ndarray:
        """Look up the leaf values for indices returned by ``reached``."""
        return self.values.take(
            leaf_indices + np.arange(0, self.values.size, WORD_BITS + 1)
        )

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values, accumulated in tree order."""
        return sum(
            values.take(leaves)
            for values, leaves in zip(self.values, self.reached(bins).T)
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees whose leaf values sum to a margin in log-odds."""

    features: Sequence[str]
    cuts: BinEdges
    trees: Sequence[Sequence[Leaf]]

    @classmethod
    def from_nodes(
        cls, trees: Sequence[Nodes], features: Sequence[str]
    ) -> "TreeEnsemble":
        """Build an ensemble from each tree's node list. ``features`` defines the input column order."""
        if not trees:
            raise ValueError("The stored model has no trees.")
        thresholds = {name: set() for name in features}
        for split in (
            node
            for nodes in trees
            for node in nodes
            if node["feature_name"] is not None
        ):
            if split["feature_name"] not in thresholds:
                raise ValueError(
                    f"The model tests {split['feature_name']}, which the stored features lack."
                )
            thresholds[split["feature_name"]].add(split["threshold"])
        bin_edges = [
            np.array([*sorted(values), np.nan]) for values in thresholds.values()
        ]
        return cls(
            list(features),
            bin_edges,
            [extract_leaves(nodes, features, bin_edges) for nodes in trees],
        )

    @property
    def index(self) -> LeafIndex:
        """The lookup tables used to find a row's leaves."""
        return LeafIndex.of(self.trees, self.cuts)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``probability`` to rows of scaled features, without a shuffle."""
        bin_edges, index = self.cuts, self.index
        margin = map_rows(
            lambda matrix: index.margins(compute_bin_indices(bin_edges, matrix)),
            self.features,
        )
        return df.withColumn("margin", margin).withColumn(
            "probability", sigmoid(F.col("margin"))
        )

    def learning_curve(self, labelled_df: DataFrame) -> DataFrame:
        """Compute log loss and accuracy after each boosting round, in a single pass over the labelled rows."""
        bin_edges, index = self.cuts, self.index
        last_word_indices = (
            np.cumsum([math.ceil(len(leaves) / WORD_BITS) for leaves in self.trees]) - 1
        )

        def sum_metrics(matrices: Iterator[np.ndarray]) -> Sums:
            count = 0
            loss = np.zeros(len(last_word_indices))
            correct = np.zeros(len(last_word_indices))
            for matrix in matrices:
                values = index.values_at(
                    index.reached(compute_bin_indices(bin_edges, matrix[:, 1:]))
                )
                margins = values.cumsum(axis=1)[:, last_word_indices]
                is_positive = matrix[:, :1] == 1
                count += len(matrix)
                loss += np.logaddexp(0, np.where(is_positive, -margins, margins)).sum(
                    axis=0
                )
                correct += ((margins > 0) == is_positive).sum(axis=0)
            return count, loss, correct

        count, losses, correct_counts = tree_aggregate(
            pack_blocks(labelled_df.select(LABEL, *self.features)), sum_metrics
        )
        per_round = enumerate(zip(losses.tolist(), correct_counts.tolist()), start=1)
        curve = [
            (rounds, count, loss / count, correct / count)
            for rounds, (loss, correct) in per_round
            if count
        ]
        return create_small_dataframe(
            labelled_df.sparkSession,
            curve,
            "rounds int, cases long, log_loss double, accuracy double",
        )
