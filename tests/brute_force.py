"""Brute-force reference implementations of the models, written directly from their definitions."""

from math import comb

import numpy as np


def tree_values(trees, features, matrix):
    """Return the leaf value for each row and tree, using recursive traversal."""

    def traverse(nodes, node):
        if node["feature_name"] is None:
            return np.full(len(matrix), node["leaf_value"])
        values = matrix[:, features.index(node["feature_name"])]
        below_mask = np.where(
            np.isnan(values),
            node["if_missing"] == node["if_below"],
            values < node["threshold"],
        )
        return np.where(
            below_mask,
            traverse(nodes, nodes[node["if_below"]]),
            traverse(nodes, nodes[node["if_not_below"]]),
        )

    return np.column_stack([traverse(nodes, nodes[0]) for nodes in trees])


def shapley_values(trees, features, row, background):
    """Compute one row's exact Shapley values by evaluating every coalition of the features used in splits."""
    split_features = sorted(
        {
            features.index(node["feature_name"])
            for nodes in trees
            for node in nodes
            if node["feature_name"]
        }
    )
    coalitions = np.zeros((2 ** len(split_features), len(features)), dtype=bool)
    coalitions[:, split_features] = (
        np.arange(len(coalitions))[:, None] >> np.arange(len(split_features)) & 1
    )
    masked_inputs = np.where(coalitions[:, None, :], row, background).reshape(
        -1, len(features)
    )
    coalition_values = (
        tree_values(trees, features, masked_inputs)
        .sum(axis=1)
        .reshape(len(coalitions), -1)
        .mean(axis=1)
    )
    values = np.zeros(len(features))
    for bit, feature_index in enumerate(split_features):
        for coalition in (
            bitmask for bitmask in range(len(coalitions)) if not bitmask >> bit & 1
        ):
            inverse_weight = len(split_features) * comb(
                len(split_features) - 1, coalition.bit_count()
            )
            values[feature_index] += (
                coalition_values[coalition | 1 << bit] - coalition_values[coalition]
            ) / inverse_weight
    return values


def random_tree(rng, features, max_depth, stop=0.15):
    """Generate a random tree with coarse thresholds, to cover threshold ties and repeated features on a path."""
    nodes = []

    def build_subtree(remaining_depth):
        node_id, node = len(nodes), {"feature_name": None}
        nodes.append(node)
        if remaining_depth and rng.random() >= stop:
            node |= {
                "feature_name": rng.choice(features),
                "threshold": rng.randint(-2, 2) / 2,
            }
            node |= {
                "if_below": build_subtree(remaining_depth - 1),
                "if_not_below": build_subtree(remaining_depth - 1),
            }
            node["if_missing"] = node[rng.choice(["if_below", "if_not_below"])]
        else:
            node["leaf_value"] = rng.gauss(0, 1)
        return node_id

    build_subtree(max_depth)
    return nodes


def logistic_loss(weights, matrix, labels):
    """Return the summed log loss plus an L2 penalty. The last weight is the unpenalised intercept."""
    margins = matrix @ weights[:-1] + weights[-1]
    return (
        np.sum(np.logaddexp(0, margins) - labels * margins)
        + weights[:-1] @ weights[:-1] / 2
    )


def logistic_weights(matrix, labels):
    """Minimise ``logistic_loss`` iteratively, using a fixed upper bound on the Hessian to guarantee descent."""
    design_matrix = np.column_stack([matrix, np.ones(len(matrix))])
    penalty = np.append(np.ones(matrix.shape[1]), 0)
    inverse_hessian_bound = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + np.diag(penalty)
    )
    weights = np.zeros(len(penalty))
    for _ in range(3000):
        weights -= inverse_hessian_bound @ (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            + penalty * weights
        )
    return weights


def newton_step(labels, margins):
    """Return the regularised Newton step, its gain and the Hessian sum for the rows in one leaf."""
    probabilities = 1 / (1 + np.exp(-margins))
    gradient = np.sum(probabilities - labels)
    hessian = np.sum(probabilities * (1 - probabilities))
    return -gradient / (hessian + 1), gradient**2 / (hessian + 1), hessian


def boosted_margins(matrix, labels, rounds, learning_rate, max_depth):
    """Return the margins from second-order gradient boosting with an exhaustive split search."""
    margins = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))

    def fit_subtree(row_mask, remaining_depth):
        step, best_gain, _ = newton_step(labels[row_mask], margins[row_mask])
        best_split = None
        for below_mask in (
            (
                values < threshold
                for values in matrix.T
                for threshold in np.unique(values)
            )
            if remaining_depth
            else ()
        ):
            child_masks = row_mask & below_mask, row_mask & ~below_mask
            _, gains, hessians = zip(
                *(newton_step(labels[mask], margins[mask]) for mask in child_masks)
            )
            if min(hessians) >= 1 and sum(gains) > best_gain + 1e-6:
                best_split, best_gain = child_masks, sum(gains)
        return (
            sum(fit_subtree(mask, remaining_depth - 1) for mask in best_split)
            if best_split
            else row_mask * learning_rate * step
        )

    for _ in range(rounds):
        margins = margins + fit_subtree(np.ones(len(labels), dtype=bool), max_depth)
    return margins
