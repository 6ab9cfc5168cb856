"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, lower=False):
    return re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def alphanumeric_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def shingles(sequence, width):
    return set(windows(sequence, min(width, len(sequence)))) if sequence else set()


def quality_measures(text):
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 8))
    repeated_positions = {
        start + k
        for start, ngram in enumerate(windows(tokens, 8))
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def remove_duplicate_spans(texts, width):
    """Return each text's words after removing duplicate spans. ``texts`` must be ordered by document ID."""
    seen_ngrams, deduplicated = set(), []
    for tokens in map(words, texts):
        duplicate_positions = set()
        for start, ngram in enumerate(windows(tokens, width)):
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + width))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                token
                for position, token in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}


def near_duplicate_groups(texts_by_id, threshold):
    """Map each document ID to its distinct shingle count and the smallest ID in its near-duplicate group."""
    shingle_sets = {
        doc_id: shingles(words(text, lower=True), 5)
        for doc_id, text in texts_by_id.items()
    }

    def is_near_duplicate(left, right):
        intersection_size = len(left & right)
        return intersection_size > 0 and intersection_size >= Fraction(threshold) * (
            len(left) + len(right) - intersection_size
        )

    group_ids = connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), group_ids[doc_id])
        for doc_id in shingle_sets
    }


def build_benchmark_ngram_index(items, width=13):
    ngram_index = {}
    for item_id, text in items:
        for ngram in shingles(alphanumeric_words(text), width):
            ngram_index.setdefault(ngram, set()).add(item_id)
    return ngram_index


def contamination(text, ngram_index):
    """Return a text's word count, its matched word positions and the sorted IDs of the matching benchmark items."""
    tokens, matched_positions, item_ids = alphanumeric_words(text), set(), set()
    for width in set(map(len, ngram_index)):
        for start, ngram in enumerate(windows(tokens, width)):
            if ngram in ngram_index:
                matched_positions.update(range(start, start + width))
                item_ids |= ngram_index[ngram]
    return (
        len(tokens),
        matched_positions,
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


def word_baseline(training_texts, texts):
    """Yield (tokens, in-vocabulary tokens, training tokens, add-one unigram log10 probability) for each text."""
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total()
    for text in texts:
        frequencies = [counts[token] for token in [*words(text, lower=True), None]]
        log_prob = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield len(frequencies), sum(count > 0 for count in frequencies), total, log_prob


def mix_targets(sizes, weights, total_share, max_rate):
    """Compute each source's target size, capping and redistributing until no source exceeds its limit."""
    targets, uncapped_weights, remaining_budget = (
        {},
        dict(weights),
        Fraction(total_share) * sum(sizes.values()),
    )
    while uncapped_weights:
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source, allocation in allocations.items()
            if allocation > max_rate * sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = max_rate * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]
    return targets
