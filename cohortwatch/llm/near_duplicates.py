"""Near-duplicate detection using min-max hashing, with exact Jaccard verification of every edge.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates cost no more than one document.
2. Nodes that match on a signature band share an LSH bucket. Overlapping buckets are merged into *cells*, so each
   text is shuffled roughly once rather than once per band.
3. Each cell is compared in bounded-size *tiles*, which emit one edge per node rather than all pairs. Nearly all
   cells fit in one tile. Larger cells are hash-partitioned twice, which connects near-duplicate groups of any size.
4. In those large cells, only nodes outside the largest component are then compared with all others, block by block.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.llm.arrays import (
    to_arrow_binary,
    to_arrow_list,
    to_arrow_struct,
    lengths_to_offsets,
)
from cohortwatch.llm.components import connected_components
from cohortwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    get_hidden_columns,
    build_key_columns,
    restore_columns,
    hide_columns,
    apply_text_kernel,
)
from cohortwatch.llm.shingle_sets import JaccardVerifier, ShingleSets
from cohortwatch.llm.sparse_join import sparse_join, split_by_keys
from cohortwatch.sources.storage import materialize

# Fixed overhead added to each text's byte size, which caps the number of short texts per tile.
TEXT_OVERHEAD_BYTES = 1024
CELL_HOPS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band (a false negative) with a probability of about
    ``(1 - s ** (2 * permutations_per_band)) ** bands``. With the default bands that is 5e-6 at 0.8 and 6e-9 at 0.85.
    A tile holds one or two blocks of about ``block_bytes`` of text; the block size does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    permutations_per_band: int = 3
    block_bytes: int = 4 * 1024 * 1024


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's document key and unique row id, plus the size, digest and band keys of its shingle set."""

    def signature_kernel(texts: pa.Array) -> pa.StructArray:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        band_keys = shingle_sets.band_keys(
            similarity.bands, similarity.permutations_per_band
        )
        return to_arrow_struct(
            n_shingles=shingle_sets.sizes,
            digest=to_arrow_binary(
                shingle_sets.digests().tobytes(), 16 * np.arange(len(texts) + 1)
            ).cast(pa.binary()),
            bands=to_arrow_list(
                band_keys.ravel(),
                lengths_to_offsets((shingle_sets.sizes > 0) * similarity.bands),
            ),
        )

    keyed_docs = docs.select(
        "doc_id",
        "text",
        *build_key_columns(),
        (F.octet_length("text") + TEXT_OVERHEAD_BYTES).alias("weight"),
    )
    signatures = apply_text_kernel(
        keyed_docs,
        signature_kernel,
        "n_shingles long, digest binary, bands array<long>",
    )
    return materialize(
        signatures.drop("text").withColumn("number", F.monotonically_increasing_id())
    )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, using the document with the smallest key."""
    first_doc = F.min(
        F.struct(
            *DOC_KEY_COLUMNS, F.col("number").alias("node"), "doc_id", "weight", "bands"
        )
    ).alias("first")
    return materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return (``node``, ``cell``) assignments such that all nodes in an LSH bucket share at least one cell.

    Each bucket starts with its smallest node id as its cell id, then moves to the smallest cell containing that node.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("cell"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        sparse_join(node_bands, materialize(buckets), ["band"])
        .select("node", "cell")
        .distinct()
    )
    parent_cells = materialize(
        members.groupBy("node").agg(F.min("cell")).toDF("cell", "lead")
    )
    for _ in range(CELL_HOPS):
        members = members.join(parent_cells, "cell").select(
            "node", F.col("lead").alias("cell")
        )
    return members.distinct()


def _with_texts(members: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    member_keys = materialize(
        members.join(nodes.select("node", "weight", *DOC_KEY_COLUMNS), "node")
    )
    member_texts = sparse_join(
        docs.select(*build_key_columns(), "text"), member_keys, DOC_KEY_COLUMNS
    ).drop(*DOC_KEY_COLUMNS)
    return materialize(member_texts.dropDuplicates(["cell", "node"]))


def _verify_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare blocks ``low`` and ``high`` in each tile and return edges connecting the labels of similar texts."""
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels, block, low, high = (
            tile[name].to_numpy() for name in ("label", "block", "low", "high")
        )
        shingle_sets = ShingleSets.of(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        merged_labels = JaccardVerifier(shingle_sets, threshold).connect(
            labels, block == low, block == high
        )
        return pa.table(
            {
                "node": labels[merged_labels != labels],
                "component": merged_labels[merged_labels != labels],
            }
        )

    grouped = tiles.select("cell", "low", "high", "block", "label", "text").groupBy(
        "cell", "low", "high"
    )
    return grouped.applyInArrow(verify_tile, "node long, component long")


def _count_blocks(size_bytes: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(size_bytes / similarity.block_bytes)


def _build_initial_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Build one tile per small cell, and split large cells with two independent hashes so their tiles overlap."""
    salts = F.when(F.col("blocks").isNull(), F.lit([0])).otherwise(F.lit([0, 1]))
    salted = members.join(large_cells, "cell", "left").withColumn(
        "deal", F.explode(salts)
    )
    block = 2 * F.pmod(
        F.xxhash64("node", "deal"), F.coalesce("blocks", F.lit(1))
    ) + F.col("deal")
    return salted.withColumns(
        {"block": block, "low": block, "high": block, "label": F.col("node")}
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each node outside its cell's largest component with every other node in the cell."""
    labelled = members.join(components, "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    component_sizes = labelled.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_sizes.groupBy("cell").agg(
        F.max(F.struct("weight", "label"))["label"].alias("largest"),
        _count_blocks(F.max("weight"), similarity).alias("inner"),
        _count_blocks(F.sum("weight") - F.max("weight"), similarity).alias("outer"),
    )
    in_largest = F.col("label") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_inner, n_outer = F.col("inner"), F.col("outer")
    block_pairs = labelled.join(materialize(layout.filter(n_outer > 0)), "cell").select(
        *("cell", "label", "text"),
        F.when(in_largest, n_outer + F.pmod(node_hash, n_inner))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("other"),
    )
    return block_pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the verified similarity graph."""
    members = _with_texts(_assign_cells(nodes), nodes, docs)
    cells = members.groupBy("cell").agg(
        _count_blocks(F.sum("weight"), similarity).alias("blocks")
    )
    large_cells = materialize(cells.filter("blocks > 2"))
    components = connected_components(
        _verify_candidate_pairs(_build_initial_tiles(members, large_cells), similarity)
    )
    if large_cells.count():
        remaining_tiles = _build_remaining_tiles(
            members.join(large_cells, "cell", "left_semi"), components, similarity
        )
        components = connected_components(
            components.union(_verify_candidate_pairs(remaining_tiles, similarity))
        )
    return components


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, key, ``n_shingles`` and ``leader`` (key and id of its group's first document)."""
    signatures = _compute_signatures(docs, similarity)
    nodes = _deduplicate_signatures(signatures)
    doc_ref = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    labelled = nodes.join(
        _find_duplicate_components(docs, nodes, similarity), "node", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    representatives = materialize(
        labelled.groupBy("component").agg(F.min(doc_ref).alias("leader"))
    )
    assignments = signatures.join(
        labelled.join(representatives, "component").select("digest", "leader"),
        "digest",
        "left",
    )
    return assignments.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.coalesce("leader", doc_ref).alias("leader"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Shingles are distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased; a shorter text is a
    single shingle. Documents are linked if their Jaccard similarity is at least the threshold. ``component_id`` is
    the smallest id in the connected component, and ``kept`` is true where it equals ``doc_id``. Texts without words
    match nothing. Documents with null ids still link others; a component with only null ids has a null id.
    """
    assignments = _with_representatives(docs, similarity).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, the first document, per near-duplicate group, preserving the input columns.

    Ties between rows with the same id and text are broken by the remaining columns. Representatives that occur only
    once, which make up most of a corpus, skip the shuffle whenever ``split_by_keys`` can separate them.
    """
    is_duplicate = F.expr(
        "bool_or((rank, variant) != (leader.rank, leader.variant)) AS follows"
    )
    key_stats = (
        _with_representatives(docs, similarity)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(is_duplicate, F.count("*").alias("copies"))
    )
    duplicate_keys = materialize(key_stats.filter("follows OR copies > 1"))
    candidates, passthrough = split_by_keys(
        hide_columns(docs, *build_key_columns()), duplicate_keys, DOC_KEY_COLUMNS
    )
    tiebreaker = F.to_json(
        F.struct(
            *(
                alias
                for alias, name in get_hidden_columns(candidates).items()
                if name != "text"
            )
        )
    )
    deduplicated = candidates.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(tiebreaker)),
    ).filter("place = 1")
    return restore_columns(passthrough).union(
        restore_columns(
            deduplicated.join(
                duplicate_keys.filter("follows"), DOC_KEY_COLUMNS, "left_anti"
            )
        )
    )
