"""Distributed connected components using star contraction (based on Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.sources.storage import materialize

CONTRACTION_BATCH_BYTES = 16 * 1024 * 1024


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite edges so each node points directly to the smallest node in its component, preserving connectivity."""
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks).unique().sort()
    )
    roots = find_local_components(
        len(nodes),
        *(pc.index_in(edges[col], nodes).to_numpy() for col in ("node", "parent")),
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    moved = np.full(len(children), bool(pc.any(edges["moved"]).as_py()))
    return pa.record_batch(
        {
            "node": nodes.take(children),
            "parent": nodes.take(roots[children]),
            "moved": moved,
        }
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in size-bounded chunks to reduce iterations and deduplicate edges."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffer)
            >= CONTRACTION_BATCH_BYTES
        ):
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, identified by the component's smallest node (the root).

    ``pairs_df`` is an edge list with two numeric or string columns; edges with a null endpoint are ignored. Every
    edge points to its smaller endpoint. Each iteration repoints a node to the parent of its minimum parent, and
    attaches its other parents to that minimum parent. The only per-node aggregation is a minimum, and the joins
    read materialised tables whose skewed keys Spark can split, so high-degree nodes do not create oversized tasks.
    The edge count never increases.
    """
    src, dst = (pairs_df[name] for name in pairs_df.columns)
    edges_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("parent"),
        F.lit(True).alias("moved"),
    )
    schema = edges_df.schema.toNullable()
    edges_df = materialize(edges_df.mapInArrow(_contract_edges, schema))
    while True:
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("component"))
        )
        grandparents_df = min_parents_df.select(
            F.col("node").alias("parent"), F.col("component").alias("grandparent")
        )
        is_min_parent = F.col("parent") == F.col("component")
        updated_edges_df = (
            edges_df.join(min_parents_df, "node")
            .join(grandparents_df, "parent", "left")
            .select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce(
                    F.when(is_min_parent, F.col("grandparent")), "component"
                ).alias("parent"),
                (~is_min_parent | F.col("grandparent").isNotNull()).alias("moved"),
            )
        )
        edges_df = materialize(updated_edges_df.mapInArrow(_contract_edges, schema))
        if not edges_df.filter("moved").count():
            return min_parents_df
