"""Conversion of numeric rows between Spark partitions and NumPy, one Arrow batch at a time."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import add, itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

MAX_COLLECTED_SUMS = 32
MAX_COLLECTED_BYTES = 1 << 18
MAX_SUMS_PER_TASK = 256
BLOCK = "_block"

# Additive aggregates over rows: scalars and fixed-shape arrays.
Sums = tuple[float | np.ndarray, ...]
Summarise = Callable[[Iterator[Any]], Sums]


class Aggregator(NamedTuple):
    """A two-step aggregation: ``summarise`` reduces blocks to sums; ``decide`` maps their total to a small result."""

    summarise: Summarise
    decide: Callable[[Sums], tuple]


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns],
        axis=1,
        dtype=np.float64,
    )


def _to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a column of doubles, or a matrix to a column of arrays."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def map_rows(
    func: Callable[[np.ndarray], np.ndarray],
    input_cols: Sequence[str],
    returns_array: bool = False,
) -> Column:
    """Apply ``func`` to the matrix of ``input_cols``, returning a double per row, or an array if ``returns_array``."""

    def run(*columns: pa.Array) -> pa.Array:
        return _to_arrow(func(to_matrix(columns)))

    udf = F.arrow_udf(run, ArrayType(DoubleType()) if returns_array else DoubleType())
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return udf.asNondeterministic()(*input_cols)


def _serialize_block(value: Any) -> pa.RecordBatch:
    return pa.record_batch([[pickle.dumps(value)]], [BLOCK])


def _deserialize_blocks(pickled_df: DataFrame) -> RDD:
    return pickled_df.rdd.map(lambda row: pickle.loads(row[BLOCK]))


def pack_blocks(
    df: DataFrame, transform: Callable[[np.ndarray], Any] = np.asarray
) -> RDD:
    """Pack numeric rows into NumPy blocks for iterative training, applying ``transform`` to each Arrow batch.

    A pass over cached blocks skips query planning and conversion, which dominate the cost of a short pass.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_block(transform(to_matrix(batch.columns))) for batch in batches
        )

    return _deserialize_blocks(df.mapInArrow(pack_batches, f"{BLOCK} binary"))


def pack_shards(df: DataFrame, shard: str, order_col: str, partitions: int) -> RDD:
    """Pack the remaining columns into one matrix per ``shard`` value, with rows sorted by ``order_col``."""

    def pack_group(group: pa.Table) -> pa.Table:
        matrix = to_matrix(
            group.sort_by(order_col).drop_columns([shard, order_col]).columns
        )
        return pa.Table.from_batches([_serialize_block(matrix)])

    return _deserialize_blocks(
        df.repartitionById(partitions, shard)
        .groupBy(shard)
        .applyInArrow(pack_group, f"{BLOCK} binary")
    )


def deal(blocks: RDD, partitions: int) -> RDD:
    """Repartition blocks round-robin, in a deterministic order that does not depend on shuffle arrival order."""

    def key_by_position(
        partition_id: int, partition: Iterable[Any]
    ) -> Iterator[tuple[tuple[int, int], Any]]:
        return (
            ((partition_id, position), block)
            for position, block in enumerate(partition)
        )

    def sort_blocks(partition: Iterable[tuple[tuple[int, int], Any]]) -> Iterator[Any]:
        return (block for _, block in sorted(partition, key=itemgetter(0)))

    return (
        blocks.mapPartitionsWithIndex(key_by_position)
        .partitionBy(partitions, sum)
        .mapPartitions(sort_blocks)
    )


def add_sums(left: Sums, right: Sums) -> Sums:
    """Add two tuples of sums element-wise."""
    return tuple(map(add, left, right))


def _add_in_order(numbered: Iterable[tuple[int, Sums]]) -> list[Sums]:
    sorted_sums = [sums for _, sums in sorted(numbered, key=itemgetter(0))]
    return [reduce(add_sums, sorted_sums)] if sorted_sums else []


def _reduce_to_partitions(sums: RDD, partitions: int) -> RDD:
    keyed = sums.mapPartitionsWithIndex(
        lambda idx, partition: ((idx % partitions, (idx, x)) for x in partition)
    )
    return keyed.partitionBy(partitions, int).values().mapPartitions(_add_in_order)


def tree_aggregate(blocks: RDD, aggregator: Summarise | Aggregator) -> tuple:
    """Compute partial sums for each partition, which may be empty, and merge them.

    A tree reduction limits each task and the driver to a few hundred partial sums. The merge order is fixed, so
    floating-point rounding does not depend on task completion order. If the partial sums together exceed
    ``MAX_COLLECTED_BYTES``, an executor runs the final merge too, so the driver receives only the total.

    With an ``Aggregator``, return its finalized result instead of the total, computed where the final merge runs.
    """
    to_sums, finalize = (
        aggregator if isinstance(aggregator, Aggregator) else (aggregator, tuple)
    )
    zero_value = to_sums(iter(()))
    sums = blocks.mapPartitions(lambda partition: [to_sums(partition)])
    partitions = blocks.getNumPartitions()
    while partitions > MAX_COLLECTED_SUMS:
        partitions = max(
            math.isqrt(partitions), math.ceil(partitions / MAX_SUMS_PER_TASK)
        )
        sums = _reduce_to_partitions(sums, partitions)
    if partitions != 1:
        if (
            partitions * sum(np.asarray(value).nbytes for value in zero_value)
            <= MAX_COLLECTED_BYTES
        ):
            return finalize(reduce(add_sums, sums.collect(), zero_value))
        sums = _reduce_to_partitions(sums, 1)
    (result,) = sums.map(finalize).collect()
    return result
