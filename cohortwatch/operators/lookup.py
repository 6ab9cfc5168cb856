"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.numbers import fill_null
from cohortwatch.schema import RECORD_ID
from cohortwatch.session import shuffle_partitions, create_small_dataframe
from cohortwatch.sources.storage import materialize

BROADCAST_CONFIG_KEY = "spark.cohortwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16

# A hash join avoids sorting the records but cannot spill, so each lookup table partition must be small.
MAX_HASHED_BYTES_PER_TASK = 128 * 1024 * 1024

# Lookup table column holding the record count for each key.
WEIGHT_COLUMN = "records"


class TableSize(NamedTuple):
    """A conservative estimate of a lookup table's in-memory bytes, and the total record count across its keys."""

    memory: int
    records: int


def estimate_size(table: DataFrame) -> Column:
    """Return an aggregate that computes the ``TableSize`` fields for numeric, date and string columns."""
    string_lengths = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, data_type in table.dtypes
        if data_type == "string"
    ]
    row_bytes = " + ".join(
        [f"{BYTES_PER_FIELD * len(table.columns)}L", *string_lengths]
    )
    return F.expr(
        f"struct(coalesce(sum({row_bytes}), 0), coalesce(sum({WEIGHT_COLUMN}), 0))"
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, a ``WEIGHT_COLUMN`` and a size estimate."""

    table: DataFrame
    keys: Sequence[str]
    size: TableSize
    figures: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> "Lookup":
        """Create a lookup from a table that is cheap to rescan, computing its size and any extra ``aggregates``."""
        size, *values = table.agg(estimate_size(table), *aggregates.values()).first()
        return cls(table, list(keys), TableSize(*size), dict(zip(aggregates, values)))

    @classmethod
    def build(
        cls, table: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> "Lookup":
        """Materialize ``table`` and create a lookup from it."""
        return cls.of(materialize(table), keys, **aggregates)

    def join(
        self, records: DataFrame, row_key: str = RECORD_ID, recount: bool = False
    ) -> DataFrame:
        """Left join the table's value columns onto ``records``, with nulls for unmatched keys.

        The table is broadcast only if its estimated size allows. Otherwise both sides are shuffled, and records
        with a hot or null key are salted by their unique ``row_key``. Hot keys are detected from the table's weights.
        If those come from another dataset, set ``recount`` to recompute them from ``records`` (ignored for streams).
        """
        broadcast_threshold = int(
            records.sparkSession.conf.get(
                BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        table = self.table.drop(WEIGHT_COLUMN)
        if self.size.memory <= broadcast_threshold:
            joined = records.join(F.broadcast(table), list(self.keys), "left")
        else:
            key_counts = self
            if recount and not records.isStreaming:
                records = materialize(records)
                key_counts = Lookup.build(
                    records.groupBy(*self.keys).agg(F.count("*").alias(WEIGHT_COLUMN)),
                    self.keys,
                )
            joined = self._salted_join(
                records, table, row_key, F.broadcast(key_counts.hot_keys())
            )
        return joined.select(
            records["*"], *(name for name in table.columns if name not in self.keys)
        )

    def hot_keys(self) -> DataFrame:
        """Return the hash and salt bucket count of each key that exceeds a quarter of an average partition.

        This threshold guarantees fewer than four hot keys per shuffle partition.
        """
        spark = self.table.sparkSession
        records_per_bucket = self.size.records // (4 * shuffle_partitions(spark)) + 1
        hot_keys_df = self.table.filter(F.col(WEIGHT_COLUMN) > records_per_bucket)
        bucket_counts = hot_keys_df.select(
            F.xxhash64(*self.keys), F.ceil(F.col(WEIGHT_COLUMN) / records_per_bucket)
        ).collect()
        return create_small_dataframe(
            spark, dict(bucket_counts).items(), "_hash long, _slices long"
        )

    def _salted_join(
        self, records: DataFrame, table: DataFrame, row_key: str, hot_keys_df: DataFrame
    ) -> DataFrame:
        num_buckets = fill_null("_slices", 1)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = df.withColumn("_hash", F.xxhash64(*self.keys)).join(
                hot_keys_df, "_hash", "left"
            )
            return with_bucket_counts.withColumn("_salt", salt).select(
                df["*"], F.expr("_hash ^ _salt AS _slice")
            )

        has_null_key = reduce(or_, (F.col(key).isNull() for key in self.keys))
        row_hash = F.xxhash64(row_key)
        fits_in_memory = (
            self.size.memory
            <= MAX_HASHED_BYTES_PER_TASK * shuffle_partitions(records.sparkSession)
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        # The salted hash is the first join key, so sorting mostly compares one number instead of strings.
        return add_salt(
            records,
            F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_buckets)),
        ).join(
            add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1))).hint(
                strategy
            ),
            ["_slice", *self.keys],
            "left",
        )
