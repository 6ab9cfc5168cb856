"""Parquet tables hash-partitioned by key, so that an update rewrites only the affected buckets.

Each update writes its buckets to new folders, and a manifest in the version folder (see ``storage.publish``) maps
every bucket to its current folder. Reading a version is therefore a plain scan, and an interrupted update leaves
the table unchanged.
"""

import json
import math
import uuid
from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch.session import create_small_dataframe
from cohortwatch.sources.storage import (
    FolderTracker,
    read_text_file,
    write_text_file,
    write_table,
)

BUCKET_ROWS_SETTING = "spark.cohortwatch.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 4
MAX_BUCKETS = 1 << 17
BUCKET = "bucket"


class BucketSubset(NamedTuple):
    """A subset of a table's buckets.

    ``rows`` holds the selected buckets' data, ``others`` maps each remaining bucket to its folder and row count,
    and ``buckets`` is the total bucket count.
    """

    rows: DataFrame
    others: dict[int, tuple[str, int]]
    buckets: int


def _compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    rows_per_bucket = int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    return min(max(math.ceil(row_count / rows_per_bucket), MIN_BUCKETS), MAX_BUCKETS)


class BucketedTable:
    """A table ``name`` under the output ``path``, bucketed by ``keys``. Each key's rows must fit in a single task.

    If ``kept`` is set, bucket folders written by this instance are deleted that many updates after being superseded.
    """

    def __init__(
        self,
        path: str,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        kept: int | None = None,
    ):
        self.path = path
        self.name = name
        self.schema = schema
        self.keys = list(keys)
        self.kept = kept
        self._own = FolderTracker()
        self._recent = deque(maxlen=kept or 1)

    def _bucket(self, num_buckets: int) -> Column:
        return (
            F.pmod(F.xxhash64(*self.keys), F.lit(num_buckets)).cast("int").alias(BUCKET)
        )

    def part(
        self, spark: SparkSession, version: str | None, keys_df: DataFrame | None = None
    ) -> BucketSubset:
        """Read the buckets of ``version`` that may contain the keys in ``keys_df``, or all buckets if it is omitted.

        If the required bucket count has at least doubled, return the whole table so that it can be rebucketed.
        """
        num_buckets, entries = (
            json.loads(read_text_file(spark, f"{version}/{self.name}.json"))
            if version
            else (MIN_BUCKETS, [])
        )
        manifest = {
            bucket: (folder, row_count) for bucket, folder, row_count in entries
        }
        target_num_buckets = _compute_bucket_count(
            spark, sum(row_count for _, row_count in manifest.values())
        )
        selected_buckets = set(manifest)
        if target_num_buckets >= 2 * num_buckets:
            num_buckets = target_num_buckets
        elif keys_df is not None and manifest:
            selected_buckets &= set(
                keys_df.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
            )
        paths = [
            f"{self.path}/{manifest.pop(bucket)[0]}"
            for bucket in sorted(selected_buckets)
        ]
        df = (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], self.schema)
        )
        return BucketSubset(df, manifest, num_buckets)

    def read(self, spark: SparkSession, version: str | None) -> DataFrame:
        """Read the full table at ``version``, or return an empty DataFrame if there is no version yet."""
        return self.part(spark, version).rows

    def create(self, df: DataFrame, expected_rows: int, version: str) -> None:
        """Write ``df`` as the full contents of a new table version."""
        self.replace(
            BucketSubset(df, {}, _compute_bucket_count(df.sparkSession, expected_rows)),
            df,
            version,
        )

    def replace(self, subset: BucketSubset, df: DataFrame, version: str) -> None:
        """Write a new version in which ``df`` replaces the rows in ``subset``."""
        self._store(
            subset,
            df.select("*", self._bucket(subset.buckets)).repartition(BUCKET),
            version,
        )

    def upsert(
        self,
        subset: BucketSubset,
        updates_df: DataFrame,
        merge_keys: Sequence[str],
        version: str,
        keep_condition: str = "true",
    ) -> None:
        """Upsert ``updates_df`` into ``subset`` on ``merge_keys`` in a single shuffle, and write a new version.

        Merged rows that do not satisfy the SQL predicate ``keep_condition`` are deleted.
        """
        combined_df = subset.rows.withColumn("_new", F.lit(False)).unionByName(
            updates_df.withColumn("_new", F.lit(True))
        )
        bucketed_df = combined_df.select("*", self._bucket(subset.buckets)).repartition(
            BUCKET
        )
        flagged_df = bucketed_df.withColumn(
            "_changed", F.max("_new").over(Window.partitionBy(BUCKET, *merge_keys))
        )
        self._store(
            subset,
            flagged_df.filter(f"_new = _changed AND ({keep_condition})").drop(
                "_new", "_changed"
            ),
            version,
        )

    def _store(
        self, subset: BucketSubset, bucketed_df: DataFrame, version: str
    ) -> None:
        spark = bucketed_df.sparkSession
        update_folder = f"{self.name}/{uuid.uuid4().hex}"
        row_counts = (
            write_table(bucketed_df, f"{self.path}/{update_folder}", [BUCKET])
            .groupBy(BUCKET)
            .count()
            .collect()
        )
        new_entries = {
            bucket: (f"{update_folder}/{BUCKET}={bucket}", row_count)
            for bucket, row_count in row_counts
        }
        entries = [
            (bucket, *entry)
            for bucket, entry in sorted((subset.others | new_entries).items())
        ]
        write_text_file(
            spark, f"{version}/{self.name}.json", json.dumps([subset.buckets, entries])
        )
        if self.kept:
            self._own.add(
                f"{self.path}/{update_folder}",
                *(f"{self.path}/{folder}" for folder, _ in new_entries.values()),
            )
            active_folders = {f"{self.path}/{folder}" for _, folder, _ in entries}
            self._recent.append(
                active_folders
                | {folder.rpartition("/")[0] for folder in active_folders}
            )
            self._own.remove_all_but(spark, set().union(*self._recent))
