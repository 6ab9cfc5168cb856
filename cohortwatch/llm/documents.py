"""Shared helpers for the corpus operators: building document keys and adding computed columns."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwatch.llm.words import CHUNK_BYTES, chunks
from cohortwatch.session import with_isolated_session
from cohortwatch.sources.storage import create_scratch_folder

DOC_KEY_COLUMNS = ["rank", "variant"]
MAX_RANK = 2**63 - 1
HIDDEN_PREFIX = "_own_"
SMALL_BATCH_BYTES = 1 << 23


def build_key_columns() -> list[Column]:
    """Build the two non-null ``DOC_KEY_COLUMNS`` that identify and order documents.

    ``rank`` is the document id. ``variant`` is a hash of the text, truncated to 32 bits when it only has to
    distinguish rows with the same non-null id.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce("text", F.lit(""))
    variant = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(
        F.shiftrightunsigned(F.xxhash64(text), 32)
    )
    return [F.coalesce(doc_id, F.lit(MAX_RANK)).alias("rank"), variant.alias("variant")]


def hide_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Add ``working_cols`` and give the input columns encoded names, so that later columns cannot collide with them."""
    df = docs.select("*", *working_cols)
    hidden_names = [
        f"{HIDDEN_PREFIX}{index}_{name.encode().hex()}"
        for index, name in enumerate(docs.columns)
    ]
    return df.toDF(*hidden_names, *df.columns[len(hidden_names) :])


def get_hidden_columns(df: DataFrame) -> dict[str, str]:
    """Map each hidden column's encoded name to its original name."""
    return {
        name: bytes.fromhex(name.rpartition("_")[2]).decode()
        for name in df.columns
        if name.startswith(HIDDEN_PREFIX)
    }


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``hide_columns`` and add ``result_cols``, each replacing any input column of the same name."""
    hidden = get_hidden_columns(df)
    restored_cols = [
        F.col(name.lower() if name.lower() in result_cols else encoded).alias(name)
        for encoded, name in hidden.items()
    ]
    return df.select(
        *restored_cols,
        *(name for name in result_cols if name not in map(str.lower, hidden.values())),
    )


class TextKernel(NamedTuple):
    """A vectorised function from columns (text first) to the fields of ``schema``, run on ``chunk_bytes`` at a time.

    If the required data does not fit on a worker, ``joins`` finalise the fields and drop any intermediate ones.
    Each join takes and returns materialized rows with a unique row id in ``number``.
    """

    compute: Callable[..., pa.StructArray]
    schema: str
    chunk_bytes: int = CHUNK_BYTES
    joins: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def __call__(self, *columns: pa.Array) -> pa.StructArray:
        input_chunks = (
            [column[rows] for column in columns]
            for rows in chunks(columns[0], self.chunk_bytes)
        )
        return pa.concat_arrays([self.compute(*chunk) for chunk in input_chunks])

    def beside(self, other: "TextKernel") -> "TextKernel":
        """Fuse two kernels, so that a task needs one Python worker and one copy of its texts instead of two."""
        # Joins reference DataFrames, which cannot be serialized to a worker.
        first = self._replace(joins=())
        second = other._replace(joins=())

        def compute_fused(*columns: pa.Array) -> pa.StructArray:
            left, right = first(*columns), second(*columns)
            return pa.StructArray.from_arrays(
                [*left.flatten(), *right.flatten()], fields=[*left.type, *right.type]
            )

        chunk_bytes = max(self.chunk_bytes, other.chunk_bytes)
        return TextKernel(
            compute_fused,
            f"{self.schema}, {other.schema}",
            chunk_bytes,
            self.joins + other.joins,
        )

    def begin(self, docs: DataFrame) -> DataFrame:
        """Add the kernel's output fields to ``docs`` without applying the ``joins``."""
        return apply_text_kernel(
            docs, self.compute, self.schema, chunk_bytes=self.chunk_bytes
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Apply the ``joins``."""
        for join in self.joins:
            df = join(df)
        return df

    def fields_in(self, df: DataFrame) -> list[str]:
        """Return the names of the output fields that remain in ``df`` after the ``joins``."""
        return [
            name for name in StructType.fromDDL(self.schema).names if name in df.columns
        ]

    def add_to(self, docs: DataFrame) -> DataFrame:
        """Compute the output fields from ``text`` and add them to ``docs``."""
        if not self.joins:
            return self.begin(docs)
        df = (
            self.begin(hide_columns(docs, "text"))
            .drop("text")
            .withColumn("number", F.monotonically_increasing_id())
        )
        df = self.finish(materialize_in_small_batches(df))
        return restore_columns(df, *self.fields_in(df))


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[..., pa.StructArray],
    schema: str,
    *input_cols: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by running ``kernel`` on chunks of ``text`` and any extra ``input_cols``.

    No other column is sent to Python.
    """
    output_type = StructType.fromDDL(schema)

    @F.arrow_udf(output_type)
    def compute(*columns: pa.Array) -> pa.Array:
        return TextKernel(kernel, schema, chunk_bytes)(*columns)

    # Wrap the UDF in explode() so that a filter on its results does not evaluate it a second time.
    result_col = f"results_{uuid.uuid4().hex}"
    computed = docs.withColumn(
        result_col, F.explode(F.array(compute("text", *input_cols)))
    )
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in output_type.names}
    ).drop(result_col)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but cap Arrow batches at a few megabytes, for steps whose workers hold large tables.

    Each batch has several off-heap copies. The limit is set in an isolated session.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    with_isolated_session(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    ).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast arguments and reuses across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            # Workers are reused, and their allocators retain memory freed by earlier stages.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            state["built"] = self._build(*state["arguments"])
        return state["built"]
