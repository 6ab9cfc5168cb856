"""Read and write a corpus as binary shards of Simple-8b encoded token ids, in document order.

Shard file layout (little-endian):

1. header: ``MAGIC``, followed by 64-bit counts of documents, blocks, words and escapes, and the number of bytes
   per escape;
2. document index: each document's id (64 bits), token count (32 bits) and null-id flag (32 bits);
3. block index: word and escape offsets (32 bits each) for each block, plus a final pair of end offsets;
4. data: the packed words, followed by the escapes.

Each task attempt writes shards with unique file names. The accompanying ``manifest`` table lists only shards from
attempts that Spark committed, so orphaned files from lost executors are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm import simple8b
from cohortwatch.llm.arrays import to_arrow_binary, to_arrow_list, lengths_to_offsets
from cohortwatch.llm.documents import (
    DOC_KEY_COLUMNS,
    WorkerSingleton,
    build_key_columns,
)
from cohortwatch.llm.tokenizing import Encoder, Vocabulary
from cohortwatch.llm.words import chunks
from cohortwatch.operators.ordering import add_running_totals
from cohortwatch.session import shuffle_partitions
from cohortwatch.sources.storage import (
    get_qualified_uri,
    materialize,
    publish,
    require_version,
)

MAGIC = b"S8BIDS01"
HEADER_FORMAT = "<8s5Q"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("no_id", "<u4")])
IDS_PER_BATCH = 1 << 20


class Shard(NamedTuple):
    """The contents of a shard file: one ``DOCUMENT_DTYPE`` record per document and the packed token ids."""

    documents: np.ndarray
    ids: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        words, escapes, offsets = self.ids
        counts = len(self.documents), len(offsets) - 1, len(words), len(escapes)
        header = struct.pack(HEADER_FORMAT, MAGIC, *counts, escapes.itemsize)
        sections = (
            self.documents,
            offsets.astype("<u4"),
            words.astype("<u8"),
            escapes.astype(f"<u{escapes.itemsize}"),
        )
        return b"".join([header, *(section.tobytes() for section in sections)])

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        magic, n_documents, n_blocks, n_words, n_escapes, escape_bytes = (
            struct.unpack_from(HEADER_FORMAT, content)
        )
        sizes = [
            HEADER_BYTES,
            DOCUMENT_DTYPE.itemsize * n_documents,
            8 * n_blocks + 8,
            8 * n_words,
            escape_bytes * n_escapes,
        ]
        if magic != MAGIC or sum(sizes) != len(content):
            raise ValueError("This is not a whole shard of token ids.")
        _, documents, offsets, words, escapes = np.split(
            np.frombuffer(content, np.uint8), np.cumsum(sizes[:-1])
        )
        ids = simple8b.PackedIds(
            words.view("<u8"),
            escapes.view(f"<u{escape_bytes}"),
            offsets.view("<u4").reshape(-1, 2),
        )
        return cls(documents.view(DOCUMENT_DTYPE), ids)


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_ids: int
) -> Iterator[Shard]:
    doc_records, ids = [], []
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            tokens, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice]
            fields = [doc_ids.fill_null(0), np.diff(offsets) + 1, doc_ids.is_null()]
            doc_records.append(np.rec.fromarrays(fields, dtype=DOCUMENT_DTYPE))
            ids.append(np.insert(tokens, offsets[1:], end_id))
            if sum(map(len, ids)) >= shard_ids:
                yield Shard(
                    np.concatenate(doc_records), simple8b.pack(np.concatenate(ids))
                )
                doc_records, ids = [], []
    if doc_records:
        yield Shard(np.concatenate(doc_records), simple8b.pack(np.concatenate(ids)))


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    shard_ids: int = 1 << 22,
) -> None:
    """Tokenize each text, append ``end_id``, and publish the shards to ``path`` in ascending ``doc_id`` order.

    Null or empty text is encoded as ``end_id`` alone. Null document ids sort last, and duplicate rows are preserved
    and written consecutively. Shards roll over at a document boundary soon after reaching ``shard_ids`` tokens.
    Empty input produces no shards. Other columns are not stored. ``path`` must be accessible to PyArrow on the
    executors.
    """
    spark = docs_df.sparkSession
    encoder = WorkerSingleton(spark, Encoder, *vocabulary)
    # Use the input partition id as the last sort key so that duplicate rows can be spread across tasks.
    sort_keys = [*DOC_KEY_COLUMNS, "origin"]
    keyed_df = docs_df.select(
        F.col("doc_id").cast("long"),
        "text",
        *build_key_columns(),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )

    with publish(spark, path) as version_dir:
        shards_uri = get_qualified_uri(spark, f"{version_dir}/shards")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, directory = pyarrow.fs.FileSystem.from_uri(shards_uri)
            filesystem.create_dir(directory)
            for shard_index, shard in enumerate(
                _encode_shards(batches, encoder.get(), end_id, shard_ids)
            ):
                filename = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.s8b"
                with filesystem.open_output_stream(f"{directory}/{filename}") as file:
                    file.write(shard.to_bytes())
                n_tokens = int(shard.documents["n_tokens"].sum())
                yield pa.record_batch(
                    {
                        "shard": [filename],
                        "n_documents": [len(shard.documents)],
                        "n_tokens": [n_tokens],
                    }
                )

        shards_df = materialize(
            sorted_df.mapInArrow(
                write_partition, "shard string, n_documents long, n_tokens long"
            )
        )
        manifest_df = add_running_totals(
            shards_df, [], ["shard"], {"end": F.col("n_tokens")}
        )
        manifest_df.select(
            *shards_df.columns, F.expr("end - n_tokens AS start")
        ).write.parquet(f"{version_dir}/manifest")


def read_token_shards(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read the shards at ``path`` into one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is an array or, if ``as_bytes`` is set, a binary
    value of little-endian unsigned 32-bit integers.
    """
    version_dir = require_version(spark, path)
    shards_uri = get_qualified_uri(spark, f"{version_dir}/shards")

    def decode_shard(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
        offsets = lengths_to_offsets(shard.documents["n_tokens"].astype(np.int64))
        batch_bounds = [
            0,
            *np.flatnonzero(np.diff(offsets[:-1] // IDS_PER_BATCH)) + 1,
            len(shard.documents),
        ]
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            doc_records = shard.documents[start:stop]
            relative_offsets = offsets[start : stop + 1] - offsets[start]
            ids = simple8b.unpack(shard.ids, offsets[start], offsets[stop])
            if as_bytes:
                ids_column = to_arrow_binary(
                    ids.astype("<u4", copy=False), 4 * relative_offsets
                ).cast(pa.binary())
            else:
                ids_column = to_arrow_list(ids.astype(np.int64), relative_offsets)
            doc_ids = pa.array(doc_records["doc_id"], mask=doc_records["no_id"] > 0)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": shard_offset + offsets[start:stop],
                    "n_tokens": np.diff(relative_offsets),
                    "ids": ids_column,
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, directory = pyarrow.fs.FileSystem.from_uri(shards_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_stream(
                    f"{directory}/{entry['shard']}"
                ) as file:
                    yield from decode_shard(
                        Shard.from_bytes(file.readall()), entry["start"]
                    )

    manifest_df = spark.read.schema("shard string, start long").parquet(
        f"{version_dir}/manifest"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return manifest_df.repartitionByRange(
        shuffle_partitions(spark), "shard"
    ).mapInArrow(read_partition, schema)
