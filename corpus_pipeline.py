"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.llm.decontamination import decontaminate
from cohortwatch.llm.mixing import mix_sources, word_count
from cohortwatch.llm.near_duplicates import drop_near_duplicates
from cohortwatch.llm.quality import filter_quality
from cohortwatch.llm.queries import (
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    stored_token_digests,
)
from cohortwatch.sources.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates are treated alike."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate group.

    Documents are near-duplicates if their five-word shingle sets have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark matches. Others, even empty ones, are unchanged."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, towards its target. Copies keep their ID."""
    return mix_sources(docs, word_count(), SOURCE_WEIGHTS, **MIX_SETTINGS)


def encode_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token IDs; return each row's shard position, length and checksum."""
    return stored_token_digests(docs, "training_shards")


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_shards", encode_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
