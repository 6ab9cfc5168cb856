"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwatch.llm.context_mixing import build_scoring_kernel, train_context_mixer
from cohortwatch.llm.decontamination import find_contamination
from cohortwatch.llm.licenses import scan_licenses
from cohortwatch.llm.mixing import weight_round_robin, plan_mix, repeat_rows, word_count
from cohortwatch.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cohortwatch.llm.quality import evaluate_quality
from cohortwatch.llm.repeated_passages import remove_repeated_passages
from cohortwatch.llm.token_counts import count_tokens
from cohortwatch.llm.token_shards import read_token_shards, write_token_shards
from cohortwatch.llm.tokenizing import Vocabulary
from cohortwatch.llm.unigrams import compute_baseline_scores, count_words
from cohortwatch.llm.url_filters import apply_url_rules, create_rule_table
from cohortwatch.sources.storage import materialize, output_path
from cohortwatch.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PASSAGE_WORDS = 20
SIMILARITY = SimilarityConfig(threshold=0.85, bands=32)
SOURCE_WEIGHTS = weight_round_robin([5, 2, 1])
MIX_SETTINGS = {"total_share": 1.5, "max_rate": 2.0}
URL_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), Vocabulary.read(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the remaining words."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    remaining_words = F.array_remove(
        F.split(F.regexp_replace("text", r"[\x09-\x0D]", " "), " "), ""
    )
    digest = F.sha2(F.concat_ws(" ", remaining_words), 256).alias("kept_sha256")
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", digest
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline, holding out 1/7 from training."""
    split_bucket = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", split_bucket.eqNullSafe(2).alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    scoring_kernel = build_scoring_kernel(spark, train_context_mixer(train_docs))
    scores = compute_baseline_scores(
        docs, count_words(train_docs), beside=scoring_kernel
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, by a direct rule match or through its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective license, all detected licenses and the ids of the matching sentences."""
    joined_columns = (
        F.concat_ws(",", name).alias(name) for name in ("licenses", "sentence_ids")
    )
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id", "license", "category", *joined_columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 and flag each group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir), SIMILARITY)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, including repeats, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "size", F.coalesce(word_count(), F.lit(0)).cast("long")
    )
    columns = ["doc_id", "size", "source_size", "target"]
    plan = plan_mix(docs, F.col("size"), SOURCE_WEIGHTS, **MIX_SETTINGS)
    plan = materialize(
        plan.select(*columns, "copies", F.monotonically_increasing_id().alias("number"))
    )
    sampled_counts = (
        repeat_rows(plan, F.col("copies"))
        .groupBy("number")
        .agg(F.sum("size").alias("taken"))
    )
    return plan.join(sampled_counts, "number", "left").select(
        *columns, F.coalesce("taken", F.lit(0)).alias("taken"), "copies"
    )


def stored_token_digests(docs: DataFrame, job_name: str) -> DataFrame:
    """Write ``docs`` as token shards for ``job_name``, then read back each document's offset, length and checksum."""
    path = output_path(docs.sparkSession, job_name)
    write_token_shards(docs, path, Vocabulary.read(TOKENIZER_FILE), end_id=0)
    stored_tokens = read_token_shards(docs.sparkSession, path, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through binary token shards and return their offsets, lengths and checksums."""
    return stored_token_digests(read_corpus_table(spark, data_dir), "token_shards")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, a count and digest of matched items, and a contamination flag."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )
