"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Every stage takes a session, the previous stage's output, and the data directory. Its result is written
to shared storage as Parquet and read back, so losing an executor recomputes at most one stage.

All stages but the last return the columns of ``documents`` and drop any others. They accept nulls in
every column, duplicate rows, texts of any length and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import bpe, decontamination, line_dedup, quality_classifier, simhash
from zonecast.llm.corpus import read_table
from zonecast.llm.queries import default_tokenizer_path
from zonecast.llm.stages import store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts, and those with high perplexity under a model trained on trusted documents."""
    trusted_ids = quality_classifier.get_trusted_ids(
        read_table(spark, sf_dir, "labels")
    )
    return quality_classifier.filter_by_perplexity(
        docs.select(*DOCUMENT_COLUMNS), trusted_ids
    )


def cut_duplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Drop a row only if the removal leaves its text blank."""
    deduped_df = line_dedup.remove_duplicate_lines(
        docs.select(*DOCUMENT_COLUMNS)
    ).filter(r"size(removed_lines) = 0 OR text RLIKE r'\S'")
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Identical rows form a group, as do texts with no words."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids (empty for null text) and SHA-256 digests of the ids and decoded text."""
    return bpe.encode(docs, default_tokenizer_path(), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", cut_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
