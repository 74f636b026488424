"""Queries that run each corpus operator with its default settings on a full table from a data directory.

The results are compact enough to compare between runs: counts, verdicts and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import (
    bpe,
    conversation_repair,
    decontamination,
    licenses,
    line_dedup,
    pii,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    token_files,
    warc,
)
from zonecast.llm.corpus import read_table
from zonecast.llm.hard_negatives import mine_hard_negatives
from zonecast.llm.spans import count_spans_of_kind, format_spans
from zonecast.sources.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Independent reference implementation of archived_pages in DuckDB SQL.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]), '') AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
"""


def default_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII entities, and list them along with the terms that disclose personal data."""
    entities = F.col("entities")
    return pii.sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans_of_kind(entities, detector.kind).alias(f"n_{detector.kind}")
            for detector in pii.DETECTORS
        ),
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.concat(entities, "terms")).alias("spans"),
        F.sha2("text", 256).alias("sanitized_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses, and report where the four base phrases occur."""
    base_matches = F.filter("detections", lambda detection: detection.base)
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return line_dedup.remove_duplicate_lines(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_lines", "bigint(size(removed_lines)) AS n_removed", "text"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on the documents labelled good."""
    trusted_ids = quality_classifier.get_trusted_ids(
        read_table(spark, data_dir, "labels")
    )
    return quality_classifier.classify_quality(
        read_table(spark, data_dir, "documents"), trusted_ids
    ).drop("doc_key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's credentials, with a verdict for each, such as live or copied example."""
    base_kinds = [detector.kind for detector in secrets.BASE_DETECTORS]
    findings = F.col("findings")
    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans_of_kind(findings, kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            format_spans(F.filter(findings, lambda span: span.kind.isin(base_kinds))),
            256,
        ).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        F.array_join(findings.verdict, ",").alias("verdicts"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark text, and list each match as ``item:start:end:edits``."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = F.transform(
        "leaks",
        lambda leak: F.concat_ws(":", leak.item_id, leak.start, leak.end, leak.edits),
    )
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(leaks, ",").alias("leaks"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, tokenizer_path or default_tokenizer_path(), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "group_size",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics, and check them against the cutoffs for its language and source."""
    return quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_signals, ',') AS failed_signals",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in shared storage, then read it back and return the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write the documents to compressed token files in shared storage, then read back and summarise each document."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        docs, tokenizer_path or default_tokenizer_path(BYTE_TOKENIZER_FILE), output_dir
    )
    return token_files.read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets from all embeddings, for the anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's faults, and return its minimum-cost repair as an audit trail and a digest."""
    conversations = read_table(spark, data_dir, "conversations")
    return conversation_repair.repair_report(
        conversation_repair.repair_conversations(conversations)
    )
