"""Filter documents by perplexity under a language model trained on trusted text (Wenzek et al., 2020)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm import kneser_ney
from zonecast.llm.corpus import drop_documents, to_keyed_texts
from zonecast.llm.stages import store
from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import broadcast_if_small


@dataclass(frozen=True)
class PerplexityRules:
    """Model hyperparameters and settings for the per-language perplexity threshold.

    The threshold is the ``trusted_quantile`` of the language's trusted texts, which limits the false rejection
    rate. Small samples underestimate such a high quantile, so it is raised assuming an exponential tail: by
    ``log(1 + 1 / (n (1 - quantile)))`` interquartile ranges (IQRs) of log perplexity for ``n`` texts. The IQR is shrunk
    towards the mean over all languages, weighted as ``pooled_texts`` texts. Both corrections decay smoothly with ``n``.

    Untrusted text affects the threshold only for a language with no trusted text, which falls back to its upper
    quartile plus ``spreads`` IQRs. Duplicate texts count once.
    """

    order: int = kneser_ney.ORDER
    folds: int = kneser_ney.NUM_FOLDS
    trusted_quantile: float = 0.995
    pooled_texts: int = 10
    spreads: float = 3.0


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id``s with a ``quality`` of 1 and no conflicting label. Null labels are ignored."""
    min_quality = (
        labels.filter(labels["doc_id"].isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
    )
    return min_quality.filter("worst = 1").select("doc_id")


def classify_quality(
    docs: DataFrame, trusted: DataFrame, rules: PerplexityRules = PerplexityRules()
) -> DataFrame:
    """Train on the documents whose ``doc_id`` is in ``trusted``, then classify every document.

    Each output row has ``doc_id``, ``doc_key``, ``lang``, ``n_bytes``, its held-out ``perplexity``, its
    language's ``threshold`` and a ``kept`` flag.

    The threshold is inclusive. Null or empty text has no perplexity and is rejected. A null language is
    treated as a separate language, and a null id is never trusted. Without trusted text, all non-empty
    documents tie and are kept. Duplicate rows get the same result. Texts are scored without truncation,
    per byte and in linear time. Empty input returns no rows, and other columns are ignored.
    """
    texts = to_keyed_texts(docs, "lang")
    trusted_ids = broadcast_if_small(
        trusted.select(trusted["doc_id"].cast("long").alias("trusted_id")).distinct()
    )
    join_condition = F.col("doc_key.doc_id") == F.col("trusted_id")
    model = kneser_ney.train(
        texts.join(trusted_ids, join_condition, "left_semi"), rules.order, rules.folds
    )

    # Round so that scores differing only by floating-point summation order compare equal.
    rounded_perplexity = F.when(F.col("n_bytes") > 0, F.round("perplexity", 6))
    scored = store(
        kneser_ney.perplexity(texts, model).withColumn("perplexity", rounded_perplexity)
    )
    scored = scored.withColumn("language", F.struct("lang"))
    thresholds = store(
        _compute_thresholds(
            scored, scored.join(trusted_ids, join_condition, "left_semi"), rules
        )
    )
    return join_salted(scored, thresholds, "language", spread_by="doc_key").selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "lang",
        "n_bytes",
        "perplexity",
        "threshold",
        "coalesce(perplexity <= threshold, false) AS kept",
    )


def filter_by_perplexity(
    docs: DataFrame, trusted: DataFrame, rules: PerplexityRules = PerplexityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass the classifier, preserving all columns."""
    return drop_documents(
        docs, classify_quality(docs, trusted, rules).filter("NOT kept"), "lang"
    )


def _compute_thresholds(
    scored: DataFrame, trusted: DataFrame, rules: PerplexityRules
) -> DataFrame:
    def deduplicate_texts(df: DataFrame) -> DataFrame:
        by_text = df.groupBy("language", "doc_key.text_hash")
        return by_text.agg(
            F.min("perplexity").alias("perplexity"), F.count("*").alias("copies")
        )

    quartiles = F.percentile_approx("perplexity", [0.25, 0.75])
    log_iqr = F.log(quartiles[1] / quartiles[0])
    upper_fence = quartiles[1] * F.exp(rules.spreads * log_iqr)
    corpus_stats = (
        deduplicate_texts(scored)
        .groupBy("language")
        .agg(upper_fence.alias("fence"), F.sum("copies").alias("n_rows"))
    )
    trusted_stats = store(
        deduplicate_texts(trusted)
        .groupBy("language")
        .agg(
            F.percentile_approx("perplexity", rules.trusted_quantile).alias("quantile"),
            log_iqr.alias("spread"),
            F.expr("nullif(count(perplexity), 0) AS n"),
        )
    )
    pooled_iqr = trusted_stats.selectExpr("sum(n * spread) / sum(n)").scalar()
    smoothed_iqr = (F.expr("n * spread") + rules.pooled_texts * pooled_iqr) / (
        F.col("n") + rules.pooled_texts
    )
    expected_tail_count = F.col("n") * (1 - rules.trusted_quantile)
    threshold = F.coalesce(
        F.col("quantile") * F.pow(1 + 1 / expected_tail_count, smoothed_iqr), "fence"
    )
    return corpus_stats.join(trusted_stats, "language", "left").select(
        "language", "n_rows", threshold.alias("threshold")
    )
