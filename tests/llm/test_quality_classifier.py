"""Tests for the language model against a reference implementation, and for the classifier on held-out labels."""

import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import documents, make_edge_case_documents, generate_text, table
from zonecast.llm import kneser_ney, quality_classifier
from zonecast.llm.corpus import to_keyed_texts, read_table


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            for k in (1, 2, 3):
                estimate = (
                    n[k]
                    and n[1]
                    and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                )
                self.discounts[length, k] = estimate if 0 < estimate < k else k / 2
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.probability = functools.cache(self._probability)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def _probability(self, ngram: bytes) -> float:
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (next_counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in next_counts.items()
        }
        return (
            next_counts.get(ngram[-1], 0)
            - discounts.get(ngram[-1], 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(next_counts.values())

    def perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize("order, folds", [(5, 2), (7, 1)])
def test_perplexities_match_out_of_fold_reference_model(
    spark, stored_plans, order, folds
):
    rows = [
        (seed, generate_text(seed, 40, ["en", "fr"][seed % 2])) for seed in range(60)
    ] + [(60, "?!"), (61, None)]
    texts_df = to_keyed_texts(documents(spark, rows))
    fold_by_id = {
        row.doc_id: row.text_hash % folds
        for row in texts_df.select("doc_key.*").collect()
    }
    reference_models = [
        ReferenceKneserNeyModel(
            [
                text
                for doc_id, text in rows[:40]
                if folds == 1 or fold_by_id[doc_id] != fold
            ],
            order,
        )
        for fold in range(folds)
    ]
    assert sum(
        reference_models[0].probability(b"th" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    model = kneser_ney.train(texts_df.where("doc_key.doc_id < 40"), order, folds)
    scored_df = kneser_ney.perplexity(texts_df, model, block_bytes=1000).select(
        "doc_key.doc_id", "perplexity"
    )
    expected = {
        doc_id: reference_models[fold_by_id[doc_id]].perplexity(text or "")
        for doc_id, text in rows
    }
    assert dict(scored_df.collect()) == pytest.approx(expected, rel=1e-5)


def test_held_out_retention_rates_separate_high_and_low_quality_documents(
    spark, data_root
):
    docs, labels_df = (
        read_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    classified_df = quality_classifier.classify_quality(
        docs, quality_classifier.get_trusted_ids(labels_df.where("doc_id < 600"))
    )
    retention_rates = (
        classified_df.join(labels_df.where("doc_id >= 600"), "doc_id")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rates[1] >= 0.97
    assert retention_rates[0] <= 0.6


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark):
    rows = [(seed, generate_text(seed, 60), "en", "web") for seed in range(120)]
    rows += [
        (200 + seed, generate_text(seed, 60, "fr"), "fr", "web") for seed in range(30)
    ]
    rows += [
        (300, generate_text(0, 60, "fr"), "en", "web"),
        *make_edge_case_documents(),
    ]
    labels = [(seed, 1, 0) for seed in range(80)] + [
        (300, 1, 0),
        (300, 0, 0),
        (None, 1, 0),
        (200, None, None),
    ]
    docs = documents(spark, rows)
    filtered_df = quality_classifier.filter_by_perplexity(
        docs, quality_classifier.get_trusted_ids(table(spark, "labels", labels))
    )
    assert filtered_df.columns == docs.columns
    dropped_ids = Counter(row[0] for row in rows) - Counter(
        row.doc_id for row in filtered_df.collect()
    )
    assert dropped_ids == Counter([300, 9001, 9002, 9003, None, 9009])


@pytest.mark.parametrize(
    "n_trusted, junk_texts", [(250, 1), (250, 150), (50, 1), (50, 150)]
)
def test_threshold_is_robust_to_one_third_low_quality_rows(
    spark, n_trusted, junk_texts
):
    # The low-quality text is synthetic test data.
    low_quality_rows = [
        (1000 + i, generate_text(1000 + i % junk_texts, 60).upper()) for i in range(150)
    ]
    docs = documents(
        spark,
        [(seed, generate_text(seed, 60)) for seed in range(300)] + low_quality_rows,
    )
    trusted_df = table(spark, "labels", [(seed, 1, 0) for seed in range(n_trusted)])
    retained_ids = [
        row.doc_id
        for row in quality_classifier.classify_quality(docs, trusted_df).collect()
        if row.kept
    ]
    assert max(retained_ids) < 1000
    assert len(retained_ids) >= 295


def test_thresholds_match_exact_quantiles_and_are_stable_when_adding_a_trusted_document(
    spark,
):
    languages = ["en"] * 260 + ["fr"] * 40
    docs = documents(
        spark,
        [
            (seed, generate_text(seed, 60, lang), lang, "web")
            for seed, lang in enumerate(languages)
        ],
    )
    english_thresholds = []
    for count in (199, 200):
        trusted_ids = [*range(count), *range(260, 268)]
        classified_pdf = quality_classifier.classify_quality(
            docs, table(spark, "labels", [(doc_id,) for doc_id in trusted_ids])
        ).toPandas()
        trusted_by_lang = classified_pdf[
            classified_pdf["doc_id"].isin(trusted_ids)
        ].groupby("lang")
        q1, q3, tail_quantile = (
            trusted_by_lang["perplexity"].agg(np.quantile, q, method="inverted_cdf")
            for q in (0.25, 0.75, 0.995)
        )
        n = trusted_by_lang.size()
        log_iqr = np.log(q3 / q1)
        smoothed_log_iqr = (n * log_iqr + 10 * np.average(log_iqr, weights=n)) / (
            n + 10
        )
        assert trusted_by_lang["threshold"].max().tolist() == pytest.approx(
            (tail_quantile * (1 + 200 / n) ** smoothed_log_iqr).tolist()
        )
        english_thresholds.append(trusted_by_lang["threshold"].max()["en"])
    assert english_thresholds[0] == pytest.approx(english_thresholds[1], rel=0.01)


def test_empty_trusted_set_gives_uniform_perplexity_and_retains_all_documents(spark):
    docs = documents(
        spark, [(seed, generate_text(seed, 5 + seed)) for seed in range(20)]
    )
    classified_df = quality_classifier.classify_quality(
        docs, table(spark, "labels", [])
    )
    assert {(row.perplexity, row.kept) for row in classified_df.collect()} == {
        (256, True)
    }


def test_handles_empty_input(spark):
    assert (
        quality_classifier.classify_quality(
            documents(spark, []), table(spark, "labels", [(1, 1, 0)])
        ).count()
        == 0
    )
