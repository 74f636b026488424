"""Tests for text statistics against a reference implementation, and for quality cutoffs by language and source."""

import random
import re
from collections import Counter

import numpy as np

from tests.builders import rows
from tests.llm.samples import (
    write_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.plans import get_physical_plan
from zonecast.llm import quality_rules, queries
from zonecast.llm.corpus import read_table
from zonecast.llm.stages import store

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_hashtag_text(seed: int) -> str:
    return " ".join(f"#{word}" for word in generate_text(seed, 80).split())


def test_counts_match_reference_without_python_udfs(spark, tmp_path, stored_plans):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "😀 ", "<#>\t", "\r\n", "a\u00a0"]
    input_rows = [
        (size, "".join(rng.choices(fragments, k=size))) for size in range(200)
    ]
    input_rows += [
        (200 + size, "w " * size) for size in (7, 8, 9, 19, 20, 30_000)
    ] + make_edge_case_documents()
    result = queries.quality_verdicts(
        spark, write_data_dir(tmp_path, documents=documents(spark, input_rows))
    )
    actual = result.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *counts(row[1] or "")) for row in input_rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert not re.search(
        "EvalPython|InPandas|InArrow",
        " ".join([*stored_plans, get_physical_plan(result)]),
    )


def test_applies_cutoffs_per_language_and_source(spark):
    baseline_rows = [
        (seed, generate_text(seed, 80), "en", "news") for seed in range(400)
    ]
    baseline_rows += [
        (400 + seed, make_hashtag_text(seed), "en", None) for seed in range(60)
    ]
    group_keys = [
        ("en", "news"),
        ("en", None),
        ("en", "small source"),
        ("rare language", "news"),
    ]
    docs = documents(
        spark,
        baseline_rows
        + [(1000 + i, make_hashtag_text(99), *key) for i, key in enumerate(group_keys)],
    )
    filtered_df = quality_rules.filter_by_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(460), 1001]


def test_sparse_signal_cutoffs_use_group_tail_quantile(spark):
    def make_half_duplicated_text(seed: int) -> str:
        return (
            "\n".join(
                f"{generate_text(10 * seed + line_no, 20)}\nhome"
                for line_no in range(4)
            )
            + "\nhome\nhome"
        )

    baseline_rows = [
        (seed, generate_text(seed, 80), "en", "news") for seed in range(200)
    ]
    baseline_rows += [
        (
            seed,
            generate_text(seed, 80) if seed % 10 else make_half_duplicated_text(seed),
            "en",
            "shop",
        )
        for seed in range(200, 400)
    ]
    injected_rows = [
        (1000, make_half_duplicated_text(1), "en", "news"),
        (1001, make_half_duplicated_text(1), "en", "shop"),
    ]
    injected_rows += [
        (
            1002,
            f"{generate_text(1, 10)} {generate_text(2, 60)} {generate_text(1, 10)}",
            "en",
            "news",
        )
    ]
    actual = quality_rules.apply_quality_rules(
        documents(spark, baseline_rows + injected_rows)
    ).collect()
    failed_signals = {row.doc_id: row.failed_signals for row in actual if not row.kept}
    assert failed_signals == {1000: ["duplicate_lines"], 1002: ["repeated_words"]}


def test_cutoffs_ignore_low_quality_duplicates_and_fall_back_to_corpus_for_rare_languages(
    spark,
):
    # The low-quality text is synthetic test data.
    low_quality_rows = [
        (1000 + i, generate_text(999, 80).upper(), "en", "web") for i in range(150)
    ]
    rare_lang_rows = [
        (2000, generate_text(1, 80), "rare", "web"),
        (2001, generate_text(2, 80).upper(), "rare", "web"),
    ]
    docs = documents(
        spark,
        [(seed, generate_text(seed, 80)) for seed in range(300)]
        + low_quality_rows
        + rare_lang_rows,
    )
    assert rows(quality_rules.filter_by_quality_rules(docs), "doc_id") == [
        (doc_id,) for doc_id in (*range(300), 2000)
    ]


def test_filter_decisions_match_exact_quantile_reference(spark, data_root):
    result_pdf = quality_rules.apply_quality_rules(
        read_table(spark, f"{data_root}/sf0.01", "documents")
    ).toPandas()
    result_pdf["text_hash"] = [key["text_hash"] for key in result_pdf["doc_key"]]
    valid_pdf = result_pdf[~result_pdf["base_failed"]].drop_duplicates(
        ["lang", "source", "text_hash"]
    )
    for (lang, source), group_pdf in result_pdf.groupby(["lang", "source"]):
        lang_pdf = valid_pdf[valid_pdf["lang"] == lang]
        lang_source_pdf = lang_pdf[lang_pdf["source"] == source]
        baseline_pdf = next(
            (pdf for pdf in (lang_source_pdf, lang_pdf) if len(pdf) >= 50), valid_pdf
        )
        expected_kept = ~group_pdf["base_failed"]
        for signal in quality_rules.SIGNALS:
            ratios = baseline_pdf[signal.count] / baseline_pdf[signal.per]
            p20, median, p80, p98 = np.quantile(
                ratios, [0.2, 0.5, 0.8, 0.98], method="inverted_cdf"
            )
            lower_bound = (
                median - 6 * max(median - p20, signal.least_spread)
            ) * signal.two_sided
            upper_bound = median + 6 * max(p80 - median, signal.least_spread)
            upper_bound = (
                max(upper_bound, 2.5 * p98) if signal.mostly_zero else upper_bound
            )
            expected_kept &= (group_pdf[signal.count] / group_pdf[signal.per]).between(
                lower_bound, upper_bound
            )
        assert group_pdf["kept"].tolist() == expected_kept.tolist()
    assert 0.7 < result_pdf["kept"].mean() < (~result_pdf["base_failed"]).mean()


def test_merged_sketches_give_same_cutoffs_as_full_dataset(spark):
    stats_df = store(
        quality_rules.compute_text_stats(
            documents(spark, [(seed, generate_text(seed, 30)) for seed in range(80)])
        )
    )
    partial_sketches = [
        quality_rules.sketch_signals(stats_df.where(predicate))
        for predicate in ("doc_id < 40", "doc_id >= 40")
    ]
    expected = rows(quality_rules.cutoffs(quality_rules.sketch_signals(stats_df)))
    assert (
        rows(quality_rules.cutoffs(partial_sketches[0].union(partial_sketches[1])))
        == expected
    )
    assert expected[0][2].word_length.low < 5.3 < expected[0][2].word_length.high


def test_handles_empty_input(spark):
    assert quality_rules.apply_quality_rules(documents(spark, [])).count() == 0
