"""Test the q-gram filtered search against brute-force alignment of every passage with every document."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    add_typos,
)
from zonecast.llm import decontamination
from zonecast.llm.decontamination import LeakRules

BENCHMARK_ITEMS = [generate_text(500 + i, 6 + 7 * i) for i in range(6)]


def passage_distances(item: str, text: str, rules: LeakRules) -> list[int]:
    item, text = brute_force.fold(item), brute_force.fold(text)
    if len(item) < rules.min_chars:
        return []
    passage_len = min(rules.passage_chars, len(item))
    verbatim_len = rules.verbatim_chars
    distances = brute_force.min_substring_distances(
        [item[i : i + passage_len] for i in range(len(item) - passage_len + 1)], text
    )
    verbatim_distances = [
        0
        for i in range(len(item) - verbatim_len + 1)
        if len(item) > verbatim_len and item[i : i + verbatim_len] in text
    ]
    return [
        distance
        for distance in distances
        if distance <= min(passage_len * rules.edit_rate, passage_len // rules.q - 1)
    ] + verbatim_distances


@pytest.mark.parametrize(
    "rules",
    [
        LeakRules(),
        LeakRules(passage_chars=40, edit_rate=0.2, q=4, min_chars=20, block_chars=400),
    ],
)
def test_qgram_filter_has_no_false_negatives(spark, stored_plans, rules):
    rng = random.Random(0)
    noisy_items = [
        add_typos(item, int(rng.uniform(0, 2) ** 2 * rules.edit_rate * len(item)))
        for item in BENCHMARK_ITEMS * 12
    ]
    docs = [
        (i, generate_text(i, i % 3 * 9) + noisy_item + generate_text(-i, i % 2 * 9))
        for i, noisy_item in enumerate(noisy_items)
    ]
    expected = {}
    for doc_id, text in docs:
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            if distances := passage_distances(item, text, rules):
                expected[doc_id, item_id] = len(distances), min(distances)

    leaks_df = decontamination.find_leaks(
        documents(spark, docs),
        table(spark, "benchmark", list(enumerate(BENCHMARK_ITEMS))),
        rules,
    )
    assert {
        (row.doc_key.doc_id, row.item_id): (row.passages, row.edits)
        for row in leaks_df.collect()
    } == expected
    assert 20 < len(expected) < len(docs)
    assert sum(plan.count("MapInArrow") for plan in stored_plans) == 1


def test_detects_excerpt_at_every_offset(spark):
    item = BENCHMARK_ITEMS[5]
    words = BENCHMARK_ITEMS[5].split()
    excerpts = [item[i : i + 110] for i in range(len(item) - 109)]
    # Inject synthetic typos at regular intervals so that no long exact match remains.
    excerpts += [
        "z".join(text[i : i + 21] for i in range(0, 110, 22)) for text in excerpts
    ]
    excerpts += [" ".join(words[i : i + 13]) for i in range(len(words) - 12)]
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(i, 9)} {text} {generate_text(-i, 9)}")
            for i, text in enumerate(excerpts)
        ],
    )
    assert (
        decontamination.decontaminate(
            docs_df, table(spark, "benchmark", [(0, item)])
        ).count()
        == 0
    )


def test_leak_offsets_refer_to_original_text_and_edge_cases_are_not_flagged(spark):
    reformatted = BENCHMARK_ITEMS[5].upper().replace(" ", ",\n ")
    halves = BENCHMARK_ITEMS[1][:40], BENCHMARK_ITEMS[1][40:]
    docs = [
        (1, f"😀 é -- {reformatted}!!! {generate_text(1, 30)}"),
        (2, BENCHMARK_ITEMS[5][40:200]),
        *zip((3, 4), halves),
        (5, "yes"),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (5, BENCHMARK_ITEMS[5]),
        (None, BENCHMARK_ITEMS[5]),
        (7, None),
        (8, ""),
        (9, "yes"),
    ]
    report = decontamination.contamination_report(
        documents(spark, docs + make_edge_case_documents()).coalesce(1),
        table(spark, "benchmark", items),
    ).collect()
    assert Counter(row.doc_id for row in report) == Counter(
        row[0] for row in docs + make_edge_case_documents()
    )
    leaks = {row.doc_id: row.leaks for row in report if row.contaminated}
    assert leaks.keys() == {1, 2}
    assert [(leak.item_id, docs[0][1][leak.start : leak.end]) for leak in leaks[1]] == [
        (None, reformatted),
        (5, reformatted),
    ]


def test_short_items_require_full_match_and_at_least_four_words_to_contaminate(spark):
    items = [
        (0, "What is the capital of Peru?"),
        (1, "yes"),
        (2, "?!"),
        (3, "what is the capital of peru"),
    ]
    docs = [
        (1, "what is the capital of Peru"),
        (2, "Yes, what is the"),
        (3, "capital of Peru"),
        (4, "eyes"),
    ]
    docs += [
        (5, "Somewhat is the capital of Peru."),
        (6, "😀 WHAT  is the capital of Peru? Lima"),
    ]
    report_df = decontamination.contamination_report(
        documents(spark, docs).coalesce(1), table(spark, "benchmark", items)
    )
    actual = {
        row.doc_id: (row.contaminated, [leak[:3] for leak in row.leaks if leak.short])
        for row in report_df.collect()
    }
    assert actual == {
        1: (True, [(0, 0, 27), (3, 0, 27)]),
        2: (False, [(1, 0, 3)]),
        3: (False, []),
        4: (False, []),
        5: (False, []),
        6: (True, [(0, 2, 30), (3, 2, 30)]),
    }


def test_repetitive_text_is_searched_in_bounded_chunks(spark):
    docs_df = documents(
        spark, [(1, "ab " * 30_000 + BENCHMARK_ITEMS[2]), (2, "ab " * 5)]
    )
    benchmark_df = table(spark, "benchmark", [(0, "ab " * 33), (1, BENCHMARK_ITEMS[2])])
    assert sorted(
        row.item_id
        for row in decontamination.find_leaks(docs_df, benchmark_df).collect()
    ) == [0, 1]


def test_decontamination_preserves_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, BENCHMARK_ITEMS[3]), (1, "clean")])
    benchmark_df = table(spark, "benchmark", [(0, BENCHMARK_ITEMS[3])])
    assert (
        decontamination.decontaminate(docs_df, benchmark_df).collect()
        == docs_df.filter("text = 'clean'").collect()
    )
    assert (
        decontamination.decontaminate(docs_df, table(spark, "benchmark", [])).count()
        == 2
    )
    assert (
        decontamination.contamination_report(documents(spark, []), benchmark_df).count()
        == 0
    )


def test_rejects_edit_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="edit rate"):
        replace(LeakRules(), edit_rate=0.2)
