"""Tests for the corpus pipeline using injected documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    write_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from zonecast.llm.stages import store

CLEAN_DOCS = [
    (seed, "\n".join(generate_text(100 * seed + line_no, 40) for line_no in range(3)))
    for seed in range(60)
]
FOOTER = generate_text(7001, 60)
ITEM = generate_text(7002, 40)
STORY = generate_text(7003, 300)
# The low-quality text is synthetic test data.
INJECTED_DOCS = {
    "junk": (
        100,
        " ".join(f"{word.upper()}!!" for word in generate_text(7004, 80).split()),
    ),
    "first footer": (101, f"{generate_text(7005, 50)}\n{FOOTER}"),
    "second footer": (102, f"{generate_text(7006, 50)}\n{FOOTER}"),
    "story": (103, STORY),
    "rewrapped story": (104, STORY.replace(" the", "\nthe")),
    "copy": (9100, CLEAN_DOCS[5][1]),
    "second copy": (9101, CLEAN_DOCS[6][1]),
    "leak": (106, f"{generate_text(7007, 50)} {ITEM} {generate_text(7008, 50)}"),
}


def folder(spark, path, rows) -> str:
    return write_data_dir(
        path,
        documents=documents(spark, rows),
        labels=table(spark, "labels", [(seed, 1, 0) for seed in range(50)]),
        benchmark=table(spark, "benchmark", [(0, ITEM)]),
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list[list]:
    data_dir = folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *INJECTED_DOCS.values(), *make_edge_case_documents()],
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], data_dir)))
    assert [tuple(result.columns) for result in results[1:-1]] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4
    return [result.collect() for result in results]


def test_each_stage_drops_only_expected_documents(stages):
    id_counts = [Counter(row.doc_id for row in rows) for rows in stages]
    assert [before - after for before, after in zip(id_counts, id_counts[1:])] == [
        Counter([100, 9001, 9002, 9003, 9009, None]),
        Counter([9100, 9101]),
        Counter([104, 9005]),
        Counter([106]),
        Counter(),
    ]


def test_line_dedup_updates_text_char_count_and_token_count(stages):
    texts = {row.doc_id: row.text for row in stages[2]}
    assert (texts[101], texts[102]) == (
        INJECTED_DOCS["first footer"][1],
        generate_text(7006, 50),
    )
    assert all(row.n_chars == len(row.text) for row in stages[2])
    token_counts = {row.doc_id: row.n_tokens for row in stages[-1]}
    assert 0 < min(token_counts.values()) <= token_counts[102] < 0.6 * token_counts[101]


@pytest.mark.parametrize(
    "name, lost",
    [
        ("line_dedup", []),
        ("simhash_near_dedup", [9002, 9003, None, 9005]),
        ("benchmark_decontamination", []),
        ("bpe_encoding", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_cases_and_column_name_collisions(
    spark, tmp_path, name, lost
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, make_edge_case_documents()), folder(spark, tmp_path, [])
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in make_edge_case_documents()
    ) - Counter(lost)
    assert (
        name == "bpe_encoding"
        or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
