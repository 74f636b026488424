"""Tests for fuzzy line deduplication, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_typos,
)
from zonecast.llm import line_dedup
from zonecast.llm.corpus import to_keyed_texts
from zonecast.llm.line_links import (
    FINGERPRINT_COLUMNS,
    LineRules,
    find_candidate_clusters,
)
from zonecast.llm.stages import store

PASSAGE = generate_text(1, 150)


def test_removed_lines_match_brute_force(spark, stored_plans):
    originals = [generate_text(seed, 20 + 6 * seed) for seed in range(12)]
    lines_by_doc = {
        doc_id: [
            add_typos(originals[(doc_id + 5 * line_no) % 12], doc_id % 4, doc_id)
            for line_no in range(4)
        ]
        for doc_id in range(30)
    }
    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    line_keys_df = line_dedup.fingerprint_lines(to_keyed_texts(docs)).select(
        "doc_key.doc_id", "line_no"
    )
    line_keys = sorted(line_keys_df.collect())

    def is_near_duplicate(*pair: int) -> bool:
        left, right = (
            brute_force.fold(lines_by_doc[line_keys[i].doc_id][line_keys[i].line_no])
            for i in pair
        )
        max_distance = max(len(left), len(right)) // 5
        return (
            abs(len(left) - len(right)) <= max_distance
            and brute_force.levenshtein(left, right) <= max_distance
        )

    labels = brute_force.groups(len(line_keys), is_near_duplicate)
    for rules in (
        LineRules(),
        LineRules(bucket_rows=128),
        LineRules(exhaustive=True, bucket_rows=1024),
    ):
        removed = (
            line_dedup.duplicate_lines(docs, rules)
            .select("doc_key.doc_id", "line_no")
            .collect()
        )
        assert sorted(map(tuple, removed)) == [
            key[:2] for i, key in enumerate(line_keys) if labels[i] != i
        ]
    assert (
        len(set(labels))
        < len({line for lines in lines_by_doc.values() for line in lines}) / 2
    )


def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    xor_bytes = (
        np.ascontiguousarray(left ^ right).view(np.uint8).reshape(*left.shape, 8)
    )
    return ((xor_bytes == 0).sum(-1) >= 3).any(-1) & (
        np.bitwise_count(xor_bytes).sum((-1, -2)) <= 64
    )


@pytest.mark.parametrize(
    "words, least_recall", [(10, 0.85), (20, 0.97), (40, 0.99), (150, 1)]
)
def test_candidates_meet_min_recall_for_typos_and_exclude_unrelated_lines(
    spark, words, least_recall
):
    lines = [generate_text(seed, words) for seed in range(501)]
    rows = [
        (i, f"{lines[i]}\n{add_typos(lines[i], 1, i)}\n{lines[i + 1]}")
        for i in range(500)
    ]
    fingerprints = (
        line_dedup.fingerprint_lines(to_keyed_texts(documents(spark, rows)))
        .toPandas()[FINGERPRINT_COLUMNS]
        .to_numpy()
    )
    assert are_candidates(fingerprints[::3], fingerprints[1::3]).mean() >= least_recall
    assert not are_candidates(fingerprints[::3], fingerprints[2::3]).any()


@pytest.mark.parametrize("bucket_rows", [LineRules.bucket_rows, 40])
def test_candidate_clusters_match_brute_force_regardless_of_band_splitting(
    spark, bucket_rows
):
    rows = [
        (i, add_typos(generate_text(i % 25, 20 + i % 25)[i % 7 * 4 :], i % 9, i))
        for i in range(300)
    ]
    variants_df = store(
        line_dedup.fingerprint_lines(to_keyed_texts(documents(spark, rows)))
    )
    variants_df = variants_df.selectExpr(
        "doc_key.doc_id AS node", "length", *FINGERPRINT_COLUMNS
    )
    variants_pdf = variants_df.toPandas().sort_values("node")
    lengths = variants_pdf["length"].to_numpy()
    fingerprints = variants_pdf[FINGERPRINT_COLUMNS].to_numpy()

    def is_candidate_pair(*pair: int) -> bool:
        return 5 * min(lengths[[*pair]]) >= 4 * max(
            lengths[[*pair]]
        ) and are_candidates(*fingerprints[[*pair]])

    labels = brute_force.groups(len(rows), is_candidate_pair)
    clusters_df = find_candidate_clusters(
        variants_df, LineRules(bucket_rows=bucket_rows)
    ).select("node", "bucket")
    assert dict(clusters_df.collect()) == {
        node: label for node, label in enumerate(labels) if labels.count(label) > 1
    }
    assert 25 < len(set(labels)) < 200


def test_flags_only_the_near_duplicate_among_megabyte_lines(spark):
    # The words and typos are synthetic test data.
    line = " ".join(
        f"{word}{i % 9973}" for i, word in enumerate(generate_text(1, 100_000).split())
    )
    docs = documents(
        spark,
        [(1, line), (2, add_typos(line, 2000)), (3, generate_text(2, 170_000, "fr"))],
    )
    assert [
        row.doc_key.doc_id for row in line_dedup.duplicate_lines(docs).collect()
    ] == [2]


def test_exhaustive_search_finds_duplicates_near_similarity_threshold_across_lengths(
    spark,
):
    # The typos and truncations are synthetic test data.
    lines = [
        generate_text(seed, (3, 8, 15, 30, 60, 200)[seed % 6]) for seed in range(240)
    ]
    variants = [
        add_typos(line, len(line) // 6, seed) for seed, line in enumerate(lines[:120])
    ]
    variants += [line[len(line) // 6 :] for line in lines[120:]]
    pairs = [tuple(map(brute_force.fold, pair)) for pair in zip(lines, variants)]
    docs = documents(spark, [(i, "\n".join(pair)) for i, pair in enumerate(pairs)])
    expected = {
        (i, 1)
        for i, pair in enumerate(pairs)
        if 5 * brute_force.levenshtein(*pair) <= max(map(len, pair))
    }
    duplicates_df = line_dedup.duplicate_lines(docs, LineRules(exhaustive=True))
    assert (
        set(map(tuple, duplicates_df.select("doc_key.doc_id", "line_no").collect()))
        == expected
    )
    assert len(expected) > 220


def test_removes_duplicate_lines_and_preserves_edge_case_rows(spark):
    words = PASSAGE.split()
    reordered = " ".join(words[75:] + words[:75])
    injected_rows = [
        (1, f"Accept all cookies\n\n{PASSAGE}\n---\nAccept all cookies"),
        (
            2,
            f"ACCEPT  all cookies!\r\n\nown words\n---\n{add_typos(PASSAGE, 1, seed=1)}",
        ),
        (3, PASSAGE),
        (4, reordered),
    ]
    docs = documents(spark, injected_rows + make_edge_case_documents())
    result = line_dedup.remove_duplicate_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    actual = result.collect()
    by_id = {row.doc_id: (row.text, row.n_lines, row.removed_lines) for row in actual}
    assert by_id[1] == (f"Accept all cookies\n\n{PASSAGE}\n---", 5, [4])
    assert by_id[2] == ("\nown words\n---", 5, [0, 4])
    assert by_id[3] == ("", 1, [0])
    # The reordered line has nearly the same n-grams and fingerprint as the passage, but low edit similarity.
    assert by_id[4] == (reordered, 1, [])
    assert by_id[9001] == (None, 0, [])
    edge_case_rows = [row[:4] for row in actual if row.doc_id not in range(5)]
    assert sorted(edge_case_rows, key=repr) == sorted(
        make_edge_case_documents(), key=repr
    )
    assert {row.numbers for row in actual} == {"extra"}


def test_handles_empty_input(spark):
    assert line_dedup.remove_duplicate_lines(documents(spark, [])).count() == 0
