"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import xxhash

from tests.llm import brute_force
from tests.llm.samples import (
    write_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
)
from zonecast.llm import queries, simhash

BASE_WORDS = generate_text(1, 400).split()
TRUNCATED_TEXTS = [
    " ".join(BASE_WORDS[: 400 - n_dropped]) for n_dropped in range(0, 120, 2)
]
ROWS = [
    *enumerate(reversed(TRUNCATED_TEXTS)),
    *((100 + seed, generate_text(100 + seed, 80)) for seed in range(30)),
    (200, "Two Words"),
    (201, " two\twords\n"),
    (202, "É"),
    (203, "é"),
    (None, "two words"),
    *make_edge_case_documents(),
]


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups() -> tuple[list[int], list[int], dict[int, int | None]]:
    fingerprints = [fingerprint(row[1]) for row in ROWS]
    labels = brute_force.groups(
        len(ROWS), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    labeled_ids = [
        (label, row[0]) for label, row in zip(labels, ROWS) if row[0] is not None
    ]
    return (
        fingerprints,
        labels,
        {
            group: min(
                (doc_id for label, doc_id in labeled_ids if label == group),
                default=None,
            )
            for group in labels
        },
    )


def test_groups_match_brute_force(spark, tmp_path, stored_plans):
    fingerprints, labels, min_id_by_label = expected_groups()
    result = queries.simhash_groups(
        spark, write_data_dir(tmp_path, documents=documents(spark, ROWS))
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (row[0], f"{value:016x}", min_id_by_label[label], labels.count(label))
        for row, value, label in zip(ROWS, fingerprints, labels)
    )
    assert any(
        label == labels[0] and (value ^ fingerprints[0]).bit_count() > 4
        for value, label in zip(fingerprints, labels)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_groups()[2].values()
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0
