"""Test mined triples against brute-force scoring, and the threshold algorithm's early termination."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import table
from tests.plans import assert_scalable
from zonecast.llm import queries
from zonecast.llm.corpus import read_table
from zonecast.llm.hard_negatives import MiningRules, SortedLists, mine_hard_negatives


def brute_force_triples(rows: list[tuple], anchor_interval: int) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 2**20 for x in vector)
    ]
    triples = Counter()
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_interval == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), candidate_id, label)
            for candidate_id, vector, label in valid_rows
        )
        positives = [
            (-negated_score, candidate_id)
            for negated_score, candidate_id, label in ranked
            if label == anchor_label and candidate_id != anchor_id
        ]
        negatives = [
            (candidate_id, -negated_score)
            for negated_score, candidate_id, label in ranked
            if label != anchor_label
        ]
        for positive_score, positive_id in positives[:5]:
            hard_negatives = [
                (candidate_id, positive_score, score)
                for candidate_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            triples.update(
                (anchor_id, positive_id, rank, *row)
                for rank, row in enumerate(hard_negatives[:10], 1)
            )
    return triples


def collect_mined_triples(
    spark, rows: list[tuple], anchor_interval: int, rules: MiningRules = MiningRules()
) -> Counter:
    triples_df = mine_hard_negatives(
        table(spark, "embeddings", rows), F.col("vec_id") % anchor_interval == 0, rules
    )
    assert_scalable(triples_df)
    return Counter(map(tuple, triples_df.collect()))


@pytest.mark.parametrize(
    "rules", [MiningRules(), MiningRules(shard_rows=60, block_rows=16)]
)
def test_matches_brute_force_with_ties_label_skew_and_edge_cases(
    spark, stored_plans, rules
):
    rng = random.Random(0)
    rows = [
        (
            vec_id,
            [rng.randint(-3, 3) / 256 for _ in range(4)],
            rng.choice([0, 0, 0, 1, 2, -3]),
        )
        for vec_id in range(-100, 500)
    ]
    rows += [
        (1000, None, 0),
        (1010, [0.5, None], 0),
        (1020, [math.nan], 1),
        (1030, [-math.inf], 1),
        (1040, [0.5], None),
        (None, [0.5], 0),
        (1050, [], 1),
        (1060, [0.0] * 4, 2),
        (1070, [2.0**100], 0),
        (1080, [0.01], 0),
        (1090, [0.01] * 6, 1),
        (1100, [0.01] * 4, 77),
        (1110, [2.0**19, 0.0], 0),
        (1111, [2.0**19], 0),
        (1112, [2.0**18], 1),
        rows[200],
        rows[200],
        rows[201],
        (100, [0.01, 0.0, -0.01], 2),
    ]
    expected = brute_force_triples(rows, 10)
    assert collect_mined_triples(spark, rows, 10, rules) == expected
    assert len(expected) > 2000


def test_matches_brute_force_on_sample_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    triples_df = queries.hard_negatives(spark, data_dir)
    expected = brute_force_triples(
        read_table(spark, data_dir, "embeddings").collect(), 100
    )
    assert Counter(map(tuple, triples_df.collect())) == expected
    assert [dtype for _, dtype in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_score_range_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = [
        (1, 100, 0),
        (2, -100, 0),
        (3, 91, 1),
        (4, 90, 1),
        (5, 30, 1),
        (6, 29, 1),
        (7, -50, 1),
    ]
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, score, label in scores),
    ]
    assert sorted(collect_mined_triples(spark, rows, 100)) == [
        (0, 1, 1, 4, 100, 90),
        (0, 1, 2, 5, 100, 30),
    ]


def test_scan_terminates_early_without_dropping_ties():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    anchor = np.array([5, 0, -7])
    candidate_mask = np.ones(len(vectors), bool)
    unbounded_ranges = [(-(2**62), 2**62)]
    row_indices, scores = SortedLists(vectors).scan(
        anchor, candidate_mask, unbounded_ranges, 10
    )
    assert len(row_indices) < len(vectors) / 5
    assert sorted(scores)[-10:] == sorted(vectors @ anchor)[-10:]

    vectors[:500] = 1000, 0, -1000
    row_indices, _ = SortedLists(vectors).scan(
        anchor, candidate_mask, unbounded_ranges, 10
    )
    assert set(range(500)) <= set(row_indices)
    assert len(row_indices) < 2000


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert not collect_mined_triples(spark, [], 100)
    assert not collect_mined_triples(spark, [(1, [1.0], 0), (2, [1.0], 0)], 100)
    with pytest.raises(ValueError, match="min_percent"):
        replace(MiningRules(), min_percent=95)
