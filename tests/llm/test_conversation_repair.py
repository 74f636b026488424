"""Test conversation repair against a brute-force reference. All conversations and their defects are synthetic."""

import hashlib
import itertools
import random
from collections import defaultdict

import pytest

from tests.builders import rows
from tests.llm import brute_force
from tests.llm.samples import table
from tests.plans import assert_scalable
from zonecast.llm import conversation_repair, repair_search
from zonecast.llm.conversation_repair import (
    PART_TURNS,
    repair_conversations,
    repair_report,
    repaired_turns,
)
from zonecast.llm.repair_search import EditCosts


def make_corrupted_conversation(conv_id: int | None, num_turns: int) -> list[tuple]:
    rng = random.Random(num_turns * 1000 + (conv_id or 0))
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, turn + 3, 0]),
            rng.choice(
                [("user", "assistant")[turn % 2]] * 9
                + ["user", "system", "system", "tool", "agent", None]
            ),
            rng.choice(
                [f"line {turn}. "] * 6
                + [f"cut {turn}", "again?", "again?", " \t\n", "\xa0", "", None]
            ),
        )
        for turn in range(num_turns)
    ]


def audit(shape, costs: EditCosts = EditCosts()) -> tuple[int, str]:
    edit_steps = repair_search.cheapest_edits(tuple(shape), costs)
    return sum(step.cost for step in edit_steps), "".join(
        step.edit for step in edit_steps
    )


def test_search_matches_brute_force_on_all_short_conversations():
    text_templates = {None: "line {}.", "truncated": "cut {}", "blank": ""}
    turn_types = [(role, fault) for role in "suat" for fault in (None, "truncated")] + [
        ("u", "blank")
    ]
    for shape in (
        shape
        for size in range(5)
        for shape in itertools.product(turn_types, repeat=size)
    ):
        report, _ = brute_force.repair(
            [
                (i, role, text_templates[fault].format(i))
                for i, (role, fault) in enumerate(shape)
            ]
        )
        assert audit(shape) == report[5:7]


def test_search_minimizes_cost_and_breaks_ties_in_ascii_order():
    two_user_turns = [("u", None), ("u", None)]
    assert audit(two_user_turns) == (3, "KR")
    assert audit(two_user_turns, EditCosts(rerole=9)) == (6, "KIKI")
    assert audit(two_user_turns, EditCosts(rerole=9, insert=4)) == (8, "DD")
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


@pytest.mark.parametrize("part_turns", [PART_TURNS, 3])
def test_reports_and_turns_match_brute_force_regardless_of_chunk_size(
    spark, stored_plans, part_turns
):
    turns = [
        row
        for conv_id in range(150)
        for row in make_corrupted_conversation(conv_id, 1 + conv_id % 14)
    ]
    turns += (
        make_corrupted_conversation(None, 9)
        + make_corrupted_conversation(-1, 400)
        + [(200, 1, "user", "same.")] * 150
    )
    turns += [
        (201, 0, "user", "x" * 300_000 + "?"),
        (201, 1, "user", "x" * 300_000 + "!"),
        (201, None, None, None),
    ]
    turns_by_conv_id = defaultdict(list)
    for conv_id, *row in turns:
        turns_by_conv_id[conv_id].append(row)
    expected = {
        conv_id: brute_force.repair(conv_turns)
        for conv_id, conv_turns in turns_by_conv_id.items()
    }

    random.Random(0).shuffle(turns)
    repairs_df = repair_conversations(
        table(spark, "conversations", turns), part_turns=part_turns
    )
    report_df = repair_report(repairs_df)
    assert_scalable(report_df)
    assert sorted(rows(report_df), key=repr) == sorted(
        ((key, *result[0]) for key, result in expected.items()), key=repr
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, conv_turns) in expected.items()
        for i, turn in enumerate(conv_turns)
    ]
    assert sorted(
        rows(repaired_turns(repairs_df).drop("old_turn")), key=repr
    ) == sorted(expected_turns, key=repr)


def test_skewed_conversation_is_repaired_in_bounded_chunks_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "MAX_BROADCAST_BYTES", 0)
    turns_df = spark.range(6000).selectExpr(
        "if(id < 2000, -1, id DIV 4) AS conv_id",
        "id AS turn",
        "concat(id, '.') AS text",
        "if(id % 2 = 0 OR id = 1001, 'user', 'assistant') AS role",
    )
    repairs_df = repair_conversations(turns_df)
    assert max(rows(repairs_df.selectExpr("size(steps)"))) == (PART_TURNS,)
    assert rows(repair_report(repairs_df).filter("cost > 0"), "audit") == [
        ("K" * 1001 + "R" + "K" * 998,)
    ]


def test_handles_empty_input_and_reports_missing_conversations(spark):
    repairs_df = repair_conversations(table(spark, "conversations", []))
    assert repair_report(repairs_df).count() == repaired_turns(repairs_df).count() == 0
    expected_df = table(
        spark, "conversations", [(7, 0, "user", "lost"), (7, 1, "assistant", "too")]
    )
    assert rows(repair_report(repairs_df, expected_df)) == [
        (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
