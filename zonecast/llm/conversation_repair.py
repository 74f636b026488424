"""Repair conversation structure with minimum-cost edits, keeping an audit trail of every edit.

A conversation is valid if it is empty, or consists of an optional system turn followed by user/assistant
turn pairs. Roles are identified by their first character. A turn has at most one *fault*, checked in this order:

* ``blank``: the text is empty or only ASCII whitespace. The turn must be deleted.
* ``duplicate``: an earlier turn has the same role and text. The turn must be deleted.
* ``truncated``: the last non-whitespace character is not one of ``.!?``. Keeping the turn incurs a penalty.

Conversations are repaired in *parts* of bounded size using ``repair_search``. Most fit in a single part and
need one shuffle. Longer ones are range-sorted and split. Each part computes the minimum-cost path between
every pair of grammar states, and a tree reduction over these paths resolves the state at each part boundary.
The parts can then be repaired in parallel, with the same edits as a single search over the full conversation.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm import repair_search
from zonecast.llm.batches import map_rows
from zonecast.llm.corpus import valid_text
from zonecast.llm.repair_search import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    TRUNCATED,
    RepairPath,
    EditCosts,
)
from zonecast.llm.stages import store
from zonecast.operators.ranking import with_group_position
from zonecast.operators.skew import join_salted
from zonecast.sources.workspace import MAX_BROADCAST_BYTES, estimate_size_bytes, spread

PART_TURNS = 64

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_PART_KEY_SCHEMA = "conversation struct<conv_id: bigint>, part bigint"
_CROSSINGS_SCHEMA = (
    f"{_PART_KEY_SCHEMA}, crossings array<struct<cost: bigint, states: array<int>>>"
)
_REPAIRS_SCHEMA = (
    "conv_id bigint, part bigint, steps array<struct<"
    "edit: string, cost: int, turn: bigint, fault: string, old_role: string, role: string, text: string>>"
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_SCHEMA = f"conv_id bigint, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, audit string, repaired_sha256 string"


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per ``conv_id`` and ``part``.

    ``steps`` lists the part's edits in order. Each has a one-letter ``edit`` code and ``cost``; the source
    row's ``turn``, ``fault`` and ``old_role`` (all null for an insertion); and the resulting ``role`` and
    ``text``. ``whole`` is true if the conversation has only one part. Cost ties are broken by the lowest
    edit code sequence in ASCII order. ``part_turns`` bounds the work per task and does not affect the edits.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as empty,
    and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Texts are
    compared in full regardless of length. Empty input returns no rows; other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    turns = conversations.select(
        F.struct(conversations["conv_id"].cast("long").alias("conv_id")).alias(
            "conversation"
        ),
        conversations["turn"].cast("long").alias("turn"),
        valid_text(conversations, "role"),
        valid_text(conversations),
    )
    turn_counts = turns.groupBy("conversation").agg(F.count("*").alias("n_rows"))
    long_conversations = store(turn_counts.filter(F.col("n_rows") > part_turns))
    max_turns = long_conversations.select(F.max("n_rows")).first()[0]

    def compute_repairs(parts: DataFrame, is_whole: bool) -> DataFrame:
        return map_rows(
            parts, partial(_repair_parts, costs=costs), _REPAIRS_SCHEMA
        ).withColumn("whole", F.lit(is_whole))

    if not max_turns:
        return compute_repairs(_collect_unsplit_conversations(turns), True)
    if estimate_size_bytes(long_conversations) <= MAX_BROADCAST_BYTES:
        joined = turns.join(F.broadcast(long_conversations), "conversation", "left")
    else:
        joined = join_salted(
            turns,
            long_conversations,
            "conversation",
            F.struct("turn", F.spark_partition_id()),
            "left",
        )
    parts = store(
        _split_long_conversations(joined.filter("n_rows IS NOT NULL"), part_turns)
    )
    crossings = map_rows(
        spread(parts, "conversation", "part"),
        partial(_compute_part_crossings, costs=costs),
        _CROSSINGS_SCHEMA,
    )
    boundary_states = _resolve_boundary_states(
        crossings, math.ceil(max_turns / part_turns), fan_in=part_turns
    )
    unsplit_repairs = compute_repairs(
        _collect_unsplit_conversations(joined.filter("n_rows IS NULL")), True
    )
    return unsplit_repairs.union(
        compute_repairs(parts.join(boundary_states, ["conversation", "part"]), False)
    )


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, ``turn`` (renumbered from 0), ``role``, ``text`` and ``old_turn``."""
    retained_steps = F.filter("steps", lambda step: step.edit != DELETE)
    turns = repairs.select(
        F.struct("conv_id").alias("conversation"),
        "part",
        "whole",
        F.posexplode(retained_steps).alias("in_part", "step"),
    )
    split_turns = with_group_position(
        store(turns.filter("NOT whole")), ["conversation"], ["part", "in_part"]
    )
    numbered = (
        turns.filter("whole")
        .withColumn("position", F.col("in_part"))
        .unionByName(split_turns.drop("population"))
    )
    return numbered.selectExpr(
        "conversation.conv_id",
        "position AS turn",
        "step.role",
        "step.text",
        "step.turn AS old_turn",
    )


def repair_report(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Summarise the faults found and edits applied, with one row per ``conv_id``.

    ``gaps`` counts missing turn numbers between the minimum and maximum, each fault has a count column, and
    ``illegal`` counts invalid role transitions between adjacent turns. ``audit`` concatenates the edit codes
    and ``cost`` is their total cost. ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    A ``conv_id`` that appears only in ``expected`` is reported as an empty conversation.

    The hash must be computed sequentially, so all parts of a long conversation stream through a single task.
    """
    sorted_parts = (
        repairs.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    report = map_rows(
        repairs.filter("whole").union(sorted_parts), _summarise_repairs, _REPORT_SCHEMA
    )
    if expected is None:
        return report
    expected_ids = expected.select(
        expected["conv_id"].cast("long").alias("expected_id")
    ).distinct()
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        report.join(
            expected_ids, F.col("conv_id").eqNullSafe(F.col("expected_id")), "full"
        )
        .select(F.coalesce("conv_id", "expected_id").alias("conv_id"), *defaults)
        .fillna(defaults)
    )


def _collect_sorted_turns(seen: Column) -> Column:
    return F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", seen.alias("seen")))
    ).alias("turns")


def _default_boundary_states() -> dict[str, Column]:
    return {"entry": F.lit(repair_search.START), "goal": F.lit(repair_search.FINISHED)}


def _collect_unsplit_conversations(turns: DataFrame) -> DataFrame:
    grouped = (
        turns.repartition("conversation")
        .groupBy("conversation")
        .agg(_collect_sorted_turns(F.lit(False)))
    )
    return grouped.withColumns({"part": F.lit(0), **_default_boundary_states()})


def _split_long_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts. ``seen`` flags duplicates by role and text, including across parts."""
    # Use the input partition id as a tie-breaker so identical rows can span multiple range partitions.
    with_partition_id = store(turns.withColumn("origin", F.spark_partition_id()))
    numbered = with_group_position(
        with_partition_id, ["conversation"], ["turn", "role", "text", "origin"]
    )
    first_seen = numbered.groupBy("conversation", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("position")
    )
    join_keys = ["conversation", "position"]
    return (
        numbered.join(
            first_seen.selectExpr(*join_keys, "true AS new"), join_keys, "left"
        )
        .groupBy("conversation", F.expr(f"position DIV {part_turns} AS part"))
        .agg(
            _collect_sorted_turns(F.isnull("new")),
            F.expr("any(position + 1 = population) AS last"),
        )
    )


def _resolve_boundary_states(
    reports: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Find each part's optimal ``entry`` and ``goal`` states by tree reduction, merging ``fan_in`` parts at a time."""
    if max_parts == 1:
        return reports.select("conversation", "part").withColumns(
            _default_boundary_states()
        )
    runs = reports.groupBy("conversation", F.expr(f"part DIV {fan_in} AS part")).agg(
        F.expr("sort_array(collect_list(struct(part, crossings))).crossings AS members")
    )
    chained = store(map_rows(runs, _chain_runs, _CROSSINGS_SCHEMA))
    best_path_expr = "filter(crossings.states, states -> states[0] = entry AND element_at(states, -1) = goal)[0]"
    return (
        chained.join(
            _resolve_boundary_states(chained, math.ceil(max_parts / fan_in), fan_in),
            ["conversation", "part"],
        )
        .selectExpr("conversation", "part", f"{best_path_expr} AS states")
        .selectExpr("*", "explode(sequence(0, size(states) - 2)) AS at")
        .selectExpr(
            "conversation",
            f"part * {fan_in} + at AS part",
            "states[at] AS entry",
            "states[at + 1] AS goal",
        )
    )


def _shape(turns: list[dict]) -> repair_search.Shape:
    seen_keys, shape = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        stripped_text = turn["text"].rstrip(_WHITE_SPACE)
        if not stripped_text:
            fault = BLANK
        elif turn["seen"] or dedup_key in seen_keys:
            fault = DUPLICATE
        else:
            fault = None if stripped_text[-1] in ".!?" else TRUNCATED
        seen_keys.add(dedup_key)
        shape.append((turn["role"][:1], fault))
    return tuple(shape)


def _compute_part_crossings(parts: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    for part in parts:
        crossings = repair_search.crossings(_shape(part["turns"]), costs, part["last"])
        yield {
            "conversation": part["conversation"],
            "part": part["part"],
            "crossings": crossings,
        }


def _chain_runs(runs: Iterable[dict]) -> Iterator[dict]:
    for run in runs:
        member_paths = (
            [RepairPath(**crossing) for crossing in member] for member in run["members"]
        )
        yield run | {"crossings": repair_search.chain_paths(member_paths)}


def _repair_parts(parts: Iterable[dict], costs: EditCosts) -> Iterator[dict]:
    for part in parts:
        shape, steps = _shape(part["turns"]), []
        for edit, cost, role, (n_consumed, _) in repair_search.cheapest_edits(
            shape, costs, part["entry"], part["goal"]
        ):
            if edit == INSERT:
                steps.append((edit, cost, None, None, None, role, ""))
            else:
                source, (_, fault) = (
                    part["turns"][n_consumed - 1],
                    shape[n_consumed - 1],
                )
                steps.append(
                    (
                        edit,
                        cost,
                        source["turn"],
                        fault,
                        source["role"],
                        role or source["role"],
                        source["text"],
                    )
                )
        yield {
            "conv_id": part["conversation"]["conv_id"],
            "part": part["part"],
            "steps": steps,
        }


def _summarise_repairs(repairs: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(repairs, itemgetter("conv_id")):
        counts, audit, digest, separator, previous = (
            Counter(),
            bytearray(),
            hashlib.sha256(),
            "",
            None,
        )
        for step in (step for part in parts for step in part["steps"]):
            audit += step["edit"].encode()
            counts["cost"] += step["cost"]
            if step["edit"] != DELETE:
                digest.update(f"{separator}{step['role']}:{step['text']}".encode())
                separator = "\n"
            if step["edit"] != INSERT:
                counts[step["fault"]] += 1
                if previous:
                    counts["illegal"] += (
                        previous["old_role"][:1] + step["old_role"][:1]
                        not in _VALID_ROLE_TRANSITIONS
                    )
                    counts["gaps"] += (
                        0
                        if previous["turn"] is None
                        else max(step["turn"] - previous["turn"] - 1, 0)
                    )
                previous = step
        totals = {name: counts[name] for name in _COUNT_COLUMNS}
        yield {
            "conv_id": conv_id,
            **totals,
            "audit": audit.decode(),
            "repaired_sha256": digest.hexdigest(),
        }
