"""Brute-force reference implementations of several operators."""

import hashlib
import re
from collections.abc import Callable
from itertools import combinations, pairwise, product
from operator import add

import numpy as np


def fold(text: str) -> str:
    normalized_chars = (
        char.lower()[0] if char.isalnum() or char == "\u0301" else " " for char in text
    )
    return " ".join("".join(normalized_chars).split())


def _last_dp_row(pattern: str, text: str, first_row: np.ndarray) -> np.ndarray:
    row = first_row
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), dtype="U1")
    for char in pattern:
        min_costs = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        ]
        row = np.minimum.accumulate(min_costs - offsets) + offsets
    return row


def levenshtein(source: str, target: str) -> int:
    return int(_last_dp_row(source, target, np.arange(len(target) + 1))[-1])


def min_substring_distances(patterns: list[str], text: str) -> list[int]:
    """Return each pattern's minimum edit distance to any substring of the text. Patterns must have equal length."""
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    text_codes = np.array(list(map(ord, text)))
    dp_rows = np.zeros((len(patterns), len(offsets)), np.int16)
    for pattern_codes in np.array([list(map(ord, pattern)) for pattern in patterns]).T:
        min_costs = dp_rows + 1
        min_costs[:, 1:] = np.minimum(
            min_costs[:, 1:], dp_rows[:, :-1] + (text_codes != pattern_codes[:, None])
        )
        dp_rows = np.minimum.accumulate(min_costs - offsets, axis=1) + offsets
    return dp_rows.min(axis=1).tolist()


def groups(count: int, has_edge: Callable[[int, int], bool]) -> list[int]:
    """Label each node with the smallest node id in its connected component by checking all pairs."""
    labels = list(range(count))
    for left, right in combinations(range(count), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def repair(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair a conversation's ``(turn, role, text)`` rows by exhaustive search and return the report and turns.

    Among partial repairs that end in the same role, keep only the cheapest, breaking ties by the ASCII order
    of the audit string.
    """
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    faults, partial_repairs = [], [(0, "", [])]

    def encode_roles(turns: list[tuple]) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def expand_with_insertions(repairs: list[tuple]) -> list[tuple]:
        insertions = [
            roles
            for size in range(3)
            for roles in product(("user", "assistant"), repeat=size)
        ]
        return [
            (
                cost + 3 * len(roles),
                audit + "I" * len(roles),
                turns + [(role, "") for role in roles],
            )
            for cost, audit, turns in repairs
            for roles in insertions
        ]

    for i, (_, _, role, text) in enumerate(rows):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault_checks = (
            not stripped,
            (role, text) in [row[2:] for row in rows[:i]],
            not stripped.endswith(tuple(".!?")),
            True,
        )
        faults.append(fault_checks.index(True))
        truncation_cost = 3 * (faults[-1] == 2)
        edits = [(4, "D", [])]
        if faults[-1] >= 2:
            edits += [
                (truncation_cost, "K", [(role, text)]),
                *(
                    (3 + truncation_cost, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        candidates = [
            tuple(map(add, prefix, edit))
            for prefix in expand_with_insertions(partial_repairs)
            for edit in edits
        ]
        valid_candidates = [
            candidate
            for candidate in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", encode_roles(candidate[2]))
        ]
        partial_repairs = list(
            {
                encode_roles(candidate[2][-1:]): candidate
                for candidate in valid_candidates
            }.values()
        )

    cost, audit, turns = min(
        candidate
        for candidate in expand_with_insertions(partial_repairs)
        if re.fullmatch("(s?(ua)+)?", encode_roles(candidate[2]))
    )
    turn_numbers = {turn for has_turn_number, turn, *_ in rows if has_turn_number}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise(encode_roles([row[2:] for row in rows]))
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    return (
        gaps,
        *map(faults.count, range(3)),
        illegal_transitions,
        cost,
        audit,
        digest,
    ), turns
