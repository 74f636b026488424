"""Iterative-deepening A* (IDA*; Korf, 1985) for the minimum-cost edits that make conversation roles alternate.

A node is a turn position and a *state* of the grammar ``(system? (user assistant)+)?``. Each iteration runs
a depth-first search under a cost bound and tries edits in ASCII order: Delete, Insert, Keep, Rerole.
The bound never exceeds the optimal cost, so the first accepting path is the cheapest, with ties broken by
ASCII order. A transposition table caches a proven lower bound on the remaining cost of each failed node.
"""

import functools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
# Sentinel goal for a conversation's final turns: matches any accepting state.
FINISHED = len(STATES)

_TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A sequence of turns reduced to what the search needs: one (role initial, fault) pair per turn.
Shape = tuple[tuple[str, str | None], ...]
_Node = tuple[int, int]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but a ``truncated`` turn incurs a penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )


class EditStep(NamedTuple):
    """A single edit, with the ``role`` it assigns (if any) and the successor ``node``."""

    edit: str
    cost: int
    role: str | None
    node: _Node


class RepairPath(NamedTuple):
    """A minimum-cost path through consecutive chunks, with the ``states`` before, between and after them."""

    cost: int
    states: Sequence[int]


@functools.lru_cache(maxsize=2**12)
def cheapest_edits(
    shape: Shape, costs: EditCosts, entry: int = START, goal: int = FINISHED
) -> list[EditStep] | None:
    """Return the minimum-cost edits over all turns from ``entry`` to ``goal``, or None if it is unreachable.

    Ties are broken by the ASCII order of the edits.
    """
    return _RepairSearch(shape, costs, goal).run(entry)


def crossings(shape: Shape, costs: EditCosts, is_last: bool) -> list[RepairPath]:
    """Return one chunk's minimum-cost path for each reachable pair of states, in the ASCII order of the edits."""
    paths = []
    for goal in [FINISHED] if is_last else STATES:
        search = _RepairSearch(shape, costs, goal)
        for entry in STATES:
            if moves := search.run(entry):
                path = RepairPath(sum(move.cost for move in moves), [entry, goal])
                paths.append(([move.edit for move in moves], path))
    return [path for _, path in sorted(paths)]


def chain_paths(paths_by_chunk: Iterable[Sequence[RepairPath]]) -> list[RepairPath]:
    """Combine the paths of consecutive chunks into minimum-cost end-to-end paths, in the ASCII order of the edits.

    An insertion belongs to the turn that follows it, so none of a chunk's edit sequences is a prefix of another.
    Combined paths therefore sort in the same order as their per-chunk paths.
    """
    paths = [RepairPath(0, [state]) for state in STATES]
    for chunk_paths in paths_by_chunk:
        best: dict[tuple[int, int], RepairPath] = {}
        for cost, states in paths:
            for step in chunk_paths:
                endpoints = states[0], step.states[-1]
                if step.states[0] == states[-1] and (
                    endpoints not in best or cost + step.cost < best[endpoints].cost
                ):
                    best.pop(endpoints, None)
                    best[endpoints] = RepairPath(
                        cost + step.cost, [*states, endpoints[1]]
                    )
        paths = list(best.values())
    return paths


class _RepairSearch:
    """IDA* search for a single goal. Its transposition table is valid for every entry state."""

    def __init__(self, shape: Shape, costs: EditCosts, goal: int):
        self._shape = shape
        self._costs = costs
        self._goal = goal
        self._accepting = {
            (len(shape), state)
            for state in ((START, ANSWERED) if goal == FINISHED else (goal,))
        }
        min_cost = {
            None: 0,
            BLANK: costs.delete,
            DUPLICATE: costs.delete,
            TRUNCATED: min(costs.truncated, costs.delete),
        }
        self._forced_ahead = [
            *accumulate((min_cost[fault] for _, fault in reversed(shape)), initial=0)
        ][::-1]
        prompt_positions = (
            pos
            for pos, turn in enumerate(shape)
            if turn in (("s", None), ("s", TRUNCATED))
        )
        self._last_prompt = max(prompt_positions, default=-1)
        self._failed: dict[_Node, float] = {}
        self._moves = functools.cache(lambda node: tuple(self._list_moves(*node)))

    def run(self, entry: int) -> list[EditStep] | None:
        """Increase the cost bound until an accepting path is found. Return None if there is none."""
        while (bound := self._estimate((0, entry))) < math.inf:
            if (moves := self._descend((0, entry), bound)) is not None:
                return moves
        return None

    def _descend(self, root: _Node, bound: float) -> list[EditStep] | None:
        stack = [(None, root, bound, iter(self._moves(root)))]
        while stack:
            _, node, budget, remaining_moves = stack[-1]
            if node in self._accepting:
                return [frame[0] for frame in stack[1:]]
            for move in remaining_moves:
                if move.cost + self._estimate(move.node) <= budget:
                    stack.append(
                        (
                            move,
                            move.node,
                            budget - move.cost,
                            iter(self._moves(move.node)),
                        )
                    )
                    break
            else:
                lower_bounds = (
                    move.cost + self._estimate(move.node) for move in self._moves(node)
                )
                self._failed[node] = min(lower_bounds, default=math.inf)
                stack.pop()
        return None

    def _estimate(self, node: _Node) -> float:
        """Return a lower bound on the cost from ``node`` to the goal (an admissible heuristic)."""
        if node in self._failed:
            return self._failed[node]
        pos, state = node
        if (
            self._goal in (START, PROMPTED)
            and state != self._goal
            and (state != START or pos > self._last_prompt)
        ):
            return math.inf
        return self._forced_ahead[pos]

    def _list_moves(self, pos: int, state: int) -> Iterator[EditStep]:
        costs = self._costs
        role = "assistant" if state == ASKED else "user"
        next_state = _TRANSITIONS[state, role[0]]
        insertion = EditStep(INSERT, costs.insert, role, (pos, next_state))
        if pos == len(self._shape):
            if self._goal == FINISHED:
                yield insertion
            return
        yield EditStep(DELETE, costs.delete, None, (pos + 1, state))
        yield insertion
        role_initial, fault = self._shape[pos]
        if fault in (None, TRUNCATED):
            penalty = costs.truncated if fault else 0
            if (state, role_initial) in _TRANSITIONS:
                yield EditStep(
                    KEEP, penalty, None, (pos + 1, _TRANSITIONS[state, role_initial])
                )
            yield EditStep(REROLE, costs.rerole + penalty, role, (pos + 1, next_state))
