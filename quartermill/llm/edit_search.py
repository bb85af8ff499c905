"""Search for the minimum-cost edits that give a conversation a valid role order, by iterative-deepening A* (Korf 1985).

A valid conversation is either empty, or an optional system message followed by user/assistant message pairs.
The search uses only two characters per message: the initial of its role and its fault code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

# A state is the role of the last message. The goal CLOSED matches either valid end state, START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT, CLOSED = range(5)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Minimum cost of fixing a misplaced message, on top of any truncation cost.
_MIN_MISPLACED_COST = min(COSTS[INSERT], COSTS[REROLE], COSTS[DELETE] - TRUNCATION_COST)


class EditStep(NamedTuple):
    """An edit and its result: the number of messages consumed, the new state, and the cumulative cost."""

    edit: str
    done: int
    state: int
    cost: int


class RepairPath(NamedTuple):
    """A repair of consecutive parts of a conversation: its cost, and the states before, between and after the parts."""

    cost: int
    states: Sequence[int]


class EditSearch:
    """Searches for the edits that take a sequence of messages to a given ``goal`` state.

    An insertion is attributed to the following message, so only a search for ``CLOSED`` may end with one.
    """

    def __init__(self, initials: str, faults: str, goal: int = CLOSED):
        self._initials = initials
        self._faults = faults
        self._goal = goal
        # Transposition table: a lower bound on the remaining cost from each node where a search has failed.
        self._failed: dict[tuple[int, int], float] = {}
        self._unavoidable = [0] * (len(faults) + 1)
        self._last_system = -1
        unpaired_role = None
        for i in reversed(range(len(faults))):
            if faults[i] in (BLANK, DUPLICATE):
                cost = COSTS[DELETE]
            else:
                is_misplaced = initials[i] not in "ua" or initials[i] == unpaired_role
                unpaired_role = None if is_misplaced else initials[i]
                cost = _MIN_MISPLACED_COST * is_misplaced + TRUNCATION_COST * (
                    faults[i] == TRUNCATED
                )
                if initials[i] == "s":
                    self._last_system = max(self._last_system, i)
            self._unavoidable[i] = self._unavoidable[i + 1] + cost

    def _accepts(self, step: EditStep) -> bool:
        goals = (START, ASSISTANT) if self._goal == CLOSED else (self._goal,)
        return step.done == len(self._faults) and step.state in goals

    def _estimate(self, consumed: int, state: int) -> float:
        """Return a lower bound on the remaining cost (an admissible heuristic).

        Counts faults, roles other than user and assistant, and disjoint pairs of adjacent messages with the same role.
        """
        can_keep_system = state == START and consumed <= self._last_system
        if (
            self._goal in (START, SYSTEM)
            and state != self._goal
            and not (self._goal == SYSTEM and can_keep_system)
        ):
            return inf
        return self._unavoidable[consumed] - _MIN_MISPLACED_COST * can_keep_system

    def _least_total(self, step: EditStep) -> float:
        node = step.done, step.state
        return step.cost + (
            self._failed[node] if node in self._failed else self._estimate(*node)
        )

    def _next_steps(self, step: EditStep) -> Iterator[EditStep]:
        """Yield the successors of ``step`` in ASCII order of their edit codes."""
        _, consumed, state, cost = step
        expected_role = ASSISTANT if state == USER else USER
        has_remaining = consumed < len(self._faults)
        if has_remaining:
            yield EditStep(DELETE, consumed + 1, state, cost + COSTS[DELETE])
        if has_remaining or self._goal == CLOSED:
            yield EditStep(INSERT, consumed, expected_role, cost + COSTS[INSERT])
        if has_remaining and self._faults[consumed] not in (BLANK, DUPLICATE):
            cost += TRUNCATION_COST * (self._faults[consumed] == TRUNCATED)
            if state == START and self._initials[consumed] == "s":
                yield EditStep(KEEP, consumed + 1, SYSTEM, cost + COSTS[KEEP])
            edit = (
                KEEP if self._initials[consumed] == ROLES[expected_role][0] else REROLE
            )
            yield EditStep(edit, consumed + 1, expected_role, cost + COSTS[edit])

    def cheapest(self, entry: int = START) -> list[EditStep] | None:
        """Return the cheapest path from ``entry``, starting with a no-op step, or None if the goal is unreachable.

        Each iteration's bound is the lowest total cost pruned by the previous one, and edits are tried in ASCII order.
        The first accepted path therefore has minimum cost, with ties broken by the ASCII order of the edit codes.
        """
        root = EditStep("", 0, entry, 0)
        while (bound := self._least_total(root)) < inf:
            path = [root]
            while path and not self._accepts(current := path[-1]):
                min_pruned_cost = inf
                for step in self._next_steps(current):
                    if (estimated_cost := self._least_total(step)) <= bound:
                        path.append(step)
                        break
                    min_pruned_cost = min(min_pruned_cost, estimated_cost)
                else:
                    self._failed[current.done, current.state] = (
                        min_pruned_cost - current.cost
                    )
                    path.pop()
            if path:
                return path
        return None


def audit_of(path: Iterable[EditStep]) -> str:
    """Concatenate a path's edit codes into an audit string."""
    return "".join(step.edit for step in path)


def ways_through(initials: str, faults: str, is_last: bool) -> list[RepairPath]:
    """Return a part's cheapest path from each state to each reachable goal, sorted by audit string."""
    searches = {
        goal: EditSearch(initials, faults, goal)
        for goal in ([CLOSED] if is_last else STATES)
    }
    candidates = [
        (audit_of(path), RepairPath(path[-1].cost, (entry, goal)))
        for goal, search in searches.items()
        for entry in STATES
        if (path := search.cheapest(entry))
    ]
    return [repair_path for _, repair_path in sorted(candidates)]


def chain_paths(parts: Iterable[Sequence[RepairPath]]) -> list[RepairPath]:
    """Combine the paths of consecutive parts into the cheapest path per entry state and goal, in audit string order.

    Every path through a part ends with the edit of its last message, so none is a prefix of another, and the first
    part in which two paths differ determines their order.
    """
    paths = [RepairPath(0, (state,)) for state in STATES]
    for part in parts:
        extended_paths = [
            RepairPath(path.cost + next_path.cost, (*path.states, next_path.states[-1]))
            for path in paths
            for next_path in part
            if next_path.states[0] == path.states[-1]
        ]
        best_by_endpoints: dict[tuple[int, int], RepairPath] = {}
        for path in sorted(extended_paths, key=lambda path: path.cost):
            best_by_endpoints.setdefault((path.states[0], path.states[-1]), path)
        paths = [
            path
            for path in extended_paths
            if best_by_endpoints[path.states[0], path.states[-1]] is path
        ]
    return paths
