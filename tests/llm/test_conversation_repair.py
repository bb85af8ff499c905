"""Tests for conversation repair. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermill.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from quartermill.llm.edit_search import (
    START,
    EditSearch,
    audit_of,
    chain_paths,
    ways_through,
)
from quartermill.session import literal_table
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import bag

ROLES = {"u": "user", "a": "assistant"}
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def enumerate_repairs(role_codes, faults):
    """Yield the cost and audit string of every edit sequence with a valid role order, up to two insertions per position."""
    insertions = [
        ("I" * len(roles), roles, 2 * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role_code, fault in zip(role_codes, faults):
        penalty = int(fault == "t")
        keep_or_relabel = (
            []
            if fault in "bd"
            else [
                ("K", role_code, penalty),
                ("R", "u", 2 + penalty),
                ("R", "a", 2 + penalty),
            ]
        )
        choices += [[("D", "", 3), *keep_or_relabel], insertions]
    for audit, roles, costs in (zip(*edits) for edits in product(*choices)):
        if VALID_ROLE_PATTERN.fullmatch("".join(roles)):
            yield sum(costs), "".join(audit)


def reference_repair(messages, faults):
    """Return the optimal repair's cost, audit string and messages by uniform-cost search, breaking ties on audit."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_codes, repaired = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:], audit[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:], audit[-1:]))
        if position == len(messages) and VALID_ROLE_PATTERN.fullmatch(role_codes):
            return cost, audit, repaired
        transitions = [("I", 2, 0, role, "") for role in ROLES.values()]
        if position < len(messages):
            heapq.heappush(
                frontier, (cost + 3, audit + "D", position + 1, role_codes, repaired)
            )
            (original_role, text), penalty = messages[position], faults[position] == "t"
            if faults[position] not in "bd":
                transitions += [
                    ("K", penalty, 1, original_role, text),
                    *(("R", 2 + penalty, 1, role, text) for role in ROLES.values()),
                ]
        for edit, edit_cost, consumed, role, text in transitions:
            extended = role_codes + (role[:1] or "?"), (*repaired, (role, text))
            heapq.heappush(
                frontier,
                (cost + edit_cost, audit + edit, position + consumed, *extended),
            )


def reference_report(rows, conv_ids):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id in conv_ids:
        sorted_rows = sorted(conversations[conv_id])
        turns, messages = {turn for has_turn, turn, *_ in sorted_rows if has_turn}, [
            row[2:] for row in sorted_rows
        ]
        faults = ""
        for i, message in enumerate(messages):
            last_char = message[1].rstrip(" \t\n\x0b\x0c\r")[-1:]
            faults += (
                "b"
                if not last_char
                else (
                    "d"
                    if message in messages[:i]
                    else "-" if last_char in ".!?" else "t"
                )
            )
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, repaired = reference_repair(messages, faults)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, gaps, *map(
            faults.count, "bdt"
        ), invalid_transitions, cost, audit, digest


def make_conversations_df(spark, rows):
    df = literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "fault", "part", "size", "position"]
        }
    )


def conversation_strategy(max_messages):
    messages = st.lists(
        st.tuples(st.sampled_from("suuaa?"), st.sampled_from("---bdt")),
        min_size=1,
        max_size=max_messages,
    )
    return messages.map(lambda pairs: tuple(map("".join, zip(*pairs))))


@settings(deadline=None, max_examples=60)
@given(conversation_strategy(3))
def test_edit_search_finds_minimum_cost_repair(conversation):
    path = EditSearch(*conversation).cheapest()
    assert (path[-1].cost, audit_of(path)) == min(enumerate_repairs(*conversation))


@settings(deadline=None, max_examples=400)
@given(conversation_strategy(30), st.integers(1, 7))
def test_chunked_and_unchunked_repairs_match_reference(conversation, part_rows):
    role_codes, faults = conversation
    expected = reference_repair([(role_code, "") for role_code in role_codes], faults)[
        :2
    ]
    path = EditSearch(role_codes, faults).cheapest()
    assert (path[-1].cost, audit_of(path)) == expected

    parts = [
        (role_codes[i : i + part_rows], faults[i : i + part_rows])
        for i in range(0, len(faults), part_rows)
    ]
    candidates = chain_paths(
        ways_through(*part, is_last=i == len(parts))
        for i, part in enumerate(parts, start=1)
    )
    (best,) = [candidate for candidate in candidates if candidate.states[0] == START]
    paths = [
        EditSearch(*part, goal_state).cheapest(entry_state)
        for part, (entry_state, goal_state) in zip(parts, pairwise(best.states))
    ]
    assert (best.cost, "".join(map(audit_of, paths))) == expected


def test_edit_search_does_not_hit_recursion_limit():
    assert audit_of(EditSearch("u" * 5_000, "-" * 5_000).cheapest()) == "KR" * 2_500
    assert audit_of(EditSearch("", "").cheapest()) == ""


def test_returns_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 2, "tool", "Because."),
        (1, 5, "user", " \n"),
        (1, 6, "user", "Thanks! "),
    ]
    (part,) = repair_conversations(make_conversations_df(spark, rows)).collect()
    assert part[:-1] == (1, 0, False, 2, 1, 1, 1, 4, 11, "KKDRDKI")
    assert list(map(tuple, part.messages)) == [
        (0, "system", "Be brief"),
        (1, "user", "Why?"),
        (2, "assistant", "Because."),
        (6, "user", "Thanks! "),
        (None, "assistant", ""),
    ]


@pytest.mark.parametrize("part_rows", [256, 4])
def test_edge_case_conversations_match_reference(spark, as_if_large, part_rows):
    rng = Random(0)
    roles = [None, "", "system", "tool", "User", "admin", *["user", "assistant"] * 4]
    texts = [
        None,
        "",
        " \t\x0b",
        " ",
        "Why?\r\n",
        "é. 🙂",
        *(f"Text {n}{suffix}" for n in range(9) for suffix in ". "),
    ]
    conv_ids = [None, *range(40), *[7] * 20]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(-3, 30)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for _ in range(330)
    ]
    rows += [
        (50, None, None, None),
        (51, 1, "user", "long " * 1_000_000 + "."),
        *[(52, 3, "user", "")] * 8,
    ]
    expected_ids = {conv_id for conv_id, *_ in rows} | {99}
    parts = repair_conversations(make_conversations_df(spark, rows), part_rows)
    report = build_repair_report(
        parts,
        literal_table(
            spark, [(conv_id,) for conv_id in expected_ids] * 2, "conv_id long"
        ),
    )
    assert bag(report) == Counter(reference_report(rows, expected_ids))
    assert parts.filter(F.length(F.replace("audit", F.lit("I"))) > part_rows).isEmpty()


def test_repaired_turns_are_numbered_without_gaps_across_parts(spark):
    long_conversation = [
        (3, "user", "One?"),
        (4, "user", " "),
        (7, "tool", "Two."),
        (8, "user", "One?"),
        (9, "user", "Three?"),
    ]
    rows = [
        *((None, *message) for message in long_conversation),
        (1, None, "assistant", "Hello."),
        (2, 0, "user", None),
    ]
    assert bag(
        explode_repaired_turns(
            repair_conversations(make_conversations_df(spark, rows), part_rows=3)
        )
    ) == Counter(
        [
            (None, 0, "user", "One?", 3, False),
            (None, 1, "assistant", "Two.", 7, False),
            (None, 2, "user", "Three?", 9, False),
            (None, 3, "assistant", "", None, True),
            (1, 0, "user", "", None, True),
            (1, 1, "assistant", "Hello.", None, False),
        ]
    )


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert bag(
        repair_conversations(make_conversations_df(spark, rows)), "gaps", "audit"
    ) == {(None, "KK"): 1}
