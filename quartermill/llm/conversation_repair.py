"""Finding the faults of conversations, and repairing their structure at the least cost.

A conversation is handled in *parts* of bounded length, and nearly all have just one. The parts of a longer one are
searched side by side from every state; their costs are chained, a bounded number at a time, to learn the states
that the best repair passes between them. The texts take no part in any search and stay in the JVM.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quartermill import storage
from quartermill.llm import edit_search as edits
from quartermill.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    stage,
    stage_and_count,
)
from quartermill.operators.joins import lookup
from quartermill.operators.ordering import with_group_row_number
from quartermill.operators.skew import HotKeys, is_small
from quartermill.session import register_pickle_by_value

PART_ROWS = 256
REPAIR_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_PAIR_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_MESSAGE_FIELDS = ("turn", "role", "text", "fault")
_PART_KEY = ["conv_id", "part"]
_PATHS_SCHEMA = "array<struct<cost: long, states: array<int>>>"
_REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, sources: array<struct<at: int, role: string>>>"
)


def _apply_memoized_udf(function: Callable, returns: str, *columns: str) -> Column:
    """``function`` of each row's values. Many conversations have one shape, so equal rows of a batch share a call."""
    declared = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(declared)

    def mapped(*arrays: pa.Array) -> pa.Array:
        numbers, results, chosen = {}, [], []
        for values in zip(*(array.to_pylist() for array in arrays)):
            chosen.append(numbers.setdefault(repr(values), len(results)))
            if chosen[-1] == len(results):
                results.append(function(*values))
        return pa.array(results, arrow_type).take(chosen)

    register_pickle_by_value()
    return F.arrow_udf(mapped, declared)(*columns)


def _repair_part(initials: str, faults: str, entry: int, goal: int) -> tuple:
    """Cost, audit, and for each message of the result the one that it comes from and its new role, if any."""
    path = edits.EditSearch(initials, faults, goal).cheapest(entry)
    sources = [
        (
            None if edit == edits.INSERT else done - 1,
            None if edit == edits.KEEP else edits.ROLES[state],
        )
        for edit, done, state, _ in path[1:]
        if edit != edits.DELETE
    ]
    return path[-1].cost, edits.audit_of(path), sources


def _chain_part_paths(parts: list[list[dict]]) -> list[edits.RepairPath]:
    return edits.chain_paths(
        [edits.RepairPath(**way) for way in part] for part in parts
    )


def _flag_message_faults(turns: DataFrame) -> DataFrame:
    """The rows with the fault that each shows when it is taken alone."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    last = F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1)).alias("last")
    fault = F.when(F.col("last") == "", edits.BLANK).when(
        F.col("last").isin(*".!?"), edits.SOUND
    )
    rows = turns.select("conv_id", F.col("turn").cast("long"), role, text, last)
    return rows.withColumn("fault", fault.otherwise(edits.TRUNCATED)).drop("last")


def _first_fault(own: Column, seen_before: Column) -> Column:
    return F.when((own != edits.BLANK) & seen_before, edits.DUPLICATE).otherwise(own)


def _with_search_inputs(parts: DataFrame) -> DataFrame:
    """Add what the search needs to know of a part's ``messages``: one character each of ``initials`` and ``faults``."""

    def initial(message: Column) -> Column:
        first = F.left(message["role"], F.lit(1))
        return F.when(first.isin(*"sua"), first).otherwise("?")

    def fault(message: Column, at: Column) -> Column:
        def is_same(other: Column) -> Column:
            return (other["role"] == message["role"]) & (
                other["text"] == message["text"]
            )

        return _first_fault(
            message["fault"], F.exists(F.slice("messages", 1, at), is_same)
        )

    initials, faults = (
        F.array_join(F.transform("messages", character), "")
        for character in (initial, fault)
    )
    # A generator keeps the optimizer from moving these lambdas into the arguments of the search, where they cannot run.
    return parts.select(
        "*",
        F.inline(F.array(F.struct(initials.alias("initials"), faults.alias("faults")))),
    )


def _build_single_parts(messages: DataFrame) -> DataFrame:
    """One part for each of some conversations that are known to be short."""
    gathered = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*_MESSAGE_FIELDS))).alias("messages")
    )
    return _with_search_inputs(gathered).selectExpr(
        "*",
        "0L AS part",
        "false AS is_split",
        f"{edits.START} AS entry",
        f"{edits.CLOSED} AS goal",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS initial_before",
    )


def _boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """The ``entry`` and ``goal`` of each part on the best way through its conversation, from the parts' ``ways``."""
    in_order = F.sort_array(F.collect_list(F.struct("part", "ways")))["ways"].alias(
        "parts"
    )
    gathered = parts.groupBy(
        "conv_id", F.expr(f"part DIV {fan_in}").alias("group")
    ).agg(in_order)
    joined = gathered.select(
        "conv_id",
        F.col("group").alias("part"),
        _apply_memoized_udf(_chain_part_paths, _PATHS_SCHEMA, "parts").alias("ways"),
    )
    groups, unfinished = storage.stage_with_count(
        joined, "chained-parts", where=F.col("part") > 0
    )
    if unfinished:
        taken = F.expr(
            "filter(ways, way -> way.states[0] = entry AND element_at(way.states, -1) = goal)"
        )
        groups = lookup(
            groups, _boundary_states(groups, fan_in), _PART_KEY, null_safe=True
        ).withColumn("ways", taken)
    return (
        groups.selectExpr(
            *_PART_KEY,
            "ways[0].states AS states",
            "posexplode(ways[0].states) AS (at, goal)",
        )
        .where("at > 0")
        .selectExpr(
            "conv_id",
            f"part * {fan_in} + at - 1 AS part",
            "states[at - 1] AS entry",
            "goal",
        )
    )


def _split_long_conversations(messages: DataFrame, part_rows: int) -> DataFrame:
    """The parts of long conversations, whose rows know their conversation's ``size``, with what precedes each."""
    numbered = with_group_row_number(
        stage(messages, "long-conversations"),
        ["conv_id"],
        _MESSAGE_FIELDS[:3],
        "position",
    )
    rows = stage(numbered, "numbered-messages")
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
        F.min("position").alias("first")
    )
    flagged = lookup(
        rows,
        firsts.select("conv_id", "first"),
        {"conv_id": "conv_id", "position": "first"},
        null_safe=True,
    ).withColumn("fault", _first_fault(F.col("fault"), F.isnull("first")))
    placed = F.struct("position", F.struct(*_MESSAGE_FIELDS).alias("message"))
    gathered = flagged.groupBy(
        "conv_id", F.expr(f"(position - 1) DIV {part_rows}").alias("part")
    ).agg(
        F.sort_array(F.collect_list(placed))["message"].alias("messages"),
        F.expr("any(position = size) AS is_last"),
    )
    parts = stage(_with_search_inputs(gathered), "conversation-parts")
    ways = parts.select(
        *_PART_KEY,
        _apply_memoized_udf(
            edits.ways_through, _PATHS_SCHEMA, "initials", "faults", "is_last"
        ).alias("ways"),
    )
    before = parts.selectExpr(
        "conv_id",
        "part + 1 AS part",
        "element_at(messages.turn, -1) AS turn_before",
        "right(initials, 1) AS initial_before",
    )
    context = stage(
        lookup(_boundary_states(ways, part_rows), before, _PART_KEY, null_safe=True),
        "part-boundaries",
    )
    return (
        lookup(parts, context, _PART_KEY, null_safe=True)
        .drop("is_last")
        .withColumn("is_split", F.lit(True))
    )


def _apply_repairs(parts: DataFrame) -> DataFrame:
    def message(source: Column) -> Column:
        old = F.get("messages", source["at"])
        role = F.coalesce(source["role"], old["role"])
        text = F.coalesce(old["text"], F.lit(""))
        return F.struct(
            old["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    turns = F.array_distinct(
        F.array_compact(F.array_append("messages.turn", F.col("turn_before")))
    )
    span = F.array_max(turns).cast("decimal(20,0)") - F.array_min(turns) + 1
    initials = F.concat_ws("", "initial_before", "initials")
    figures = {
        "gaps": F.coalesce(span - F.size(turns), F.lit(0)),
        "blank": F.regexp_count("faults", F.lit(edits.BLANK)),
        "duplicate": F.regexp_count("faults", F.lit(edits.DUPLICATE)),
        "truncated": F.regexp_count("faults", F.lit(edits.TRUNCATED)),
        "illegal": F.length(initials)
        - 1
        - F.regexp_count(initials, F.lit(_VALID_ROLE_PAIR_PATTERN)),
        "cost": F.col("repair.cost"),
    }
    return parts.withColumn(
        "repair",
        _apply_memoized_udf(
            _repair_part, _REPAIR_SCHEMA, "initials", "faults", "entry", "goal"
        ),
    ).select(
        *_PART_KEY,
        "is_split",
        *[figures[name].try_cast("long").alias(name) for name in REPAIR_METRICS],
        "repair.audit",
        F.transform("repair.sources", message).alias("messages"),
    )


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. One row per ``part`` of ``part_rows`` of them.

    A part has its repaired ``messages``, the ``cost`` and ``audit`` of its edits, and counts of the ``gaps`` in the
    turn numbers, of ``illegal`` neighbouring roles, and of each message's first fault: ``blank``, ``duplicate`` of an
    earlier role and text, or ``truncated``, which is not ending in ``.``, ``!`` or ``?``. Blank and duplicate messages
    always go; an inserted one has no turn and no text. ``part_rows`` changes neither the repair nor the counts' sums.

    Messages are taken by turn, nulls first, and ties by role and text; a repeated row is a duplicate. A null role or
    text is empty, and a role is known by its initial. Rows without an id form one conversation. Texts of any length
    are kept whole, other columns are ignored, no rows give no parts, and more gaps than a long can count are null.
    """
    if part_rows < 2:
        raise ValueError("a part must hold two rows at least")
    messages = _flag_message_faults(turns)
    sizes = messages.groupBy("conv_id").agg(F.count("*").alias("size"))
    long, long_count = stage_and_count(
        sizes.where(F.col("size") > part_rows), "conversation-sizes"
    )
    if not long_count:
        return _apply_repairs(_build_single_parts(messages))
    hot = HotKeys() if is_small(long) else HotKeys.of(messages, "conv_id")
    short, split = (
        lookup(messages, long, ["conv_id"], how=how, null_safe=True, hot=hot)
        for how in ("anti", "inner")
    )
    return _apply_repairs(
        _build_single_parts(short).unionByName(
            _split_long_conversations(split, part_rows)
        )
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """The repaired parts as a table of conversations again: ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are numbered anew, from 0 and without gaps. ``source_turn`` is the number that a message had, and an
    ``inserted`` one has none and an empty text. A conversation that loses all its messages has no row.
    """
    messages = stage(
        parts.select(
            *_PART_KEY, "is_split", F.posexplode("messages").alias("at", "message")
        ),
        "messages",
    )
    whole = messages.where("NOT is_split").withColumn(
        "number", F.col("at").cast("long") + 1
    )
    split = with_group_row_number(
        messages.where("is_split"), ["conv_id"], ["part", "at"], "number"
    )
    return whole.unionByName(split).selectExpr(
        "conv_id",
        "number - 1 AS turn",
        "message.role",
        "message.text",
        "message.turn AS source_turn",
        "message.text = '' AS inserted",
    )


def _stream_digests(batches: Batches) -> Iterator[Columns]:
    """SHA-256 cannot be computed in pieces, so the parts of a conversation stream through it in order."""
    parts = (
        batch.slice(at, 1).to_pylist()[0]
        for batch in batches
        for at in range(len(batch))
    )
    for conv_id, own in groupby(parts, key=lambda part: part["conv_id"]):
        sums, audits, digest, separator = (
            [0] * len(REPAIR_METRICS),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in own:
            sums = [
                None if None in pair else sum(pair)
                for pair in zip(sums, map(part.get, REPAIR_METRICS))
            ]
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        fitting = [None if total is None or total >= 2**63 else total for total in sums]
        yield [
            [value]
            for value in (conv_id, *fitting, "".join(audits), digest.hexdigest())
        ]


def build_repair_report(parts: DataFrame, expected: DataFrame) -> DataFrame:
    """For each ``conv_id`` in ``expected``, the totals and audit of its repaired parts, and ``repaired_sha256``.

    That is the digest of the lines ``role:text``. A conversation without parts has zeros, no edits and no lines.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    written = parts.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    ).drop("messages")
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    whole = written.where("NOT is_split").select(
        "conv_id", *REPAIR_METRICS, "audit", digest
    )
    in_order = (
        written.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    found = whole.union(
        map_batches(in_order, _stream_digests, whole.schema.toNullable().toDDL())
    )
    absent = {
        **dict.fromkeys(REPAIR_METRICS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    filled = [
        F.when(F.isnull("audit"), value).otherwise(F.col(name)).alias(name)
        for name, value in absent.items()
    ]
    return lookup(
        expected.select("conv_id").distinct(), found, ["conv_id"], null_safe=True
    ).select("conv_id", *filled)
