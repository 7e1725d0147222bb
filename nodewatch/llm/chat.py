"""Repair the order of roles in conversations at the least cost, and render them.

A legal conversation may open with a system turn; then user and assistant take
turns, the user first.  An automaton has the last role as its state, and each
given turn moves it: as it is, under another role, merged into the turn before,
or after empty turns that make it legal.  Dynamic programming finds the moves
of least total cost.

Moves compose: a block of turns is a small table with the least cost from each
state to each other one.  So a conversation of any length is worked on in blocks
of bounded size, joined by the states between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodewatch.operators.ordinals import with_ordinal
from nodewatch.session import written
from nodewatch.sources.tables import read_table

#: States: nothing said yet, or the last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
#: Costs of merging a turn into the one before, of another role, of a role for a turn without a known one, and of an empty turn.
MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
#: Turns in a block.
BLOCK_TURNS = 512


def _moves() -> dict[int | None, list[list[tuple[int, int, str, tuple[int, ...]]]]]:
    """For each given role and state, the possible moves: cost, next state, action and empty turns before."""
    between = {(START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,), (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
               (USER, ASSISTANT): (), (ASSISTANT, USER): ()}
    table: dict[int | None, list[list[tuple[int, int, str, tuple[int, ...]]]]] = {}
    for given in (None, *ROLES.values()):
        table[given] = [[] for _ in range(4)]
        for state in range(4):
            for role in ROLES.values():
                cost = 0 if role == given else GUESS if given is None else RELABEL
                action = "keep" if role == given else "relabel"
                if role == state:
                    table[given][state].append((cost + MERGE, role, "merge", ()))
                elif (state, role) in between:
                    empty = between[state, role]
                    table[given][state].append((cost + INSERT * len(empty), role, action, empty))
    return table


MOVES = _moves()


def escaped(text: str | None) -> str:
    """A turn's text with a backslash more in everything that looks like the start of a role marker; null is empty."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def known_role(role: str | None) -> int | None:
    return ROLES.get((role or "").strip().lower())


def block_costs(roles: list[int | None], start: int) -> list[float]:
    """The least cost of a block from ``start`` to each state."""
    costs = [inf] * 4
    costs[start] = 0
    for role in roles:
        new = [inf] * 4
        for state, cost in enumerate(costs):
            if cost < inf:
                for step, to, _, _ in MOVES[role][state]:
                    new[to] = min(new[to], cost + step)
        costs = new
    return costs


def best_moves(roles: list[int | None], start: int, end: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """State after each turn, action and empty turns before it, on the cheapest way from ``start`` (to ``end`` if given)."""
    costs, trail = {start: 0.0}, []
    for role in roles:
        new: dict[int, tuple] = {}
        for state in sorted(costs):
            for step, to, action, empty in MOVES[role][state]:
                if to not in new or costs[state] + step < new[to][0]:
                    new[to] = (costs[state] + step, state, action, empty)
        trail.append(new)
        costs = {state: way[0] for state, way in new.items()}
    state = min(sorted(costs), key=costs.get) if end is None else end
    moves = []
    for step in reversed(trail):
        _, before, action, empty = step[state]
        moves.append((state, action, empty))
        state = before
    return moves[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) == 1000:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired roles and rendered text of every turn (conv_id, turn, role, text).

    Columns: conv_id, turn, position (from 1), given_role, role, action (keep,
    relabel or merge), inserted (roles of the empty turns before it) and
    rendered.  A conversation's text is its rendered parts by position.  Equal
    turn numbers and repeated rows are turns of their own in the order of a hash
    of their texts, null turn numbers come last, and turns without conv_id form
    one conversation.  Text can't pass for a turn, as ``<|`` in it becomes ``<\\|``
    (and ``<\\|`` gets one backslash more).  An unknown or null role gets the cheapest one; a null
    text is empty.
    """
    keyed = turns.select("conv_id", "turn", "role", "text", F.coalesce("conv_id", F.lit(-(2**63))).alias("_conv"),
                         F.coalesce("turn", F.lit(2**53)).alias("_turn"), F.xxhash64("role", "text").alias("_tie"))
    placed = written(with_ordinal(keyed, ["_turn", "_tie"], ["_conv"], "position").withColumn(
        "_block", F.expr(f"(position - 1) div {BLOCK_TURNS}")).drop("_turn", "_tie"), "turns")
    names = pa.schema([("_conv", pa.int64()), ("_block", pa.int64()), ("costs", pa.list_(pa.float64()))])
    ways = pa.schema([("_conv", pa.int64()), ("_block", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
    result = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("position", pa.int64()), ("given_role", pa.string()),
                        ("role", pa.string()), ("action", pa.string()), ("inserted", pa.list_(pa.string())), ("rendered", pa.string())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[dict]:
            for (conv, block), rows in groupby(_rows(batches), lambda r: (r["_conv"], r["_block"])):
                roles = [known_role(r["role"]) for r in rows]
                yield {"_conv": conv, "_block": block, "costs": [c for s in range(4) for c in block_costs(roles, s)]}

        yield from _batched(blocks(), names)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def borders() -> Iterator[dict]:
            for conv, blocks in groupby(_rows(batches), lambda r: r["_conv"]):
                costs, trail = [0, inf, inf, inf], []
                for block in blocks:
                    ways = [min((costs[s] + block["costs"][4 * s + t], s) for s in range(4)) for t in range(4)]
                    trail.append((block["_block"], [s for _, s in ways]))
                    costs = [c for c, _ in ways]
                end = min(range(4), key=costs.__getitem__)
                for block, origins in reversed(trail):
                    yield {"_conv": conv, "_block": block, "start": origins[end], "end": end}
                    end = origins[end]

        yield from _batched(borders(), ways)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[dict]:
            for _, group in groupby(_rows(batches), lambda r: (r["_conv"], r["_block"])):
                rows = list(group)
                moves = best_moves([known_role(r["role"]) for r in rows], rows[0]["start"], rows[0]["end"])
                for row, (state, action, empty) in zip(rows, moves):
                    head = "".join(f"<|{NAMES[s]}|>\n\n" for s in empty) + (f"<|{NAMES[state]}|>\n" if action != "merge" else "")
                    yield {"conv_id": row["conv_id"], "turn": row["turn"], "position": row["position"], "given_role": row["role"],
                           "role": NAMES[state], "action": action, "inserted": [NAMES[s] for s in empty],
                           "rendered": f"{head}{escaped(row['text'])}\n"}

        yield from _batched(repaired(), result)

    keys = ["_conv", "_block"]
    blocks = placed.select(*keys, "position", "role").repartition(*keys).sortWithinPartitions(*keys, "position")
    costs = blocks.mapInArrow(weigh, "_conv long, _block long, costs array<double>")
    borders = costs.repartition("_conv").sortWithinPartitions(*keys).mapInArrow(connect, "_conv long, _block long, start int, end int")
    joined = placed.join(borders, keys).repartition(*keys).sortWithinPartitions(*keys, "position")
    return joined.mapInArrow(render, "conv_id long, turn long, position long, given_role string, role string, action string, "
                                     "inserted array<string>, rendered string")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with legal turns, rendered."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))
