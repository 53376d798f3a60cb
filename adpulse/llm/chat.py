"""Conversations brought into a legal order of roles at the lowest cost, and rendered.

Chat templates expect an optional system turn, then user and assistant in alternation,
with the assistant last. Real logs have repeated speakers, missing answers and unknown
roles. Each turn may keep its role, be relabelled, or be merged into the turn before it,
and empty turns may be inserted; dynamic programming over the role of the last turn finds
the cheapest legal sequence.

The cost of a stretch of turns is a small matrix: from each role before it to each role
after it. Matrices of neighbouring stretches combine like a product with minimum and
sum. Turns are sorted by Spark and cut into blocks of at most ``BLOCK_TURNS``, which are
worked on in parallel, so the length of a conversation is not limited by one task. Only
the roles become Python objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.config import write_once

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; the others are positions in ROLES
BLOCK_TURNS = 1_000
NEVER = 1e9

MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 3.0, 0.5, 2.0

# Empty turns to insert between the last role (or START) and the next one. Pairs that are
# missing are not legal; equal roles merge instead.
BETWEEN = {
    (START, 0): (), (START, 1): (), (START, 2): (1,),
    (0, 1): (), (0, 2): (1,),
    (1, 2): (),
    (2, 1): (),
}
AT_END = {START: (), 0: (1, 2), 1: (2,), 2: ()}


@lru_cache(maxsize=None)
def step_costs(role: str | None) -> np.ndarray:
    """Cost of placing a turn of ``role`` (None if unknown), from each state (rows) to each role (columns)."""
    costs = np.full((4, 4), NEVER)
    for to, name in enumerate(ROLES):
        label = 0.0 if role == name else RELABEL if role else NAME_UNKNOWN
        costs[to, to] = MERGE + label
        for (state, target), inserted in BETWEEN.items():
            if target == to:
                costs[state, to] = INSERT * len(inserted) + label
    return costs


@lru_cache(maxsize=10_000)
def block_costs(roles: tuple[str | None, ...]) -> np.ndarray:
    """Lowest cost of a whole block, from each state before it (rows) to each state after it (columns)."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, NEVER)
    for role in roles:
        costs = np.minimum((costs[:, :, None] + step_costs(role)[None]).min(1), NEVER)
    return costs


def cheapest_states(steps: list[np.ndarray], before: int, after: int | None = None) -> list[int]:
    """The states before, between and after ``steps`` on the cheapest way, to ``after`` or to a legal end."""
    cost = np.full(4, NEVER)
    cost[before] = 0.0
    came_from = []
    for step in steps:
        total = cost[:, None] + step
        came_from.append(total.argmin(0))
        cost = total.min(0)
    states = [int(np.argmin([cost[s] + INSERT * len(AT_END[s]) for s in range(4)])) if after is None else after]
    for previous in reversed(came_from):
        states.append(int(previous[states[-1]]))
    return states[::-1]


def _open(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


CLOSE = "<|im_end|>\n"


@lru_cache(maxsize=10_000)
def repaired_block(roles: tuple[str | None, ...], before: int, after: int, last: bool) -> list[tuple[str, str, str, str]]:
    """(new role, action, what to write before the text, and after it) of every turn of a block."""
    states, turns = cheapest_states([step_costs(r) for r in roles], before, after), []
    for role, state, to in zip(roles, states[:-1], states[1:], strict=True):
        if state == to:
            opening, action = "\n", "merge"
        else:
            inserted = "".join(_open(r) + CLOSE for r in BETWEEN[state, to])
            opening = ("" if state == START else CLOSE) + inserted + _open(to)
            action = "insert" if inserted else "keep"
        if role != ROLES[to]:
            action = "relabel" if action == "keep" else action + ", relabel"
        turns.append((ROLES[to], action, opening, ""))
    if last:
        turns[-1] = (*turns[-1][:3], CLOSE + "".join(_open(r) + CLOSE for r in AT_END[states[-1]]))
    return turns


def _numbered(block_turns: int):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted turns with their block, whose numbers rise along the sort order, and place in it."""
        block, place, current = TaskContext.get().partitionId() << 40, 0, object()
        for batch in batches:
            blocks, places = [], []
            for conversation in batch["conv_id"].to_pylist():
                place += 1
                if conversation != current or place == block_turns:
                    block, place, current = block + 1, 0, conversation
                blocks.append(block)
                places.append(place)
            columns = [*batch.columns, pa.array(blocks, type=pa.int64()), pa.array(places, type=pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "block", "place"])

    return number


STATES = "array<struct<block long, before int, after int, last boolean>>"


def _block_states(conversations: pa.Array) -> pa.Array:
    """The states around each block of a conversation, given as (block, roles) in order."""
    out = []
    for blocks in conversations.to_pylist():
        states = cheapest_states([block_costs(tuple(b["roles"])) for b in blocks], START)
        out.append(
            [
                {"block": b["block"], "before": states[i], "after": states[i + 1], "last": i == len(blocks) - 1}
                for i, b in enumerate(blocks)
            ]
        )
    kind = pa.struct([("block", pa.int64()), ("before", pa.int32()), ("after", pa.int32()), ("last", pa.bool_())])
    return pa.array(out, type=pa.list_(kind))


TURN = ("new_role", "action", "opening", "closing")
REPAIRED = f"array<struct<{', '.join(f'{c} string' for c in TURN)}>>"


def _repaired(roles: pa.Array, before: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in (roles, before, after, last)), strict=True)
    out = [[dict(zip(TURN, turn, strict=True)) for turn in repaired_block(tuple(r), *ends)] for r, *ends in rows]
    return pa.array(out, type=pa.list_(pa.struct([(c, pa.string()) for c in TURN])))


def repaired_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(conv_id, block, place, turn, new_role, action, rendered), one row per row of ``turns``.

    ``turns`` has conv_id, turn, role and text. The rendered pieces of a conversation,
    joined in the order of block and place, are its text in the ChatML format. Turns with
    equal numbers are ordered by role and then by a hash of the text, those without a
    number come last. Roles are compared without case and outer white space; an unknown or
    null role takes the cheapest one. A null text is empty, and ``<|`` in a text is written
    ``< |``, so that no text can pass for a template's mark. Turns without a conv_id form
    one conversation.
    """
    role = F.lower(F.trim("role"))
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.when(role.isin(*ROLES), role).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.xxhash64("text").asc()]
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = write_once(in_order.mapInArrow(_numbered(block_turns), f"{kinds}, block long, place int"), "chat-turns")
    blocks = write_once(
        numbered.groupBy("conv_id", "block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "role"))).alias("turns"))
        .select("conv_id", "block", F.col("turns.role").alias("roles")),
        "chat-blocks",
    )
    states = (
        blocks.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("block", "roles"))).alias("blocks"))
        .select(F.inline(F.arrow_udf(_block_states, STATES)("blocks")))
    )
    repair = F.arrow_udf(_repaired, REPAIRED)
    repaired = blocks.join(states, "block").select(
        "block", F.posexplode(repair("roles", "before", "after", "last")).alias("place", "new")
    )
    return numbered.join(repaired, ["block", "place"]).select(
        "conv_id", "block", "place", "turn", "new.new_role", "new.action",
        F.concat("new.opening", "text", "new.closing").alias("rendered"),
    )
