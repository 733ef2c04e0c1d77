"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Turns are kept (free), given another role (3), deleted (4), or inserted with an
empty text (3); a truncated turn that stays costs 3 more. Blank and repeated turns must go.

The edits form a lattice: one layer per turn, one node per state of the sound form. An auction
finds shortest paths in it: every node has a price, a path grows from a node along its
cheapest arc, and where that arc costs more than the node's price, the price rises and the path shrinks.
Converged prices are distances to the end, so the arcs that prices leave tight are exactly those of
shortest paths, and following the least edit letter along them gives the first of equally cheap audits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesync.llm.batches import slices

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"
#: States of the sound form: nothing yet, after a system, a user, an assistant message.
#: For each, the role that may follow and the state after it. A system message may only come first.
FOLLOWING = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
COMPLETE = (0, 3)
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def state_after(state: int, role: str) -> int | None:
    """The state once a turn of this role is kept, or None where it doesn't fit."""
    if state == 0 and role[:1] == "s":
        return 1
    expected, after = FOLLOWING[state]
    return after if role[:1] == expected[0] else None


def edits(turns: str, node: int) -> Iterator[tuple[str, int, int]]:
    """The arcs that leave a lattice node: edit letter, cost and next node. The last node is the end."""
    layer, state = divmod(node, 4)
    if layer == len(turns) and state in COMPLETE:
        yield "", 0, node - state + 4
    role, following = FOLLOWING[state]
    yield "I", INSERT, node - state + following
    if layer == len(turns):
        return
    yield "D", DELETE, node + 4
    turn = turns[layer]
    if turn == "x":
        return
    extra = TRUNCATED if turn.isupper() else 0
    kept = state_after(state, turn.lower())
    if kept is not None:
        yield "K", KEEP + extra, node - state + 4 + kept
    if turn.lower() != role[0]:
        yield "R", REROLE + extra, node - state + 4 + following


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits' letters, the first in ASCII order among equals.

    ``turns`` has a character per turn: its role's initial (``o``: any other role), as a capital if it is
    truncated, or ``x`` if it must be deleted.
    """
    end = 4 * len(turns) + 4
    price = [0] * (end + 1)
    settled = bytearray(end) + b"\1"  # nodes whose price is their distance to the end
    for origin in range(end - 1, -1, -1):
        if origin % 4 == 3 and origin + 1 < end:  # every path goes on through the next layer, so it costs as much at least
            price[origin - 3 : origin + 1] = [min(price[origin + 1 : origin + 5])] * 4
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            least, after = min((cost + price[to], to) for _, cost, to in edits(turns, node))
            if price[node] == least:
                path.append(after)
            else:
                price[node] = least
                if len(path) > 1:
                    path.pop()
        for node in path:
            settled[node] = 1
    node, audit = 0, []
    while node != end:
        letter, node = min((letter, to) for letter, cost, to in edits(turns, node) if price[node] == cost + price[to])
        audit.append(letter)
    return price[0], "".join(audit)


@lru_cache(1 << 16)
def edits_of_short(turns: str) -> tuple[int, str]:
    """``cheapest_edits`` of a short conversation, kept, since many have the same course."""
    return cheapest_edits(turns)


def marked_turns(conversations: DataFrame) -> DataFrame:
    """Each turn with its fault and a digest that orders turns of equal number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    written = F.rtrim("text", F.lit(WHITE))
    ending = F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    rows = rows.select("conv_id", "turn", "role", "digest", ending.alias("ending"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    repeated = (F.row_number().over(same) > 1) & ~F.col("ending").eqNullSafe("blank")
    return rows.select("conv_id", "turn", "role", "digest", F.when(repeated, "duplicate").otherwise(F.col("ending")).alias("fault"))


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by number,
    nulls first, and by role and text where numbers repeat. A null role or text counts as empty, and a null
    ``conv_id`` is a conversation of its own. Returns a row per conversation: ``gaps`` in the turn numbers, turns
    whose first fault is ``blank``, ``duplicate`` or ``truncated``, ``illegal`` neighbours, ``cost`` and ``audit``.

    Turns pass through a task in order without their texts. A conversation of any length takes one byte a
    turn there for its text, and a few integers a turn while its repair is sought.
    """
    marked = marked_turns(conversations)
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    slim = marked.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    schema = f"conv_id {slim.schema['conv_id'].dataType.simpleString()}, {PLAN}"

    def planned(turns: str, numbers: tuple, faults: dict, illegal: int) -> tuple:
        first, last, distinct = numbers
        gaps = last - first + 1 - distinct if distinct else 0
        return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *(edits_of_short if len(turns) < 64 else cheapest_edits)(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversation, turns = None, None, bytearray()
        numbers, faults, illegal, before = (0, 0, 0), {}, 0, ""
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv_id, turn, initial, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if not turns or conv_id != conversation:
                    if turns:
                        done.append((conversation, *planned(turns.decode(), numbers, faults, illegal)))
                    conversation, turns = conv_id, bytearray()
                    numbers, faults, illegal, before = (0, 0, 0), dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and not (numbers[2] and numbers[1] == turn):
                    numbers = (numbers[0] if numbers[2] else turn, turn, numbers[2] + 1)
                if fault:
                    faults[fault] += 1
                role = initial if initial in ("s", "u", "a") else "o"
                turns += b"x" if fault in ("blank", "duplicate") else (role.upper() if fault else role).encode()
            yield plans(done, kind)
        if turns:
            yield plans([(conversation, *planned(turns.decode(), numbers, faults, illegal))], kind)

    def plans(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 8
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, [kind, *[pa.int64()] * 6, pa.string()])], names=names)

    names = ["conv_id", *(part.split()[0] for part in PLAN.split(", "))]
    return slim.mapInArrow(run, schema)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are added when each conversation is edited as ``plan_repairs`` says.

    Returns ``conv_id``, ``role`` and ``text``, the turns of a conversation together and in order. Texts
    stream through the task behind their conversation's plan; none is held there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        text.alias("text"), "conv_id", F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"))
    none = F.lit(None)
    heads = plans.select(
        F.col("audit").alias("text"), "conv_id", F.lit(0).alias("part"), none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("digest"))
    rows = heads.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", F.asc_nulls_first("turn"), "role", "digest")
    rows = rows.select("text", "conv_id", "part", "role")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversation, audit, at, state = None, None, "", 0, 0
        for batch in batches:
            kind = batch.schema.field(1).type
            for part in slices(batch):
                out = []
                for text, conv_id, is_turn, role in zip(*(column.to_pylist() for column in part.columns)):
                    while at < len(audit) and (audit[at] == "I" or not is_turn):
                        added, state = FOLLOWING[state]
                        out.append((conversation, added, ""))
                        at += 1
                    if not is_turn:
                        conversation, audit, at, state = conv_id, text, 0, 0
                        continue
                    if audit[at] != "D":
                        after = state_after(state, role) if audit[at] == "K" else None
                        if after is None:
                            role, after = FOLLOWING[state]
                        state = after
                        out.append((conv_id, role, text))
                    at += 1
                yield turns_of(out, kind)
        out = []
        for _ in audit[at:]:
            added, state = FOLLOWING[state]
            out.append((conversation, added, ""))
        if out:
            yield turns_of(out, kind)

    def turns_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, [kind, pa.string(), pa.string()])], names=["conv_id", "role", "text"])

    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns that lie together and in order.

    That is how ``repaired_turns`` returns them; a conversation without turns has no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conversation, digest = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                line = f"{role}:{text}"
                if digest and conv_id == conversation:
                    line = "\n" + line
                else:
                    if digest:
                        done.append((conversation, digest.hexdigest()))
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(line.encode())
            yield digests(done, kind)
        if digest:
            yield digests([(conversation, digest.hexdigest())], kind)

    def digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, hashes = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], names=["conv_id", "sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")
