"""Repair of chat conversations whose turns are missing, repeated, cut off or out of role.

A sound conversation is empty, or is an optional system turn followed by pairs of
a user's and an assistant's turn. Each turn is kept, given another role or
deleted, and empty turns can be inserted; the cheapest edits win, which is a
Viterbi search over the four states that a conversation can be in.

The search runs in parallel even within one conversation. Its turns are cut into
chunks, and every chunk first computes its costs as if the conversation ended
with it. Costs at a chunk's end that differ from the true ones by the same
amount in all states lead to the same edits. So passes over the chunks repeat
only those whose costs at the end turn out to differ in another way from the
costs at the start of the next chunk, until there are none. Chunks usually
forget the state they end in within a few turns, which ends this after a pass or two;
each pass joins twice as many neighbours as the one before, so the number of
passes stays small when they don't.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.storage import partitions, stored

CHUNK_TURNS = 4096
WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# A turn's code is 3 * the place of its role's initial here + its fault.
INITIALS = "sua"
SOUND, TRUNCATED, UNFIT = range(3)

# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
NEXT_INITIAL = "uuau"
AFTER_ROLE = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# Roles that may follow each other.
LEGAL = ("su", "ua", "au")
# What it costs to end in each state, by inserting what is missing.
AT_END = (0, 2 * INSERT, INSERT, 0)

# Edits as letters: D deletes and K keeps a turn, U and A make it the user's or the assistant's, u and a insert one.
_EDIT = re.compile("[ua]|[DKUA]")


def _next_state(state: int) -> int:
    """The state after the only role, other than system, that may follow."""
    return AFTER_ROLE[NEXT_INITIAL[state]][state]


def _choices(after: tuple[int, ...], code: int, state: int) -> list[tuple[int, str, str, int]]:
    """Ways to treat a turn in a state: cost to the end, letter in the audit, edit and next state."""
    found = [(DELETE + after[state], "D", "D", state)]
    place, fault = divmod(code, 3)
    if fault != UNFIT:
        extra = CUT_OFF if fault == TRUNCATED else 0
        kept = AFTER_ROLE[INITIALS[place]][state] if place < len(INITIALS) else None
        if kept is not None:
            found.append((KEEP + extra + after[kept], "K", "K", kept))
        renamed = _next_state(state)
        found.append((RENAME + extra + after[renamed], "R", NEXT_INITIAL[state].upper(), renamed))
    return found


@functools.cache
def costs_before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Costs to the end in each state before a turn, from those after it; the smallest is made 0."""
    costs = [min(_choices(after, code, state))[0] for state in range(4)]
    for _ in range(3):  # inserted turns lead from one state to another
        costs = [min(cost, INSERT + costs[_next_state(state)]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs)


@functools.cache
def _edit(after: tuple[int, ...], code: int, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with a turn, the next state and their cost; of equals, those with the least audit."""
    before = [min(_choices(after, code, s))[0] for s in range(4)]
    for _ in range(3):
        before = [min(cost, INSERT + before[_next_state(s)]) for s, cost in enumerate(before)]
    edits, spent = "", 0
    while True:
        choices = _choices(after, code, state)
        choices.append((INSERT + before[_next_state(state)], "I", NEXT_INITIAL[state], _next_state(state)))
        total, letter, edit, following = min(choices, key=lambda c: (c[0], c[1]))
        edits += edit
        if letter != "I":
            return edits, following, spent + total - after[following]
        spent, state = spent + INSERT, following


def walk_back(codes: bytes, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs in each state before every turn of a chunk, and after the last one."""
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(costs[-1], code))
    return costs[::-1]


def trace(codes: bytes, costs: list[tuple[int, ...]], state: int, last: bool) -> tuple[str, int, int]:
    """The edits of a chunk that is entered in ``state``, the state it is left in and what they cost."""
    edits, total = [], 0
    for code, after in zip(codes, costs[1:]):
        edit, state, cost = _edit(after, code, state)
        edits.append(edit)
        total += cost
    while last and AT_END[state]:
        edits.append(NEXT_INITIAL[state])
        state, total = _next_state(state), total + INSERT
    return "".join(edits), state, total


def _parallel(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    """Whether two cost vectors differ by a constant."""
    return len({x - y for x, y in zip(a, b)}) == 1


def _cut(chunk_turns: int):
    """Cut sorted turns into chunks of one conversation each."""
    initials = INITIALS + "?"
    legal = np.array([[a + b in LEGAL for b in initials] for a in initials])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["copies"])
            again = np.diff(rows, prepend=-1) == 0
            codes = batch["code"].to_numpy()[rows].astype(np.uint8)
            codes[again] = codes[again] // 3 * 3 + UNFIT
            ids = batch["conv_id"].to_numpy()[rows]
            keys = batch["key"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            starts = [s for a, b in zip(first, [*first[1:], len(ids)]) for s in range(a, b, chunk_turns)]
            ends = [*starts[1:], len(ids)]
            role = codes // 3
            wrong = np.concatenate([[0], np.cumsum(~legal[role[:-1], role[1:]])])
            yield pd.DataFrame(
                {
                    "conv_id": ids[starts],
                    "chunk": number + np.arange(len(starts)),
                    "codes": [codes[a:b].tobytes() for a, b in zip(starts, ends)],
                    "keys": [keys[rows[a:b]].tolist() for a, b in zip(starts, ends)],
                    "illegal": [wrong[b - 1] - wrong[a] for a, b in zip(starts, ends)],
                    "first_role": role[starts],
                    "last_role": role[np.array(ends) - 1],
                }
            )
            number += len(starts)

    return cut


def _speculate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Costs before each chunk as if the conversation ended after it."""
    for batch in batches:
        yield batch.assign(after=[AT_END] * len(batch), before=[walk_back(codes, AT_END)[0] for codes in batch["codes"]])


def _fix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk groups of neighbouring chunks from the last to the first and repeat those that started from wrong costs."""
    group, costs = None, None
    for batch in batches:
        after, before = [], []
        for row in batch.itertuples():
            if (row.conv_id, row.together) != group:
                group, costs = (row.conv_id, row.together), tuple(row.needed.tolist())
            wrong = not _parallel(row.after, costs)
            after.append(costs if wrong else row.after)
            before.append(walk_back(row.codes, costs)[0] if wrong else row.before)
            costs = tuple(map(int, before[-1]))
        yield batch.assign(after=after, before=before).drop(columns=["together", "needed"])


def _trace_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of each chunk for every state that it may be entered in."""
    for batch in batches:
        traces = []
        for row in batch.itertuples():
            costs = walk_back(row.codes, tuple(row.after.tolist()))
            states = range(1) if row.number == 1 else range(4)
            traces.append([trace(row.codes, costs, s, row.number == row.chunks) for s in states])
        columns = {name: [[t[i] for t in found] for found in traces] for i, name in enumerate(("edits", "state", "cost"))}
        yield batch[["conv_id", "chunk", "illegal", "number"]].assign(**columns)


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the chunks of each conversation and keep the edits for the state that they are really entered in."""
    state = 0
    for batch in batches:
        edits, cost = [], []
        for row in batch.itertuples():
            state = 0 if row.number == 1 else state
            edits.append(row.edits[state])
            cost.append(row.cost[state])
            state = row.state[state]
        yield batch[["conv_id", "chunk", "illegal", "number"]].assign(edits=edits, cost=cost)


def _surviving(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each kept or inserted turn: its place, the kept turn's key and a new role, if any."""
    new_role = {"K": None, "U": "user", "A": "assistant", "u": "user", "a": "assistant"}
    for batch in batches:
        rows = []
        for row in batch.itertuples():
            keys = iter(row.keys)
            for i, edit in enumerate(_EDIT.findall(row.edits)):
                key = next(keys) if edit in "DKUA" else None
                if edit != "D":
                    rows.append((row.conv_id, (row.number << 32) + i, key, new_role[edit]))
        yield pd.DataFrame(rows, columns=["conv_id", "place", "key", "new_role"])


def _initial(place: Column) -> Column:
    """The initial that a place among the known ones stands for; empty for any other role."""
    return F.substring(F.lit(INITIALS), place + 1, F.lit(1))


def _solved(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the costs after each, right up to a constant."""
    in_order = Window.partitionBy("conv_id").orderBy("number")
    solved, width = stored(chunks.mapInPandas(_speculate, _with(chunks, "after array<int>, before array<int>")), "costs"), 1
    while True:
        checked = solved.withColumn("needed", F.coalesce(F.lead("before").over(in_order), F.array(*map(F.lit, AT_END))))
        gaps = F.array_distinct(F.zip_with("after", "needed", lambda a, b: a - b))
        if checked.where(F.size(gaps) > 1).isEmpty():
            return solved
        width *= 2
        dealt = checked.withColumn("together", F.floor(F.col("number") / width)).repartition("conv_id", "together")
        dealt = dealt.sortWithinPartitions("conv_id", "together", F.desc("number"))
        solved = stored(dealt.mapInPandas(_fix, solved.schema), "costs")


def _with(df: DataFrame, fields: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), fields])


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation, and repair it by the cheapest edits.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and so are rows without a ``conv_id``. Turns are taken by their number, those without one first, and
    those with equal numbers in an order that depends on their content alone.
    A missing role or text counts as an empty one.

    A turn is blank without any text but white space, else a duplicate if role and text
    occurred before in the conversation, else truncated if the text doesn't end
    in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. Deleting
    costs 2, another role 1, an inserted turn 5, and a truncated turn that stays 5.

    Returns two tables. The first has a row for each conversation: ``gaps`` in
    its numbers, turns that are ``blank``, ``duplicate`` and ``truncated``,
    neighbours whose roles are ``illegal`` after each other, the ``cost`` of the
    repair and its ``audit``, a letter for each edit: Keep, Rename the role,
    Delete, Insert; of equally cheap repairs it is the first by alphabet. The
    second has the repaired turns: ``conv_id``, ``place`` to sort by, ``role``
    and ``text``.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where(F.col("conv_id").isNotNull())
    texts = known.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))

    # From here on only a few bytes of each turn move. Copies of a turn are one row.
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    ends = F.right(body, F.lit(1))
    kinds = texts.groupBy(
        "conv_id",
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        "key",
        F.left("role", F.lit(1)).alias("initial"),
        (body == "").alias("blank"),
        (~ends.isin(".", "!", "?")).alias("open"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    earliest = kinds.groupBy("conv_id", "key").agg(F.min(F.struct("numbered", "turn")).alias("at"))
    earliest = earliest.select("conv_id", "key", "at.*", F.lit(True).alias("first"))
    kinds = kinds.join(earliest, ["conv_id", "key", "numbered", "turn"], "left")
    fault = F.when(F.col("blank") | F.col("first").isNull(), UNFIT).when(F.col("open"), TRUNCATED).otherwise(SOUND)
    place = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    kinds = stored(kinds.withColumn("code", 3 * place + fault), "turn_kinds")

    order = ["conv_id", "numbered", "turn", "key"]
    sorted_turns = kinds.repartitionByRange(partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
    chunks = stored(
        sorted_turns.select("conv_id", "key", "code", "copies").mapInPandas(
            _cut(chunk_turns),
            f"conv_id {id_type}, chunk long, codes binary, keys array<binary>, illegal long, first_role int, last_role int",
        ),
        "turn_chunks",
    )
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    previous = F.lag("last_role", 1, -1).over(in_order)
    between = F.concat(_initial(previous), _initial(F.col("first_role")))
    numbered = chunks.select(
        "conv_id",
        "chunk",
        "codes",
        (F.col("illegal") + ((previous >= 0) & ~between.isin(*LEGAL)).cast("long")).alias("illegal"),
        F.row_number().over(in_order).cast("long").alias("number"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("chunks"),
    )
    traced = _solved(numbered).mapInPandas(
        _trace_all,
        f"conv_id {id_type}, chunk long, illegal long, number long, edits array<string>, state array<int>, cost array<long>",
    )
    chosen = stored(
        traced.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInPandas(
            _choose, f"conv_id {id_type}, chunk long, illegal long, number long, edits string, cost long"
        ),
        "turn_edits",
    )

    number = F.when(F.col("numbered"), F.col("turn"))
    copies, fit = F.col("copies"), ~F.col("blank") & F.col("first").isNotNull()
    faults = kinds.groupBy("conv_id").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(copies - fit.cast("long"))).alias("duplicate"),
        F.sum((fit & F.col("open")).cast("long")).alias("truncated"),
    )
    parts = F.array_sort(F.collect_list(F.struct("number", "edits")))
    audit = F.translate(F.array_join(F.transform(parts, lambda part: part["edits"]), ""), "UAua", "RRII")
    edits = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))

    left = chosen.join(chunks.select("conv_id", "chunk", "keys"), ["conv_id", "chunk"]).mapInPandas(
        _surviving, f"conv_id {id_type}, place long, key binary, new_role string"
    )
    bodies = texts.select("conv_id", "key", "role", "text").dropDuplicates(["conv_id", "key"])
    repaired = left.join(bodies, ["conv_id", "key"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return faults.join(edits, "conv_id"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's lines ``role:text``, in the order of ``place``.

    A digest needs a conversation's text in one piece, so a task reads it turn
    by turn; it holds no more than one batch.
    """
    fields = turns.select("conv_id", F.encode(F.concat_ws(":", "role", "text"), "UTF-8").alias("line"), "place")
    in_order = fields.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInPandas(_digest, f"conv_id {id_type}, sha256 string")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        found = []
        for conv_id, line in zip(batch["conv_id"].tolist(), batch["line"]):
            if digest is not None and conv_id == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            digest.update(line)
        yield pd.DataFrame(found, columns=["conv_id", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "sha256"])
