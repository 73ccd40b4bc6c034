"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant in
turns. Turns can be kept, given to the other speaker, deleted or inserted. The
cheapest edits follow from costs worked out backwards: for each place, what the
rest costs from every state a conversation can be in.

A long conversation is cut into chunks that are solved at the same time, though
none knows the costs behind its end. Each starts from speculative costs and is
then rerun from every other cost vector that can arrive there. A rerun stops as
soon as its vector equals the speculative one up to a constant, since everything
before it then stays the same. What each chunk hands on for each vector is a
small table; joined from the last chunk to the first, the tables give every chunk
its real costs, and these lead from turn to turn along the cheapest edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwatch.llm.tables import small_batches, stored

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, CHANGE, INSERT, UNFINISHED = 3, 2, 2, 1

# A turn is one letter: its speaker (system, user, assistant, other), times four, and its fault, counted from "A".
SPEAKERS = "suax"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT_NEW = (2, 2, 3, 2)
NEW_SPEAKER = "uuau"
NEXT_KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}

Costs = tuple[int, int, int, int]
NO_TURNS_LEFT: Costs = (0, 4, 2, 0)


def _speaker_and_fault(turn: str) -> tuple[str, int]:
    speaker, fault = divmod(ord(turn) - ord("A"), 4)
    return SPEAKERS[speaker], fault


@lru_cache(maxsize=None)
def _costs_before(turn: str, after: Costs) -> Costs:
    speaker, fault = _speaker_and_fault(turn)
    costs = [DELETE + cost for cost in after]
    if fault < BLANK:
        extra = UNFINISHED if fault == TRUNCATED else 0
        for state in range(4):
            changed = CHANGE + extra + after[NEXT_NEW[state]]
            kept = extra + after[NEXT_KEPT[speaker, state]] if (speaker, state) in NEXT_KEPT else changed
            costs[state] = min(costs[state], changed, kept)
    for state in (2, 3, 2, 1, 0):
        costs[state] = min(costs[state], INSERT + costs[NEXT_NEW[state]])
    return tuple(costs)


@lru_cache(maxsize=None)
def step_back(turn: str, after: Costs) -> Costs:
    """Costs before a turn from those after it, both less their smallest: vectors that differ by a constant are equal."""
    costs = _costs_before(turn, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def edits_of(turn: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest edits up to and with a turn, their cost and the state they lead to.

    Letters: K keeps, D deletes, U and A change to user and assistant, u and a insert
    one before. Of equally cheap edits the first in the order D, insert, K, change is taken.
    """
    speaker, fault = _speaker_and_fault(turn)
    before = _costs_before(turn, after)
    edits, start = "", before[state]
    while before[state] != DELETE + after[state]:
        if before[state] == INSERT + before[NEXT_NEW[state]]:
            edits += NEW_SPEAKER[state]
            state = NEXT_NEW[state]
            continue
        extra = UNFINISHED if fault == TRUNCATED else 0
        kept = NEXT_KEPT.get((speaker, state))
        keeps = kept is not None and before[state] == extra + after[kept]
        edits += "K" if keeps else NEW_SPEAKER[state].upper()
        state = kept if keeps else NEXT_NEW[state]
        return edits, start - after[state], state
    return edits + "D", start - after[state], state


@lru_cache(maxsize=None)
def possible_costs() -> tuple[Costs, ...]:
    """Every vector that turns can lead to, from the end of a conversation on."""
    turns = [chr(ord("A") + k) for k in range(4 * len(SPEAKERS))]
    found = [NO_TURNS_LEFT]
    for after in found:
        found += sorted({step_back(turn, after) for turn in turns} - set(found))
    return tuple(found)


def costs_behind(turns: str, end: Costs, speculative: list[Costs] | None = None) -> list[Costs]:
    """Cost vectors at every bound of a chunk, from its start to its end.

    Stops at the first vector that the speculative run has too and takes the rest from it.
    """
    costs = [end]
    for place in range(len(turns) - 1, -1, -1):
        if speculative and costs[-1] == speculative[place + 1]:
            return speculative[: place + 1] + costs[::-1]
        costs.append(step_back(turns[place], costs[-1]))
    return costs[::-1]


def traced(turns: str, costs: list[Costs], state: int) -> tuple[list[str], int, int]:
    """Edits of each turn, their cost, and the state behind the chunk."""
    edits, total = [], 0
    for turn, after in zip(turns, costs[1:]):
        letters, cost, state = edits_of(turn, after, state)
        edits.append(letters)
        total += cost
    return edits, total, state


def hand_over(turns: str) -> list[int]:
    """For each possible vector behind a chunk: the number of the one before it, and the state it leads to from each state."""
    number = {costs: i for i, costs in enumerate(possible_costs())}
    speculative = costs_behind(turns, NO_TURNS_LEFT)
    table = []
    for end in possible_costs():
        costs = costs_behind(turns, end, speculative)
        table += [number[costs[0]], *(traced(turns, costs, state)[2] for state in range(4))]
    return table


def join_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """What each chunk of one conversation starts and ends with; one small row for each chunk."""
    chunks = chunks.sort_values("first").reset_index(drop=True)
    tables = [table.reshape(-1, 5) for table in chunks["table"]]
    behind = [0] * len(tables)
    for i in range(len(tables) - 1, 0, -1):
        behind[i - 1] = int(tables[i][behind[i]][0])
    states = [0]
    for table, vector in zip(tables[:-1], behind):
        states.append(int(table[vector][1 + states[-1]]))
    before = [None, *chunks["last_turn"][:-1]]
    last = [False] * (len(tables) - 1) + [True]
    return pd.DataFrame({"first": chunks["first"], "behind": behind, "state": states, "before": before, "last": last})


def finish(turns: str, behind: int, state: int, before: str | None, last: bool) -> tuple[list[str], int, int]:
    """Edits of each turn of a chunk, their cost, and the number of neighbours in an impossible order."""
    edits, cost, state = traced(turns, costs_behind(turns, possible_costs()[behind]), state)
    while last and state in (1, 2):
        edits[-1] += NEW_SPEAKER[state]
        cost, state = cost + INSERT, NEXT_NEW[state]
    speakers = "".join(_speaker_and_fault(turn)[0] for turn in (before or "") + turns)
    return edits, cost, sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))


def in_order(conversations: DataFrame) -> DataFrame:
    """All turns sorted and numbered (place), in parts of near-equal size that may cut a conversation."""
    rows = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("tie"),
    )
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "tie"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    return stored(
        dealt.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "turns"
    )


def with_faults(turns: DataFrame) -> DataFrame:
    """Add `fault` to ordered turns: blank, a repetition of an earlier turn, cut off before its sentence ends, or none."""
    print_of = F.md5(F.concat_ws("\0", "role", "text"))
    firsts = turns.groupBy("conv_id", print_of.alias("print")).agg(F.min("place").alias("place"))
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(written == "", BLANK)
        .when(F.col("new").isNull(), DUPLICATE)
        .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    known = turns.join(firsts.select("place", F.lit(True).alias("new")), "place", "left")
    return known.select("conv_id", "turn", "part", "place", "role", fault.alias("fault"))


def _letter(role: Column, fault: Column) -> Column:
    speaker = F.coalesce(F.nullif(F.instr(F.lit(SPEAKERS[:3]), F.left(role, F.lit(1))), F.lit(0)), F.lit(4)) - 1
    speaker = F.when(role == "", 3).otherwise(speaker)
    return F.char(speaker * 4 + fault + ord("A"))


def find_edits(turns: DataFrame) -> DataFrame:
    """Turns with faults -> one row for each chunk (conv_id, first, edits, cost, illegal).

    `edits` has the letters of `edits_of` for each turn from place `first` on.
    """
    lettered = turns.select("conv_id", "part", "place", _letter(F.col("role"), F.col("fault")).alias("letter"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "letter")))
    chunks = lettered.groupBy("conv_id", "part").agg(
        F.min("place").alias("first"), F.array_join(F.transform(ordered, lambda x: x["letter"]), "").alias("turns")
    )
    parts = F.count("*").over(Window.partitionBy("conv_id"))
    chunks = stored(chunks.withColumn("parts", parts), "chunks")

    @F.pandas_udf("array<int>")
    def tables(turns: pd.Series) -> pd.Series:
        return turns.map(hand_over)

    cut = chunks.where("parts > 1").select("conv_id", "first", F.right("turns", F.lit(1)).alias("last_turn"), tables("turns").alias("table"))
    joined = cut.groupBy("conv_id").applyInPandas(join_chunks, "first long, behind int, state int, before string, last boolean")

    @F.pandas_udf("edits array<string>, cost long, illegal long")
    def finished(turns: pd.Series, behind: pd.Series, state: pd.Series, before: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(finish, turns, behind, state, before, last)), columns=["edits", "cost", "illegal"])

    whole = [F.coalesce("behind", F.lit(0)), F.coalesce("state", F.lit(0)), "before", F.coalesce("last", F.lit(True))]
    solved = chunks.join(joined, "first", "left").withColumn("solved", finished("turns", *whole))
    return stored(solved.select("conv_id", "first", "solved.*"), "edits")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Ordered turns and their edits -> the sound conversations (conv_id, place, step, edit, role, text), without deleted turns."""
    of_turn = edits.select("first", F.posexplode("edits").alias("k", "edit")).select((F.col("first") + F.col("k")).alias("place"), "edit")
    steps = turns.join(of_turn, "place").withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edit"))))
    named = F.when(F.lower("edit") == "u", "user").otherwise("assistant")
    return steps.withColumn("edit", F.substring("edit", F.col("step"), F.lit(1))).where("edit != 'D'").select(
        "conv_id",
        "place",
        "step",
        "edit",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(named).alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines; a task holds one turn at a time, however long the conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, running = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([held], pa.int64()), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

        for batch in small_batches(batches):
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is not None and conv_id == held:
                    running.update(b"\n" + line.encode())
                    continue
                if running is not None:
                    yield row()
                held, running = conv_id, hashlib.sha256(line.encode())
        if running is not None:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = ordered.select(F.col("conv_id").cast("long"), F.concat_ws(":", "role", "text"))
    return lines.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) -> per conversation its faults, the cheapest edits and a digest of the result.

    gaps       turn numbers missing between the first and the last.
    blank, duplicate, truncated   turns by their first fault.
    illegal    neighbours that can't follow each other.
    cost       of the edits: 3 to delete, 2 to change or insert, 1 for each truncated turn that stays.
    audit      initials of the edits: Keep, Rerole, Delete, Insert.

    Turns are taken by number, NULL first, then by role. A NULL role or text counts as a blank. Rows without a
    conv_id are one conversation. Repeated rows are duplicates. Other columns are not read; an empty table gives no rows.
    """
    turns = in_order(conversations)
    faulty = stored(with_faults(turns), "faults")
    edits = find_edits(faulty)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    counts = faulty.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in faults.items()],
    )
    letters = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first", "edits"))), lambda x: x["edits"]))
    audits = edits.groupBy(F.col("conv_id").alias("c")).agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.translate(F.array_join(letters, ""), "uaUA", "IIRR").alias("audit"),
    )
    digests = conversation_digests(repaired_turns(turns, edits)).withColumnRenamed("conv_id", "d")
    known = counts.join(audits, F.col("conv_id").eqNullSafe(F.col("c"))).join(digests, F.col("conv_id").eqNullSafe(F.col("d")), "left")
    nothing = hashlib.sha256().hexdigest()
    return known.select(*counts.columns, "illegal", "cost", "audit", F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"))
