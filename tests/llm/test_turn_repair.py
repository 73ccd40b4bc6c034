"""Conversation repair against an exhaustive search. All conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pandas as pd
import pytest

from slotwatch.llm import turn_repair

SOUND_ORDER = re.compile("(s?(ua)+)?")


def cheapest_edits(speakers, faults):
    """(cost, audit, roles) by uniform-cost search over whole edit sequences; audits break ties."""
    heap = [(0, "", 0, "")]
    seen = set()
    while heap:
        cost, audit, at, made = heapq.heappop(heap)
        if at == len(speakers) and SOUND_ORDER.fullmatch(made):
            return cost, audit, made
        # what matters of the turns so far is their end; whether a system turn is all there is
        state = (at, made[-1:], made == "s")
        if state in seen:
            continue
        seen.add(state)
        new = "a" if made[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, made + new))
        if at < len(speakers):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, made))
            if faults[at] < turn_repair.BLANK:
                late = faults[at] == turn_repair.TRUNCATED
                heapq.heappush(heap, (cost + 2 + late, audit + "R", at + 1, made + new))
                if speakers[at] == new or (speakers[at] == "s" and not made):
                    heapq.heappush(heap, (cost + late, audit + "K", at + 1, made + speakers[at]))


def letters(speakers, faults):
    return "".join(chr(ord("A") + 4 * turn_repair.SPEAKERS.index(s) + f) for s, f in zip(speakers, faults))


def audit_of(edits):
    return "".join(edits).translate(str.maketrans("uaUA", "IIRR"))


def random_turns(rng, n):
    return [rng.choice("ssuuuaaax") for _ in range(n)], [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(n)]


def test_edits_are_the_cheapest_and_first_of_equals():
    rng = random.Random(5)
    for _ in range(3000):
        speakers, faults = random_turns(rng, rng.randrange(1, 9))
        edits, cost, _ = turn_repair.finish(letters(speakers, faults), 0, 0, None, True)
        assert (cost, audit_of(edits)) == cheapest_edits(speakers, faults)[:2]


@pytest.mark.parametrize("same", [False, True])
def test_chunks_solved_apart_give_the_edits_of_the_whole(same):
    """Also where all turns are a user's, so that no chunk settles on one cost vector."""
    rng = random.Random(6)
    for _ in range(60):
        speakers, faults = random_turns(rng, rng.randrange(2, 80))
        turns = "E" * len(speakers) if same else letters(speakers, faults)
        bounds = [0, *sorted(rng.sample(range(1, len(turns)), min(4, len(turns) - 1))), len(turns)]
        parts = [turns[a:b] for a, b in zip(bounds, bounds[1:])]
        tables = [pd.Series(turn_repair.hand_over(part)).to_numpy() for part in parts]
        chunks = pd.DataFrame({"first": bounds[:-1], "last_turn": [p[-1] for p in parts], "table": tables})
        joined = turn_repair.join_chunks(chunks.sample(frac=1, random_state=1))
        solved = [
            turn_repair.finish(part, row.behind, row.state, row.before, row.last)
            for part, row in zip(parts, joined.itertuples(index=False))
        ]
        edits, cost, illegal = turn_repair.finish(turns, 0, 0, None, True)
        assert ([e for s in solved for e in s[0]], sum(s[1] for s in solved), sum(s[2] for s in solved)) == (edits, cost, illegal)


def expected_report(rows):
    """The report of one conversation, computed plainly from its sorted rows (turn, role, text)."""
    seen, faults = set(), []
    for _, role, text in rows:
        written = text.rstrip(" \t\n\x0b\f\r")
        fault = 2 if not written else 3 if (role, text) in seen else 0 if written[-1] in ".!?" else 1
        faults.append(fault)
        seen.add((role, text))
    speakers = [role[:1] if role[:1] in ("s", "u", "a") else "x" for _, role, _ in rows]
    cost, audit, made = cheapest_edits(speakers, faults)
    lines, at, made = [], 0, iter(made)
    for edit in audit:
        role = {"s": "system", "u": "user", "a": "assistant"}[next(made)] if edit != "D" else None
        if edit == "I":
            lines.append(role + ":")
            continue
        if role:
            lines.append(f"{rows[at][1] if edit == 'K' else role}:{rows[at][2]}")
        at += 1
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults.count(2), faults.count(3), faults.count(1), illegal, cost, audit, digest


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_report_equals_a_plain_computation(spark, coalesced):
    """One conversation holds most rows, so without coalescing it is cut into many chunks."""
    rng = random.Random(7)
    texts = ["Good morning.", "What is new?", "Not much", "  ", "", "Ça va!\n", "🙂", "All of it. "]
    rows = []
    for conv in [None, *range(12)]:
        for turn in range(400 if conv == 3 else rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            text = rng.choice(texts) if rng.random() < 0.4 else f"{turn} is a number{rng.choice(['.', ''])}"
            rows.append((conv, None if turn == 0 and rng.random() < 0.3 else turn * 2 // 2 + (turn > 5), role, text, "x"))
    rows.append((50, None, None, None, "x"))
    rows.append((51, 4, "", "Who speaks?", "x"))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    try:
        got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(frame.repartition(5)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for conv in {r[0] for r in rows}:
        own = [(r[1], r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv]
        want[conv] = expected_report(sorted(own, key=lambda r: (r[0] is not None, r[0] or 0)))
    assert got == want


def test_repeated_rows_are_duplicates_and_empty_tables_stay_empty(spark):
    rows = [(1, 0, "user", "Hello.")] * 5 + [(1, 1, "assistant", "Hi.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = turn_repair.repair_report(frame).first()
    assert (report.duplicate, report.audit, report.gaps) == (4, "KDDDDK", 0)
    assert turn_repair.repair_report(frame.where("false")).isEmpty()
