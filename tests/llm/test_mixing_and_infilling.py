"""Mixing to target weights and fill-in-the-middle, against plain versions. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from slotwatch.llm import infilling, mixing


def plain_targets(sizes, weights, share, most):
    """Share the words out again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_sources, targets = share * sum(sizes.values()), set(names), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if left * weight[s] / total > most * sizes[s]}
        for s in above or open_sources:
            targets[s] = most * sizes[s] if above else left * weight[s] / total
        left -= sum(targets[s] for s in above)
        open_sources -= above or set(open_sources)
    return targets


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(3)
    sources = [None, "", "books", "code", "Zeitung", "a", "news", "日本"]
    rows = [(i, rng.choice(sources[: 3 + i % 6]), " ".join(["w"] * rng.randrange(60)), 7) for i in range(900)]
    rows += [(None, "a", "two words", 7)] * 3 + [(2000, "giant", "x " * 5000, 7), (2001, "silent", None, 7), (2002, "silent", " \n", 7)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, key int")


def test_sources_give_exactly_their_targets(sized):
    rows = mixing.mix(sized, mixing.word_count(F.col("text"))).collect()
    assert len(rows) == sized.count()
    sizes = {}
    for r in sized.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(mixing.WORD, r.text or ""))
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == round(want[source])
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        # every document is read once less or once more than its neighbours in the order, but for the one at the cut
        passes = [r.taken / r.size for r in sorted(own, key=lambda r: r.place) if r.size]
        assert passes == sorted(passes, reverse=True) and sum(p % 1 > 0 for p in passes) <= 1
        ends = sorted((r.place, r.place + r.size) for r in own if r.size)
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_mix_is_the_same_however_rows_arrive(sized):
    size = mixing.word_count(F.col("text"))
    once, again = (sorted(map(str, mixing.mix(d, size).collect())) for d in (sized, sized.orderBy(F.rand(4)).repartition(7)))
    assert once == again
    assert mixing.mix(sized.where("false"), size).isEmpty()


TEXTS = [None, "", "a", "🙂é", "short text", "holds <M> itself", "<P", "S><", "<<S", "line\nbreak " * 400, "x" * 200_000, "same", "same"]


@pytest.mark.parametrize("rule", [infilling.Infilling(), infilling.Infilling(7, 100, 50, "<|pre|>", "<|suf|>", "<|mid|>")])
def test_infilled_texts_have_their_parts_in_order_and_come_back(spark, rule):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab <>SPM🙂ß") for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    rows = [(i if i != 5 else None, text, 1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n int")
    made = infilling.fill_in_middle(frame, rule)
    forms = set()
    for r in made.collect():
        text = texts[r.doc_id if r.doc_id is not None else 5] or ""
        key = f"{rule.seed}:{'' if r.doc_id is None else r.doc_id}"
        h = [int(hashlib.sha256(key.encode()).hexdigest()[k : k + 8], 16) for k in (0, 8, 16, 24)]
        forms.add(r.form)
        assert r.n == len(text)
        if not text or re.search("|".join(map(re.escape, (rule.prefix, rule.suffix, rule.middle))), text) or h[2] % 100 >= rule.percent:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        parts = rule.prefix + text[:a], rule.suffix + text[b:], rule.middle + text[a:b]
        assert (r.prefix_chars, r.middle_chars) == (a, b - a)
        order = (1, 0, 2) if h[3] % 100 < rule.suffix_first_percent else (0, 1, 2)
        assert r.output == "".join(parts[k] for k in order)
    assert forms == {"plain", "psm", "spm"}
    back = infilling.with_restored_text(made, rule)
    assert sorted(r.text for r in back.collect()) == sorted(t or "" for t in texts)
    assert infilling.fill_in_middle(frame.where("false"), rule).isEmpty()
