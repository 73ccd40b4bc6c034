"""Exact near-duplicate groups by Jaccard similarity of word n-grams.

All n-grams have one global order, rare ones first. Two similar documents must
share some of their rarest n-grams, which gives the candidates. Each candidate
pair is then decided exactly: the order is cut into fragments, the overlap is
counted per fragment, and the partial counts are summed per pair.

Large groups are never expanded into all pairs. Their members are compared with
one hub first; only members that stay unconnected are compared further.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.components import connected_components
from slotwatch.llm.tables import read_table, small_batches, stored, with_listed_size

COUNTER_BITS = 24
COUNTER_CHUNKS = 64
SHARED_RARE = 3  # rarest n-grams that similar documents have in common at least
SMALL_BUCKET = 16
MET_AT_ONCE = 512  # documents of a large bucket that one task compares with the whole bucket
FRAGMENTS = 4
RUN_CHARACTERS = 1 << 18

MULTIPLIER = 0x5851F42D4C957F2D
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of them."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _whole(hashes: np.ndarray) -> np.ndarray:
    """One hash of a set of hashes."""
    return _mix(np.array([hashes.sum(dtype=np.uint64)]) + np.uint64(len(hashes)))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A 64-bit value for every byte; A-Z have those of a-z."""
    codes = np.arange(256)
    codes[65:91] += 32
    return _mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every run of bytes that are no white space, from running sums of a polynomial."""
    visible = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    begin, end = edges[::2], edges[1::2]
    length = 1 << max(18, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * _powers(MULTIPLIER, length)[: len(data)], out=sums[1:])
    return _mix((sums[end] - sums[begin]) * _powers(INVERSE, length)[begin] + (end - begin).astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of `words` words.

    Shorter texts are one run; texts without words give an empty set. Runs of
    texts are hashed together, a long text always as a whole.
    """
    at = 0
    while at < len(texts):
        held, size = [], 0
        while at < len(texts) and (not held or size < RUN_CHARACTERS):
            held.append((texts[at] or "").encode("utf-8", "surrogatepass"))
            size += len(held[-1]) + 1
            at += 1
        data = np.frombuffer(b"\n".join(held), dtype=np.uint8)
        hashes = _word_hashes(data)
        visible = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13))])
        begins = np.flatnonzero(visible[1:] & ~visible[:-1])
        starts = np.cumsum([0] + [len(text) + 1 for text in held])
        bounds = np.searchsorted(begins, starts)
        runs = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(words):
            runs[: len(hashes) - k] += hashes[k:] * np.uint64(2 * k * 0x9E3779B97F4A7C15 % (1 << 64) + 1)
        runs = _mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                short = sum(int(h) * (2 * k + 3) for k, h in enumerate(hashes[a:b])) + int(b - a)
                yield _mix(np.array([short % (1 << 64)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)


def shingle_frequencies(documents: DataFrame, words: int) -> np.ndarray:
    """How common n-grams are, over all documents: a logarithmic level for each of 2^24 hash bins.

    The table has the same 16 MB for any corpus. Bins that several n-grams share
    only blur the order of n-grams, never a result.
    """
    bins = 1 << COUNTER_BITS
    width = bins // COUNTER_CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(bins, dtype=np.uint16)
        for batch in small_batches(batches):
            for hashes in shingle_sets(batch.column(0).to_pylist(), words):
                own = (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
                counts[own] += counts[own] < 65535
        for chunk in range(COUNTER_CHUNKS):
            part = zlib.compress(counts[chunk * width : (chunk + 1) * width].tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([part])], ["chunk", "counts"])

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, dtype=np.int64)
        for part in parts:
            for counts in part["counts"]:
                total += np.frombuffer(zlib.decompress(counts), dtype=np.uint16)
        levels = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        yield pd.DataFrame({"chunk": [key[0]], "levels": [levels.tobytes()]})

    counted = documents.select("text").mapInArrow(count, "chunk int, counts binary")
    rows = counted.groupBy("chunk").applyInPandas(add, "chunk int, levels binary").collect()
    table = np.zeros(bins, dtype=np.uint8)
    for row in rows:
        table[row["chunk"] * width : (row["chunk"] + 1) * width] = np.frombuffer(row["levels"], dtype=np.uint8)
    return table


def least_overlap(a: int, b: int, percent: int) -> int:
    """N-grams that sets of a and b n-grams must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def rare_shingles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows (doc_id, n, whole, rarity, rare): each set's size, hash, how rare its rarest n-gram is, and its first n-grams in the global order.

    Similar sets share at least SHARED_RARE of these. Sets so small that only an
    equal one is similar give a single hash of the whole set instead.
    """
    levels = documents.sparkSession.sparkContext.broadcast(shingle_frequencies(documents, words))

    def first(hashes: np.ndarray) -> tuple[int, np.ndarray]:
        n = len(hashes)
        if 100 * n < percent * (n + 1):
            return 0, _whole(hashes) if n else hashes
        length = min(n, n - least_overlap(n, -(-percent * n // 100), percent) + SHARED_RARE)
        level = levels.value[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
        order = (level << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
        chosen = np.argpartition(order, length - 1)[:length]
        chosen = chosen[np.argsort(order[chosen])]
        return 255 - int(level[chosen[0]]), hashes[chosen]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, wholes, rarities, rare = [], [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist(), words):
                rarity, chosen = first(hashes)
                sizes.append(len(hashes))
                wholes.append(_whole(hashes).view(np.int64)[0])
                rarities.append(rarity)
                rare.append(chosen.view(np.int64))
            numbers = [pa.array(sizes, pa.int32()), pa.array(wholes, pa.int64()), pa.array(rarities, pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *numbers, pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "n", "whole", "rarity", "rare"]
            )

    schema = "doc_id long, n int, whole long, rarity int, rare array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(choose, schema)


def _needed(a: Column, b: Column, percent: int) -> Column:
    """N-grams that sets of a and b n-grams must share to be similar."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent) - 1e-9)


def _may_match(a: Column, b: Column, percent: int, earlier: int) -> Column:
    """Whether two sets that share this n-gram, and at most `earlier` ones before it, can be similar, from sizes and places."""
    return earlier + F.least(a["n"] - a["place"], b["n"] - b["place"]) >= _needed(a["n"], b["n"], percent)


def _leading(members: DataFrame, percent: int) -> DataFrame:
    """Members (shingle, own) of buckets for which this n-gram can be the first one shared with a similar set in there.

    The smallest set in the bucket asks the least of a member; whoever has too few
    n-grams left even for that one matches nobody.
    """
    n, place = F.col("own.n"), F.col("own.place")
    smallest_partner = F.ceil(percent * n / F.lit(100) - 1e-9)
    able = members.where(n - place >= _needed(n, smallest_partner, percent))
    least = able.groupBy("shingle").agg(F.min("own.n").alias("least_n"))
    partner = F.greatest(F.col("least_n"), smallest_partner)
    return able.join(least, "shingle").where(n - place >= _needed(n, partner, percent)).drop("least_n")


def similar(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids whose n-gram sets are similar, decided exactly.

    Only documents in a pair are hashed again. Their sets are cut into fragments
    of the hash order, so no row holds a very long document's whole set.
    """
    wanted = with_listed_size(stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, sizes, fragments, parts = [], [], [], []
            for doc_id, hashes in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), words)):
                bounds = np.searchsorted(hashes, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(64 - 2))
                for fragment, part in enumerate(np.split(hashes, bounds)):
                    ids.append(doc_id)
                    sizes.append(len(hashes))
                    fragments.append(fragment)
                    parts.append(part.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(fragments, pa.int32()), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "n", "fragment", "part"],
            )

    sets = stored(
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(wanted, "doc_id", "left_semi")
        .mapInArrow(cut, "doc_id long, n int, fragment int, part array<long>"),
        "fragments",
    )
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("part").alias("part_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("part").alias("part_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"])
    overlap = F.sum(F.size(F.array_intersect("part_a", "part_b")))
    whole = partial.groupBy("a", "b").agg(overlap.alias("both"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return whole.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents are linked when their sets of `words`-word n-grams (A-Z in lower
    case) have a Jaccard similarity of at least `percent`. component_id is the
    smallest doc_id reachable by links. Documents without words are linked with
    nothing. Rows with a repeated doc_id count as one document.
    """
    rare = stored(rare_shingles(documents, words, percent), "rare")
    # Documents with equal sets are one from here on.
    first = rare.where("n > 0").groupBy("n", "whole").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    equal = rare.select("doc_id", "n", "whole").join(first.where("copies > 1"), ["n", "whole"]).where("doc_id != first")
    equal = stored(equal.select("doc_id", "first"), "equal")
    distinct = rare.join(with_listed_size(equal.select("doc_id")), "doc_id", "left_anti")
    held = distinct.select("rarity", "doc_id", "n", F.posexplode("rare").alias("place", "shingle"))
    buckets = held.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1")
    one = F.struct("rarity", "doc_id", "n", "place").alias("own")
    shared = stored(held.join(buckets, "shingle").select("shingle", "size", one), "shared")

    def pairs(rows: DataFrame, a: str, b: str, earlier: int) -> DataFrame:
        x, y = F.col(a), F.col(b)
        close = rows.where((x["doc_id"] != y["doc_id"]) & _may_match(x, y, percent, earlier))
        # Sets that only an equal one is similar to have a single n-gram to share.
        wanted = F.when(100 * x["n"] < percent * (x["n"] + 1), 1).otherwise(F.least(F.lit(SHARED_RARE), _needed(x["n"], y["n"], percent)))
        return close.select(
            F.least(x["doc_id"], y["doc_id"]).alias("a"), F.greatest(x["doc_id"], y["doc_id"]).alias("b"), wanted.alias("wanted")
        )

    members = shared.where(F.col("size") <= SMALL_BUCKET).groupBy("shingle").agg(F.collect_list("own").alias("all"))
    few = members.select(F.posexplode("all").alias("i", "x"), "all").select(
        "x", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("y")
    )
    large = shared.where(F.col("size") > SMALL_BUCKET)
    # The member with the least rare n-grams has none of its own: most likely what the others were copied from.
    leading = _leading(large, percent)
    met = leading.join(leading.groupBy("shingle").agg(F.min("own").alias("hub")), "shingle")
    # Common n-grams in small buckets are counted per pair; those in large ones can only make up for missing ones.
    common = pairs(few, "x", "y", SHARED_RARE - 1).groupBy("a", "b").agg(F.count("*").alias("common"), F.max("wanted").alias("wanted"))
    frequent = large.groupBy("own.doc_id").agg(F.count("*").alias("frequent"))
    of_a, of_b = (frequent.select(F.col("doc_id").alias(x), F.col("frequent").alias(f"of_{x}")) for x in ("a", "b"))
    more = F.least(F.coalesce("of_a", F.lit(0)), F.coalesce("of_b", F.lit(0)))
    several = common.join(of_a, "a", "left").join(of_b, "b", "left").where(F.col("common") + more >= F.col("wanted"))
    candidates = stored(several.select("a", "b").unionAll(pairs(met, "own", "hub", 0).select("a", "b")).distinct(), "pairs")
    links = stored(similar(candidates, documents, words, percent), "similar")
    groups = stored(connected_components(links), "groups")

    # In a large bucket, documents outside its main group still have to meet all others, some of them at a time.
    placed = leading.join(groups, F.col("own.doc_id") == F.col("id"), "left").select(
        "shingle", "own", F.coalesce("component", "own.doc_id").alias("component")
    )
    main = placed.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("groups"),
        F.ceil((F.sum("count") - F.max("count")) / F.lit(MET_AT_ONCE)).alias("shares"),
    )
    unsettled = stored(placed.join(main.where("groups > 1"), "shingle"), "unsettled")
    share = F.pmod(F.xxhash64("own.doc_id"), F.col("shares")).alias("share")
    outside = unsettled.where("component != main").select("shingle", share, F.col("own").alias("x"), F.col("component").alias("apart"))
    everyone = unsettled.select("shingle", "own", "component", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    met = everyone.join(outside, ["shingle", "share"]).where("component != apart")
    rest = pairs(met, "x", "own", 0).select("a", "b").distinct()
    rest = stored(rest.join(candidates, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        late = similar(rest, documents, words, percent)
        known = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.unionAll(late))
    placed = rare.select("doc_id", "n").join(equal, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
    component = F.coalesce("component", "first").alias("component_id")
    return placed.join(groups, F.col("first") == F.col("id"), "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), component)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word n-grams, similarity 0.9 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns unchanged, with only the smallest doc_id of every near-duplicate group."""
    others = stored(similar_groups(documents, words, percent).where("doc_id != component_id").select("doc_id"), "copies")
    return documents.join(with_listed_size(others), "doc_id", "left_anti")
