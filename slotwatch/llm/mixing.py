"""Mix sources to target weights: how many words of each document a training run reads.

Every source has a budget of words. Its documents get hash-random keys; in the
order of the keys, a running total of their sizes is cut exactly at the budget.
A source smaller than its budget is read whole first, then again up to the cut.

The keys are evenly spread, so equal stretches of them hold near-equal numbers
of documents. Totals of the stretches come first; within a stretch, documents
add up on their own. No task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
STRETCH_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_passes: float) -> DataFrame:
    """Add `target`, the words that each source (source, source_size) gives to the mix.

    Sources in code point order, NULL last, take the weights in turn and split
    `share` times all words by them. No target exceeds `most_passes` times its
    source; what such sources leave is split among the others by weight.

    With the sources sorted by most words for their weight, those at their limit
    come first. Words per unit of weight, worked out anew after each source taken
    at its limit, rise up to the last of them and fall afterwards: the greatest
    value is the right one. The windows see one row for each source.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighted = sources.select(
        "source",
        "source_size",
        (F.col("source_size") * float(most_passes)).alias("most"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
    )
    everything = Window.orderBy(F.col("most") / F.col("weight"), "source")
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onwards = everything.rowsBetween(0, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mix = F.sum("source_size").over(whole) * float(share)
    left = mix - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.max("level").over(whole)
    return levels.select("source", "source_size", F.least(F.col("most"), F.col("weight") * level).alias("target"))


def mix(
    documents: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_passes: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Rows (doc_id, source) -> (doc_id, size, source_size, target, taken, source, place).

    `taken` counts the words read of a document, repeated passes included; `place`
    is the number of words before it in its source's order. The document at the
    cut is read in part, so a source gives its target, rounded to a whole word.
    NULL is a source of its own. Rows that repeat a doc_id are documents of their
    own; other columns are not read. An empty table gives no rows.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(documents.select("doc_id", "source", size.alias("size"), key.alias("key")), "sizes").select(
        "doc_id",
        "size",
        "key",
        F.shiftrightunsigned("key", 64 - STRETCH_BITS).alias("stretch"),
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    stretch = ["unnamed", "name", "stretch"]
    totals = sized.groupBy(*stretch).agg(F.sum("size").alias("words"))
    sources = totals.groupBy("unnamed", "name").agg(F.sum("words").alias("source_size"))
    named = sources.select(F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size")
    targets = source_targets(named, weights, share, most_passes).select(
        "source",
        "source_size",
        "target",
        F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
    )
    earlier = Window.partitionBy("unnamed", "name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    known = sized.join(starts.join(targets, ["unnamed", "name"]), stretch)

    nearer = Window.partitionBy(*stretch).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("start") + F.coalesce(F.sum("size").over(nearer), F.lit(0))
    budget = F.rint("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("place")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return known.withColumn("place", place).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "place"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when its sources, weighted 5, 2 and 1 in turn, give half as many words again."""
    return mix(read_table(spark, data_dir, "documents"), word_count(F.col("text")))
