"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwatch.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) -> (id, component): every linked id with the smallest id it reaches.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Paths halve in
    each turn, the number of links never grows, and no neighbourhood is gathered
    in one place.
    """
    edges = stored(_downward(links), "links")
    state = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(large, "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(joined.select("a", F.col("m").alias("b")))
        edges = stored(_downward(small), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
