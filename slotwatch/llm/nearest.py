"""Exact k nearest vectors by inner product, as a join of Voronoi cells.

Pivots divide the space into cells. Queries are grouped by cell; a group's radius
bounds what any of its queries can score with a vector x: at least p.x - r|x| and
at most p.x + r|x|, for pivot p and radius r. The best lower bounds over all data
give each group a score its k-th neighbour reaches for sure; only vectors whose
upper bound reaches it are sent to the group. Blocks of vectors are then scored
as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwatch.llm.tables import read_table, stored

PIVOT_SAMPLE = 4096
MOST_PIVOTS = 256
GROUP_ROWS = 1024
SLACK = 1e-6


def choose_pivots(vectors: DataFrame, pivots: int, rounds: int = 5) -> np.ndarray:
    """Centres of a bounded sample of vectors (about PIVOT_SAMPLE rows by hash of vec_id), refined by k-means."""
    share = min(1.0, PIVOT_SAMPLE / max(vectors.count(), 1))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))
    sample = _matrix(chosen.select("vector").toPandas()["vector"])
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(pivots, len(distinct))).astype(int)] if len(distinct) else distinct
    for _ in range(rounds if len(distinct) else 0):
        cell = _nearest_pivot(sample, centres)
        for i in np.unique(cell):
            centres[i] = sample[cell == i].mean(axis=0)
    return centres


def _matrix(vectors) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros, which change no inner product."""
    width = max(map(len, vectors), default=0)
    return np.array([np.pad(np.asarray(v, dtype=np.float64), (0, width - len(v))) for v in vectors]).reshape(len(vectors), width)


def _fit(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _nearest_pivot(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (matrix @ pivots.T - (pivots * pivots).sum(axis=1) / 2).argmax(axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= edge)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Rows (vec_id, vector of whole numbers) -> (query_id, rank, vec_id, score) for the rows that are queries.

    A query's own row is no neighbour of it. Ties go to the smaller vec_id; with
    fewer than k others, all are returned. Vectors of different length meet in
    their common components.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("query")), "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    queries = vectors.where("query").count()
    pivots = _fit(choose_pivots(vectors, min(MOST_PIVOTS, max(1, queries // GROUP_ROWS * 4))), width)
    shared_pivots = spark.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = _fit(_matrix(batch["vector"]), width)
                cell = _nearest_pivot(matrix, shared_pivots.value)
                away = np.linalg.norm(matrix - shared_pivots.value[cell], axis=1)
                yield batch[["vec_id", "vector"]].assign(cell=cell.astype(np.int32), away=away)

    grouped = stored(
        vectors.where("query").mapInPandas(assign, "vec_id long, vector array<long>, cell int, away double"), "queries"
    )
    radius = np.full(len(pivots), -1.0)
    for row in grouped.groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radius[row["cell"]] = row["radius"] * (1 + SLACK) + SLACK
    used = np.flatnonzero(radius >= 0)
    shared_groups = spark.sparkContext.broadcast((used, pivots[used], radius[used]))

    def lower_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, centres, reach = shared_groups.value
        best = np.full((0, len(groups)), -np.inf)
        for batch in batches:
            matrix = _fit(_matrix(batch["vector"]), width)
            sure = matrix @ centres.T - np.outer(np.linalg.norm(matrix, axis=1), reach)
            best = np.sort(np.concatenate([best, sure]), axis=0)[-(k + 1) :]
        for group, column in zip(groups, best.T):
            yield pd.DataFrame({"cell": np.int32(group), "bound": column})

    # The query itself may be among the best, so the bound is the (k+1)-th.
    ranked = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("bound")))
    bounds = vectors.select("vector").mapInPandas(lower_bounds, "cell int, bound double").withColumn("place", ranked)
    reached = {row["cell"]: row["bound"] for row in bounds.where(F.col("place") == k + 1).collect()}
    floor = np.array([reached.get(int(cell), -np.inf) for cell in used])
    shared_floor = spark.sparkContext.broadcast(floor - SLACK * (1 + np.abs(np.where(np.isinf(floor), 0, floor))))

    def pack(ids: np.ndarray, matrix: np.ndarray) -> tuple[bytes, bytes]:
        return ids.astype(np.int64).tobytes(), matrix.astype(np.int64 if np.abs(matrix).max(initial=0) > 32767 else np.int16).tobytes()

    def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.frombuffer(ids, dtype=np.int64)
        kind = np.int16 if len(matrix) == 2 * width * len(numbers) else np.int64
        return numbers, np.frombuffer(matrix, dtype=kind).reshape(len(numbers), width).astype(np.float64)

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, centres, reach = shared_groups.value
        for batch in batches:
            matrix, ids = _fit(_matrix(batch["vector"]), width), batch["vec_id"].to_numpy()
            most = matrix @ centres.T + np.outer(np.linalg.norm(matrix, axis=1), reach)
            for i, group in enumerate(groups):
                needed = np.flatnonzero(most[:, i] >= shared_floor.value[i])
                if len(needed):
                    data_ids, data = pack(ids[needed], matrix[needed])
                    yield pd.DataFrame({"cell": [np.int32(group)], "data_ids": [data_ids], "data": [data]})

    def gather(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            query_ids, queried = pack(part["vec_id"].to_numpy(), _fit(_matrix(part["vector"]), width))
            yield pd.DataFrame({"cell": [key[0]], "query_ids": [query_ids], "queries": [queried]})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, queried = unpack(row["query_ids"], row["queries"])
                ids, data = unpack(row["data_ids"], row["data"])
                scores = queried @ data.T
                out = []
                for query, own in zip(query_ids, scores):
                    own = np.where(ids == query, -np.inf, own)
                    best = _best(own, ids, k)
                    best = best[own[best] > -np.inf]
                    out.append((np.full(len(best), query), ids[best], own[best].astype(np.int64)))
                columns = [np.concatenate(column) for column in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    blocks = vectors.select("vec_id", "vector").mapInPandas(replicate, "cell int, data_ids binary, data binary")
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, queries // GROUP_ROWS))).alias("piece")
    packed = grouped.select("cell", "vec_id", "vector", piece).groupBy("cell", "piece")
    groups = packed.applyInPandas(gather, "cell int, query_ids binary, queries binary")
    partial = groups.join(blocks, "cell").mapInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Components times `scale`, rounded down; vectors that are NULL or hold NULL or non-finite components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    return nearest(whole_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 20 == 0, 20)
