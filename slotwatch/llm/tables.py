"""Reading corpus tables, storing intermediate ones, and slicing batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.session import fresh_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Cuts the lineage: later steps, and retries after a lost executor, read the
    files instead of computing the table again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts at a time become Python objects."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def slices(texts: Sequence[str], limit: int) -> Iterator[tuple[list[int], list[str]]]:
    """Group texts into runs of about `limit` characters: (indexes, texts).

    Bounds the working memory of array code. A text longer than `limit` comes
    in several pieces under the same index.
    """
    at: list[int] = []
    held: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for begin in range(0, max(len(text), 1), limit):
            piece = text[begin : begin + limit]
            if held and size + len(piece) > limit:
                yield at, held
                at, held, size = [], [], 0
            at.append(i)
            held.append(piece)
            size += len(piece)
    if held:
        yield at, held


BROADCAST_ROWS = 2_000_000


def with_listed_size(ids: DataFrame) -> DataFrame:
    """A table of ids for one side of a join: broadcast after its size is checked, shuffled beyond."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
