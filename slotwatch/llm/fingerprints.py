"""Order-independent document fingerprints that can be updated in place.

Every paragraph hashes to a wide vector of +1 and -1; a document's fingerprint is
the sum of its paragraphs' vectors modulo 2^16, with their number in front. So
the order of paragraphs does not matter, and inserting or deleting one adds or
subtracts its vector. The squared distance of two fingerprints estimates how many
paragraphs differ, which gives a likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwatch.llm.tables import read_table, small_batches, with_listed_size

LANES = 128
RUN_ROWS = 4000


def paragraph_sum(paragraphs: list[str]) -> np.ndarray:
    """Number of paragraphs, then the sum of their vectors, modulo 2^16."""
    digests = b"".join([hashlib.blake2b(p.encode("utf-8", "surrogatepass"), digest_size=LANES // 8).digest() for p in paragraphs])
    bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, LANES)
    total = 2 * bits.sum(axis=0, dtype=np.int64) - len(paragraphs)
    return np.concatenate([[len(paragraphs)], total]).astype(np.uint16)


def fingerprint(text: str) -> np.ndarray:
    return paragraph_sum(text.split("\n"))


def updated(old: np.ndarray, before: str, after: str) -> np.ndarray:
    """Fingerprint of `after`, from that of `before`: only paragraphs that differ are hashed."""
    gone, new = before.split("\n"), after.split("\n")
    same = 0
    while same < min(len(gone), len(new)) and gone[same] == new[same]:
        same += 1
    return old - paragraph_sum(gone[same:]) + paragraph_sum(new[same:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal fingerprints; about the share of common paragraphs otherwise."""
    if np.array_equal(a, b):
        return 1.0
    apart = (a[1:] - b[1:]).view(np.int16).astype(np.float64)
    return max(0.0, 1 - float(apart @ apart) / LANES / max(int(a[0]) + int(b[0]), 1))


def with_next_document(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text) dealt to runs of neighbouring doc_ids, sorted, each run followed by the next run's first row.

    Gives (run, last, doc_id, text); `last` marks the borrowed row. The very
    last document is followed by the very first.
    """
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    low, high, rows = ids.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * RUN_ROWS // max(rows, 1))
    run = F.floor((F.col("doc_id") - (low or 0)) / width)
    firsts = ids.groupBy(run.alias("run")).agg(F.min("doc_id").alias("doc_id"))
    everything = Window.orderBy("run")  # one row per run, not per document
    ends = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lent = firsts.select("doc_id", F.coalesce(F.lag("run").over(everything), F.max("run").over(ends)).alias("lent_to"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(with_listed_size(lent), "doc_id", "left")
    own = F.struct(run.alias("run"), F.lit(False).alias("last"))
    borrowed = F.struct(F.col("lent_to").alias("run"), F.lit(True).alias("last"))
    places = F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, borrowed))
    dealt = rows.select(F.explode(places).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")
    return dealt.repartition("run").sortWithinPartitions("run", "last", "doc_id")


RESULT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def compare_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and its successor; one document is held at a time."""
    held: tuple[int, int, str, np.ndarray] | None = None
    for batch in small_batches(batches):
        out = []
        for run, last, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            own = fingerprint(text)
            if held and held[0] == run:
                _, before_id, before, print_before = held
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                changed = updated(print_before, before, edited)
                digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                near = likeness(print_before, changed), likeness(print_before, own)
                out.append((before_id, len(before), digest, print_before.tobytes().hex(), changed.tobytes().hex(), *near))
            held = None if last else (run, doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), RESULT)], schema=RESULT)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it stays when its second half is overwritten.

    The edited text takes its last half from the start of the next document in
    order of doc_id. A NULL text is empty. Rows that repeat a doc_id follow each
    other.
    """
    kinds = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    schema = ", ".join(f"{f.name} {kinds[f.type]}" for f in RESULT)
    return with_next_document(read_table(spark, data_dir, "documents")).mapInArrow(compare_edits, schema)
