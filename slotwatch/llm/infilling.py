"""Fill-in-the-middle texts: part of a text moves to its end, where a model learns to write it.

A text is cut into prefix, middle and suffix. Sentinels go in front of the
parts, then neighbouring blocks change places within the same buffer. The
inverse exchange restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table, small_batches


@dataclass(frozen=True)
class Infilling:
    """How texts are rearranged.

    seed       changes the cuts and forms of all documents.
    percent    of documents to rearrange.
    suffix_first_percent of those, how many start with the suffix.
    Sentinels must not be able to overlap, as names in angle brackets can't.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def swap_blocks(buffer: bytearray, begin: int, middle: int, end: int) -> None:
    """Exchange [begin, middle) and [middle, end): reverse each, then both together."""
    for a, b in ((begin, middle), (middle, end), (begin, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: str, first: int, second: int, suffix_first: bool, rule: Infilling) -> str:
    """The text with its middle, characters first to second, at the end."""
    prefix, middle, suffix = rule.sentinels
    buffer = bytearray(text.encode())
    middle_at = len(text[:first].encode())
    suffix_at = middle_at + len(text[first:second].encode())
    for place, sentinel in ((suffix_at, suffix), (middle_at, middle), (0, prefix)):
        buffer[place:place] = sentinel
    middle_at += len(prefix)
    suffix_at += len(prefix) + len(middle)
    swap_blocks(buffer, 0 if suffix_first else middle_at, suffix_at, len(buffer))
    return buffer.decode()


def restored(output: str, form: str, rule: Infilling) -> str:
    """The text that `rearranged` made an output of."""
    if form == "plain":
        return output
    prefix, middle, suffix = rule.sentinels
    buffer = bytearray(output.encode())
    if form == "spm":
        swap_blocks(buffer, 0, buffer.find(prefix), len(buffer))
    else:
        swap_blocks(buffer, buffer.find(suffix), buffer.find(middle), len(buffer))
    for sentinel in (suffix, middle, prefix):
        place = buffer.find(sentinel)
        del buffer[place : place + len(sentinel)]
    return buffer.decode()


def infill(doc_id: int | None, text: str, rule: Infilling) -> tuple[str, int | None, int | None, str]:
    """Form, characters of prefix and middle, and output of one document."""
    digest = hashlib.sha256(f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(s in text for s in (rule.prefix, rule.suffix, rule.middle)) or h[2] % 100 >= rule.percent:
        return "plain", None, None, text
    first, second = sorted(x % (len(text) + 1) for x in h[:2])
    suffix_first = h[3] % 100 < rule.suffix_first_percent
    return "spm" if suffix_first else "psm", first, second - first, rearranged(text, first, second, suffix_first, rule)


FIELDS = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}


def fill_in_middle(documents: DataFrame, rule: Infilling = Infilling()) -> DataFrame:
    """Rows (doc_id, text) -> (doc_id, n, form, prefix_chars, middle_chars, output).

    `n` is the length in characters. Form `psm` puts the suffix before the middle,
    `spm` before the prefix as well; `plain` texts stay as they are: empty ones,
    those that hold a sentinel, and a fixed share chosen by doc_id. Equal rows give
    equal results; a NULL text is empty; other columns are not read.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((doc_id, len(text), *infill(doc_id, text, rule)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FIELDS.values())], list(FIELDS))

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def with_restored_text(outputs: DataFrame, rule: Infilling = Infilling()) -> DataFrame:
    """Replace `output` by the `text` that it was made of, read from output and `form` alone; other columns stay."""
    kept = [c for c in outputs.columns if c != "output"]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = zip(batch.column("output").to_pylist(), batch.column("form").to_pylist())
            texts = pa.array([restored(output, form, rule) for output, form in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, "text"])

    schema = outputs.select(*kept, F.lit("").alias("text")).schema
    return outputs.mapInArrow(restore, schema)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and form of every document, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    back = with_restored_text(made.withColumn("output_sha256", F.sha2("output", 256)))
    return back.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")
