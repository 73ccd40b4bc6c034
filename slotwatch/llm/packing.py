"""Packing tokenized documents into fixed-length training sequences with few gaps.

Documents are tokenized, cut only when longer than a sequence, and packed by
best-fit decreasing within partitions. Dual feasible functions give every
partition a lower bound on its number of sequences. A partition that reaches its
bound is certified optimal and done; the others pool the documents of their
partly filled sequences, deal them out anew and pack again, until every bound is
met or pooling saves nothing.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotwatch.llm.tables import read_table, small_batches, stored

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
ITEMS_PER_PARTITION = 20_000
POOLING_ROUNDS = 4
LONG_BLANK = re.compile(r"\s{10000}")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary, reversed."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary and added tokens of a byte-level BPE file (tokenizers' JSON format) in a faster encoder, same ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], {token["content"]: token["id"] for token in content["added_tokens"]}
    byte_of = _byte_of()
    ranks = {
        bytes(byte_of[c] for c in piece): rank
        for piece, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])  # added tokens come after
    }
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _shipped_encoding(name: str) -> tiktoken.Encoding:
    return byte_level_encoding(SparkFiles.get(name))


@lru_cache(maxsize=2)
def _shipped_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(SparkFiles.get(name))


def id_width(tokenizer_file: str) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    return 2 if byte_level_encoding(tokenizer_file).max_token_value < 1 << 16 else 4


def encode(encoding: tiktoken.Encoding, text: str, width: int = 4) -> bytes:
    """Token ids as little-endian unsigned integers of `width` bytes; an added token in the text gets its own id."""
    return encoding.encode_to_numpy(text, allowed_special="all").astype(f"<u{width}").tobytes()


def tokenize(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, width: int = 4) -> DataFrame:
    """Rows (doc_id, text) -> one row per piece: (doc_id, piece, start, length, ids).

    A document's tokens end with an end-of-document id, so an empty or NULL text
    is one token. Longer documents than `capacity` are cut into pieces of that
    length, all but the first, which takes what is left over. `ids` holds the
    tokens as little-endian unsigned integers of `width` bytes.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name, full = os.path.basename(tokenizer_file), width * capacity
    end = END_OF_DOCUMENT.to_bytes(width, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _shipped_encoding(name)
        for batch in small_batches(batches):
            out: list[tuple[int, int, int, int, bytes]] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text and LONG_BLANK.search(text):  # the faster encoder gives up on such runs
                    slow = _shipped_tokenizer(name).encode(text, add_special_tokens=False).ids
                    ids = np.array(slow, dtype=f"<u{width}").tobytes() + end
                else:
                    ids = encode(encoding, text or "", width) + end
                cuts = [0, *range(len(ids) % full or full, len(ids), full), len(ids)]
                out += [(doc_id, k, a // width, (b - a) // width, ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def sequence_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing uses fewer sequences than this.

    For a threshold t, the dual feasible function rounds pieces over capacity - t
    up to a whole sequence, drops those under t, and keeps the rest as they are.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    t = np.arange(0, capacity // 2 + 1)
    whole = number[capacity] - number[capacity - t]
    kept = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    return int((whole + -(-kept // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, and the free space of every sequence.

    `spaces` has a bit for each amount of free space that some sequence has, so
    the tightest fit is the lowest set bit from the piece's length on.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    free: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = having[space].pop()
            if not having[space]:
                spaces ^= 1 << space
        else:
            space, number = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = number, capacity - space
        free[number] = left = space - length
        if left:
            having[left].append(number)
            spaces |= 1 << left
    return sequence, offset, np.array(free, dtype=np.int64)


PLACED = "sequence_id long, offset long, settled boolean"


def _pack_partitions(pieces: DataFrame, partitions: int, turn: int, capacity: int) -> DataFrame:
    """Pack each partition; `settled` tells placements that stay from those worth pooling."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", part long, " + PLACED

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        certified = len(free) == sequence_lower_bound(lengths, capacity)
        first = (turn << 56) | (int(group["part"].iloc[0]) << 24)
        return group.assign(sequence_id=first + sequence, offset=offset, settled=certified | (free[sequence] == 0))

    spread = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(partitions))
    return pieces.withColumn("part", spread).groupBy("part").applyInPandas(pack, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, rounds: int = POOLING_ROUNDS) -> DataFrame:
    """Place pieces (any columns, with doc_id, piece and a length up to `capacity`) in sequences.

    Adds `sequence_id` and `offset`, the piece's place there; offsets have no
    gaps. Repeated rows are packed as separate pieces. No pieces, no rows.
    """
    columns = [*pieces.columns, "sequence_id", "offset"]
    done: list[DataFrame] = []
    waiting, before = pieces, None
    for turn in range(rounds):
        items = waiting.count()
        size = ITEMS_PER_PARTITION << turn  # fewer, larger partitions leave fewer gaps
        packed = stored(_pack_partitions(waiting, max(1, -(-items // size)), turn, capacity), "packed")
        open_now = packed.where(~F.col("settled"))
        used = open_now.select(F.countDistinct("sequence_id")).first()[0]
        settled_now = packed.where("settled").select(F.countDistinct("sequence_id")).first()[0]
        if before is not None and used + settled_now >= before[1]:
            return _union([*done, before[0]], columns)  # pooling saved nothing: the earlier placement stays
        done.append(packed.where("settled"))
        if not used or turn == rounds - 1:
            return _union([*done, open_now], columns)
        before, waiting = (open_now, used), open_now.select(*pieces.columns)
    return _union(done, columns)


def _union(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    first, *rest = [part.select(*columns) for part in parts]
    for part in rest:
        first = first.unionAll(part)
    return first


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    pieces = tokenize(read_table(spark, data_dir, "documents"), default_tokenizer())
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The training sequences themselves: (sequence_id, ids, doc_ids, offsets), pieces in order of offset.

    `ids` holds little-endian unsigned integers of `id_width` bytes. Only the
    lengths take part in the packing; the tokens join their places at the end.
    """
    pieces = tokenize(documents, tokenizer_file, capacity, id_width(tokenizer_file))
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")  # doc_ids may repeat
    placed = pack(pieces.select("number", "doc_id", "piece", "length"), capacity).select("number", "sequence_id", "offset")
    tokens = pieces.select("number", "doc_id", "ids").join(placed, "number")
    held = tokens.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("held"))
    return held.select(
        "sequence_id",
        F.aggregate("held", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"),
        F.col("held.doc_id").alias("doc_ids"),
        F.col("held.offset").alias("offsets"),
    )
