"""SentencePiece encoding and decoding, with a lattice of pieces for each distinct word.

No piece spans the start of a run of blanks, so a text's tokens are those of its
words, and each distinct word of a run of documents is encoded once. All pieces
found in a word are the edges of its lattice. For unigram models the word's pieces
are the path with the best total score (Viterbi); for byte-pair models, neighbours
are merged, best piece first.

Documents are encoded where they are read, many words at a time as arrays, so
nothing is shuffled or stored on the way.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table

BLANK = "▁"
MASK_CHARACTERS = 60
UNKNOWN_PENALTY = 10.0  # unigram models: how far a character without a piece scores below the worst piece
CHUNK_BYTES = 8 << 20  # text whose words are numbered together
LATTICE_WORDS = 1 << 12  # words whose lattices are held at a time
WORDS = re.compile(" +[^ ]*")


@dataclass(frozen=True)
class PieceTable:
    pieces: dict[str, int]  # id of every piece that can be found in a text
    scores: np.ndarray  # of every id
    bytes: list[int]  # id of every byte, for characters without a piece
    spelled: list[bytes]  # UTF-8 of every id


def read_pieces(model_file: str) -> PieceTable:
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, of_byte, spelled = {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
            spelled.append(bytes.fromhex(piece[3:5]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            pieces[piece] = i
            spelled.append(piece.replace(BLANK, " ").encode())
    scores = np.array([model.get_score(i) for i in range(len(spelled))])
    return PieceTable(pieces, scores, of_byte, spelled)


@dataclass(frozen=True)
class Prefixes:
    """The beginnings of all pieces, numbered from the empty one, 0. A step leads from one to the next by a character."""

    steps: np.ndarray  # sorted: number of the shorter prefix, then the character in the lowest 21 bits
    reached: np.ndarray  # number of the longer prefix, for each step
    ids: np.ndarray  # of every prefix; -1 if it is no piece


def piece_prefixes(table: PieceTable) -> Prefixes:
    steps: dict[int, int] = {}
    ids = {}
    for piece, i in table.pieces.items():
        at = 0
        for character in piece:
            at = steps.setdefault(at << 21 | ord(character), len(steps) + 1)
        ids[at] = i
    order = sorted(steps)
    beyond = np.iinfo(np.int64).max  # no step, so that every search ends at a place
    return Prefixes(np.array([*order, beyond]), np.array([*map(steps.get, order), 0]), np.array([ids.get(i, -1) for i in range(len(steps) + 1)]))


@dataclass(frozen=True)
class Lattice:
    """All pieces found in some words. Places count the characters of all words in a row."""

    characters: np.ndarray
    word: np.ndarray  # of every character
    first: np.ndarray  # place of every word's first character
    sizes: np.ndarray  # characters of every word
    start: np.ndarray  # place of every edge's first character
    length: np.ndarray  # characters of every edge
    ids: np.ndarray  # piece of every edge


def lattice(words: list[str], prefixes: Prefixes) -> Lattice:
    characters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    at, prefix, length, edges = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0, []
    while len(at):
        step = prefix << 21 | characters[at + length]
        found = np.searchsorted(prefixes.steps, step)
        known = prefixes.steps[found] == step
        at, prefix, length = at[known], prefixes.reached[found[known]], length + 1
        ids = prefixes.ids[prefix]
        whole = ids >= 0
        edges.append((at[whole], np.full(whole.sum(), length), ids[whole]))
        more = at + length < ends[word[at]]
        at, prefix = at[more], prefix[more]
    start, lengths, ids = (np.concatenate(x) for x in zip(*edges))
    return Lattice(characters, word, ends - sizes, sizes, start, lengths, ids)


def best_paths(found: Lattice, table: PieceTable) -> np.ndarray:
    """The path with the highest total score through each word, for unigram models: see `chosen`.

    Places are taken by their distance from the word's start, so all paths to an
    edge's start are final. Of equal paths, the one whose last piece is longest stays.
    """
    usable = table.scores[list(table.pieces.values())]
    alone = np.setdiff1d(np.arange(len(found.characters)), found.start[found.length == 1])
    start = np.concatenate([found.start, alone])
    length = np.concatenate([found.length, np.ones(len(alone), np.int64)])
    ids = np.concatenate([found.ids, np.full(len(alone), -1)])
    edge_cost = np.where(ids < 0, UNKNOWN_PENALTY - usable.min(), -table.scores[ids])
    word = found.word[start]
    begin = start - found.first[word]
    end = begin + length
    longest = int(found.sizes.max())
    costs = np.zeros((len(found.sizes), longest + 1))
    last = np.zeros(costs.shape, np.int64)
    by_end = np.argsort(end, kind="stable")
    bounds = np.searchsorted(end[by_end], np.arange(1, longest + 2))
    for place in range(1, longest + 1):
        edges = by_end[bounds[place - 1] : bounds[place]]
        cost = costs[word[edges], begin[edges]] + edge_cost[edges]
        order = np.lexsort((begin[edges], cost, word[edges]))
        best = order[np.diff(word[edges][order], prepend=-1) != 0]
        costs[word[edges[best]], place], last[word[edges[best]], place] = cost[best], edges[best]
    chosen = np.full(len(found.characters), -2)
    of, place = np.arange(len(found.sizes)), found.sizes
    while len(of):
        edges = last[of, place]
        chosen[start[edges]] = ids[edges]
        more = begin[edges] > 0
        of, place = of[more], begin[edges][more]
    return chosen


def merged(found: Lattice, table: PieceTable) -> np.ndarray:
    """The pieces left when neighbours in each word are merged, for byte-pair models: see `chosen`.

    A bit mask holds the bounds between a word's current parts. In each step, the
    first edge of every word, by score and then place, that joins exactly two parts
    removes the bound between them.
    """
    chosen = np.full(len(found.characters), -1)
    single = found.length == 1
    chosen[found.start[single]] = found.ids[single]
    start, length, ids = found.start[~single], found.length[~single], found.ids[~single]
    rank = np.unique(-table.scores, return_inverse=True)[1]
    word = found.word[start]
    order = np.argsort((word * len(rank) + rank[ids]) * (MASK_CHARACTERS + 1) + start - found.first[word])
    start, ids, word = start[order], ids[order], word[order]
    low = np.left_shift(1, start - found.first[word])
    high = np.left_shift(low, length[order])
    masks = np.left_shift(1, found.sizes + 1) - 1
    while len(word):
        mask = masks[word]
        between = mask & (high - 2 * low)
        open_still = (mask & low != 0) & (mask & high != 0) & (between != 0)
        two = np.flatnonzero(open_still & (between & (between - 1) == 0))
        best = two[np.diff(word[two], prepend=-1) != 0]
        masks[word[best]] -= between[best]
        chosen[start[best]] = ids[best]
        changed = np.zeros(len(masks), bool)
        changed[word[best]] = True
        left = open_still & changed[word]
        start, ids, word, low, high = start[left], ids[left], word[left], low[left], high[left]
    inside = np.right_shift(masks[found.word], np.arange(len(chosen)) - found.first[found.word]) & 1 == 0
    chosen[inside] = -2
    return chosen


def encode_words(words: list[str], table: PieceTable, prefixes: Prefixes, unigram: bool) -> tuple[np.ndarray, np.ndarray]:
    """Words of up to MASK_CHARACTERS characters -> the ids of all in a row, and their number for each word.

    `chosen` has for every character the id of the piece that starts there, -1 for
    a character without a piece, and -2 inside a piece. A character without a piece
    gives the ids of its UTF-8 bytes.
    """
    found = lattice(words, prefixes)
    chosen = (best_paths if unigram else merged)(found, table)
    starts = chosen != -2
    ids = np.full((starts.sum(), 4), -1)  # a character has four bytes at most
    ids[:, 0] = chosen[starts]
    unknown = ids[:, 0] == -1
    letters, which = np.unique(found.characters[starts][unknown], return_inverse=True)
    spelled = [[table.bytes[b] for b in chr(letter).encode()] for letter in letters]
    ids[unknown] = np.array([x + [-1] * (4 - len(x)) for x in spelled], np.int64).reshape(-1, 4)[which]
    used = ids >= 0
    sizes = np.bincount(found.word[starts], used.sum(axis=1), len(words)).astype(np.int64)
    return ids[used].astype(np.int32), sizes


@lru_cache(maxsize=2)
def _shipped_model(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows (doc_id, text) in batches of about CHUNK_BYTES of text at most; a longer text is alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        begin = held = 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > CHUNK_BYTES:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        yield batch.slice(begin)


def encode(documents: DataFrame, model_file: str, unigram: bool = False) -> DataFrame:
    """Rows (doc_id, text) -> (doc_id, ids), as the model's own encoder gives them; NULL and empty texts give none.

    `unigram` says which kind of model the file holds; otherwise it is a byte-pair model. Either must have byte pieces.

    Words of more than MASK_CHARACTERS characters are left to the model's encoder.
    """
    spark, table = documents.sparkSession, read_pieces(model_file)
    spark.sparkContext.addFile(model_file)
    name, prefixes = os.path.basename(model_file), piece_prefixes(table)

    def encode_distinct(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin and how many they are."""
        sizes, starts, every, held = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [np.empty(0, np.int32)], 0
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short = np.flatnonzero(lengths <= MASK_CHARACTERS)
        for begin in range(0, len(short), LATTICE_WORDS):
            some = short[begin : begin + LATTICE_WORDS]
            ids, sizes[some] = encode_words([words[i].replace(" ", BLANK) for i in some], table, prefixes, unigram)
            starts[some] = held + np.cumsum(sizes[some]) - sizes[some]
            every.append(ids)
            held += len(ids)
        for i in np.flatnonzero(lengths > MASK_CHARACTERS):
            every.append(np.array(_shipped_model(name).encode(words[i][1:]), np.int32))
            starts[i], sizes[i] = held, len(every[-1])
            held += sizes[i]
        return np.concatenate(every), starts, sizes

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__  # a new word gets the next number
            places = [np.empty(0, np.int64)]
            for text in batch.column(1):
                found = WORDS.findall(" " + text.as_py()) if text.as_py() else []
                places.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            every, starts, sizes = encode_distinct(list(numbers))
            used = np.concatenate(places)
            taken = sizes[used]
            before = np.concatenate([[0], np.cumsum(taken)])
            ids = every[np.repeat(starts[used] - before[:-1], taken) + np.arange(before[-1])]
            bounds = before[np.cumsum([len(x) for x in places])]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_texts, "doc_id long, ids array<int>")


def decode(ids: Column, table: PieceTable) -> Column:
    """The text of an array of ids; bytes that stand for one character come together again."""
    letters = np.frombuffer(b"".join(table.spelled), np.uint8)
    sizes = np.array([len(x) for x in table.spelled])
    starts = np.cumsum(sizes) - sizes

    def spell(found: np.ndarray) -> bytes:
        taken = sizes[found]
        shift = starts[found] - (np.cumsum(taken) - taken)
        return letters[np.repeat(shift, taken) + np.arange(taken.sum())].tobytes()

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        spelled = [None if x.values is None else spell(x.values.to_numpy(zero_copy_only=False)).decode().removeprefix(" ") for x in column]
        return pa.array(spelled, pa.string())

    return texts(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with their number and a checksum of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(read_table(spark, data_dir, "documents"), model_file)
    decoded = decode(F.col("ids"), read_pieces(model_file))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), F.crc32(decoded).alias("decoded_crc32"))
