"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts the character bigrams and trigrams of labelled texts in a fixed
number of hash bins per language. The resulting log-probability matrix
(bins x languages) is broadcast, and whole texts are scored in numpy: one gather
per n-gram and one segmented sum per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table, slices, small_batches

BIN_BITS = 16
BINS = 1 << BIN_BITS
SPACE = 32
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # float32, bins x languages


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> lower-case letter, or a space for anything that is no letter."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_bins(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash bins of all bigrams and trigrams (two rows), each text's first position, and whether it has a letter.

    Two blanks after every text keep its n-grams free of its neighbour's letters.
    """
    joined = "".join(text + "  " for text in texts)
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    starts = np.cumsum([0] + [len(text) + 2 for text in texts[:-1]])
    ahead = np.append(codes[1:], np.uint32(SPACE))
    pairs = codes * np.uint32(0x01000193) + ahead
    triples = pairs * np.uint32(0x01000193) + np.append(ahead[1:], np.uint32(SPACE))
    bins = np.stack([pairs, triples]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BIN_BITS)
    return bins, starts, np.maximum.reduceat(codes != SPACE, starts)


def train(documents: DataFrame, sample_documents: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on rows (doc_id, text, lang).

    About `sample_documents` labelled rows, chosen by a hash of doc_id, are
    counted whole; all rows are used when there are fewer. Rows without text or
    language are ignored. Languages weigh the same however often they occur.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = min(1.0, sample_documents / max(labelled.select("lang").count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                own = counts.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                for _, held in slices([t for t, x in zip(texts, langs) if x == lang], 1 << 20):
                    own += np.bincount(ngram_bins(held)[0].ravel(), minlength=BINS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used])],
                ["lang", "bin", "n"],
            )

    rows = (
        chosen.select("text", "lang")
        .mapInArrow(count, "lang string, bin int, n long")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BINS, len(languages)))
    counts[rows["bin"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    counts += smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Likeliest language and its posterior probability for each text."""
    names = np.array([*model.languages, UNDETERMINED], dtype=object)
    sums = np.zeros((len(texts), len(model.languages)))
    lettered = np.zeros(len(texts), dtype=bool)
    if not len(texts) or not model.languages:
        return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    table = model.log_probability
    for at, held in slices([text or "" for text in texts], max(1 << 14, (1 << 22) // len(model.languages))):
        bins, starts, has_letter = ngram_bins(held)
        np.add.at(sums, at, np.add.reduceat(table[bins[0]] + table[bins[1]], starts, axis=0))
        np.logical_or.at(lettered, at, has_letter)
    odds = np.exp((sums - sums.max(axis=1, keepdims=True)) / 2)  # every letter counts in two n-gram orders
    best = np.where(lettered, sums.argmax(axis=1), len(model.languages))
    return names[best], np.where(lettered, 1 / odds.sum(axis=1), 0.0)


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, text) -> (doc_id, lang_pred, score): the likeliest language and its posterior probability.

    A text that is NULL or has no letter gives `und` with score 0, as does every
    text when the model has learned no language. Repeated rows are each scored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            best, sure = score_texts(batch.column(1).to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents without those predicted `und`; where `lang` is NULL, it becomes the predicted language.

    All other columns stay as they are. A model that has learned no language can
    tell none apart; then every text with a letter stays, and `lang` stays NULL.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts, at = batch.column("text").to_pylist(), batch.schema.get_field_index("lang")
            if shared.value.languages:
                best = score_texts(texts, shared.value)[0]
                kept = best != UNDETERMINED
                given = batch.column(at)
                batch = batch.set_column(at, batch.schema.field(at), pc.coalesce(given, pa.array(best, given.type)))
            else:
                kept = [any(map(str.isalpha, text or "")) for text in texts]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out() -> Column:
    """A fixed third of the documents, by a checksum of doc_id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from documents outside the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    model = train(documents.where(~is_held_out()))
    return predict(documents, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
