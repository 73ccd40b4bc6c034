"""Web archives (WARC) from page tables, and a globally ordered index of their captures.

Pages are written as WARC records; a payload seen before becomes a revisit that
refers to the record holding it. Reading an archive gives its captures sorted by
URL key and time: one run per archive, cut at common key bounds. For every range
of keys, a loser tree merges the runs into capture histories.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table
from slotwatch.session import fresh_dir

REVISIT_BYTES = 1000
ARCHIVE_RECORDS = 5000
ARCHIVE_BYTES = 256 << 20
RANGE_CAPTURES = 50_000
LINE = "\r\n"
RECORD_END = LINE * 2
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

URL = re.compile(r"^[a-z][a-z0-9+.-]*://(?:www\d*\.)?([^/?#]*)([^#]*)", re.IGNORECASE)


def url_key(url: str) -> str:
    """Sortable key of a URL: host parts from the top domain down, then path and query, in lower case."""
    found = URL.match(url)
    host, rest = found.groups() if found else ("", url)
    return (",".join(reversed(host.split("."))) + ")" + (rest or "/")).lower()


def _record_id(page_id: Column) -> Column:
    """A UUID (version 8) that holds the page's number."""
    digits = F.lpad(F.lower(F.hex(page_id)), 16, "0")
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})$", "<urn:uuid:$1-$2-8000-8000-00000000$3>")


def _page_of(record_id: str) -> int:
    digits = record_id.removeprefix("<urn:uuid:").removesuffix(">").replace("-", "")
    number = int(digits[:12] + digits[-4:], 16)
    return number - (1 << 64) if number >> 63 else number


def _capture_date(page_id: Column) -> Column:
    return F.date_format(F.timestamp_seconds(F.pmod(page_id, F.lit(4_000_000_000))), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def _target(url: Column) -> Column:
    return F.regexp_replace(url, r"[\s\p{Cntrl}]", "%20")


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write pages (page_id, url, html) as gzip-compressed WARC files.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the
    largest page_id is stored, and the others are revisits of it. A NULL html is
    an empty payload; without a URL, the record has no target. The page's number
    counts seconds for the capture date, as page tables keep no clock. An archive
    holds up to ARCHIVE_RECORDS records, fewer if pages of mean size would then
    take more than archive_bytes.
    """
    whole = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")
    ).select("*", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    large = whole.where(F.col("bytes") >= REVISIT_BYTES)
    stored_at = large.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = whole.join(stored_at, "digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "bytes", F.lit(RECORD_END))
    header = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), _capture_date(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), _target(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), _record_id(F.col("stored")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))),
    )
    record = F.concat(header, F.lit(RECORD_END), http, F.when(revisit, "").otherwise(F.col("html")))
    writer = linked.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    mean_bytes = whole.agg(F.avg("bytes")).first()[0] or 0
    records = max(1, min(ARCHIVE_RECORDS, int(archive_bytes / (mean_bytes + 1))))
    writer.option("maxRecordsPerFile", records).text(path)


CAPTURE = pa.struct(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("archive", pa.string()),
        ("position", pa.int64()),
    ]
)
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, position long"
)


def read_records(archive: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """Captures of one archive, in the fields of CAPTURE, read record by record; payloads are found by their stated length."""
    at = 0
    while stream.readline():  # the version line
        head = list(iter(stream.readline, b"\r\n"))
        fields = dict(line.decode().removesuffix(LINE).split(": ", 1) for line in head)
        content = stream.read(int(fields["Content-Length"]))
        stream.read(len(RECORD_END))
        body = content.index(b"\r\n\r\n") + 4
        size = int(content[:body].decode().split("Content-Length: ")[1])
        kind, digest, refers_to = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
        if kind == "revisit":
            refers_to = _page_of(fields["WARC-Refers-To"])
        else:
            size, digest = len(content) - body, hashlib.sha1(memoryview(content)[body:]).hexdigest()
        key = url_key(fields.get("WARC-Target-URI", ""))
        yield key, fields["WARC-Date"], _page_of(fields["WARC-Record-ID"]), kind, refers_to, size, digest, archive, at
        at += len(f"WARC/1.1{LINE}{LINE}") + sum(map(len, head)) + len(content) + len(RECORD_END)


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the overall winner goes out.

    After a run gives its next item, only the matches on its path to the root are
    played again.
    """
    sources = [iter(run) for run in runs]
    k = len(sources)
    heads = [next(source, None) for source in sources]

    def beats(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a][:3] <= heads[b][:3])

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if k else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def key_bounds(pages: DataFrame) -> list[tuple[str, str, int]]:
    """Captures that cut the order into ranges of about RANGE_CAPTURES, from 32 sampled pages a range.

    The sample only evens out the ranges. A bound holds key, time and page as
    the records do, so a URL captured very often is spread over several ranges.
    """
    rows = pages.count()
    ranges = -(-rows // RANGE_CAPTURES)
    if ranges < 2:
        return []
    share = F.pmod(F.xxhash64("page_id"), F.lit(rows)) < 32 * ranges
    page_id = F.col("page_id").cast("long")
    sample = pages.where(share).select(_target(F.col("url")).alias("url"), _capture_date(page_id).alias("date"), page_id.alias("page"))
    keys = sorted((url_key(row["url"] or ""), row["date"] or "", row["page"] or 0) for row in sample.collect())
    return [keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else []


def capture_histories(spark: SparkSession, path: str, bounds: list[tuple[str, str, int]]) -> DataFrame:
    """All captures in the archives under `path`, ordered by URL key, time and page: `key_range`, then `place` in it."""

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))
                run = sorted(read_records(archive.rsplit("/", 1)[-1], stream), key=lambda x: x[:3])
                cuts = [0, *(bisect.bisect_left(run, bound, key=lambda x: x[:3]) for bound in bounds), len(run)]
                parts = [(i, run[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                names = [field.name for field in CAPTURE]
                held = pa.array([[dict(zip(names, x)) for x in part] for _, part in parts], pa.list_(CAPTURE))
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), held], ["key_range", "run"])

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.name for field in CAPTURE]
        runs = [[tuple(x[name] for name in names) for x in run] for part in parts for run in part["run"]]
        merged = pd.DataFrame(list(merge_runs(runs)), columns=names)
        merged["refers_to"] = merged["refers_to"].astype("Int64")
        yield merged.assign(key_range=key[0], place=range(len(merged)))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = files.mapInArrow(sorted_runs, f"key_range int, run array<struct<{CAPTURE_SCHEMA.replace(' ', ':').replace(',:', ', ')}>>")
    return runs.groupBy("key_range").applyInPandas(merge, f"{CAPTURE_SCHEMA}, key_range int, place long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back and list every capture in global order."""
    pages = read_table(spark, data_dir, "pages")
    path = fresh_dir(spark, "archives")
    write_archives(pages, path)
    captures = capture_histories(spark, path, key_bounds(pages))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return captures.select(*first, *[name for name in captures.columns if name not in first])
