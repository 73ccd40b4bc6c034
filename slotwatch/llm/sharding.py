"""Balanced shards by k-d tree partitioning of document metadata, in DataFrame operations only.

The documents' size, language and source span a space. The tree splits it again
and again along the widest dimension at the weighted median, so every leaf, a
shard, holds nearly the same number of bytes of documents that are alike. The
medians come from histograms: Spark sums bytes by bin, the driver sees the sums.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from slotwatch.llm.tables import read_table, stored
from slotwatch.session import fresh_dir

ROW_BYTES = 16
FILE_BYTES = 64 << 20
BINS = 4096
PRECISION = 1e-3  # of a shard's bytes
DIMENSIONS = ["along_size", "along_lang", "along_source"]


@dataclass
class Node:
    """A box of the tree: a leaf while it has no children, else split at `cut` along `dimension`."""

    shards: int
    bytes: float
    box: list[tuple[float, float]]
    number: int = 0
    dimension: int = 0
    cut: float = 0.0
    children: list[Node] = field(default_factory=list)

    def split(self, cut: float) -> None:
        low, high = self.box[self.dimension]
        half = self.shards // 2
        share, self.cut = self.bytes * half / self.shards, cut
        for shards, size, side in ((half, share, (low, cut)), (self.shards - half, self.bytes - share, (cut, high))):
            box = [side if i == self.dimension else ends for i, ends in enumerate(self.box)]
            self.children.append(Node(shards, size, box))

    def leaves(self) -> list[Node]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def place(self) -> Column:
        """Number of the leaf that a row's coordinates fall into."""
        if not self.children:
            return F.lit(self.number)
        left, right = self.children
        return F.when(F.col(DIMENSIONS[self.dimension]) < self.cut, left.place()).otherwise(right.place())


def document_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def coordinates() -> list[Column]:
    """Place of a document in each dimension, from 0 to 1.

    A hash of doc_id spreads documents with the same value over that value's
    stretch, so one source or one text with a third of all rows can be split.
    """

    def unit(*columns: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*columns), 12) / F.lit(float(1 << 52))

    def category(name: str) -> Column:
        value = F.pmod(F.xxhash64(F.coalesce(name, F.lit(""))), F.lit(4096))
        return (value + unit("doc_id", F.lit(name))) / 4096

    return [
        (F.log2(document_bytes() + unit("doc_id")) / 40).alias(DIMENSIONS[0]),
        category("lang").alias(DIMENSIONS[1]),
        category("source").alias(DIMENSIONS[2]),
    ]


def _boxes(spark: SparkSession, rows: list[tuple[int, int, float, float]]) -> DataFrame:
    """A small table of the boxes being split: number, place of the dimension, start and width of a bin."""
    names = ("node", "dimension", "start", "width")
    boxes = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rows]
    return F.broadcast(spark.range(1).select(F.inline(F.array(*boxes))))


def split_boxes(points: DataFrame, root: Node, waiting: dict[int, Node]) -> None:
    """Split each waiting box along its widest dimension, its bytes in proportion to the shards on either side.

    Each round sums bytes in bins and continues inside the bin that holds the
    wanted value, until that bin is too light to matter or has a single row.
    """
    placed = points.withColumn("node", root.place())
    low, high, missing = {}, {}, {}
    for number, node in waiting.items():
        node.dimension = max(range(len(DIMENSIONS)), key=lambda i: node.box[i][1] - node.box[i][0])
        low[number], high[number] = node.box[node.dimension]
        missing[number] = node.bytes * (node.shards // 2) / node.shards
    unsure = set(waiting)
    while unsure:
        width = {number: (high[number] - low[number]) / BINS for number in unsure}
        boxes = _boxes(points.sparkSession, [(n, waiting[n].dimension, low[n], width[n]) for n in unsure])
        along = F.array(*DIMENSIONS)[F.col("dimension")]
        binned = placed.join(boxes, "node").select("node", "size", F.floor((along - F.col("start")) / F.col("width")).alias("bin"))
        totals = binned.where(f"bin BETWEEN 0 AND {BINS - 1}").groupBy("node", "bin").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        sums: dict[int, dict[int, int]] = {number: {} for number in unsure}
        several = set()
        for row in totals.collect():
            sums[row["node"]][row["bin"]] = row["bytes"]
            if row["n"] > 1:
                several.add((row["node"], row["bin"]))
        for number, step in width.items():
            chosen = 0
            while chosen < BINS - 1 and sums[number].get(chosen, 0) < missing[number]:
                missing[number] -= sums[number].get(chosen, 0)
                chosen += 1
            low[number] += chosen * step
            high[number] = low[number] + step
            node = waiting[number]
            light = sums[number].get(chosen, 0) <= PRECISION * node.bytes / node.shards
            if light or (number, chosen) not in several or step < 1e-15:
                unsure.discard(number)
    for number, node in waiting.items():
        node.split(low[number])


def grow_tree(points: DataFrame, shards: int) -> Node:
    """Split rows (size, coordinates) into boxes until each is one shard's share of the bytes; leaves are numbered from 0."""
    ends = points.agg(F.sum("size"), *[f(d) for d in DIMENSIONS for f in (F.min, F.max)]).first()
    box = [((ends[i] or 0.0), (ends[i + 1] or 0.0) + 1e-12) for i in range(1, len(ends), 2)]
    root = Node(shards, ends[0] or 0, box)
    while waiting := {leaf.number: leaf for leaf in root.leaves() if leaf.shards > 1}:
        split_boxes(points, root, waiting)
        for i, leaf in enumerate(root.leaves()):
            leaf.number = i
    return root


def write_shards(documents: DataFrame, path: str, shards: int = 40, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write documents (all columns) to `path`, one folder `shard=N` per shard, and return them as read from there.

    Shards 0 to shards - 1 hold nearly equal numbers of bytes. `slot` numbers
    the rows of a shard from 0 without gaps. A NULL text, language or source
    counts as empty; repeated rows are separate ones. An input column named
    shard or slot is replaced.
    """
    points = stored(documents.select(document_bytes().alias("size"), *coordinates(), "doc_id"), "points")
    tree = grow_tree(points, shards)
    total = points.agg(F.sum("size")).first()[0] or 0
    files = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, round(total / shards / file_bytes)))).cast("int")

    placed = points.groupBy(tree.place().alias("shard"), files.alias("file")).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - F.col("count")
    begins = placed.select("shard", "file", before.alias("begin"))

    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    row = F.struct(*columns).alias("row")  # apart from the working columns, whatever the input's are called
    located = documents.select(row, "doc_id", *coordinates()).select("row", "doc_id", tree.place().alias("shard"), files.alias("file"))
    within = F.row_number().over(Window.partitionBy("shard", "file").orderBy("doc_id"))
    numbered = located.withColumn("place", within).join(F.broadcast(begins), ["shard", "file"])
    out = numbered.select("row.*", (F.col("begin") + F.col("place") - 1).alias("slot"), "shard")
    out.write.partitionBy("shard").parquet(path)
    schema = T.StructType([*documents.select(*columns).schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return documents.sparkSession.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards of near-equal bytes and list what each shard holds."""
    shards = write_shards(read_table(spark, data_dir, "documents"), fresh_dir(spark, "shards"))
    return shards.select(
        "doc_id",
        document_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
