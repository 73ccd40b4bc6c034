"""Writers for the job's tables.

* ``append_unique``: append rows whose key the table lacks (the alert outbox).
  Files are committed per job by Spark's commit protocol, so a failed run
  leaves nothing behind and a retried run finds its rows already present.
* ``update_by_key``: add rows with new keys and change given columns of rows whose
  key the table holds (the incident outbox).
* ``replace_partitions``: overwrite only the date partitions present in the
  new rows (dynamic partition overwrite), leaving every other date as it was.
* ``overwrite``: replace a whole table (reruns write the same table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.session import shared


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at path, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _anti_condition(new: DataFrame, old: DataFrame, key: Sequence[str]):
    cond = None
    for k in key:
        c = new[k].eqNullSafe(old[f"o_{k}"])
        cond = c if cond is None else cond & c
    return cond


def append_unique(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str] = ("ts", "metric"),
    within: Column | None = None,
    partition_col: str | None = None,
) -> None:
    """Append the rows whose key is not in the table yet (one writer at a time).

    `within` is a condition that holds for all new rows; stored rows outside it are not read.
    """
    rows = rows.dropDuplicates(list(key))
    existing = read_if_exists(spark, path)
    if existing is not None:
        existing = existing if within is None else existing.where(within)
        old = existing.select(*[F.col(k).alias(f"o_{k}") for k in key]).distinct()
        rows = rows.join(old, _anti_condition(rows, old, key), "left_anti")
    writer = rows.write.mode("append")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)


def update_by_key(
    spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], changing: Sequence[str], partition_col: str
) -> None:
    """Bring a table with one row per key up to date (one writer at a time).

    A row whose key is new is added whole. Where the table has the key, only the
    `changing` columns take the new values. Rows that would change nothing are
    left out first, so a rerun writes nothing; otherwise just the partitions with
    a changed row are written anew. `partition_col` must follow from the key.
    """
    stored = read_if_exists(spark, path, rows.schema)
    if stored is None:
        return replace_partitions(rows.dropDuplicates(list(key)), path, partition_col)
    stored = stored.select(*rows.columns)
    known = stored.select(*[F.col(c).alias(f"o_{c}") for c in (*key, *changing)])
    changed = shared(rows.join(known, _anti_condition(rows, known, (*key, *changing)), "left_anti"))
    if changed.isEmpty():
        return None
    touched = changed.select(partition_col).distinct()
    merged = stored.join(touched, partition_col, "left_semi").select("*", F.lit(0).alias("_new"))
    merged = merged.unionByName(changed.withColumn("_new", F.lit(1)))
    others = [c for c in rows.columns if c not in key]
    # of the stored and the new row of a key, the later gives the changing columns, the earlier all others
    pick = {c: F.max_by(c, "_new") if c in changing else F.min_by(c, "_new") for c in others}
    updated = merged.groupBy(*key).agg(*[column.alias(c) for c, column in pick.items()]).select(*rows.columns)
    # derived from the partitions it replaces, so it is stored before they go
    return replace_partitions(shared(updated), path, partition_col)


def replace_partitions(rows: DataFrame, path: str, partition_col: str = "event_date", covered: Column | None = None) -> None:
    """Overwrite only the partitions that occur in rows.

    `covered` is a condition on the partition column: where it holds, stored
    partitions without any new row become empty.
    """
    emptied = []
    if covered is not None:
        rows = shared(rows)
        stored = read_if_exists(rows.sparkSession, path)
        if stored is not None:
            gone = stored.where(covered).select(partition_col).distinct().join(rows, partition_col, "left_anti")
            emptied = [r[0] for r in gone.collect()]
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    for value in emptied:
        rows.where("false").drop(partition_col).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def overwrite(rows: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace the whole table, partitions that the new rows lack included; each date's rows meet before they are written."""
    if partition_col:
        rows = rows.hint("rebalance", partition_col)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
