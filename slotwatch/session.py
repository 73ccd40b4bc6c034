"""Session helpers: where jobs keep their working tables.

Jobs that write tables or checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session (tests, a
laptop) may fall back to a fresh temporary folder, which is then registered
as the session's checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MERGE_TASKS = "spark.sql.adaptive.coalescePartitions.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="slotwatch-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the shared root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def shared(df: DataFrame, every_task: bool = False) -> DataFrame:
    """Materialise a small intermediate table that several branches read.

    A reliable checkpoint in the shared folder: computed once, read by every
    branch (self-joins included), and recoverable after losing an executor.

    Spark merges shuffle tasks until there is about one a core. With `every_task` it
    keeps them all, so that each needs less memory where a small table sums up a large one.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not every_task:
        return df.checkpoint(eager=True)
    usual = spark.conf.get(MERGE_TASKS)
    try:
        spark.conf.set(MERGE_TASKS, "false")
        return df.checkpoint(eager=True).coalesce(spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set(MERGE_TASKS, usual)


def build_session(app: str = "slotwatch", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect (UTC clock, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
