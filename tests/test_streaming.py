"""Streaming jobs against the batch jobs on small hand-built logs (invented rows)."""

import contextlib
import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from builders import feed_df, message_df
from slotwatch.operators import forecast as smoothing
from slotwatch.operators import rollup
from slotwatch.plans.replay import Replay
from slotwatch.streaming.alerts import stream_alerts_to_outbox
from slotwatch.settings import METRICS
from slotwatch.streaming.forecast import stream_forecast_to_table
from slotwatch.streaming.ingest import stream_ingest
from slotwatch.streaming.metrics import stream_metrics_to_table, stream_slice_metrics_to_table


def _logs(spark):
    """Three days of traffic, rows received 5 seconds to 20 minutes late; a few repeats."""
    feed, msgs = [], []
    start = dt.datetime(2024, 3, 1)
    for i in range(3 * 96):
        t = start + dt.timedelta(minutes=15 * i + 3)
        late = dt.timedelta(seconds=5) if i % 7 else dt.timedelta(minutes=20)
        for u in range(1 + i % 4):
            feed.append(((t).isoformat(sep=" "), 100 + u, "view" if u % 3 else "like", (t + late).isoformat(sep=" ")))
        if i % 5:
            msgs.append(((t + dt.timedelta(minutes=1)).isoformat(sep=" "), 200 + i % 3, (t + late).isoformat(sep=" ")))
    feed.append(feed[10])  # an exact repeat
    feed.append(("2024-03-03 20:00", 999, "view", "2024-03-01 12:00"))  # a device clock two days ahead
    return feed_df(spark, feed), message_df(spark, msgs)


def _stage(df, folder, parts, upto=None):
    """Write rows as files in received order, oldest first."""
    lo, hi = df.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / parts
    for i in range(parts if upto is None else upto):
        part = df.where(F.col("received_at") >= lo + step * i)
        if i < parts - 1:
            part = part.where(F.col("received_at") < lo + step * (i + 1))
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_metrics_equal_batch_on_closed_buckets_across_a_restart(spark, scratch_dir):
    feed, msgs = _logs(spark)
    fdir, mdir = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "m")
    table, ckpt = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "c")
    _stage(feed, fdir, 6, upto=3)
    _stage(msgs, mdir, 6, upto=3)
    stream_metrics_to_table(spark, fdir, mdir, table, ckpt, delay="1 hour").collect()
    # the rest arrives after a stop; the same checkpoint resumes
    lo, hi = feed.agg(F.min("received_at"), F.max("received_at")).first()
    rest = feed.where(F.col("received_at") >= lo + (hi - lo) / 6 * 3)
    rest.coalesce(1).write.mode("append").parquet(fdir)
    lo, hi = msgs.agg(F.min("received_at"), F.max("received_at")).first()
    msgs.where(F.col("received_at") >= lo + (hi - lo) / 6 * 3).coalesce(1).write.mode("append").parquet(mdir)
    got = stream_metrics_to_table(spark, fdir, mdir, table, ckpt, delay="1 hour")
    on_time = feed.where("time <= received_at")
    max_time = max(on_time.agg(F.max("time")).first()[0], msgs.agg(F.max("time")).first()[0])
    closed_before = max_time - dt.timedelta(hours=1) - dt.timedelta(minutes=15)
    want = rollup.merged_metrics(feed, msgs).where(F.col("ts") <= F.lit(closed_before)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_stream_alerts_equal_replay(spark, scratch_dir):
    feed, msgs = _logs(spark)
    fdir, mdir = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "m")
    _stage(feed, fdir, 4)
    _stage(msgs, mdir, 4)
    out = stream_alerts_to_outbox(
        spark, fdir, mdir, os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c"), delay="1 hour"
    )
    emitted = spark.read.parquet(os.path.join(scratch_dir, "h")).select("ts")
    want = Replay(spark, None, feed=feed, messages=msgs).alerts.join(emitted, "ts", "left_semi")
    cols = ["ts", "metric", "detector", "side"]
    assert _rows(out.select(*cols)) == _rows(want.select(*cols))


def test_streamed_alerts_are_stored_in_few_files(spark, scratch_dir):
    """However many parts the stream's state has, a batch adds a file for each date and one for its alerts."""
    feed, msgs = _logs(spark)
    folders = [os.path.join(scratch_dir, name) for name in ("f", "m", "h", "o", "c")]
    _stage(feed, folders[0], 1)
    _stage(msgs, folders[1], 1)
    assert stream_alerts_to_outbox(spark, *folders, delay="1 hour").count() > 1
    stored = spark.read.parquet(folders[2])
    assert len(stored.inputFiles()) == stored.select("event_date").distinct().count()
    assert len(spark.read.parquet(folders[3]).inputFiles()) == 1


def test_streamed_forecasts_equal_the_batch_fit_across_a_restart(spark, scratch_dir):
    """Six-hour buckets, four to a season; the second log's silence for a bucket starts its series afresh."""
    start, feed, msgs = dt.datetime(2024, 3, 1), [], []
    for i in range(40):
        t = start + dt.timedelta(hours=6 * i, minutes=5)
        feed += [(t.isoformat(sep=" "), u, "view") for u in range(2 + (i * 7) % 5)]
        msgs += [(t.isoformat(sep=" "), u) for u in range(0 if i == 17 else 1 + i % 4)]
    feed, msgs = feed_df(spark, feed), message_df(spark, msgs)
    folders = {name: os.path.join(scratch_dir, name) for name in ("f", "m", "t", "c")}
    cut = F.lit(start + dt.timedelta(days=4, hours=7)).cast("timestamp_ntz")
    for arrived in (F.col("time") < cut, F.col("time") >= cut):
        feed.where(arrived).coalesce(1).write.mode("append").parquet(folders["f"])
        msgs.where(arrived).coalesce(1).write.mode("append").parquet(folders["m"])
        out = stream_forecast_to_table(spark, *folders.values(), delay="1 hour", bucket_minutes=360, alpha=0.5, gamma=0.1)
    pair = [i for i, p in enumerate(zip(*smoothing.grid_pairs())) if p == (0.5, 0.1)][0]
    want = []
    for metric in METRICS:
        values = {r.ts: r.value for r in rollup.to_long(rollup.merged_metrics(feed, msgs, 360)).where(F.col("metric") == metric).collect()}
        stretch = []
        for i in range(38):  # the last two buckets are still open
            ts = start + dt.timedelta(hours=6 * i)
            value = values.get(ts)
            if len(stretch) >= 8 and value:
                want.append((metric, ts, value, float(smoothing.forward_pass(np.array(stretch), 4)[0][-1, pair])))
            stretch = stretch + [value] if value else []
    assert {w[0] for w in want} == {"feed_users", "views", "msg_users", "sent_msgs"}
    assert _rows(out) == sorted(want, key=repr)


def test_stream_ingest_drops_repeats_across_batches(spark, scratch_dir):
    feed, _ = _logs(spark)
    feed = feed.unionByName(feed.limit(3))
    src = os.path.join(scratch_dir, "in")
    _stage(feed, src, 5)
    clean_dir, quarantine, checkpoint = (os.path.join(scratch_dir, name) for name in ("clean", "q", "c"))
    clean = stream_ingest(spark, src, "feed", clean_dir, quarantine, checkpoint)
    assert _rows(clean.select(*feed.columns)) == _rows(feed.where("time <= received_at").distinct())
    set_aside = spark.read.parquet(quarantine).select("reason", "user_id").collect()
    assert [tuple(r) for r in set_aside] == [("clock_ahead", 999)]


def test_the_metric_stream_keeps_few_state_rows_for_many_users(spark, scratch_dir):
    views = [("2024-03-01 10:05", u, "view") for u in range(3000)] + [("2024-03-01 10:06", None, "view")]
    feed = feed_df(spark, views + [("2024-02-28 08:01", 7, "view"), ("2024-03-01 10:07", 5, "like"), ("2024-03-01 12:00", 1, "view")])
    folders = [os.path.join(scratch_dir, name) for name in ("f", "m", "t", "c")]
    later = feed_df(spark, [("2024-03-02 12:00", 1, "view")])
    feed.coalesce(1).write.parquet(folders[0])
    message_df(spark, [("2024-03-01 10:05", u) for u in (1, 1, None)]).coalesce(1).write.parquet(folders[1])
    stream_metrics_to_table(spark, *folders, delay="1 day")
    state = [spark.read.format("statestore").option("operatorId", i).load(folders[3]).count() for i in (0, 1)]
    assert 0 < sum(state) < 100
    later.coalesce(1).write.mode("append").parquet(folders[0])
    out = stream_metrics_to_table(spark, *folders, delay="1 day")
    first = out.where("hm = '10:00'").select("feed_users", "views", "likes", "msg_users", "sent_msgs").collect()
    assert [tuple(r) for r in first] == [(3000, 3001, 1, 1, 2)]


@contextlib.contextmanager
def _many_shuffle_tasks(spark):
    """Three shuffle tasks a core; a stream started meanwhile must leave the setting as it is."""
    usual, many = spark.conf.get("spark.sql.shuffle.partitions"), str(3 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        yield
        assert spark.conf.get("spark.sql.shuffle.partitions") == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def _state_parts(spark, checkpoint):
    return {r.numPartitions for r in spark.read.format("state-metadata").load(checkpoint).collect()}


def test_the_state_of_forecasts_has_no_more_parts_than_the_cluster_has_cores(spark, scratch_dir):
    feed, msgs = _logs(spark)
    folders = [os.path.join(scratch_dir, name) for name in ("f", "m", "t", "c")]
    feed.coalesce(1).write.parquet(folders[0])
    msgs.coalesce(1).write.parquet(folders[1])
    with _many_shuffle_tasks(spark):
        stream_forecast_to_table(spark, *folders, delay="1 hour", bucket_minutes=360)
    assert _state_parts(spark, folders[3]) == {spark.sparkContext.defaultParallelism}


def test_the_state_of_ingest_has_no_more_parts_than_the_cluster_has_cores(spark, scratch_dir):
    folders = [os.path.join(scratch_dir, name) for name in ("in", "clean", "q", "c")]
    _logs(spark)[0].coalesce(1).write.parquet(folders[0])
    with _many_shuffle_tasks(spark):
        stream_ingest(spark, folders[0], "feed", *folders[1:])
    assert _state_parts(spark, os.path.join(folders[3], "clean")) == {spark.sparkContext.defaultParallelism}


def test_the_state_of_slice_metrics_has_no_more_parts_than_the_cluster_has_cores(spark, scratch_dir):
    folders = [os.path.join(scratch_dir, name) for name in ("f", "t", "c")]
    _logs(spark)[0].coalesce(1).write.parquet(folders[0])
    with _many_shuffle_tasks(spark):
        stream_slice_metrics_to_table(spark, *folders, delay="1 hour")
    assert _state_parts(spark, folders[2]) == {spark.sparkContext.defaultParallelism}
