"""Stream operators on made-up files delivered in separate micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tessera.streaming import operators as ops
from tessera.streaming.runner import run_append, run_keyed_updates

UTC = dt.timezone.utc


def _write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, "id string, ts timestamp, v int").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # distinct modification times keep the files in delivery order


def _t(h, m):
    return dt.datetime(2026, 3, 2, h, m, tzinfo=UTC)


def test_watermark_drops_late_rows_and_holds_open_windows(spark, scratch):
    src = os.path.join(scratch, "src")
    # Made-up readings: batch 2 holds a row only five minutes late; batch 3 one row almost two hours
    # late.  Spark drops late rows against the watermark of the batch before, hence the third batch.
    _write_batches(spark, src, [[("a", _t(10, 5), 1), ("a", _t(12, 0), 1)],
                                [("a", _t(11, 55), 1)],
                                [("a", _t(10, 10), 1), ("a", _t(14, 0), 1)]])
    schema = spark.read.parquet(src).schema
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "out")
    run_append(ops.stream_watermarked_counts(s, "ts", "id", "1 hour", "30 minutes", "n"), out,
               os.path.join(scratch, "ckpt"))
    got = {(r["window_start"].hour, r["n"]) for r in spark.read.parquet(out).collect()}
    assert got == {(10, 1), (11, 1), (12, 1)}


def test_tumbling_counts_keep_late_rows(spark, scratch):
    src = os.path.join(scratch, "src2")
    _write_batches(spark, src, [[("a", _t(12, 0), 1)], [("a", _t(10, 10), 1), ("b", _t(10, 20), 1)]])
    schema = spark.read.parquet(src).schema
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    res = run_keyed_updates(ops.stream_tumbling_counts(s, "ts", "id", "1 hour", "n"), ["window_start", "id"],
                            os.path.join(scratch, "o2"), os.path.join(scratch, "c2"))
    assert {(r["id"], r["window_start"].hour, r["n"]) for r in res.collect()} == {("a", 12, 1), ("a", 10, 1),
                                                                                 ("b", 10, 1)}


def test_interval_totals_on_arrival_time(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    out = ops.stream_interval_totals(df, None, "v", "5 minutes").collect()
    assert len(out) == 1 and out[0]["total"] == 3 and out[0]["rows"] == 3
