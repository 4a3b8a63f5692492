"""Repeated broker records are dropped with little state.  All records are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.streaming.offsets import add_offsets, drop_repeated_records
from tessera.streaming.runner import run_keyed_updates


def test_ranges_equal_a_plain_set():
    rng = random.Random(4)
    starts = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(200):
        batch = [rng.randint(0, 400) for _ in range(rng.randint(0, 12))]
        new, starts, ends = add_offsets(np.array(batch, np.int64), starts, ends)
        assert [batch[i] for i in new] == [x for i, x in enumerate(batch) if x not in seen and x not in batch[:i]]
        seen.update(batch)
        assert {x for a, b in zip(starts, ends) for x in range(a, b)} == seen
        assert (starts[1:] > ends[:-1]).all()


def _deliver(spark, folder: str, records) -> None:
    """One more file of records, later than those before it."""
    number = len([f for f in os.listdir(folder)]) if os.path.isdir(folder) else 0
    path = f"{folder}/batch={number}"
    records.coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(f"{path}/{name}", (1_700_000_000 + 10 * number,) * 2)


def test_late_and_repeated_records_count_once_in_small_state(spark, scratch):
    records = spark.range(1_000_000).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"),
                                            F.floor(F.col("id") / 3).alias("offset"), F.concat(F.lit("v"), "id").alias("value"))
    late = F.col("offset").between(1000, 1999)
    for part in (records.where(~late & (F.col("offset") < 200_000)), records.where("offset >= 150000"), records.where("offset < 3000"),
                 records.where("offset % 1000 = 0")):
        _deliver(spark, f"{scratch}/in", part)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    query = (drop_repeated_records(stream).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/checkpoint")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3 * 6
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == records.count()
    assert records.exceptAll(out).isEmpty()


def test_counts_may_follow(spark, scratch):
    records = spark.createDataFrame([("t", 0, i % 7, "x") for i in range(20)], "topic string, partition int, offset long, value string")
    _deliver(spark, f"{scratch}/in", records)
    stream = drop_repeated_records(spark.readStream.schema(records.schema).parquet(f"{scratch}/in/*"))
    counts = run_keyed_updates(stream.groupBy("topic").count(), ["topic"], f"{scratch}/out", f"{scratch}/checkpoint")
    assert [tuple(r) for r in counts.select("topic", "count").collect()] == [("t", 7)]
    assert drop_repeated_records(records).count() == 7
