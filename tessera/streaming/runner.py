"""Running a streaming query to the end of its available input, with exactly-once sinks.

Append queries write through Spark's file sink, whose commit log makes a
restarted query neither lose nor repeat rows.  Aggregating queries run in update
mode through ``foreachBatch``: each micro-batch writes its changed keys to its own
``_batch=<id>`` folder (a retried batch overwrites only its own folder), and the
current result is the newest row per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.keyed import BATCH_COL, read_keyed


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_append(df: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
               available_now: bool = True, options: dict | None = None) -> str:
    """Append every row of the stream to ``sink``; with ``available_now`` stop when input is exhausted."""
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.trigger(availableNow=True) if available_now else w
    _finish(w.start(sink))
    return sink


def run_keyed_updates(df: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Run an aggregating stream in update mode and return its current result, one row per key."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")

    q = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch).trigger(availableNow=True).start())
    _finish(q)
    return read_keyed(df.sparkSession, sink, keys)


def run_batches(df: DataFrame, fn, checkpoint: str) -> None:
    """Apply ``fn(batch_df, batch_id)`` to every micro-batch until the available input is processed."""
    q = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn).trigger(availableNow=True).start()
    _finish(q)
