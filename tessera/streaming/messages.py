"""Broker-record streams: offsets, decoded card messages, quotes, per-account state and alerts.

The stored ``messages`` table is replayed as a file stream; on a cluster the same
transforms take ``spark.readStream.format("kafka")`` records, whose envelope has
the same columns.  A record stored twice keeps its (topic, partition, offset), by
which duplicates are dropped however late they arrive.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.session import run_folder
from tessera.sources.messages import decode_json_values, CARD_MESSAGE_SCHEMA, CARD_MESSAGE_FIELDS
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.offsets import drop_repeated_records
from tessera.streaming.runner import run_append, run_keyed_updates


def messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "messages", max_files_per_trigger)


def dedupe_records(stream: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset), of one topic if named.

    A record counts once no matter how late it arrives.
    """
    return drop_repeated_records(stream if topic is None else stream.where(F.col("topic") == topic))


def decode_card_stream(records: DataFrame) -> DataFrame:
    """Card messages whose value is one JSON object; header echoes and truncated values are skipped."""
    cards = records.where(F.col("topic") == "card_tx")
    d = decode_json_values(cards, CARD_MESSAGE_SCHEMA)
    return d.select("partition", "offset", "timestamp", *[F.col(f"m.{f}").alias(f) for f in CARD_MESSAGE_FIELDS])


def stream_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest offset, next offset and distinct record count per topic and partition."""
    run = run_folder(spark, "stream_offset_report")
    s = (dedupe_records(messages_stream(spark, data_dir)).groupBy("topic", "partition")
         .agg(F.max("offset").alias("max_offset"), F.count(F.lit(1)).alias("records")))
    out = run_keyed_updates(s, ["topic", "partition"], f"{run}/out", f"{run}/checkpoint")
    return out.select("topic", "partition", "max_offset", (F.col("max_offset") + 1).alias("next_offset"), "records")


QUOTE_SCHEMA = T.StructType([T.StructField("company", T.StringType()), T.StructField("timestamp", T.StringType()),
                             T.StructField("price", T.DoubleType()), T.StructField("prev_close", T.DoubleType())])


def price_gain(records: DataFrame) -> DataFrame:
    """Quotes with ``gain = price > prev_close`` (equal is no gain, null if either is null)."""
    q = records.where(F.col("topic") == "quotes").withColumn("q", F.from_json("value", QUOTE_SCHEMA))
    return q.select("partition", "offset", F.col("q.company").alias("company"),
                    F.try_to_timestamp(F.col("q.timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("quote_time"),
                    F.col("q.price").alias("price"), F.col("q.prev_close").alias("prev_close"),
                    (F.col("q.price") > F.col("q.prev_close")).alias("gain"))


def stream_price_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_price_gain")
    s = price_gain(dedupe_records(messages_stream(spark, data_dir), "quotes"))
    run_append(s, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def card_static_join(records: DataFrame, holders: DataFrame) -> DataFrame:
    """Decoded card records enriched with the static holder details; unknown cards drop out."""
    d = decode_card_stream(records)
    h = holders.select(F.col("cc_num").alias("_h_cc"), "first", "last", "gender", "city", "state")
    j = d.drop("first", "last").join(h, d["cc_num"] == h["_h_cc"], "inner")
    return j.select("partition", "offset", "cc_num", "trans_num", F.col("amt").try_cast("double").alias("amt"),
                    "first", "last", "gender", "city", "state")


def stream_card_static_join(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_card_static_join")
    s = card_static_join(dedupe_records(messages_stream(spark, data_dir), "card_tx"), read_table(spark, data_dir, "card_holders"))
    run_append(s, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def resumable_card_decode(records: DataFrame) -> DataFrame:
    """The columns written by the restartable card decoder."""
    d = decode_card_stream(dedupe_records(records, "card_tx"))
    return d.select("partition", "offset", "cc_num", "trans_num", "trans_time",
                    F.col("amt").try_cast("double").alias("amt"))


def run_until_marker(df: DataFrame, sink: str | None, checkpoint: str, marker: str, trigger: str = "1 second",
                     poll_seconds: float = 0.2, foreach_batch=None) -> bool:
    """Run the stream until a stop marker file appears or the input is drained.

    Rows are appended to the Parquet ``sink``, or handed to ``foreach_batch``
    when given.  The query is stopped between micro-batches when the marker
    shows up; the sink's commit log and the checkpoint make a later restart
    continue exactly where it stopped.  Returns True if the marker stopped it.
    """
    import time
    from tessera.session import path_exists
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
    if foreach_batch is not None:
        q = w.foreachBatch(foreach_batch).start()
    else:
        q = w.format("parquet").outputMode("append").start(sink)
    stopped = False
    try:
        while q.isActive:
            if path_exists(df.sparkSession, marker):
                stopped = True
                break
            st = q.status
            if not st["isDataAvailable"] and not st["isTriggerActive"] and q.lastProgress is not None \
                    and q.lastProgress.get("numInputRows", 0) == 0:
                break
            time.sleep(poll_seconds)
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
    return stopped


def distinct_card_export(batch: DataFrame, path: str, min_amount: float = 0.0) -> None:
    """Drop header echoes and non-objects, keep amounts above ``min_amount``, de-duplicate the micro-batch
    and write it as CSV.  Writing a batch again replaces it."""
    d = decode_card_stream(batch)
    out = d.where(F.col("amt").try_cast("double") > min_amount).drop("partition", "offset", "timestamp").distinct()
    out.write.mode("overwrite").option("header", True).csv(path)


def stream_distinct_card_export(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.streaming.runner import run_batches
    run = run_folder(spark, "stream_distinct_card_export")
    run_batches(messages_stream(spark, data_dir),
                lambda b, i: distinct_card_export(b, f"{run}/csv/batch={i}"), f"{run}/checkpoint")
    schema = ", ".join(f"`{f}` string" for f in CARD_MESSAGE_FIELDS)
    return spark.read.schema(schema).option("header", True).csv(f"{run}/csv").select(*CARD_MESSAGE_FIELDS)


# ---- per-account running state -------------------------------------------------------------

ACCOUNT_STATE_OUT = ("account string, total_amount double, tx_count long, window_start_us long, "
                     "window_mean double, over_limit_count long")
ACCOUNT_STATE = "total double, cnt long, over long, ws long, wsum double, wcnt long"


def _account_fold(limit: float):
    def fold(key, pdfs, state: GroupState):
        total, cnt, over, ws, wsum, wcnt = state.get if state.exists else (0.0, 0, 0, None, 0.0, 0)
        for pdf in pdfs:
            amt = pdf["amount"].astype("float64")
            w = pdf["window_start_us"].astype("int64")
            total += float(amt.sum())
            cnt += int(len(pdf))
            over += int((amt > limit).sum())
            top = int(w.max())
            in_top = w == top
            if ws is None or top > ws:
                ws, wsum, wcnt = top, float(amt[in_top].sum()), int(in_top.sum())
            elif top == ws:
                wsum += float(amt[in_top].sum())
                wcnt += int(in_top.sum())
        state.update((total, cnt, over, ws, wsum, wcnt))
        yield pd.DataFrame([{"account": key[0], "total_amount": total, "tx_count": cnt, "window_start_us": ws,
                             "window_mean": wsum / wcnt if wcnt else None, "over_limit_count": over}])
    return fold


def account_state(valid_rows: DataFrame, window: str = "1 hour", limit: float = 4000.0) -> DataFrame:
    """Per-account state over a stream of valid log rows: lifetime total and count, the latest
    window's start and mean, and the count of amounts above ``limit``.

    Rows reach the state function in Arrow batches, folded with vectorised pandas
    sums; the state is six numbers per account, whatever the account's volume.
    """
    rows = valid_rows.select("account", "amount",
                             F.unix_micros(F.window("timestamp", window)["start"]).alias("window_start_us"))
    return rows.groupBy("account").applyInPandasWithState(
        _account_fold(limit), ACCOUNT_STATE_OUT, ACCOUNT_STATE, "update", GroupStateTimeout.NoTimeout)


def account_window_totals(valid_rows: DataFrame, window: str = "1 hour", limit: float = 4000.0) -> DataFrame:
    """Streaming aggregate per (account, window): amount sum, row count and over-limit count.

    Spark keeps these in its state store and combines them map-side before the
    shuffle, so an account with a large share of the rows costs one partial row
    per task and micro-batch.
    """
    return (valid_rows.groupBy("account", F.window("timestamp", window).alias("w"))
            .agg(F.sum("amount").alias("w_sum"), F.count(F.lit(1)).alias("w_count"),
                 F.count_if(F.col("amount") > limit).alias("w_over"))
            .select("account", F.col("w.start").alias("window_start"), "w_sum", "w_count", "w_over"))


def fold_account_windows(windows_table: DataFrame) -> DataFrame:
    """Per account: lifetime total and count, latest window's start and mean, over-limit count."""
    return (windows_table.groupBy("account")
            .agg(F.sum("w_sum").alias("total_amount"), F.sum("w_count").alias("tx_count"),
                 F.max("window_start").alias("window_start"),
                 F.max_by(F.col("w_sum") / F.col("w_count"), F.col("window_start")).alias("window_mean"),
                 F.sum("w_over").alias("over_limit_count"))
            .select("account", "total_amount", F.col("tx_count").cast("long"), "window_start", "window_mean",
                    F.col("over_limit_count").cast("long")))


def stream_account_state(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                         sink: str | None = None) -> DataFrame:
    """Final per-account state after the available log records; restartable from its checkpoint.

    The stream keeps (account, hour window) totals in Spark's state store and
    writes changed ones per micro-batch; the per-account state is folded from
    them when read.
    """
    from tessera.plans.accounts import parse_transaction_log
    run = run_folder(spark, "stream_account_state")
    recs = dedupe_records(messages_stream(spark, data_dir), "account_tx")
    valid = parse_transaction_log(recs).where(F.col("reason").isNull())
    windows_now = run_keyed_updates(account_window_totals(valid), ["account", "window_start"],
                                    sink or f"{run}/out", checkpoint or f"{run}/checkpoint")
    return fold_account_windows(windows_now)


def stream_account_state_pandas(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                                sink: str | None = None) -> DataFrame:
    """The same final state kept by a custom per-account state function (``applyInPandasWithState``).

    A stream can have one such function, so a stream before it stores the records without repeats.
    """
    from tessera.plans.accounts import parse_transaction_log
    run = run_folder(spark, "stream_account_state_pandas")
    checkpoint = checkpoint or f"{run}/checkpoint"
    recs = dedupe_records(messages_stream(spark, data_dir), "account_tx")
    stored = run_append(recs, f"{checkpoint}-records/out", f"{checkpoint}-records/checkpoint")
    valid = parse_transaction_log(spark.readStream.schema(recs.schema).parquet(stored)).where(F.col("reason").isNull())
    s = account_state(valid)
    out = run_keyed_updates(s, ["account"], sink or f"{run}/out", checkpoint)
    return out.select("account", "total_amount", "tx_count", F.timestamp_micros("window_start_us").alias("window_start"),
                      "window_mean", "over_limit_count")


def spend_alerts(state: DataFrame, history: DataFrame, margin: float = 2000.0) -> DataFrame:
    """Accounts whose lifetime or latest-window mean exceeds their historic mean by more than ``margin``."""
    h = history.select(F.col("account_number").alias("_h_acct"), F.col("average_transaction").alias("historic_mean"))
    j = state.join(h, state["account"] == h["_h_acct"], "inner").where(F.col("historic_mean").isNotNull())
    lifetime = F.col("total_amount") / F.col("tx_count")
    return (j.select("account", lifetime.alias("lifetime_mean"), "window_mean", "historic_mean")
            .where((F.col("lifetime_mean") - F.col("historic_mean") > margin)
                   | (F.col("window_mean") - F.col("historic_mean") > margin)))


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.plans.accounts import account_summary
    return spend_alerts(stream_account_state(spark, data_dir), account_summary(spark, data_dir))


# ---- change-feed replication -----------------------------------------------------------------

def stream_title_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the new image of every INSERT change record into a typed table, as a stream.

    Re-delivered records are dropped by event id, however late; other events are ignored.  Returns the target table's content.
    """
    from tessera.plans.titles import IMAGE_SCHEMA, unwrap_attribute_items
    run = run_folder(spark, "stream_title_inserts")
    changes = stream_table(spark, data_dir, "title_changes")
    ins = (changes.where(F.col("event_name") == "INSERT").dropDuplicates(["event_id"])
           .select("event_id", F.from_json("new_image", IMAGE_SCHEMA).alias("new")))
    run_append(ins.select("event_id", *unwrap_attribute_items(F.col("new"))), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")
