"""Stream-to-stream operators: counts, event-time windows, arrival stamps, static enrichment.

Each takes a streaming (or batch) DataFrame and returns one, so the same logic
serves a live source, a replayed table and a test frame.  Run them with
``tessera.streaming.runner``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window_cols() -> tuple:
    return F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")


def stream_counts(stream: DataFrame, keys: list[Column | str] | None = None, out: str = "count") -> DataFrame:
    """Running row count, overall or per key (complete or update output mode)."""
    return stream.groupBy(*(keys or [])).agg(F.count(F.lit(1)).alias(out))


def stream_tumbling_counts(stream: DataFrame, ts: str, key: str, size: str, out: str = "count") -> DataFrame:
    """Rows per key in fixed event-time windows aligned to the epoch; late rows still count."""
    return (stream.groupBy(F.window(ts, size).alias("w"), key).agg(F.count(F.lit(1)).alias(out))
            .select(*_window_cols(), key, out))


def stream_watermarked_counts(stream: DataFrame, ts: str, key: str, size: str, delay: str,
                              out: str = "count") -> DataFrame:
    """Rows per key in windows closed by a watermark: rows later than ``delay`` are dropped and a
    window is emitted once (append mode) when the watermark passes its end."""
    return (stream.withWatermark(ts, delay).groupBy(F.window(ts, size).alias("w"), key)
            .agg(F.count(F.lit(1)).alias(out)).select(*_window_cols(), key, out))


def stream_sliding_agg(stream: DataFrame, ts: str, key: str, size: str, slide: str,
                       aggs: list[Column]) -> DataFrame:
    """Aggregates per key over overlapping windows of ``size`` starting every ``slide``."""
    agg = stream.groupBy(F.window(ts, size, slide).alias("w"), key).agg(*aggs)
    return agg.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")).drop("w")


def stream_interval_totals(stream: DataFrame, ts: Column | str | None, value: str, every: str,
                           out: str = "total") -> DataFrame:
    """Sum of ``value`` and row count per ``every``-long stamp of ``ts``; with ``ts=None`` rows are
    stamped with their arrival (processing) time."""
    stamp_col = F.current_timestamp() if ts is None else (F.col(ts) if isinstance(ts, str) else ts)
    return (stream.withColumn("_ts", stamp_col).groupBy(F.window("_ts", every).alias("w"))
            .agg(F.sum(value).alias(out), F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("stamp"), out, "rows"))


def stream_static_join(stream: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Enrich each streamed row with a static table (re-read for every micro-batch)."""
    return stream.join(dim, on, how)


def _micros(duration: str) -> int:
    return pd.Timedelta(duration).value // 1000


def stream_slice_counts(stream: DataFrame, ts: str, value: str, size: str, slide: str) -> DataFrame:
    """Rows per ``value`` in slices of time (slice_start, value, n), for windows of ``size`` starting every ``slide``.

    Each window is a whole number of slices, so a row is counted once however many
    windows it lies in.  ``windows_from_slices`` adds the slices up.
    """
    length = math.gcd(_micros(size), _micros(slide))
    return (stream.groupBy(F.window(ts, f"{length} microseconds").alias("w"), value).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("slice_start"), value, "n"))


def windows_from_slices(slices: DataFrame, value: str, size: str, slide: str) -> DataFrame:
    """Counts per ``value`` in sliding windows, from the counts of ``stream_slice_counts``."""
    size_us, slide_us = _micros(size), _micros(slide)
    at = F.unix_micros("slice_start")
    last = at - F.pmod(at, F.lit(slide_us))
    first = last - F.floor((size_us - 1 - (at - last)) / slide_us) * slide_us
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide_us)))
    return (slices.select(F.explode(starts).alias("start"), value, "n").groupBy("start", value).agg(F.sum("n").alias("n"))
            .select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + size_us).alias("window_end"),
                    value, "n"))
