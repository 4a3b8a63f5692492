"""Percentiles, pivots and windows that work on counts.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import exact_percentiles, pivot_with_default
from tessera.operators.windows import rolling_average
from tessera.plans.houses import price_quartiles
from tessera.streaming.operators import stream_slice_counts, windows_from_slices


@pytest.mark.parametrize("hot_key_rows", [None, 0])
def test_percentiles_equal_numpy(spark, hot_key_rows):
    rng = random.Random(1)
    groups = {"hot": [float(rng.choice([1, 2, 2, 2, 7, 9.5, -3])) for _ in range(4001)], None: [5.0], "pair": [1.0, 4.0],
              "odd": [float("nan"), None, 3.0, 1.0], "none": [None, None]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    probs = {"low": 0.0, "q1": 0.25, "p9": 0.9, "top": 1.0}
    got = {r["k"]: tuple(r)[1:] for r in exact_percentiles(df, ["k"], "v", probs, hot_key_rows).collect()}
    for k, values in groups.items():
        real = [v for v in values if v is not None and v == v]
        want = tuple(np.quantile(real, list(probs.values()))) if real else (None,) * 4
        assert got.pop(k) == (pytest.approx(want) if real else want)
    assert not got


def test_zip_codes_without_prices_stay(spark):
    df = spark.createDataFrame([("1", 10.0), ("1", 20.0), ("2", None)], "zipcode string, price double")
    assert sorted(map(tuple, price_quartiles(df).collect())) == [("1", 15.0, 12.5, 15.0, 17.5, 5.0), ("2", None, None, None, None, None)]


def test_a_value_without_time_comes_last(spark):
    df = spark.createDataFrame([(1, 1, 4.0, None), (1, 1, 2.0, 9), (2, 1, 5.0, None)], "u int, m int, r double, t int")
    out = pivot_with_default(df, "u", "m", "r", [1, 2], ["a", "b"], 3.0, [F.col("t"), F.col("r")])
    assert sorted(map(tuple, out.collect())) == [(1, 2.0, 3.0), (2, 5.0, 3.0)]


def test_rolling_average_over_blocks(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(rng.choice(["a", "a", "a", None]), i, rng.choice([None, 1.0, 2.0, 5.0])) for i in range(500)], "k string, t int, v double")
    plain, blocks = [rolling_average(df, ["k"], [F.col("t").asc()], "v", 4, "m", hot_key_rows=hot, block_rows=7) for hot in (None, 0)]
    assert plain.columns == blocks.columns and plain.exceptAll(blocks).isEmpty() and blocks.exceptAll(plain).isEmpty()


@pytest.mark.parametrize("size, slide", [("20 minutes", "2 minutes"), ("30 minutes", "18 minutes"), ("7 minutes", "5 minutes")])
def test_slices_add_up_to_sliding_windows(spark, size, slide):
    rng = random.Random(3)
    start = dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(start + dt.timedelta(seconds=rng.randint(0, 9000)), rng.randint(1, 3)) for _ in range(400)], "ts timestamp, v int")
    got = windows_from_slices(stream_slice_counts(df, "ts", "v", size, slide), "v", size, slide)
    want = df.groupBy(F.window("ts", size, slide).alias("w"), "v").count().select("w.start", "w.end", "v", "count")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and got.count() > 5
