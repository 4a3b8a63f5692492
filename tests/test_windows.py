"""Ordered operators: the range-partitioned (hot key) path must equal plain windows exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import windows
from tests.oracle import rows_of


def _rows(df, cols):
    return sorted(rows_of(df.toPandas(), cols), key=repr)


@pytest.fixture(scope="module")
def skewed(spark):
    # One hot key holds most rows; a null key, ties on time, null values and exact copies are included.
    rows = []
    for i in range(3000):
        rows.append(("hot", i // 3, i, float(i % 17) if i % 11 else None))
    for k in range(40):
        for j in range(k % 7 + 1):
            rows.append((f"k{k}", j, 100000 + k * 10 + j, float(j)))
    rows += [(None, 1, 1, 5.0), (None, 1, 2, 7.0), (None, 0, 3, None)]
    rows += [("dup", 5, 9, 1.0), ("dup", 5, 9, 1.0)]
    return spark.createDataFrame(rows, "k string, t long, id long, v double").repartition(5)


def order():
    return [F.col("t").asc(), F.col("id").asc()]


def test_position_matches_row_number(skewed):
    hot = windows.number_rows(skewed, ["k"], order(), "pos", hot_key_rows=0)
    plain = skewed.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order())))
    assert _rows(hot, ["k", "t", "id", "pos"]) == _rows(plain, ["k", "t", "id", "pos"])


def test_rolling_average_matches_window(skewed):
    hot = windows.rolling_average(skewed, ["k"], order(), "v", 4, "ra", hot_key_rows=0)
    plain = windows.rolling_average(skewed, ["k"], order(), "v", 4, "ra")
    a, b = _rows(hot, ["k", "t", "id", "ra"]), _rows(plain, ["k", "t", "id", "ra"])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert (x[3] is None and y[3] is None) or abs(x[3] - y[3]) < 1e-9


def test_running_totals_match_window(skewed):
    cols = ["k", "t", "id", "running_sum", "running_count", "running_mean"]
    hot = windows.running_totals(skewed, ["k"], order(), "v", hot_key_rows=0)
    plain = windows.running_totals(skewed, ["k"], order(), "v")
    a, b = _rows(hot, cols), _rows(plain, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[4] == y[4]
        for i in (3, 5):
            assert (x[i] is None and y[i] is None) or abs(x[i] - y[i]) < 1e-6


def test_cumulative_average_shares_ties(skewed):
    hot = windows.cumulative_average(skewed, ["k"], "t", "v", "ca", hot_key_rows=0)
    plain = windows.cumulative_average(skewed, ["k"], "t", "v", "ca")
    a, b = _rows(hot, ["k", "t", "id", "ca"]), _rows(plain, ["k", "t", "id", "ca"])
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert (x[3] is None and y[3] is None) or abs(x[3] - y[3]) < 1e-9


def test_neighbours_match_lag_lead(skewed):
    cols = ["k", "t", "id", "prev", "next", "first"]
    hot = windows.neighbours(skewed, ["k"], order(), "v", hot_key_rows=0)
    plain = windows.neighbours(skewed, ["k"], order(), "v")
    assert _rows(hot, cols) == _rows(plain, cols)


def test_sliding_mean_full_runs_only(spark):
    df = spark.createDataFrame([(i, float(i) if i != 4 else None) for i in range(10)], "seq long, x double")
    out = {r["start_seq"]: r["m"] for r in windows.sliding_mean(df, [F.col("seq").asc()], "x", 3, "start_seq",
                                                                  "seq", "m", hot_key_rows=0).collect()}
    assert sorted(out) == list(range(8))
    assert out[0] == 1.0 and out[2] == 2.5 and out[7] == 8.0
