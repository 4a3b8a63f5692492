"""Grouped aggregates: latest/first by key, bounded top-k, exact percentiles, column profiles, counts.

All of these run as Spark aggregations with partial (map-side) combining, or as
range-partitioned scans, so a key holding a large share of the rows never lands
whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.windows import has_hot_key, running_totals


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (later order columns break ties).

    ``max_by`` over a struct is a partial aggregate: each task keeps one row per
    key before the shuffle.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def first_by_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, as a partial aggregate."""
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*cols), ordering).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, rank_col: str = "_rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, with their rank from 1.

    Two phases keep a hot group spread out: rows are first ranked within
    (group, salt) sub-groups and cut to ``k``, then the at most
    ``salt_buckets * k`` survivors per group are ranked again.  The result is
    exact because every global top-k row is in its sub-group's top k.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    cut = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return cut.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      hot_key_rows: int | None = None) -> DataFrame:
    """Linearly interpolated percentiles per key at position (n - 1) * p of the sorted values.

    Null and NaN values are ignored; a key without other values has null percentiles.
    Equal values are counted before anything is sorted, so a frequent value is one
    row.  Running counts over the distinct values then tell which of them covers each
    wanted position.
    """
    v = F.col(value).cast("double")
    counted = (df.select(*keys, F.when(~F.isnan(v), v).alias("_v")).groupBy(*keys, "_v")
               .agg(F.count("_v").alias("_c")))
    order = [F.col("_v").asc_nulls_first()]
    if has_hot_key(counted, keys, hot_key_rows):
        run = running_totals(counted, keys, order, "_c", prefix="_r_", hot_key_rows=0)
        totals = counted.groupBy(*[F.col(k).alias(f"_t_{k}") for k in keys]).agg(F.sum("_c").alias("_n"))
        same = reduce(lambda a, b: a & b, [run[k].eqNullSafe(totals[f"_t_{k}"]) for k in keys], F.lit(True))
        run = run.join(totals, same)
    else:
        w = Window.partitionBy(*keys)
        run = counted.withColumn("_n", F.sum("_c").over(w)).withColumn(
            "_r_sum", F.sum("_c").over(w.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def at(position: Column) -> Column:
        """The value at a position from 0."""
        return F.max(F.when((position < F.col("_r_sum")) & (position >= F.col("_r_sum") - F.col("_c")), F.col("_v")))

    aggs = []
    for name, p in probs.items():
        place = (F.col("_n") - 1) * F.lit(p)
        low, high = at(F.floor(place)), at(F.ceil(place))
        aggs.append((low + F.max(place - F.floor(place)) * (high - low)).alias(name))
    return run.groupBy(*keys).agg(*aggs)


def five_number_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: position, column_name, min, q1, median, q3, max (nulls and NaN ignored)."""
    probs = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
    long = df.select(F.explode(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                                  F.col(c).cast("double").alias("v"))
                                         for i, c in enumerate(cols)])).alias("_s")).select("_s.*")
    return exact_percentiles(long, ["position", "column_name"], "v", probs) \
        .select(F.col("position").cast("int"), "column_name", *probs)


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev and variance, min and max of each column, one row per column.

    One pass computes every column's statistics; the single result row is then
    turned into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.var_samp(x).alias(f"{c}__var"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                              F.col(f"{c}__var").alias("variance"), F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max")) for c in cols])
    return one.select(F.inline(rows))


def count_distinct_values(df: DataFrame, col: str, out: str = "distinct_values") -> DataFrame:
    """Exact number of distinct values, a null counting as one more value."""
    return df.agg((F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))).alias(out))


def grouped_metrics(df: DataFrame, keys: list[Column | str], value: Column | str) -> DataFrame:
    """sum, max, count, min and mean of ``value`` by compound or derived keys, and the number of all ``rows``."""
    return df.groupBy(*keys).agg(F.sum(value).alias("sum"), F.max(value).alias("max"),
                                 F.count(value).alias("count"), F.min(value).alias("min"),
                                 F.avg(value).alias("mean"), F.count(F.lit(1)).alias("rows"))


def pivot_with_default(df: DataFrame, row: str, col: str, value: str, values: list, names: list[str],
                       default, order: list[Column]) -> DataFrame:
    """A row-by-``values`` matrix of each pair's first ``value`` in ``order``, nulls last; ``default`` where absent.

    The first value per (row, col) pair is a ``min_by`` partial aggregate; the
    pivot then runs over at most one row per pair and listed value.
    """
    nulls_last = F.struct(*[x for c in order for x in (c.isNull(), c)])
    firsts = (df.where(F.col(col).isin(values)).groupBy(row, col)
              .agg(F.min_by(F.col(value), nulls_last).alias("_first")))
    p = firsts.groupBy(row).pivot(col, values).agg(F.first("_first"))
    rows = df.select(row).distinct()
    out = rows.join(p, row, "left")
    return out.select(row, *[F.coalesce(F.col(str(v)), F.lit(default).cast(df.schema[value].dataType)).alias(n)
                             for v, n in zip(values, names)])


def time_bucket_counts(df: DataFrame, ts: str, key: str, size: str, offset: str) -> DataFrame:
    """Rows per key in fixed buckets aligned to the epoch and shifted by ``offset``."""
    w = F.window(ts, size, size, offset)
    return (df.groupBy(w.alias("w"), key).agg(F.count(F.lit(1)).alias("txn_count"))
            .select(F.col("w.start").alias("bucket_start"), F.col("w.end").alias("bucket_end"), key, "txn_count"))
