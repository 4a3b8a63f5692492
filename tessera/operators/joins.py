"""Joins: equi-joins, size-checked broadcast lookups, joins that keep each side as a struct."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.  Every task counts its own, so no rows move."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be within ``max_rows``.

    Beyond the bound the frame is returned unchanged and Spark plans a shuffle
    join (with AQE able to split skewed partitions).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def equi_join(left: DataFrame, right: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join on equal keys; Spark chooses sort-merge, shuffle-hash or broadcast from statistics."""
    return left.join(right, on, how)


def lookup_with_default(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                        value: str, out: str, default: str = "UNKNOWN",
                        max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join one value of a dimension by key; a missing key gives ``default``.

    The dimension is reduced to (key, value) and de-duplicated by key first, so a
    repeated dimension key never multiplies fact rows.
    """
    d = dim.select(F.col(dim_key).alias(f"_lk_{out}"), F.col(value).alias(f"_lv_{out}")) \
        .dropDuplicates([f"_lk_{out}"])
    d = bounded_broadcast(d, max_rows)
    j = fact.join(d, fact[fact_key] == d[f"_lk_{out}"], "left")
    return j.withColumn(out, F.coalesce(F.col(f"_lv_{out}"), F.lit(default))).drop(f"_lk_{out}", f"_lv_{out}")


def join_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Inner join that keeps each side's row as one struct column."""
    l = left.select(F.col(left_key).alias("_jk"), F.struct(*left.columns).alias(left_name))
    r = right.select(F.col(right_key).alias("_jk"), F.struct(*right.columns).alias(right_name))
    return l.join(r, "_jk").drop("_jk")
