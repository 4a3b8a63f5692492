"""Ordered computations within a key: positions, rolling and running aggregates, neighbours.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so one
account or card holding a third of the rows would serialise the job on one core.
These operators instead range-partition on (key, order): the range partitioner
samples the data and splits a hot key over many tasks.  Each task numbers its
sorted rows, a small table of per-task counts gives every row its exact global
position within its key, and neighbour-based values (rolling means, previous and
next values) are joined on (key, position), which hashes evenly because positions
are distinct.  Results are exact; nothing is sampled or capped.

The range-partitioned path costs a checkpoint and extra joins, so each operator
first measures its largest key group (one partial aggregate over the key
columns).  When every group fits comfortably in one task, a plain window with a
single shuffle is used instead; both paths give identical results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POS = "_pos"
# Largest key group, in rows, that is still sorted within one task.
HOT_KEY_ROWS = 2_000_000
# Rows of a hot key that one task averages.
BLOCK_ROWS = 500_000


def largest_group(df: DataFrame, keys: list[str]) -> int:
    """Rows in the biggest key group (the whole frame when there are no keys)."""
    if not keys:
        return df.count()
    row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()
    return int(row[0] or 0)


def has_hot_key(df: DataFrame, keys: list[str], hot_key_rows: int | None) -> bool:
    """Whether the largest key group exceeds ``hot_key_rows`` (default ``HOT_KEY_ROWS``).

    ``0`` always takes the range-partitioned path and ``sys.maxsize`` never does;
    callers that already know the group sizes pass one of these to skip the count.
    """
    import sys
    limit = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows
    if limit <= 0:
        return True
    if limit >= sys.maxsize:
        return False
    return largest_group(df, keys) > limit


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _parts(df: DataFrame) -> int:
    """Range partitions for the hot-key path: at least the input's partition count, so each
    range holds about one input split's worth of rows however large the data grows."""
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, df.rdd.getNumPartitions())


def ranged_chunks(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Range-partition on (keys, order), sort each partition and tag rows.

    ``_pid`` is the task's partition and ``_mid`` a per-partition consecutive
    number in sort order.  The result is checkpointed to the shared checkpoint
    folder so every later branch sees the same chunking even if an executor is
    lost and its tasks re-run.
    """
    from tessera.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    spec = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (df.repartitionByRange(_parts(df), *spec).sortWithinPartitions(*spec)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def _chunk_offsets(ranged: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    """Per (key, chunk): ``_first`` row number, and for each agg its total over earlier chunks."""
    chunks = ranged.groupBy(*keys, "_pid").agg(F.min("_mid").alias("_first"),
                                              *[c.alias(f"_c{n}") for n, c in aggs.items()])
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"), "_first",
                         *[F.sum(f"_c{n}").over(prior).alias(f"_before{n}") for n in aggs])


def _join_chunks(ranged: DataFrame, chunks: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [ranged[k].eqNullSafe(chunks[f"_k_{k}"]) for k in keys],
                  ranged["_pid"] == chunks["_k_pid"])
    return ranged.join(chunks, cond, "inner").drop("_k_pid", *[f"_k_{k}" for k in keys])


def with_position(df: DataFrame, keys: list[str], order: list[Column], out: str = POS,
                  hot_key_rows: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in ``order``.

    ``order`` must be a total order for positions to be repeatable; rows that tie
    on every order column are interchangeable copies.  Null keys form one group.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    ranged = ranged_chunks(df, keys, order)
    chunks = _chunk_offsets(ranged, keys, {"n": F.count(F.lit(1))})
    joined = _join_chunks(ranged, chunks, keys)
    return (joined.withColumn(out, F.col("_mid") - F.col("_first") + F.coalesce("_beforen", F.lit(0)) + 1)
            .drop("_mid", "_pid", "_first", "_beforen"))


def number_rows(df: DataFrame, keys: list[str], order: list[Column], out: str = "position",
                hot_key_rows: int | None = None) -> DataFrame:
    """Position within the key from 1, no gaps; copies take consecutive positions."""
    return with_position(df, keys, order, out, hot_key_rows).withColumn(out, F.col(out).cast("int"))


def rolling_average(df: DataFrame, keys: list[str], order: list[Column], value: str,
                    preceding: int = 4, out: str = "rolling_average", hot_key_rows: int | None = None,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Mean of ``value`` over the row and up to ``preceding`` rows before it within the key.

    A hot key is cut into blocks of ``block_rows`` positions, and each block borrows the
    last ``preceding`` rows of the one before it.  Nulls are skipped as in ``avg``.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-preceding, 0)
        return df.withColumn(out, F.avg(value).over(w))
    size = max(block_rows, preceding)
    place = F.col(POS) - 1
    own = F.floor(place / size)
    lent = F.when(place % size >= size - preceding, F.array(own, own + 1)).otherwise(F.array(own))
    w = Window.partitionBy(*keys, "_block").orderBy(POS).rowsBetween(-preceding, 0)
    return (with_position(df, keys, order, hot_key_rows=0).withColumn("_block", F.explode(lent))
            .withColumn(out, F.avg(value).over(w)).where(F.col("_block") == own).drop("_block", POS))


def running_totals(df: DataFrame, keys: list[str], order: list[Column], value: str,
                   prefix: str = "running_", hot_key_rows: int | None = None) -> DataFrame:
    """Cumulative sum, mean and count of ``value`` over the row and all rows before it.

    Sums run within each range-partitioned chunk of a key, and the totals of the
    key's earlier chunks (a table of at most one row per key and task) are added.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return (df.withColumn(f"{prefix}sum", F.sum(value).over(w))
                .withColumn(f"{prefix}count", F.count(value).over(w))
                .withColumn(f"{prefix}mean", F.try_divide(F.col(f"{prefix}sum"), F.col(f"{prefix}count"))))
    ranged = ranged_chunks(df, keys, order)
    chunks = _chunk_offsets(ranged, keys, {"s": F.sum(value), "c": F.count(value)})
    w = Window.partitionBy(*keys, "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_ls", F.sum(value).over(w)).withColumn("_lc", F.count(value).over(w))
    j = _join_chunks(local, chunks, keys)
    total_sum = F.when(F.col("_ls").isNull() & F.col("_befores").isNull(), F.lit(None)) \
        .otherwise(F.coalesce("_ls", F.lit(0)) + F.coalesce("_befores", F.lit(0)))
    total_cnt = F.col("_lc") + F.coalesce("_beforec", F.lit(0))
    return (j.withColumn(f"{prefix}sum", total_sum)
            .withColumn(f"{prefix}count", total_cnt)
            .withColumn(f"{prefix}mean", F.try_divide(F.col(f"{prefix}sum"), F.col(f"{prefix}count")))
            .drop("_pid", "_mid", "_first", "_ls", "_lc", "_befores", "_beforec"))


def cumulative_average(df: DataFrame, keys: list[str], order_col: str, value: str,
                       out: str = "cumulative_avg", hot_key_rows: int | None = None) -> DataFrame:
    """Mean of ``value`` over all rows of the key whose ``order_col`` is at most the row's.

    This is the default RANGE frame, so rows that tie on ``order_col`` share one
    value.  Rows are first collapsed to one (key, order value) row with a partial
    aggregate, then the running totals run over that smaller table.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first()) \
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.avg(value).over(w))
    per_t = df.groupBy(*keys, order_col).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    run = running_totals(per_t, keys, [F.col(order_col).asc_nulls_first()], "_s", prefix="_r_", hot_key_rows=0)
    cnt = running_totals(per_t.select(*keys, order_col, "_c"), keys, [F.col(order_col).asc_nulls_first()], "_c",
                         prefix="_q_", hot_key_rows=0)
    run = run.select(*keys, order_col, "_r_sum")
    cnt = cnt.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col(order_col).alias("_c_t"), "_q_sum")
    cond = reduce(lambda a, b: a & b, [run[k].eqNullSafe(cnt[f"_c_{k}"]) for k in keys],
                  run[order_col].eqNullSafe(cnt["_c_t"]))
    avg = run.join(cnt, cond).select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col(order_col).alias("_a_t"),
                                     F.try_divide(F.col("_r_sum"), F.col("_q_sum")).alias(out))
    cond2 = reduce(lambda a, b: a & b, [df[k].eqNullSafe(avg[f"_a_{k}"]) for k in keys],
                   df[order_col].eqNullSafe(avg["_a_t"]))
    return df.join(avg, cond2, "left").drop("_a_t", *[f"_a_{k}" for k in keys])


def neighbours(df: DataFrame, keys: list[str], order: list[Column], col: str,
               prev_out: str = "prev", next_out: str = "next", first_out: str | None = "first",
               hot_key_rows: int | None = None) -> DataFrame:
    """Previous, next and first value of ``col`` within the key's order.

    Previous and next come from joins on (key, position ± 1); the first value is
    the row at position 1, joined back on the key.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(prev_out, F.lag(col).over(w)).withColumn(next_out, F.lead(col).over(w))
        if first_out:
            out = out.withColumn(first_out, F.first(col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return out
    pos = with_position(df, keys, order, hot_key_rows=0)
    base = pos.select(*keys, POS, F.col(col).alias("_v"))

    def shifted(delta: int, name: str) -> DataFrame:
        return base.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys],
                           (F.col(POS) + delta).alias(f"_{name}_pos"), F.col("_v").alias(name))

    out = pos
    for delta, name in ((1, prev_out), (-1, next_out)):
        s = shifted(delta, name)
        cond = reduce(lambda a, b: a & b, [out[k].eqNullSafe(s[f"_{name}_{k}"]) for k in keys],
                      out[POS] == s[f"_{name}_pos"])
        out = out.join(s, cond, "left").drop(f"_{name}_pos", *[f"_{name}_{k}" for k in keys])
    if first_out:
        firsts = base.where(F.col(POS) == 1).select(*[F.col(k).alias(f"_f_{k}") for k in keys],
                                                    F.col("_v").alias(first_out))
        cond = reduce(lambda a, b: a & b, [out[k].eqNullSafe(firsts[f"_f_{k}"]) for k in keys])
        out = out.join(firsts, cond, "left").drop(*[f"_f_{k}" for k in keys])
    return out.drop(POS)


def fill_forward(df: DataFrame, keys: list[str], order: list[Column], value: str,
                 hot_key_rows: int | None = None) -> DataFrame:
    """Replace ``value`` by the last non-null value up to each row in the key's order.

    For a hot key each range fills its own rows, and rows before a range's first
    value take the last value of an earlier range.
    """
    if not has_hot_key(df, keys, hot_key_rows):
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(value, F.last(value, ignorenulls=True).over(w))
    ranged = ranged_chunks(df, keys, order)
    ends = ranged.groupBy(*keys, "_pid").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_mid"))).alias("_end"))
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = ends.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"),
                         F.last("_end", ignorenulls=True).over(prior).alias("_carried"))
    within = Window.partitionBy(*keys, "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_join_chunks(ranged, chunks, keys)
            .withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(within), F.col("_carried")))
            .drop("_mid", "_pid", "_carried"))


def sliding_mean(df: DataFrame, order: list[Column], value: str, n: int = 3,
                 start_col: str = "start_seq", key_col: str | None = None, out: str = "mean",
                 hot_key_rows: int | None = None) -> DataFrame:
    """Mean of every full run of ``n`` consecutive rows of one global sequence.

    Each row is copied to the runs that start at it and at the ``n - 1`` rows
    before it; runs are grouped by start position and only those with all ``n``
    rows are kept.  Positions come from :func:`with_position`, which uses a
    single-partition window only when the whole sequence is small.
    """
    pos = with_position(df, [], order, hot_key_rows=hot_key_rows)
    start = key_col or start_col
    contrib = pos.select(F.col(POS).alias("_p"), F.col(value).alias("_v"), *( [F.col(key_col)] if key_col else []))
    spread = contrib.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    spread = spread.select((F.col("_p") - F.col("_k")).alias("_start"), "_v", "_k",
                           *( [F.when(F.col("_k") == 0, F.col(key_col)).alias("_key")] if key_col else []))
    aggs = [F.count(F.lit(1)).alias("_n"), F.avg("_v").alias(out)]
    if key_col:
        aggs.append(F.max("_key").alias(start_col))
    runs = spread.groupBy("_start").agg(*aggs).where(F.col("_n") == n)
    if not key_col:
        runs = runs.withColumnRenamed("_start", start_col)
    return runs.select(start_col, out)
