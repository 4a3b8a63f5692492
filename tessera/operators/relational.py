"""Row-level relational helpers: projection, filters, casts, null handling, SQL over named frames."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, exprs: dict[str, Column | str] | None = None, drop: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Add or replace derived columns, rename and drop, in one projection."""
    out = df.withColumns({k: (F.col(v) if isinstance(v, str) else v) for k, v in (exprs or {}).items()})
    if rename:
        out = out.withColumnsRenamed(rename)
    return out.drop(*(drop or []))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows satisfying a predicate; kept as an expression so it reaches the scan when it can."""
    return df.where(predicate)


def contains_ignore_case(col: str, text: str) -> Column:
    return F.lower(F.col(col)).contains(text.lower())


def isin_ignore_case(col: str, values: list[str]) -> Column:
    return F.lower(F.col(col)).isin([v.lower() for v in values])


def cast_columns(df: DataFrame, schema: T.StructType | dict[str, str]) -> DataFrame:
    """Cast named columns to new types; values that do not convert become null."""
    types = {f.name: f.dataType for f in schema.fields} if isinstance(schema, T.StructType) else schema
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def drop_null_rows(df: DataFrame, how: str = "any", subset: list[str] | None = None) -> DataFrame:
    """Drop rows where any (or all) of the listed columns are null."""
    return df.na.drop(how=how, subset=subset)


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls per column with a default of the column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def replace_sentinels(df: DataFrame, cols: list[str], tokens=("?", "NULL"), value=None) -> DataFrame:
    """Turn placeholder texts such as ``?`` or ``NULL`` (after trimming) into null or a default."""
    repl = F.lit(value) if value is not None else F.lit(None).cast("string")
    return df.withColumns({c: F.when(F.trim(F.col(c)).isin(list(tokens)), repl).otherwise(F.col(c)) for c in cols})


def split_to_columns(df: DataFrame, col: str, sep: str, schema: T.StructType, drop: bool = True) -> DataFrame:
    """A delimited string becomes named, typed columns; missing or unconvertible fields are null."""
    parts = F.split(F.col(col), re.escape(sep), -1)
    out = df.withColumns({f.name: F.get(parts, i).try_cast(f.dataType) for i, f in enumerate(schema.fields)})
    return out.drop(col) if drop else out


def classify(cases: list[tuple[Column, str]], default: str | None = None) -> Column:
    """The label of the first matching condition, else ``default``."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if default is not None else expr


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], params: dict | None = None) -> DataFrame:
    """SQL over named frames, with named parameters bound safely (``:name`` markers)."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})


def from_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType,
              names: list[str] | None = None) -> DataFrame:
    """A small lookup table from local rows, optionally with new column names."""
    df = spark.createDataFrame(rows, schema)
    return df.toDF(*names) if names else df


def filter_by_date(df: DataFrame, col: str, month: int | None = None, older_than: int | None = None,
                   as_of: str | None = None) -> DataFrame:
    """Rows in a calendar month, and/or dated more than ``older_than`` days before ``as_of``."""
    out = df
    if month is not None:
        out = out.where(F.month(col) == month)
    if older_than is not None:
        out = out.where(F.col(col) < F.date_sub(F.lit(as_of).cast("date"), older_than))
    return out


def subtract_rows(left: DataFrame, right: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every left row whose values occur nowhere on the right is kept, repeats included (null-safe)."""
    cols = cols or left.columns
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def zip_with_index(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number rows from 1 in a global order without a single-partition window."""
    from tessera.operators.windows import with_position
    return with_position(df, [], order, out)


def sort_rows(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Global sort on several keys (range-partitioned by Spark, so no single task sorts everything)."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a per-task top-k merged into at most ``k`` rows per task."""
    return df.orderBy(*order).limit(k)


def count_by(df: DataFrame, keys: list[Column | str] | None = None, out: str = "count") -> DataFrame:
    """Row count overall, or per key."""
    return df.groupBy(*(keys or [])).agg(F.count(F.lit(1)).alias(out))


def union_all(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name of several frames (or stream shards)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out
