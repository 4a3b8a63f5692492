"""File and database sources and sinks: delimited text, XML, LIBSVM, JDBC, generic connectors, writers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
                   header: bool = False, escape: str | None = None, recursive: bool = False) -> DataFrame:
    """Comma, tab or other delimited files, plain or compressed; declared schema unless none is given."""
    r = spark.read.option("sep", sep).option("header", header).option("recursiveFileLookup", recursive)
    if escape:
        r = r.option("escape", escape)
    r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
    return r.csv(path)


def read_text_records(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Split text lines into typed fields; double quotes are removed, headers and incomplete lines drop.

    A line is kept only when it has exactly the schema's field count, no field is
    empty (a quoted empty text counts as a value), every field converts to its
    declared type, and the line is not the list of column names.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)
    raw = [F.get(parts, i) for i in range(len(schema.fields))]
    fields = [F.replace(r, F.lit('"'), F.lit("")) for r in raw]
    ok = F.size(parts) == len(schema.fields)
    for r, f, s in zip(raw, fields, schema.fields):
        ok = ok & (r != "") & f.try_cast(s.dataType).isNotNull()
    header = [f.name for f in schema.fields]
    is_header = F.concat_ws("\n", *fields) == "\n".join(header)
    return (lines.where(ok & ~is_header)
            .select(*[f.try_cast(s.dataType).alias(s.name) for f, s in zip(fields, schema.fields)]))


# Quoting shared by delimited exports and their readers: a null is an empty field, an empty text is "".
# Reading takes the NUL character as the null marker, so that the two stay distinct.
DELIMITED = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_delimited(df: DataFrame, path: str, sep: str = ",", partition_by: list[str] | None = None) -> str:
    """Write delimited text with a header in each file, replacing earlier output; texts come back unchanged."""
    w = df.write.mode("overwrite").options(**DELIMITED).option("sep", sep)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_delimited_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`export_delimited` with their declared schema."""
    return (spark.read.options(**DELIMITED).option("sep", sep).option("nullValue", "\u0000")
            .option("multiLine", True).schema(schema).csv(path).select(*schema.names))


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element, with Spark's built-in XML source."""
    r = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str) -> str:
    """One ``row_tag`` element per row with a child per non-null column."""
    df.write.mode("overwrite").format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)
    return path


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors from LIBSVM text."""
    r = spark.read.format("libsvm")
    if num_features:
        r = r.option("numFeatures", num_features)
    return r.load(path)


def sparse_parts(vector: Column | str) -> Column:
    """A sparse vector as a struct of size, indices (from 0, ascending) and values."""
    return F.from_json(F.to_json(F.struct(F.col(vector).alias("v") if isinstance(vector, str) else vector.alias("v"))),
                       "v struct<size: int, indices: array<int>, values: array<double>>")["v"]


def load_libsvm_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Labelled vectors of LIBSVM files in plain columns: label, size, indices and values."""
    return read_libsvm(spark, path).select("label", sparse_parts("features").alias("v")).select("label", "v.size", "v.indices", "v.values")


def read_jdbc(spark: SparkSession, url: str, table: str, split: tuple[str, int, int, int] | None = None,
              properties: dict | None = None) -> DataFrame:
    """Scan a table or a ``(query) alias``; with ``split=(column, lower, upper, partitions)`` the key range
    is cut into parallel range scans."""
    props = dict(properties or {})
    if split:
        col, lower, upper, n = split
        return spark.read.jdbc(url, table, column=col, lowerBound=lower, upperBound=upper, numPartitions=n,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def key_bounds(df: DataFrame, col: str) -> tuple[int, int]:
    """Smallest and largest value of a key column, for range-split reads."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return int(row["lo"]), int(row["hi"])


def copy_jdbc(spark: SparkSession, source_url: str, source_table: str, target_url: str, target_table: str,
              split_column: str, partitions: int = 8, source_props: dict | None = None,
              target_props: dict | None = None) -> DataFrame:
    """Parallel database-to-database append, range-split on ``split_column``.

    The key bounds come from a one-row aggregate pushed to the source; each
    range is read and appended by its own task.
    """
    quoted = f'"{split_column}"'
    bounds = read_jdbc(spark, source_url, f"(SELECT MIN({quoted}) AS LO, MAX({quoted}) AS HI "
                                          f"FROM {source_table}) B", properties=source_props).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    data = read_jdbc(spark, source_url, source_table, (split_column, lo, hi + 1, partitions), source_props)
    data.write.mode("append").jdbc(target_url, target_table, properties=dict(target_props or {}))
    return read_jdbc(spark, target_url, target_table, (split_column, lo, hi + 1, partitions), target_props)


def read_connector(spark: SparkSession, fmt: str, options: dict, columns: list[str] | None = None,
                   where: str | None = None) -> DataFrame:
    """Scan any data source by format name and options; projection and filter are pushed to it."""
    df = spark.read.format(fmt).options(**options).load()
    if columns:
        df = df.select(*columns)
    if where:
        df = df.where(where)
    return df


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                max_files: int | None = None, partition_by: list[str] | None = None) -> str:
    """Write Parquet, JSON, CSV or text, overwrite or append, optionally capping the file count."""
    out = df.coalesce(max_files) if max_files else df
    w = out.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a result, replacing earlier output, and return what the files now hold."""
    write_files(df, path, fmt, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def write_table(df: DataFrame, name: str, mode: str = "append", path: str | None = None) -> str:
    """Append to, or replace, a catalog table (optionally stored at ``path``)."""
    w = df.write.mode(mode)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return name


def convert_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType | str, sep: str = ",",
                       header: bool = False, partition_by: list[str] | None = None) -> str:
    """Convert a folder tree of delimited text (plain or gzip) to Parquet.

    Text fields are trimmed, and runs of backslashes (each optionally followed by
    ``n`` or ``r``, an escaped line break) become one space.
    """
    df = read_delimited(spark, src, schema, sep, header, recursive=True)
    cleaned = df.select(*[F.trim(F.regexp_replace(F.col(f.name), r"(?:\\[nr]?)++", " ")).alias(f.name)
                          if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    w = cleaned.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(dst)
    return dst


def copy_fields_as_lines(spark: SparkSession, src: str, dst: str, sep: str) -> str:
    """Copy text files with one output line per ``sep``-separated field of each input line."""
    lines = spark.read.text(src)
    lines.select(F.explode(F.split("value", re.escape(sep), -1)).alias("value")).write.mode("overwrite").text(dst)
    return dst
