"""Saved intermediate tables, and connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder


def short_batches(docs: DataFrame, rows: int = 1000, size: str = "4m") -> DataFrame:
    """Hand Python at most ``rows`` texts of ``docs`` and about ``size`` bytes at a time, since texts can be long.

    A text longer than ``size`` arrives whole, in a batch of its own.  Returns ``docs``.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
    return docs


def set_apart(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``df``, and all others in one struct ``row``, so that no name of theirs clashes with new ones."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(F.struct(*others or [F.lit(None).alias("none")]).alias("row"), *used)


def put_back(columns: list[str], *used: str) -> list[Column]:
    """The original ``columns`` of a table that was ``set_apart``, in their order."""
    return [F.col(c) if c in used else F.col("row").getField(c).alias(c) for c in columns]


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another node; root is its component's smallest node.

    ``edges`` has columns a and b of one orderable type.  Alternates the large-star and small-star
    steps: each node's larger (then smaller) neighbours are tied to its smallest neighbour, until
    nothing changes.  Neighbours are reduced to their minimum before any join, so a node with very
    many edges is never gathered in one place.
    """
    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "components")
    state = None
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        current = saved(small, "components")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
