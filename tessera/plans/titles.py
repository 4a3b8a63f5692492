"""Change records of a key-value title store: replication, current state, nested images, schema growth.

Images are JSON objects whose attributes are type-tagged: ``{"N": text}`` number,
``{"S": text}`` string, ``{"SS": [...]}`` string set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.aggregates import latest_by_key
from tessera.operators.nested import flatten
from tessera.session import path_exists, run_folder
from tessera.sources.keyed import write_keyed_batch
from tessera.sources.tables import read_table


def _tagged(tag: str, dt: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([T.StructField(tag, dt)])


IMAGE_SCHEMA = T.StructType([
    T.StructField("year", _tagged("N")), T.StructField("title", _tagged("S")),
    T.StructField("rating", _tagged("N")), T.StructField("running_time", _tagged("N")),
    T.StructField("actor", _tagged("S")), T.StructField("uploaded", _tagged("S")),
    T.StructField("tags", _tagged("SS", T.ArrayType(T.StringType()))),
])
KEY_SCHEMA = T.StructType([T.StructField("year", _tagged("N")), T.StructField("title", _tagged("S"))])
TITLE_COLUMNS = ["year", "title", "rating", "running_time", "actor", "uploaded"]


def unwrap_attribute_items(image: Column) -> list[Column]:
    """Typed columns from a parsed image struct; an absent attribute gives null."""
    return [image["year"]["N"].try_cast("int").alias("year"),
            image["title"]["S"].alias("title"),
            image["rating"]["N"].try_cast("double").alias("rating"),
            image["running_time"]["N"].try_cast("int").alias("running_time"),
            image["actor"]["S"].alias("actor"),
            image["uploaded"]["S"].try_cast("timestamp").alias("uploaded")]


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records once per event id, with parsed key and images."""
    c = read_table(spark, data_dir, "title_changes", spread=True).dropDuplicates(["event_id"])
    return (c.withColumn("new", F.from_json("new_image", IMAGE_SCHEMA))
            .withColumn("key", F.from_json("keys", KEY_SCHEMA)))


def replicate_title_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed new image of every INSERT record; other events are ignored."""
    c = change_records(spark, data_dir).where(F.col("event_name") == "INSERT")
    return c.select("event_id", *unwrap_attribute_items(F.col("new")))


def write_replicated_inserts(spark: SparkSession, data_dir: str, target: str) -> str:
    """Append the inserts to the target table in change order; an insert the table already holds is not written again."""
    c = change_records(spark, data_dir).where(F.col("event_name") == "INSERT")
    if path_exists(spark, f"{target}/_SUCCESS"):
        c = c.join(spark.read.parquet(target).select("event_id"), "event_id", "left_anti")
    c.select("seq", "event_id", *unwrap_attribute_items(F.col("new"))).orderBy("seq") \
        .drop("seq").write.mode("append").parquet(target)
    return target


def merge_title_batch(changes: DataFrame, target: str, batch_id: int) -> str:
    """Merge a batch of change records into the stored title table, without rewriting what it holds.

    The last record of each key (removals too) goes to a folder of its own, partitioned by year.
    Merging a batch again replaces it, and batches may arrive in any order.
    """
    c = changes.select(F.from_json("keys", KEY_SCHEMA).alias("key"), "seq", "event_name", F.from_json("new_image", IMAGE_SCHEMA).alias("new"))
    c = c.select(F.col("key.year.N").try_cast("int").alias("year"), F.col("key.title.S").alias("title"), "seq", "event_name", "new")
    write_keyed_batch(c, target, ["year", "title"], batch_id, ["seq"], partition_by=["year"])
    return target


def read_title_state(spark: SparkSession, target: str) -> DataFrame:
    """Current titles of the stored table: the image of each key's last record, unless that removed it.

    A filter on ``year`` reads only that year's partitions.
    """
    last = latest_by_key(spark.read.parquet(target), ["year", "title"], ["seq"], ["seq", "event_name", "new"])
    return last.where(F.col("event_name") != "REMOVE").select(
        "year", "title", *unwrap_attribute_items(F.col("new"))[2:], F.col("seq").alias("last_seq"))


def latest_title_state(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the change records into the title table at ``target`` (a fresh one unless named) and return its titles."""
    changes = read_table(spark, data_dir, "title_changes", spread=True)
    return read_title_state(spark, merge_title_batch(changes, target or run_folder(spark, "title_table"), batch_id))


def title_key_range_query(spark: SparkSession, data_dir: str, year: int = 1995, prefix: str = "S",
                          target: str | None = None) -> DataFrame:
    """Current titles with partition key ``year`` and a title starting with ``prefix`` (case-sensitive).

    They are looked up in the title table at ``target``; without one, it is built from the change records first.
    """
    titles = read_title_state(spark, target) if target else latest_title_state(spark, data_dir)
    return titles.where((F.col("year") == year) & F.col("title").startswith(prefix))


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_records(spark, data_dir).where(F.col("new_image").isNotNull())


def flatten_title_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images flattened: each tagged attribute becomes ``attribute_tag``, the string set becomes rows."""
    flat = flatten(images(spark, data_dir).select("event_id", "seq", "new.*"))
    return flat.select("event_id", "seq", "actor_S", "rating_N", "running_time_N", "tags_SS", "title_S",
                       "uploaded_S", "year_N")


def explode_title_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag with its position from 0; an image without tags gives one null row."""
    i = images(spark, data_dir)
    return i.select("event_id", F.posexplode_outer("new.tags.SS").alias("pos", "tag")) \
        .withColumn("pos", F.col("pos").cast("int"))


def explode_image_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per attribute of each image: its name, type tag and value (a set joined by commas)."""
    i = images(spark, data_dir)
    attrs = i.select("event_id", F.explode(F.from_json("new_image", "map<string,string>")).alias("attribute", "obj"))
    tagged = attrs.select("event_id", "attribute",
                          F.explode(F.from_json("obj", "map<string,string>")).alias("type_tag", "raw"))
    value = F.when(F.col("type_tag") == "SS", F.array_join(F.from_json("raw", "array<string>"), ",")) \
        .otherwise(F.col("raw"))
    return tagged.select("event_id", "attribute", "type_tag", value.alias("value"))


def append_evolving_titles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append a batch that brings a new column: the table gains the column first, then rows append by name."""
    target = target or run_folder(spark, "titles_table")
    ins = change_records(spark, data_dir).where(F.col("event_name") == "INSERT")
    has_tags = F.col("new.tags.SS").isNotNull()
    base = ins.where(~has_tags).select("event_id", *unwrap_attribute_items(F.col("new")))
    incoming = ins.where(has_tags).select("event_id", *unwrap_attribute_items(F.col("new")),
                                          F.col("new.tags.SS").alias("tags"))
    name = f"titles_{uuid.uuid4().hex[:12]}"
    base.write.mode("overwrite").parquet(target)
    spark.catalog.createTable(name, path=target, source="parquet")
    return append_evolving(spark, incoming, name)


def append_evolving(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """Add the batch's new columns to a catalog table, then append the batch by column name."""
    current = spark.table(table)
    have = {c.lower() for c in current.columns}
    new_cols = [f for f in batch.schema.fields if f.name.lower() not in have]
    if new_cols:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
    schema = spark.table(table).schema
    cols = [F.col(f.name) if f.name.lower() in {c.lower() for c in batch.columns}
            else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    batch.select(*cols).write.mode("append").insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)
