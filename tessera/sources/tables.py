"""Loading the input tables of a data folder.

Each table is Parquet at ``<data_dir>/<name>.parquet``.  Reads are lazy, so column
pruning and filter pushdown reach the scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Scans with at most this many input partitions may be spread before heavy parsing.
SPREAD_MAX_INPUT_PARTITIONS = 4


def pin_utc(spark: SparkSession) -> None:
    """Times in these tables are UTC instants; every job reads and writes them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Batch scan of one input table.

    With ``spread``, a scan of at most ``SPREAD_MAX_INPUT_PARTITIONS`` input
    partitions (a table stored as a few large row groups) is round-robin
    repartitioned to the default parallelism first, so heavy per-row parsing uses
    every core.  Larger tables split into many partitions already and are never
    shuffled for this.
    The always-true partition-id predicate after the repartition is not
    deterministic, so the optimizer keeps later filters (which hold the parsing)
    above the repartition instead of pushing them back into the scan tasks.
    Tables stored as many files already scan in parallel and are left alone.
    """
    pin_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        n = df.rdd.getNumPartitions()
        if n <= SPREAD_MAX_INPUT_PARTITIONS and n < target:
            df = df.repartition(target).where(F.spark_partition_id() >= 0)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream.

    A file stream watches a folder; the table's files are matched by a glob so
    that new files of the same name pattern (``name*.parquet``) arriving later
    are picked up by the next trigger.  The schema is taken from the batch read.
    """
    schema = read_table(spark, data_dir, name).schema
    pin_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
