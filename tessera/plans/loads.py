"""Partitioned loads with statistics and an audit trail."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitioned_table(spark: SparkSession, columns: DataFrame, partition_col: str, target: str) -> str:
    """Name of the catalog table over the folder ``target``; it is created if it does not exist yet."""
    name = f"load_{hashlib.sha256(target.encode()).hexdigest()[:16]}"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    location = target.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    return name


def load_partition(spark: SparkSession, source: DataFrame, partition_col: str, business_date: str,
                   target: str, audit_target: str | None = None) -> DataFrame:
    """Replace one date partition of a Parquet table, analyse that partition and append an audit row.

    The date's own folder is overwritten, also when the source no longer has rows for
    it.  Other dates are neither read nor changed, and a rerun gives the same table.
    Returns the audit row: business_date, source_rows, target_rows, status.
    """
    selected = source.where(F.col(partition_col) == business_date).drop(partition_col)
    folder = f"{target}/{partition_col}={business_date}"
    selected.write.mode("overwrite").parquet(folder)
    name = partitioned_table(spark, source, partition_col, target)
    partition = f"PARTITION (`{partition_col}` = '{business_date}')"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition}")
    spark.sql(f"ANALYZE TABLE {name} {partition} COMPUTE STATISTICS")
    selected_rows, stored = selected.count(), spark.read.schema(selected.schema).parquet(folder).count()
    audit = spark.createDataFrame([(business_date, selected_rows, stored, "OK" if stored == selected_rows else "MISMATCH")],
                                  "business_date string, source_rows long, target_rows long, status string") \
        .withColumn("business_date", F.col("business_date").cast("date"))
    audit.write.mode("append").parquet(audit_target or f"{target}_audit")
    return audit
