"""Card transactions: enrichment, keyed fraud tables, profiles, rule metrics and message formats.

Inputs are ``card_txns`` (labelled history), ``card_holders`` (one row per card)
and the ``card_tx`` topic of ``messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.functions.dates import age_in_years, date_and_time
from tessera.functions.geo import haversine_km
from tessera.operators import aggregates, windows
from tessera.sources.files import read_delimited_export
from tessera.sources.keyed import upsert_by_key, write_keyed_batch
from tessera.sources.messages import decoded_card_messages, offset_range, typed_card_messages, distinct_records
from tessera.sources.tables import read_table

AS_OF = "2026-04-01"
SCORED_KEY = ["cc_num", "trans_time"]
ENRICHED_COLUMNS = ["cc_num", "trans_time", "trans_num", "category", "merchant", "amt", "merch_lat",
                    "merch_long", "distance", "age", "is_fraud"]

CARD_HOLDER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("cc_num", "first", "last", "gender", "street", "city", "state", "zip")]
    + [T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType()),
       T.StructField("job", T.StringType()), T.StructField("dob", T.TimestampType())])


def card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_holders")


def import_card_holder_files(spark: SparkSession, path: str, target: str, batch_id: int = 0) -> DataFrame:
    """Load comma-separated customer files into the customer table keyed on ``cc_num``; returns its content.

    Each file begins with a header line.  Loading a batch again replaces it.
    """
    rows = read_delimited_export(spark, path, CARD_HOLDER_SCHEMA)
    return upsert_by_key(spark, rows, target, ["cc_num"], batch_id).select(*CARD_HOLDER_SCHEMA.names)


def enrich(tx: DataFrame, holders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Inner join on card with age and home-to-merchant distance (km, 2 decimals, half-up).

    Works on a batch or a stream of transactions; ``tx`` needs cc_num, a
    ``trans_time`` timestamp, merch_lat and merch_long.  Unknown cards drop out.
    """
    h = holders.select(F.col("cc_num").alias("_h_cc"), F.col("lat").alias("_h_lat"),
                       F.col("long").alias("_h_long"), F.col("dob").alias("_h_dob"))
    j = tx.join(h, tx["cc_num"] == h["_h_cc"], "inner")
    return (j.withColumn("age", age_in_years("_h_dob", as_of))
            .withColumn("distance", F.round(haversine_km("_h_lat", "_h_long", "merch_lat", "merch_long"), 2))
            .drop("_h_cc", "_h_lat", "_h_long", "_h_dob"))


def enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined history row (no key collapse) with trans_time as a timestamp."""
    tx = read_table(spark, data_dir, "card_txns").withColumn("trans_time", date_and_time("trans_date", "trans_time"))
    return enrich(tx, card_holders(spark, data_dir)).select(*ENRICHED_COLUMNS)


def enrich_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed content of the enriched history: one row per (cc_num, trans_time), greatest trans_num wins."""
    e = enriched_history(spark, data_dir)
    return aggregates.latest_by_key(e, SCORED_KEY, ["trans_num"], ENRICHED_COLUMNS[2:]).select(*ENRICHED_COLUMNS)


def load_fraud_tables(spark: SparkSession, data_dir: str, target: str, batch_id: int = 0) -> DataFrame:
    """Load fraud and other rows into the tables ``fraud`` and ``non_fraud``, keyed together; returns the rows loaded.

    Both are partitions (column ``table``) of ``target``, written in one pass; a rerun replaces rows by key.
    """
    table = F.when(F.col("is_fraud") == 1.0, "fraud").otherwise("non_fraud").alias("table")
    rows = enriched_history(spark, data_dir).select("*", table)
    path = write_keyed_batch(rows, target, SCORED_KEY, batch_id, ["trans_num"], partition_by=["table"])
    return spark.read.schema(rows.schema).parquet(path)


def card_time_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per category in 30-day buckets aligned to the epoch, shifted by 15 minutes."""
    tx = read_table(spark, data_dir, "card_txns").withColumn("ts", date_and_time("trans_date", "trans_time"))
    return aggregates.time_bucket_counts(tx, "ts", "category", "30 days", "15 minutes") \
        .select("bucket_start", "bucket_end", "category", "txn_count")


def count_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.count_distinct_values(read_table(spark, data_dir, "card_txns"), "merchant",
                                            "distinct_merchants")


def first_amount_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-folded, trimmed merchant name: the earliest transaction's number and amount."""
    tx = read_table(spark, data_dir, "card_txns").where(F.col("merchant").isNotNull())
    tx = tx.withColumn("merchant_key", F.lower(F.trim("merchant")))
    first = aggregates.first_by_key(tx, ["merchant_key"], ["unix_time", "trans_num"], ["trans_num", "amt"])
    return first.select("merchant_key", F.col("trans_num").alias("first_trans_num"), F.col("amt").alias("first_amt"))


def card_top_amounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest transactions by amount (ties by trans_num), ranked from 1.

    ``orderBy().limit()`` plans a per-task top-k followed by a merge of at most
    ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    tx = read_table(spark, data_dir, "card_txns")
    top = tx.orderBy(F.col("amt").desc(), F.col("trans_num").asc()).limit(k) \
        .select("trans_num", "cc_num", "amt")
    w = Window.orderBy(F.col("amt").desc(), F.col("trans_num").asc())
    return top.select(F.row_number().over(w).alias("rank"), "trans_num", "cc_num", "amt")


def amount_band(amt) -> F.Column:
    """The first matching band: refund, small, medium, large, very_large."""
    a = F.col(amt) if isinstance(amt, str) else amt
    return (F.when(a < 0, "refund").when(a < 20, "small").when(a < 200, "medium")
            .when(a < 1000, "large").otherwise("very_large"))


def classify_card_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_table(spark, data_dir, "card_txns")
    return tx.groupBy(amount_band("amt").alias("band")).agg(F.count(F.lit(1)).alias("txn_count"))


def fraud_losses_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and amounts of fraud per spending category and hour of the day; transactions sent twice count once."""
    tx = read_table(spark, data_dir, "card_txns").select("trans_num", "category", "trans_time", "is_fraud", "amt").dropDuplicates(["trans_num"])
    hour = F.when(F.col("trans_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), F.substring("trans_time", 1, 2).cast("int"))
    m = aggregates.grouped_metrics(tx, ["category", hour.alias("hour")], F.when(F.col("is_fraud") == 1, F.col("amt")))
    return m.select("category", "hour", F.col("rows").alias("transactions"), F.col("count").alias("fraud_transactions"),
                    F.coalesce("sum", F.lit(0.0)).alias("fraud_amount"), F.col("max").alias("largest_fraud"),
                    F.col("min").alias("smallest_fraud"), F.col("mean").alias("mean_fraud"), (F.col("count") / F.col("rows")).alias("fraud_share"))


def card_cumulative_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, the mean amount over all rows at or before each row's time (ties share a value)."""
    tx = read_table(spark, data_dir, "card_txns").select("cc_num", "trans_num", "unix_time", "amt")
    return windows.cumulative_average(tx, ["cc_num"], "unix_time", "amt", "cumulative_avg") \
        .select("cc_num", "trans_num", "unix_time", "amt", "cumulative_avg")


def card_txn_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each transaction within its card by time, then transaction number."""
    tx = read_table(spark, data_dir, "card_txns").select("cc_num", "trans_num", "unix_time")
    return windows.number_rows(tx, ["cc_num"], [F.col("unix_time").asc(), F.col("trans_num").asc()], "position") \
        .select("cc_num", "trans_num", "unix_time", "position")


def capitalize_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.functions.strings import capitalize_words
    h = card_holders(spark, data_dir)
    return h.select("cc_num", "job", capitalize_words("job").alias("job_title"))


def publish_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per history row: key cc_num, value the row as JSON with null members left out."""
    tx = read_table(spark, data_dir, "card_txns")
    return tx.select(F.col("cc_num").alias("key"), F.to_json(F.struct(*tx.columns)).alias("value"))


def write_messages(messages: DataFrame, target: str) -> str:
    """Write (key, value) messages to a folder as JSON lines; a broker sink takes the same frame."""
    messages.write.mode("overwrite").json(target)
    return target


def card_messages_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value items keyed ``cc_num:trans_time`` with every non-null field as a string attribute."""
    from tessera.sources.messages import CARD_MESSAGE_FIELDS
    d = decoded_card_messages(read_table(spark, data_dir, "messages", spread=True))
    payloads = d.select(*CARD_MESSAGE_FIELDS).distinct() \
        .where(F.col("cc_num").isNotNull() & F.col("trans_time").isNotNull())
    attrs = F.map_filter(F.create_map(*[x for f in CARD_MESSAGE_FIELDS for x in (F.lit(f), F.col(f))]),
                         lambda k, v: v.isNotNull())
    return payloads.select(F.concat_ws(":", "cc_num", "trans_time").alias("item_key"), attrs.alias("attributes"))


def replay_offset_range(spark: SparkSession, data_dir: str, start: int = 100, length: int = 500) -> DataFrame:
    """Records of the card topic in [first + start, first + start + length) of each partition."""
    recs = distinct_records(read_table(spark, data_dir, "messages", spread=True), "card_tx")
    return offset_range(recs, start, length).select("partition", "offset", "timestamp", "key", "value")


def align_card_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded card messages cast to the history's types; values that do not convert become null."""
    d = typed_card_messages(decoded_card_messages(read_table(spark, data_dir, "messages", spread=True)))
    return d.select("partition", "offset", "cc_num", "first", "last", "trans_num", "trans_time", "category",
                    "merchant", "amt", "merch_lat", "merch_long")


def fraud_rule_confusion_stats(spark: SparkSession, data_dir: str, threshold: float = 250.0) -> DataFrame:
    """Confusion counts and rates of the rule ``amt > threshold`` against is_fraud."""
    from tessera.ml.metrics import confusion_stats
    tx = read_table(spark, data_dir, "card_txns")
    scored = tx.select((F.col("amt") > threshold).cast("double").alias("prediction"), F.col("is_fraud").alias("label"))
    return confusion_stats(scored, "prediction", "label")


def fraud_amount_threshold_metrics(spark: SparkSession, data_dir: str, step: float = 50.0,
                                   top: float = 1500.0, beta: float = 0.5) -> DataFrame:
    from tessera.ml.metrics import threshold_metrics
    tx = read_table(spark, data_dir, "card_txns")
    return threshold_metrics(tx, "amt", "is_fraud", step, top, beta)


def fraud_amount_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    from tessera.ml.metrics import auc_by_ranks
    tx = read_table(spark, data_dir, "card_txns")
    return auc_by_ranks(tx, "amt", "is_fraud")


def index_card_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category index by frequency (most frequent 0, ties by name) with row counts.

    The counted table has one row per category, a catalogue-sized set, so it is
    ranked in one partition.
    """
    tx = read_table(spark, data_dir, "card_txns")
    counts = tx.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.select("category", (F.row_number().over(w) - 1).cast("int").alias("index"), "rows")


def fraud_feature_selection(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    from tessera.ml.metrics import chi_square_by_feature
    tx = read_table(spark, data_dir, "card_txns")
    feats = {
        "category": F.col("category"),
        "hour": F.substring("trans_time", 1, 2).cast("int").cast("string"),
        "weekday": F.dayofweek(F.to_date("trans_date")).cast("string"),
        "merchant": F.col("merchant"),
    }
    return chi_square_by_feature(tx, feats, "is_fraud", keep)


MESSAGE_TARGET_SCHEMA = T.StructType([
    T.StructField("cc_num", T.StringType()), T.StructField("trans_time", T.TimestampType()),
    T.StructField("trans_num", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("merchant", T.StringType()), T.StructField("amt", T.DoubleType()),
    T.StructField("merch_lat", T.DoubleType()), T.StructField("merch_long", T.DoubleType()),
    T.StructField("distance", T.DoubleType()), T.StructField("age", T.IntegerType()),
    T.StructField("is_fraud", T.DoubleType()),
])


def card_message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that differ between the schema inferred from card messages and the scored table."""
    from tessera.operators.nested import schema_drift, describe_schema_of
    from tessera.session import run_folder
    from tessera.sources.json_lines import infer_json_schema
    from tessera.sources.messages import decode_json_values, CARD_MESSAGE_SCHEMA
    recs = distinct_records(read_table(spark, data_dir, "messages", spread=True), "card_tx")
    objs = decode_json_values(recs, CARD_MESSAGE_SCHEMA)
    inferred = infer_json_schema(spark, objs, "value", run_folder(spark, "card_message_schema") + "/texts")
    return schema_drift(describe_schema_of(spark, inferred), describe_schema_of(spark, MESSAGE_TARGET_SCHEMA))


def load_partition_with_audit(spark: SparkSession, data_dir: str, business_date: str = "2026-03-16",
                              target: str | None = None) -> DataFrame:
    """Load one business date of history into a date-partitioned table and return the audit row."""
    from tessera.plans.loads import load_partition
    from tessera.session import run_folder
    src = read_table(spark, data_dir, "card_txns")
    return load_partition(spark, src, "trans_date", business_date, target or run_folder(spark, "card_load"))


def card_holders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card holders with placeholder job texts (``?``, ``NULL``) turned into null."""
    from tessera.operators.relational import replace_sentinels
    return replace_sentinels(card_holders(spark, data_dir), ["job"])
