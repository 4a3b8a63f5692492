"""Broker records (topic, partition, offset, timestamp, key, value) stored as a table.

The same functions work on a live stream of records, since they are column
expressions over the envelope.  A record stored twice keeps its (topic,
partition, offset), so de-duplication is by that triple.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.json_lines import ONE_OBJECT, single_value

# Fields of a card transaction message, in the order producers send them.
CARD_MESSAGE_FIELDS = ["cc_num", "first", "last", "trans_num", "trans_time", "category",
                       "merchant", "amt", "merch_lat", "merch_long"]
CARD_MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CARD_MESSAGE_FIELDS])
CORRUPT = "_corrupt_record"


def records_of(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def distinct_records(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset); stored copies are identical, so any one is kept."""
    df = records_of(messages, topic) if topic else messages
    return df.dropDuplicates(["topic", "partition", "offset"])


def decode_json_values(records: DataFrame, schema: T.StructType, out: str = "m") -> DataFrame:
    """Parse ``value`` as one JSON object into ``out``; rows whose value is not one object are dropped.

    Header echoes and truncated payloads fail the object check or the parser and
    are skipped rather than failing the job.
    """
    sch = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.col("value"), sch, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return (records.withColumn(out, parsed)
            .where(F.col("value").rlike(ONE_OBJECT) & single_value(F.col("value")) & F.col(f"{out}.{CORRUPT}").isNull()))


def decoded_card_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Card transaction messages as text fields plus partition, offset and broker time."""
    recs = distinct_records(messages, "card_tx") if dedupe else records_of(messages, "card_tx")
    d = decode_json_values(recs, CARD_MESSAGE_SCHEMA)
    return d.select("partition", "offset", "timestamp", "key", *[F.col(f"m.{f}").alias(f) for f in CARD_MESSAGE_FIELDS])


def typed_card_messages(decoded: DataFrame) -> DataFrame:
    """Numbers sent as text become doubles, the time a UTC timestamp; bad values become null."""
    return decoded.withColumns({
        "trans_time": F.try_to_timestamp(F.col("trans_time"), F.lit("yyyy-MM-dd HH:mm:ss")),
        "amt": F.col("amt").try_cast("double"),
        "merch_lat": F.col("merch_lat").try_cast("double"),
        "merch_long": F.col("merch_long").try_cast("double"),
    })


def offset_range(records: DataFrame, start_after_first: int, length: int) -> DataFrame:
    """Records whose offset lies in [F + start, F + start + length) of their partition, F its first offset.

    The first offset per partition is a tiny aggregate (one row per broker
    partition), broadcast back to the records after a size check.
    """
    from tessera.operators.joins import bounded_broadcast
    firsts = records.groupBy("partition").agg(F.min("offset").alias("_first"))
    r = records.join(bounded_broadcast(firsts, 100_000), "partition")
    return r.where((F.col("offset") >= F.col("_first") + start_after_first)
                   & (F.col("offset") < F.col("_first") + start_after_first + length)).drop("_first")
