"""Market-data feeds: routing, halts, price bands, best quotes, FIX orders and feed conversions.

Feed lines are ``|``-separated; fields are counted from 0 (f0 type, f1 time
index, f4 vendor time, f5 symbol).  Every step is a column expression or a
grouped aggregate, so the feed is scanned once per job and never leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import latest_by_key
from tessera.operators.relational import union_all
from tessera.operators.windows import fill_forward
from tessera.session import run_folder
from tessera.sources.files import export_delimited, read_delimited_export, write_files
from tessera.sources.tables import read_table

# Message types and the fewest fields each needs to be accepted.
MIN_FIELDS = {"1013": 6, "1041": 6, "1017": 25}
# Load tags written on each market table.
CREATED_BY = {"1013": "ETL_HALTS", "1041": "ETL_LULD", "1017": "ETL_NBBO"}
SOH = "\u0001"


def field(parts: Column, i: int) -> Column:
    """Field ``i`` of a split line; a field past the end reads as empty text."""
    return F.coalesce(F.get(parts, i), F.lit(""))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add parts, field count (trailing empty fields not counted), type, accepted flag and trade date."""
    parts = F.split(F.col("line"), r"\|", -1)
    # Fields are separators + 1; each trailing separator adds an empty field that does not count.
    separators = F.length("line") - F.length(F.replace(F.col("line"), F.lit("|"), F.lit("")))
    trailing = F.length(F.col("line")) - F.length(F.rtrim(F.col("line"), F.lit("|")))
    n_fields = F.greatest(separators + 1 - trailing, F.lit(1))
    f0 = F.substring_index(F.col("line"), "|", 1)
    msgtype = F.when(f0.contains("1013"), "1013").when(f0.contains("1041"), "1041").when(f0.contains("1017"), "1017")
    need = F.when(msgtype == "1017", 25).otherwise(6)
    return (lines.withColumn("parts", parts).withColumn("n_fields", n_fields).withColumn("msgtype", msgtype)
            .withColumn("accepted", n_fields >= need)
            .withColumn("trd_date", F.to_date(F.regexp_extract("file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))))


def route_counts(lines: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per message type; other types are ignored."""
    p = parse_feed(lines).where(F.col("msgtype").isNotNull())
    return p.groupBy("msgtype").agg(F.count_if("accepted").alias("accepted"),
                                    F.count_if(~F.col("accepted")).alias("rejected"))


def route_market_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_counts(read_table(spark, data_dir, "market_feed", spread=True))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a known type with too few fields: file, line_no and type."""
    p = parse_feed(read_table(spark, data_dir, "market_feed", spread=True))
    return p.where(F.col("msgtype").isNotNull() & ~F.col("accepted")).select("file", "line_no", "msgtype")


def _last_per_key(lines: DataFrame, msgtype: str, fields: dict[str, Column]) -> DataFrame:
    """The last accepted line of a type per (trade date, symbol, vendor time), by file then line number."""
    p = parse_feed(lines)
    p = p.where((F.col("msgtype") == msgtype) & F.col("accepted"))
    # Only the output fields travel through the shuffle, not the whole split line.
    p = p.select("trd_date", field(F.col("parts"), 5).alias("symbol"), field(F.col("parts"), 4).alias("vendortime"),
                 "file", "line_no", *[c.alias(n) for n, c in fields.items()])
    last = latest_by_key(p, ["trd_date", "symbol", "vendortime"], ["file", "line_no"], list(fields))
    return last.select("trd_date", "symbol", "vendortime", F.lit(msgtype).alias("msgtype"), *fields,
                       F.lit(CREATED_BY[msgtype]).alias("created_by"),
                       F.current_timestamp().alias("created_date"))


def halts(lines: DataFrame) -> DataFrame:
    """Trading halts (type 1013): reason, status, update time and message per key."""
    parts = F.col("parts")
    return _last_per_key(lines, "1013", {
        "reasoncode": field(parts, 6), "statuscode": field(parts, 7),
        "updatetime": field(parts, 8), "message": field(parts, 9)})


def market_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    return halts(read_table(spark, data_dir, "market_feed", spread=True))


def price_bands(lines: DataFrame) -> DataFrame:
    """Limit-up/limit-down bands (type 1041): limits, indicator and effective time per key."""
    parts = F.col("parts")
    return _last_per_key(lines, "1041", {
        "limitdown": field(parts, 6), "limitup": field(parts, 7),
        "indicator": field(parts, 8), "effectivetime": field(parts, 9)})


def _price(text: Column) -> Column:
    return F.when(text != "", text.try_cast("double"))


def market_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bands(read_table(spark, data_dir, "market_feed", spread=True))


def best_quotes(lines: DataFrame) -> DataFrame:
    """Bid and offer chosen by the selector f15; under B or C an empty side falls back to A's field."""
    parts = F.col("parts")
    sel = field(parts, 15)
    a_bid, a_offer = field(parts, 9), field(parts, 11)

    def pick(b_i: int, c_i: int, a_f: Column) -> Column:
        b_f, c_f = field(parts, b_i), field(parts, c_i)
        text = (F.when(sel == "A", a_f)
                .when(sel == "B", F.when(b_f == "", a_f).otherwise(b_f))
                .when(sel == "C", F.when(c_f == "", a_f).otherwise(c_f)))
        return _price(text)

    return _last_per_key(lines, "1017", {
        "timeindex": field(parts, 1), "selector": sel,
        "bid": pick(25, 24, a_bid), "offer": pick(37, 30, a_offer)})


def market_best_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_quotes(read_table(spark, data_dir, "market_feed", spread=True))


def exported_feed(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Export halts, price bands and quotes as delimited text per trade date; returns what the files hold, by type.

    Each call covers all trade dates of ``lines`` and replaces the earlier exports.
    """
    spark = lines.sparkSession
    out = {}
    for msgtype, (name, job) in EXPORTS.items():
        rows = job(lines)
        export_delimited(rows, f"{out_dir}/{name}", partition_by=["trd_date"])
        out[msgtype] = read_delimited_export(spark, f"{out_dir}/{name}", rows.schema)
    return out


# Folder and job of each exported message type.
EXPORTS = {"1013": ("halts", halts), "1041": ("price_bands", price_bands), "1017": ("quotes", best_quotes)}


def market_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole feed batch and account for every line of a known type.

    Writes the three exports and the rejected lines below ``out_dir`` (a fresh run
    folder unless named).  Per trade date and type: accepted and rejected lines,
    accepted lines superseded by a later one of the same symbol and vendor time,
    and the records read back from the export.
    """
    out_dir = out_dir or run_folder(spark, "market_batch")
    lines = read_table(spark, data_dir, "market_feed", spread=True)
    write_files(rejected_feed_lines(spark, data_dir), f"{out_dir}/rejects")
    exports = exported_feed(lines, out_dir)
    known = parse_feed(lines).where(F.col("msgtype").isNotNull())
    per_key = known.groupBy("trd_date", "msgtype", field(F.col("parts"), 5).alias("symbol"),
                            field(F.col("parts"), 4).alias("vendortime")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    counts = per_key.groupBy("trd_date", "msgtype").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"),
        F.sum(F.greatest(F.col("accepted") - 1, F.lit(0))).alias("superseded"))
    exported = union_all([df.groupBy("trd_date").agg(F.count(F.lit(1)).alias("exported"))
                          .select(F.col("trd_date").alias("_date"), F.lit(t).alias("_type"), "exported")
                          for t, df in exports.items()])
    on = counts["trd_date"].eqNullSafe(exported["_date"]) & (counts["msgtype"] == exported["_type"])
    return counts.join(exported, on, "left").select(
        "trd_date", "msgtype", "accepted", "rejected", "superseded",
        F.coalesce("exported", F.lit(0)).alias("exported"))


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))


def quotes_against_bands(lines: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Each quote beside the price band in force for its symbol, and whether it lies outside.

    Quotes and bands form one sequence per trade date and symbol, ordered by time;
    every quote takes the last band before it.  A band in force since the quote's
    own time counts, and of several such bands the one with the latest vendor time.
    """
    parts = F.col("parts")
    quotes = _last_per_key(lines, "1017", {"bid": _decimal(field(parts, 9)), "offer": _decimal(field(parts, 11))})
    bands = price_bands(lines).select(
        "trd_date", "symbol", "vendortime", "effectivetime",
        F.struct(_decimal(F.col("limitdown")).alias("down"), _decimal(F.col("limitup")).alias("up")).alias("band"))
    bands = bands.where(F.col("effectivetime").rlike(r"^[0-9]{9}\z")
                        & F.col("band.down").isNotNull() & F.col("band.up").isNotNull())
    events = union_all([
        bands.withColumn("is_quote", F.lit(False)).withColumnRenamed("effectivetime", "time"),
        quotes.select("trd_date", "symbol", "vendortime", "bid", "offer", F.col("vendortime").alias("time"),
                      F.lit(True).alias("is_quote"))], allow_missing=True)
    order = [F.col("time").asc(), F.col("is_quote").asc(), F.col("vendortime").asc()]
    filled = fill_forward(events, ["trd_date", "symbol"], order, "band", hot_key_rows)
    outside = F.coalesce(F.col("bid") < F.col("band.down"), F.lit(False)) \
        | F.coalesce(F.col("offer") > F.col("band.up"), F.lit(False))
    return filled.where("is_quote").select(
        "trd_date", "symbol", "vendortime", "bid", "offer", F.col("band.down").alias("limit_down"),
        F.col("band.up").alias("limit_up"), F.when(F.col("band").isNotNull(), outside).alias("outside"))


def check_quotes_against_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes_against_bands(read_table(spark, data_dir, "market_feed", spread=True))


# FIX tags: the required ones and the integer-valued ones.
FIX_REQUIRED = ["55", "60", "11", "35"]


def fix_tags(value: Column) -> Column:
    """The (tag, value) pairs of a FIX message; pairs end with byte 0x01."""
    pairs = F.filter(F.split(value, SOH, -1), lambda p: p != "")
    return F.transform(pairs, lambda p: F.struct(F.substring_index(p, "=", 1).alias("tag"),
                                                 F.substr(p, F.instr(p, "=") + 1).alias("val")))


def tag_value(tags: Column, tag: str) -> Column:
    """The last value given for ``tag`` (tags compare whole), or null."""
    return F.try_element_at(F.filter(tags, lambda t: t["tag"] == tag), F.lit(-1))["val"]


def _integer(text: Column, kind: str = "bigint") -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))


def parse_fix(records: DataFrame) -> DataFrame:
    """Typed FIX fields plus ``reject`` (the first missing or bad required tag, else null)."""
    tags = fix_tags(F.col("value"))
    t = records.withColumn("_tags", tags)
    v = {tag: tag_value(F.col("_tags"), tag) for tag in ["55", "60", "11", "35", "38", "151", "14", "6"]}
    is_order = v["35"] == "D"
    reject = (F.when(v["55"].isNull(), "missing 55").when(v["60"].isNull(), "missing 60")
              .when(_integer(v["60"]).isNull(), "bad 60").when(v["11"].isNull(), "missing 11")
              .when(v["35"].isNull(), "missing 35")
              .when(is_order & v["38"].isNull(), "missing 38")
              .when(is_order & _integer(v["38"], "int").isNull(), "bad 38"))
    return t.select(
        "partition", "offset", "value", reject.alias("reject"),
        v["55"].alias("stocksymbol"), _integer(v["60"]).alias("transacttime"), v["11"].alias("clordid"),
        v["35"].alias("msgtype"), F.when(is_order, _integer(v["38"], "int")).alias("orderqty"),
        _integer(v["151"], "int").alias("leavesqty"), _integer(v["14"], "int").alias("cumqty"),
        F.when(v["6"].rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), v["6"].try_cast("double")).alias("avgpx"))


FIX_COLUMNS = ["stocksymbol", "transacttime", "clordid", "msgtype", "orderqty", "leavesqty", "cumqty", "avgpx"]


def ingest_fix_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed order events from FIX messages, stamped with the load time in epoch ms."""
    recs = read_table(spark, data_dir, "messages", spread=True).where(F.col("topic") == "fix")
    p = parse_fix(recs).where(F.col("reject").isNull())
    return p.select(*FIX_COLUMNS).distinct().withColumn("lastupdated", F.unix_millis(F.current_timestamp()))


def orders_during_halts(orders: DataFrame, halts: DataFrame, hot_key_rows: int | None = None) -> DataFrame:
    """Each order beside the halt message in force for its symbol, and whether trading was halted.

    That is the last message of the order's day (UTC) at or before its moment.  Orders and messages form one
    sequence per day and symbol, so neither side is searched for every row of the other.
    """
    day_and_time = F.timestamp_millis("transacttime")
    in_force = halts.where(F.col("vendortime").rlike(r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]{3}\z")).select(
        F.col("trd_date").cast("date").alias("day"), "symbol", F.col("vendortime").alias("time"), F.lit(False).alias("is_order"),
        F.struct("vendortime", "reasoncode", "statuscode").alias("halt"))
    sent = orders.select(F.to_date(day_and_time).alias("day"), F.col("stocksymbol").alias("symbol"),
                         F.date_format(day_and_time, "HHmmssSSS").alias("time"), F.lit(True).alias("is_order"),
                         "clordid", "transacttime", "orderqty")
    events = union_all([in_force, sent], allow_missing=True)
    filled = fill_forward(events, ["day", "symbol"], [F.col("time").asc(), F.col("is_order").asc()], "halt", hot_key_rows)
    halted = F.when(F.col("halt").isNotNull(), ~F.col("halt.statuscode").eqNullSafe("T"))
    return filled.where("is_order").select("clordid", "symbol", "transacttime", "orderqty", F.col("halt.vendortime").alias("halt_time"),
                                           "halt.reasoncode", "halt.statuscode", halted.alias("halted"))


def flag_orders_during_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders sent while trading in their symbol was halted, among all orders."""
    return orders_during_halts(ingest_fix_orders(spark, data_dir).where("msgtype = 'D'"), market_halts(spark, data_dir))


def fix_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """FIX records that miss a required tag or carry a bad number: partition, offset, value, reject."""
    recs = read_table(spark, data_dir, "messages", spread=True).where(F.col("topic") == "fix")
    return parse_fix(recs).where(F.col("reject").isNotNull()).select("partition", "offset", "value", "reject")


def feed_fields_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field of every feed line, empty and trailing empty fields included."""
    lines = read_table(spark, data_dir, "market_feed", spread=True)
    return lines.select("file", "line_no", F.posexplode(F.split("line", r"\|", -1)).alias("position", "field")) \
        .withColumn("position", F.col("position").cast("int"))


def write_fields_as_text(spark: SparkSession, data_dir: str, target: str) -> str:
    """Copy the feed as text files with one output line per field."""
    feed_fields_as_lines(spark, data_dir).select("field").write.mode("overwrite").text(target)
    return target


def clean_feed_line(line: Column) -> Column:
    """Runs of backslashes (each optionally followed by n or r) become one space; then spaces are trimmed."""
    return F.trim(F.regexp_replace(line, r"(?:\\[nr]?)++", " "))


def feed_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "market_feed", spread=True)
    return lines.select(F.to_date(F.regexp_extract("file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)).alias("trd_date"),
                        "file", "line_no", clean_feed_line(F.col("line")).alias("clean_line"))


def write_feed_parquet(spark: SparkSession, data_dir: str, target: str) -> str:
    """Write the cleaned feed as Parquet partitioned by trade date."""
    feed_to_parquet(spark, data_dir).write.mode("overwrite").partitionBy("trd_date").parquet(target)
    return target
