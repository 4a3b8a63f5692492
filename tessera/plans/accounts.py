"""Account analytics over JSON-lines transaction batches and a transaction log.

Inputs are ``account_txns`` (file, line_no, line) holding one JSON object per
line, and the ``account_tx`` topic of ``messages`` holding
``id,date,account,amount,description`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import parse_month_day_year
from tessera.operators import windows
from tessera.operators.relational import union_all
from tessera.session import run_folder
from tessera.sources.files import write_and_read
from tessera.sources.json_lines import canonical_keys, parse_json_objects
from tessera.sources.tables import read_table

ACCOUNT_LINE_SCHEMA = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("Account", T.StructType([
        T.StructField("Number", T.StringType()),
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
    ])),
    T.StructField("Date", T.StringType()),
    T.StructField("Amount", T.StringType()),
    T.StructField("Description", T.StringType()),
])

# Text of the CSV header that producers echo onto the log topic.
TRANSACTION_LOG_HEADER = "id,date,account,amount,description"


# Field names of an account line; they match whatever their case in the data.
ACCOUNT_FIELD_NAMES = ["ID", "Account", "Number", "FirstName", "LastName", "Date", "Amount", "Description"]


def parse_account_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: file, line_no, line, parsable and the typed fields.

    Field names are matched without regard to case.
    """
    keyed = lines.withColumn("_keyed", canonical_keys(F.col("line"), ACCOUNT_FIELD_NAMES))
    p = parse_json_objects(keyed, "_keyed", ACCOUNT_LINE_SCHEMA)
    return p.select(
        "file", "line_no", "line", "parsable",
        F.col("j.ID").alias("raw_id"),
        F.col("j.Account").alias("raw_account"),
        F.col("j.Date").alias("raw_date"),
        F.col("j.Amount").alias("raw_amount"),
        F.col("j.Description").alias("raw_description"),
        F.col("j.ID").try_cast("bigint").alias("id"),
        F.col("j.Account.Number").alias("account_number"),
        F.col("j.Account.FirstName").alias("first_name"),
        F.col("j.Account.LastName").alias("last_name"),
        F.col("j.Amount").try_cast("double").alias("amount"),
        F.col("j.Description").alias("description"),
    )


def parsable_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_account_lines(read_table(spark, data_dir, "account_txns", spread=True)).where("parsable")


def quarantined_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that hold no single JSON object: file, line_no and the text."""
    return (parse_account_lines(read_table(spark, data_dir, "account_txns", spread=True))
            .where(~F.col("parsable")).select("file", "line_no", "line"))


def clean_transactions(parsed: DataFrame) -> DataFrame:
    """Drop all-null objects, default the description, drop zero amounts, type the rest.

    The steps run in this order: all five top-level fields null drops the line; a
    null description becomes ``Unknown``; a line stays when its amount is non-zero
    or its description is ``Unknown``.
    """
    raw = ["raw_id", "raw_account", "raw_date", "raw_amount", "raw_description"]
    return (parsed.na.drop(how="all", subset=raw)
            .withColumn("description", F.coalesce("description", F.lit("Unknown")))
            .where(((F.col("amount").isNotNull()) & (F.col("amount") != 0)) | (F.col("description") == "Unknown"))
            .select("file", "line_no", "id", "account_number", "first_name", "last_name", "amount",
                    parse_month_day_year(F.col("raw_date")).alias("date"), "description"))


def clean_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed account transactions; unparsable lines are left out."""
    return clean_transactions(parsable_account_lines(spark, data_dir))


def write_clean_account_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the cleaned table and the quarantine as Parquet, replacing earlier output.

    One scan of the input feeds both outputs: the parse is persisted for the two
    writes and released afterwards.
    """
    parsed = parse_account_lines(read_table(spark, data_dir, "account_txns", spread=True)).persist()
    try:
        clean = clean_transactions(parsed.where("parsable"))
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
        parsed.where(~F.col("parsable")).select("file", "line_no", "line") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    return {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}


def account_order() -> list:
    """Date (nulls first), then id, file and line number: a total order within an account."""
    return [F.col("date").asc_nulls_first(), F.col("id").asc_nulls_first(),
            F.col("file").asc_nulls_first(), F.col("line_no").asc_nulls_first()]


def account_path_choice(spark: SparkSession, data_dir: str) -> int:
    """``hot_key_rows`` for the account window jobs, decided from the raw lines.

    The choice between a plain window and the range-partitioned path needs only
    approximate group sizes, so account numbers are pulled from the raw text
    with a pattern instead of parsing every line's JSON a second time.
    """
    import sys
    raw = read_table(spark, data_dir, "account_txns", spread=True).select(
        F.regexp_extract("line", r'"(?i:number)"\s*:\s*"([^"]*)"', 1).alias("k"))
    biggest = windows.largest_group(raw, ["k"])
    return 0 if biggest > windows.HOT_KEY_ROWS else sys.maxsize


def rolling_transactions(clean: DataFrame, preceding: int = 4, hot_key_rows: int | None = None) -> DataFrame:
    """Mean amount of each cleaned row and up to ``preceding`` earlier rows of its account."""
    out = windows.rolling_average(clean, ["account_number"], account_order(), "amount",
                                  preceding=preceding, out="rolling_average", hot_key_rows=hot_key_rows)
    return out.select("file", "line_no", "account_number", "date", "amount", "description", "rolling_average")


def account_rolling_average(spark: SparkSession, data_dir: str, preceding: int = 4) -> DataFrame:
    return rolling_transactions(clean_account_transactions(spark, data_dir), preceding,
                                account_path_choice(spark, data_dir))


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum, mean and count of cleaned amounts per account, in account order."""
    clean = clean_account_transactions(spark, data_dir)
    out = windows.running_totals(clean, ["account_number"], account_order(), "amount",
                                 hot_key_rows=account_path_choice(spark, data_dir))
    return out.select("file", "line_no", "account_number", "date", "amount",
                      "running_sum", "running_mean", "running_count")


def summarize_accounts(parsed: DataFrame) -> DataFrame:
    """Per-account statistics of parsed lines.

    A plain grouped aggregate: Spark combines partial aggregates per task before
    the shuffle, so an account holding a large share of lines costs one small
    partial row per task, not a hot partition.  The description set is
    de-duplicated in the partial step too.
    """
    return (parsed.groupBy("account_number").agg(
        F.avg("amount").alias("average_transaction"),
        F.sum("amount").alias("total_transactions"),
        F.count("amount").alias("number_of_transactions"),
        F.max("amount").alias("max_transaction"),
        F.min("amount").alias("min_transaction"),
        F.stddev_samp("amount").alias("stddev_amount"),
        F.sort_array(F.collect_set("description")).alias("descriptions"),
    ))


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account statistics over every parsable line, before cleaning."""
    return summarize_accounts(parsable_account_lines(spark, data_dir))


def distinct_holders(parsed: DataFrame) -> DataFrame:
    """Distinct (full name, account number) pairs of parsed lines."""
    full = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull(),
                  F.concat_ws(" ", "first_name", "last_name"))
    return parsed.select(full.alias("full_name"), "account_number").distinct()


def account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_holders(parsable_account_lines(spark, data_dir))


def account_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the account batch once and report the records read back from each of its four outputs.

    The lines are parsed once for all outputs, which replace earlier ones below
    ``out_dir`` (a fresh run folder unless named): cleaned transactions with their
    rolling average and the quarantine as Parquet, holders and summary as JSON.
    """
    out_dir = out_dir or run_folder(spark, "account_batch")
    parsed = parse_account_lines(read_table(spark, data_dir, "account_txns", spread=True)).persist()
    try:
        good = parsed.where("parsable")
        written = {
            "transactions": write_and_read(rolling_transactions(clean_transactions(good)), f"{out_dir}/transactions"),
            "quarantine": write_and_read(parsed.where(~F.col("parsable")).select("file", "line_no", "line"),
                                         f"{out_dir}/quarantine"),
            "holders": write_and_read(distinct_holders(good), f"{out_dir}/holders", "json"),
            "summary": write_and_read(summarize_accounts(good), f"{out_dir}/summary", "json"),
        }
    finally:
        parsed.unpersist()
    return union_all([df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("output"), "records")
                      for name, df in written.items()])


def account_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and calendar month: days from first to last activity, total and count."""
    clean = clean_account_transactions(spark, data_dir).where(F.col("date").isNotNull())
    return (clean.groupBy("account_number", F.trunc("date", "month").alias("month")).agg(
        F.datediff(F.max("date"), F.min("date")).alias("active_span_days"),
        F.sum("amount").alias("total_amount"),
        F.count(F.lit(1)).alias("txn_count")))


def account_transactions_older_than(spark: SparkSession, data_dir: str, as_of: str = "2026-03-31",
                                    older_than: int = 14) -> DataFrame:
    """Cleaned rows dated before ``as_of - older_than`` days; undated rows excluded."""
    clean = clean_account_transactions(spark, data_dir)
    return (clean.where(F.col("date") < F.date_sub(F.lit(as_of).cast("date"), older_than))
            .select("file", "line_no", "id", "account_number", "amount", "date", "description"))


def account_lines_never_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the regular batch files whose exact text never came again in a resend file.

    A left-anti join on the line text: every left row whose text is absent on the
    right stays, repeats included.  Only the resend side's distinct texts are
    shuffled, and AQE splits a skewed text if one dominates.
    """
    lines = read_table(spark, data_dir, "account_txns", spread=True)
    left = lines.where(F.col("file").contains("/batch-"))
    right = lines.where(F.col("file").contains("/resend-")).select("line").distinct()
    return left.join(right, left["line"].eqNullSafe(right["line"]), "left_anti").select("file", "line_no", "line")


def ingest_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the transaction log topic, every record kept with a reject reason or null."""
    from tessera.sources.messages import distinct_records
    recs = distinct_records(read_table(spark, data_dir, "messages", spread=True), "account_tx")
    return parse_transaction_log(recs)


def parse_transaction_log(recs: DataFrame) -> DataFrame:
    """Parse ``id,date,account,amount,description`` values; works on a batch or a stream.

    reason is the first failed check: header echo, field count, id, date, amount.
    """
    fields = F.split(F.col("value"), ",", -1)
    f = [F.get(fields, i) for i in range(5)]
    id_ = F.when(f[0].rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(f[0]).try_cast("bigint"))
    txn_date = parse_month_day_year(f[1])
    amount = F.when(f[3].rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), F.trim(f[3]).try_cast("double"))
    reason = (F.when(F.trim("value") == TRANSACTION_LOG_HEADER, "header")
              .when(F.size(fields) != 5, "field_count")
              .when(id_.isNull(), "bad_id")
              .when(txn_date.isNull(), "bad_date")
              .when(amount.isNull(), "bad_amount"))
    ok = reason.isNull()
    out = recs.select(
        "partition", "offset", "timestamp", F.col("value").alias("line"), reason.alias("reason"),
        id_.alias("id"),
        F.when(ok, txn_date).alias("txn_date"),
        F.when(ok, f[2]).alias("account"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, f[4]).alias("description"))
    return out


def transaction_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_transaction_log(spark, data_dir).drop("timestamp")


def write_transaction_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed log in one pass and return it as stored.

    ``out_dir`` has a folder for each ``outcome``: ``valid`` rows, and ``reject`` rows with id, line and reason.
    """
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("reject").alias("outcome")
    log = transaction_log_table(spark, data_dir).select("*", outcome)
    return write_and_read(log, out_dir, partition_by=["outcome"]).drop("outcome")


def describe_account_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema inferred from every parsable account line, as (path, data_type) rows.

    Inference is Spark's own JSON inference over all parsable lines (staged as
    text in the run folder), so it sees every field any line carries.
    """
    from tessera.operators.nested import describe_schema_of
    from tessera.sources.json_lines import infer_json_schema, strip_trailing_comma
    lines = parse_account_lines(read_table(spark, data_dir, "account_txns", spread=True)).where("parsable")
    texts = lines.select(strip_trailing_comma(F.col("line")).alias("line"))
    schema = infer_json_schema(spark, texts, "line", run_folder(spark, "account_schema") + "/texts")
    return describe_schema_of(spark, schema).select("path", "data_type")
