"""Jobs that keep their results as files: each writes its outputs and its rejects, then returns the result.

Outputs go below ``out_dir``, by default a fresh run folder on shared storage.
Running a job again with the same folder replaces what it wrote there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import accounts, cards, holdings, market, titles
from tessera.session import run_folder
from tessera.sources.files import export_delimited, read_delimited_export, write_and_read, write_files


def clean_account_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned transactions and the quarantine of unparsable lines, as Parquet."""
    paths = accounts.write_clean_account_transactions(spark, data_dir, out_dir or run_folder(spark, "transactions"))
    return spark.read.parquet(paths["clean"])


def account_rolling_average(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_and_read(accounts.account_rolling_average(spark, data_dir),
                          f"{out_dir or run_folder(spark, 'rolling_average')}/transactions")


def account_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_and_read(accounts.account_summary(spark, data_dir),
                          f"{out_dir or run_folder(spark, 'account_summary')}/summary", "json")


def account_holders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_and_read(accounts.account_holders(spark, data_dir),
                          f"{out_dir or run_folder(spark, 'account_holders')}/holders", "json")


def transaction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every log record with its reject reason or null; valid rows and rejects are written apart."""
    return accounts.write_transaction_log(spark, data_dir, out_dir or run_folder(spark, "transaction_log"))


def _exported(df: DataFrame, folder: str) -> DataFrame:
    return read_delimited_export(df.sparkSession, export_delimited(df, folder), df.schema)


def market_halts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(market.market_halts(spark, data_dir), f"{out_dir or run_folder(spark, 'market')}/halts")


def market_price_bands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(market.market_price_bands(spark, data_dir), f"{out_dir or run_folder(spark, 'market')}/price_bands")


def market_best_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _exported(market.market_best_quotes(spark, data_dir), f"{out_dir or run_folder(spark, 'market')}/quotes")


def route_market_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line counts per message type; rejected lines are written with file, line number and type."""
    write_files(market.rejected_feed_lines(spark, data_dir), f"{out_dir or run_folder(spark, 'market')}/rejects")
    return market.route_market_feed(spark, data_dir)


def fix_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed order events; rejected messages are written with the tag at fault."""
    write_files(market.fix_rejects(spark, data_dir), f"{out_dir or run_folder(spark, 'fix_orders')}/rejects")
    return market.ingest_fix_orders(spark, data_dir)


def feed_fields_as_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    market.write_fields_as_text(spark, data_dir, f"{out_dir or run_folder(spark, 'feed_fields')}/fields")
    return market.feed_fields_as_lines(spark, data_dir)


def feed_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    target = f"{out_dir or run_folder(spark, 'feed')}/lines"
    return spark.read.parquet(market.write_feed_parquet(spark, data_dir, target)) \
        .select("trd_date", "file", "line_no", "clean_line")


def enrich_card_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched history by card and time; fraud and other rows are loaded into two keyed tables."""
    return cards.load_fraud_tables(spark, data_dir, out_dir or run_folder(spark, "card_history")).select(*cards.ENRICHED_COLUMNS)


def publish_card_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    messages = cards.publish_card_history(spark, data_dir)
    target = cards.write_messages(messages, f"{out_dir or run_folder(spark, 'card_messages')}/messages")
    return spark.read.schema(messages.schema).json(target)


def replicate_title_inserts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The title table after appending the inserts it does not hold yet."""
    target = f"{out_dir or run_folder(spark, 'titles')}/inserts"
    return spark.read.parquet(titles.write_replicated_inserts(spark, data_dir, target))


def net_worth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net worth per owner; holdings that do not convert are written with the reason."""
    write_files(holdings.rejected_holdings(spark, data_dir), f"{out_dir or run_folder(spark, 'net_worth')}/rejects")
    return holdings.net_worth(spark, data_dir)


def reports_by_recipient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One report per recipient; holdings with a blank recipient are written apart."""
    write_files(holdings.blank_recipient_rows(spark, data_dir), f"{out_dir or run_folder(spark, 'reports')}/blank")
    return holdings.reports_by_recipient(spark, data_dir)
