"""Jobs that write files: results as from the plain job, and a second run that adds no copies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.windows import fill_forward
from tessera.plans import accounts, cards, houses, market, movies, outputs, titles
from tessera.plans.sql import load
from tessera.sources.files import export_delimited
from tests.oracle import assert_same

# Output job, the plain job it stores, and the folder whose records are counted as well.
STORED = {
    "clean": (outputs.clean_account_transactions, accounts.clean_account_transactions, "clean"),
    "rolling": (outputs.account_rolling_average, accounts.account_rolling_average, "transactions"),
    "summary": (outputs.account_summary, accounts.account_summary, "summary"),
    "holders": (outputs.account_holders, accounts.account_holders, "holders"),
    "halts": (outputs.market_halts, market.market_halts, None),
    "price_bands": (outputs.market_price_bands, market.market_price_bands, None),
    "quotes": (outputs.market_best_quotes, market.market_best_quotes, None),
    "feed": (outputs.feed_to_parquet, market.feed_to_parquet, "lines"),
    "fields": (outputs.feed_fields_as_lines, market.feed_fields_as_lines, "fields"),
    "messages": (outputs.publish_card_history, cards.publish_card_history, "messages"),
    "inserts": (outputs.replicate_title_inserts, titles.replicate_title_inserts, "inserts"),
}


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _lines(spark, folder):
    return spark.read.text(folder) if not folder.endswith(("clean", "transactions", "lines", "inserts")) \
        else spark.read.parquet(folder)


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_result_survives_a_rerun(spark, sf_small, scratch, name):
    job, plain, folder = STORED[name]
    job(spark, sf_small, scratch)
    got, want = job(spark, sf_small, scratch), plain(spark, sf_small)
    assert got.columns == want.columns
    got, want = [d.drop("created_date").select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c)
                                                for c, t in d.drop("created_date").dtypes]) for d in (got, want)]
    assert _same(got, want)
    if folder:
        assert _lines(spark, f"{scratch}/{folder}").count() == want.count() > 0


def test_transaction_log_and_fraud_tables(spark, sf_small, scratch):
    log = outputs.transaction_log(spark, sf_small, f"{scratch}/log")
    stored = spark.read.parquet(f"{scratch}/log")
    written = [stored.where(F.col("outcome") == part).count() for part in ("valid", "reject")]
    assert written == [log.where("reason IS NULL").count(), log.where("reason IS NOT NULL").count()]
    for _ in range(2):
        history = outputs.enrich_card_history(spark, sf_small, f"{scratch}/cards")
    tables = spark.read.parquet(f"{scratch}/cards")
    assert tables.where("(table = 'fraud') <> (is_fraud = 1)").isEmpty()
    assert tables.count() == history.count() > 0 and _same(history, cards.enrich_card_history(spark, sf_small))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [
    ("account_batch_run", accounts.account_batch_run), ("market_batch_run", market.market_batch_run),
    ("check_quotes_against_bands", market.check_quotes_against_bands)
    ])
def test_matches_sql(spark, data_root, folder, name, job):
    assert assert_same(job(spark, f"{data_root}/{folder}"), load(name), f"{data_root}/{folder}") > 0


def test_ratings_keep_both_records(spark, sf_small):
    pairs = movies.pair_ratings_with_movies(spark, sf_small)
    ratings = spark.read.parquet(f"{sf_small}/movie_ratings.parquet")
    catalogue = spark.read.parquet(f"{sf_small}/movies.parquet")
    assert pairs.where("rating.movie_id <> movie.movie_id OR rating IS NULL OR movie IS NULL").isEmpty()
    assert _same(pairs.select("rating.*"), ratings.join(catalogue, "movie_id", "left_semi").select(*ratings.columns))


def test_fill_forward_over_ranges(spark):
    rows = [(k, t, t * 10 if t % 7 == 3 else None) for k in ("a", None) for t in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    plain, ranged = [fill_forward(df, ["k"], [F.col("t").asc()], "v", hot) for hot in (None, 0)]
    assert _same(plain, ranged)
    assert plain.where("t < 3 AND v IS NOT NULL OR t >= 3 AND v <> 10 * (t - (t - 3) % 7)").isEmpty()


def test_customer_import_keeps_texts(spark, scratch):
    # Made-up customers with texts that are awkward in delimited files.
    dob = dt.datetime(1980, 1, 2, 3, 4, 5, 678901)
    texts = ['a,"b"', "back\\slash\\", "two\nlines", "carriage\rreturn\r\n", " spaces ", "", None, "?", "NULL", "\\N", '"']
    rows = [(f"00{i}", t, t, "F", t, "x", "y", "01234", 0.1 + 0.2, -1e-7, t, dob) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, cards.CARD_HOLDER_SCHEMA)
    files = export_delimited(df.repartition(3), f"{scratch}/files")
    for _ in range(2):
        table = cards.import_card_holder_files(spark, files, f"{scratch}/customers")
    assert _same(table, df)


def test_house_records_drop_headers_and_incomplete_lines(spark, scratch):
    header = ";".join(houses.HOUSE_SCHEMA.names)
    good = '7;" 2014 ";1.5E6;3;2.25;1;2;1.0;0;0;3;7;1;0;1990;0;"00098";47.5;-122.2;5;6'
    bad = [good.replace("2.25", ""), good + ";1", good.replace("1990", "old")]
    spark.createDataFrame([(x,) for x in [header, good, good, *bad]], "value string").write.text(f"{scratch}/houses")
    out = houses.load_house_records(spark, f"{scratch}/houses").collect()
    assert [(r["id"], r["date"], r["price"], r["zipcode"]) for r in out] == [(7, " 2014 ", 1.5e6, "00098")] * 2
