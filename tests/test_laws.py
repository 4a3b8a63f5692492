"""Laws for jobs whose output SQL cannot state exactly: round trips, invariants and quality bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.ml import regression
from tessera.ml.metrics import regression_metrics
from tessera.plans import accounts, cards, houses
from tessera.plans.loads import load_partition
from tessera.sources.tables import read_table


def test_published_messages_round_trip(spark, sf_mid):
    tx = read_table(spark, sf_mid, "card_txns")
    msgs = cards.publish_card_history(spark, sf_mid)
    back = msgs.select(F.from_json("value", tx.schema).alias("r")).select("r.*")
    assert back.exceptAll(tx).count() == 0 and tx.exceptAll(back).count() == 0
    assert msgs.where(F.col("key") != F.get_json_object("value", "$.cc_num")).count() == 0


def test_card_items_leave_out_nulls(spark, sf_mid):
    items = cards.card_messages_to_items(spark, sf_mid)
    assert items.where(F.exists(F.map_values("attributes"), lambda v: v.isNull())).count() == 0
    bad_key = items.where(F.col("item_key") != F.concat_ws(":", F.col("attributes")["cc_num"],
                                                          F.col("attributes")["trans_time"]))
    assert bad_key.count() == 0


def test_card_message_schema_drift(spark, sf_mid):
    rows = {r["column"]: r for r in cards.card_message_schema_drift(spark, sf_mid).collect()}
    assert rows["first"]["status"] == "added" and rows["last"]["status"] == "added"
    for c in ("distance", "age", "is_fraud"):
        assert rows[c]["status"] == "missing" and rows[c]["incoming_type"] is None
    for c in ("trans_time", "amt", "merch_lat", "merch_long"):
        assert rows[c]["status"] == "type_changed" and rows[c]["incoming_type"] == "string"
    assert "cc_num" not in rows


def test_load_partition_replaces_only_its_date(spark, sf_mid, scratch):
    tx = read_table(spark, sf_mid, "card_txns")
    target = os.path.join(scratch, "cards")
    load_partition(spark, tx, "trans_date", "2026-03-15", target).collect()
    first = load_partition(spark, tx, "trans_date", "2026-03-16", target).first()
    again = load_partition(spark, tx, "trans_date", "2026-03-16", target).first()
    assert first["status"] == "OK" and again["status"] == "OK"
    assert first["source_rows"] == again["target_rows"] == tx.where("trans_date = '2026-03-16'").count()
    kept = spark.read.parquet(target).where("trans_date = '2026-03-15'").count()
    assert kept == tx.where("trans_date = '2026-03-15'").count()


def test_describe_account_schema(spark, sf_mid):
    got = {r["path"]: r["data_type"] for r in accounts.describe_account_schema(spark, sf_mid).collect()}
    assert got["ID"] == "bigint" and got["Amount"] == "double" and got["Date"] == "string"
    assert got["Account"].startswith("struct<") and got["Account.Number"] == "string"
    assert {"Account.FirstName", "Account.LastName", "Description"} <= set(got)


def test_split_is_repeatable_and_proportional(spark):
    df = spark.range(20000).select((F.col("id") % 7000).alias("a"), (F.col("id") % 13).alias("b"))
    s1 = houses.split_column(df)
    s2 = houses.split_column(df.repartition(3))
    share = s1.where("split = 'test'").count() / 20000
    assert abs(share - 0.2) <= 0.01
    assert s1.exceptAll(s2).count() == 0
    assert s1.groupBy("a", "b").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("fn,bound", [(regression.house_price_linear, 0.6), (regression.house_price_tree, 0.5),
                                      (regression.house_price_boosted, 0.6)])
def test_house_models_quality(spark, sf_mid, fn, bound):
    assert regression_metrics(fn(spark, sf_mid), "prediction", "price").first()["r2"] >= bound


def test_movie_factorisation_quality(spark, sf_mid):
    from tessera.ml import recommend
    out = recommend.movie_als_rmse(spark, sf_mid).first()
    assert out["test_rows"] > 0 and out["rmse"] <= 1.0
    recs = recommend.recommend_movies(spark, sf_mid)
    users = recommend.cleaned_ratings(spark, sf_mid).groupBy(F.col("user_id").alias("rater")).agg(F.avg("rating").alias("m"))
    per_user = recs.groupBy("user_id").agg(F.countDistinct("movie_id").alias("n"))
    assert per_user.where("n = 3").count() >= 0.9 * per_user.count()
    top = recs.where("rank = 1").join(users, recs["user_id"] == users["rater"])
    assert top.agg(F.avg("score")).first()[0] >= top.agg(F.avg(F.col("m") - 0.5)).first()[0]


def test_implicit_preferences_rank_distinct_movies(spark, sf_mid):
    from tessera.ml import recommend
    out = recommend.implicit_movie_preferences(spark, sf_mid).persist()
    users = read_table(spark, sf_mid, "movie_ratings").select("user_id").distinct().count()
    per_user = out.groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"), F.sum("rank").alias("ranks"))
    assert per_user.where("n = 3 AND ranks = 6").count() == users
    assert out.alias("a").join(out.alias("b"), "user_id").where("a.rank < b.rank AND a.preference < b.preference").isEmpty()


def test_distinct_card_export_holds_each_payload_once(spark, sf_mid):
    from tessera.sources.messages import CARD_MESSAGE_FIELDS, decoded_card_messages
    from tessera.streaming.messages import stream_distinct_card_export
    want = decoded_card_messages(read_table(spark, sf_mid, "messages")).where(F.col("amt").try_cast("double") > 0)
    want = want.select(*CARD_MESSAGE_FIELDS).distinct()
    got = stream_distinct_card_export(spark, sf_mid)
    assert got.count() == want.count() > 0
    assert {(r["trans_num"], r["amt"]) for r in got.collect()} == {(r["trans_num"], r["amt"]) for r in want.collect()}
