"""Relational helpers and the user-function surface on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.udf import apply_function, register_pandas_function, tokenize_corpus
from tessera.operators import relational as R
from tessera.plans.market import orders_during_halts
from tessera.sources.json_lines import json_responses_to_table


def test_casts_nulls_and_sentinels(spark):
    df = spark.createDataFrame([("1", "2.5", "?"), ("x", None, "NULL"), (None, "3", " Pilot ")],
                               "a string, b string, job string")
    c = R.cast_columns(df, {"a": "int", "b": "double"})
    assert [r["a"] for r in c.collect()] == [1, None, None]
    s = R.replace_sentinels(df, ["job"])
    assert [r["job"] for r in s.collect()] == [None, None, " Pilot "]
    f = R.fill_nulls(c, {"a": 0, "b": -1.0})
    assert [(r["a"], r["b"]) for r in f.collect()] == [(1, 2.5), (0, -1.0), (0, 3.0)]
    assert R.drop_null_rows(c, "any", ["a", "b"]).count() == 1
    assert R.drop_null_rows(c, "all", ["a", "b"]).count() == 2


def test_split_classify_and_sql(spark):
    df = spark.createDataFrame([("1,ana,3.5",), ("2,bo",), ("x,cy,1",)], "line string")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    out = R.split_to_columns(df, "line", ",", schema).collect()
    assert [(r["id"], r["name"], r["score"]) for r in out] == [(1, "ana", 3.5), (2, "bo", None), (None, "cy", 1.0)]
    labelled = spark.range(5).select(R.classify([(F.col("id") < 2, "low"), (F.col("id") < 4, "mid")], "high")
                                     .alias("band"))
    assert [r[0] for r in labelled.collect()] == ["low", "low", "mid", "mid", "high"]
    res = R.run_sql(spark, "SELECT count(*) AS n FROM t WHERE id >= :lo", {"t": spark.range(10)}, {"lo": 7})
    assert res.first()["n"] == 3


def test_subtract_keeps_left_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r[0] for r in R.subtract_rows(left, right).collect()) == [1, 1, 3]


def test_registered_pandas_function_from_sql(spark):
    register_pandas_function(spark, "twice", lambda s: s * 2, "long")
    assert spark.sql("SELECT twice(id) AS x FROM range(3)").collect()[2]["x"] == 4
    assert apply_function(spark.range(2), "twice", ["id"], "y").collect()[1]["y"] == 2


def test_caller_tokenizer(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "x")], "doc_id long, text string")
    out = tokenize_corpus(docs, "doc_id", "text", str.split, lambda toks: [t.upper() for t in toks])
    assert [(r["doc_id"], r["position"], r["token"], r["tag"]) for r in out.orderBy("doc_id", "position").collect()] \
        == [(1, 0, "a", "A"), (1, 1, "b", "B"), (1, 2, "c", "C"), (3, 0, "x", "X")]


def test_json_responses(spark):
    # Made-up response bodies with nested pages of records; one spans lines, one isn't JSON.
    bodies = spark.createDataFrame([('{"page":1,\n "items":[{"id":1, "a`b":"2020-01-01"}]}',), ('{"page":2,"items":[],"extra":"x","none":null}',),
                                    ('{"page":3,"items":[{"id":"OBJECT<VOID>"}], "VOID": 1.5}',)], "body string")
    t = json_responses_to_table(bodies, "body")
    assert {f.name: f.dataType.simpleString() for f in t.schema} == {
        "page": "bigint", "items": "array<struct<a`b:string,id:string>>", "extra": "string", "none": "string", "VOID": t.schema["VOID"].dataType.simpleString()}
    assert sorted(r["page"] for r in t.collect()) == [1, 2, 3]
    assert t.where("page = 1").first()["items"][0]["a`b"] == "2020-01-01"


def test_orders_during_halts(spark):
    # Made-up halts of one symbol over two days; the second order of day 2 comes before any message.
    halts = spark.createDataFrame([("2026-03-02", "A", "100000000", "H", "X"), ("2026-03-02", "A", "110000000", "", "T"),
                                   ("2026-03-02", "A", "999999999", "", "X"), ("2026-03-02", "a", "090000000", "", "X")],
                                  "trd_date string, symbol string, vendortime string, reasoncode string, statuscode string")
    day = 1772409600000
    times = {"before": 9.5, "at": 10, "during": 10.5, "after": 11.5, "next day": 34.5}
    orders = spark.createDataFrame([(c, "A", day + int(h * 3_600_000), 1) for c, h in times.items()],
                                   "clordid string, stocksymbol string, transacttime long, orderqty int")
    for hot in (None, 0):
        got = {r["clordid"]: (r["halt_time"], r["halted"]) for r in orders_during_halts(orders, halts, hot).collect()}
        assert got == {"before": (None, None), "at": ("100000000", True), "during": ("100000000", True), "after": ("110000000", False), "next day": (None, None)}
