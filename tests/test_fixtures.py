"""Small inputs built in the tests, with the odd rows each job must handle."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T
from tessera.functions.strings import capitalize_words, html_escape, title_case_words
from tessera.plans import accounts, market
from tessera.plans.market import parse_fix

SOH = "\u0001"


def _feed(spark, lines):
    return spark.createDataFrame([("mkt/2026-03-02/feed-000-09.txt", i, l) for i, l in enumerate(lines)],
                                 "file string, line_no long, line string")


def _quote(selector, a=("10.5", "10.7"), b=("", ""), c=("", ""), n=38, symbol="QQ", vt="093000001"):
    f = [""] * n
    f[0], f[1], f[4], f[5], f[15] = "1017", "77", vt, symbol, selector
    for (i, j), (x, y) in (((9, 11), a), ((25, 37), b), ((24, 30), c)):
        if j < n:
            f[i], f[j] = x, y
    if not f[n - 1]:
        f[n - 1] = "0"  # the last field is filled, so trailing empty fields do not shorten the line
    return "|".join(f)


def test_market_routing_and_last_message(spark):
    # Made-up feed lines: a halt and its copy, quotes under each selector, truncated lines of each type.
    halt = "1013|1|N|1|093000000|ABC|T1|H|093000000|Halt: news, pending \\\\ see"
    lines = [halt, halt, "1013|2|N|1|0930", "1041|3|N|1|093100000|ABC|10.0|12.0|A|093100000",
             "1041|3|N|1|0931", _quote("A", symbol="QA"), _quote("B", b=("", "20.5"), symbol="QB"),
             _quote("C", c=("30.1", ""), symbol="QC"), _quote("Z", symbol="QZ"), _quote("A", n=25, symbol="Q25"),
             "1017|9|N|1|093000009|SHORT|||", "1003|x", "1017|9|N|1|093000009|SHORT|1|2|3|4|5|6|7|8|9|10|11"]
    df = _feed(spark, lines)
    counts = {r["msgtype"]: (r["accepted"], r["rejected"]) for r in market.route_counts(df).collect()}
    assert counts == {"1013": (2, 1), "1041": (1, 1), "1017": (5, 2)}
    h = market.halts(df).collect()
    assert len(h) == 1 and h[0]["message"] == "Halt: news, pending \\\\ see" and h[0]["created_by"] == "ETL_HALTS"
    q = {r["symbol"]: (r["bid"], r["offer"]) for r in market.best_quotes(df).collect()}
    assert q["QA"] == (10.5, 10.7)
    assert q["QB"] == (10.5, 20.5)
    assert q["QC"] == (30.1, 10.7)
    assert q["QZ"] == (None, None)
    assert q["Q25"] == (10.5, 10.7)
    b = market.price_bands(df).collect()
    assert [(r["limitdown"], r["limitup"], r["indicator"]) for r in b] == [("10.0", "12.0", "A")]


def test_market_last_line_wins_per_key(spark):
    first = "1041|3|N|1|093100000|ABC|10.0|12.0|A|093100000"
    later = "1041|3|N|1|093100000|ABC|11.0|13.0|B|093100000"
    df = spark.createDataFrame([("mkt/2026-03-02/feed-000-09.txt", 0, first),
                                ("mkt/2026-03-02/feed-001-10.txt", 0, later)], "file string, line_no long, line string")
    assert [r["limitdown"] for r in market.price_bands(df).collect()] == ["11.0"]


def test_fix_messages(spark):
    def msg(*pairs):
        return "".join(f"{t}={v}{SOH}" for t, v in pairs)
    # Made-up FIX messages: a good order, a repeated symbol tag, a bad quantity, a missing tag, an execution.
    rows = [(0, 1, msg(("8", "FIX.4.2"), ("35", "D"), ("11", "O1"), ("55", "AAA"), ("60", "1000"), ("38", "100"))),
            (0, 2, msg(("35", "D"), ("11", "O2"), ("55", "AAA"), ("55", "BBB"), ("60", "1001"), ("38", "200"))),
            (0, 3, msg(("35", "D"), ("11", "O3"), ("55", "CCC"), ("60", "1002"), ("38", "1O0"))),
            (0, 4, msg(("35", "8"), ("11", "O4"), ("60", "1003"))),
            (0, 5, msg(("35", "8"), ("11", "O5"), ("55", "DDD"), ("56", "X"), ("60", "1004"), ("6", "12.5"),
                       ("151", "0"), ("14", "300")))]
    recs = spark.createDataFrame(rows, "partition int, offset long, value string")
    out = {r["offset"]: r for r in parse_fix(recs).collect()}
    assert out[1]["reject"] is None and out[1]["orderqty"] == 100 and out[1]["transacttime"] == 1000
    assert out[2]["stocksymbol"] == "BBB"
    assert out[3]["reject"] == "bad 38"
    assert out[4]["reject"] == "missing 55"
    assert out[5]["avgpx"] == 12.5 and out[5]["orderqty"] is None and out[5]["cumqty"] == 300


def test_account_cleaning_rules(spark):
    # Made-up account lines covering each cleaning rule.
    def line(i, num, amount, desc='"Books"', date='"3/7/2026"'):
        d = "null" if desc is None else desc
        return (f'{{"ID":{i},"Account":{{"Number":"{num}","FirstName":"Ana","LastName":"Alby"}},'
                f'"Date":{date},"Amount":{amount},"Description":{d}}},')
    lines = [line(1, "A", "10.0"), line(2, "A", "0.0"), line(3, "A", "5.0", None), line(4, "A", "0.0", None),
             '{"ID":5,"Account":{"Number":"B","Fir', '{}', '{"ID":null,"Account":null,"Date":null,"Amount":null}',
             line(6, "C", "4000.0", date='"03/07/2026"'), line(7, "C", "1.0", date='"2026-03-07"'),
             line(8, "D", "2.5", '"Unknown"'), '{"ID":9} trailing']
    df = spark.createDataFrame([("f/2026-03-07/batch-000.json", i, l) for i, l in enumerate(lines)],
                               "file string, line_no long, line string")
    parsed = accounts.parse_account_lines(df)
    bad = {r["line_no"] for r in parsed.where(~F.col("parsable")).collect()}
    assert bad == {4, 10}
    clean = {r["id"]: r for r in accounts.clean_transactions(parsed.where("parsable")).collect()}
    assert set(clean) == {1, 3, 4, 6, 7, 8}
    assert clean[3]["description"] == "Unknown" and clean[4]["amount"] == 0.0
    assert str(clean[6]["date"]) == "2026-03-07" and clean[7]["date"] is None


def test_transaction_log_reasons(spark):
    # Made-up log records: a header echo, a short line, a comma inside the amount, a bad id, a bad date.
    vals = ["id,date,account,amount,description", "1,3/2/2026,AC1,5.0", "2,3/2/2026,AC1,12,50 EUR,Parking",
            "x3,3/2/2026,AC1,5.0,Gym", "4,2026-03-02,AC1,5.0,Gym", "5,3/2/2026,AC1,abc,Gym", "6,3/2/2026,AC1,-7.5,Gym"]
    recs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(vals)],
                                 "partition int, offset long, timestamp timestamp, value string")
    out = {r["offset"]: r for r in accounts.parse_transaction_log(recs).collect()}
    assert [out[i]["reason"] for i in range(7)] == ["header", "field_count", "field_count", "bad_id", "bad_date",
                                                    "bad_amount", None]
    assert out[2]["id"] == 2 and out[6]["amount"] == -7.5 and out[5]["account"] is None


def test_string_helpers(spark):
    df = spark.createDataFrame([("engineer, civil",), ("civil eNGINEER",), (None,), ("two  spaces",)], "s string")
    got = [r[0] for r in df.select(capitalize_words("s")).collect()]
    assert got == ["Engineer, Civil", "Civil ENGINEER", None, "Two  Spaces"]
    t = [r[0] for r in spark.createDataFrame([("  aNA alby ",), ("   ",), (None,)], "s string")
         .select(title_case_words("s")).collect()]
    assert t == ["Ana Alby", None, None]
    e = spark.createDataFrame([("a<b & \"c\"",)], "s string").select(html_escape("s")).first()[0]
    assert e == "a&lt;b &amp; &quot;c&quot;"


def test_account_fields_match_any_case(spark):
    # Made-up lines whose field names use other spellings.
    lines = ['{"id":7,"account":{"number":"X1","FIRSTNAME":"Bo","lastName":"Ek"},"DATE":"3/7/2026","amount":5.5,'
             '"description":"Gym"},', '{"ID":8,"Account":{"Number":"X2"},"Amount":1.0,"Description":"a \\"id\\": b"}']
    df = spark.createDataFrame([("f/2026-03-07/batch-000.json", i, l) for i, l in enumerate(lines)],
                               "file string, line_no long, line string")
    rows = {r["id"]: r for r in accounts.parse_account_lines(df).where("parsable").collect()}
    assert rows[7]["account_number"] == "X1" and rows[7]["first_name"] == "Bo" and rows[7]["amount"] == 5.5
    assert rows[8]["description"] == 'a "id": b'
