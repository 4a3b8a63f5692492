"""Late records, lines with more than one JSON object, long escape runs, literal separators, emptied dates, large ids."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.ml.recommend import numbered_users
from tessera.operators.relational import split_to_columns
from tessera.plans.loads import load_partition
from tessera.plans.market import clean_feed_line
from tessera.sources.json_lines import parse_json_objects
from tessera.sources.tables import read_table
from tessera.streaming.messages import dedupe_records, price_gain
from tessera.streaming.runner import run_append


def test_files_out_of_time_order_lose_no_record(spark, sf_small, scratch):
    quotes = read_table(spark, sf_small, "messages").where("topic = 'quotes'")
    days = F.ntile(3).over(Window.orderBy("timestamp"))
    parts = quotes.withColumn("part", days).persist()
    for i, part in enumerate((3, 1, 2)):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/in/messages{i}.parquet")
    schema = quotes.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/messages*.parquet")
    run_append(price_gain(dedupe_records(stream, "quotes")), f"{scratch}/out", f"{scratch}/checkpoint")
    expected = quotes.select("partition", "offset").distinct().count()
    assert spark.read.parquet(f"{scratch}/out").count() == expected


def test_a_line_holds_one_object(spark):
    lines = ['{"a":1}', '{"a":1},', '{"a":1}{"a":2}', '{"a":1} x }', '{"a":1},{"a":2}', "{}"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    ok = parse_json_objects(df, "line", T.StructType([T.StructField("a", T.LongType())])).select("parsable").collect()
    assert [r[0] for r in ok] == [True, True, False, False, False, True]


def test_long_escape_runs_become_one_space(spark):
    df = spark.createDataFrame([("a" + "\\n\\" * 50_000 + "b",)], "line string")
    assert df.select(clean_feed_line(F.col("line"))).first()[0] == "a b"


def test_separators_are_literal(spark):
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])
    assert split_to_columns(spark.createDataFrame([("ab|12",)], "v string"), "v", "|", schema).first() == ("ab", 12)


def test_an_emptied_date_is_emptied(spark, scratch):
    rows = spark.createDataFrame([(1, "2026-03-01"), (2, "2026-03-02")], "v long, day string")
    for day in ("2026-03-01", "2026-03-02"):
        load_partition(spark, rows, "day", day, f"{scratch}/t")
    audit = load_partition(spark, rows.where("v = 2"), "day", "2026-03-01", f"{scratch}/t").first()
    assert (audit.source_rows, audit.target_rows, audit.status) == (0, 0, "OK")
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_every_user_gets_a_small_number(spark):
    ids = [5, 2**31 + 7, -3, 2**62, None, 5]
    found = numbered_users(spark.createDataFrame([(i,) for i in ids], "user_id long")).collect()
    assert {r.user_id for r in found} == {5, 2**31 + 7, -3, 2**62} and {r.user for r in found} == set(range(4))
