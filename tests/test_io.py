"""Readers, writers and small relational helpers on data built in the tests."""

from __future__ import annotations

import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import relational as R
from tessera.operators.aggregates import grouped_metrics
from tessera.sources.archives import read_zip_lines
from tessera.sources.files import (read_connector, read_libsvm, read_text_records, write_files, write_table)
from tessera.sources.json_lines import parse_json_objects, read_json, split_corrupt_records
from tessera.sources.storage import open_input
from tessera.sources.workbooks import export_workbooks, read_workbooks


def test_text_records_drop_headers_and_bad_rows(spark, scratch):
    path = os.path.join(scratch, "items.txt")
    with open(path, "w") as fh:
        fh.write('id,name,price\n1,"pen",2.5\n2,cup\n3,"mug",x\n4,"lamp",10\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("price", T.DoubleType())])
    rows = sorted((r["id"], r["name"], r["price"]) for r in read_text_records(spark, path, ",", schema).collect())
    assert rows == [(1, "pen", 2.5), (4, "lamp", 10.0)]


def test_libsvm_and_connector(spark, scratch):
    path = os.path.join(scratch, "data.libsvm")
    with open(path, "w") as fh:
        fh.write("1 1:0.5 3:2.0\n0 2:1.0\n")
    df = read_libsvm(spark, path, num_features=3)
    assert df.count() == 2 and df.first()["features"].size == 3
    pq = os.path.join(scratch, "pq")
    spark.range(10).write.parquet(pq)
    got = read_connector(spark, "parquet", {"path": pq}, ["id"], "id >= 7")
    assert sorted(r[0] for r in got.collect()) == [7, 8, 9]


def test_file_writers_and_tables(spark, scratch):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    out = write_files(df, os.path.join(scratch, "j"), "json", max_files=2)
    assert len([f for f in os.listdir(out) if f.endswith(".json")]) <= 2
    write_files(df.limit(10), os.path.join(scratch, "j"), "json", mode="append")
    assert spark.read.json(out).count() == 110
    name = "io_test_table"
    write_table(df, name, "overwrite", os.path.join(scratch, "t"))
    write_table(df, name, "append")
    assert spark.table(name).count() == 200


def test_json_reading_and_quarantine(spark, scratch):
    path = os.path.join(scratch, "doc.json")
    with open(path, "w") as fh:
        fh.write('{"a": 1,\n "b": {"c": "x"}}')
    assert read_json(spark, path, multi_line=True).first()["b"]["c"] == "x"
    # Made-up lines: one good object, one truncated, one array.
    lines = spark.createDataFrame([('{"a":1}',), ('{"a":',), ("[1]",)], "line string")
    ok, bad = split_corrupt_records(parse_json_objects(lines, "line", T.StructType([T.StructField("a", T.StringType())])))
    assert ok.count() == 1 and bad.count() == 2


def test_sort_topk_count_union(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (1, "z")], "n int, s string")
    assert [r["s"] for r in R.sort_rows(df, [F.col("n").desc(), "s"]).collect()] == ["c", "b", "a", "z"]
    assert [r["s"] for r in R.top_k(df, [F.col("n").asc(), F.col("s").desc()], 2).collect()] == ["z", "a"]
    assert {r["n"]: r["count"] for r in R.count_by(df, ["n"]).collect()} == {1: 2, 2: 1, 3: 1}
    u = R.union_all([df, df.select("s", "n"), df.select("n")], allow_missing=True)
    assert u.count() == 12 and u.where("s is null").count() == 4


def test_one_workbook_per_group(spark, scratch):
    """Large groups continue on further sheets; made-up names with awkward characters come back."""
    names = [None, "", "a b", "a_b", "x/../y", 'q"<&>\'', "é\n\r", "n" * 300]
    df = spark.createDataFrame([(names[i % len(names)], i, None if i % 5 == 0 else f" <{i}> \r\n") for i in range(160)], "owner string, item int, note string")
    folder = os.path.join(scratch, "wb")
    files = export_workbooks(df, "owner", folder, "s & t", sheet_rows=7).collect()
    assert len(files) == len(names) and not [f for f in os.listdir(folder) if f.startswith("_")]
    back = read_workbooks(spark, folder, "s & t", "A", "C").select("owner", F.col("item").cast("int"), "note")
    assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    with open_input(files[0]["path"]) as file, zipfile.ZipFile(file) as book:
        assert sum(n.startswith("xl/worksheets/") for n in book.namelist()) == 3


def test_zip_members_line_by_line(spark, scratch):
    texts = {"a/1.txt": "x\n\ny\r\n", "a/2.txt": "no end", "empty.txt": "", "é.txt": "\n"}
    with zipfile.ZipFile(os.path.join(scratch, "t.zip"), "w") as archive:
        archive.mkdir("a")
        for name, text in texts.items():
            archive.writestr(name, text)
    got = {(r["member"], r["line_no"], r["line"]) for r in read_zip_lines(spark, scratch).collect()}
    assert got == {("a/1.txt", 0, "x"), ("a/1.txt", 1, ""), ("a/1.txt", 2, "y\r"), ("a/2.txt", 0, "no end"), ("é.txt", 0, "")}
