"""Evaluation helpers against Spark's evaluators, feature selection, and file conversions."""

from __future__ import annotations

import gzip
import os

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tessera.functions.udf import TOKENS_PER_BATCH, tokenize_corpus
from tessera.ml.metrics import auc_by_ranks, curve_areas, multiclass_report
from tessera.operators.joins import join_pairs
from tessera.sources.files import convert_to_parquet, copy_fields_as_lines


def test_rank_auc_matches_evaluator(spark):
    df = spark.createDataFrame([(float(i % 13), float(i % 3 == 0)) for i in range(300)], "s double, y double")
    ours = auc_by_ranks(df, "s", "y").first()["auc_roc"]
    assert abs(ours - curve_areas(df, "s", "y")["auc_roc"]) < 1e-9


def test_weighted_f1_matches_evaluator(spark):
    df = spark.createDataFrame([(float(i % 4), float((i * 7) % 4 if i % 3 else i % 4)) for i in range(200)],
                               "label double, prediction double")
    rep = multiclass_report(df, "prediction", "label").first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert abs(rep["weighted_f1"] - ev.setMetricName("f1").evaluate(df)) < 1e-9
    assert abs(rep["accuracy"] - ev.setMetricName("accuracy").evaluate(df)) < 1e-9


def test_join_pairs_keeps_sides(spark):
    people = spark.createDataFrame([(1, "ana"), (2, "bo"), (3, "cy")], "id int, name string")
    roles = spark.createDataFrame([(1, "dev"), (2, "ops"), (4, "qa")], "pid int, role string")
    out = join_pairs(people, roles, "id", "pid").orderBy("left.id").collect()
    assert [(r["left"]["name"], r["right"]["role"]) for r in out] == [("ana", "dev"), ("bo", "ops")]


def test_text_to_parquet_and_fields(spark, scratch):
    src = os.path.join(scratch, "src", "day=1")
    os.makedirs(src)
    # Made-up delimited text with escaped line breaks and backslash runs.
    with gzip.open(os.path.join(src, "a.csv.gz"), "wt") as fh:
        fh.write("1| hello\\\\nworld |x\n2|plain|y\\r\\n\n")
    dst = convert_to_parquet(spark, os.path.join(scratch, "src"), os.path.join(scratch, "pq"),
                             "id int, a string, b string", sep="|")
    got = sorted((r["id"], r["a"], r["b"]) for r in spark.read.parquet(dst).collect())
    assert got == [(1, "hello world", "x"), (2, "plain", "y")]
    lines = copy_fields_as_lines(spark, os.path.join(scratch, "src"), os.path.join(scratch, "fields"), "|")
    assert spark.read.text(lines).count() == 6


def test_long_texts_give_all_tokens_in_pieces(spark):
    rows = spark.createDataFrame([(1, "x " * (TOKENS_PER_BATCH + 5)), (2, None), (3, "a b")], "id long, text string").coalesce(1)
    out = tokenize_corpus(rows, "id", "text", str.split)
    assert out.where("tag IS NULL").groupBy("id").agg(F.count("*"), F.max("position")).orderBy("id").collect() == [
        (1, TOKENS_PER_BATCH + 5, TOKENS_PER_BATCH + 4), (3, 2, 1)]
