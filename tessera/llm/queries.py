"""Each operator applied to the tables of a data folder: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    collocations, host_reputation, language, line_dedup, middle, mixing, near_duplicates, packing, personal_data, quality, toxicity,
)
from tessera.sources.tables import read_table

#: Which pages of which hosts are allowed or blocked whatever their reputation.
URL_RULES: host_reputation.Rules = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out() -> Column:
    """The quarter of documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that repeat earlier text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs)


def filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return host_reputation.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)\
        .select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each common kind, and where."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    common = ("email", "ip", "card", "phone")
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(personal_data, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in common),
        F.sha2(personal_data.span_list(F.filter(spans, lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"))


def documents_filled_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle, and digests of the result and of the text restored from it."""
    changed = middle.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return changed.select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.text", 256).alias("output_sha256"),
        F.sha2(middle.restore(F.col("fim.text"), F.col("fim.form")), 256).alias("restored_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents").select("text", "lang"))
