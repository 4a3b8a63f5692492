"""Prepare a corpus for training: filter by language, remove duplicates, mix the sources, pack sequences.

Each stage is a function of (spark, docs, data_dir).  ``run`` writes the result of each to the shared
checkpoint folder and reads it back for the next.  All stages but the last keep the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, line_dedup, mixing, near_duplicates, packing, queries
from tessera.llm.graph import saved
from tessera.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found: null texts and texts without a letter.

    ``lang`` becomes the language found.  Without any labelled text nothing can be learned, and all
    texts with a letter stay as they are.
    """
    docs = docs.where(language.has_letter("text"))
    labelled = docs.where(~queries.held_out())
    if labelled.where("lang is not null").isEmpty():
        return docs
    found = language.identify_languages(docs, language.train(labelled))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs of 50 words or more that repeat earlier text; documents left without a word go."""
    kept = line_dedup.delete_repeated_lines(docs)
    emptied = (F.size("lines_deleted") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    out = kept.where(~F.coalesce(emptied, F.lit(False)))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.take_copies(mixing.mix_sources(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
