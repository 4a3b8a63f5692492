"""Delete runs of lines that repeat earlier text, found with a suffix array over line ids.

Only lines that occur more than once matter; unique lines cut the corpus into segments.  Over
those, prefix doubling sorts all suffixes by their first 1, 2, 4, ... lines: each round sorts pairs
of ranks from the round before.  Suffixes that agree on their first lines up to a number of words
form an interval of the suffix array; each interval's earliest member stays, and the run is
deleted from the others.

The number of words bounds the depth: a run that reaches it has at most that many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.graph import put_back, saved, set_apart

WORD = r"[^\x20\x09-\x0D]+"
_DOC = ["doc_id", "text_key"]


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """One row for each line that has words and occurs more than once, with its segment."""
    lines = saved(docs.select(*_DOC, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
                  .select(*_DOC, "line_no", F.xxhash64("line").alias("rank"), F.regexp_count("line", F.lit(WORD)).alias("words"))
                  .where("words > 0"), "lines")
    often = lines.groupBy("rank").count().where("count > 1").select("rank", F.lit(True).alias("often"))
    in_doc = Window.partitionBy(*_DOC).orderBy("line_no")
    marked = (lines.join(often, "rank", "left").repartition(*_DOC).dropDuplicates([*_DOC, "line_no"])
              .withColumn("place", F.row_number().over(in_doc)).where("often"))
    return marked.withColumn("segment", F.col("place") - F.row_number().over(in_doc)).drop("often")


def _ranked(pairs: DataFrame) -> DataFrame:
    """Replace the pair (rank, next) by one rank in the same order, equal for equal pairs."""
    order = pairs.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next")
    order = order.withColumn("row", F.monotonically_increasing_id())
    return order.withColumn("rank", F.min("row").over(Window.partitionBy("rank", "next"))).drop("row", "next")


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Lines to delete: rows (doc_id, text_key, line_no), in no order.

    ``docs`` has doc_id, text_key and text.  A line goes if it lies in a run of at least
    ``least_words`` words that also occurs earlier, by doc_id (null first), then place in the text.
    Of copies that overlap within a text only the part after the first copy goes, so some copy of
    every line stays.
    """
    lines = saved(_repeated_lines(docs), "repeated-lines")
    segment = Window.partitionBy(*_DOC, "segment")
    before = F.sum("words").over(segment.orderBy("place")) - F.col("words")
    lines = lines.withColumn("before", before).withColumn("after", F.col("before") + F.col("words"))
    onward = segment.orderBy("before").rangeBetween(Window.currentRow, least_words - 1)
    back = segment.orderBy("after").rangeBetween(-(least_words - 1), Window.currentRow)
    lines = saved(lines.withColumns({
        "ahead": F.when(F.sum("words").over(onward) >= least_words, F.count("*").over(onward)),
        "behind": F.when(F.sum("words").over(back) >= least_words, F.count("*").over(back))}), "line-runs")
    # The shortest runs from each line on, and up to each line: together they cover every longer run.
    runs = lines.where("ahead is not null").select(*_DOC, "place", F.col("ahead").alias("length")).union(
        lines.where("behind is not null").select(*_DOC, F.expr("place - behind + 1"), "behind")).distinct()
    runs = saved(runs, "runs").withColumn("level", F.floor(F.log2("length")).cast("int"))
    deepest = runs.agg(F.max("level")).first()[0]
    if deepest is None:
        return lines.select(*_DOC, "line_no").limit(0)

    named, ranks = None, lines.select(*_DOC, "segment", "place", "rank")
    for level in range(deepest + 1):
        here = runs.where(F.col("level") == level)
        start = ranks.select(*_DOC, "place", F.col("rank").alias("first_rank"))
        end = ranks.select(*_DOC, F.col("place").alias("tail"), F.col("rank").alias("last_rank"))
        found = (_join(_join(here, start, "place").withColumn("tail", F.col("place") + F.col("length") - (1 << level)), end, "tail")
                 .select(*_DOC, "place", "length", "first_rank", "last_rank"))
        named = found if named is None else named.union(found)
        if level < deepest:
            following = F.lead("rank", 1 << level).over(segment.orderBy("place"))
            ranks = saved(_ranked(ranks.withColumn("next", following).where("next is not null")), "suffix-ranks")

    named = saved(named, "named-runs")
    interval = ["length", "first_rank", "last_rank"]
    earliest = named.groupBy(*interval).agg(F.min(F.struct(*_DOC, "place")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    same_text = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    later = named.join(earliest, interval).withColumn(
        "from", F.when(same_text, F.greatest(F.col("place"), F.col("kept.place") + F.col("length"))).otherwise(F.col("place")))
    later = later.where(~(same_text & (F.col("place") == F.col("kept.place")))).withColumn("to", F.col("place") + F.col("length") - 1)
    gone = later.where(F.col("from") <= F.col("to")).select(*_DOC, F.explode(F.sequence("from", "to")).alias("place")).distinct()
    return _join(lines.select(*_DOC, "place", "line_no"), gone, "place").select(*_DOC, "line_no")


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on the document and ``keys``; a null doc_id equals itself."""
    keys = (*_DOC, *keys)
    right = right.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in right.columns))
    condition = F.lit(True)
    for k in keys:
        condition = condition & left[k].eqNullSafe(right[f"_{k}"])
    return left.join(right, condition).drop(*(f"_{k}" for k in keys))


def delete_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete later copies of repeated line runs from ``text``; see ``repeated_runs``.

    Returns all rows and columns of ``docs`` and lines_deleted, an array of line numbers from 0
    (empty where nothing was deleted).  Null texts stay null.  Rows that repeat another's doc_id and
    text are the same document and lose the same lines.
    """
    columns = [c for c in docs.columns if c != "lines_deleted"]
    keyed = set_apart(docs.select(*(F.col(f"`{c}`") for c in columns)), "doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    gone = repeated_runs(keyed.select(*_DOC, "text"), least_words).groupBy(*_DOC).agg(F.collect_set("line_no").alias("lines_deleted"))
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.array_sort("lines_deleted").alias("lines_deleted"))
    out = keyed.join(gone, keyed["doc_id"].eqNullSafe(gone["_id"]) & (keyed["text_key"] == gone["_key"]), "left")
    left = F.expr("array_join(filter(split(text, '\\n', -1), (line, i) -> not array_contains(lines_deleted, i)), '\\n')")
    return out.withColumn("text", F.when(F.col("lines_deleted").isNull(), F.col("text")).otherwise(left)).select(
        *put_back(columns, "doc_id", "text"), F.coalesce("lines_deleted", F.array().cast("array<int>")).alias("lines_deleted"))
