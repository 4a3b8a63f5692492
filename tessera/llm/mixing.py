"""Mix sources to target weights by systematic sampling.

Within a source, every document expects the same number of copies.  Documents are lined up from
long to short; their expected copies are summed along the line, one random offset is added, and a
document is taken once for each whole number that its step crosses.  The words taken from a source
so differ from its target by about one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.graph import put_back, saved, set_apart

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take the weights in turn and share ``budget`` times the
    total size.  No target exceeds ``most`` times its source; what is above goes to the others by
    weight.  With sources sorted by limit over weight, the level that they reach is the highest of
    (what is left) / (weights left), so no repeated rounds are needed.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    weighted = weighted.withColumn("limit", F.col("source_size") * float(most))
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighted.withColumn("level", left / weights_left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (doc_id, text, source and any others).

    Adds size (words of the text; 0 for null), source_size, target and copies, replacing columns of
    those names.  Reruns give the same copies.  A null source is a source like any other.  Sources
    without words are not taken.  Rows that agree in everything may swap their copies.

    Documents are counted by source, length class and one of 256 slots, so a source that holds most
    rows is still spread over many groups.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    used = "doc_id", "text", "source"
    rows = set_apart(docs, *used).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumns({
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_class": F.floor(F.log2(F.col("size") + 1) * 4).cast("int"),
        "_text": F.xxhash64("text"),
        "_slot": F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).cast("int")})
    groups = saved(rows.groupBy("_key", "_class", "_slot").agg(
        F.first("source").alias("source"), F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-groups")
    sizes = groups.groupBy("_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, budget, most).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    line = Window.partitionBy("_key").orderBy(F.desc("_class"), "_slot").rowsBetween(Window.unboundedPreceding, -1)
    groups = saved(groups.withColumn("_before", F.coalesce(F.sum("rows").over(line), F.lit(0)))
                   .join(targets, "_key").select("_key", "_class", "_slot", "_before", "source_size", "target"), "mix-offsets")
    within = Window.partitionBy("_key", "_class", "_slot").orderBy(F.desc("size"), "doc_id", "_text")
    place = F.col("_before") + F.row_number().over(within)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(groups, ["_key", "_class", "_slot"]).withColumn("_place", place)
            .withColumn("copies", F.floor(F.col("_place") * rate + offset) - F.floor((F.col("_place") - 1) * rate + offset))
            .select(*put_back(docs.columns, *used), *added))


def take_copies(mixed: DataFrame) -> DataFrame:
    """Repeat every row of a mix as often as it is taken."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("_copy")
