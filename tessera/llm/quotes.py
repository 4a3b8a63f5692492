"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` quote an earlier message, ``>>`` or ``> >`` what that one quoted, and so
on.  A reply belongs to the message whose own text, or part of it, it quotes at the first level.  What it
quotes at deeper levels tells messages of equal text apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import put_back, saved, set_apart

_MARKS = r"^(?:[ \t]*>)*"
#: A line or passage in up to this many different messages leads to each of them.
FEW = 20


def quote_level(line: Column) -> Column:
    """Number of ``>`` marks at the start of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def with_passages(messages: DataFrame) -> DataFrame:
    """Add ``_lines``, the lines of ``text`` as (level, text without marks), and ``_parts``, their runs of one level.

    Lines without content neither end nor start a passage; a null text has no passages.  Lines and
    starts are columns of their own, because a lambda would work them out again for each element.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.struct(
        quote_level(line).alias("level"), F.trim(F.regexp_replace(line, _MARKS + "[ \t]?", "")).alias("text")))
    messages = messages.withColumn("_lines", F.filter(lines, lambda x: x["text"] != ""))
    messages = messages.withColumn("_starts", F.filter(F.transform("_lines", lambda x, i: F.when(
        (i == 0) | (x["level"] != F.get("_lines", i - 1)["level"]), i)), lambda i: i.isNotNull()))
    parts = F.transform("_starts", lambda start, k: F.struct(
        F.get("_lines", start)["level"].alias("level"),
        F.array_join(F.slice(F.col("_lines.text"), start + 1, F.coalesce(F.get("_starts", k + 1), F.size("_lines")) - start),
                     "\n").alias("text")))
    return messages.withColumn("_parts", parts).drop("_starts")


def _keys(messages: DataFrame) -> DataFrame:
    """What each message says and what it quotes, as hashes of lines and passages without regard to case and spacing.

    ``said`` has its own text and ``context`` what it quotes, each with its level.  ``quoted`` and
    ``quoted_context`` are what these two have to hold in a message that it answers.
    """
    pieces = F.transform(F.concat("_lines", "_parts"), lambda p: F.struct(
        p["level"].alias("level"), F.xxhash64(F.trim(F.lower(F.regexp_replace(p["text"], r"\s+", " ")))).alias("key")))
    messages = messages.select("message_id", pieces.alias("_pieces"))

    def own(level: int) -> Column:
        return F.array_distinct(F.transform(F.filter("_pieces", lambda p: p["level"] == level), lambda p: p["key"]))

    def below(level: int) -> Column:
        return F.array_distinct(F.transform(F.filter("_pieces", lambda p: p["level"] > level),
                                            lambda p: F.xxhash64(p["level"] - level, p["key"])))

    return messages.select("message_id", own(0).alias("said"), below(0).alias("context"),
                           own(1).alias("quoted"), below(1).alias("quoted_context"))


def _best(pairs: DataFrame, quotes: DataFrame, originals: DataFrame, replies: DataFrame) -> DataFrame:
    """(message_id, parent_id): for each reply the best original among the ``pairs`` (quote, node) of its quote."""
    held = F.size(F.array_intersect("said", "quoted"))
    scored = (pairs.join(quotes, "quote").join(originals, "node").where(held > 0)
              .select("quote", (-held - F.size(F.array_intersect("context", "quoted_context"))).alias("missing"),
                      F.size("said").alias("size"), "original"))
    # One row per quote, so that many equal quotes of a text with many copies don't multiply.
    ranked = (scored.groupBy("quote", "missing", "size").agg(F.min("original").alias("original"))
              .groupBy("quote").agg(F.collect_list(F.struct("missing", "size", "original")).alias("ranked")))
    earlier = F.array_min(F.filter("ranked", lambda r: r["original"] < F.col("message_id")))
    return (replies.join(ranked, "quote").select("message_id", earlier.alias("best")).where("best is not null")
            .groupBy("message_id").agg(F.min("best").alias("best")).select("message_id", F.col("best.original").alias("parent_id")))


def _parents(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id) of every reply.

    Lines and passages that few messages have lead to the originals.  Only where none of these is
    one, the frequent ones do; replies that agree in them are looked up together.
    """
    keys = saved(_keys(messages), "message-lines")
    originals = saved(keys.where(F.size("said") > 0).groupBy(F.xxhash64("said", "context").alias("node")).agg(
        F.min("message_id").alias("original"), F.first("said").alias("said"), F.first("context").alias("context")), "originals")
    asking = keys.where(F.size("quoted") > 0).withColumn("quote", F.xxhash64("quoted", "quoted_context"))
    replies = asking.select("message_id", "quote")
    quotes = saved(asking.groupBy("quote").agg(F.first("quoted").alias("quoted"), F.first("quoted_context").alias("quoted_context")), "quotes")

    index = originals.select("node", F.explode(F.concat("said", "context")).alias("key"))
    wanted = quotes.select("quote", F.explode("quoted").alias("key"), F.lit(True).alias("own")).union(
        quotes.select("quote", F.explode("quoted_context"), F.lit(False)))
    wanted = saved(wanted.join(index.groupBy("key").agg(F.count("*").alias("seen")), "key"), "quoted-lines")
    pairs = wanted.where(F.col("seen") <= FEW).join(index, "key").select("quote", "node").distinct()
    parents = saved(_best(pairs, quotes, originals, replies), "reply-links")

    rest = replies.join(parents, "message_id", "left_anti")
    often = wanted.where(F.col("seen") > FEW).join(rest.select("quote").distinct(), "quote", "left_semi")
    often = often.groupBy("quote").agg(
        F.array_sort(F.collect_list(F.when(F.col("own"), F.col("key")))).alias("quoted"),
        F.array_sort(F.collect_list(F.when(~F.col("own"), F.col("key")))).alias("quoted_context"),
        F.min(F.when(F.col("own"), F.struct("seen", "key")))["key"].alias("key")).where("key is not null")
    often = saved(often.withColumn("common", F.xxhash64("quoted", "quoted_context")), "frequent-quotes")
    quotes = often.groupBy(F.col("common").alias("quote")).agg(
        F.first("quoted").alias("quoted"), F.first("quoted_context").alias("quoted_context"), F.first("key").alias("key"))
    pairs = quotes.select("quote", "key").join(index, "key").select("quote", "node").distinct()
    rest = rest.join(often.select("quote", "common"), "quote").select("message_id", F.col("common").alias("quote"))
    return parents.union(_best(pairs, quotes.drop("key"), originals, rest))


def link_conversations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (message_id, text and others) into conversations and take the quotes out.

    Adds parent_id, conversation_id (message_id of the first message), turn (replies between that one
    and this, from 0) and own_text.  Sorted by conversation_id, turn and message_id, each reply follows
    what it answers.  Columns of these names are replaced.

    Only messages with a smaller message_id count as originals.  The one that has most of the quoted
    lines and passages is linked, those of deeper levels included; of several the one with the shortest
    text of its own, then the first.  A message that quotes no line of another, a null text
    or a null message_id starts its own conversation; own_text is empty if nothing but quotes is left.
    Rows that repeat a message_id each keep their text and share the links of the first text.
    """
    messages = messages.drop("parent_id", "conversation_id", "turn", "own_text")
    split = with_passages(set_apart(messages, "message_id", "text"))
    own = F.array_join(F.transform(F.filter("_lines", lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
    split = split.withColumn("own_text", F.coalesce(own, F.lit("")))
    parents = saved(_parents(split.where("message_id is not null")), "reply-links")

    # Every message jumps to its jump target's target, so a chain of n replies takes log2(n) rounds.
    above = parents.select("message_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("turn"))
    while True:
        further = above.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("turn").alias("more"))
        jumped = saved(above.join(further, "up", "left"), "reply-chains")
        above = jumped.select("message_id", F.coalesce("next", "up").alias("up"),
                              (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"))
        if jumped.where("next is not null").isEmpty():
            break
    links = parents.join(above, "message_id")
    return split.join(links, "message_id", "left").select(
        *put_back(messages.columns, "message_id", "text"), "parent_id", F.coalesce("up", "message_id").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"), "own_text")
