"""Exact near-duplicate detection: groups of texts linked by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class.  Classes meet through an inverted index over part
of their shingles, chosen so that no pair of similar classes is missed:

* Shingles are ordered from rare to frequent.  Two similar sets share a shingle among the first
  few (the prefix) of both.  If the first one they share is rare, it alone is the index key.
* If it is frequent, so is everything else that they share.  Between two similar sets lie few
  unshared shingles, so some two shared ones stand side by side in both sets.  Sets whose rare
  shingles do not fill the prefix are therefore indexed by pairs of neighbouring frequent
  shingles from an extended prefix.

Each index entry bounds the overlap that is still possible, which removes most false candidates.
Sketches of the sets rule out
most others.  In a list of the index every class is first compared with one hub.  Only where a list then still
spans several components are its members compared across them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType
from pyspark.sql.window import Window

from tessera.llm.graph import connected_components, put_back, saved, set_apart, short_batches
from tessera.llm.words import mix, text_slices, window_hashes, word_hashes

CHUNK_SHINGLES = 1_000_000
SKETCH = 256
#: Up to this many classes (two whole numbers each) are sent to all tasks; more are joined by a shuffle.
SENT_CLASSES = 500_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text."""
    for first, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets, lower=True)
        for i in range(len(bounds) - 1):
            yield first + i, np.unique(window_hashes(words[bounds[i]:bounds[i + 1]], size))


def _set_id(shingles: np.ndarray) -> int | None:
    """One 64-bit id for a whole set; None for the empty set."""
    if not len(shingles):
        return None
    place = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int(mix(np.array([(shingles * place).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """Number of shingles in each of SKETCH parts of the hash range, at most 255."""
    return np.minimum(255, np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=SKETCH)).astype(np.uint8).tobytes()


def _summary(docs: DataFrame, size: int) -> DataFrame:
    """Rows (doc_id, text_key, n, node, sketch) for every text, and rows (shingle, seen) for shingles met repeatedly.

    Occurrences are counted within runs of about a million shingles; a shingle met fewer than
    three times there isn't reported, so ``seen`` is a lower bound.  Copies in a run count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, nodes, total = [], set(), 0

        def counted() -> pa.RecordBatch:
            values, seen = np.unique(np.concatenate(kept), return_counts=True)
            values, seen = values[seen > 2].view(np.int64), seen[seen > 2]
            none = pa.nulls(len(values), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(values), pa.binary()),
                                               pa.array(values), pa.array(seen, pa.int64())], names=names)

        names = ["doc_id", "text_key", "n", "node", "sketch", "shingle", "seen"]
        for batch in batches:
            n, node, sketch = [], [], []
            for _, shingles in shingle_sets(batch.column(2), size):
                n.append(len(shingles))
                sketch.append(_sketch(shingles))
                node.append(_set_id(shingles))
                if len(shingles) and node[-1] not in nodes:
                    nodes.add(node[-1])
                    kept.append(shingles)
                    total += len(shingles)
                if total > CHUNK_SHINGLES:
                    yield counted()
                    kept, nodes, total = [], set(), 0
            none = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                                              pa.array(node, pa.int64()), pa.array(sketch, pa.binary()), none, none], names=names)
        if kept:
            yield counted()

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        run, "doc_id long, text_key long, n long, node long, sketch binary, shingle long, seen long")


def _index(docs: DataFrame, size: int, threshold: float, frequent: np.ndarray, rank: np.ndarray) -> DataFrame:
    """Index entries (key, node, room).

    ``room`` holds two numbers: a bound on the overlap with any other set that has the key (upper half)
    and the set's size (lower half).
    """
    beta = threshold / (1 + threshold)
    reach = 2 - 3 * beta + threshold * (1 - 3 * beta)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            keys, nodes, rooms = [], [], []
            for _, s in shingle_sets(batch.column(0), size):
                n, node = len(s), _set_id(s)
                if not n or node in done:
                    continue
                done.add(node)
                place = np.minimum(np.searchsorted(frequent, s), max(0, len(frequent) - 1))
                often = frequent[place] == s if len(frequent) else np.zeros(n, bool)
                rare = s[~often]
                prefix = n - math.ceil(threshold * n - 1e-9) + 1
                key, most = rare[:prefix], n - np.arange(min(prefix, len(rare)))
                if len(rare) < prefix:
                    order = np.argsort(rank[place[often]], kind="stable")
                    ends = s[often][order][:int(reach * n + 1e-9) + 2 - len(rare)]
                    pairs = mix(ends[:-1] * np.uint64(3) + mix(ends[1:]))
                    key = np.concatenate([key, pairs])
                    most = np.concatenate([most, np.full(len(pairs), n - len(rare))])
                keys.append(key)
                rooms.append((most << 32) + n)
                nodes.append(np.full(len(key), node, np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes)),
                                                  pa.array(np.concatenate(rooms))], names=["key", "node", "room"])

    return docs.select("text").mapInArrow(run, "key long, node long, room long")


def _possible(threshold: float, one: str, other: str) -> Column:
    """Whether the ``room`` of two index entries allows the threshold."""
    size = F.col(one).bitwiseAND(F.lit(0xFFFFFFFF)) + F.col(other).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftright(F.least(one, other), 32) >= F.lit(threshold / (1 + threshold)) * size - 1e-6


def _plausible(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Drop pairs whose sketches rule the threshold out: no part can share more than the smaller of its two counts."""
    @F.arrow_udf(LongType())
    def most_shared(one: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SKETCH) for x in (one, other))
        # A full count may stand for more, so it bounds nothing.
        shared = np.where((a == 255) & (b == 255), 1 << 40, np.minimum(np.where(a == 255, b, a), np.where(b == 255, a, b)).astype(np.int64))
        return pa.array(shared.sum(1))

    left, right = (classes.select(F.col("node").alias(x), F.col("sketch").alias(f"s{x}"), F.col("n").alias(f"n{x}")) for x in "ab")
    needed = F.lit(threshold / (1 + threshold)) * (F.col("na") + F.col("nb")) - 1e-6
    return pairs.join(left, "a").join(right, "b").where(most_shared("sa", "sb") >= needed).select("a", "b")


def _sent_if_few(classes: DataFrame) -> DataFrame:
    """Send a short table of classes to all tasks, so that a join with it moves no other rows."""
    return F.broadcast(classes) if classes.count() <= SENT_CLASSES else classes


def _verified(pairs: DataFrame, docs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the threshold, computed on the whole sets."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    one_each = (texts.join(wanted, "node").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("k"))
                .select("k.doc_id", "k.text_key"))
    one_each = _sent_if_few(saved(one_each, "candidate-texts"))
    same = docs["doc_id"].eqNullSafe(one_each["doc_id"]) & docs["text_key"].eqNullSafe(one_each["text_key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_set_id(s), s.view(np.int64)) for _, s in shingle_sets(batch.column(0), size)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.list_(pa.int64()))], names=["node", "shingles"])

    sets = saved(docs.join(one_each, same, "left_semi").select("text").mapInArrow(run, "node long, shingles array<long>"), "shingles")
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    shared = F.size(F.array_intersect("sa", "sb"))
    # Kept as a product of whole numbers' sizes: no division decides a link.
    enough = shared * (1 + threshold) + 1e-6 >= threshold * (F.size("sa") + F.size("sb"))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                          frequent_share: float = 1 / 2000) -> DataFrame:
    """Link texts whose sets of lower-cased word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, text_key (hash of the text, which tells rows of one doc_id apart), n_shingles,
    component_id, the smallest doc_id that links reach, and root.  One row per input row.  Components
    can share a component_id, if doc_ids are missing or repeat; root is different for each component.

    A text of fewer words than a shingle is one shingle.  Null and empty texts have none, link with
    nothing and are their own component, with a null root.  Rows without doc_id take part; a component of only such
    rows has a null component_id.  ``frequent_share`` is the share of texts from which a shingle
    counts as frequent; it changes the work done and never the result.  The table of frequent
    shingles has at most (mean words of a text / frequent_share) entries, whatever the input's size.
    """
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        raise TypeError("doc_id must be a whole number")
    if not 0.7 <= threshold <= 1:
        raise ValueError("threshold must be from 0.7 to 1")
    spark = docs.sparkSession
    docs = short_batches(docs).select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    summary = saved(_summary(docs, shingle_words), "shingle-summary")
    texts = summary.where("seen is null").select("doc_id", "text_key", "n", "node", "sketch")
    least = max(4, int(texts.count() * frequent_share))
    often = (summary.where("seen is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
             .where(F.col("seen") >= least).toPandas())
    values, seen = often["shingle"].to_numpy(np.int64).view(np.uint64), often["seen"].to_numpy(np.int64)
    order = np.argsort(values)

    entries = _index(docs, shingle_words, threshold, values[order], seen[order])
    one_list = Window.partitionBy("key")
    lists = saved(entries.withColumns({"low": F.min("node").over(one_list), "high": F.max("node").over(one_list),
                                       "hub": F.max(F.struct("room", "node")).over(one_list)})
                  .where("low <> high").select("key", "node", "room", F.col("hub.node").alias("hub"), F.col("hub.room").alias("hub_room")),
                  "shingle-lists")
    sketched = saved(texts.where("node is not null").dropDuplicates(["node"]).select("node", "n", "sketch"), "sketches")
    to_hub = (lists.where("node <> hub").where(_possible(threshold, "room", "hub_room"))
              .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    to_hub = saved(_plausible(to_hub, sketched, threshold), "hub-pairs")
    links = _verified(to_hub, docs, texts, shingle_words, threshold)
    links = saved(links, "links")
    roots = _sent_if_few(connected_components(spark, links))

    placed = lists.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spread = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    apart = placed.join(spread, "key", "left_semi").select("key", "node", "room", "root")
    other = apart.select("key", *(F.col(c).alias(f"{c}2") for c in ("node", "room", "root")))
    across = (apart.join(other, "key")
                   .where((F.col("node") < F.col("node2")) & (F.col("root") != F.col("root2"))
                          & _possible(threshold, "room", "room2"))
                   .select(F.col("node").alias("a"), F.col("node2").alias("b")).distinct()
                   .join(to_hub, ["a", "b"], "left_anti"))
    across = saved(_plausible(across, sketched, threshold), "other-pairs")
    if not across.isEmpty():
        links = saved(links.union(_verified(across, docs, texts, shingle_words, threshold)), "links")
        roots = _sent_if_few(connected_components(spark, links))

    classes = texts.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(firsts, "root").select("node", "root", "component_id")
    return texts.join(classes, "node", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "root")


def keep_one_of_each_group(docs: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest doc_id of each component stays.

    Texts without words all stay.  Where several rows of a component share that doc_id, one of them
    stays; rows without doc_id stay only if their whole component has none, and then one of them does.
    """
    groups = near_duplicate_groups(docs, **options)
    last = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = groups.where("n_shingles > 0").groupBy("root").agg(F.min(last).alias("k")).select("k.doc_id", "k.text_key")
    keyed = set_apart(docs, "doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_key"] == kept["text_key"])
    chosen = keyed.where(~wordless).join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return chosen.union(keyed.where(wordless)).select(*put_back(docs.columns, "doc_id", "text"))
