"""Collocations: phrases of two to four words that occur far more often than their parts suggest.

A phrase can only be frequent if all its parts are, so the search goes from short to long:

1. Words are counted exactly, per language.
2. Pairs of frequent words, then longer runs of frequent pairs, are counted by 32-bit codes of their
   words.  Words can share a code, so these counts may be too high but never too low, and whatever
   stays below the limit is dropped for good.  Filters of a fixed size tell frequent codes apart.
3. The candidates left are stored in double-array tries.  Each trie holds a bounded number of
   phrases and is sent to all tasks; there all places of a text walk down it side by side, and the
   exact counts of all tasks are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import saved, short_batches
from tessera.llm.words import ASCII_LOWER, mix, span_hashes, text_slices, word_starts
from tessera.operators.aggregates import top_k_per_group

LONGEST = 4
#: Phrases in one trie, which takes about 60 bytes for each.
TRIE_PHRASES = 1_000_000
#: Bytes of text that are handled at once.
SLICE = 1 << 21
#: Phrases whose counts travel as one row.
BLOCK = 4096
#: A filter has this many bits (16 MB), however many codes it holds.
FILTER_BITS = 27
DIGIT_BITS = 6

_ENDS_PIECE = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_SEPARATOR = _ENDS_PIECE | np.isin(np.arange(256), [0x20, 0x09])
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """The words of several texts: a hash of word and language, whether the next word follows in the same piece, and place."""

    key: np.ndarray
    joined: np.ndarray
    start: np.ndarray
    row: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> Words:
    """Words of lower-cased texts.  ``languages`` has a number for the language of each text."""
    inside, start, bounds = word_starts(data, offsets, _SEPARATOR)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    key = mix(span_hashes(data, inside, start) + languages[row])
    ends = np.flatnonzero(_ENDS_PIECE[data])
    piece = np.searchsorted(ends, start)
    joined = np.zeros(len(start), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    return Words(key, joined, start, row)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Words]]:
    """(first row, lower-cased bytes, words) for slices of a batch of (language, its number, text)."""
    languages = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
    for first, data, offsets in text_slices(batch.column(2), SLICE):
        data = ASCII_LOWER[data]
        yield first, data, split_words(data, offsets, languages[first:first + len(offsets) - 1])


def _short(keys: np.ndarray) -> np.ndarray:
    """32-bit codes of words, never 0."""
    return np.maximum(keys >> _HALF, np.uint64(1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, words in _slices(batch):
            key, place, seen = np.unique(words.key, return_index=True, return_counts=True)
            gaps = np.append(np.flatnonzero(_SEPARATOR[data]), len(data))
            start = words.start[place]
            # A word ends at the next separator or with its text.
            last = np.append(words.start[1:], len(data))[place]
            length = np.minimum(gaps[np.searchsorted(gaps, start)], last) - start
            offsets = np.concatenate([[0], np.cumsum(length)])
            letters = data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
            text = pa.LargeStringArray.from_buffers(len(key), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(words.row[place] + first)), pa.array(key.view(np.int64)),
                 pa.array(_short(key).astype(np.int64)), text.cast(pa.string()), pa.array(seen, pa.int64())],
                names=["lang", "key", "short", "word", "n"])


def _filter_place(one: Column, two: Column) -> Column:
    """Place of two 32-bit codes in a filter, from 1; the same as ``_passes`` reads."""
    turned = F.shiftleft(two, 7).bitwiseAND(0xFFFFFFFF).bitwiseOR(F.shiftrightunsigned(two, 25))
    return F.shiftrightunsigned(one.bitwiseXOR(turned), 32 - FILTER_BITS) + 1


def _build_filter(codes: DataFrame, place: Column) -> np.ndarray:
    """A bit for every place that occurs."""
    found = codes.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for block in found:
        part = np.frombuffer(block["bits"], np.uint8)
        bits[(block["block"] - 1) * len(part):block["block"] * len(part)] = part
    return bits


def _passes(bits: np.ndarray, one: np.ndarray, two: np.ndarray | None = None) -> np.ndarray:
    if two is not None:
        one = one ^ (two << np.uint64(7) & _LOW | two >> np.uint64(25))
    at = (one >> np.uint64(32 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _sums(first: list[np.ndarray], second: list[np.ndarray]) -> pa.RecordBatch:
    """How often each pair of codes occurs."""
    one, two = np.concatenate(first), np.concatenate(second)
    if two.any():
        order = np.lexsort((two, one))
        one, two = one[order], two[order]
    else:
        one = np.sort(one)
    edge = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])[:len(one)])
    seen = np.diff(np.append(edge, len(one)))
    return pa.RecordBatch.from_arrays([pa.array(one[edge].view(np.int64)), pa.array(two[edge].view(np.int64)), pa.array(seen, pa.int64())],
                                      names=["first", "second", "n"])


def _pack(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return one << _HALF | two


def _possible(texts: DataFrame, words: np.ndarray, pairs: np.ndarray | None, least: int) -> DataFrame:
    """Phrases (first, second: the codes of two words each) that may occur ``least`` times.

    Pairs of words that pass the filter ``words``; or, given a filter of pairs too, phrases of three and
    four words in which every pair passes it.
    """
    sent = texts.sparkSession.sparkContext.broadcast((words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = sent.value
        first, second, held = [], [], 0
        for batch in batches:
            for _, _, found in _slices(batch):
                code = _short(found.key)
                passing = _passes(words, code)
                at = np.flatnonzero(found.joined[:-1] & passing[:-1] & passing[1:])
                if pairs is None:
                    first.append(_pack(code[at], code[at + 1]))
                    second.append(np.zeros(len(at), np.uint64))
                else:
                    at = at[_passes(pairs, code[at], code[at + 1])]
                    three = at[:-1][np.diff(at) == 1]
                    four = three[:-1][np.diff(three) == 1]
                    first += [_pack(code[three], code[three + 1]), _pack(code[four], code[four + 1])]
                    second += [_pack(code[three + 2], np.zeros(1, np.uint64)), _pack(code[four + 2], code[four + 3])]
                held += len(first[-1]) + len(at)
                if held > SLICE:
                    yield _sums(first, second)
                    first, second, held = [], [], 0
        if first:
            yield _sums(first, second)

    return (texts.mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("first", "second"))


class Trie(NamedTuple):
    """A double-array trie of phrases, whose words are numbers written in digits of six bits.

    From a state s the digit d leads to ``base[s] + d`` if ``check`` holds s there.  ``phrase`` has
    the number of the phrase that ends in a state, or -1.
    """

    words: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def step(self, state: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which states have a way on by the word with this number, and where it leads."""
        left = np.arange(len(state))
        for digit in reversed(range(self.digits)):
            after = self.base[state] + (number[left] >> digit * DIGIT_BITS & (1 << DIGIT_BITS) - 1)
            on = self.check[after] == state
            state, left = after[on], left[on]
        return left, state

    def count(self, words: Words) -> np.ndarray:
        """How often each phrase occurs.  All places of the text walk down together, a word at a time."""
        number = np.searchsorted(self.words, words.key)
        number[self.words[np.minimum(number, len(self.words) - 1)] != words.key] = -1
        place = np.flatnonzero(number >= 0)
        state = np.zeros(len(place), np.int64)
        total = np.zeros(int(self.phrase.max()) + 1, np.int64)
        for depth in range(LONGEST):
            left, state = self.step(state, number[place + depth])
            place = place[left]
            ended = self.phrase[state]
            total += np.bincount(ended[ended >= 0], minlength=len(total))
            on = words.joined[place + depth]
            place, state = place[on], state[on]
            on = number[place + depth + 1] >= 0
            place, state = place[on], state[on]
        return total


def build_trie(phrases: np.ndarray) -> Trie:
    """A trie of phrases, one a row: the keys of their words, followed by zeros up to the longest length."""
    words = np.unique(phrases[phrases > 0])
    number = np.searchsorted(words, phrases)
    digits = max(1, -(-int(len(words) - 1).bit_length() // DIGIT_BITS))

    # The tree: each digit leads from a node to a child, nodes being numbered from the root on.
    node, parents, labels, end = np.zeros(len(phrases), np.int64), [], [], np.zeros(len(phrases), np.int64)
    nodes = 1
    for depth in range(phrases.shape[1]):
        there = phrases[:, depth] > 0
        for digit in reversed(range(digits)):
            label = number[there, depth] >> digit * DIGIT_BITS & (1 << DIGIT_BITS) - 1
            edges, child = np.unique(node[there] << DIGIT_BITS | label, return_inverse=True)
            parents.append(edges >> DIGIT_BITS)
            labels.append(edges & (1 << DIGIT_BITS) - 1)
            node[there] = nodes + child
            nodes += len(edges)
        end[there] = node[there]
    parent, label = np.concatenate(parents), np.concatenate(labels)

    # Its place in the arrays.  Nodes with many children get a block of their own; the few children of
    # others go into gaps, tried at random places for all of them at once.
    width = 1 << DIGIT_BITS
    owner, first, children = np.unique(parent, return_index=True, return_counts=True)
    large = children > 8
    base = np.zeros(nodes, np.int64)
    base[owner[large]] = 1 + width * np.arange(large.sum())
    size = int(1 + width * large.sum() + 3 * children[~large].sum() + width)
    used = np.zeros(size + width, bool)
    used[0] = True
    slot = np.zeros(len(parent), np.int64)
    ready = np.repeat(large, children)
    slot[ready] = base[parent[ready]] + label[ready]
    used[slot[ready]] = True
    random = np.random.RandomState(0)
    waiting = np.flatnonzero(~large)
    while len(waiting):
        count = children[waiting]
        edge = np.repeat(first[waiting] - np.cumsum(count) + count, count) + np.arange(count.sum())
        group = np.repeat(np.arange(len(waiting)), count)
        offer = random.randint(1, size, len(waiting))
        place = offer[group] + label[edge]
        # Of several nodes that want a place, the first gets it.
        taken, winner = np.unique(place, return_index=True)
        wins = np.zeros(len(place), bool)
        wins[winner] = ~used[taken]
        fits = np.bincount(group, weights=wins, minlength=len(waiting)) == count
        settled = fits[group]
        base[owner[waiting[fits]]] = offer[fits]
        slot[edge[settled]] = place[settled]
        used[place[settled]] = True
        waiting = waiting[~fits]
    state = np.concatenate([[0], slot])
    moved_base, check, phrase = np.zeros(len(used), np.int32), np.full(len(used), -1, np.int32), np.full(len(used), -1, np.int32)
    moved_base[state] = base
    check[slot] = state[parent]
    phrase[state[end]] = np.arange(len(phrases))
    return Trie(words, digits, moved_base, check, phrase)


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the counts of each block."""
    total = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total[block] = total.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    for block, counts in total.items():
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met + block * BLOCK), pa.array(counts[met])], names=["number", "n"])


def _exact_counts(texts: DataFrame, candidates: DataFrame, trie_phrases: int) -> DataFrame:
    """(id, n) for each candidate (id, keys), from one trie after another."""
    spark = texts.sparkSession
    tries = -(-candidates.count() // trie_phrases)
    counts = []
    for i in range(tries):
        part = candidates.where(F.pmod(F.xxhash64("id"), F.lit(tries)) == i).select("id", *(F.get("keys", F.lit(k)) for k in range(LONGEST)))
        table = part.toArrow()
        if not len(table):
            continue
        keys = np.stack([c.fill_null(0).to_numpy().view(np.uint64) for c in table.columns[1:]], axis=1)
        sent = spark.sparkContext.broadcast(build_trie(keys))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            trie = sent.value
            total = np.zeros(-(-int(trie.phrase.max() + 1) // BLOCK) * BLOCK, np.int64)
            for batch in batches:
                for _, _, words in _slices(batch):
                    if len(words.key):
                        found = trie.count(words)
                        total[:len(found)] += found
            blocks = total.reshape(-1, BLOCK)
            met = np.flatnonzero(blocks.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array([blocks[i].tobytes() for i in met], pa.binary())], names=["block", "counts"])

        summed = texts.mapInArrow(run, "block long, counts binary").repartition("block").mapInArrow(_add_blocks, "number long, n long")
        ids = spark.createDataFrame(pa.table({"number": pa.array(np.arange(len(table))), "id": table.column(0)}))
        counts.append(saved(summed.join(ids, "number").select("id", "n"), "phrase-counts"))
        sent.destroy()
    return reduce(DataFrame.union, counts) if counts else spark.createDataFrame([], "id long, n long")


def count_phrases(docs: DataFrame, least: int = 30, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Exact counts of words and of frequent phrases in ``docs`` (text, lang).

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    spaces and tabs.  Returns (lang, word, n) for every word and (lang, phrase, size, n) for each phrase of
    two to four words in one piece that occurs at least ``least`` times in its language; words are joined
    by spaces.  A null language counts as ``und``, a null text as empty.  Both tables are stored in the
    shared checkpoint folder.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = short_batches(docs, rows=10_000).select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col("text"))
    counted = texts.mapInArrow(_count_words, "lang string, key long, short long, word string, n long")
    words = saved(counted.groupBy("lang", "key", "short", "word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)

    word_filter = _build_filter(frequent, F.shiftrightunsigned("short", 32 - FILTER_BITS) + 1)
    pairs = saved(_possible(texts, word_filter, None, least), "word-pairs")
    pair_filter = _build_filter(pairs, _filter_place(F.shiftrightunsigned("first", 32), F.col("first").bitwiseAND(0xFFFFFFFF)))
    codes = pairs.union(_possible(texts, word_filter, pair_filter, least))

    # Back from codes to words.  Where several words share a code, each of them gives a candidate.
    found = codes.select(F.shiftrightunsigned("first", 32).alias("w0"), F.col("first").bitwiseAND(0xFFFFFFFF).alias("w1"),
                         F.shiftrightunsigned("second", 32).alias("w2"), F.col("second").bitwiseAND(0xFFFFFFFF).alias("w3"))
    for i in range(LONGEST):
        word = frequent.select(F.col("lang").alias(f"lang{i}"), F.col("short").alias(f"w{i}"), F.struct("key", "word").alias(f"word{i}"))
        same = found[f"w{i}"] == word[f"w{i}"]
        if i:
            same = same & (found["lang0"] == word[f"lang{i}"])
        found = found.join(word, same, "inner" if i < 2 else "left").drop(word[f"w{i}"])
        if i >= 2:
            found = found.where((F.col(f"w{i}") == 0) | F.col(f"word{i}").isNotNull())
    in_phrase = F.filter(F.array(*(f"word{i}" for i in range(LONGEST))), lambda w: w.isNotNull())
    candidates = saved(found.select(
        F.monotonically_increasing_id().alias("id"), F.col("lang0").alias("lang"), F.transform(in_phrase, lambda w: w["key"]).alias("keys"),
        F.array_join(F.transform(in_phrase, lambda w: w["word"]), " ").alias("phrase")), "phrases")

    exact = _exact_counts(texts, candidates, trie_phrases).where(F.col("n") >= least)
    phrases = candidates.join(exact, "id").select("lang", "phrase", F.size("keys").alias("size"), "n")
    return words.select("lang", "word", "n"), saved(phrases, "frequent-phrases")


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered_percent: int = 80,
                      trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (text, lang).

    A phrase that occurs a times can be cut into two parts that occur l and r times; it scores
    floor(2,000,000 a / (l + r)) for the cut where that is lowest (of equal ones, the first).  Phrases that lie in a longer one
    which occurs at least ``covered_percent`` as often are left out.

    Returns lang, rank (from 1: by score, then a, both descending, then phrase), phrase, a, l, r, n (words in
    the language) and score.  Phrases, nulls and languages are treated as in ``count_phrases``; rows count
    as often as they occur, and other columns don't matter.
    """
    words, phrases = count_phrases(docs, least, trie_phrases)
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n").union(words.where(F.col("n") >= least))

    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", split.alias("words"),
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # The words of every shorter phrase inside a longer one, with the largest count of a longer one.
    inner = F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
                      i -> array_join(slice(words, i, m), ' '))))""")
    longer = phrases.where("size > 2").select("lang", "n", "size", split.alias("words")).select(
        "lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    ranked = top_k_per_group(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], top, rank_col="rank")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
