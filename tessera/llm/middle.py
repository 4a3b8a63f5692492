"""Fill-in-the-middle: move a span out of the middle of a text, so that a model learns to write what is missing.

Cuts lie between whole units (words, lines, sentences or characters).  Each byte of a text belongs to
one class; a wavelet matrix over the classes counts the units before any place, and bisection on those
counts finds where a given number of units ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import short_batches
from tessera.llm.words import text_slices

CONTINUED, SPACE, LINE_END, IN_WORD, WORD_END, SENTENCE_END = range(6)
#: Classes that end a unit.  What follows the last end of a text is one more unit.
UNITS = {
    "word": (WORD_END, SENTENCE_END),
    "sentence": (SENTENCE_END,),
    "line": (LINE_END,),
    "character": (SPACE, LINE_END, IN_WORD, WORD_END, SENTENCE_END),
}
_BYTE_CLASS = np.full(256, IN_WORD, np.uint8)
_BYTE_CLASS[0x80:0xC0] = CONTINUED
_BYTE_CLASS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE
_BYTE_CLASS[0x0A] = LINE_END
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class Sentinels(NamedTuple):
    """Marks in front of the three parts."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class WaveletMatrix:
    """Counts of each symbol before any position of an array, for less than one byte an entry."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(blocks), dtype=np.int64)])
            self.levels.append((bit, blocks, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position."""
        start, end = np.zeros(1, np.int64), positions
        for bit, blocks, before, zeros in self.levels:
            start, end = (self._ones(blocks, before, at) for at in (start, end)) if symbol >> bit & 1 else (
                at - self._ones(blocks, before, at) for at in (start, end))
            if symbol >> bit & 1:
                start, end = start + zeros, end + zeros
        return end - start

    @staticmethod
    def _ones(blocks: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(blocks[at >> 6] & low)


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class of every byte of several texts; a character longer than a byte has its class on the first."""
    classes = _BYTE_CLASS[data]
    lead = np.flatnonzero(classes)
    gap = np.isin(classes[lead], (SPACE, LINE_END))
    last = np.ones(len(lead), bool)
    last[:-1] = gap[1:]
    ends = np.searchsorted(lead, offsets[1:]) - 1
    last[ends[ends >= 0]] = True
    ends = lead[last & ~gap]
    classes[ends] = np.where(_ENDS_SENTENCE[data[ends]], SENTENCE_END, WORD_END)
    return classes


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str = "word") -> np.ndarray:
    """(units, characters before the first cut, characters before the second) for each text.

    ``draws`` has two numbers a text; each picks a cut after that many units, modulo one more than there are.
    """
    matrix = WaveletMatrix(byte_classes(data, offsets), 3)
    start, end = offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)

    def units(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in UNITS[unit])

    def characters(at: np.ndarray) -> np.ndarray:
        return at - matrix.rank(CONTINUED, at)

    before, whole = units(start), units(end)
    # The last unit is open if the text goes on behind the last end of a unit.
    last = end.copy()
    while (inside := (last > start) & (np.take(data, last - 1, mode="clip") & 0xC0 == 0x80)).any():
        last -= inside
    last = np.maximum(last - 1, start)
    count = whole - before + ((end > start) & (units(last) == whole))
    places = [characters(start)]
    for after in np.sort(draws % (count[:, None] + 1), axis=1).T:
        # Bisection for the shortest beginning that holds the wanted number of ends.
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = units(middle) - before >= after
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough, middle, high)
        places.append(np.where(after == 0, places[0], np.where(after == count, characters(end), characters(low))))
    return np.stack([count, places[1] - places[0], places[2] - places[0]], axis=1)


def _draws(seed: int, count: int) -> list[Column]:
    """Unsigned 32-bit numbers that depend on the seed and on doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 42, unit: str = "word", percent: int = 50, suffix_first_percent: int = 80,
                   sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``fim`` to ``docs``: each text with a span moved from its middle to its end.

    ``percent`` of the texts are changed, of those ``suffix_first_percent`` to the form ``spm`` (suffix,
    prefix, middle) and the others to ``psm`` (prefix, suffix, middle).  The rest are ``plain``, and so are
    empty texts and those that already contain a sentinel.  Choices depend on ``seed`` and doc_id, so
    reruns agree and rows that share a doc_id share their draws.

    ``fim`` is a struct of units (their number in the text), form, prefix_chars, middle_chars (null if
    plain) and text.  A null text counts as empty.  All rows and other columns stay; a column that is
    itself called ``fim`` is replaced.
    """

    @F.arrow_udf("struct<units: long, first: long, second: long>")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)], axis=1)
        found = [cut_texts(data, offsets, draws[row:row + len(offsets) - 1], unit) for row, data, offsets in text_slices(texts)]
        found = np.concatenate([np.zeros((0, 3), np.int64), *found])
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(3)], ["units", "first", "second"])

    others = [F.col(f"`{c}`") for c in docs.columns if c != "fim"]
    text = F.coalesce("text", F.lit(""))
    one, two, change, order = _draws(seed, 4)
    marked = F.lit(False)
    for mark in sentinels:
        marked = marked | F.contains(text, F.lit(mark))
    form = F.when((text == "") | marked | (change % 100 >= percent), "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    work = short_batches(docs).select(F.struct(*others).alias("row"), text.alias("text"), form.alias("form"), cuts(text, one, two).alias("cut"))

    first, second, plain = F.col("cut.first").cast("int"), F.col("cut.second").cast("int"), F.col("form") == "plain"
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    begin, after, between = map(F.lit, sentinels)
    out = (F.when(plain, F.col("text")).when(F.col("form") == "psm", F.concat(begin, prefix, after, suffix, between, middle))
           .otherwise(F.concat(after, suffix, begin, prefix, between, middle)))
    return work.select("row.*", F.struct(
        F.col("cut.units").alias("units"), "form", F.when(~plain, F.col("cut.first")).alias("prefix_chars"),
        F.when(~plain, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), out.alias("text")).alias("fim"))


def restore(text: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """The original text, from the text and form that ``fill_in_middle`` made."""
    parts = F.split(text, "|".join(rf"\Q{mark}\E" for mark in sentinels), -1)
    return (F.when(form == "plain", text).when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .otherwise(F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))))
