"""Text quality: measures of a text, and a short-circuit cascade of rejection rules.

A rule sees only texts that every earlier rule let pass.  The order therefore decides the cost and
never the verdict.  A sample gives each rule's cost per text and the share it rejects; rules run in
order of rejection per cost.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tessera.llm.graph import short_batches
from tessera.llm.words import count_between, span_hashes, text_slices, window_hashes, word_hashes, word_starts

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

Rule = Callable[[pa.Array], np.ndarray]


def _by_slice(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Rule:
    """Apply a function of (bytes, offsets) to a whole column."""
    def run(texts: pa.Array) -> np.ndarray:
        parts = [measure(data, offsets) for _, data, offsets in text_slices(texts)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return run


def _is_one_of(data: np.ndarray, values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table[data]


def _words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(word_starts(data, offsets)[2])


def _word_chars(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return count_between(word_starts(data, offsets)[0] & ((data & 0xC0) != 0x80), offsets)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return count_between(_is_one_of(data, SYMBOLS), offsets)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lines with a word, those of them that equal an earlier line) in each text."""
    inside = data != 10
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(~inside) + 1]))
    starts = starts[starts < len(data)]
    worded = count_between(word_starts(data, offsets)[0], np.append(starts, len(data))) > 0
    text = (np.searchsorted(offsets, starts, "right") - 1)[worded]
    hashes = span_hashes(data, inside, starts)[worded]
    first = np.unique(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    n = len(offsets) - 1
    total = np.bincount(text, minlength=n)
    return total, total - np.bincount(text[first], minlength=n)


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words that lie in a window of five words which the text has twice or more."""
    words, bounds = word_hashes(data, offsets, lower=False)
    out = np.zeros(len(bounds) - 1, np.int64)
    for i in range(len(out)):
        part = words[bounds[i]:bounds[i + 1]]
        if len(part) <= WINDOW:
            continue
        windows = window_hashes(part, WINDOW)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            steps = np.zeros(len(part) + 1, np.int64)
            again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            steps[again] += 1
            steps[again + WINDOW] -= 1
            out[i] = np.count_nonzero(np.cumsum(steps))
    return out


def measures(texts: pa.Array) -> list[np.ndarray]:
    """The MEASURES of every text, counted on the whole text; a null text counts as empty.

    n_words; word_chars, the characters in words; n_symbols, characters of ``#*$%&|<>``; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words in any window of five words
    that the text has twice or more.
    """
    parts = [(_words(*s), _word_chars(*s), _symbols(*s), _repeated_lines(*s)[1], _repeated_words(*s))
             for s in ((data, offsets) for _, data, offsets in text_slices(texts))]
    return [np.concatenate(c).astype(np.int64) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(1, whole)


def _shouting(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    upper = count_between((data >= 65) & (data <= 90), offsets)
    lower = count_between((data >= 97) & (data <= 122), offsets)
    return upper > lower


#: Each rule tells which texts it rejects.  The limits leave ordinary prose a wide margin.
RULES: dict[str, Rule] = {
    "mostly capitals": _by_slice(_shouting),
    "many symbols": _by_slice(lambda d, o: _share(_symbols(d, o), _words(d, o)) > 0.2),
    "odd word length": _by_slice(lambda d, o: np.abs(_share(_word_chars(d, o), _words(d, o)) - 8.5) > 6.5),
    "repeated lines": _by_slice(lambda d, o: _share(*_repeated_lines(d, o)[::-1]) > 0.3),
    "repeated words": _by_slice(lambda d, o: _share(_repeated_words(d, o), _words(d, o)) > 0.2),
}


def order_rules(sample: list[str], rules: dict[str, Rule] | None = None) -> list[str]:
    """Names of the rules by texts rejected per second on ``sample``, best first.

    An empty sample leaves the given order.  Rules that reject nothing there come last, cheap ones first.
    """
    rules = RULES if rules is None else rules
    texts = pa.array(sample, pa.string())
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = int(np.count_nonzero(rule(texts)))
        worth[name] = (-rejected / max(1e-9, spent := time.perf_counter() - began), spent)
    return sorted(rules, key=worth.__getitem__) if sample else list(rules)


def passing(texts: pa.Array, rules: list[Rule], left: np.ndarray) -> np.ndarray:
    """Rows of ``left`` that pass all rules.  Each rule sees only what the ones before it let through."""
    for rule in rules:
        if len(left):
            left = left[~rule(texts.take(pa.array(left)))]
    return left


def sample_texts(docs: DataFrame, count: int = 1000) -> list[str]:
    """About ``count`` texts, chosen by a hash of the text.  Only measures cost; no verdict depends on it."""
    total = docs.count()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    return [r.text for r in docs.where("text is not null").where(place < count / max(1, total)).select("text").collect()]


def judge_quality(docs: DataFrame, least_words: int = 10, most_repeated: float = 0.2,
                  rules: dict[str, Rule] | None = None) -> DataFrame:
    """Add the measures (see ``measures``), base_failed and kept.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated`` of them in repeated
    windows.  kept: false for those, else whether the text passes ``rules`` (RULES if not given).  A null
    or empty text fails.  Columns of these names are replaced.
    """
    rules = RULES if rules is None else rules
    ordered = [rules[name] for name in order_rules(sample_texts(docs), rules)]

    def judged(texts: pa.Array) -> pa.Array:
        found = dict(zip(MEASURES, measures(texts)))
        failed = (found["n_words"] < least_words) | (found["n_repeat_words"] > most_repeated * found["n_words"] + 1e-9)
        kept = np.zeros(len(texts), bool)
        kept[passing(texts, ordered, np.flatnonzero(~failed))] = True
        return pa.StructArray.from_arrays([*map(pa.array, found.values()), pa.array(failed), pa.array(kept)], names=[*MEASURES, "base_failed", "kept"])

    kind = StructType([*(StructField(name, LongType()) for name in MEASURES), StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])
    columns = [c for c in docs.columns if c not in kind.names]
    run = F.arrow_udf(judged, kind).asNondeterministic()
    return short_batches(docs).withColumn("_judged", run("text")).select(*columns, "_judged.*")
