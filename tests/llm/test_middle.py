"""Fill-in-the-middle against plain tokens cut with a regular expression.  All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.middle import UNITS, Sentinels, WaveletMatrix, fill_in_middle, restore

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKS = ("<P>", "<S>", "<M>")


def plainly(doc_id, text) -> tuple:
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, change, order = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    first, second = sorted(draw % (len(tokens) + 1) for draw in (one, two))
    if not text or any(m in text for m in MARKS) or change % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = "".join(tokens[:first]), "".join(tokens[first:second]), "".join(tokens[second:])
    if order % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(2)
    pieces = [" ", "\n", "a", "é", "😀", ".", "\t", "bc", "<P>", "\x85", "　"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 25))) for _ in range(3000)]


def test_rank_counts_symbols():
    symbols = np.random.RandomState(1).randint(0, 6, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(6):
        assert (matrix.rank(symbol, at) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()


def test_words_equal_plain_tokens(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fill_in_middle(docs).select("doc_id", "fim.*").collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [plainly(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("unit", UNITS)
def test_every_text_comes_back(spark, texts, unit):
    marks = Sentinels("[A]", "(B", "C*")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fill_in_middle(docs, unit=unit, percent=100, sentinels=marks)
    assert found.where("fim.form <> 'plain'").count() == sum(bool(t) for t in texts)
    assert found.where(restore(F.col("fim.text"), F.col("fim.form"), marks) != F.col("text")).isEmpty()


def test_odd_rows(odd, odd_rows, empty):
    found = fill_in_middle(odd)
    assert found.columns == [*odd.columns, "fim"]
    assert sorted(map(repr, found.drop("fim").collect())) == sorted(map(repr, odd.collect()))
    assert sorted(map(repr, (tuple(r.fim) for r in found.collect()))) == sorted(repr(plainly(r[0], r[1])) for r in odd_rows)
    assert fill_in_middle(found).columns == found.columns
    assert fill_in_middle(empty).count() == 0
