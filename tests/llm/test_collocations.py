"""Collocations against a plain count of all phrases.  All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.collocations import build_trie, mine_collocations


def plainly(rows: list, least: int, top: int = 2000) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, f in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and 100 * f >= 80 * counts[(p[0], *p[i:j])]}
    found = {}
    for phrase, a in frequent.items():
        if phrase not in covered:
            lang, words = phrase[0], phrase[1:]
            cuts = ((counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words)))
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score) for lang, phrases in found.items()
                  for i, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top]))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "😀", "a", "b", "c", "new", "york", "city", "new york city hall", "x-y", "ß"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", ".\n", "!"]
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 120))), rng.choice(["en", "de", None, "und"]))
            for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" ,.\n", "fr"), ("the " * 5000, "en"), ("w" * 50_000 + " z", "de"), rows[0], rows[0]]


@pytest.mark.parametrize("least, top, trie", [(5, 2000, 1_000_000), (3, 40, 150)])
def test_equals_a_plain_count(spark, texts, least, top, trie):
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    found = mine_collocations(docs, least=least, top=top, trie_phrases=trie)
    assert sorted(map(tuple, found.collect())) == plainly(texts, least, top)


def test_trie_holds_exactly_its_phrases():
    random_state = np.random.RandomState(3)
    words = np.unique(random_state.randint(1, 1 << 62, 5000)).astype(np.uint64)
    phrases = np.zeros((20_000, 4), np.uint64)
    for i in range(4):
        phrases[:, i] = words[(len(words) * random_state.rand(len(phrases)) ** 3).astype(int)]
    phrases[::2, 3], phrases[::3, 2:] = 0, 0
    phrases = np.unique(phrases, axis=0)
    trie = build_trie(phrases)
    state, alive = np.zeros(len(phrases), np.int64), np.arange(len(phrases))
    for i in range(4):
        alive = alive[phrases[alive, i] > 0]
        left, reached = trie.step(state[alive], np.searchsorted(trie.words, phrases[alive, i]))
        assert len(left) == len(alive)
        state[alive] = reached
    assert (trie.phrase[state] == np.arange(len(phrases))).all()
    assert (trie.phrase >= 0).sum() == len(phrases)


def test_odd_rows(odd, odd_rows, empty):
    assert sorted(map(tuple, mine_collocations(odd, least=3).collect())) == plainly([(r[1], r[2]) for r in odd_rows], 3)
    assert mine_collocations(empty).count() == 0
