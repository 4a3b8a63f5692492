"""Language, toxicity, quality, fingerprints, packing, mixing, urls and quotes."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import fingerprints, host_reputation, language, mixing, packing, quality, quotes, toxicity
from tests.llm.conftest import sentence

LETTERS = {"aa": "abcdef", "bb": "uvwxyz", "cc": "éèàmno"}


def _languages(seed: int, n: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(sentence(rng, rng.randint(5, 80), LETTERS[k]), k) for k in LETTERS for _ in range(n)]


def test_languages_of_new_texts(spark, odd, odd_rows, empty):
    model = language.fit(*map(list, zip(*_languages(1, 30))))
    rows = spark.createDataFrame(_languages(2, 20), "text string, lang string")
    found = language.identify_languages(rows, model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 59 and all(0 <= r.lang_score <= 1 for r in found)
    found = language.identify_languages(odd, model)
    assert found.count() == len(odd_rows) and found.columns[:-2] == odd.columns
    for r in found.collect():
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or ""))
    assert language.identify_languages(empty, model).count() == 0
    with pytest.raises(ValueError):
        language.train(empty)


def test_training_sample_is_bounded_without_ids(spark):
    rng = random.Random(10)
    texts = [sentence(rng, 12) for _ in range(3000)]
    rows = spark.createDataFrame([(None, t, "aa") for t in texts + texts[:1] * 3000], "doc_id long, text string, lang string")
    found = [r.text for r in language.training_sample(rows, 400).collect()]
    assert 300 < len(found) < 500 and len(found) == len(set(found))


def test_toxicity_of_new_texts(spark, odd, odd_rows, empty):
    def texts(seed):
        rng = random.Random(seed)
        for i in range(240):
            words = sentence(rng, rng.randint(20, 200)).split()
            if i % 3 == 0:  # "zz..." stands for an insult
                for _ in range(1 + len(words) // 40):
                    words[rng.randrange(len(words))] = "zz" + rng.choice("klmn") + rng.choice("opq")
            yield " ".join(words), int(i % 3 == 0)
    text, label = map(list, zip(*texts(1)))
    model = toxicity.fit(text, label, 0.3, steps=120)
    text, label = map(list, zip(*texts(2)))
    found = toxicity.score(model, pa.array(text)) >= 0.3
    assert np.mean(found == np.array(label)) > 0.9
    out = toxicity.score_toxicity(odd, model).collect()
    assert len(out) == len(odd_rows) and all(0 <= r.toxicity <= 1 for r in out)
    assert all(r.toxicity < 0.3 for r in out if not r.text)
    assert toxicity.score_toxicity(empty, model).count() == 0


def _measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(spark, odd, odd_rows, empty):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice(["x y z", "é # ß", "", "a b c d e f", "%", " "]) for _ in range(rng.randint(0, 12))) for _ in range(200)]
    judged = quality.judge_quality(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    judged += quality.judge_quality(odd).collect()
    assert len(judged) == len(texts) + len(odd_rows)
    for r in judged:
        expected = _measures(r.text)
        assert tuple(r[name] for name in quality.MEASURES) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_rule_order_never_changes_the_verdict():
    rng = random.Random(6)
    texts = pa.array([sentence(rng, 30), sentence(rng, 30).upper(), "a # b # c #", "same line here\n" * 9, ""])
    everyone = np.arange(len(texts))
    names = list(quality.RULES)
    expected = quality.passing(texts, [quality.RULES[n] for n in names], everyone)
    for _ in range(5):
        rng.shuffle(names)
        assert quality.passing(texts, [quality.RULES[n] for n in names], everyone).tolist() == expected.tolist() == [0]
    assert set(quality.order_rules(texts.to_pylist())) == set(names)


def test_fingerprints_tell_edits_from_other_texts():
    rng = random.Random(7)
    texts = [sentence(rng, 300) for _ in range(20)]
    prints = fingerprints.fingerprints(pa.array(texts))
    assert prints == [fingerprints.fingerprints(pa.array([t]))[0] for t in texts]
    cut = fingerprints.fingerprints(pa.array([t[:len(t) * 2 // 3] + texts[0][:len(t) // 3] for t in texts]))
    assert all(0.4 < fingerprints.alike(a, b) < 0.9 for a, b in zip(prints[1:], cut[1:]))
    assert all(fingerprints.alike(a, b) < 0.1 for a, b in zip(prints, prints[1:]))
    assert fingerprints.fingerprints(pa.array([None, "", "ab", "ab"]))[:2] == ["", ""]
    assert fingerprints.alike("", None) == 1 and fingerprints.alike("", prints[0]) == 0


def test_text_inserted_in_the_middle_keeps_copies_alike():
    rng = random.Random(11)
    for _ in range(10):
        text, new = sentence(rng, 600), sentence(rng, 40)
        middle = len(text) // 2
        one, other = fingerprints.fingerprints(pa.array([text, text[:middle] + new + text[middle:]]))
        assert fingerprints.alike(one, other) > 0.85


def test_syncmers_depend_on_their_own_bytes_only():
    data = np.random.RandomState(1).randint(97, 123, 3000).astype(np.uint8)
    whole = set(zip(*(x.tolist() for x in fingerprints.syncmers(data))))
    part = {(h, p + 500) for h, p in zip(*(x.tolist() for x in fingerprints.syncmers(data[500:2000])))}
    assert part == {(h, p) for h, p in whole if 500 <= p <= 2000 - fingerprints.K}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packing_gives_back_all_tokens(odd, odd_rows, empty):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    pieces = packing.pack_documents(odd, content, capacity=64).toPandas()
    tokenizer = Tokenizer.from_str(content)
    expected = Counter(np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for r in odd_rows)
    assert sum(map(len, pieces.ids)) == sum(len(k) * n for k, n in expected.items())
    once = pieces[~pieces.doc_id.isin([3, 6]) & pieces.doc_id.notna()].sort_values(["doc_id", "piece"])
    for ids in once.groupby("doc_id").ids.apply(b"".join):
        assert ids in expected
    for _, p in pieces.sort_values("offset").groupby("sequence_id"):
        assert p.offset.tolist() == [0, *p.length.cumsum().tolist()[:-1]] and p.length.sum() <= 64
    assert packing.pack_documents(empty, content).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_cached_words_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordIds(f.read())
    texts = ["It's THE end,  isn't it?\n\tYes.", "ΣΟΦΟΣ, İstanbul e\u0301 \u0301x 中文字 12345", "a\x1cb a\u00a0b\u2003c <|endoftext|> <|ENDOFTEXT|>", "", "Word, word. WORD,,"]
    whole = [ids.tobytes() for ids in encoder._each(texts * 2)]
    assert [ids for _ in range(2) for ids in encoder.encode(pa.array(texts))] == whole
    assert list(encoder.encode(pa.array([None, "x"]))) == [b"", encoder._each(["x"])[0].tobytes()]


def test_open_sequences_are_bounded_and_fullest_close_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 9)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (1, 7) and bins.place(4) == (0, 6) and bins.count == 1


def test_mix_reaches_its_targets(spark, odd, empty):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = mixing.mix_sources(docs).toPandas()
    total = found["size"].sum()
    for _, part in found.groupby(found.source.fillna("-")):
        assert part["size"].sum() == part.source_size.iloc[0]
        assert abs((part["size"] * part.copies).sum() - part.target.iloc[0]) <= 60
    assert found.copies.max() <= 2
    assert found.drop_duplicates("source").target.sum() == pytest.approx(1.5 * total)
    again = mixing.mix_sources(docs.repartition(3)).toPandas()
    assert dict(zip(found.doc_id, found.copies)) == dict(zip(again.doc_id, again.copies))
    out = mixing.mix_sources(odd)
    assert out.count() == odd.count() and mixing.mix_sources(empty).count() == 0
    assert mixing.take_copies(out).count() == out.agg(F.sum("copies")).first()[0]


def test_url_rules_and_reputation(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("net", "/es/", "block")]
    urls = ["http://A.bad.com/x/1?q#f", "http://notbad.com/x/1", "https://h.net/en/1", "x://h.net", None, "no scheme", "http://new.org/a"]
    urls += [f"http://h.net/es/{i}" for i in range(50)] + [f"http://g.com/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    r = {x.page_id: x for x in host_reputation.filter_urls(pages, rules).collect()}
    assert len(r) == len(urls)
    assert (r[0].host, r[0].path, r[0].rule, r[0].verdict) == ("a.bad.com", "/x/1", "bad.com/x/", "block")
    assert (r[1].rule, r[1].verdict) == ("com/", "allow")
    assert (r[2].rule, r[2].verdict) == (None, "block") and r[3].path == ""
    assert all((r[i].host, r[i].path, r[i].rule) == ("", "", None) for i in (4, 5)) and r[6].verdict == "allow"
    assert host_reputation.filter_urls(pages.limit(0), rules).count() == 0


def test_quotes_link_replies(spark):
    # A made-up exchange.
    rows = [(1, "Shall we meet?\nAt noon?"), (2, "Yes.\n> shall we  meet?\n> At noon?"), (3, "Fine\n> Yes.\n>> Shall we meet?\n> > At noon?"),
            (4, "Alone"), (5, None), (None, "> Yes."), (6, "> Fine\n\nSee you"), (7, "Yes."), (8, "> not known\nhm")]
    found = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    links = {r.message_id: (r.parent_id, r.conversation_id, r.turn, r.own_text) for r in found}
    assert len(found) == len(rows)
    assert links[2] == (1, 1, 1, "Yes.") and links[3] == (2, 1, 2, "Fine") and links[6] == (3, 1, 3, "See you")
    assert links[1][:3] == (None, 1, 0) and links[5] == (None, 5, 0, "") and links[7][1] == 7 and links[8][:3] == (None, 8, 0)
    nothing = spark.createDataFrame([], "message_id long, text string")
    assert quotes.link_conversations(nothing).count() == 0


def _parents(spark, rows):
    found = quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert len(found) == len(rows)
    return {r.message_id: r.parent_id for r in found}


def test_parts_of_a_message_link_replies(spark):
    # A made-up exchange.
    rows = [(1, "Shall we meet?\nAt noon?\nBring the plan."), (2, "> At noon?\nBetter at one."), (3, "> Shall we meet?\nYes.\n> Bring the plan.\nIt is not ready."),
            (4, "> > Shall we meet?\n> Yes.\n> > Bring the plan.\n> It is not ready.\nA pity."), (5, "> Shall we meet?\n> [...]\n> Bring the plan.\nWhich one?"),
            (6, "> shall we meet? at noon?\n> bring the plan.\nI will."), (7, "Shall we meet?"), (8, "> Shall we meet?\nWho?")]
    assert _parents(spark, rows) == {1: None, 2: 1, 3: 1, 4: 3, 5: 1, 6: 1, 7: None, 8: 7}


def test_deeper_quotes_tell_equal_texts_apart(spark):
    # Made-up exchanges: in each, someone answers "Yes." and is answered.  The last two questions are one.
    asked = [f"Is part {min(i, 28)} done?" for i in range(30)]
    rows = [row for i, q in enumerate(asked) for row in (
        (10 * i, q), (10 * i + 1, f"Yes.\n> {q}"), (10 * i + 2, f"Good {i}.\n> Yes.\n>> {q}"), (10 * i + 3, f"Fine {i}.\n> Yes."))]
    found = _parents(spark, rows)
    for i in range(30):
        first = 10 * min(i, 28)
        assert [found[10 * i + k] for k in range(4)] == [None, first, first + 1, 1]
