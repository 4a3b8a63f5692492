"""Spans of personal data against a plain search of the same patterns.  All texts and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import find_personal_data, redact

PIECES = ["a@b.c", "_d@e.f", "1.2.3.4", ".5", "+1 (555) 123-4567", "4111 1111 1111 1111", "4111-1111", " ", " ", "x", "é", "1",
          "22", "300.1.1.1", "-", "@", "+", "😀", "\n", "0", "007.1.1.1"]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(spark, texts: list, *kinds: str) -> list[list[tuple]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in r.personal_data if not kinds or s.kind in kinds] for r in rows]


def test_common_kinds_equal_a_plain_search(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "a" * 3000, "1" * 3000, "a.b" * 1000, "x a@b.c 1.2.3.4" * 1000, "+" * 3000 + "+1" + "." * 3000]
    assert spans(spark, texts, *PLAIN) == [plain_spans(t) for t in texts]


def test_long_runs_of_characters_take_linear_time(spark):
    assert spans(spark, ["a" * 300_000, "1" * 300_000, "a.b" * 100_000, "+" * 300_000]) == [[], [], [], []]


def test_checksums_and_nearby_words_decide(spark):
    texts = ["pay to DE89 3704 0044 0532 0130 00", "pay to DE88 3704 0044 0532 0130 00",
             "SSN 123-45-6789", "part 123-45-6789", "api_key = 0a1b2c3d4e5f6a7b8c9d0e1f", "commit 0a1b2c3d4e5f6a7b8c9d0e1f"]
    assert spans(spark, texts) == [[("iban", 7, 34)], [], [("social_security", 4, 15)], [], [("secret", 10, 34)], []]


def test_rows_and_columns_stay(odd, odd_rows, empty):
    found = find_personal_data(odd)
    assert found.columns == [*odd.columns, "personal_data"]
    assert sorted(map(repr, found.drop("personal_data").collect())) == sorted(map(repr, odd.collect()))
    again = find_personal_data(found)
    assert again.columns == found.columns and again.count() == len(odd_rows)
    assert find_personal_data(empty).count() == 0


def test_redaction(spark):
    docs = spark.createDataFrame([("é me@x.org, 10.0.0.1!",), (None,), ("nothing",)], "text string")
    got = [r[0] for r in find_personal_data(docs).select(redact(F.col("text"), F.col("personal_data"))).collect()]
    assert got == ["é <email>, <ip>!", None, "nothing"]
