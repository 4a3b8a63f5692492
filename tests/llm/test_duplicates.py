"""Near-duplicate groups and repeated lines against plain Python versions."""

from __future__ import annotations

import random
import re

from tessera.llm.line_dedup import delete_repeated_lines
from tessera.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from tests.llm.conftest import sentence


def _shingles(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _components(rows: list[tuple]) -> dict[tuple, int | None]:
    """All pairs compared; (doc_id, text) -> smallest id reached."""
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return {rows[i]: ids[group[i]] for i in range(len(rows))}


def _edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "edit" + str(rng.random())
    return " ".join(words)


def _check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = _components(rows)
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    by_id = {}
    for (i, text), component in expected.items():
        by_id.setdefault(i, set()).add((len(_shingles(text)), component))
    for r in found:
        assert (r.n_shingles, r.component_id) in by_id[r.doc_id]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    rows, passage = [], sentence(rng, 40)
    for base in range(12):
        text = sentence(rng, rng.choice([4, 6, 9, 30, 120, 400])) + (" " + passage if base % 3 == 0 else "")
        rows += [_edited(rng, text, rng.choice([0, 0, 1, 2, 3, 5])) for _ in range(8)]
    hot = sentence(rng, 150)
    rows += [_edited(rng, hot, rng.choice([0, 1, 2, 3, 4, 6])) for _ in range(80)]
    rng.shuffle(rows)
    _check(spark, list(enumerate(rows)))


def test_groups_of_odd_rows(spark, odd_rows):
    _check(spark, [r[:2] for r in odd_rows])


def test_one_of_each_group_stays(spark, odd, odd_rows, empty):
    kept = keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    texts = [r.text for r in kept.collect()]
    worded = [t for t in texts if _shingles(t)]
    assert {_shingles(t) for t in worded} <= {_shingles(r[1]) for r in odd_rows}
    assert len(worded) == len({_shingles(t) for t in worded})
    assert len(texts) - len(worded) == sum(not _shingles(r[1]) for r in odd_rows)
    assert keep_one_of_each_group(empty).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 30) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1].upper()), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4])]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text.lower() for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text == texts[4]] == [8]


def _repeated(rows: list[tuple], least: int) -> dict[int, list[int]]:
    """Every block of lines with enough words, and where it occurs first."""
    places: dict[tuple, list] = {}
    lines = {i: [(k, s) for k, s in enumerate((t or "").split("\n")) if s.split()] for i, t in rows}
    for i, content in sorted(lines.items()):
        for a in range(len(content)):
            for b in range(a, len(content)):
                if sum(len(s.split()) for _, s in content[a:b + 1]) >= least:
                    places.setdefault(tuple(s for _, s in content[a:b + 1]), []).append((i, a, b))
    gone: dict[int, set] = {i: set() for i in lines}
    for found in places.values():
        first = min(found)
        for i, a, b in found:
            if (i, a, b) != first:
                start = max(a, first[2] + 1) if i == first[0] else a
                gone[i] |= {lines[i][k][0] for k in range(start, b + 1)}
    return {i: sorted(g) for i, g in gone.items()}


def test_repeated_runs_equal_all_blocks(spark):
    rng = random.Random(5)
    pool = [sentence(rng, n) for n in (1, 3, 5, 8, 12, 30)]
    rows = [(i, "\n".join(rng.choice([*pool, "", sentence(rng, 4)]) for _ in range(rng.randint(1, 25)))) for i in range(25)]
    found = {r.doc_id: r for r in delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()}
    expected = _repeated(rows, 20)
    for i, text in rows:
        assert found[i].lines_deleted == expected[i]
        assert found[i].text == "\n".join(s for k, s in enumerate(text.split("\n")) if k not in expected[i])


def test_repeated_lines_of_odd_rows(odd, odd_rows, empty):
    out = delete_repeated_lines(odd)
    assert out.columns == [*odd.columns, "lines_deleted"] and out.count() == len(odd_rows)
    assert sum(r.text is None for r in out.collect()) == 1
    assert delete_repeated_lines(empty).count() == 0
