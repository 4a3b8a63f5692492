"""Columns of the caller keep their values, whatever they are called.  All texts are made up."""

import pytest

from tessera.llm.host_reputation import filter_urls
from tessera.llm.line_dedup import delete_repeated_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from tessera.llm.quotes import link_conversations

NAMES = ["text_key", "row", "_key", "_id", "node", "root", "k", "mean", "upper", "domain", "up", "next", "_lines", "_slot", "rank", "a.b"]
OPERATORS = {
    "repeated lines": delete_repeated_lines,
    "near-duplicates": keep_one_of_each_group,
    "mix": mix_sources,
    "urls": lambda df: filter_urls(df, [("x.org", "/", "block")]),
    "quotes": link_conversations,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_values_stay(spark, name):
    rows = [(i, i, f"text number {i} is made up", "s", f"http://x{i}.org/", *(f"{c} {i}" for c in NAMES)) for i in range(4)]
    schema = "doc_id long, message_id long, text string, source string, url string, " + ", ".join(f"`{c}` string" for c in NAMES)
    df = spark.createDataFrame(rows, schema)
    out = OPERATORS[name](df)
    assert out.columns[:len(df.columns)] == df.columns
    assert sorted(tuple(r)[:len(df.columns)] for r in out.collect()) == rows


def test_ids_of_other_types_are_refused(spark):
    with pytest.raises(TypeError, match="whole number"):
        near_duplicate_groups(spark.createDataFrame([("x", "y")], "doc_id string, text string"))
