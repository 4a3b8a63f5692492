"""Title change-feed jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from tessera.plans import titles
from tessera.plans.sql import load

CASES = {
    "replicate_title_inserts": titles.replicate_title_inserts,
    "latest_title_state": titles.latest_title_state,
    "title_key_range_query": titles.title_key_range_query,
    "explode_title_tags": titles.explode_title_tags,
    "flatten_title_images": titles.flatten_title_images,
    "explode_image_attributes": titles.explode_image_attributes,
}


def test_append_evolving_adds_column(spark, sf_mid):
    out = titles.append_evolving_titles(spark, sf_mid)
    assert "tags" in out.columns
    ins = titles.replicate_title_inserts(spark, sf_mid)
    assert out.count() == ins.count()
    without = out.where("tags is null").count()
    assert without == titles.change_records(spark, sf_mid).where(
        "event_name = 'INSERT' and new.tags.SS is null").count()
