"""Class balancing and category features.  All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tessera.ml.balancing import balance_by_centroids


def test_centres_stand_in_for_the_large_class(spark):
    rng = random.Random(1)
    places = [(0.0, 0.0, "a"), (100.0, 0.0, "b"), (0.0, 500.0, "c"), (100.0, 500.0, "d")]
    rows = [(0.0, x + rng.random(), y + rng.random(), c) for x, y, c in places * 300] + [(1.0, 50.0, 50.0, "z")] * 12 + [(0.0, None, 1.0, "n")]
    df = spark.createDataFrame(rows, "label double, x double, y double, c string").repartition(3)
    out = balance_by_centroids(df, ["x", "y"], "label", cell_rows=400)
    assert out.columns == df.columns and out.where("label = 1").count() == 12
    centres = out.where("label = 0").collect()
    assert 4 <= len(centres) <= 12
    # Each centre lies at one of the four places and has the category found there.
    for r in centres:
        assert any(x <= r["x"] <= x + 1 and y <= r["y"] <= y + 1 and r["c"] == c for x, y, c in places)
    assert {r["c"] for r in centres} == set("abcd")
