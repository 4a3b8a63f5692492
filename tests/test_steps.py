"""Side effects the jobs promise: merges without rewrites, restarts, exports and trigger independence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import market, titles
from tessera.sources.tables import read_table
from tessera.streaming import messages


def test_title_state_merged_batch_by_batch(spark, sf_mid, scratch):
    changes = read_table(spark, sf_mid, "title_changes")
    cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    target = os.path.join(scratch, "titles")
    titles.merge_title_batch(changes.where(F.col("seq") <= cut), target, 0)
    titles.merge_title_batch(changes.where(F.col("seq") > cut), target, 1)
    merged = titles.read_title_state(spark, target)
    full = titles.latest_title_state(spark, sf_mid)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_account_state_restart_does_not_double_count(spark, sf_mid, scratch):
    ckpt, sink = os.path.join(scratch, "ckpt"), os.path.join(scratch, "sink")
    first = messages.stream_account_state(spark, sf_mid, checkpoint=ckpt, sink=sink).collect()
    again = messages.stream_account_state(spark, sf_mid, checkpoint=ckpt, sink=sink).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_halts_export_quotes_separators(spark, sf_mid, scratch):
    halts = market.market_halts(spark, sf_mid).drop("created_date")
    path = market.export_delimited(halts, os.path.join(scratch, "halts"))
    back = market.read_delimited_export(spark, path, halts.schema)
    assert back.exceptAll(halts).count() == 0 and halts.exceptAll(back).count() == 0
    assert halts.where(F.col("message").contains(",")).count() > 0
