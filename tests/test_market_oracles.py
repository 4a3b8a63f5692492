"""Market-feed and FIX jobs against DuckDB SQL; load-time columns are left out of the comparison."""

from __future__ import annotations

import pytest

from tessera.plans import market
from tessera.plans.market import FIX_COLUMNS
from tessera.plans.sql import load, load_over
from tests.oracle import assert_same

KEY = ["trd_date", "symbol", "vendortime", "msgtype"]
CASES = {
    "route_market_feed": (market.route_market_feed, None),
    "market_halts": (market.market_halts, KEY + ["reasoncode", "statuscode", "updatetime", "message", "created_by"]),
    "market_price_bands": (market.market_price_bands,
                           KEY + ["limitdown", "limitup", "indicator", "effectivetime", "created_by"]),
    "market_best_quotes": (market.market_best_quotes, KEY + ["timeindex", "selector", "bid", "offer", "created_by"]),
    "ingest_fix_orders": (market.ingest_fix_orders, FIX_COLUMNS),
    "feed_fields_as_lines": (market.feed_fields_as_lines, None),
    "feed_to_parquet": (market.feed_to_parquet, None),
    "market_feed_rejects": (market.rejected_feed_lines, None),
}


def test_orders_during_halts_match_sql(spark, data_root):
    sql = load_over("flag_orders_during_halts", fix_orders="ingest_fix_orders", halts="market_halts")
    for folder in ("sf0.01", "odd"):
        assert assert_same(market.flag_orders_during_halts(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}") > 0
