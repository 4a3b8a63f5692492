"""Laws of the clustering and hashed TF-IDF jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.ml import clustering
from tessera.plans.houses import houses
from tessera.sources.tables import read_table


def test_geo_hotspots_laws(spark, sf_mid):
    out = clustering.merchant_geo_hotspots(spark, sf_mid)
    assert out.agg(F.sum("txn_count")).first()[0] == read_table(spark, sf_mid, "card_txns").count()
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= set(range(10))
    centres = {r["cluster"]: (r["centre_lat"], r["centre_long"]) for r in out.select(
        "cluster", "centre_lat", "centre_long").distinct().collect()}
    assert len(centres) <= 10


def test_house_clusters_add_up_and_repeat(spark, sf_mid, scratch):
    a = clustering.house_cluster_profiles(spark, sf_mid, model_dir=f"{scratch}/a").orderBy("cluster").collect()
    b = clustering.house_cluster_profiles(spark, sf_mid, model_dir=f"{scratch}/b").orderBy("cluster").collect()
    rows = houses(spark, sf_mid).na.drop(subset=["sqft_living", "grade", "price"]).count()
    assert sum(r["size"] for r in a) == rows
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert -1.0 <= a[0]["silhouette"] <= 1.0


def test_category_index_one_hot_law(spark, sf_mid):
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array
    from tessera.plans.cards import index_card_categories
    idx = index_card_categories(spark, sf_mid)
    n = idx.count()
    enc = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(idx.withColumn("i", F.col("index").cast("double")))
    vecs = enc.transform(idx.withColumn("i", F.col("index").cast("double"))) \
        .select("index", vector_to_array("v").alias("a")).collect()
    for r in vecs:
        assert len(r["a"]) == n - 1
        if r["index"] == n - 1:
            assert sum(r["a"]) == 0
        else:
            assert r["a"][r["index"]] == 1.0 and sum(r["a"]) == 1.0
    counts = [r["rows"] for r in idx.orderBy("index").collect()]
    assert counts == sorted(counts, reverse=True)
