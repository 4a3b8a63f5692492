"""K-means profiles: house clusters with silhouette, merchant location hotspots by time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import date_and_time
from tessera.plans.houses import houses
from tessera.session import run_folder
from tessera.sources.tables import read_table


PROFILE_FEATURES = ["sqft_living", "grade", "price"]


def house_cluster_profiles(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1,
                           model_dir: str | None = None) -> DataFrame:
    """K-means on standardised (sqft_living, grade, price); per cluster size, raw means and the silhouette.

    The model is saved with its standardisation, so it can score raw features elsewhere.
    """
    h = houses(spark, data_dir).select(*PROFILE_FEATURES).na.drop(subset=PROFILE_FEATURES)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(h)
    model.write().overwrite().save(model_dir or run_folder(spark, "house_kmeans"))
    assigned = model.transform(h)
    silhouette = ClusteringEvaluator(featuresCol="features", predictionCol="cluster",
                                     distanceMeasure="squaredEuclidean").evaluate(assigned)
    return (assigned.groupBy(F.col("cluster").cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("size"), F.avg("sqft_living").alias("mean_sqft_living"),
                 F.avg("grade").alias("mean_grade"), F.avg("price").alias("mean_price"))
            .withColumn("silhouette", F.lit(float(silhouette))))


def score_requests(requests: DataFrame, request_col: str, split: Callable[[str], tuple], fields: str, model_dir: str) -> DataFrame:
    """The fields of delimited requests and the answer of a saved model (its ``cluster``), one row per request.

    ``split`` is the caller's: it takes the text of a request and returns the values of ``fields`` (names and
    types, as DDL).  The model is a saved pipeline that reads these fields.
    """
    @F.udf(f"struct<{fields}>", useArrow=True)
    def record(text: str) -> tuple:
        return split(text)

    parsed = requests.select(record(request_col).alias("r")).select("r.*")
    scored = PipelineModel.load(model_dir).transform(parsed)
    return scored.select(*parsed.columns, F.col("cluster").cast("int").alias("cluster"))


def merchant_geo_hotspots(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Ten merchant-location clusters; transactions per cluster by month, day and hour, with the centre.

    The ``k`` centres are tiny and fixed in number, so they are joined back as a
    broadcast table.
    """
    tx = read_table(spark, data_dir, "card_txns").select("merch_lat", "merch_long", "trans_date", "trans_time")
    v = VectorAssembler(inputCols=["merch_lat", "merch_long"], outputCol="features").transform(tx)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(v)
    centres = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, centre_lat double, centre_long double")
    a = model.transform(v).withColumn("ts", date_and_time("trans_date", "trans_time"))
    counts = a.groupBy(F.col("cluster").cast("int").alias("cluster"), F.month("ts").alias("month"),
                       F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("txn_count"))
    return counts.join(F.broadcast(centres), "cluster").select("cluster", "month", "day", "hour", "txn_count",
                                                               "centre_lat", "centre_long")
