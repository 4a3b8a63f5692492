"""House price regressions: elastic-net linear model, regression tree and boosted trees."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.metrics import regression_metrics
from tessera.operators.relational import union_all
from tessera.plans.houses import houses, split_column
from tessera.session import run_folder
from tessera.sources.files import write_files

HOUSE_FEATURES = ["sqft_living", "sqft_lot", "bedrooms", "bathrooms", "floors", "waterfront", "view", "condition",
                  "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "lat", "long"]
TARGET = "price"


def house_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rows with every feature present, assembled, split 80/20 as the repeatable house split."""
    h = houses(spark, data_dir).na.drop(how="any", subset=HOUSE_FEATURES)
    h = split_column(h)
    v = VectorAssembler(inputCols=HOUSE_FEATURES, outputCol="features").transform(h)
    return v.where(F.col("split") == "train"), v.where(F.col("split") == "test")


def _fit_and_score(spark: SparkSession, data_dir: str, estimator) -> tuple[DataFrame, DataFrame]:
    train, test = house_split(spark, data_dir)
    model = estimator.fit(train)
    pred = model.transform(test).select("id", "date", "price", "prediction")
    return pred, regression_metrics(pred, "prediction", "price")


def linear_estimator():
    return LinearRegression(featuresCol="features", labelCol=TARGET, regParam=1.0, elasticNetParam=0.8, maxIter=100)


def tree_estimator():
    return DecisionTreeRegressor(featuresCol="features", labelCol=TARGET, maxDepth=10, maxBins=20, seed=3)


def boosted_estimator():
    return GBTRegressor(featuresCol="features", labelCol=TARGET, maxIter=10, maxDepth=6, stepSize=0.3, seed=3,
                        lossType="squared")


ESTIMATORS = {"linear": linear_estimator, "tree": tree_estimator, "boosted": boosted_estimator}


def score_house_prices(spark: SparkSession, data_dir: str, model: str, out_dir: str | None = None) -> DataFrame:
    """Predictions for the test split; their rmse, mae and r2 are written as JSON to ``out_dir`` (a run folder unless named)."""
    predicted, metrics = _fit_and_score(spark, data_dir, ESTIMATORS[model]())
    write_files(metrics, f"{out_dir or run_folder(spark, f'house_price_{model}')}/metrics", "json")
    return predicted


def house_price_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return score_house_prices(spark, data_dir, "linear", out_dir)


def house_price_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return score_house_prices(spark, data_dir, "tree", out_dir)


def house_price_boosted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return score_house_prices(spark, data_dir, "boosted", out_dir)


def house_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split regression metrics of the three house models, one row per model."""
    return union_all([_fit_and_score(spark, data_dir, estimator())[1].withColumn("model", F.lit(name)) for name, estimator in ESTIMATORS.items()])
