"""House sales: distribution summaries, standardisation, a SQL-callable price model and a repeatable split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.ml.metrics import regression_metrics
from tessera.operators.aggregates import column_stats, exact_percentiles, five_number_summary
from tessera.sources.files import read_text_records
from tessera.sources.tables import read_table

SUMMARY_COLUMNS = ["price", "sqft_living", "sqft_lot", "bedrooms", "bathrooms"]
STATS_COLUMNS = ["price", "sqft_living", "grade", "bathrooms"]
SCALED_FEATURES = ["sqft_living", "sqft_lot", "bedrooms", "bathrooms", "grade", "yr_built"]


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def house_five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return five_number_summary(houses(spark, data_dir), SUMMARY_COLUMNS)


def house_price_iqr_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip code: mean price, quartiles, median and interquartile range (all null without any price)."""
    return price_quartiles(houses(spark, data_dir))


def price_quartiles(sales: DataFrame) -> DataFrame:
    q = exact_percentiles(sales, ["zipcode"], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    means = sales.groupBy(F.col("zipcode").alias("_zip")).agg(F.avg("price").alias("mean_price"))
    return q.join(means, q["zipcode"].eqNullSafe(means["_zip"])).select(
        "zipcode", "mean_price", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def house_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_stats(houses(spark, data_dir), STATS_COLUMNS)


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """(x - mean) / sample stddev per column; null stays null and a zero stddev gives 0.

    The means and deviations are one aggregate row, cross-joined (broadcast) to
    every row, so scaling is a single narrow pass.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    j = df.crossJoin(F.broadcast(stats))
    z = {f"{prefix}{c}": F.when(F.col(c).isNotNull(),
                                F.when(F.col(f"_s_{c}") == 0, F.lit(0.0))
                                .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))) for c in cols}
    return j.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def standardize_house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    h = houses(spark, data_dir).select("id", "date", *SCALED_FEATURES)
    return standardize(h, SCALED_FEATURES).select("id", "date", *[f"z_{c}" for c in SCALED_FEATURES])


# Coefficients of the fixed linear price model exposed to SQL.
PRICE_MODEL_SQL = ("50000 + 250 * sqft_living + 120000 * (grade - 7) + 500000 * waterfront + 40000 * view")


def register_price_model(spark: SparkSession, name: str = "house_price_model") -> str:
    """Register the fixed linear model as a SQL function of (sqft_living, grade, waterfront, view).

    A SQL function (not a Python UDF) so it compiles into the query's generated
    code and stays in the JVM.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(sqft_living DOUBLE, grade DOUBLE,
                 waterfront DOUBLE, view DOUBLE) RETURNS DOUBLE RETURN {PRICE_MODEL_SQL}""")
    return name


def house_price_sql_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the SQL-registered model over all houses: mse, rmse, mae, r2, explained variance, max error."""
    fn = register_price_model(spark)
    scored = houses(spark, data_dir).selectExpr("price", f"{fn}(sqft_living, grade, waterfront, view) AS prediction")
    return regression_metrics(scored, "prediction", "price")


def split_column(df: DataFrame, test_share: float = 0.2, seed: int = 42, out: str = "split") -> DataFrame:
    """'train' or 'test' from a hash of the whole row and the seed.

    The same row always lands on the same side, identical rows go together and
    the split needs no ordering or shuffle, so it repeats across runs and
    partitionings.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn(out, F.when(u < test_share, "test").otherwise("train"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    h = houses(spark, data_dir)
    return split_column(h).select("id", "date", "price", "split")


HOUSE_SCHEMA = T.StructType([T.StructField(name, kind()) for name, kind in {
    "id": T.LongType, "date": T.StringType, "price": T.DoubleType, "bedrooms": T.IntegerType,
    "bathrooms": T.DoubleType, "sqft_living": T.IntegerType, "sqft_lot": T.IntegerType, "floors": T.DoubleType,
    "waterfront": T.IntegerType, "view": T.IntegerType, "condition": T.IntegerType, "grade": T.IntegerType,
    "sqft_above": T.IntegerType, "sqft_basement": T.IntegerType, "yr_built": T.IntegerType,
    "yr_renovated": T.IntegerType, "zipcode": T.StringType, "lat": T.DoubleType, "long": T.DoubleType,
    "sqft_living15": T.IntegerType, "sqft_lot15": T.IntegerType}.items()])


def load_house_records(spark: SparkSession, path: str) -> DataFrame:
    """Typed house sales from semicolon-separated text; headers and incomplete records drop."""
    return read_text_records(spark, path, ";", HOUSE_SCHEMA)
