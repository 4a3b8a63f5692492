"""Matrix factorisation of movie ratings: explicit RMSE, top-k recommendations, implicit preferences."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.ml.features import hash_split
from tessera.operators.joins import bounded_broadcast
from tessera.plans.movies import latest_movie_rating
from tessera.session import run_folder
from tessera.sources.files import write_files
from tessera.sources.tables import read_table

NUMBERING_GROUPS = 1024


def numbered_users(ratings: DataFrame) -> DataFrame:
    """(user_id, user): consecutive whole numbers for all users, since ALS takes 32-bit ids only.

    Users are numbered within hash groups, which then line up one behind the other.
    """
    users = ratings.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn(
        "_group", F.pmod(F.xxhash64("user_id"), F.lit(NUMBERING_GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = users.groupBy("_group").count().select("_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("user_id")) - 1
    return users.join(starts, "_group").select("user_id", (F.col("_start") + place).cast("int").alias("user"))


def cleaned_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per (user, movie) with null and zero ratings dropped, and the user's number."""
    r = latest_movie_rating(spark, data_dir).where(F.col("rating").isNotNull() & (F.col("rating") != 0))
    return r.join(numbered_users(r), "user_id").select(
        "user_id", "user", F.col("movie_id").alias("movie"), F.col("rating").cast("float"))


def explicit_als(seed: int = 3) -> ALS:
    return ALS(maxIter=5, regParam=0.1, userCol="user", itemCol="movie", ratingCol="centered",
               coldStartStrategy="drop", seed=seed)


def fit_explicit(ratings: DataFrame, seed: int = 3):
    """Explicit factorisation of ratings centred on their mean; returns (model, mean).

    ALS has no bias terms, so the factors would otherwise spend their few
    iterations learning the overall level; predictions add the mean back.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    model = explicit_als(seed).fit(ratings.withColumn("centered", F.col("rating") - F.lit(mean)))
    return model, float(mean)


def movie_als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of explicit factorisation on an 80/20 split; cold-start test rows are dropped."""
    r = cleaned_ratings(spark, data_dir)
    train, test = hash_split(r, ["user", "movie"], 0.2)
    model, mean = fit_explicit(train)
    pred = model.transform(test).withColumn("prediction", F.col("prediction") + F.lit(mean))
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(pred)
    return pred.agg(F.count(F.lit(1)).alias("test_rows")).withColumn("rmse", F.lit(float(rmse)))


def _with_titles(recs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    movies = bounded_broadcast(read_table(spark, data_dir, "movies").select("movie_id", "title"))
    return recs.join(movies, "movie_id", "left")


def recommend_movies(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Each user's ``k`` best movies by predicted rating, ranked from 1, with titles.

    Each movie's ``k`` best users by the same model are written to ``out_dir`` (a run folder unless named).
    """
    ratings = cleaned_ratings(spark, data_dir)
    model, mean = fit_explicit(ratings)
    write_files(_best_users(model, mean, ratings, k), f"{out_dir or run_folder(spark, 'recommendations')}/best_users")
    recs = model.recommendForAllUsers(k).join(ratings.select("user", "user_id").distinct(), "user").select("user_id", F.posexplode("recommendations").alias("pos", "r"))
    recs = recs.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("r.movie").alias("movie_id"), (F.col("r.rating") + F.lit(mean)).cast("float").alias("score"))
    return _with_titles(recs, spark, data_dir).select("user_id", "rank", "movie_id", "title", "score")


def _best_users(model: ALSModel, mean: float, ratings: DataFrame, k: int) -> DataFrame:
    recs = model.recommendForAllItems(k).select(F.col("movie").alias("movie_id"),
                                                F.posexplode("recommendations").alias("pos", "r"))
    recs = recs.withColumn("user", F.col("r.user")).join(ratings.select("user", "user_id").distinct(), "user")
    return recs.select("movie_id", (F.col("pos") + 1).cast("int").alias("rank"), "user_id",
                       (F.col("r.rating") + F.lit(mean)).cast("float").alias("score"))


def best_users_per_movie(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each movie's ``k`` best users by predicted rating."""
    ratings = cleaned_ratings(spark, data_dir)
    return _best_users(*fit_explicit(ratings), ratings, k)


def implicit_movie_preferences(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Implicit-feedback factorisation on how often each user rated each movie; top ``k`` per user."""
    r = read_table(spark, data_dir, "movie_ratings")
    counts = r.join(numbered_users(r), "user_id").groupBy("user_id", "user", F.col("movie_id").alias("movie")) \
        .agg(F.count(F.lit(1)).cast("float").alias("plays"))
    als = ALS(maxIter=10, regParam=0.2, implicitPrefs=True, alpha=1.0, userCol="user", itemCol="movie",
              ratingCol="plays", coldStartStrategy="drop", seed=3)
    model = als.fit(counts)
    recs = model.recommendForAllUsers(k).join(counts.select("user", "user_id").distinct(), "user").select("user_id", F.posexplode("recommendations").alias("pos", "r"))
    recs = recs.select("user_id", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("r.movie").alias("movie_id"), F.col("r.rating").alias("preference"))
    return _with_titles(recs, spark, data_dir).select("user_id", "rank", "movie_id", "title", "preference")
