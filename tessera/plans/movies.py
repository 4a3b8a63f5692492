"""Movie ratings and catalogue: first-rating matrix, latest ratings, genre profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import pivot_with_default
from tessera.operators.joins import join_pairs
from tessera.sources.tables import read_table


def pivot_movie_ratings(spark: SparkSession, data_dir: str, movie_ids=(1, 2, 3, 4, 5),
                        default: float = 3.0) -> DataFrame:
    """User-by-movie matrix of first ratings (earliest ts, then lowest rating) with a default."""
    r = read_table(spark, data_dir, "movie_ratings")
    rated = r.where(F.col("rating").isNotNull())
    p = pivot_with_default(rated, "user_id", "movie_id", "rating", list(movie_ids),
                           [f"movie_{m}" for m in movie_ids], default, [F.col("ts"), F.col("rating")])
    users = r.select("user_id").distinct()
    return users.join(p, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(f"movie_{m}"), F.lit(default).cast("float")).alias(f"movie_{m}")
                     for m in movie_ids])


def latest_movie_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, movie): the latest rating and its time (ties by higher rating, null lowest), and the count."""
    r = read_table(spark, data_dir, "movie_ratings")
    order = F.struct(F.col("ts"), F.col("rating").isNotNull(), F.col("rating"))
    return (r.groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "ts"), order).alias("_l"), F.count(F.lit(1)).alias("n_ratings"))
            .select("user_id", "movie_id", F.col("_l.rating").alias("rating"), F.col("_l.ts").alias("ts"),
                    "n_ratings"))


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "movies")
    g = F.split("genres", r"\|", -1)
    return m.select("movie_id", F.size(g).alias("n_genres"), F.array_contains(g, "Drama").alias("is_drama"),
                    F.sort_array(g, asc=False).alias("genres_desc"))


def pair_ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating of a catalogued movie beside the movie, both as whole records for nested storage."""
    return join_pairs(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movies"),
                      "movie_id", "movie_id", "rating", "movie")
