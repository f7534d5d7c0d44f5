"""Jobs over user-to-page ratings (``ratings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.operators.recommend import SvdConf, svd_plus_plus, top_items, train_svd
from propgraph.session import stable_dir, work_dir
from propgraph.sources.tables import current_ratings, read_table, upsert_latest


def current_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ratings into a table keyed by (user, item) and return the live ratings.

    The table keeps the latest rating per pair, including a NULL rating as a
    deletion marker, so an older rating applied later never revives a pair;
    pairs whose latest rating is NULL are left out of the result.
    """
    ratings = read_table(spark, data_dir, "ratings").select("user_id", "item_id", "rating", "rated_at")
    table = upsert_latest(spark, stable_dir(spark, "current_ratings", data_dir), ratings, ["user_id", "item_id"], "rated_at")
    return table.where(F.col("rating").isNotNull())


def svd_plus_plus_predictions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """SVD++ (rank 2, 10 passes) trained on the latest ratings; a prediction per training pair."""
    train = current_ratings(read_table(spark, data_dir, "ratings"))
    predictions, _ = svd_plus_plus(train, SvdConf(seed=seed))
    return predictions


def rating_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Learn the SVD++ model and write its biases and factors as a table, from which any user and page can be scored."""
    model = train_svd(current_ratings(read_table(spark, data_dir, "ratings")), SvdConf(seed=seed))

    def vector(name: str):
        return F.array(*(F.col(f"{name}{k}") for k in range(model.conf.rank)))

    users = model.users.select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("b_u").alias("bias"), vector("p").alias("factors"), vector("z").alias("implicit")
    )
    pages = model.items.select(F.lit("page"), "item_id", "b_i", vector("q"), vector("y"))
    out = work_dir(spark, "rating_model")
    users.union(pages).withColumn("mean", F.lit(model.mean)).write.parquet(out)
    return spark.read.parquet(out)


def rating_holdout_predictions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Predict each user's latest rating with a model that has seen only the earlier ones.

    Users with a single rated page are trained on, not held out.
    """
    pairs = current_ratings(read_table(spark, data_dir, "ratings"))
    latest = pairs.groupBy(F.col("user_id").alias("_user")).agg(
        F.max(F.struct("rated_at", "item_id")).alias("last"), F.count(F.lit(1)).alias("n")
    )
    marked = pairs.join(latest, F.col("user_id") == F.col("_user"))
    marked = marked.withColumn("held_out", (F.col("n") > 1) & (F.col("item_id") == F.col("last.item_id"))).persist()
    model = train_svd(marked.where("not held_out").select("user_id", "item_id", "rating"), SvdConf(seed=seed))
    return model.predict(marked.where("held_out").select("user_id", "item_id", "rating"))


def page_recommendations(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """The ten pages that each user has not rated and is expected to rate highest."""
    ratings = read_table(spark, data_dir, "ratings")
    return top_items(train_svd(current_ratings(ratings), SvdConf(seed=seed)), ratings, k)


# Reference SQL (DuckDB dialect, tables as views under their own names).
CURRENT_RATINGS_SQL = """SELECT user_id, item_id, rating, rated_at FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC) = 1 AND rating IS NOT NULL"""
