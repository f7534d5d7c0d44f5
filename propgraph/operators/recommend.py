"""SVD++ rating factorization (Koren, "Factorization meets the neighborhood", KDD 2008).

The model predicts ``mean + b_u + b_i + q_i . (p_u + |N(u)|^-1/2 * sum_{j in N(u)} y_j)``,
clamped to ``[min_rating, max_rating]``.

Training is a distributed batch-gradient loop over DataFrames.  Factor
vectors are stored as ``rank`` separate DOUBLE columns, so every
per-vertex gradient sum is a plain ``sum`` aggregate with map-side
combining.  Each pass:

1. joins the ratings, which stay laid out by item, to the item parameters and
   moves them to their users, where ``y_j`` is summed over each user's items;
2. joins the user parameters there and computes the error of the current prediction;
3. sums the errors and their products with the factors per user and per item.  The
   regularization terms are the same for all ratings of a vertex, so they are
   applied to the sums.

So a pass moves each rating twice: to its user, and as part of a sum back to its item.

A vertex with ``n`` ratings moves by ``(1 - (1 - lr)^n) / n`` times its
summed gradient: exactly ``lr`` times the gradient for one rating, and
never more than the mean gradient however many ratings a popular item has.
Summing raw gradients instead would multiply the step of a hot item by its
rating count and diverge.  As in the common batch formulation, ``y_i`` is
updated from the ratings of item ``i``.

Factors start as small uniform values drawn from a hash of the seed and
the vertex id, so a seed repeats the run and the result does not depend on partitioning.
An item's bias starts as its mean deviation from the global mean, and a user's as the mean of
what that leaves, both as if ``prior`` further ratings had no deviation: a few
ratings say little about the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propgraph.graph import attach
from propgraph.operators.iterate import iterative, Rounds


GRID = 16
BINS = 256


@dataclass(frozen=True)
class SvdConf:
    rank: int = 2
    passes: int = 10
    min_rating: float = 0.0
    max_rating: float = 5.0
    lr_bias: float = 0.007
    lr_factor: float = 0.007
    reg_bias: float = 0.005
    reg_factor: float = 0.015
    init_scale: float = 0.1
    prior: float = 5.0
    seed: int = 0


def _init(seed: int, salt: int, key: str, k: int, scale: float) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.lit(k), F.col(key))
    unit = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
    return (unit - F.lit(0.5)) * F.lit(scale)


def _step(n: Column, lr: float) -> Column:
    """Per-vertex step that scales a summed gradient: (1 - (1 - lr)^n) / n."""
    return (F.lit(1.0) - F.pow(F.lit(1.0 - lr), n)) / n


@dataclass(frozen=True)
class SvdModel:
    """What was learned: ``users`` have ``b_u``, ``p<k>`` and the whole bracket ``z<k>``; ``items`` have ``b_i``, ``q<k>`` and ``y<k>``."""

    users: DataFrame
    items: DataFrame
    mean: float
    conf: SvdConf

    def raw_score(self) -> Column:
        """The prediction before clamping, over the columns of both tables; terms of unknown items are 0."""
        dot = sum((F.coalesce(F.col(f"q{k}"), F.lit(0.0)) * F.col(f"z{k}") for k in range(self.conf.rank)), F.lit(0.0))
        return F.lit(self.mean) + F.col("b_u") + F.coalesce(F.col("b_i"), F.lit(0.0)) + dot

    def clamped(self, score: Column) -> Column:
        return F.least(F.greatest(score, F.lit(self.conf.min_rating)), F.lit(self.conf.max_rating))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` ``(user_id, item_id, ...)`` of known users, with ``prediction``."""
        users = self.users.withColumnRenamed("user_id", "_user")
        items = self.items.withColumnRenamed("item_id", "_item")
        joined = attach(attach(pairs, users, "user_id", "_user", "inner"), items, "item_id", "_item", "left")
        return joined.select(*pairs.columns, self.clamped(self.raw_score()).alias("prediction"))


def svd_plus_plus(ratings: DataFrame, conf: SvdConf = SvdConf()) -> tuple[DataFrame, float]:
    """Train SVD++ on ``(user_id, item_id, rating)`` and predict every training pair.

    Returns ``(predictions(user_id, item_id, rating, prediction), mean)``.
    """
    model = train_svd(ratings, conf)
    return model.predict(ratings.select("user_id", "item_id", F.col("rating").cast("double"))), model.mean


@iterative
def train_svd(ratings: DataFrame, conf: SvdConf = SvdConf()) -> SvdModel:
    """Learn the biases and factors of all users and items in ``(user_id, item_id, rating)``."""
    r = conf.rank
    ks = range(r)
    spark = ratings.sparkSession
    user_rounds, item_rounds = Rounds(spark), Rounds(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    train = ratings.select("user_id", "item_id", F.col("rating").cast("double")).repartition(parts, "item_id").persist()
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        raise ValueError("svd_plus_plus needs at least one rating")
    m = F.lit(float(mean))

    items = train.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("n_i"), F.sum(F.col("rating") - m).alias("off"))
    items = items.select(
        "item_id",
        "n_i",
        (F.col("off") / (F.col("n_i") + conf.prior)).alias("b_i"),
        *[_init(conf.seed, 2, "item_id", k, conf.init_scale).alias(f"q{k}") for k in ks],
        *[_init(conf.seed, 3, "item_id", k, conf.init_scale).alias(f"y{k}") for k in ks],
    )
    items, _ = item_rounds.advance(items)
    known = attach(train, items.select(F.col("item_id").alias("_item"), "b_i"), "item_id", "_item", "inner")
    users = known.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_u"), F.sum(F.col("rating") - m - F.col("b_i")).alias("off")
    )
    users = users.select(
        "user_id",
        "n_u",
        (F.col("off") / (F.col("n_u") + conf.prior)).alias("b_u"),
        *[_init(conf.seed, 1, "user_id", k, conf.init_scale).alias(f"p{k}") for k in ks],
    )
    users, _ = user_rounds.advance(users)

    def with_implicit(users: DataFrame, items: DataFrame) -> DataFrame:
        """Users with z_k = p_k + |N(u)|^-1/2 * sum of y_k over their items."""
        ysum = (
            train.select("user_id", "item_id")
            .join(items.select("item_id", *[f"y{k}" for k in ks]), "item_id")
            .groupBy("user_id")
            .agg(*[F.sum(f"y{k}").alias(f"s{k}") for k in ks])
        )
        norm = F.lit(1.0) / F.sqrt(F.col("n_u"))
        return users.join(ysum, "user_id").select(
            *users.columns, *[(F.col(f"p{k}") + norm * F.col(f"s{k}")).alias(f"z{k}") for k in ks]
        )

    def scored(users: DataFrame, items: DataFrame) -> DataFrame:
        """Every rating's error, with the factors that its gradients need."""
        own = Window.partitionBy("user_id")
        rows = train.join(items.drop("n_i"), "item_id").select(
            "user_id", "item_id", "rating", "b_i", *[f"q{k}" for k in ks], *[F.sum(f"y{k}").over(own).alias(f"s{k}") for k in ks]
        )
        norm = F.lit(1.0) / F.sqrt(F.col("n_u"))
        z = [F.col(f"p{k}") + norm * F.col(f"s{k}") for k in ks]
        raw = m + F.col("b_u") + F.col("b_i") + sum((F.col(f"q{k}") * z[k] for k in ks), F.lit(0.0))
        clamped = F.least(F.greatest(raw, F.lit(conf.min_rating)), F.lit(conf.max_rating))
        return rows.join(users, "user_id").select(
            "user_id",
            "item_id",
            (F.col("rating") - clamped).alias("err"),
            norm.alias("norm"),
            *[F.col(f"q{k}") for k in ks],
            *[z[k].alias(f"z{k}") for k in ks],
        )

    def moved(name: str, n: str, gradient: Column, lr: float, reg: float) -> Column:
        """A parameter after a step along its summed gradient, less the regularization of ``n`` ratings."""
        return (F.col(name) + _step(F.col(n), lr) * (gradient - F.lit(reg) * F.col(n) * F.col(name))).alias(name)

    bias, factor = (conf.lr_bias, conf.reg_bias), (conf.lr_factor, conf.reg_factor)
    for _ in range(conf.passes):
        errors = scored(users, items).persist()  # both gradients read it
        err = F.col("err")
        user_sums = errors.groupBy("user_id").agg(F.sum(err).alias("e"), *[F.sum(err * F.col(f"q{k}")).alias(f"eq{k}") for k in ks])
        item_sums = errors.groupBy("item_id").agg(
            F.sum(err).alias("e"), F.sum(err * F.col("norm")).alias("en"), *[F.sum(err * F.col(f"z{k}")).alias(f"ez{k}") for k in ks]
        )
        users = users.join(user_sums, "user_id").select(
            "user_id", "n_u", moved("b_u", "n_u", F.col("e"), *bias), *[moved(f"p{k}", "n_u", F.col(f"eq{k}"), *factor) for k in ks]
        )
        items = items.join(item_sums, "item_id").select(
            "item_id",
            "n_i",
            moved("b_i", "n_i", F.col("e"), *bias),
            *[moved(f"q{k}", "n_i", F.col(f"ez{k}"), *factor) for k in ks],
            *[moved(f"y{k}", "n_i", F.col("en") * F.col(f"q{k}"), *factor) for k in ks],
        )
        users, _ = user_rounds.advance(users)
        items, _ = item_rounds.advance(items)
        errors.unpersist()

    users, _ = user_rounds.advance(with_implicit(users, items))
    train.unpersist()
    return SvdModel(users, items, float(mean), conf)


def top_items(model: SvdModel, rated: DataFrame, k: int) -> DataFrame:
    """``(user_id, position, item_id, prediction)``: each user's ``k`` items of highest score without a row in ``rated``.

    Ties go to the smaller item.  Not every pair is scored.  Users with similar
    factors and a similar number of rated items share a cell, of which there is a
    bounded number.  In a cell, each item has a lowest and a highest possible score.  An
    item whose highest lies below the lowest of ``k`` others and as many more as a user of the cell has rated
    can't be among anyone's best there, so only the rest meet the cell's users.
    """
    ks = range(model.conf.rank)
    loop = Rounds(rated.sparkSession)
    own = rated.select("user_id", "item_id").distinct()
    counts = own.groupBy(F.col("user_id").alias("_user")).agg(F.count(F.lit(1)).alias("rated"))
    users = attach(model.users, counts, "user_id", "_user", "left").withColumn("rated", F.coalesce("rated", F.lit(0)))
    ends = users.agg(*(f(f"z{k}").alias(f"{f.__name__}{k}") for k in ks for f in (F.min, F.max))).first()
    grid = [
        F.least(F.floor((F.col(f"z{k}") - F.lit(ends[f"min{k}"])) * F.lit(GRID / ((ends[f"max{k}"] - ends[f"min{k}"]) or 1.0))), F.lit(GRID - 1))
        for k in ks
    ]
    users, _ = loop.advance(users.withColumn("cell", F.concat_ws("-", F.ceil(F.log2(F.col("rated") + 1)), *grid)))
    edges = [f(f"z{k}").alias(f"{name}{k}") for k in ks for name, f in (("low", F.min), ("high", F.max))]
    cells = users.groupBy("cell").agg((F.max("rated") + k).alias("wanted"), *edges)

    items = model.items.select("item_id", "b_i", *(f"q{k}" for k in ks))
    met = items.crossJoin(F.broadcast(cells))  # at most GRID ** rank cells for each power of two of rated items
    products = [(F.col(f"q{k}") * F.col(f"low{k}"), F.col(f"q{k}") * F.col(f"high{k}")) for k in ks]
    least = sum((F.least(*p) for p in products), F.col("b_i"))
    most = sum((F.greatest(*p) for p in products), F.col("b_i"))
    bins = met.groupBy("cell", "wanted", F.floor(least * BINS).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("cell").orderBy(F.desc("bin")))
    bar = bins.withColumn("above", above).where("above >= wanted").groupBy("cell").agg((F.max("bin") / BINS).alias("bar"))
    # A cell whose users have rated nearly everything has no bar.  The margin covers rounding.
    kept = met.withColumn("most", most).join(F.broadcast(bar), "cell", "left").where("bar is null or most >= bar - 1e-9")
    kept = kept.select(F.col("cell").alias("_cell"), *items.columns)

    same = (F.col("cell") == F.col("_cell")) & (F.hash("cell") == F.hash("_cell"))
    score = model.raw_score()
    found = users.join(kept, same).select("user_id", "item_id", score.alias("score")).join(own, ["user_id", "item_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id"))
    best = found.withColumn("position", place).where(F.col("position") <= k)
    return best.select("user_id", "position", "item_id", model.clamped(F.col("score")).alias("prediction"))
