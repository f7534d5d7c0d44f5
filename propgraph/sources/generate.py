"""Synthetic graphs generated on the executors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MU, SIGMA = 4.0, 1.3
# Chance that a vertex finds no accepted draw among its attempts.
MISS_PROBABILITY = 1e-12
MAX_ATTEMPTS = 20_000


def _attempts(n: int) -> int:
    """Redraws per vertex so that all are rejected with probability below MISS_PROBABILITY."""
    accept = 0.5 * (1.0 + math.erf((math.log(n) - MU) / (SIGMA * math.sqrt(2.0)))) if n > 1 else 0.0
    if accept >= 1.0:
        return 1
    if accept <= 0.0:
        return 1
    return int(min(MAX_ATTEMPTS, math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-accept))))


def _uniform(seed: int, *cols) -> "F.Column":
    """A uniform draw in (0, 1) from a hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    # 53 random bits mapped to the open interval (0, 1)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def _standard_normal(seed: int, *cols) -> "F.Column":
    """A standard normal draw (Box-Muller) from two hashed uniforms."""
    u1 = _uniform(seed, F.lit(1), *cols)
    u2 = _uniform(seed, F.lit(2), *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)


def lognormal_graph(spark: SparkSession, num_vertices: int, seed: int = 0, num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """A directed graph whose out-degrees follow a log-normal distribution.

    Vertices are ``0 .. n-1``.  A vertex's out-degree is ``floor(exp(4.0 +
    1.3 Z))`` for a standard normal ``Z``, redrawn until it is below ``n``
    (clamping instead would distort the distribution for small ``n``); it
    becomes the vertex attribute ``out_degree``.  Targets are drawn uniformly
    with replacement, so self-loops and parallel edges occur.  Every draw is
    a hash of ``(seed, vertex, attempt or edge index)``, so the result does
    not depend on partitioning and a seed repeats it.  Returns
    ``(vertices(id, out_degree), edges(src, dst))``.
    """
    n = int(num_vertices)
    ids = spark.range(0, n, numPartitions=num_partitions)
    attempts = F.sequence(F.lit(0), F.lit(_attempts(n) - 1))
    draws = F.transform(
        attempts, lambda a: F.floor(F.exp(F.lit(MU) + F.lit(SIGMA) * _standard_normal(seed, F.col("id"), a))).cast("bigint")
    )
    accepted = F.filter(draws, lambda d: d < F.lit(n))
    vertices = ids.select(
        "id",
        F.coalesce(F.get(accepted, 0), F.lit(0).cast("bigint")).alias("out_degree"),
    )
    # sequence(0, d - 1) would count down for d = 0, so degree-0 vertices are filtered first
    edges = (
        vertices.where(F.col("out_degree") > 0)
        .select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("out_degree") - 1)).alias("k"))
        .select(
            "src",
            F.least(F.floor(_uniform(seed + 1, F.col("src"), F.col("k")) * F.lit(n)).cast("bigint"), F.lit(n - 1).cast("bigint")).alias("dst"),
        )
    )
    return vertices, edges
