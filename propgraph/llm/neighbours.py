"""Approximate nearest neighbours by cosine, from a graph that NN-descent builds.

Every vector starts with the nearest of a few random groups.  Then, round by round,
neighbours of the same vector are compared with each other and every vector
keeps the nearest it has met, until hardly any list changes.  A query walks
the graph greedily from its own vector: the neighbours of the nearest vectors
found so far are looked at until they bring nothing nearer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propgraph.llm.maxscore import usable
from propgraph.llm.tables import map_groups, stored

DEGREE = 48
GROUPS = 3
GROUP_ROWS = 512
BEAM = 24
SETTLED = 0.01


def _nearest(rows: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` highest ``score`` for each key; Spark drops most rows before it shuffles them."""
    order = Window.partitionBy(key).orderBy(F.desc("score"), "b" if key == "a" else "node")
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def _floats(column: pa.ChunkedArray, kind=np.float16) -> np.ndarray:
    """Binary cells of equal length as a matrix."""
    rows = len(column)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1).astype(np.float32)


def _compare_groups(table: pa.Table, each: int) -> pa.Table:
    """Within each group ``g``, the ``each`` nearest of every member that beat its ``bar``."""
    group, node, bar = (table[name].to_numpy() for name in ("g", "node", "bar"))
    vectors = _floats(table["unit"])
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.concatenate([begins, [len(group)]]))
    out = []
    for size in np.unique(sizes[sizes > 1]):
        step = max(1, (1 << 22) // int(size) ** 2)
        same = begins[sizes == size]
        for at in range(0, len(same), step):
            rows = same[at : at + step, None] + np.arange(size)
            x = vectors[rows]
            near = x @ x.transpose(0, 2, 1)
            near[:, np.arange(size), np.arange(size)] = -2
            top = np.argpartition(-near, min(each, size - 1) - 1, axis=2)[:, :, :each]
            score = np.take_along_axis(near, top, axis=2)
            a = np.broadcast_to(node[rows][:, :, None], top.shape)
            b = np.take_along_axis(np.broadcast_to(node[rows][:, None, :], near.shape), top, axis=2)
            better = (score > bar[rows][:, :, None]) & (a != b)
            out.append((a[better], b[better], score[better]))
    a, b, score = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (group[:0], group[:0], bar[:0])
    return pa.table({"a": a, "b": b, "score": score.astype(np.float32)})


def neighbour_graph(units: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Edges ``(a, b, score)`` from each of ``(node, unit)`` to about its ``degree`` nearest.

    ``unit`` holds a vector of length 1 as 16-bit floats.
    """
    n = units.count()
    edge = "a long, b long, score float"
    # Groups of different draws overlap, so that lists can spread from one group to others.
    draw = F.explode(F.array(*map(F.lit, range(GROUPS)))).alias("draw")
    group = F.xxhash64("draw", F.pmod(F.xxhash64("draw", "node"), F.lit(max(1, n // GROUP_ROWS)))).alias("g")
    first = units.select("node", "unit", draw).select(group, "node", "unit", F.lit(-2.0).cast("float").alias("bar"))
    first = map_groups(first, "g", lambda t: _compare_groups(t, degree), edge)
    edges = stored(_nearest(first.distinct(), "a", degree), "neighbour-graph")
    while True:
        # Both ends know of an edge, but nobody's list is longer than twice the degree.
        both = edges.select("a", "b", "score").union(edges.select("b", "a", "score")).distinct()
        around = _nearest(both, "a", 2 * degree).select(F.col("a").alias("g"), F.col("b").alias("node"))
        bars = edges.groupBy("a").agg(
            F.when(F.count(F.lit(1)) >= degree, F.min("score")).otherwise(F.lit(-2.0)).cast("float").alias("bar")
        )
        known = units.join(bars.withColumnRenamed("a", "node"), "node", "left").fillna(-2.0, ["bar"])
        met = map_groups(around.join(known, "node"), "g", lambda t: _compare_groups(t, 3 * degree // 8), edge)
        merged = edges.withColumn("old", F.lit(1)).union(met.withColumn("old", F.lit(0)))
        merged = merged.groupBy("a", "b").agg(F.max("score").alias("score"), F.max("old").alias("old"))
        edges = stored(_nearest(merged, "a", degree), "neighbour-graph")
        if edges.where("old = 0").count() <= SETTLED * degree * n:
            return edges.select("a", "b", "score")


def search_graph(edges: DataFrame, units: DataFrame, starts: DataFrame, beam: int = BEAM) -> DataFrame:
    """Walk greedily from each ``starts.node``; returns ``(query, node, score)``, ``beam`` rows for each.

    The walk ends for a query when the neighbours of all its ``beam`` nearest are known.
    """
    links = edges.select("a", "b")
    asked = starts.select(F.col("node").alias("query")).distinct()
    queries = stored(asked.join(units, asked["query"] == units["node"]).select("query", F.col("unit").alias("sought")), "neighbour-queries")

    @F.arrow_udf("float")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_floats(a) * _floats(b)).sum(axis=1), pa.float32())

    found = queries.select("query", F.col("query").alias("node"), F.lit(1.0).cast("float").alias("score"), F.lit(0).alias("open"))
    new = queries.select("query", F.col("query").alias("node"))
    while True:
        steps = new.join(links, new["node"] == links["a"]).select("query", F.col("b").alias("node")).distinct()
        steps = steps.join(found.select("query", "node"), ["query", "node"], "left_anti")
        scored = steps.join(units, "node").join(queries, "query")
        scored = scored.select("query", "node", cosine("unit", "sought").alias("score"), F.lit(1).alias("open"))
        found = stored(_nearest(found.withColumn("open", F.lit(0)).union(scored), "query", beam), "neighbour-walk")
        new = found.where("open = 1").select("query", "node")
        if new.isEmpty():
            return found.select("query", "node", "score")


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the ``k`` vectors of largest cosine with each query, from ``(vec_id, embedding)``.

    ``is_query`` marks the rows to search for; each is compared with all others.
    Vectors that are null, zero or have null or non-finite components take no
    part, nor do those whose length differs from the most common one.  Equal vectors are
    one node of the graph and are told apart again in the result.  Scores are
    cosines of the original vectors in double precision; ties go to the smaller
    ``vec_id``.  Returns ``(query_id, rank, vec_id, score)``; an empty
    table gives no rows.
    """
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("x"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("x"))).where(F.exists("x", lambda x: x != 0))
    common = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("x") == (common["n"] if common else 0))
    same = Window.partitionBy("key").orderBy("vec_id")
    keyed = stored(rows.withColumn("key", F.sha2(F.array_join("x", ",").cast("binary"), 256)), "neighbour-vectors")
    nodes = stored(keyed.groupBy("key").agg(F.min("vec_id").alias("node"), F.first("x").alias("x")), "neighbour-nodes")

    @F.arrow_udf("binary")
    def unit(x: pa.Array) -> pa.Array:
        matrix = x.flatten().to_numpy().reshape(len(x), -1)
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return pa.array([row.tobytes() for row in matrix.astype(np.float16)], pa.binary())

    units = stored(nodes.select("node", unit("x").alias("unit")), "neighbour-units")
    asking = stored(keyed.where("asks").select(F.col("vec_id").alias("query_id"), "key").join(nodes.select("key", "node"), "key").select("query_id", "node"), "neighbour-asking")
    near = search_graph(neighbour_graph(units), units, asking)

    @F.arrow_udf("double")
    def exact(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy().reshape(len(x), -1) for x in (a, b))
        a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a, b))
        return pa.array((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)), pa.float64())

    best = _nearest(near, "query", 3 * k)
    best = best.join(nodes.select(F.col("node").alias("query"), F.col("x").alias("sought")), "query").join(nodes, "node")
    best = _nearest(best.select("query", "node", "key", exact("sought", "x").alias("score")), "query", k + 1)
    # Of equal vectors, no query can need more than the first k besides itself.
    members = keyed.select("key", "vec_id").withColumn("_rank", F.row_number().over(same)).where(F.col("_rank") <= k + 1)
    answers = stored(best.join(members, "key").select(F.col("query").alias("node"), "vec_id", "score"), "neighbour-answers")
    answers = answers.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    ).where(F.col("_rank") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asking.join(answers, "node")
        .where("vec_id <> query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five nearest others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_cosine(rows, F.col("vec_id") % 50 == 0, 5)
