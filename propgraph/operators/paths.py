"""Shortest distances and landmark hop counts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.operators.iterate import iterative, DEFAULT_CHECKPOINT_EVERY, ConvergenceError, Rounds
from propgraph.operators.messaging import MessageEdges

LARGEST_DOUBLE = 1.7976931348623157e308


@iterative
def shortest_distances(
    vertex_ids: DataFrame,
    edges: DataFrame,
    source_id: int,
    weight: str = "weight",
    unreachable: float | None = None,
    max_rounds: int | None = None,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Weighted, directed distances from ``source_id`` to every vertex.

    A frontier-based Bellman-Ford: only vertices whose distance improved in
    the previous round relax their out-edges, so each round moves messages
    for the changed part of the graph only.  Edges with a NULL weight are
    ignored and parallel edges collapse to their lightest weight.  Weights
    must be non-negative and the source must be a vertex; otherwise the call
    raises.  Unreachable vertices get ``unreachable`` (NULL by default).
    Returns ``(id, distance)``.
    """
    spark = vertex_ids.sparkSession
    pairs = (
        edges.where(F.col(weight).isNotNull())
        .groupBy("src", "dst")
        .agg(F.min(F.col(weight)).cast("double").alias("w"))
    )
    pairs.persist(StorageLevel.MEMORY_AND_DISK)  # the check and the layout read it
    try:
        if pairs.agg(F.count_if(F.col("w") < 0)).first()[0]:
            raise ValueError("shortest_distances needs non-negative edge weights")
        if not vertex_ids.where(F.col("id") == F.lit(source_id)).limit(1).count():
            raise ValueError(f"source {source_id} is not a vertex of the graph")
        layout = MessageEdges(pairs)
    finally:
        pairs.unpersist()

    loop = Rounds(spark, checkpoint_every)
    is_source = F.col("id") == F.lit(source_id)
    state = (
        vertex_ids.select(
            "id",
            F.when(is_source, F.lit(0.0)).alias("distance"),
            is_source.alias("changed"),
        )
        .repartition(layout.num_partitions, "id")
    )
    state, changed = loop.advance(state, F.col("changed"))
    while changed:
        if max_rounds is not None and loop.round > max_rounds:
            loop.release()
            layout.unpersist()
            raise ConvergenceError(f"shortest_distances did not converge in {max_rounds} rounds")
        frontier = state.where("changed").select("id", "distance")
        offers = (
            layout.gather(frontier)
            .groupBy("dst")
            .agg(F.min(F.col("distance") + F.col("w")).alias("offer"))
        )
        better = F.col("offer").isNotNull() & (F.col("distance").isNull() | (F.col("offer") < F.col("distance")))
        state = state.join(offers, state["id"] == offers["dst"], "left").select(
            "id",
            F.when(better, F.col("offer")).otherwise(F.col("distance")).alias("distance"),
            better.alias("changed"),
        )
        state, changed = loop.advance(state, F.col("changed"))
    layout.unpersist()
    distance = F.col("distance")
    if unreachable is not None:
        distance = F.coalesce(distance, F.lit(float(unreachable)))
    return state.select("id", distance.alias("distance"))


@iterative
def landmark_distances(
    vertex_ids: DataFrame,
    edges: DataFrame,
    landmarks: list[int],
    max_rounds: int | None = None,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Hop counts from every vertex to each landmark, along edge direction.

    A multi-source breadth-first search from all landmarks at once over the
    reversed edges, carrying ``(vertex, landmark)`` pairs; each round expands
    only the pairs first reached in the round before.  Pairs that are never
    reached get no row.  Returns ``(id, landmark, hops)``.
    """
    spark = vertex_ids.sparkSession
    loop = Rounds(spark, checkpoint_every)
    reversed_pairs = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct()
    layout = MessageEdges(reversed_pairs)
    marks = spark.createDataFrame([(int(x),) for x in landmarks], "id bigint")
    seeds = vertex_ids.select("id").join(marks, "id").select(
        "id", F.col("id").alias("landmark"), F.lit(0).alias("hops"), F.lit(True).alias("new")
    )
    state, fresh = loop.advance(seeds.repartition(layout.num_partitions, "id"), F.col("new"))
    hops = 0
    while fresh:
        hops += 1
        if max_rounds is not None and hops > max_rounds:
            loop.release()
            layout.unpersist()
            raise ConvergenceError(f"landmark_distances did not converge in {max_rounds} rounds")
        frontier = state.where("new").select("id", "landmark")
        reached = layout.gather(frontier).select(F.col("dst").alias("id"), "landmark").distinct()
        unseen = reached.join(state.select("id", "landmark"), ["id", "landmark"], "left_anti")
        nxt = state.select("id", "landmark", "hops", F.lit(False).alias("new")).unionByName(
            unseen.select("id", "landmark", F.lit(hops).alias("hops"), F.lit(True).alias("new"))
        )
        state, fresh = loop.advance(nxt, F.col("new"))
    layout.unpersist()
    return state.select("id", "landmark", F.col("hops").cast("int").alias("hops"))
