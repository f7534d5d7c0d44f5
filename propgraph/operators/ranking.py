"""PageRank and its variants.

All of them are loops of one message step over ``MessageEdges``: source
values join their out-edges without a shuffle, and the contributions are
summed per destination with a partial aggregation before the shuffle.
Parallel edges are collapsed once into a multiplicity column, so a pair
linked many times costs one row per round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.graph import attach
from propgraph.operators.iterate import iterative, DEFAULT_CHECKPOINT_EVERY, ConvergenceError, Rounds
from propgraph.operators.messaging import MessageEdges

RESET = 0.15
DAMPING = 0.85


def _collapsed(edges: DataFrame) -> DataFrame:
    """``(src, dst, mult)``: one row per linked pair, ``mult`` = number of parallel edges."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("mult"))


@iterative
def delta_pagerank(
    vertex_ids: DataFrame,
    edges: DataFrame,
    tol: float,
    source_id: int | None = None,
    max_rounds: int | None = None,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
    hot_threshold: int | None = None,
    history: list[tuple[int, float]] | None = None,
) -> DataFrame:
    """Unnormalized PageRank run until no vertex has a delta above ``tol``.

    Every vertex starts with ``rank = delta = 0.15`` (or, with ``source_id``,
    1 at that vertex and 0 elsewhere).  Each round every vertex with
    ``delta > tol`` sends ``delta / outdeg`` along each out-edge (parallel
    edges and self-loops count); then ``delta = 0.85 * received`` (0 when
    nothing arrives) and ``rank += delta``.  Rank reaching a sink is not
    redistributed, so ranks do not sum to the vertex count.

    ``vertex_ids`` holds the unique ``id`` of every vertex (isolated ones
    keep their start rank); ``edges`` holds ``src, dst``.  Returns
    ``(id, rank)``.  The number of senders and the sum of all deltas at the start of
    each round are appended to ``history``, the last time with no sender.
    """
    spark = vertex_ids.sparkSession
    loop = Rounds(spark, checkpoint_every)
    pairs = _collapsed(edges.select("src", "dst")).persist(StorageLevel.MEMORY_AND_DISK)
    layout = MessageEdges(pairs, hot_threshold=hot_threshold)
    n = layout.num_partitions
    out_deg = pairs.groupBy("src").agg(F.sum("mult").alias("outdeg"))

    if source_id is None:
        start = F.lit(RESET)
    else:
        start = F.when(F.col("id") == F.lit(source_id), F.lit(1.0)).otherwise(F.lit(0.0))
    state = (
        vertex_ids.select("id")
        .join(out_deg, vertex_ids["id"] == out_deg["src"], "left")
        .select("id", F.coalesce("outdeg", F.lit(0.0)).alias("outdeg"), start.alias("rank"), start.alias("delta"))
        .repartition(n, "id")
    )
    sends = (F.col("delta") > F.lit(tol)) & (F.col("outdeg") > 0)

    def totals(rows: DataFrame) -> int:
        found = rows.agg(F.count_if(sends), F.sum("delta")).first()
        if history is not None:
            history.append((found[0], found[1] or 0.0))
        return found[0]

    state, senders = loop.advance(state, summarize=totals)
    pairs.unpersist()  # the rounds read the layout only
    while senders > 0:
        if max_rounds is not None and loop.round > max_rounds:
            loop.release()
            layout.unpersist()
            raise ConvergenceError(f"PageRank did not converge in {max_rounds} rounds")
        share = state.where(sends).select("id", (F.col("delta") / F.col("outdeg")).alias("share"))
        received = (
            layout.gather(share)
            .groupBy("dst")
            .agg(F.sum(F.col("share") * F.col("mult")).alias("received"))
        )
        delta = F.lit(DAMPING) * F.coalesce(F.col("received"), F.lit(0.0))
        state = state.join(received, state["id"] == received["dst"], "left").select(
            "id", "outdeg", (F.col("rank") + delta).alias("rank"), delta.alias("delta")
        )
        state, senders = loop.advance(state, summarize=totals)
    layout.unpersist()
    return state.select("id", "rank")


def personalized_pagerank(
    vertex_ids: DataFrame, edges: DataFrame, source_id: int, tol: float, **kwargs
) -> DataFrame:
    """PageRank restarted at ``source_id``, scaled so the ranks sum to 1.

    Uses the delta rule of ``delta_pagerank`` seeded with 1 at the source and
    0 elsewhere.  Returns ``(id, score)`` for every vertex (0 where the walk
    never arrives).
    """
    ranks = delta_pagerank(vertex_ids, edges, tol, source_id=source_id, **kwargs)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("score"))


@iterative
def fixed_round_pagerank(
    edges: DataFrame,
    rounds: int,
    divisor: DataFrame | None = None,
    keep_unreached: bool = False,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """The simple rank update run for a fixed number of rounds.

    Round 0 gives rank 1.0 to every vertex with an out-edge.  Each round,
    every ranked vertex with out-edges sends ``rank / D(src)`` along each
    out-edge, and the next table holds only the vertices that received
    something, with ``rank = 0.15 + 0.85 * received``.  A vertex that
    receives nothing drops out (unless ``keep_unreached``), and its loss can
    cascade.

    ``D`` is the source's out-degree, or, when ``divisor`` is given as
    ``(id, divisor)``, that value (1.0 where it has no row).  Keys may be of
    any type.  Returns ``(id, rank)``.
    """
    spark = edges.sparkSession
    loop = Rounds(spark, checkpoint_every)
    pairs = _collapsed(edges.select("src", "dst")).persist(StorageLevel.MEMORY_AND_DISK)
    if divisor is None:
        per_source = pairs.groupBy("src").agg(F.sum("mult").alias("div"))
    else:
        srcs = pairs.select("src").distinct()
        per_source = srcs.join(divisor, srcs["src"] == divisor["id"], "left").select(
            "src", F.coalesce(F.col("divisor").cast("double"), F.lit(1.0)).alias("div")
        )
    # Each edge carries a fixed factor, so the loop state is just (id, rank).
    divisors = per_source.withColumnRenamed("src", "_src")
    weighted = attach(pairs, divisors, "src", "_src", "inner").select("src", "dst", (F.col("mult") / F.col("div")).alias("factor"))
    layout = MessageEdges(weighted)
    n = layout.num_partitions
    state = per_source.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")).repartition(n, "id")
    state, _ = loop.advance(state)
    pairs.unpersist()  # the rounds read the layout only
    for _ in range(rounds):
        received = (
            layout.gather(state)
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("factor")).alias("received"))
        )
        new_rank = F.lit(RESET) + F.lit(DAMPING) * F.col("received")
        if keep_unreached:
            nxt = state.join(received, state["id"] == received["dst"], "full").select(
                F.coalesce("id", "dst").alias("id"),
                F.when(F.col("received").isNull(), F.lit(RESET)).otherwise(new_rank).alias("rank"),
            )
        else:
            nxt = received.select(F.col("dst").alias("id"), new_rank.alias("rank"))
        state, _ = loop.advance(nxt)
    layout.unpersist()
    return state.select("id", "rank")
