"""Connected components, label propagation and triangle counting."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgraph.graph import attach
from propgraph.operators.iterate import iterative, DEFAULT_CHECKPOINT_EVERY, ConvergenceError, Rounds
from propgraph.operators.messaging import MessageEdges


@iterative
def connected_components(
    vertex_ids: DataFrame,
    edges: DataFrame,
    group_cols: tuple[str, ...] = (),
    max_rounds: int | None = None,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Weakly connected components; a component's label is its smallest id.

    Runs the alternating large-star / small-star rounds of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) on the
    undirected edge set.  Each round is a few aggregations and joins over
    edge rows, the edge count never grows, and the number of rounds is
    logarithmic in the component size rather than its diameter.  Vertices
    with only self-loops or no edges are components of their own.

    With ``group_cols``, vertices are keyed by ``(*group_cols, id)`` and
    components never cross groups, so many small graphs (one per ego, say)
    are solved in one run.  Returns ``(*group_cols, id, component)``.
    """
    g = list(group_cols)
    spark = vertex_ids.sparkSession
    loop = Rounds(spark, checkpoint_every)

    cur = (
        edges.where(F.col("src") != F.col("dst"))
        .select(*g, F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    cur, previous = loop.advance(cur, summarize=lambda edges: _fingerprint(edges, g))
    for _ in count() if max_rounds is None else range(max_rounds):
        # large-star: every neighbour above u links to the smallest of u's closed neighbourhood
        both = cur.select(*g, F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            cur.select(*g, F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = both.groupBy(*g, "u").agg(F.min("v").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u"))
            .withColumn("spread", F.hash("u"))  # a second key, so that a giant component's centre can be split
            .join(smallest.withColumn("spread", F.hash("u")), [*g, "u", "spread"])
            .select(*g, F.col("v").alias("hi"), F.least("m", "u").alias("lo"))
            .distinct()
        )
        # small-star: u and its smaller neighbours all link to the smallest of them
        low = large.groupBy(*g, "hi").agg(F.min("lo").alias("m"))
        small = (
            large.withColumn("spread", F.hash("hi"))
            .join(low.withColumn("spread", F.hash("hi")), [*g, "hi", "spread"])
            .where(F.col("lo") != F.col("m"))
            .select(*g, F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(low.select(*g, "hi", F.col("m").alias("lo")))
            .distinct()
        )
        cur, current = loop.advance(small, summarize=lambda edges: _fingerprint(edges, g))
        if current == previous:
            break
        previous = current
    else:
        loop.release()
        raise ConvergenceError(f"connected components did not converge in {max_rounds} rounds")

    # Converged: every edge joins a member (hi) to its component's smallest id (lo).
    labels = cur.select(*g, F.col("hi").alias("id"), F.col("lo").alias("component"))
    result = vertex_ids.select(*g, "id").join(labels, [*g, "id"], "left").select(
        *g, "id", F.coalesce("component", "id").alias("component")
    )
    return result


def _fingerprint(edges: DataFrame, g: list[str]) -> tuple:
    """Row count and an order-independent hash sum of an edge set."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*g, "hi", "lo").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


@iterative
def label_propagation(
    vertex_ids: DataFrame,
    edges: DataFrame,
    steps: int,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Community labels by ``steps`` synchronous rounds of label propagation.

    Labels start as vertex ids.  Each round every edge sends its source's
    label to its destination and its destination's label to its source
    (parallel edges send repeatedly, a self-loop twice to its own vertex).
    A vertex that received labels takes the most frequent one, ties to the
    smallest label; one that received nothing keeps its label.  Returns
    ``(id, label)``.
    """
    spark = vertex_ids.sparkSession
    loop = Rounds(spark, checkpoint_every)
    plain = edges.select("src", "dst")
    both = plain.unionByName(plain.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    pairs = both.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    layout = MessageEdges(pairs)
    state = vertex_ids.select("id", F.col("id").alias("label")).repartition(layout.num_partitions, "id")
    state, _ = loop.advance(state)
    for _ in range(steps):
        votes = (
            layout.gather(state)
            .groupBy("dst", "label")
            .agg(F.sum("mult").alias("votes"))
        )
        # most votes first, then the smallest label
        best = votes.groupBy("dst").agg(F.max(F.struct("votes", (-F.col("label")).alias("neg"))).alias("b"))
        nxt = state.join(best, state["id"] == best["dst"], "left").select(
            "id", F.coalesce(-F.col("b.neg"), F.col("label")).alias("label")
        )
        state, _ = loop.advance(nxt)
    layout.unpersist()
    return state


@iterative
def triangle_count(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex, ignoring direction, duplicates and self-loops.

    Edges are made undirected and simple, then oriented from the endpoint of
    lower degree to the one of higher degree (ties by id).  Every triangle
    then has exactly one vertex from which both other corners are reached by
    oriented edges.  That vertex sends each of its oriented neighbours the list of those that
    come later in the order, and what the neighbour's own list has in common with it closes a
    triangle.  A vertex's oriented out-degree is at most sqrt(2m), which bounds
    the lists even for hubs (Suri and Vassilvitskii, WWW 2011).  Returns
    ``(id, triangles)`` with 0 for vertices in no triangle.
    """
    simple = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    # Degrees and orientation both read the simple edges, and both sides of the last join the lists; they are worked out once.
    loop = Rounds(edges.sparkSession)
    simple, _ = loop.advance(simple)
    degree = (
        simple.select(F.col("a").alias("v"))
        .union(simple.select(F.col("b").alias("v")))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    da = degree.select(F.col("v").alias("va"), F.col("d").alias("da"))
    db = degree.select(F.col("v").alias("vb"), F.col("d").alias("db"))
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = (
        attach(attach(simple, da, "a", "va", "inner"), db, "b", "vb", "inner")
        .select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("x"),
            F.struct(F.greatest("da", "db").alias("d"), F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("y")).alias("end"),
        )
    )
    lists, _ = loop.advance(oriented.groupBy("x").agg(F.sort_array(F.collect_list("end")).getField("y").alias("ends")))
    sent = lists.select("x", "ends", F.posexplode("ends").alias("place", "y")).where(F.col("place") + 1 < F.size("ends"))
    sent = sent.select("x", "y", F.slice("ends", F.col("place") + 2, F.size("ends")).alias("later"))
    own = lists.select(F.col("x").alias("_y"), F.col("ends").alias("own"))
    closed = attach(sent, own, "y", "_y", "inner").select("x", "y", F.array_intersect("later", "own").alias("z"))
    n = F.size("z").cast("bigint")
    thirds = F.transform("z", lambda z: F.struct(z.alias("id"), F.lit(1).cast("bigint").alias("n")))
    found = F.concat(F.array(F.struct(F.col("x").alias("id"), n.alias("n")), F.struct(F.col("y").alias("id"), n.alias("n"))), thirds)
    corners = closed.where(F.size("z") > 0).select(F.inline(found)).groupBy("id").agg(F.sum("n").alias("triangles"))
    return vertex_ids.select("id").join(corners, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
