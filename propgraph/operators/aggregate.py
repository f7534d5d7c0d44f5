"""Neighbourhood aggregation: messages, degrees, neighbour lists and summaries.

Every aggregation here is a ``groupBy`` with a map-side partial aggregation,
so a hot vertex (one that a large share of all edges touches) contributes a
single partial row per input partition to the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.graph import Graph


def aggregate_messages(
    graph: Graph,
    agg: Callable[[Column], Column],
    to_src: Column | None = None,
    to_dst: Column | None = None,
    src_cols: list[str] | None = None,
    dst_cols: list[str] | None = None,
    name: str = "msg",
) -> DataFrame:
    """Send a value along each edge to its source and/or destination and merge per vertex.

    ``to_src`` / ``to_dst`` are Columns over the edge columns and the
    endpoint attributes ``src_<col>`` / ``dst_<col>`` listed in ``src_cols``
    / ``dst_cols`` (only those are joined in).  A NULL message is not sent.
    ``agg`` merges a vertex's messages, e.g. ``F.sum``.  Vertices that
    receive nothing have no row.  Returns ``(id, <name>)``.
    """
    t = graph.triplets(src_cols or [], dst_cols or []) if (src_cols or dst_cols) else graph.edges
    parts = []
    if to_src is not None:
        parts.append(t.select(F.col("src").alias("id"), to_src.alias("_m")))
    if to_dst is not None:
        parts.append(t.select(F.col("dst").alias("id"), to_dst.alias("_m")))
    if not parts:
        raise ValueError("aggregate_messages needs to_src or to_dst")
    msgs = parts[0]
    for p in parts[1:]:
        msgs = msgs.unionByName(p)
    return msgs.where(F.col("_m").isNotNull()).groupBy("id").agg(agg(F.col("_m")).alias(name))


def in_degrees(edges: DataFrame, name: str = "in_degree") -> DataFrame:
    """Incoming edge count per vertex with at least one in-edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias(name))


def out_degrees(edges: DataFrame, name: str = "out_degree") -> DataFrame:
    """Outgoing edge count per vertex with at least one out-edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias(name))


def _incidences(edges: DataFrame, *cols: str) -> DataFrame:
    """One row per edge end: ``(id, *cols)``; a self-loop gives two rows."""
    return edges.select(F.col("src").alias("id"), *cols).unionByName(edges.select(F.col("dst").alias("id"), *cols))


def degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """In- plus out-degree per vertex touching an edge; a self-loop counts twice."""
    return _incidences(edges).groupBy("id").agg(F.count(F.lit(1)).alias(name))


def incident_edge_stats(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Per vertex: incident edge count (either direction) and the sum of their weights.

    NULL weights add nothing; the sum is 0 when all are NULL.
    """
    return (
        _incidences(edges, weight)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("edge_count"),
            F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("weight_sum"),
        )
    )


def in_weights(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Sum of non-NULL incoming weights per vertex with an in-edge (0 if all are NULL)."""
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("in_weight")
    )


def degree_profile(graph: Graph, attrs: list[str]) -> DataFrame:
    """Every vertex with ``attrs`` and its in- and out-degree, 0 when absent."""
    ind = in_degrees(graph.edges)
    outd = out_degrees(graph.edges)
    return (
        graph.vertices.select("id", *attrs)
        .join(ind, "id", "left")
        .join(outd, "id", "left")
        .select(
            "id",
            *attrs,
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        )
    )


def degree_extremes(edges: DataFrame) -> DataFrame:
    """Largest and smallest in-, out- and total degree, ties to the smaller id.

    Vertices with degree 0 for a kind are not part of that kind.  Each
    extreme is one global aggregate of ``max(struct(degree, -id))`` or
    ``min(struct(degree, id))``.  Returns ``(kind, max_id, max_degree,
    min_id, min_degree)``.
    """
    kinds = {
        "in": in_degrees(edges, "d"),
        "out": out_degrees(edges, "d"),
        "both": degrees(edges, "d"),
    }
    rows = None
    for kind, deg in kinds.items():
        one = deg.agg(
            F.max(F.struct(F.col("d"), (-F.col("id")).alias("nid"))).alias("hi"),
            F.min(F.struct(F.col("d"), F.col("id"))).alias("lo"),
        ).select(
            F.lit(kind).alias("kind"),
            (-F.col("hi.nid")).alias("max_id"),
            F.col("hi.d").alias("max_degree"),
            F.col("lo.id").alias("min_id"),
            F.col("lo.d").alias("min_degree"),
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


def neighbor_pairs(edges: DataFrame, direction: str) -> DataFrame:
    """``(id, neighbor)`` for every edge; ``direction`` is ``out``, ``in`` or ``either`` (two rows an edge)."""
    out = edges.select(F.col("src").alias("id"), F.col("dst").alias("neighbor"))
    back = edges.select(F.col("dst").alias("id"), F.col("src").alias("neighbor"))
    if direction == "either":
        return out.unionByName(back)
    if direction not in ("out", "in"):
        raise ValueError(f"unknown direction {direction!r}")
    return out if direction == "out" else back


def neighbor_ids(graph: Graph, direction: str = "out") -> DataFrame:
    """Neighbour ids of every vertex in ascending order, repeats kept; empty if none.

    A vertex's list is one row; ``neighbor_rows`` suits graphs with hubs.
    """
    lists = neighbor_pairs(graph.edges, direction).groupBy("id").agg(
        F.sort_array(F.collect_list("neighbor")).alias("neighbors")
    )
    return graph.vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )


def neighbor_rows(graph: Graph, direction: str = "out") -> DataFrame:
    """One row ``(id, neighbor, edges)`` per vertex and distinct neighbour, so that no row grows with a hub.

    A vertex without neighbours has one row with a NULL neighbour and 0 edges.
    """
    pairs = neighbor_pairs(graph.edges, direction).groupBy("id", "neighbor").agg(F.count(F.lit(1)).alias("edges"))
    lonely = graph.vertices.select("id").join(pairs.select("id").distinct(), "id", "left_anti")
    return pairs.unionByName(
        lonely.select("id", F.lit(None).cast("bigint").alias("neighbor"), F.lit(0).cast("bigint").alias("edges"))
    )


def adjacency_lists(edges: DataFrame, name: str = "targets") -> DataFrame:
    """Destinations per source, ascending with repeats; only sources with out-edges."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias(name))


def edges_from_adjacency(adjacency: DataFrame, key: str = "id", targets: str = "neighbors") -> DataFrame:
    """One ``(src, dst)`` row per list element; an empty list gives no row."""
    return adjacency.select(F.col(key).alias("src"), F.explode(targets).alias("dst"))


def component_members(labels: DataFrame) -> DataFrame:
    """Per component: size and member ids ascending, from ``(id, component)`` rows."""
    return labels.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("id")).alias("members")
    )


def component_size_distribution(labels: DataFrame) -> DataFrame:
    """How many components there are of each size, from ``(id, component)`` rows."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


def top_k(df: DataFrame, score: str, k: int, key: str = "id") -> DataFrame:
    """The ``k`` rows with the highest ``score``, ties to the smaller ``key``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), never a full sort.
    """
    return df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)


def older_neighbor_stats(graph: Graph, attr: str = "age") -> DataFrame:
    """Per destination: count, sum and mean of source ``attr`` values strictly above its own.

    Each qualifying edge counts once (parallel edges each count); NULL values
    never qualify.  Returns ``(id, older_count, age_sum, age_mean)``.
    """
    t = graph.triplets([attr], [attr]).where(F.col(f"src_{attr}") > F.col(f"dst_{attr}"))
    return (
        t.groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("older_count"), F.sum(f"src_{attr}").cast("bigint").alias("age_sum"))
        .withColumn("age_mean", F.col("age_sum") / F.col("older_count"))
    )


def distinct_in_neighbors(edges: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Number of distinct sources with an edge into each vertex.

    ``exact`` deduplicates ``(dst, src)`` pairs and counts them: two
    aggregations, both with map-side partial aggregation, and shuffle volume
    proportional to the distinct pairs.  ``sketch`` uses HyperLogLog++
    (``approx_count_distinct``), whose per-vertex register array is only
    worth shipping when most vertices have thousands of sources; for a
    heavy-tailed graph ``exact`` moves less data.  Returns ``(id, followers)``.
    """
    if method == "sketch":
        return edges.groupBy(F.col("dst").alias("id")).agg(
            F.approx_count_distinct("src", rsd).cast("bigint").alias("followers")
        )
    pairs = edges.select("dst", "src").distinct()
    return pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def degree_quantiles(degrees_df: DataFrame, column: str, quantiles: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a degree column (Greenwald-Khanna sketches merged once).

    Rank error is at most ``1 / accuracy`` of the population; quantile 1.0
    is the exact maximum.  Returns ``(q, <column>)``.
    """
    inner = [q for q in quantiles if q < 1.0]
    summary = degrees_df.agg(
        F.percentile_approx(column, [float(q) for q in inner] or [0.5], accuracy).alias("p"),
        F.max(column).alias("mx"),
    )
    rows = []
    for q in quantiles:
        value = F.col("mx") if q >= 1.0 else F.col("p")[inner.index(q)]
        rows.append(F.struct(F.lit(float(q)).alias("q"), value.cast("bigint").alias(column)))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
