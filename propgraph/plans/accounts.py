"""Jobs over the account graph (tables ``accounts`` and ``follows``).

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the stored tables as ``<name>.parquet``, and returns a DataFrame.  Unless a
job says otherwise, the graph is the one of ``account_graph``: current
account versions plus a NULL-attribute vertex for every follow endpoint
without an account row, and follow rows with exact repeats collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from propgraph.functions.columns import floor_div, normalize_rel
from propgraph.graph import Graph, attach, endpoints
from propgraph.operators import aggregate as agg
from propgraph.operators.community import connected_components, label_propagation, triangle_count
from propgraph.operators.iterate import iterate_vertex_values, pregel
from propgraph.operators.paths import LARGEST_DOUBLE, landmark_distances, shortest_distances
from propgraph.operators.ranking import delta_pagerank, fixed_round_pagerank, personalized_pagerank
from propgraph.session import input_fingerprint, stable_dir, work_dir
from propgraph.sources import sinks
from propgraph.sources.tables import (
    EDGE_COLUMNS,
    checked_follows,
    current_accounts as latest_accounts,
    follow_edges,
    load_account_graph,
    read_table,
    relation_edges,
    upsert_latest,
)

FRIENDS = "is-friends-with"
FOLLOWS = "follows"


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_edges(read_table(spark, data_dir, "follows"))


def _current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return latest_accounts(read_table(spark, data_dir, "accounts"), columns)


def _attributed(spark: SparkSession, data_dir: str, attrs: list[str]) -> Graph:
    """Current accounts (only ``attrs``) and the deduplicated edges, for jobs that only read endpoint attributes.

    Triplet views join attributes with left joins, so an endpoint without an
    account row gets NULLs whether or not the graph carries a NULL vertex
    for it.  Leaving those vertices out skips deriving the endpoint set
    (two aggregations over all edges) and gives the same rows.
    """
    vertices = _current(spark, data_dir, attrs).withColumnRenamed("account_id", "id")
    return Graph(vertices, _edges(spark, data_dir))


def _endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All follow endpoints, read from the raw rows: repeats don't change a set of ids."""
    return endpoints(read_table(spark, data_dir, "follows"))


def most_out_edges(edges: DataFrame) -> int:
    """The vertex with the most out-edges, ties to the smaller id (one scalar to the driver)."""
    row = agg.top_k(agg.out_degrees(edges), "out_degree", 1).first()
    if row is None:
        raise ValueError("the graph has no edges")
    return int(row["id"])


# ------------------------------------------------------------------ building
def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every account version into a current-accounts table and return the table.

    The table keeps, per ``account_id``, the version with the latest
    ``updated_at``; an older version never replaces a newer one.
    """
    table = stable_dir(spark, "current_accounts", data_dir)
    return upsert_latest(spark, table, read_table(spark, data_dir, "accounts"), ["account_id"], "updated_at")


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table from current accounts plus default vertices for unknown endpoints.

    Endpoints without an account row get username 'John Doe' and role
    'Missing'; stored NULLs are kept.
    """
    g = load_account_graph(spark, data_dir, {"username": "John Doe", "role": "Missing"})
    return g.vertices.select("id", "username", "full_name", "role", "age", "updated_at")


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices from the follow endpoints alone, each with attribute 1."""
    follows = read_table(spark, data_dir, "follows")
    return Graph.from_edges(follows.select("src", "dst"), 1).vertices.select("id", F.col("attr").cast("int"))


def graph_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated follow rows as bare pairs with edge attribute 1 (parallel pairs stay)."""
    return Graph.from_pairs(_edges(spark, data_dir)).edges.select("src", "dst", F.col("attr").cast("int"))


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge turned so its smaller endpoint comes first; duplicates stay."""
    return Graph(None, _edges(spark, data_dir)).canonical().edges.select("src", "dst")


def clean_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate follow rows: write clean edges and quarantined rows as two partitions; return the clean rows."""
    checked = checked_follows(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "follows"))
    out = work_dir(spark, "clean_follows")
    checked.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).where(F.col("outcome") == "clean").select(*EDGE_COLUMNS)


def save_load_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both halves of the graph in two folders, read them back and count them."""
    g = load_account_graph(spark, data_dir)
    out = work_dir(spark, "save_load_graph")
    sinks.save_graph(g, f"{out}/vertices", f"{out}/edges")
    back = sinks.load_graph(spark, f"{out}/vertices", f"{out}/edges")
    return (
        back.vertices.select(F.lit("vertices").alias("part"))
        .unionByName(back.edges.select(F.lit("edges").alias("part")))
        .groupBy("part")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ------------------------------------------------------------------- views
def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Some ``n`` distinct edges for a quick look (which ones is unspecified).

    A slice of the table nearly always holds enough of them.  Only where it is
    full of repeated rows is the whole table deduplicated.
    """
    edges = read_table(spark, data_dir, "follows").select(*EDGE_COLUMNS)
    times = {f.name for f in edges.schema if isinstance(f.dataType, TimestampType)}
    # Times travel as numbers, so that no time zone of this process touches them.
    plain = edges.select(*(F.unix_micros(c).alias(c) if c in times else F.col(c) for c in edges.columns))
    rows = list(dict.fromkeys(plain.take(50 * n)))[:n]
    if len(rows) < n:
        return _edges(spark, data_dir).limit(n)
    found = spark.createDataFrame(rows, plain.schema)
    return found.select(*(F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in edges.columns))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both endpoints' current username and age."""
    g = _attributed(spark, data_dir, ["username", "age"])
    return g.triplets(["username", "age"], ["username", "age"]).select(
        "src", "src_username", "src_age", "dst", "dst_username", "dst_age", "rel", "weight"
    )


def filter_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts older than 30."""
    return _current(spark, data_dir, ["username", "age"]).where(F.col("age") > 30).select(F.col("account_id").alias("id"), "username", "age")


def filter_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with weight above 5."""
    return _edges(spark, data_dir).where(F.col("weight") > 5)


def filter_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with weight above 5 and both endpoints' usernames."""
    g = _attributed(spark, data_dir, ["username"])
    heavy = Graph(g.vertices, g.edges.where(F.col("weight") > 5))
    return heavy.triplets(["username"], ["username"]).select("src", "src_username", "dst", "dst_username", "weight")


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts with ten years added to their age."""
    return _current(spark, data_dir, ["username", "age"]).select(
        F.col("account_id").alias("id"), "username", (F.col("age") + 10).alias("age")
    )


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with their weight doubled."""
    g = Graph(None, _edges(spark, data_dir)).map_edges(weight=F.col("weight") * 2)
    return g.edges.select(*EDGE_COLUMNS)


def map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag edges whose source's current username contains an 'a' (any case)."""
    g = _attributed(spark, data_dir, ["username"])
    flagged = g.map_triplets(
        ["username"], [], flag=F.coalesce(F.lower("src_username").contains("a"), F.lit(False))
    )
    return flagged.edges.select("src", "dst", "rel", "flag")


def describe_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """'<source> is the <relation> of <destination>' per edge; NULL if any part is NULL."""
    g = _attributed(spark, data_dir, ["username"])
    t = g.triplets(["username"], ["username"])
    return t.select(
        "src", "dst", F.concat("src_username", F.lit(" is the "), "rel", F.lit(" of "), "dst_username").alias("description")
    )


def reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge flipped, attributes kept."""
    return Graph(None, _edges(spark, data_dir)).reverse().edges.select(*EDGE_COLUMNS)


def symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge plus its reverse; nothing removed."""
    return Graph(None, _edges(spark, data_dir)).symmetrize().edges.select(*EDGE_COLUMNS)


def repartition_edges(spark: SparkSession, data_dir: str, num_partitions: int = 200) -> DataFrame:
    """Edges laid out over ``num_partitions`` by their endpoint pair."""
    return Graph(None, _edges(spark, data_dir)).repartition_edges(num_partitions).edges


# ---------------------------------------------------------------- structure
def subgraph_by_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only friendship edges, keep every vertex, and report each vertex's remaining degree."""
    g = load_account_graph(spark, data_dir)
    friends = g.subgraph_by_edges(normalize_rel("rel") == F.lit(FRIENDS))
    d = agg.degrees(friends.edges, "kept_degree")
    return friends.vertices.select("id").join(d, "id", "left").select(
        "id", F.coalesce("kept_degree", F.lit(0)).alias("kept_degree")
    )


def subgraph_by_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts aged 30 or more, and the edges with both ends among them."""
    g = load_account_graph(spark, data_dir, attrs=["age"])
    return g.subgraph_by_vertices(F.col("age") >= 30).edges.select(*EDGE_COLUMNS)


def mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account graph restricted to the vertices and endpoint pairs of its friendship graph."""
    g = load_account_graph(spark, data_dir)
    friend_edges = relation_edges(g.edges, FRIENDS)
    friends = Graph(endpoints(friend_edges), friend_edges)
    return g.mask(friends).edges.select(*EDGE_COLUMNS)


def remove_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that touch at least one edge (a self-loop suffices)."""
    return load_account_graph(spark, data_dir, attrs=["username"]).remove_singletons().vertices.select("id", "username")


# ------------------------------------------------------------- aggregation
def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.in_degrees(_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.out_degrees(_edges(spark, data_dir))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.degrees(_edges(spark, data_dir))


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices and edges of the account graph, as one row."""
    g = load_account_graph(spark, data_dir)
    counts = g.vertices.select(F.lit("v").alias("k")).unionByName(g.edges.select(F.lit("e").alias("k")))
    return counts.agg(
        F.count_if(F.col("k") == "v").alias("num_vertices"),
        F.count_if(F.col("k") == "e").alias("num_edges"),
    )


def in_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.in_weights(_edges(spark, data_dir))


def incident_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.incident_edge_stats(_edges(spark, data_dir))


def degree_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.degree_extremes(_edges(spark, data_dir))


def neighbor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-neighbours of every vertex, ascending with repeats; empty when none."""
    return agg.neighbor_ids(load_account_graph(spark, data_dir), "out")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow targets per source, only for sources with out-edges."""
    return agg.adjacency_lists(_edges(spark, data_dir))


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """Expand ``(id, neighbors)`` adjacency lists into ``(src, dst)`` rows."""
    return agg.edges_from_adjacency(adjacency, "id", "neighbors")


def top_k_degree(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` vertices with the highest in-degree, ties to the smaller id."""
    return agg.top_k(agg.in_degrees(_edges(spark, data_dir)), "in_degree", k)


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge counts by endpoint order and current-account counts by role, one row per measure."""
    e = _edges(spark, data_dir).agg(
        F.count_if(F.col("src") > F.col("dst")).alias("edges_src_gt_dst"),
        F.count_if(F.col("src") < F.col("dst")).alias("edges_src_lt_dst"),
        F.count_if(F.col("src") == F.col("dst")).alias("edges_self_loop"),
    )
    role = F.col("role")
    a = _current(spark, data_dir, ["role"]).agg(
        F.count_if(role == "member").alias("role_member"),
        F.count_if(role == "creator").alias("role_creator"),
        F.count_if(role == "staff").alias("role_staff"),
        F.count_if(role == "bot").alias("role_bot"),
        F.count_if(role.isNull()).alias("role_null"),
    )
    both = e.unpivot([], e.columns, "measure", "n").unionByName(a.unpivot([], a.columns, "measure", "n"))
    return both.select("measure", F.col("n").cast("bigint"))


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with username, age, in-degree and out-degree (0 when absent)."""
    return agg.degree_profile(load_account_graph(spark, data_dir, attrs=["username", "age"]), ["username", "age"])


def balanced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    p = agg.degree_profile(load_account_graph(spark, data_dir, attrs=["username"]), ["username"])
    return p.where(F.col("in_degree") == F.col("out_degree")).select("id", "username", F.col("in_degree").alias("degree"))


def join_labels_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its out-degree, 0 when it has no out-edges."""
    g = load_account_graph(spark, data_dir, attrs=["username"])
    return g.vertices.select("id", "username").join(agg.out_degrees(g.edges), "id", "left").select(
        "id", "username", F.coalesce("out_degree", F.lit(0)).alias("out_degree")
    )


def out_degree_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send 1 from each edge to its source, sum per vertex, and attach current usernames."""
    g = load_account_graph(spark, data_dir)
    sent = agg.aggregate_messages(g, F.sum, to_src=F.lit(1), name="out_degree")
    names = _current(spark, data_dir, ["username"])
    return names.join(sent, names["account_id"] == sent["id"]).select(
        "account_id", "username", F.col("out_degree").cast("bigint")
    )


def neighbor_ids_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-neighbours of every vertex, one row each with the number of edges."""
    return agg.neighbor_rows(load_account_graph(spark, data_dir, attrs=[]), "in")


def neighbor_ids_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbours of every vertex in either direction, one row each with the number of edges."""
    return agg.neighbor_rows(load_account_graph(spark, data_dir, attrs=[]), "either")


def subgraph_by_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts aged 30 or more with their degrees over edges from an older to a younger account."""
    g = load_account_graph(spark, data_dir, attrs=["username", "age"])
    kept = g.subgraph_by_triplets(F.col("age") >= 30, F.col("src_age") > F.col("dst_age"), ["age"])
    return agg.degree_profile(kept, ["username"]).select("id", "username", "in_degree", "out_degree")


def older_follower_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: count, sum and mean of the ages of strictly older followers."""
    return agg.older_neighbor_stats(_attributed(spark, data_dir, ["age"]), "age")


def degree_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5 .. 1.0 of the in-degree distribution."""
    d = agg.in_degrees(_edges(spark, data_dir))
    return agg.degree_quantiles(d, "in_degree", [0.5, 0.9, 0.99, 0.999, 1.0])


def distinct_followers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per followed account, the number of distinct accounts with an edge to it."""
    return agg.distinct_in_neighbors(read_table(spark, data_dir, "follows"))


def most_followed_usernames(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most distinct followers over 'follows' edges, with usernames."""
    follows = relation_edges(read_table(spark, data_dir, "follows"), FOLLOWS)
    top = agg.top_k(agg.distinct_in_neighbors(follows), "followers", k)
    names = _current(spark, data_dir, ["username"]).select(F.col("account_id").alias("id"), "username")
    # ``top`` has k rows, so broadcasting it is bounded; the join loses the order, so sort the k rows again.
    return (
        F.broadcast(top).join(names, "id", "left").select("id", "username", "followers")
        .orderBy(F.col("followers").desc(), "id")
    )


# ----------------------------------------------------------------- ranking
def pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Unnormalized PageRank of every vertex, run to tolerance ``tol``."""
    g = load_account_graph(spark, data_dir)
    return delta_pagerank(g.vertices.select("id"), g.edges, tol)


def pagerank_normalized(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank scaled so that ranks average 1, comparable between graphs of different size."""
    ranks = pagerank(spark, data_dir, tol).persist()
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    return ranks.select("id", (F.col("rank") * (n / total if total else 1.0)).alias("rank"))


def pagerank_triplets(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Every edge with both endpoints' PageRank and its share 1 / outdeg(src)."""
    e = _edges(spark, data_dir).select("src", "dst")
    ranks = delta_pagerank(_endpoints(spark, data_dir), e, tol)
    out = agg.out_degrees(e).select(F.col("id").alias("_src"), (F.lit(1.0) / F.col("out_degree")).alias("share"))
    g = Graph(ranks, attach(e, out, "src", "_src", "inner").drop("_src"))
    return g.triplets(["rank"], ["rank"]).select("src", "dst", "src_rank", "dst_rank", "share")


def follows_influence_top(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 0.001) -> DataFrame:
    """The ``k`` highest PageRanks over 'follows' edges only, with current usernames."""
    e = relation_edges(_edges(spark, data_dir), FOLLOWS).select("src", "dst")
    top = agg.top_k(delta_pagerank(endpoints(e), e, tol), "rank", k)
    names = _current(spark, data_dir, ["username"]).select(F.col("account_id").alias("id"), "username")
    return F.broadcast(top).join(names, "id", "left").select("id", "username", "rank").orderBy(F.col("rank").desc(), "id")


def personalized_pagerank_scores(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """PageRank restarted at the vertex with the most out-edges, scaled to sum to 1; rows with score > 0."""
    e = _edges(spark, data_dir).select("src", "dst")
    scores = personalized_pagerank(_endpoints(spark, data_dir), e, most_out_edges(e), tol)
    return scores.where(F.col("score") > 0)


def pagerank_in_weight(spark: SparkSession, data_dir: str, rounds: int = 40) -> DataFrame:
    """Fixed-round ranks where each edge carries rank(src) / incoming weight of src."""
    e = _edges(spark, data_dir)
    w = agg.in_weights(e).select("id", F.when(F.col("in_weight") == 0, F.lit(1.0)).otherwise(F.col("in_weight").cast("double")).alias("divisor"))
    return fixed_round_pagerank(e, rounds, divisor=w)


# -------------------------------------------------------------- components
def _labels(g: Graph) -> DataFrame:
    return connected_components(g.vertices.select("id"), g.edges)


def connected_components_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with the smallest id of its weakly connected component."""
    return _labels(load_account_graph(spark, data_dir))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component with its size and ascending member ids."""
    return agg.component_members(_labels(load_account_graph(spark, data_dir)))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many components the account graph has of each size."""
    return agg.component_size_distribution(_labels(load_account_graph(spark, data_dir)))


def _with_account(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_id").alias("id")).distinct()


def masked_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-graph labels of the vertices with an account row, next to labels recomputed on them alone."""
    valid = _with_account(read_table(spark, data_dir, "accounts"))
    edges = read_table(spark, data_dir, "follows").select("src", "dst")  # repeats don't change components
    whole = connected_components(valid, edges).withColumnRenamed("component", "masked_label")
    inside = attach(attach(edges, valid, "src", "id", "left_semi"), valid, "dst", "id", "left_semi")
    again = connected_components(valid, inside).withColumnRenamed("component", "recomputed_label")
    return whole.join(again, "id").select("id", "masked_label", "recomputed_label")


def largest_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges among vertices with an account row of the whole-graph component carrying the most of them."""
    valid = _with_account(read_table(spark, data_dir, "accounts"))
    # Repeats don't change components, so only the edges of the result are deduplicated.
    labels = connected_components(valid, read_table(spark, data_dir, "follows").select("src", "dst"))
    labelled = attach(attach(_edges(spark, data_dir), valid, "dst", "id", "left_semi"), labels, "src", "id", "inner")
    best = agg.top_k(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "n", 1, key="component")
    # one row, so the broadcast is bounded
    return labelled.join(F.broadcast(best.select("component")), "component").select(*EDGE_COLUMNS, "component")


def label_propagation_labels(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Community labels after ``steps`` synchronous rounds of label propagation."""
    g = load_account_graph(spark, data_dir)
    return label_propagation(g.vertices.select("id"), g.edges, steps)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex, direction, duplicates and self-loops ignored."""
    g = load_account_graph(spark, data_dir)
    return triangle_count(g.vertices.select("id"), g.edges)


# ------------------------------------------------------------------- paths
def shortest_distances_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed distances from the vertex with the most out-edges; NULL when unreachable."""
    g = load_account_graph(spark, data_dir)
    rows = read_table(spark, data_dir, "follows")  # repeats don't change distances
    return shortest_distances(g.vertices.select("id"), rows, most_out_edges(g.edges))


def weighted_route_dijkstra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances from the vertex with the most out-edges kept next to usernames; the largest double when unreachable."""
    g = load_account_graph(spark, data_dir, attrs=["username"])
    accounts = _current(spark, data_dir, []).select(F.col("account_id").alias("src"))
    source = most_out_edges(g.edges.join(accounts, "src", "left_semi"))
    rows = read_table(spark, data_dir, "follows")
    d = shortest_distances(g.vertices.select("id"), rows, source, unreachable=LARGEST_DOUBLE)
    routed = g.outer_join_vertices(d)
    return routed.vertices.select(F.col("id").alias("account_id"), "username", "distance")


def landmark_hops(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hop counts from every vertex to each of the ``k`` vertices with the most in-edges."""
    e = _edges(spark, data_dir).select("src", "dst")
    marks = [int(r["id"]) for r in agg.top_k(agg.in_degrees(e), "in_degree", k).collect()]
    return landmark_distances(_endpoints(spark, data_dir), e, marks)


def pregel_max_upstream_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's greatest age among itself and every vertex with a directed path to it."""
    g = load_account_graph(spark, data_dir, attrs=["age"])
    result = pregel(
        g.vertices.select("id", F.col("age").alias("value")),
        g.edges.select("src", "dst"),
        vprog=lambda value, msg: F.greatest(value, msg),
        merge=F.max,
        send_to_dst=lambda s, d: F.when(s.isNotNull() & (d.isNull() | (s > d)), s),
    )
    return result.select("id", F.col("value").alias("max_age"))


def iterate_vertices(spark: SparkSession, data_dir: str, rounds: int = 500) -> DataFrame:
    """``value = floor(value * i / 17)`` for rounds i = 1..``rounds``, from the current age; resumable.

    Progress is saved every 50 rounds in a folder under the shared
    checkpoint root keyed by the input folder and its files' sizes and
    modification times, and a new run over the same input resumes from the
    latest save.
    """
    g = load_account_graph(spark, data_dir, attrs=["age"])
    start = g.vertices.select("id", F.col("age").cast("bigint").alias("value"))
    tables = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("accounts", "follows")]
    rule = "floor(value * i / 17)"
    state_dir = stable_dir(spark, "iterate_vertices", f"{data_dir}|{rounds}|{rule}|{input_fingerprint(spark, tables)}")
    return iterate_vertex_values(start, rounds, lambda v, i: floor_div(v * i, 17), state_dir, save_every=50)


# ----------------------------------------------------------------- exports
def graph_gexf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account graph as GEXF lines (usernames and relations as labels), also written as text."""
    g = load_account_graph(spark, data_dir, attrs=["username"])
    lines = sinks.gexf_lines(g, "username", "rel")
    sinks.write_gexf(lines, f"{work_dir(spark, 'graph_gexf_export')}/graph.gexf")
    return lines


def vertex_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex as the JSON array ``[id,username]``, also written one per line."""
    g = load_account_graph(spark, data_dir, attrs=["username"])
    out = sinks.vertex_json(g.vertices, "username")
    path = f"{work_dir(spark, 'vertex_json_export')}/vertices.json"
    sinks.write_lines(out, path, "json")
    return out


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names).
# Each statement states what the job of the same name returns; the tests
# compare the two.  Shared pieces: the current accounts, the deduplicated
# edges and the vertex set of the account graph.

CURRENT_ACCOUNTS_CTE = """cur AS (
  SELECT * FROM accounts
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) = 1)"""
EDGES_CTE = "e AS (SELECT DISTINCT src, dst, rel, weight, created_at, ingested_at FROM follows)"
VERTICES_CTE = """v AS (
  SELECT account_id AS id, username, full_name, role, age, joined_at, updated_at FROM cur
  UNION ALL
  SELECT x.id, NULL, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) x
  WHERE x.id NOT IN (SELECT account_id FROM cur))"""
GRAPH_CTES = f"WITH {CURRENT_ACCOUNTS_CTE},\n{EDGES_CTE},\n{VERTICES_CTE}"

DEGREES_SQL = f"""WITH {EDGES_CTE}
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id"""

IN_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst"

OUT_DEGREES_SQL = f"WITH {EDGES_CTE} SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src"

GRAPH_COUNTS_SQL = f"""{GRAPH_CTES}
SELECT (SELECT count(*) FROM v) AS num_vertices, (SELECT count(*) FROM e) AS num_edges"""

NEIGHBOR_IDS_SQL = f"""{GRAPH_CTES}
SELECT v.id, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS neighbors
FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id"""

ADJACENCY_LISTS_SQL = f"WITH {EDGES_CTE} SELECT src AS id, list_sort(list(dst)) AS targets FROM e GROUP BY src"

IN_WEIGHTS_SQL = f"""WITH {EDGES_CTE}
SELECT dst AS id, CAST(coalesce(sum(weight), 0) AS BIGINT) AS in_weight FROM e GROUP BY dst"""

TOP_K_DEGREE_SQL = f"""WITH {EDGES_CTE}
SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst ORDER BY in_degree DESC, id LIMIT 3"""

REMOVE_SINGLETONS_SQL = f"""{GRAPH_CTES}
SELECT id, username FROM v WHERE id IN (SELECT src FROM e) OR id IN (SELECT dst FROM e)"""

SYMMETRIZE_SQL = f"""WITH {EDGES_CTE}
SELECT src, dst, rel, weight, created_at, ingested_at FROM e
UNION ALL SELECT dst, src, rel, weight, created_at, ingested_at FROM e"""

COUNT_WHERE_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}, {EDGES_CTE}
SELECT 'edges_src_gt_dst' AS measure, count(*) FILTER (WHERE src > dst) AS n FROM e
UNION ALL SELECT 'edges_src_lt_dst', count(*) FILTER (WHERE src < dst) FROM e
UNION ALL SELECT 'edges_self_loop', count(*) FILTER (WHERE src = dst) FROM e
UNION ALL SELECT 'role_member', count(*) FILTER (WHERE role = 'member') FROM cur
UNION ALL SELECT 'role_creator', count(*) FILTER (WHERE role = 'creator') FROM cur
UNION ALL SELECT 'role_staff', count(*) FILTER (WHERE role = 'staff') FROM cur
UNION ALL SELECT 'role_bot', count(*) FILTER (WHERE role = 'bot') FROM cur
UNION ALL SELECT 'role_null', count(*) FILTER (WHERE role IS NULL) FROM cur"""

CURRENT_ACCOUNTS_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}
SELECT account_id, username, full_name, role, age, joined_at, updated_at FROM cur"""

GRAPH_FROM_TABLES_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}, {EDGES_CTE}
SELECT account_id AS id, username, full_name, role, age, updated_at FROM cur
UNION ALL
SELECT x.id, 'John Doe', NULL, 'Missing', NULL, NULL
FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) x
WHERE x.id NOT IN (SELECT account_id FROM cur)"""

GRAPH_FROM_EDGES_SQL = "SELECT id, CAST(1 AS INTEGER) AS attr FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)"

GRAPH_FROM_PAIRS_SQL = f"WITH {EDGES_CTE} SELECT src, dst, CAST(1 AS INTEGER) AS attr FROM e"

CANONICAL_EDGES_SQL = f"WITH {EDGES_CTE} SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM e"

FILTER_VERTICES_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}
SELECT account_id AS id, username, age FROM cur WHERE age > 30"""

FILTER_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM e WHERE weight > 5"

FILTER_TRIPLETS_SQL = f"""{GRAPH_CTES}
SELECT e.src, s.username AS src_username, e.dst, d.username AS dst_username, e.weight
FROM e JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst WHERE e.weight > 5"""

MAP_VERTICES_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}
SELECT account_id AS id, username, age + 10 AS age FROM cur"""

MAP_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, rel, weight * 2 AS weight, created_at, ingested_at FROM e"

MAP_TRIPLETS_SQL = f"""{GRAPH_CTES}
SELECT e.src, e.dst, e.rel, coalesce(contains(lower(s.username), 'a'), false) AS flag
FROM e JOIN v s ON s.id = e.src"""

DESCRIBE_TRIPLETS_SQL = f"""{GRAPH_CTES}
SELECT e.src, e.dst, s.username || ' is the ' || e.rel || ' of ' || d.username AS description
FROM e JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst"""

REVERSE_SQL = f"WITH {EDGES_CTE} SELECT dst AS src, src AS dst, rel, weight, created_at, ingested_at FROM e"

SUBGRAPH_BY_EDGES_SQL = f"""{GRAPH_CTES},
k AS (SELECT * FROM e WHERE lower(trim(rel)) = 'is-friends-with'),
inc AS (SELECT src AS id FROM k UNION ALL SELECT dst FROM k)
SELECT v.id, count(inc.id) AS kept_degree FROM v LEFT JOIN inc ON inc.id = v.id GROUP BY v.id"""

SUBGRAPH_BY_VERTICES_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE}, {EDGES_CTE},
kept AS (SELECT account_id AS id FROM cur WHERE age >= 30)
SELECT * FROM e WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept)"""

REPARTITION_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM e"

TRIPLETS_SQL = f"""{GRAPH_CTES}
SELECT e.src, s.username AS src_username, s.age AS src_age, e.dst, d.username AS dst_username,
       d.age AS dst_age, e.rel, e.weight
FROM e JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst"""

JOIN_LABELS_OUTER_SQL = f"""{GRAPH_CTES}
SELECT v.id, v.username, count(e.src) AS out_degree FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id, v.username"""

MASK_SQL = f"""{GRAPH_CTES},
h AS (SELECT DISTINCT src, dst FROM e WHERE lower(trim(rel)) = 'is-friends-with')
SELECT e.* FROM e WHERE (src, dst) IN (SELECT (src, dst) FROM h)"""

DEGREE_PROFILE_SQL = f"""{GRAPH_CTES}
SELECT v.id, v.username, v.age,
  (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
  (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree
FROM v"""

BALANCED_VERTICES_SQL = f"""{GRAPH_CTES},
p AS (SELECT v.id, v.username,
        (SELECT count(*) FROM e WHERE e.dst = v.id) AS i, (SELECT count(*) FROM e WHERE e.src = v.id) AS o FROM v)
SELECT id, username, i AS degree FROM p WHERE i = o"""

INCIDENT_EDGE_STATS_SQL = f"""WITH {EDGES_CTE},
inc AS (SELECT src AS id, weight FROM e UNION ALL SELECT dst, weight FROM e)
SELECT id, count(*) AS edge_count, CAST(coalesce(sum(weight), 0) AS BIGINT) AS weight_sum FROM inc GROUP BY id"""

DEGREE_EXTREMES_SQL = f"""WITH {EDGES_CTE},
d AS (SELECT 'in' AS kind, dst AS id, count(*) AS deg FROM e GROUP BY dst
      UNION ALL SELECT 'out', src, count(*) FROM e GROUP BY src
      UNION ALL SELECT 'both', id, count(*) FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id)
SELECT kind,
  arg_max(id, (deg, -id)) AS max_id, max(deg) AS max_degree,
  arg_min(id, (deg, id)) AS min_id, min(deg) AS min_degree
FROM d GROUP BY kind"""

OLDER_FOLLOWER_STATS_SQL = f"""{GRAPH_CTES}
SELECT e.dst AS id, count(*) AS older_count, CAST(sum(s.age) AS BIGINT) AS age_sum, sum(s.age) / count(*) AS age_mean
FROM e JOIN v s ON s.id = e.src JOIN v d ON d.id = e.dst
WHERE s.age > d.age GROUP BY e.dst"""

OUT_DEGREE_NAMES_SQL = f"""{GRAPH_CTES}
SELECT c.account_id, c.username, count(*) AS out_degree FROM e JOIN cur c ON c.account_id = e.src
GROUP BY c.account_id, c.username"""

DISTINCT_FOLLOWERS_SQL = "SELECT dst AS id, count(DISTINCT src) AS followers FROM follows GROUP BY dst"

MOST_FOLLOWED_USERNAMES_SQL = f"""WITH {CURRENT_ACCOUNTS_CTE},
f AS (SELECT dst AS id, count(DISTINCT src) AS followers FROM follows
      WHERE lower(trim(rel)) = 'follows' GROUP BY dst ORDER BY followers DESC, id LIMIT 10)
SELECT f.id, c.username, f.followers FROM f LEFT JOIN cur c ON c.account_id = f.id"""

CLEAN_FOLLOWS_SQL = """WITH e AS (SELECT DISTINCT src, dst, rel, weight, created_at, ingested_at FROM follows)
SELECT src, dst, lower(trim(rel)) AS rel, weight, created_at, ingested_at FROM e
WHERE lower(trim(rel)) IN ('follows', 'is-friends-with', 'has-blocked', 'mentions')
  AND src IN (SELECT account_id FROM accounts) AND dst IN (SELECT account_id FROM accounts)"""

SAVE_LOAD_GRAPH_SQL = f"""{GRAPH_CTES}
SELECT 'vertices' AS part, count(*) AS rows FROM v UNION ALL SELECT 'edges', count(*) FROM e"""

PAGERANK_SQL = "WITH RECURSIVE " + GRAPH_CTES[len("WITH "):] + r""",
od AS (SELECT src, CAST(count(*) AS DOUBLE) AS n FROM e GROUP BY src),
pr(it, id, delta) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT p.it + 1, e.dst, CAST(0.85 AS DOUBLE) * sum(p.delta / od.n)
  FROM pr p JOIN e ON e.src = p.id JOIN od ON od.src = p.id
  WHERE p.delta > CAST(0.001 AS DOUBLE)
  GROUP BY p.it, e.dst)
SELECT id, sum(delta) AS rank FROM pr GROUP BY id"""

CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + GRAPH_CTES[len("WITH "):] + r""",
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
lab(id, label) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, l.label FROM lab l JOIN u ON u.a = l.id WHERE l.label < u.b)
SELECT id, min(label) AS component FROM lab GROUP BY id"""


def delta_pagerank_cte(vertices: str, edges: str, tol: str, seed: str = "CAST(0.15 AS DOUBLE)") -> str:
    """CTEs ``od`` and ``pr(it, id, delta)`` of the delta PageRank rule over two named relations.

    ``vertices`` has ``id`` and ``edges`` has ``src, dst``; a vertex's rank
    is the sum of its deltas over all rounds.  ``seed`` is the start delta
    (a SQL expression over the vertex columns); rows seeded with 0 never send.
    """
    return f"""od AS (SELECT src, CAST(count(*) AS DOUBLE) AS n FROM {edges} GROUP BY src),
pr(it, id, delta) AS (
  SELECT 0, id, CAST({seed} AS DOUBLE) FROM {vertices}
  UNION ALL
  SELECT p.it + 1, x.dst, CAST(0.85 AS DOUBLE) * sum(p.delta / od.n)
  FROM pr p JOIN {edges} x ON x.src = p.id JOIN od ON od.src = p.id
  WHERE p.delta > CAST({tol} AS DOUBLE)
  GROUP BY p.it, x.dst)"""


def components_cte(vertices: str, edges: str, prefix: str = "") -> str:
    """CTEs ending in ``<prefix>cc(id, component)``: the smallest id reachable ignoring direction."""
    return f"""{prefix}u AS (SELECT src AS a, dst AS b FROM {edges} UNION SELECT dst, src FROM {edges}),
{prefix}lab(id, label) AS (
  SELECT id, id FROM {vertices}
  UNION
  SELECT w.b, l.label FROM {prefix}lab l JOIN {prefix}u w ON w.a = l.id WHERE l.label < w.b),
{prefix}cc AS (SELECT id, min(label) AS component FROM {prefix}lab GROUP BY id)"""


def triangles_cte(vertices: str, edges: str) -> str:
    """CTE ``tri(id, triangles)``: triangles through each vertex of the simple undirected graph."""
    return f"""s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM {edges} WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM s x JOIN s y ON y.a = x.a AND y.b > x.b JOIN s z ON z.a = x.b AND z.b = y.b),
corners AS (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t),
tri AS (SELECT vv.id, count(corners.id) AS triangles FROM {vertices} vv LEFT JOIN corners ON corners.id = vv.id GROUP BY vv.id)"""


RECURSIVE_GRAPH_CTES = "WITH RECURSIVE " + GRAPH_CTES[len("WITH "):]

COMPONENT_MEMBERS_SQL = f"""{RECURSIVE_GRAPH_CTES},
{components_cte("v", "e")}
SELECT component, count(*) AS size, list_sort(list(id)) AS members FROM cc GROUP BY component"""

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""{RECURSIVE_GRAPH_CTES},
{components_cte("v", "e")}
SELECT size, count(*) AS components FROM (SELECT component, count(*) AS size FROM cc GROUP BY component) GROUP BY size"""

VALID_SUBGRAPH_CTES = """sv AS (SELECT id FROM v WHERE id IN (SELECT account_id FROM cur)),
se AS (SELECT * FROM e WHERE src IN (SELECT id FROM sv) AND dst IN (SELECT id FROM sv))"""

MASKED_COMPONENTS_SQL = f"""{RECURSIVE_GRAPH_CTES},
{components_cte("v", "e")},
{VALID_SUBGRAPH_CTES},
{components_cte("sv", "se", "s")}
SELECT sv.id, cc.component AS masked_label, scc.component AS recomputed_label
FROM sv JOIN cc ON cc.id = sv.id JOIN scc ON scc.id = sv.id"""

LARGEST_COMPONENT_EDGES_SQL = f"""{RECURSIVE_GRAPH_CTES},
{components_cte("v", "e")},
{VALID_SUBGRAPH_CTES},
ke AS (SELECT se.*, cc.component FROM se JOIN cc ON cc.id = se.src),
best AS (SELECT component FROM ke GROUP BY component ORDER BY count(*) DESC, component LIMIT 1)
SELECT src, dst, rel, weight, created_at, ingested_at, component FROM ke WHERE component IN (SELECT component FROM best)"""

TRIANGLE_COUNT_SQL = f"""{GRAPH_CTES},
{triangles_cte("v", "e")}
SELECT id, triangles FROM tri"""


def _label_rounds(steps: int) -> str:
    rounds = ["l0 AS (SELECT id, id AS label FROM v)"]
    for r in range(1, steps + 1):
        rounds.append(
            f"""l{r} AS (
  SELECT l.id, coalesce(b.label, l.label) AS label
  FROM l{r - 1} l LEFT JOIN (
    SELECT m.id, s.label, count(*) AS votes FROM msg m JOIN l{r - 1} s ON s.id = m.frm
    GROUP BY m.id, s.label
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY count(*) DESC, s.label) = 1) b ON b.id = l.id)"""
        )
    return ",\n".join(rounds)


LABEL_PROPAGATION_SQL = f"""{GRAPH_CTES},
msg AS (SELECT dst AS id, src AS frm FROM e UNION ALL SELECT src, dst FROM e),
{_label_rounds(5)}
SELECT id, label FROM l5"""

SOURCE_CTE = "hub AS (SELECT src AS id FROM e GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)"

WEIGHTED_PATH_CTES = f"""{SOURCE_CTE},
w AS (SELECT src, dst, CAST(min(weight) AS DOUBLE) AS w FROM e WHERE weight IS NOT NULL GROUP BY src, dst),
sp(id, d) USING KEY (id) AS (
  SELECT id, CAST(0 AS DOUBLE) FROM hub
  UNION
  SELECT x.dst, x.d FROM (
    SELECT w.dst, min(s.d + w.w) AS d FROM sp s JOIN w ON w.src = s.id GROUP BY w.dst) x
  LEFT JOIN recurring.sp r ON r.id = x.dst
  WHERE r.d IS NULL OR x.d < r.d)"""

SHORTEST_DISTANCES_SQL = f"""{RECURSIVE_GRAPH_CTES},
{WEIGHTED_PATH_CTES}
SELECT v.id, sp.d AS distance FROM v LEFT JOIN sp ON sp.id = v.id"""

WEIGHTED_ROUTE_DIJKSTRA_SQL = f"""{RECURSIVE_GRAPH_CTES},
{WEIGHTED_PATH_CTES.replace("FROM e GROUP BY src ORDER BY", "FROM e WHERE src IN (SELECT account_id FROM cur) GROUP BY src ORDER BY", 1)}
SELECT v.id AS account_id, v.username, coalesce(sp.d, CAST(1.7976931348623157e308 AS DOUBLE)) AS distance
FROM v LEFT JOIN sp ON sp.id = v.id"""

LANDMARK_DISTANCES_SQL = f"""WITH RECURSIVE {EDGES_CTE},
lm AS (SELECT dst AS id FROM e GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 3),
p AS (SELECT DISTINCT src, dst FROM e),
bfs(id, landmark, hops) USING KEY (id, landmark) AS (
  SELECT id, id, 0 FROM lm
  UNION
  SELECT x.id, x.landmark, x.hops FROM (
    SELECT p.src AS id, b.landmark, min(b.hops) + 1 AS hops FROM bfs b JOIN p ON p.dst = b.id GROUP BY p.src, b.landmark) x
  LEFT JOIN recurring.bfs r ON r.id = x.id AND r.landmark = x.landmark
  WHERE r.id IS NULL)
SELECT id, landmark, CAST(hops AS INTEGER) AS hops FROM bfs"""

PREGEL_MAX_UPSTREAM_AGE_SQL = f"""{RECURSIVE_GRAPH_CTES},
p AS (SELECT DISTINCT src, dst FROM e),
reach(id, age) AS (
  SELECT id, age FROM v WHERE age IS NOT NULL
  UNION
  SELECT p.dst, r.age FROM reach r JOIN p ON p.src = r.id)
SELECT v.id, max(reach.age) AS max_age FROM v LEFT JOIN reach ON reach.id = v.id GROUP BY v.id"""

ITERATE_VERTICES_SQL = f"""{RECURSIVE_GRAPH_CTES},
it(id, i, value) AS (
  SELECT id, 0, CAST(age AS BIGINT) FROM v
  UNION ALL
  SELECT id, i + 1, CAST(floor((value * (i + 1)) / 17.0) AS BIGINT) FROM it WHERE i < 500)
SELECT id, value FROM it WHERE i = 500"""

ENDPOINTS_CTE = "ev AS (SELECT src AS id FROM e UNION SELECT dst FROM e)"

PAGERANK_TRIPLETS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{ENDPOINTS_CTE},
{delta_pagerank_cte("ev", "e", "0.001")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id)
SELECT e.src, e.dst, s.rank AS src_rank, d.rank AS dst_rank, 1.0 / od.n AS share
FROM e JOIN r s ON s.id = e.src JOIN r d ON d.id = e.dst JOIN od ON od.src = e.src"""

FOLLOWS_INFLUENCE_TOP_SQL = f"""WITH RECURSIVE {CURRENT_ACCOUNTS_CTE},
fe AS (SELECT DISTINCT src, dst, rel, weight, created_at, ingested_at FROM follows WHERE lower(trim(rel)) = 'follows'),
fv AS (SELECT src AS id FROM fe UNION SELECT dst FROM fe),
{delta_pagerank_cte("fv", "fe", "0.001")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id ORDER BY rank DESC, id LIMIT 10)
SELECT r.id, c.username, r.rank FROM r LEFT JOIN cur c ON c.account_id = r.id"""

PERSONALIZED_PAGERANK_SQL = f"""WITH RECURSIVE {EDGES_CTE},
{SOURCE_CTE},
{ENDPOINTS_CTE},
{delta_pagerank_cte("ev", "e", "0.001", "CASE WHEN id = (SELECT id FROM hub) THEN 1.0 ELSE 0.0 END")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id)
SELECT id, rank / (SELECT sum(rank) FROM r) AS score FROM r WHERE rank > 0"""

PAGERANK_IN_WEIGHT_SQL = f"""WITH RECURSIVE {EDGES_CTE},
w AS (SELECT dst AS id, sum(coalesce(weight, 0)) AS s FROM e GROUP BY dst),
dv AS (SELECT x.src, CASE WHEN w.s IS NULL OR w.s = 0 THEN 1.0 ELSE CAST(w.s AS DOUBLE) END AS d
       FROM (SELECT DISTINCT src FROM e) x LEFT JOIN w ON w.id = x.src),
pr(it, id, rank) AS (
  SELECT 0, src, CAST(1.0 AS DOUBLE) FROM dv
  UNION ALL
  SELECT p.it + 1, e.dst, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(p.rank / dv.d)
  FROM pr p JOIN e ON e.src = p.id JOIN dv ON dv.src = p.id
  WHERE p.it < 40 GROUP BY p.it, e.dst)
SELECT id, rank FROM pr WHERE it = 40"""

XML_ESCAPED = (
    "replace(replace(replace(replace(replace(coalesce({x}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
    "'\"', '&quot;'), '''', '&apos;')"
)

GRAPH_GEXF_EXPORT_SQL = f"""{GRAPH_CTES},
doc AS (
  SELECT 0 AS sec, 0 AS k1, 0 AS k2, '' AS k3, '<?xml version="1.0" encoding="UTF-8"?>' AS line
  UNION ALL SELECT 0, 1, 0, '', '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">'
  UNION ALL SELECT 0, 2, 0, '', '  <graph mode="static" defaultedgetype="directed">'
  UNION ALL SELECT 0, 3, 0, '', '    <nodes>'
  UNION ALL SELECT 1, id, 0, '', '      <node id="' || id || '" label="' || {XML_ESCAPED.format(x="username")} || '" />' FROM v
  UNION ALL SELECT 2, 0, 0, '', '    </nodes>'
  UNION ALL SELECT 2, 1, 0, '', '    <edges>'
  UNION ALL SELECT 3, src, dst, coalesce(rel, ''),
    '      <edge source="' || src || '" target="' || dst || '" label="' || {XML_ESCAPED.format(x="rel")} || '" />' FROM e
  UNION ALL SELECT 4, 0, 0, '', '    </edges>'
  UNION ALL SELECT 4, 1, 0, '', '  </graph>'
  UNION ALL SELECT 4, 2, 0, '', '</gexf>')
SELECT row_number() OVER (ORDER BY sec, k1, k2, k3) AS line_no, line FROM doc"""

VERTEX_JSON_EXPORT_SQL = f"""{GRAPH_CTES}
SELECT id, '[' || id || ',' || coalesce(CAST(to_json(username) AS VARCHAR), 'null') || ']' AS json FROM v"""
