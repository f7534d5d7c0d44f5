"""Iterative algorithms on small hand-made graphs and against brute force."""

import heapq
import random
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from propgraph.operators.community import connected_components, label_propagation, triangle_count
from propgraph.operators.iterate import iterate_vertex_values, pregel
from propgraph.operators.paths import LARGEST_DOUBLE, landmark_distances, shortest_distances
from propgraph.operators.ranking import delta_pagerank, fixed_round_pagerank, personalized_pagerank
from propgraph.functions.columns import floor_div

FOLLOWERS = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
FOLLOWER_IDS = [1, 2, 3, 4, 6, 7]


def edges_df(spark, pairs, weights=None):
    if weights is None:
        return spark.createDataFrame(pairs, "src bigint, dst bigint")
    return spark.createDataFrame([(s, d, w) for (s, d), w in zip(pairs, weights)], "src bigint, dst bigint, weight double")


def ids_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def as_dict(df, key="id", value=None):
    value = value or [c for c in df.columns if c != key][0]
    return {r[key]: r[value] for r in df.collect()}


# ------------------------------------------------------------------ ranking
def test_pagerank_matches_recorded_follower_ranks(spark):
    ranks = as_dict(delta_pagerank(ids_df(spark, FOLLOWER_IDS), edges_df(spark, FOLLOWERS), 0.0001))
    recorded = {
        1: 1.4588814096664682,
        2: 1.390049198216498,
        3: 0.9993442038507723,
        4: 0.15,
        6: 0.7013599933629602,
        7: 1.2973176314422592,
    }
    for k, v in recorded.items():
        assert ranks[k] == pytest.approx(v, abs=1e-12)


def test_personalized_pagerank_from_four(spark):
    scores = as_dict(personalized_pagerank(ids_df(spark, FOLLOWER_IDS), edges_df(spark, FOLLOWERS), 4, 0.001))
    expected = {1: 0.4594594595, 2: 0.3904228166, 3: 0.0, 4: 0.1501177239, 6: 0.0, 7: 0.0}
    for k, v in expected.items():
        assert scores[k] == pytest.approx(v, abs=1e-9)
    assert sum(scores.values()) == pytest.approx(1.0)


FIXED = [(1, 2), (1, 4), (2, 3), (2, 4), (3, 4), (4, 2), (4, 1)]
FIXED_WEIGHTS = [10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]


def test_fixed_round_pagerank_twenty_rounds(spark):
    ranks = as_dict(fixed_round_pagerank(edges_df(spark, FIXED), 20))
    recorded = {1: 0.7806983716879278, 2: 1.112495148235923, 3: 0.6228104222905804, 4: 1.483996057785569}
    for k, v in recorded.items():
        assert ranks[k] == pytest.approx(v, abs=1e-12)


def test_fixed_round_pagerank_divided_by_incoming_weight(spark):
    e = edges_df(spark, FIXED, FIXED_WEIGHTS)
    w = e.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("divisor"))
    ranks = as_dict(fixed_round_pagerank(e, 40, divisor=w))
    expected = {1: 0.3341324467, 2: 0.6181450270, 3: 0.1977657522, 4: 0.6498792221}
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, abs=1e-9)


def test_fixed_round_pagerank_text_keys_drop_unreached(spark):
    links = [("A", "A"), ("A", "C"), ("A", "D"), ("B", "D"), ("C", "B"), ("C", "D")]
    ranks = as_dict(fixed_round_pagerank(spark.createDataFrame(links, "src string, dst string"), 20))
    expected = {"A": 0.2093023256, "C": 0.2093023256, "B": 0.2389534884, "D": 0.5013662791}
    assert set(ranks) == set(expected)
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, abs=1e-9)


def brute_delta_pagerank(ids, pairs, tol, source=None):
    outdeg = Counter(s for s, _ in pairs)
    rank = {i: (0.15 if source is None else (1.0 if i == source else 0.0)) for i in ids}
    delta = dict(rank)
    while True:
        senders = [i for i in ids if delta[i] > tol and outdeg[i] > 0]
        if not senders:
            return rank
        received = defaultdict(float)
        active = set(senders)
        for s, d in pairs:
            if s in active:
                received[d] += delta[s] / outdeg[s]
        for i in ids:
            delta[i] = 0.85 * received.get(i, 0.0)
            rank[i] += delta[i]


def random_graph(seed, n=30, m=90, loops=True):
    rnd = random.Random(seed)
    pairs = []
    for _ in range(m):
        s, d = rnd.randrange(n), rnd.randrange(n)
        if s == d and not loops:
            continue
        pairs.append((s, d))
    pairs += pairs[: m // 10]  # parallel edges
    return list(range(n + 3)), pairs  # three isolated vertices


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("hot", [None, 3])
def test_delta_pagerank_against_brute_force(spark, seed, hot):
    ids, pairs = random_graph(seed)
    got = as_dict(delta_pagerank(ids_df(spark, ids), edges_df(spark, pairs), 0.001, hot_threshold=hot))
    want = brute_delta_pagerank(ids, pairs, 0.001)
    for i in ids:
        assert got[i] == pytest.approx(want[i], abs=1e-9)


# --------------------------------------------------------------- components
def union_find_labels(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: min(members) for members in groups.values() for i in members}


def test_components_of_three_groups(spark):
    pairs = [(2, 5), (5, 3), (3, 2), (4, 5), (6, 7)]
    labels = as_dict(connected_components(ids_df(spark, range(1, 8)), edges_df(spark, pairs)))
    assert labels == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 6}


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_components_against_union_find(spark, seed):
    ids, pairs = random_graph(seed, n=60, m=50)
    labels = as_dict(connected_components(ids_df(spark, ids), edges_df(spark, pairs)))
    assert labels == union_find_labels(ids, pairs)


def test_grouped_components_keep_groups_apart(spark):
    rows = [(10, 1, 2), (10, 2, 1), (10, 3, 3), (10, 4, 5), (20, 1, 3), (20, 2, 2)]
    e = spark.createDataFrame(rows, "ego_id bigint, src bigint, dst bigint")
    v = e.select("ego_id", F.col("src").alias("id")).union(e.select("ego_id", F.col("dst").alias("id"))).distinct()
    got = {(r.ego_id, r.id): r.component for r in connected_components(v, e, group_cols=("ego_id",)).collect()}
    assert got == {(10, 1): 1, (10, 2): 1, (10, 3): 3, (10, 4): 4, (10, 5): 4, (20, 1): 1, (20, 3): 1, (20, 2): 2}


def test_label_propagation_two_cliques(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3), (2, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 5), (5, 7), (6, 8)]
    ids = range(1, 9)
    one = as_dict(label_propagation(ids_df(spark, ids), edges_df(spark, pairs), 1))
    assert [one[i] for i in ids] == [2, 1, 1, 1, 4, 5, 5, 5]
    five = as_dict(label_propagation(ids_df(spark, ids), edges_df(spark, pairs), 5))
    assert [five[i] for i in ids] == [1, 1, 1, 1, 5, 5, 5, 5]


def brute_triangles(ids, pairs):
    adj = defaultdict(set)
    for s, d in pairs:
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    out = {}
    for v in ids:
        ns = sorted(adj[v])
        out[v] = sum(1 for i, a in enumerate(ns) for b in ns[i + 1 :] if b in adj[a])
    return out


def test_triangles_two_cliques_and_followers(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3), (2, 4), (4, 5), (5, 6), (6, 7), (7, 8), (8, 5), (5, 7), (6, 8)]
    got = as_dict(triangle_count(ids_df(spark, range(1, 9)), edges_df(spark, pairs)))
    assert all(got[i] == 3 for i in range(1, 9))
    f = as_dict(triangle_count(ids_df(spark, FOLLOWER_IDS), edges_df(spark, FOLLOWERS)))
    assert f == {1: 0, 2: 0, 3: 1, 4: 0, 6: 1, 7: 1}


def join_rows(plan):
    """Rows that each join of a finished plan has put out."""
    name = plan.nodeName()
    inner = plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan() if name.endswith("QueryStage") else None
    children = plan.children()
    found = [n for i in range(children.size()) for n in join_rows(children.apply(i))] + (join_rows(inner) if inner else [])
    return found + ([plan.metrics().apply("numOutputRows").value()] if "Join" in name else [])


def test_triangle_joins_have_a_row_for_each_edge_not_for_each_pair_of_neighbours(spark):
    pairs = [(a, b) for a in range(30) for b in range(a)]
    counts = triangle_count(ids_df(spark, range(30)), edges_df(spark, pairs))
    assert {row["triangles"] for row in counts.collect()} == {29 * 28 // 2}
    joins = join_rows(counts._jdf.queryExecution().executedPlan())
    assert joins and max(joins) <= len(pairs)



@pytest.mark.parametrize("seed", [6, 7])
def test_triangles_against_brute_force(spark, seed):
    ids, pairs = random_graph(seed, n=15, m=70)
    got = as_dict(triangle_count(ids_df(spark, ids), edges_df(spark, pairs)))
    assert got == brute_triangles(ids, pairs)
    assert sum(got.values()) % 3 == 0


# -------------------------------------------------------------------- paths
LIKES = [(2, 1), (2, 4), (3, 2), (3, 6), (4, 1), (5, 2), (5, 3), (5, 6)]
LIKES_W = [7.0, 2.0, 4.0, 3.0, 1.0, 2.0, 8.0, 3.0]


def test_shortest_distances_from_five(spark):
    d = as_dict(shortest_distances(ids_df(spark, range(1, 7)), edges_df(spark, LIKES, LIKES_W), 5))
    assert d == {1: 5.0, 2: 2.0, 3: 8.0, 4: 4.0, 5: 0.0, 6: 3.0}


ROUTES = [(1, 2), (1, 4), (2, 3), (2, 4), (2, 5), (3, 5), (4, 5), (4, 6), (5, 6), (5, 7), (6, 7)]
ROUTE_W = [7.0, 5.0, 8.0, 9.0, 7.0, 5.0, 15.0, 6.0, 8.0, 9.0, 11.0]


def test_weighted_routes_and_unreachable(spark):
    e = edges_df(spark, ROUTES, ROUTE_W)
    d = as_dict(shortest_distances(ids_df(spark, range(1, 8)), e, 1))
    assert d == {1: 0.0, 2: 7.0, 3: 15.0, 4: 5.0, 5: 14.0, 6: 11.0, 7: 22.0}
    far = as_dict(shortest_distances(ids_df(spark, range(1, 8)), e, 7, unreachable=LARGEST_DOUBLE))
    assert far[7] == 0.0 and all(far[i] == LARGEST_DOUBLE for i in range(1, 7))
    null = as_dict(shortest_distances(ids_df(spark, range(1, 8)), e, 7))
    assert null[1] is None


def test_shortest_distances_rejects_bad_input(spark):
    e = edges_df(spark, [(1, 2)], [-1.0])
    with pytest.raises(ValueError):
        shortest_distances(ids_df(spark, [1, 2]), e, 1)
    with pytest.raises(ValueError):
        shortest_distances(ids_df(spark, [1, 2]), edges_df(spark, [(1, 2)], [1.0]), 9)


@pytest.mark.parametrize("seed", [8, 9])
def test_shortest_distances_against_dijkstra(spark, seed):
    ids, pairs = random_graph(seed, n=25, m=80)
    rnd = random.Random(seed)
    weights = [float(rnd.randrange(0, 20)) for _ in pairs]
    adj = defaultdict(list)
    for (s, d), w in zip(pairs, weights):
        adj[s].append((d, w))
    dist, heap = {0: 0.0}, [(0.0, 0)]
    while heap:
        du, u = heapq.heappop(heap)
        if du > dist[u]:
            continue
        for v, w in adj[u]:
            if du + w < dist.get(v, float("inf")):
                dist[v] = du + w
                heapq.heappush(heap, (du + w, v))
    got = as_dict(shortest_distances(ids_df(spark, ids), edges_df(spark, pairs, weights), 0))
    assert got == {i: dist.get(i) for i in ids}


def test_landmark_hops_recorded(spark):
    base = [(1, 2), (1, 5), (2, 3), (2, 5), (3, 4), (4, 5), (4, 6)]
    sym = base + [(d, s) for s, d in base]
    rows = landmark_distances(ids_df(spark, range(1, 7)), edges_df(spark, sym), [1, 4]).collect()
    got = {(r.id, r.landmark): r.hops for r in rows}
    to1 = [0, 1, 2, 2, 1, 3]
    to4 = [2, 2, 1, 0, 1, 1]
    assert got == {**{(i, 1): h for i, h in zip(range(1, 7), to1)}, **{(i, 4): h for i, h in zip(range(1, 7), to4)}}


def test_landmark_hops_follow_direction(spark):
    rows = landmark_distances(ids_df(spark, [1, 2, 3]), edges_df(spark, [(1, 2), (2, 3)]), [3]).collect()
    assert {(r.id, r.landmark): r.hops for r in rows} == {(1, 3): 2, (2, 3): 1, (3, 3): 0}
    rows = landmark_distances(ids_df(spark, [1, 2, 3]), edges_df(spark, [(1, 2), (2, 3)]), [1]).collect()
    assert {(r.id, r.landmark): r.hops for r in rows} == {(1, 1): 0}


# ------------------------------------------------------------ vertex programs
@pytest.mark.parametrize("seed", [10, 11])
def test_pregel_max_propagation_against_reachability(spark, seed):
    ids, pairs = random_graph(seed, n=20, m=30)
    rnd = random.Random(seed)
    ages = {i: (None if rnd.random() < 0.3 else rnd.randrange(0, 90)) for i in ids}
    v = spark.createDataFrame([(i, ages[i]) for i in ids], "id bigint, value int")
    got = as_dict(
        pregel(
            v,
            edges_df(spark, pairs),
            vprog=lambda value, msg: F.greatest(value, msg),
            merge=F.max,
            send_to_dst=lambda s, d: F.when(s.isNotNull() & (d.isNull() | (s > d)), s),
        ),
        value="value",
    )
    reverse = defaultdict(list)
    for s, d in pairs:
        reverse[d].append(s)
    for i in ids:
        seen, queue = {i}, deque([i])
        while queue:
            for u in reverse[queue.popleft()]:
                if u not in seen:
                    seen.add(u)
                    queue.append(u)
        known = [ages[u] for u in seen if ages[u] is not None]
        assert got[i] == (max(known) if known else None)


def test_iterate_vertex_values_and_resume(spark, tmp_path):
    start = spark.createDataFrame([(1, 10000), (2, None), (3, 1)], "id bigint, value bigint")

    def update(v, i):
        return floor_div(v * i, 17)

    three = as_dict(iterate_vertex_values(start, 3, update, str(tmp_path / "a"), save_every=1), value="value")
    assert three == {1: 12, 2: None, 3: 0}
    state = str(tmp_path / "b")
    iterate_vertex_values(start, 2, update, state, save_every=1).collect()  # a run stopped after round 2
    resumed = as_dict(iterate_vertex_values(start, 3, update, state, save_every=1), value="value")
    assert resumed == three
    whole = as_dict(iterate_vertex_values(start, 500, update, str(tmp_path / "c")), value="value")
    assert whole == {1: 0, 2: None, 3: 0}


def test_shortest_distances_read_the_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(weight):
        read.add(1)
        return weight

    weight = F.udf(counted, "double").asNondeterministic()
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0)], "src long, dst long, weight double")
    d = as_dict(shortest_distances(ids_df(spark, range(1, 4)), edges.withColumn("weight", weight("weight")), 1))
    assert d == {1: 0.0, 2: 1.0, 3: 2.0}
    assert read.value == 3
