"""Graph operators on graphs small enough to work out every value by hand."""

import pytest
from pyspark.sql import functions as F

from propgraph.graph import Graph
from propgraph.operators import aggregate as agg
from propgraph.operators.community import triangle_count
from propgraph.plans.accounts import preview


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def social(spark):
    people = [(1, "Ann"), (2, "Bill"), (3, "Charles"), (4, "Diane"), (5, "a status")]
    links = [(1, 2, "friend"), (2, 3, "friend"), (3, 4, "friend"), (4, 5, "likes"), (3, 5, "wrote")]
    return Graph(
        spark.createDataFrame(people, "id bigint, name string"),
        spark.createDataFrame(links, "src bigint, dst bigint, rel string"),
    )


@pytest.fixture(scope="module")
def likes(spark):
    people = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55), (6, "Fran", 50)]
    links = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]
    return Graph(
        spark.createDataFrame(people, "id bigint, name string, age int"),
        spark.createDataFrame(links, "src bigint, dst bigint, weight int"),
    )


def test_triplets_attach_both_ends(social):
    found = rows(social.triplets(), "src_name", "rel", "dst_name")
    assert found == [
        ("Ann", "friend", "Bill"),
        ("Bill", "friend", "Charles"),
        ("Charles", "friend", "Diane"),
        ("Charles", "wrote", "a status"),
        ("Diane", "likes", "a status"),
    ]


def test_messages_to_sources_are_merged(social):
    assert rows(agg.aggregate_messages(social, F.sum, to_src=F.lit(2))) == [(1, 2), (2, 2), (3, 4), (4, 2)]
    longest = agg.aggregate_messages(social, F.max, to_dst=F.length("src_name"), src_cols=["name"])
    assert rows(longest) == [(2, 3), (3, 4), (4, 7), (5, 7)]


def test_mapping_changes_attributes_only(social, likes):
    assert rows(likes.map_vertices(age=F.col("age") + 10).vertices, "id", "age")[:2] == [(1, 38), (2, 37)]
    assert rows(likes.map_edges(weight=F.col("weight") * 2).edges)[0] == (2, 1, 14)
    flagged = social.map_triplets(["name"], [], flag=F.lower("src_name").contains("a")).edges
    assert rows(flagged.where("flag"), "src", "dst") == [(1, 2), (3, 4), (3, 5), (4, 5)]


def test_edges_turned_flipped_and_doubled(likes):
    assert rows(likes.reverse().edges)[:2] == [(1, 2, 7), (1, 4, 1)]
    assert rows(likes.canonical().edges, "src", "dst") == [(1, 2), (1, 4), (2, 3), (2, 4), (2, 5), (3, 5), (3, 6), (5, 6)]
    both = rows(likes.symmetrize().edges)
    assert len(both) == 16 and (2, 1, 7) in both and (1, 2, 7) in both


def test_subgraphs(likes):
    heavy = likes.subgraph_by_edges(F.col("weight") > 5)
    assert rows(heavy.edges, "src", "dst") == [(2, 1), (5, 3)]
    assert heavy.vertices.count() == 6
    grown = likes.subgraph_by_vertices(F.col("age") >= 30)
    assert rows(grown.vertices, "id") == [(3,), (4,), (5,), (6,)]
    assert rows(grown.edges, "src", "dst") == [(3, 6), (5, 3), (5, 6)]


def test_mask_keeps_own_attributes(likes):
    other = likes.map_edges(weight=F.lit(0)).subgraph_by_vertices(F.col("age") >= 30)
    masked = likes.mask(other)
    assert rows(masked.edges) == [(3, 6, 3), (5, 3, 8), (5, 6, 3)]
    assert rows(masked.vertices, "name") == [("Charlie",), ("David",), ("Ed",), ("Fran",)]


def test_unknown_endpoints_get_defaults_and_stored_nulls_stay(spark):
    people = spark.createDataFrame([(3, "rxin", None), (5, "franklin", "prof")], "id bigint, name string, role string")
    links = spark.createDataFrame([(5, 3), (5, 0)], "src bigint, dst bigint")
    for pairs in (None, links.union(links)):
        graph = Graph.from_tables(people, links, {"name": "John Doe", "role": "Missing"}, pairs)
        assert rows(graph.vertices) == [(0, "John Doe", "Missing"), (3, "rxin", None), (5, "franklin", "prof")]


def test_degrees_and_extremes(likes):
    profile = rows(agg.degree_profile(likes, []))
    assert profile == [(1, 2, 0), (2, 2, 2), (3, 1, 2), (4, 1, 1), (5, 0, 3), (6, 2, 0)]
    assert rows(agg.degrees(likes.edges)) == [(1, 2), (2, 4), (3, 3), (4, 2), (5, 3), (6, 2)]
    assert rows(agg.degree_extremes(likes.edges)) == [("both", 2, 4, 1, 2), ("in", 1, 2, 3, 1), ("out", 5, 3, 4, 1)]


def test_weights_per_vertex(spark):
    links = [(1, 2, 10), (1, 4, 1), (2, 3, 1), (2, 4, 1), (3, 4, 1), (4, 2, 1), (4, 1, None)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint, weight int")
    assert rows(agg.in_weights(edges)) == [(1, 0), (2, 11), (3, 1), (4, 3)]
    assert rows(agg.incident_edge_stats(edges)) == [(1, 3, 11), (2, 4, 13), (3, 2, 2), (4, 5, 4)]


def test_older_followers(likes):
    assert rows(agg.older_neighbor_stats(likes)) == [(1, 1, 42, 42.0), (2, 2, 120, 60.0), (6, 2, 120, 60.0)]


def test_neighbour_lists(likes):
    assert rows(agg.neighbor_ids(likes)) == [(1, []), (2, [1, 4]), (3, [2, 6]), (4, [1]), (5, [2, 3, 6]), (6, [])]
    lists = agg.adjacency_lists(likes.edges)
    assert rows(lists) == [(2, [1, 4]), (3, [2, 6]), (4, [1]), (5, [2, 3, 6])]
    assert rows(agg.edges_from_adjacency(lists, targets="targets")) == rows(likes.edges, "src", "dst")


def test_vertices_without_edges_are_removed(spark):
    people = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    links = spark.createDataFrame([(1, 2, "friend"), (1, 3, "friend"), (4, 1, "blocked")], "src bigint, dst bigint, rel string")
    friends = Graph(people, links).subgraph_by_edges(F.col("rel") == "friend")
    assert rows(friends.vertices) == [(1,), (2,), (3,), (4,)]
    assert rows(friends.remove_singletons().vertices) == [(1,), (2,), (3,)]


def test_component_members_and_sizes(spark):
    labels = spark.createDataFrame([(1, 1), (5, 2), (2, 2), (3, 2), (6, 6), (7, 6)], "id bigint, component bigint")
    assert rows(agg.component_members(labels)) == [(1, 1, [1]), (2, 3, [2, 3, 5]), (6, 2, [6, 7])]
    assert rows(agg.component_size_distribution(labels)) == [(1, 1), (2, 1), (3, 1)]


def test_triangles_ignore_direction_repeats_and_loops(spark):
    people = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (3, 4)], "src bigint, dst bigint")
    assert rows(triangle_count(people, links)) == [(1, 1), (2, 1), (3, 1), (4, 0)]


def test_preview_of_a_table_full_of_repeats(spark, tmp_path):
    at = "timestamp'2024-03-10 02:30:00' AS created_at, timestamp'2024-03-10 02:30:00' AS ingested_at"
    columns = f"id DIV 1000 AS src, 1L AS dst, 'follows' AS rel, 1 AS weight, {at}"
    table = spark.range(0, 3000, 1, 1).selectExpr(*columns.split(", "))
    table.write.parquet(str(tmp_path / "follows.parquet"))
    assert rows(preview(spark, str(tmp_path), 1)) == rows(table.limit(1))
    assert rows(preview(spark, str(tmp_path), 3)) == rows(table.distinct())
    assert len(rows(preview(spark, str(tmp_path), 5))) == 3
