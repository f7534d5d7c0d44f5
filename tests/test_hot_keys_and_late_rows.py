"""Hot join keys are split, late rows are never lost, and malformed input is not passed over."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propgraph.functions.columns import drop_trailing_cr
from propgraph.graph import Graph
from propgraph.operators.aggregate import neighbor_rows
from propgraph.sources.tables import upsert_latest
from propgraph.sources.text import parse_edge_list
from propgraph.streaming.follows import FOLLOW_SCHEMA, edge_upsert, streaming_edge_upsert, streaming_in_degree

SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def skew_conf(spark):
    before = {key: spark.conf.get(key, None) for key in SKEW}
    for key, value in SKEW.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_joins_to_aggregated_vertices_split_a_hot_key(spark, skew_conf):
    hot = F.when(F.col("id") % 4 == 0, F.lit(7)).otherwise(F.col("id") % 5000)
    edges = spark.range(200_000).select((F.col("id") * 7919 % 5000).alias("src"), hot.alias("dst"), F.rand(1).alias("w"))
    vertices = spark.range(10_000).groupBy((F.col("id") % 5000).alias("id")).agg(F.max("id").alias("age"))
    graph = Graph(vertices, edges)
    for joined in (graph.triplets(), graph.subgraph_by_vertices(F.col("age") > 0).edges):
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def follow(src, day):
    at = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    return (src, 2, "follows", 1, at, at)


def test_rows_of_a_later_batch_apply_however_old_they_are(spark, tmp_path):
    folder = tmp_path / "stream"
    folder.mkdir()
    for name, rows in {"1": [follow(1, 20), follow(3, 21)], "2": [follow(4, 2), follow(1, 20)]}.items():
        spark.createDataFrame(rows, FOLLOW_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(p for p in (tmp_path / name).iterdir() if p.suffix == ".parquet")
        (folder / f"{name}.parquet").write_bytes(part.read_bytes())
        found = {r.src: r.events for r in edge_upsert(spark, str(folder), "*.parquet").collect()}
    assert found == {1: 1, 3: 1, 4: 1}


def test_a_table_of_part_files_is_streamed_like_a_single_file(spark, tmp_path):
    rows = [follow(i, 1 + i % 5) for i in range(1, 40)]
    spark.createDataFrame(rows, FOLLOW_SCHEMA).repartition(3).write.parquet(str(tmp_path / "follows.parquet"))
    assert streaming_in_degree(spark, str(tmp_path)).first().in_degree == 39
    assert streaming_edge_upsert(spark, str(tmp_path)).count() == 39


def test_only_one_carriage_return_is_removed(spark):
    # Lines with repeated line ends, made up for the test.
    rows = spark.createDataFrame([("a\r\r",), ("b\r",), ("c\r\n",)], "line string")
    assert [r[0] for r in rows.select(drop_trailing_cr("line")).collect()] == ["a\r", "b", "c\r\n"]


def test_a_malformed_edge_line_fails_whatever_column_is_read(spark):
    parsed = parse_edge_list(spark.createDataFrame([("1 2",), ("3 x",)], "line string"))
    for column in ("src", "dst", "attr"):
        with pytest.raises(Exception, match="malformed edge list line"):
            parsed.select(column).collect()


def test_upsert_passes_over_a_snapshot_that_broke_off(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, 1)], "k int, v int")
    upsert_latest(spark, str(tmp_path), rows, ["k"], "v")
    (tmp_path / "v=2").mkdir()
    table = upsert_latest(spark, str(tmp_path), spark.createDataFrame([(2, 5)], "k int, v int"), ["k"], "v")
    assert {tuple(r) for r in table.collect()} == {(1, 1), (2, 5)}


def test_neighbours_by_direction_and_subgraph_by_both_conditions(spark):
    vertices = spark.createDataFrame([(1, 50), (2, 40), (3, 20), (4, None)], "id bigint, age int")
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, 3), (2, 2)], "src bigint, dst bigint")
    graph = Graph(vertices, edges)
    incoming = {tuple(r) for r in neighbor_rows(graph, "in").collect()}
    assert incoming == {(2, 1, 2), (1, 2, 1), (3, 1, 1), (2, 2, 1), (4, None, 0)}
    either = {tuple(r) for r in neighbor_rows(graph, "either").collect()}
    assert either == {(1, 2, 3), (2, 1, 3), (1, 3, 1), (3, 1, 1), (2, 2, 2), (4, None, 0)}
    kept = graph.subgraph_by_triplets(F.col("age") >= 30, F.col("src_age") > F.col("dst_age"), ["age"])
    assert sorted(r.id for r in kept.vertices.collect()) == [1, 2]
    assert [tuple(r) for r in kept.edges.collect()] == [(1, 2), (1, 2)]
