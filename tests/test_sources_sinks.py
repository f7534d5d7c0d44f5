"""Readers, writers and table loaders on small inputs built here."""

import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from propgraph.graph import Graph
from propgraph.plans.egonets import circles
from propgraph.sources import sinks
from propgraph.sources.generate import lognormal_graph
from propgraph.sources.tables import current_ratings, latest_rows, upsert_latest
from propgraph.sources.text import (
    parse_edge_list,
    parse_egonets,
    parse_graph_tsv,
    parse_links,
    parse_titles,
    parse_vertex_csv,
    read_edge_list,
)


def lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_edge_list_skips_comments_and_blanks(spark):
    got = parse_edge_list(lines(spark, ["# header", "", "  1\t2 ", "3   4", "5 5", "1\t2"])).collect()
    assert [(r.src, r.dst, r.attr) for r in got] == [(1, 2, 1), (3, 4, 1), (5, 5, 1), (1, 2, 1)]


def test_edge_list_fails_on_a_malformed_line(spark):
    with pytest.raises(Exception, match="malformed edge list line"):
        parse_edge_list(lines(spark, ["1 2", "1 x"])).collect()


def test_edge_list_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("# made-up edges\n2 1\n4 1\n\n1 2\n")
    g = read_edge_list(spark, str(tmp_path))
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == [(1, 2), (2, 1), (4, 1)]
    assert sorted(r.id for r in g.vertices.collect()) == [1, 2, 4]


def test_vertex_csv_valid_and_quarantined(spark):
    text = ["id,username,full_name", "", " 7 , ann ,Ann Lee, Jr.", "8,bob", "x9,carl", "10"]
    valid, bad = parse_vertex_csv(lines(spark, text))
    assert sorted(tuple(r) for r in valid.collect()) == [(7, "ann", "Ann Lee, Jr."), (8, "bob", None)]
    assert sorted(r.line for r in bad.collect()) == ["", "10", "id,username,full_name", "x9,carl"]


def test_graph_tsv_titles_links_and_defaults(spark):
    titles = lines(spark, ["1\tAlpha\r", "1\tAardvark", "2\t\"Quoted\" & <b>", "x3\tbad", "no tab", "4\t"])
    links = lines(spark, ["1\t2", "1\t2\r", "2\t5", "bad\t1", "", "5\t5"])
    g = parse_graph_tsv(titles, links)
    assert dict((r.id, r.title) for r in g.vertices.collect()) == {
        1: "Aardvark",
        2: '"Quoted" & <b>',
        4: "",
        5: "",
    }
    assert sorted((r.src, r.dst, r.attr) for r in g.edges.collect()) == [(1, 2, 0), (1, 2, 0), (2, 5, 0), (5, 5, 0)]
    assert parse_titles(titles).count() == 3
    assert parse_links(links).count() == 4


def test_egonets_parse_and_circles(spark):
    rows = [
        ("egonets/10.egonet", 1, "1: 2"),
        ("egonets/10.egonet", 2, "2: 1\r"),
        ("egonets/10.egonet", 3, "3: "),
        ("egonets/10.egonet", 4, "4:  5"),
        ("egonets/10.egonet", 5, ""),
        ("egonets/20.egonet", 1, "1: 3"),
        ("egonets/20.egonet", 2, "2:"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no int, line string")
    edges = parse_egonets(df)
    assert sorted(tuple(r) for r in edges.collect()) == [
        (10, 1, 2), (10, 2, 1), (10, 3, 3), (10, 4, 5), (20, 1, 3), (20, 2, 2)
    ]
    predictions = {r.UserId: r.Prediction for r in sinks.circle_predictions(circles(edges)).collect()}
    assert predictions == {10: "1 2;3;4 5", 20: "1 3;2"}


def test_circles_csv_has_one_header(spark, tmp_path):
    preds = spark.createDataFrame([(20, "1 3;2"), (10, "1 2;3;4 5")], "UserId bigint, Prediction string")
    out = str(tmp_path / "c.csv")
    sinks.write_circles_csv(preds.repartition(3), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == ["UserId,Prediction", "10,1 2;3;4 5", "20,1 3;2"]


def social_graph(spark):
    v = spark.createDataFrame(
        [(1, "Ann"), (2, "Bill"), (3, "Charles"), (4, "Diane"), (5, "Went to gym & <ran> \"fast\" 'ok'")],
        "id bigint, username string",
    )
    e = spark.createDataFrame(
        [(1, 2, "is-friends-with"), (2, 3, "is-friends-with"), (3, 4, "is-friends-with"), (4, 5, "Likes-status"), (3, 5, "Wrote-status")],
        "src bigint, dst bigint, rel string",
    )
    return Graph(v, e)


def test_gexf_document_parses_and_escapes(spark, tmp_path):
    g = social_graph(spark)
    numbered = sinks.gexf_lines(g, "username", "rel")
    rows = numbered.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    doc = "\n".join(r.line for r in rows)
    root = ET.fromstring(doc.encode("utf-8"))
    ns = {"g": "http://www.gexf.net/1.2draft"}
    labels = {n.get("id"): n.get("label") for n in root.iterfind(".//g:node", ns)}
    assert labels["5"] == "Went to gym & <ran> \"fast\" 'ok'"
    edges = [(e.get("source"), e.get("target"), e.get("label")) for e in root.iterfind(".//g:edge", ns)]
    assert edges == [("1", "2", "is-friends-with"), ("2", "3", "is-friends-with"), ("3", "4", "is-friends-with"),
                     ("3", "5", "Wrote-status"), ("4", "5", "Likes-status")]
    out = str(tmp_path / "g.gexf")
    sinks.write_gexf(numbered, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text.splitlines() == [r.line for r in rows]


def test_vertex_json_round_trip(spark, tmp_path):
    v = spark.createDataFrame([(12, 'a "q" \\ b'), (3, None), (2**40, "é")], "id bigint, username string")
    got = sinks.vertex_json(v, "username").collect()
    for r in got:
        assert r.json.startswith(f"[{r.id},")
    assert {tuple(json.loads(r.json)) for r in got} == {(12, 'a "q" \\ b'), (3, None), (2**40, "é")}
    assert dict((r.id, r.json) for r in got)[3] == "[3,null]"


def test_save_and_load_keep_rows_and_types(spark, tmp_path):
    g = social_graph(spark)
    sinks.save_graph(g, str(tmp_path / "v"), str(tmp_path / "e"))
    back = sinks.load_graph(spark, str(tmp_path / "v"), str(tmp_path / "e"))
    assert back.vertices.schema == g.vertices.schema and back.edges.schema == g.edges.schema
    assert back.vertices.exceptAll(g.vertices).count() == 0 and g.edges.exceptAll(back.edges).count() == 0


def test_latest_rows_and_upsert_are_order_independent(spark, tmp_path):
    rows = [(1, 5, "old"), (1, 9, "new"), (1, 9, "new"), (2, 1, "only")]
    df = spark.createDataFrame(rows, "k bigint, ver int, val string")
    assert sorted(tuple(r) for r in latest_rows(df, ["k"], "ver").collect()) == [(1, 9, "new"), (2, 1, "only")]
    table = str(tmp_path / "t")
    upsert_latest(spark, table, df.where("ver = 9"), ["k"], "ver")
    after = upsert_latest(spark, table, df.where("ver < 9"), ["k"], "ver")
    assert sorted(tuple(r) for r in after.collect()) == [(1, 9, "new"), (2, 1, "only")]


def test_current_ratings_null_latest_removes_the_pair(spark):
    import datetime as dt

    def t(day):
        return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)

    rows = [(1, 1, 4.0, t(1)), (1, 1, None, t(2)), (1, 2, 3.0, t(1)), (1, 2, 5.0, t(3))]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    assert [(r.item_id, r.rating) for r in current_ratings(df).collect()] == [(2, 5.0)]


def test_lognormal_graph_shape_and_seed(spark):
    v, e = lognormal_graph(spark, 10, seed=7)
    vs = {r.id: r.out_degree for r in v.collect()}
    assert sorted(vs) == list(range(10))
    assert all(0 <= d < 10 for d in vs.values())
    counts = {r.src: r["count"] for r in e.groupBy("src").count().collect()}
    assert all(counts.get(i, 0) == vs[i] for i in vs)
    assert all(0 <= r.dst < 10 for r in e.collect())
    _, again = lognormal_graph(spark, 10, seed=7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in e.collect())
    big_v, _ = lognormal_graph(spark, 100_000, seed=1)
    mean_log = big_v.where(F.col("out_degree") > 0).agg(F.avg(F.log("out_degree"))).first()[0]
    assert 3.5 < mean_log < 4.5


def test_input_fingerprint_follows_the_files(spark, tmp_path):
    from propgraph.session import input_fingerprint

    folder = str(tmp_path / "table")
    spark.range(10).write.parquet(folder)
    first = input_fingerprint(spark, [folder])
    assert input_fingerprint(spark, [folder]) == first
    spark.range(5).write.mode("append").parquet(folder)
    assert input_fingerprint(spark, [folder]) != first
    assert input_fingerprint(spark, [str(tmp_path / "absent")]) != first
