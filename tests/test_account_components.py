"""Jobs on account components read no more of the follow rows than they need."""

import pytest

from propgraph.plans import accounts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Accounts 2 to 6; 1 has no account, joins 2 to 3, and the row from 4 to 5 is repeated."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.range(2, 7).withColumnRenamed("id", "account_id").write.parquet(f"{folder}/accounts.parquet")
    pairs = [(1, 2), (3, 1), (4, 5), (4, 5), (5, 6), (2, 2)]
    spark.createDataFrame(pairs, "src long, dst long").write.parquet(f"{folder}/follows.parquet")
    return folder


def test_masked_components_need_only_endpoints(spark, tables):
    found = {tuple(r) for r in accounts.masked_components(spark, tables).collect()}
    assert found == {(2, 1, 2), (3, 1, 3), (4, 4, 4), (5, 4, 4), (6, 4, 4)}


def test_largest_component_labels_need_only_endpoints(spark, tables, monkeypatch):
    read, label, given = accounts.read_table, accounts.connected_components, []

    def whole_rows(spark, folder, name):
        rows = read(spark, folder, name)
        return rows if name == "accounts" else rows.selectExpr("*", "'follows' rel", "1 weight", "0 created_at", "0 ingested_at")

    def labelled(vertex_ids, edges):
        given.append(edges.columns)
        return label(vertex_ids, edges)

    monkeypatch.setattr(accounts, "read_table", whole_rows)
    monkeypatch.setattr(accounts, "connected_components", labelled)
    found = sorted((r.src, r.dst, r.component) for r in accounts.largest_component_edges(spark, tables).collect())
    assert found == [(4, 5, 4), (5, 6, 4)]
    assert given == [["src", "dst"]]
