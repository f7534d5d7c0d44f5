"""Plan checks: jobs stay inside the JVM, never pair rows blindly, and prune their scans."""

import pytest

from propgraph.plans import accounts, baskets, citations, egonets, members, pages
from propgraph.operators.iterate import loop_settings

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = [
    accounts.degrees,
    accounts.triplets,
    accounts.degree_profile,
    accounts.balanced_vertices,
    accounts.mask,
    accounts.subgraph_by_vertices,
    accounts.older_follower_stats,
    accounts.incident_edge_stats,
    accounts.neighbor_ids,
    accounts.triangle_counts,
    accounts.most_followed_usernames,
    accounts.distinct_followers_approx,
    members.follower_triangles_by_username,
    citations.citation_graph_summary,
    pages.read_graph_tsv,
    egonets.read_egonets,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_step(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not [word for word in FORBIDDEN if word in text]


@pytest.mark.parametrize(
    "job",
    [accounts.pagerank, accounts.connected_components_labels, baskets.basket_top_parts, egonets.ego_circles],
    ids=lambda j: j.__name__,
)
def test_iterative_results_have_no_python_or_cartesian_step(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not [word for word in FORBIDDEN if word in text]


def test_account_scans_read_only_the_columns_a_job_needs(spark, small_dir):
    for job, wanted in (
        (accounts.filter_vertices, "struct<account_id:bigint,username:string,age:int,updated_at:timestamp>"),
        (accounts.count_where, "struct<account_id:bigint,role:string,updated_at:timestamp>"),
        (accounts.graph_counts, "struct<account_id:bigint>"),
    ):
        scans = [line for line in plan_text(job(spark, small_dir)).splitlines() if "FileScan parquet" in line]
        schemas = {line.split("ReadSchema: ")[1] for line in scans if "accounts.parquet" in line}
        assert schemas <= {wanted, "struct<account_id:bigint>"}, (job.__name__, schemas)
        assert wanted in schemas


def test_filter_reaches_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from propgraph.sources.tables import read_table

    df = read_table(spark, small_dir, "follows").where(F.col("weight") > 5).select("src", "dst")
    scan = next(line for line in plan_text(df).splitlines() if "FileScan parquet" in line)
    assert "GreaterThan(weight,5)" in scan
    assert "ReadSchema: struct<src:bigint,dst:bigint,weight:int>" in scan


def test_loop_settings_restore_the_session(spark):
    key = "spark.sql.adaptive.enabled"
    spark.conf.set(key, "false")
    with loop_settings(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == "false"
    spark.conf.unset(key)


def test_message_edges_are_sorted_once_not_in_every_round(spark):
    from propgraph.operators.messaging import MessageEdges
    from propgraph.session import session_settings

    layout = MessageEdges(spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src long, dst long"))
    ranks = spark.createDataFrame([(1, 0.5), (2, 1.5)], "id long, rank double")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = layout.gather(ranks)
        text = plan_text(found).split("InMemoryRelation")[0]  # what follows made the cached edges
        assert sorted(found.collect()) == [(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.5)]
    layout.unpersist()
    assert "SortMergeJoin" in text and "Sort [src" not in text
