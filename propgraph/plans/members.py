"""Jobs that read the raw users CSV (``member_lines``) and label the follow graph with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propgraph.graph import endpoints
from propgraph.operators.community import connected_components, triangle_count
from propgraph.operators.ranking import delta_pagerank
from propgraph.plans.accounts import components_cte, delta_pagerank_cte, triangles_cte
from propgraph.session import work_dir
from propgraph.sources.tables import follow_edges, read_table
from propgraph.sources.text import member_names, parse_vertex_csv


def read_vertex_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid users-CSV lines as ``(account_id, username, full_name)``; invalid ones are written aside."""
    valid, quarantine = parse_vertex_csv(read_table(spark, data_dir, "member_lines"))
    quarantine.write.parquet(f"{work_dir(spark, 'read_vertex_csv')}/quarantine")
    return valid


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_names(read_table(spark, data_dir, "member_lines"))


def _attach(spark: SparkSession, data_dir: str, per_vertex: DataFrame, column: str) -> DataFrame:
    members = _members(spark, data_dir)
    return members.join(per_vertex, members["account_id"] == per_vertex["id"]).select("account_id", "username", column)


def follower_rank_by_username(spark: SparkSession, data_dir: str, tol: float = 0.0001) -> DataFrame:
    """PageRank of the follow graph at tolerance ``tol`` for every member, with usernames."""
    follows = read_table(spark, data_dir, "follows")
    ranks = delta_pagerank(endpoints(follows), follow_edges(follows).select("src", "dst"), tol)
    return _attach(spark, data_dir, ranks, "rank")


def follower_components_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component of every member of the follow graph, with usernames."""
    e = read_table(spark, data_dir, "follows").select("src", "dst")
    return _attach(spark, data_dir, connected_components(endpoints(e), e), "component")


def follower_triangles_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every member of the follow graph, with usernames."""
    e = read_table(spark, data_dir, "follows").select("src", "dst")
    return _attach(spark, data_dir, triangle_count(endpoints(e), e), "triangles")


# Reference SQL (DuckDB dialect, tables as views under their own names).
READ_VERTEX_CSV_SQL = r"""WITH p AS (SELECT string_split(line, ',') AS f FROM member_lines)
SELECT CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) AS account_id,
       regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS username,
       CASE WHEN len(f) >= 3 THEN regexp_replace(array_to_string(f[3:], ','), '^\s+|\s+$', '', 'g') END AS full_name
FROM p
WHERE len(f) >= 2 AND regexp_matches(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')"""

MEMBERS_CTE = r"""mp AS (SELECT string_split(line, ',') AS f FROM member_lines),
members AS (
  SELECT CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS BIGINT) AS account_id,
         min(regexp_replace(f[2], '^\s+|\s+$', '', 'g')) AS username
  FROM mp
  WHERE len(f) >= 2 AND regexp_matches(regexp_replace(f[1], '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
  GROUP BY 1)"""

FOLLOWER_RANK_BY_USERNAME_SQL = f"""WITH RECURSIVE {MEMBERS_CTE},
e AS (SELECT DISTINCT src, dst, rel, weight, created_at, ingested_at FROM follows),
ev AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
{delta_pagerank_cte("ev", "e", "0.0001")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id)
SELECT members.account_id, members.username, r.rank FROM members JOIN r ON r.id = members.account_id"""

FOLLOWER_COMPONENTS_BY_USERNAME_SQL = f"""WITH RECURSIVE {MEMBERS_CTE},
e AS (SELECT src, dst FROM follows),
ev AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
{components_cte("ev", "e")}
SELECT members.account_id, members.username, cc.component FROM members JOIN cc ON cc.id = members.account_id"""

FOLLOWER_TRIANGLES_BY_USERNAME_SQL = f"""WITH {MEMBERS_CTE},
e AS (SELECT src, dst FROM follows),
ev AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
{triangles_cte("ev", "e")}
SELECT members.account_id, members.username, tri.triangles FROM members JOIN tri ON tri.id = members.account_id"""
