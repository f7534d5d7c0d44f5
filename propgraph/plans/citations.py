"""Jobs over the raw citation edge list (``citation_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.graph import endpoints
from propgraph.operators import aggregate as agg
from propgraph.operators.ranking import personalized_pagerank
from propgraph.plans.accounts import delta_pagerank_cte, most_out_edges
from propgraph.sources.tables import read_table
from propgraph.sources.text import parse_edge_list


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_edge_list(read_table(spark, data_dir, "citation_lines"))


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The citation lines parsed into ``(src, dst, attr = 1)`` edges; malformed data lines fail the job."""
    return citation_edges(spark, data_dir)


def citation_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex and edge counts and the vertices of highest in-, out- and total degree."""
    e = citation_edges(spark, data_dir).select("src", "dst")
    ext = agg.degree_extremes(e)
    measures = (
        endpoints(e).select(F.lit("num_vertices").alias("name"), F.lit(1).cast("bigint").alias("value"))
        .unionByName(e.select(F.lit("num_edges").alias("name"), F.lit(1).cast("bigint").alias("value")))
    )
    for kind, prefix in (("in", "max_in"), ("out", "max_out"), ("both", "max_degree")):
        mine = ext.where(F.col("kind") == kind)
        id_name = f"{prefix}_id"
        degree_name = "max_degree" if kind == "both" else f"{prefix}_degree"
        measures = measures.unionByName(mine.select(F.lit(id_name).alias("name"), F.col("max_id").alias("value")))
        measures = measures.unionByName(mine.select(F.lit(degree_name).alias("name"), F.col("max_degree").alias("value")))
    counted = ("num_vertices", "num_edges")
    names = ["num_vertices", "num_edges", "max_in_id", "max_in_degree", "max_out_id", "max_out_degree", "max_degree_id", "max_degree"]
    return measures.agg(
        *[
            (F.count_if(F.col("name") == n) if n in counted else F.max(F.when(F.col("name") == n, F.col("value")))).alias(n)
            for n in names
        ]
    )


def citation_most_related_paper(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """The paper most related to the most-citing paper by personalized PageRank."""
    e = citation_edges(spark, data_dir).select("src", "dst")
    source = most_out_edges(e)
    scores = personalized_pagerank(endpoints(e), e, source, tol)
    best = agg.top_k(scores.where(F.col("id") != F.lit(source)), "score", 1)
    return best.select(F.lit(source).cast("bigint").alias("source"), F.col("id").alias("paper_id"), "score")


# Reference SQL (DuckDB dialect, tables as views under their own names).
CITATION_EDGES_CTE = r"""t AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM citation_lines),
e AS (SELECT CAST(regexp_extract(t, '^(\S+)\s+(\S+)$', 1) AS BIGINT) AS src,
             CAST(regexp_extract(t, '^(\S+)\s+(\S+)$', 2) AS BIGINT) AS dst
      FROM t WHERE t <> '' AND NOT starts_with(t, '#'))"""

READ_EDGE_LIST_SQL = f"WITH {CITATION_EDGES_CTE} SELECT src, dst, 1 AS attr FROM e"

CITATION_GRAPH_SUMMARY_SQL = f"""WITH {CITATION_EDGES_CTE},
ind AS (SELECT dst AS id, count(*) AS d FROM e GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS d FROM e GROUP BY src),
deg AS (SELECT id, count(*) AS d FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id)
SELECT (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS num_vertices,
       (SELECT count(*) FROM e) AS num_edges,
       (SELECT id FROM ind ORDER BY d DESC, id LIMIT 1) AS max_in_id, (SELECT max(d) FROM ind) AS max_in_degree,
       (SELECT id FROM outd ORDER BY d DESC, id LIMIT 1) AS max_out_id, (SELECT max(d) FROM outd) AS max_out_degree,
       (SELECT id FROM deg ORDER BY d DESC, id LIMIT 1) AS max_degree_id, (SELECT max(d) FROM deg) AS max_degree"""

CITATION_MOST_RELATED_PAPER_SQL = f"""WITH RECURSIVE {CITATION_EDGES_CTE},
hub AS (SELECT src AS id FROM e GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
ev AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
{delta_pagerank_cte("ev", "e", "0.001", "CASE WHEN id = (SELECT id FROM hub) THEN 1.0 ELSE 0.0 END")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id)
SELECT (SELECT id FROM hub) AS source, r.id AS paper_id, r.rank / (SELECT sum(rank) FROM r) AS score
FROM r WHERE r.id <> (SELECT id FROM hub) ORDER BY r.rank DESC, r.id LIMIT 1"""
