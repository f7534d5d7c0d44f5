"""Jobs over the raw page-title and page-link lines (``article_lines``, ``link_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.operators import aggregate as agg
from propgraph.operators.structure import reached, strong_components
from propgraph.operators.ranking import delta_pagerank, fixed_round_pagerank
from propgraph.sources.tables import read_table
from propgraph.sources.text import link_text_pairs, parse_graph_tsv, parse_titles


def page_graph(spark: SparkSession, data_dir: str):
    return parse_graph_tsv(read_table(spark, data_dir, "article_lines"), read_table(spark, data_dir, "link_lines"))


def read_graph_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page graph's vertices with title and link counts in each direction."""
    g = page_graph(spark, data_dir)
    out_links = agg.out_degrees(g.edges, "out_links")
    in_links = agg.in_degrees(g.edges, "in_links")
    return (
        g.vertices.join(out_links, "id", "left")
        .join(in_links, "id", "left")
        .select(
            F.col("id").alias("page_id"),
            "title",
            F.coalesce("out_links", F.lit(0)).alias("out_links"),
            F.coalesce("in_links", F.lit(0)).alias("in_links"),
        )
    )


def wiki_top_ranked_titles(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 0.001) -> DataFrame:
    """The ``k`` pages of highest PageRank (tolerance ``tol``) with their titles."""
    g = page_graph(spark, data_dir)
    ranks = delta_pagerank(g.vertices.select("id"), g.edges, tol)
    top = agg.top_k(ranks, "rank", k)
    # Only titled pages have a title; the k ids meet the parsed titles directly
    # instead of re-deriving the vertex set from the link lines.
    titles = parse_titles(read_table(spark, data_dir, "article_lines"))
    return (
        F.broadcast(top).join(titles, "id", "left")
        .select(F.col("id").alias("page_id"), F.coalesce("title", F.lit("")).alias("title"), "rank")
        .orderBy(F.col("rank").desc(), "page_id")
    )


def pagerank_fixed(spark: SparkSession, data_dir: str, rounds: int = 20) -> DataFrame:
    """Twenty rounds of the simple rank update over page links keyed by id text."""
    pairs = link_text_pairs(read_table(spark, data_dir, "link_lines"))
    return fixed_round_pagerank(pairs, rounds).select(F.col("id").alias("page"), "rank")


def wiki_link_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's strongly connected component, and how the page relates to the largest one.

    The core is the component with the most pages, ties to the smallest id.  Pages
    outside it that reach it are 'in', those that it reaches 'out', and the rest 'other'.
    """
    g = page_graph(spark, data_dir)
    links = g.edges.select("src", "dst").distinct().persist()
    component = strong_components(g.vertices.select("id"), links).checkpoint()
    sizes = component.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    core = sizes.orderBy(F.desc("n"), "component").limit(1).select(F.col("component").alias("core"))
    start = component.crossJoin(F.broadcast(core)).select("id", (F.col("component") == F.col("core")).alias("value"))
    ahead = reached(start, links).withColumnRenamed("value", "ahead")
    behind = reached(start, links, backward=True).withColumnRenamed("value", "behind")
    links.unpersist()
    # Only pages of the core both reach it and are reached by it.
    region = (
        F.when(F.col("ahead") & F.col("behind"), "core").when(F.col("behind"), "in").when(F.col("ahead"), "out").otherwise("other")
    )
    return component.join(ahead, "id").join(behind, "id").select(F.col("id").alias("page_id"), "component", region.alias("region"))


# Reference SQL (DuckDB dialect, tables as views under their own names).
PAGE_GRAPH_CTES = r"""tl AS (SELECT regexp_replace(line, '\r$', '') AS l FROM article_lines),
titles AS (
  SELECT CAST(split_part(l, chr(9), 1) AS BIGINT) AS id, min(substr(l, strpos(l, chr(9)) + 1)) AS title
  FROM tl WHERE strpos(l, chr(9)) > 0 AND regexp_matches(split_part(l, chr(9), 1), '^[0-9]+$') GROUP BY 1),
ll AS (SELECT regexp_replace(line, '\r$', '') AS l FROM link_lines),
links AS (
  SELECT CAST(split_part(l, chr(9), 1) AS BIGINT) AS src, CAST(split_part(l, chr(9), 2) AS BIGINT) AS dst
  FROM ll WHERE regexp_matches(l, '^[0-9]+\t[0-9]+$')),
v AS (
  SELECT id, title FROM titles
  UNION ALL
  SELECT x.id, '' FROM (SELECT src AS id FROM links UNION SELECT dst FROM links) x
  WHERE x.id NOT IN (SELECT id FROM titles))"""

READ_GRAPH_TSV_SQL = f"""WITH {PAGE_GRAPH_CTES}
SELECT v.id AS page_id, v.title,
       (SELECT count(*) FROM links WHERE links.src = v.id) AS out_links,
       (SELECT count(*) FROM links WHERE links.dst = v.id) AS in_links
FROM v"""

WIKI_TOP_RANKED_TITLES_SQL = f"""WITH RECURSIVE {PAGE_GRAPH_CTES},
od AS (SELECT src, CAST(count(*) AS DOUBLE) AS n FROM links GROUP BY src),
pr(it, id, delta) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT p.it + 1, links.dst, CAST(0.85 AS DOUBLE) * sum(p.delta / od.n)
  FROM pr p JOIN links ON links.src = p.id JOIN od ON od.src = p.id
  WHERE p.delta > CAST(0.001 AS DOUBLE)
  GROUP BY p.it, links.dst),
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id)
SELECT r.id AS page_id, v.title, r.rank FROM r JOIN v ON v.id = r.id ORDER BY r.rank DESC, r.id LIMIT 10"""

PAGERANK_FIXED_SQL = r"""WITH RECURSIVE ll AS (SELECT regexp_replace(line, '\r$', '') AS l FROM link_lines),
links AS (SELECT split_part(l, chr(9), 1) AS src, split_part(l, chr(9), 2) AS dst FROM ll WHERE regexp_matches(l, '^[0-9]+\t[0-9]+$')),
od AS (SELECT src, CAST(count(*) AS DOUBLE) AS n FROM links GROUP BY src),
pr(it, page, rank) AS (
  SELECT 0, src, CAST(1.0 AS DOUBLE) FROM od
  UNION ALL
  SELECT p.it + 1, links.dst, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(p.rank / od.n)
  FROM pr p JOIN links ON links.src = p.page JOIN od ON od.src = p.page
  WHERE p.it < 20 GROUP BY p.it, links.dst)
SELECT page, rank FROM pr WHERE it = 20"""
