"""Jobs over the basket graph: parts that follow one another within an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.operators import aggregate as agg
from propgraph.operators.community import connected_components
from propgraph.operators.ranking import delta_pagerank
from propgraph.plans.accounts import components_cte, delta_pagerank_cte
from propgraph.sources.tables import basket_graph, read_table


def _graph(spark: SparkSession, data_dir: str):
    return basket_graph(read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part"))


def basket_top_parts(spark: SparkSession, data_dir: str, k: int = 10, tol: float = 0.001) -> DataFrame:
    """The ``k`` most central parts of the basket graph by PageRank, with names."""
    g = _graph(spark, data_dir)
    top = agg.top_k(delta_pagerank(g.vertices.select("id"), g.edges, tol), "rank", k)
    # Names come from part rows only (endpoints without one have none), so the
    # k ids meet the part table directly instead of re-deriving the vertex set
    # from the order lines.  ``top`` has k rows, so broadcasting it is bounded;
    # the join loses the order, so the k rows are sorted again.
    names = read_table(spark, data_dir, "part").select(F.col("p_partkey").alias("id"), F.col("p_name").alias("name"))
    return F.broadcast(top).join(names, "id", "left").select("id", "name", "rank").orderBy(F.col("rank").desc(), "id")


def basket_sparse_components(spark: SparkSession, data_dir: str, max_weight: int = 2) -> DataFrame:
    """Components of the basket graph keeping only edges of weight ``max_weight`` or less."""
    g = _graph(spark, data_dir)
    light = g.edges.where(F.col("weight") <= max_weight)
    return connected_components(g.vertices.select("id"), light)


# Reference SQL (DuckDB dialect, tables as views under their own names).
BASKET_GRAPH_CTES = """li AS (
  SELECT l_orderkey, l_linenumber, l_partkey, l_quantity FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_quantity IS NOT NULL),
be AS (
  SELECT a.l_partkey AS src, b.l_partkey AS dst, CAST(floor(min(b.l_quantity)) AS BIGINT) AS weight
  FROM li a JOIN li b ON b.l_orderkey = a.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
  GROUP BY a.l_partkey, b.l_partkey),
bv AS (
  SELECT p_partkey AS id, p_name AS name FROM part
  UNION ALL
  SELECT x.id, NULL FROM (SELECT src AS id FROM be UNION SELECT dst FROM be) x
  WHERE x.id NOT IN (SELECT p_partkey FROM part))"""

BASKET_TOP_PARTS_SQL = f"""WITH RECURSIVE {BASKET_GRAPH_CTES},
{delta_pagerank_cte("bv", "be", "0.001")},
r AS (SELECT id, sum(delta) AS rank FROM pr GROUP BY id ORDER BY rank DESC, id LIMIT 10)
SELECT r.id, bv.name, r.rank FROM r JOIN bv ON bv.id = r.id"""

BASKET_SPARSE_COMPONENTS_SQL = f"""WITH RECURSIVE {BASKET_GRAPH_CTES},
light AS (SELECT src, dst FROM be WHERE weight <= 2),
{components_cte("bv", "light")}
SELECT id, component FROM cc"""
