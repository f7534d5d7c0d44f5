"""Jobs over ego-network files (``egonet_lines``): social circles per ego.

All egos are solved in one distributed run: vertices are keyed by
``(ego_id, id)``, so the same account under two egos is two vertices and
no component ever crosses egos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.operators.community import connected_components
from propgraph.session import work_dir
from propgraph.sources import sinks
from propgraph.sources.tables import read_table
from propgraph.sources.text import parse_egonets


def read_egonets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ego-network lines as one ``(ego_id, src, dst)`` edge table."""
    return parse_egonets(read_table(spark, data_dir, "egonet_lines"))


def circles(edges: DataFrame) -> DataFrame:
    """Connected circles of friends inside each ego network: ``(ego_id, circle, members)``."""
    vertex_keys = (
        edges.select("ego_id", F.col("src").alias("id"))
        .union(edges.select("ego_id", F.col("dst").alias("id")))
        .distinct()
    )
    labels = connected_components(vertex_keys, edges, group_cols=("ego_id",))
    return labels.groupBy("ego_id", F.col("component").alias("circle")).agg(
        F.sort_array(F.collect_list("id")).alias("members")
    )


def ego_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ego's circles as rows, members ascending."""
    return circles(read_egonets(spark, data_dir))


def circle_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many circles of each size every ego has."""
    return ego_circles(spark, data_dir).groupBy("ego_id", F.size("members").cast("bigint").alias("size")).agg(
        F.count(F.lit(1)).alias("circles")
    )


def social_circles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``UserId,Prediction`` line per ego, also written as a CSV file with a header."""
    predictions = sinks.circle_predictions(ego_circles(spark, data_dir))
    sinks.write_circles_csv(predictions, f"{work_dir(spark, 'social_circles_csv')}/circles.csv")
    return predictions


# Reference SQL (DuckDB dialect, tables as views under their own names).
EGONET_EDGES_CTE = r"""t AS (
  SELECT CAST(regexp_extract(file, '([+-]?[0-9]+)\.egonet$', 1) AS BIGINT) AS ego_id,
         regexp_replace(line, '\r$', '') AS l
  FROM egonet_lines),
d AS (
  SELECT ego_id,
         CAST(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g') AS BIGINT) AS src,
         list_filter(regexp_split_to_array(substr(l, strpos(l, ':') + 1), '\s+'), lambda x: x <> '') AS toks
  FROM t WHERE regexp_replace(l, '\s', '', 'g') <> ''),
ee AS (
SELECT ego_id, src, CAST(unnest(toks) AS BIGINT) AS dst FROM d WHERE len(toks) > 0
UNION ALL
SELECT ego_id, src, src FROM d WHERE len(toks) = 0)"""

READ_EGONETS_SQL = f"WITH {EGONET_EDGES_CTE} SELECT ego_id, src, dst FROM ee"

EGO_COMPONENTS_CTE = """eu AS (SELECT ego_id, src AS a, dst AS b FROM ee UNION SELECT ego_id, dst, src FROM ee),
evx AS (SELECT ego_id, a AS id FROM eu UNION SELECT ego_id, b FROM eu),
elab(ego_id, id, label) AS (
  SELECT ego_id, id, id FROM evx
  UNION
  SELECT eu.ego_id, eu.b, l.label FROM elab l JOIN eu ON eu.ego_id = l.ego_id AND eu.a = l.id WHERE l.label < eu.b),
ecc AS (SELECT ego_id, id, min(label) AS circle FROM elab GROUP BY ego_id, id)"""

EGO_CIRCLES_SQL = f"""WITH RECURSIVE {EGONET_EDGES_CTE},
{EGO_COMPONENTS_CTE}
SELECT ego_id, circle, list_sort(list(id)) AS members FROM ecc GROUP BY ego_id, circle"""

SOCIAL_CIRCLES_CSV_SQL = f"""WITH RECURSIVE {EGONET_EDGES_CTE},
{EGO_COMPONENTS_CTE},
c AS (SELECT ego_id, circle, array_to_string(list_sort(list(id)), ' ') AS m FROM ecc GROUP BY ego_id, circle)
SELECT ego_id AS UserId, string_agg(m, ';' ORDER BY circle) AS Prediction FROM c GROUP BY ego_id"""
