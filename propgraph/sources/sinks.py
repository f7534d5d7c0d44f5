"""Writers: graph storage, vertex JSON lines, GEXF documents and circle CSVs.

Every writer produces its text with column expressions and lets executors
write their own partitions; nothing is gathered on the driver.  A single
output file is opt-in (``single_file=True``) because it funnels the whole
output through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.columns import xml_escape
from propgraph.functions.ordering import number_rows
from propgraph.graph import Graph


# ----------------------------------------------------------------- storage
def save_graph(graph: Graph, vertices_dir: str, edges_dir: str) -> None:
    """Store the two halves of a graph as Parquet in two folders."""
    graph.vertices.write.mode("errorifexists").parquet(vertices_dir)
    graph.edges.write.mode("errorifexists").parquet(edges_dir)


def load_graph(spark: SparkSession, vertices_dir: str, edges_dir: str) -> Graph:
    """Rebuild a graph stored by ``save_graph``; the Parquet footers carry the schema."""
    return Graph(spark.read.parquet(vertices_dir), spark.read.parquet(edges_dir))


# ------------------------------------------------------------- vertex JSON
def vertex_json(vertices: DataFrame, label: str) -> DataFrame:
    """``(id, json)`` with ``json`` = the JSON array ``[id,label]``, e.g. ``[12,"ann"]``.

    The label is JSON-escaped; a NULL label gives ``null``.
    """
    arr = F.array(F.col("id").cast("variant"), F.col(label).cast("variant"))
    return vertices.select("id", F.to_json(arr).alias("json"))


def write_lines(lines: DataFrame, path: str, column: str = "line", single_file: bool = False) -> None:
    """Write one text line per row; with ``single_file`` the output is one part file."""
    out = lines.select(column)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


# -------------------------------------------------------------------- GEXF
GEXF_HEADER = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
]
GEXF_MIDDLE = ["    </nodes>", "    <edges>"]
GEXF_FOOTER = ["    </edges>", "  </graph>", "</gexf>"]


def gexf_lines(graph: Graph, node_label: str, edge_label: str) -> DataFrame:
    """A static, directed GEXF 1.2 document as ``(line_no, line)`` rows.

    Nodes come by ascending id, edges by source, then target, then label
    (code point order).  Labels are XML-escaped and NULL is empty.  The
    document is numbered with a distributed sort (see ``number_rows``), so
    it never passes through one task.
    """
    spark = graph.vertices.sparkSession
    fixed_rows = (
        [(0, i, 0, "", text) for i, text in enumerate(GEXF_HEADER)]
        + [(2, i, 0, "", text) for i, text in enumerate(GEXF_MIDDLE)]
        + [(4, i, 0, "", text) for i, text in enumerate(GEXF_FOOTER)]
    )
    fixed = spark.createDataFrame(fixed_rows, "section int, k1 bigint, k2 bigint, k3 string, line string")
    nodes = graph.vertices.select(
        F.lit(1).alias("section"),
        F.col("id").alias("k1"),
        F.lit(0).cast("bigint").alias("k2"),
        F.lit("").alias("k3"),
        F.format_string('      <node id="%d" label="%s" />', F.col("id"), xml_escape(node_label)).alias("line"),
    )
    edges = graph.edges.select(
        F.lit(3).alias("section"),
        F.col("src").alias("k1"),
        F.col("dst").alias("k2"),
        F.coalesce(F.col(edge_label), F.lit("")).alias("k3"),
        F.format_string(
            '      <edge source="%d" target="%d" label="%s" />', F.col("src"), F.col("dst"), xml_escape(edge_label)
        ).alias("line"),
    )
    rows = fixed.unionByName(nodes).unionByName(edges)
    numbered = number_rows(rows, [F.col("section"), F.col("k1"), F.col("k2"), F.col("k3")])
    return numbered.select("line_no", "line")


def write_gexf(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a numbered document's lines in ``line_no`` order.

    The range-partitioned sort keeps part files in document order, so
    concatenating them in name order gives the document.
    """
    ordered = lines.orderBy("line_no")
    write_lines(ordered, path, "line", single_file)


# ------------------------------------------------------------- circles CSV
def circle_predictions(circles: DataFrame) -> DataFrame:
    """``(UserId, Prediction)`` per ego from ``(ego_id, circle, members)`` rows.

    Members are joined by spaces in ascending order and circles by ``;`` in
    order of their smallest member.
    """
    text = circles.select(
        "ego_id",
        F.col("circle"),
        F.array_join(F.transform(F.sort_array("members"), lambda m: m.cast("string")), " ").alias("t"),
    )
    per_ego = text.groupBy("ego_id").agg(F.sort_array(F.collect_list(F.struct("circle", "t"))).alias("cs"))
    return per_ego.select(
        F.col("ego_id").alias("UserId"),
        F.array_join(F.transform("cs", lambda c: c["t"]), ";").alias("Prediction"),
    )


def write_circles_csv(predictions: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with the header ``UserId,Prediction`` once, then one line per ego, by ego id.

    The values never hold commas or quotes, so each line is formatted
    directly; the header is the first row of the sorted output, so it
    appears once, at the top of the first part file.
    """
    spark = predictions.sparkSession
    header = spark.createDataFrame([(0, None, "UserId,Prediction")], "h int, UserId bigint, line string")
    body = predictions.select(
        F.lit(1).alias("h"), "UserId", F.concat_ws(",", F.col("UserId").cast("string"), "Prediction").alias("line")
    )
    ordered = header.unionByName(body).orderBy("h", "UserId")
    write_lines(ordered, path, "line", single_file)
