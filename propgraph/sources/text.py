"""Readers for graphs stored as raw text lines.

Each format has a ``parse_*`` function over a DataFrame of lines (column
``line``), so it works on text files read with ``spark.read.text`` and on
lines already held in a table, and a ``read_*`` function that reads text
files with an explicit one-column schema.  Parsing is column expressions
only: regular expressions, ``split`` and safe casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.columns import INTEGER_PATTERN, drop_trailing_cr, strip_ws, to_bigint
from propgraph.graph import Graph

LINE_SCHEMA = "line STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` column (explicit schema, no inference)."""
    return spark.read.schema("value STRING").text(path).withColumnRenamed("value", "line")


def _fail(message: str, line: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), line))


# ------------------------------------------------------------------ edge list
EDGE_LINE = r"^([+-]?[0-9]+)\s+([+-]?[0-9]+)\z"


def parse_edge_list(lines: DataFrame) -> DataFrame:
    """Whitespace-separated ``src dst`` lines to ``(src, dst, attr = 1)``.

    Lines are trimmed; empty lines and lines starting with ``#`` are
    skipped.  Every other line must be two integers separated by spaces or
    tabs, or the job fails naming the line.  Repeated lines stay.
    """
    t = strip_ws("line")
    data = lines.select(t.alias("t")).where((F.col("t") != "") & ~F.col("t").startswith("#"))
    src = to_bigint(F.regexp_extract("t", EDGE_LINE, 1))
    dst = to_bigint(F.regexp_extract("t", EDGE_LINE, 2))
    ok = F.col("t").rlike(EDGE_LINE) & src.isNotNull() & dst.isNotNull()
    # The check is a filter, so it also runs when a later step reads neither column.
    checked = data.where(F.when(ok, True).otherwise(_fail("malformed edge list line: ", F.col("t")).cast("boolean")))
    return checked.select(src.alias("src"), dst.alias("dst"), F.lit(1).alias("attr"))


def read_edge_list(spark: SparkSession, path: str) -> Graph:
    """Edge-list files to a graph whose vertices are the endpoints (attribute 1)."""
    return Graph.from_edges(parse_edge_list(read_lines(spark, path)), 1)


# ------------------------------------------------------------------ users CSV
def parse_vertex_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unquoted ``id,username[,full name]`` lines to ``(account_id, username, full_name)``.

    Fields are split at every comma.  A line is valid when its first field,
    trimmed, is an integer and it has at least two fields; ``full_name`` is
    everything after the second comma, trimmed, NULL without a second comma.
    Invalid lines (blank, header, non-numeric id) are returned separately
    with their text and a reason.  Returns ``(valid, quarantine)``.
    """
    fields = F.split(F.col("line"), ",", -1)
    first = strip_ws(fields[0])
    account_id = to_bigint(first)
    n = F.size(fields)
    parsed = lines.select(
        "line",
        account_id.alias("account_id"),
        strip_ws(F.get(fields, 1)).alias("username"),
        F.when(n >= 3, strip_ws(F.array_join(F.slice(fields, 3, n), ","))).alias("full_name"),
        F.when(n < 2, F.lit("fewer than two fields"))
        .when(account_id.isNull(), F.lit("id is not an integer"))
        .alias("reason"),
    )
    valid = parsed.where(F.col("reason").isNull()).select("account_id", "username", "full_name")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return valid, quarantine


def read_vertex_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return parse_vertex_csv(read_lines(spark, path))


def member_names(lines: DataFrame) -> DataFrame:
    """``(account_id, username)`` from users-CSV lines; an id on several lines keeps its smallest name."""
    valid, _ = parse_vertex_csv(lines)
    return valid.groupBy("account_id").agg(F.min("username").alias("username"))


# ------------------------------------------------------------ page title/link
TITLE_ID = r"^[0-9]+\z"
LINK_LINE = r"^([0-9]+)\t([0-9]+)\z"


def parse_titles(lines: DataFrame) -> DataFrame:
    """``id<TAB>title`` lines to ``(id, title)``; one trailing CR is removed.

    The title is the rest of the line after the first tab, verbatim (quotes
    kept, may be empty).  Lines without a tab or with a non-numeric id are
    skipped.  An id with several titles keeps the smallest by code point.
    """
    cleaned = lines.select(drop_trailing_cr("line").alias("l"))
    tab = F.instr("l", "\t")
    id_text = F.substring_index("l", "\t", 1)
    titled = cleaned.where((tab > 0) & id_text.rlike(TITLE_ID)).select(
        id_text.try_cast("bigint").alias("page_id"),
        F.substr(F.col("l"), tab + 1).alias("title"),
    )
    return titled.where(F.col("page_id").isNotNull()).groupBy(F.col("page_id").alias("id")).agg(
        F.min("title").alias("title")
    )


def parse_links(lines: DataFrame) -> DataFrame:
    """``src<TAB>dst`` lines to ``(src, dst, attr = 0)``; malformed lines are skipped, repeats stay."""
    line = drop_trailing_cr("line")
    src = F.regexp_extract(line, LINK_LINE, 1).try_cast("bigint")
    dst = F.regexp_extract(line, LINK_LINE, 2).try_cast("bigint")
    ok = line.rlike(LINK_LINE)
    return (
        lines.select(F.when(ok, src).alias("src"), F.when(ok, dst).alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .withColumn("attr", F.lit(0))
    )


def parse_graph_tsv(title_lines: DataFrame, link_lines: DataFrame) -> Graph:
    """Page graph from title and link lines; link endpoints without a title get ''."""
    return Graph.from_tables(parse_titles(title_lines), parse_links(link_lines), {"title": ""})


def read_graph_tsv(spark: SparkSession, titles_path: str, links_path: str) -> Graph:
    return parse_graph_tsv(read_lines(spark, titles_path), read_lines(spark, links_path))


def link_text_pairs(lines: DataFrame) -> DataFrame:
    """Link lines as ``(src, dst)`` keyed by the id text itself (leading zeros kept)."""
    line = drop_trailing_cr("line")
    ok = line.rlike(LINK_LINE)
    return lines.where(ok).select(
        F.regexp_extract(line, LINK_LINE, 1).alias("src"), F.regexp_extract(line, LINK_LINE, 2).alias("dst")
    )


# ------------------------------------------------------------------- egonets
EGO_FILE = r"([+-]?[0-9]+)\.egonet$"


def parse_egonets(lines: DataFrame, file_col: str = "file") -> DataFrame:
    """Ego-network lines ``friend: n1 n2 ...`` to ``(ego_id, src, dst)``.

    ``ego_id`` is the integer before ``.egonet`` in the file name.  One
    trailing CR is removed and blank lines are skipped.  Each neighbour gives
    an edge ``friend -> neighbour`` (empty tokens ignored, repeats kept); a
    friend without neighbours gives the self-loop ``friend -> friend``.  The
    ego itself is not added.  A friend or neighbour token that is not an
    integer fails the job.
    """
    line = drop_trailing_cr("line")
    body = lines.select(
        to_bigint(F.regexp_extract(F.col(file_col), EGO_FILE, 1)).alias("ego_id"), line.alias("t")
    ).where(strip_ws("t") != "")
    friend_text = strip_ws(F.substring_index("t", ":", 1))
    rest = F.when(F.instr("t", ":") > 0, F.expr("substr(t, instr(t, ':') + 1)")).otherwise(F.lit(""))
    tokens = F.filter(F.split(strip_ws(rest), r"\s+"), lambda x: x != "")
    parsed = body.select(
        F.when(F.col("ego_id").isNotNull() & friend_text.rlike(INTEGER_PATTERN) & (F.instr("t", ":") > 0), to_bigint(friend_text))
        .otherwise(_fail("malformed egonet line: ", F.col("t")).cast("bigint"))
        .alias("src"),
        "ego_id",
        tokens.alias("tokens"),
    )
    exploded = parsed.select("ego_id", "src", F.explode_outer("tokens").alias("tok"))
    dst = F.when(F.col("tok").isNull(), F.col("src")).otherwise(
        F.when(F.col("tok").rlike(INTEGER_PATTERN), to_bigint("tok")).otherwise(
            _fail("malformed egonet neighbour: ", F.col("tok")).cast("bigint")
        )
    )
    return exploded.select("ego_id", "src", dst.alias("dst"))


def read_egonets(spark: SparkSession, path: str) -> DataFrame:
    """``<ego>.egonet`` text files to ``(ego_id, src, dst)``, ego taken from each file name."""
    lines = spark.read.schema("value STRING").text(path)
    lines = lines.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))
    return parse_egonets(lines)
