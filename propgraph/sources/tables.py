"""Graphs and clean tables built from the stored Parquet tables.

The account graph comes from two tables: ``accounts`` (one row per profile
version) and ``follows`` (one row per edge event, with exact repeats).  The
page graph, citation graph and ego networks come from raw text lines (see
``propgraph.sources.text``); the basket graph is derived from order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.columns import RELATIONS, normalize_rel
from propgraph.graph import Graph, attach
from propgraph.session import list_dir, path_exists

ACCOUNT_ATTRS = ["username", "full_name", "role", "age", "joined_at", "updated_at"]
EDGE_COLUMNS = ["src", "dst", "rel", "weight", "created_at", "ingested_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_rows(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version``.

    One aggregation of ``max(struct(version, ...))``: it combines partially
    on the map side, so a key with very many versions costs one row per
    partition in the shuffle, and applying the same rows again or in another
    order gives the same result.  Rows that tie on key and version must be
    identical.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_r")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )


def current_accounts(accounts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every account.

    With ``columns``, only ``account_id`` and those attribute columns are
    returned.  They are selected before the merge: the merge packs every
    column it is given into one struct, which column pruning cannot see
    into, so a job that needs two columns would otherwise read them all
    (long display names included).  Rows that tie on id and version are
    identical, so the subset picks the same version.
    """
    if columns is None:
        return latest_rows(accounts, ["account_id"], "updated_at")
    wanted = [c for c in columns if c not in ("account_id", "updated_at")]
    latest = latest_rows(accounts.select("account_id", "updated_at", *wanted), ["account_id"], "updated_at")
    return latest.select("account_id", *[c for c in columns if c != "account_id"])


def follow_edges(follows: DataFrame) -> DataFrame:
    """Follow rows with exact repeats collapsed to one."""
    return follows.select(*EDGE_COLUMNS).dropDuplicates()


def account_graph(
    accounts: DataFrame, follows: DataFrame, defaults: dict | None = None, attrs: list[str] | None = None
) -> Graph:
    """The account graph.

    Vertices are the current accounts (``id`` plus the account attributes,
    or only ``attrs`` when given) and every follow endpoint without an
    account row, whose attributes are ``defaults`` (NULL when not given).
    Edges are the follow rows with exact repeats collapsed.
    """
    vertices = current_accounts(accounts, attrs).withColumnRenamed("account_id", "id")
    return Graph.from_tables(vertices, follow_edges(follows), defaults, pairs=follows)


def load_account_graph(
    spark: SparkSession, data_dir: str, defaults: dict | None = None, attrs: list[str] | None = None
) -> Graph:
    return account_graph(
        read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "follows"), defaults, attrs
    )


def relation_edges(edges: DataFrame, relation: str) -> DataFrame:
    """Edges whose relation, trimmed and lower-cased, is ``relation``."""
    return edges.where(normalize_rel("rel") == F.lit(relation))


def checked_follows(accounts: DataFrame, follows: DataFrame) -> DataFrame:
    """Mark deduplicated follow rows as ``clean`` or ``quarantine`` in a column ``outcome``.

    A row is quarantined when its relation (trimmed, lower-cased) is NULL or
    not one of the known relations, or when an endpoint has no account row;
    ``reason`` names the first failed check.  Clean rows carry the normalized
    relation and every other column verbatim; quarantined rows are verbatim.
    """
    ids = accounts.select(F.col("account_id").alias("_aid")).distinct()
    rows = follow_edges(follows)
    rel = normalize_rel("rel")
    known = attach(rows, ids.withColumnRenamed("_aid", "_s"), "src", "_s", "left")
    return (
        attach(known, ids.withColumnRenamed("_aid", "_d"), "dst", "_d", "left")
        .withColumn(
            "reason",
            F.when(rel.isNull(), F.lit("relation is missing"))
            .when(~rel.isin(*RELATIONS), F.lit("unknown relation"))
            .when(F.col("_s").isNull(), F.lit("source has no account"))
            .when(F.col("_d").isNull(), F.lit("destination has no account")),
        )
        .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
        .withColumn("rel", F.when(F.col("reason").isNull(), rel).otherwise(F.col("rel")))
        .select(*EDGE_COLUMNS, "reason", "outcome")
    )


def upsert_latest(
    spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str], version: str
) -> DataFrame:
    """Merge ``updates`` into a versioned snapshot table keeping the latest row per key.

    Each call writes a new snapshot ``<table_dir>/v=<n>`` holding, per key,
    the row with the greatest ``version`` among the previous snapshot and the
    updates, so an older row never replaces a newer one and re-applying rows
    changes nothing.  Snapshots are immutable; readers take the newest finished
    one, so a write that broke off is passed over.
    Returns the new snapshot as read back from storage.
    """
    found = sorted(int(n.split("=", 1)[1]) for n in list_dir(spark, table_dir) if n.startswith("v="))
    versions = [v for v in found if path_exists(spark, f"{table_dir}/v={v}/_SUCCESS")]
    merged = updates.select(*updates.columns)
    if versions:
        previous = spark.read.parquet(f"{table_dir}/v={versions[-1]}")
        merged = previous.select(*updates.columns).unionByName(merged)
    latest = latest_rows(merged, keys, version)
    target = f"{table_dir}/v={(found[-1] + 1) if found else 1}"
    latest.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Latest rating per (user, item); a pair whose latest rating is NULL has no row."""
    latest = latest_rows(ratings.select("user_id", "item_id", "rating", "rated_at"), ["user_id", "item_id"], "rated_at")
    return latest.where(F.col("rating").isNotNull())


def basket_edges(lineitem: DataFrame) -> DataFrame:
    """Part-to-part edges of parts that follow one another within an order.

    For lines ``a`` and ``b`` of the same order with ``b.l_linenumber =
    a.l_linenumber + 1`` there is one edge ``a.l_partkey -> b.l_partkey`` per
    distinct pair, weighted by the floor of the smallest ``b.l_quantity``.
    Lines with a NULL key, part, line number or quantity take no part.
    """
    lines = lineitem.where(
        F.col("l_orderkey").isNotNull()
        & F.col("l_partkey").isNotNull()
        & F.col("l_linenumber").isNotNull()
        & F.col("l_quantity").isNotNull()
    ).select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    a = lines.select(
        F.col("l_orderkey").alias("o"), (F.col("l_linenumber") + 1).alias("n"), F.col("l_partkey").alias("src")
    )
    b = lines.select(
        F.col("l_orderkey").alias("o"), F.col("l_linenumber").alias("n"), F.col("l_partkey").alias("dst"), "l_quantity"
    )
    return (
        a.join(b, ["o", "n"])
        .groupBy("src", "dst")
        .agg(F.floor(F.min("l_quantity")).cast("bigint").alias("weight"))
    )


def basket_graph(lineitem: DataFrame, part: DataFrame) -> Graph:
    """Parts (``id``, ``name``) plus endpoints without a part row, and basket edges."""
    vertices = part.select(F.col("p_partkey").alias("id"), F.col("p_name").alias("name"))
    return Graph.from_tables(vertices, basket_edges(lineitem))
