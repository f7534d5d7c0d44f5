"""The property graph: one DataFrame of vertices and one of edges.

Vertices carry a unique, non-null ``id`` (BIGINT) and any attribute columns;
edges carry ``src`` and ``dst`` (BIGINT) and any attribute columns.  Edges
have no id of their own; self-loops and parallel edges are kept.  A ``Graph``
never changes: every operator returns new DataFrames or a new ``Graph``, and
nothing runs until an action is called on a result.

Construction, views, structural operators and the joins between the two
halves live here; aggregations and iterative algorithms are in
``propgraph.operators``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID, SRC, DST = "id", "src", "dst"


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids that occur as ``src`` or ``dst``.

    Two projections and a union rather than ``explode(array(src, dst))``: the
    distinct runs a partial aggregation on each side before the shuffle, so a
    hot endpoint costs one row per partition.
    """
    return edges.select(F.col(SRC).alias(ID)).union(edges.select(F.col(DST).alias(ID))).distinct()


def _typed_default(value: Any, data_type) -> Column:
    return F.lit(value).cast(data_type)


def attach(rows: DataFrame, keyed: DataFrame, row_key: str, key: str, how: str) -> DataFrame:
    """Join rows to a table with one row per key so that a hot key's rows can be split.

    A table made by an aggregation is already partitioned by its key, and
    adaptive execution splits a skewed join only when both sides were
    shuffled for it.  The hash as a second key brings that shuffle about; it
    moves the smaller table once more.
    """
    same = (rows[row_key] == keyed[key]) & (F.hash(rows[row_key]) == F.hash(keyed[key]))
    return rows.join(keyed, same, how)


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    # ----------------------------------------------------------------- build
    @classmethod
    def from_tables(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        defaults: dict[str, Any] | None = None,
        pairs: DataFrame | None = None,
    ) -> "Graph":
        """Graph from a vertex and an edge table.

        Edge endpoints without a vertex row become vertices whose attributes
        are ``defaults`` (NULL for columns not named).  Only absent vertices
        get defaults: a stored NULL stays NULL.  ``vertices`` must already be
        unique on ``id``.  ``pairs`` may name a cheaper table with the same
        endpoints, such as the rows that ``edges`` was deduplicated from.
        """
        defaults = defaults or {}
        missing = endpoints(edges if pairs is None else pairs).join(vertices.select(ID), ID, "left_anti")
        fields = {f.name: f.dataType for f in vertices.schema.fields}
        filled = missing.select(
            *[
                F.col(ID) if name == ID else _typed_default(defaults.get(name), dtype).alias(name)
                for name, dtype in fields.items()
            ]
        )
        return cls(vertices.unionByName(filled), edges)

    @classmethod
    def from_edges(cls, edges: DataFrame, value: Any = 1, name: str = "attr") -> "Graph":
        """Graph whose vertex set is the endpoints of ``edges``, each with one constant."""
        return cls(endpoints(edges).withColumn(name, F.lit(value)), edges)

    @classmethod
    def from_pairs(cls, pairs: DataFrame, value: Any = 1, name: str = "attr") -> "Graph":
        """Graph from bare ``(src, dst)`` pairs; every edge gets attribute 1, duplicates stay."""
        edges = pairs.select(SRC, DST).withColumn(name, F.lit(1))
        return cls.from_edges(edges, value, name)

    # ------------------------------------------------------------------ views
    def triplets(self, src_cols: list[str] | None = None, dst_cols: list[str] | None = None) -> DataFrame:
        """One row per edge with endpoint attributes, named ``src_<col>`` and ``dst_<col>``.

        Only the attribute columns asked for are joined; an endpoint without a
        vertex row gets NULLs (left joins), so the row count equals the edge
        count.  By default every vertex attribute is attached to both ends.
        """
        attrs = [c for c in self.vertices.columns if c != ID]
        src_cols = attrs if src_cols is None else src_cols
        dst_cols = attrs if dst_cols is None else dst_cols
        out = self.edges
        if src_cols:
            s = self.vertices.select(F.col(ID).alias("_sid"), *[F.col(c).alias(f"src_{c}") for c in src_cols])
            out = attach(out, s, SRC, "_sid", "left").drop("_sid")
        if dst_cols:
            d = self.vertices.select(F.col(ID).alias("_did"), *[F.col(c).alias(f"dst_{c}") for c in dst_cols])
            out = attach(out, d, DST, "_did", "left").drop("_did")
        return out

    # ------------------------------------------------------------- transforms
    def map_vertices(self, **exprs: Column) -> "Graph":
        """Replace or add vertex attributes; ids and edges are untouched."""
        return Graph(self.vertices.withColumns(exprs), self.edges)

    def map_edges(self, **exprs: Column) -> "Graph":
        """Replace or add edge attributes; endpoints are untouched."""
        return Graph(self.vertices, self.edges.withColumns(exprs))

    def map_triplets(self, src_cols: list[str], dst_cols: list[str], **exprs: Column) -> "Graph":
        """Recompute edge attributes from the edge and its endpoints' attributes.

        ``exprs`` may read ``src_<col>`` and ``dst_<col>`` for the columns
        listed; the result keeps the edge shape.
        """
        t = self.triplets(src_cols, dst_cols).withColumns(exprs)
        keep = list(dict.fromkeys(self.edges.columns + list(exprs)))
        return Graph(self.vertices, t.select(*keep))

    def reverse(self) -> "Graph":
        """Flip every edge; other edge columns are kept."""
        others = [c for c in self.edges.columns if c not in (SRC, DST)]
        return Graph(
            self.vertices,
            self.edges.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST), *others),
        )

    def symmetrize(self) -> "Graph":
        """Add the reverse of every edge; nothing is removed."""
        return Graph(self.vertices, self.edges.unionByName(self.reverse().edges))

    def canonical(self) -> "Graph":
        """Turn each edge so that ``src <= dst``; duplicates stay."""
        others = [c for c in self.edges.columns if c not in (SRC, DST)]
        return Graph(
            self.vertices,
            self.edges.select(F.least(SRC, DST).alias(SRC), F.greatest(SRC, DST).alias(DST), *others),
        )

    def subgraph_by_edges(self, condition: Column) -> "Graph":
        """Keep edges passing ``condition`` (over edge columns); every vertex stays."""
        return Graph(self.vertices, self.edges.where(condition))

    def subgraph_by_vertices(self, condition: Column) -> "Graph":
        """Keep vertices passing ``condition`` and edges with both ends kept."""
        kept = self.vertices.where(condition)
        ids = kept.select(F.col(ID).alias("_kept"))
        e = attach(self.edges, ids, SRC, "_kept", "left_semi")
        return Graph(kept, attach(e, ids, DST, "_kept", "left_semi"))

    def subgraph_by_triplets(self, vertex_condition: Column, edge_condition: Column, cols: list[str]) -> "Graph":
        """Keep vertices passing one condition, and edges between them passing the other.

        ``edge_condition`` may read edge columns and ``src_<col>`` and
        ``dst_<col>`` for the vertex columns in ``cols``.
        """
        kept = self.subgraph_by_vertices(vertex_condition)
        edges = kept.triplets(cols, cols).where(edge_condition).select(*self.edges.columns)
        return Graph(kept.vertices, edges)

    def mask(self, other: "Graph") -> "Graph":
        """Vertices and edges also present in ``other``, with this graph's attributes.

        Edges match on their ``(src, dst)`` pair, so every parallel edge of a
        pair that ``other`` has is kept.
        """
        v = self.vertices.join(other.vertices.select(ID), ID, "left_semi")
        pairs = other.edges.select(SRC, DST).distinct()
        e = self.edges.join(pairs, [SRC, DST], "left_semi")
        return Graph(v, e.select(*self.edges.columns))

    def remove_singletons(self) -> "Graph":
        """Drop vertices that touch no edge; a self-loop keeps its vertex."""
        return Graph(self.vertices.join(endpoints(self.edges), ID, "left_semi"), self.edges)

    def outer_join_vertices(self, other: DataFrame, **exprs: Column) -> "Graph":
        """Merge a per-vertex table (unique on ``id``) into the vertex attributes.

        Every vertex stays; ``exprs`` may read the joined columns, which are
        NULL where ``other`` has no row.
        """
        joined = self.vertices.join(other, ID, "left")
        if exprs:
            joined = joined.withColumns(exprs)
        return Graph(joined, self.edges)

    def repartition_edges(self, num_partitions: int, by_source_only: bool = False) -> "Graph":
        """Lay edges out by ``(src, dst)`` (or by ``src``) over ``num_partitions``.

        Contents do not change; all rows of one pair land in one partition.
        """
        keys = [SRC] if by_source_only else [SRC, DST]
        return Graph(self.vertices, self.edges.repartition(num_partitions, *keys))

    def persist(self) -> "Graph":
        return Graph(self.vertices.persist(), self.edges.persist())
