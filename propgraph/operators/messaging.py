"""Edge layout for loops that send messages from source vertices.

PageRank, shortest paths, breadth-first search and label propagation all
repeat one step: join the current values of some source vertices to their
out-edges and aggregate what arrives at each destination.

``MessageEdges`` lays the edges out once, hash-partitioned and sorted by ``src`` and
cached, so no round ever reshuffles or sorts the edges: the join brings the vertex
values (one row per vertex, or a broadcast when they are few) to the
edges, and the messages are shuffled after a map-side partial
aggregation, which is what absorbs hot destinations.

Hot *sources* would make one partition of that layout hold most of the
edges.  Sources whose out-edge count exceeds a threshold are therefore split
off: their edges are spread evenly over all partitions and meet the source
values in a broadcast join.  The threshold is chosen so that the hot set
has at most ``4 x partitions`` members, which bounds the broadcast table no
matter how large the graph grows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_HOT_DEGREE = 100_000


class MessageEdges:
    def __init__(
        self,
        edges: DataFrame,
        num_partitions: int | None = None,
        hot_threshold: int | None = None,
    ):
        spark = edges.sparkSession
        self.num_partitions = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # The counts and the layout both read the edges, which are often a costly aggregate.
        own_cache = not edges.is_cached
        if own_cache:
            edges.persist(StorageLevel.MEMORY_AND_DISK)
        # One pass gives both the per-source edge counts and, from them, the total.
        out_counts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
        sizes = out_counts.agg(F.sum("_n").alias("total"), F.max("_n").alias("largest")).first()
        total, largest = sizes["total"] or 0, sizes["largest"] or 0
        if hot_threshold is None:
            hot_threshold = max(MIN_HOT_DEGREE, total // (4 * self.num_partitions))
        hot = out_counts.where(F.col("_n") > hot_threshold).select(F.col("src").alias("_hot"))
        if largest > hot_threshold:
            hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
            self.hot_count = hot.count()  # at most total / hot_threshold rows
        else:
            self.hot_count = 0  # no source is hot; skip the pass that would find none
        out_counts.unpersist()
        if self.hot_count:
            tagged = edges.join(F.broadcast(hot), edges["src"] == hot["_hot"], "left")
            self.light = (
                tagged.where(F.col("_hot").isNull()).drop("_hot").repartition(self.num_partitions, "src").sortWithinPartitions("src")
            ).persist(StorageLevel.MEMORY_AND_DISK)
            self.heavy = (
                tagged.where(F.col("_hot").isNotNull()).drop("_hot").repartition(self.num_partitions, "src", "dst")
            ).persist(StorageLevel.MEMORY_AND_DISK)
            self.heavy.count()
            self.hot = hot
        else:
            self.light = edges.repartition(self.num_partitions, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
            self.heavy = None
            self.hot = None
            hot.unpersist()
        self.light.count()
        if own_cache:
            edges.unpersist()

    def gather(self, values: DataFrame, key: str = "id") -> DataFrame:
        """Edges whose ``src`` has a row in ``values``, with that row's columns.

        ``values`` must be unique on ``key``; the key column itself is dropped.
        """
        light = self.light.join(values, self.light["src"] == values[key]).drop(key)
        if self.heavy is None:
            return light
        hot_values = values.join(F.broadcast(self.hot), values[key] == self.hot["_hot"], "left_semi")
        heavy = self.heavy.join(F.broadcast(hot_values), self.heavy["src"] == hot_values[key]).drop(key)
        return light.unionByName(heavy)

    def unpersist(self) -> None:
        self.light.unpersist()
        if self.heavy is not None:
            self.heavy.unpersist()
            self.hot.unpersist()
