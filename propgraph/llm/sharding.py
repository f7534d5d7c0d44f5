"""Deal documents out to shards of near equal size, with equal texts kept together.

Longest-processing-time scheduling: items sorted by size go, one after
another, to the least loaded shard, which a heap finds.  An item is a large
group of equal texts, or a block of many small groups.  There are at most
``2 * items`` items at any corpus size, so the heap runs on Spark's driver
while documents never leave the executors.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import numbered, stored

SHARDS = 16
ITEMS = 8192


def least_loaded(sizes: dict, shards: int) -> dict:
    """The shard of each item: largest first, each to the shard with the smallest load so far."""
    heap = [(0, shard) for shard in range(shards)]
    found = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        found[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return found


def assign_shards(docs: DataFrame, shards: int = SHARDS, items: int = ITEMS) -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a gapless slot in it.

    ``docs`` needs ``doc_id`` and ``text``.  A document's size is its text's
    UTF-8 bytes plus 1; a null text counts as an empty one.  Documents with
    equal texts share a shard, so a group larger than a shard's fair share
    makes its shard the largest.  Returns ``(doc_id, size, text_crc32, shard,
    slot)``; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("item"),
        ),
        "sharding-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Fewer than `items` groups can each hold over total / items bytes.
    large = rows.groupBy("item").agg(F.sum("size").alias("size")).where(F.col("size") * items > total).collect()
    sizes = {row["item"]: row["size"] for row in large}
    spark = docs.sparkSession
    single = F.broadcast(spark.createDataFrame([(x,) for x in sizes], "item string").withColumn("single", F.lit(True)))
    block = F.concat(F.lit("block "), F.pmod(F.xxhash64("item"), F.lit(items)))
    rows = rows.join(single, "item", "left").withColumn("item", F.when(F.col("single"), F.col("item")).otherwise(block))
    blocks = rows.where("single is null").groupBy("item").agg(F.sum("size").alias("size")).collect()
    sizes |= {row["item"]: row["size"] for row in blocks}
    plan = spark.createDataFrame(list(least_loaded(sizes, shards).items()), "item string, shard int")
    placed = rows.join(F.broadcast(plan), "item").select("doc_id", "size", "text_crc32", "shard")
    return numbered(stored(placed, "sharding-placed"), "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, the law that ``law`` names."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
