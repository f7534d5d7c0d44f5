"""Consecutive numbering of rows in a global order.

A window with ``ORDER BY`` and no partition moves every row into one task.
Here the rows are range-partitioned by the sort, each partition counts its
own rows, and a table of one offset per partition (its size is bounded by
the partition count, so broadcasting it is safe) turns the in-partition
position into a global number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_by: list[Column], name: str = "line_no", start: int = 1) -> DataFrame:
    """Add ``name`` = position of each row in ``order_by`` order, from ``start``.

    The sorted rows are checkpointed so both passes over them (counting and
    numbering) see the same partitions.
    """
    sorted_rows = (
        df.orderBy(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_partition = sorted_rows.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")
    )
    offsets = per_partition.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off", "_m0")
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(start)).cast("bigint")
    ).drop("_pid", "_mid", "_m0", "_off")
