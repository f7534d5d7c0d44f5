"""Small helpers that the corpus operators share: stored steps, row numbers, grouped batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propgraph.session import brief_shuffles, work_dir


# Folders that this process made, by their unique names.
_STORED: dict[str, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    A step that several later plans read is computed once, its lineage ends
    there, and a lost executor costs only a reread.  Because the result is a
    plain scan, adaptive execution can also split a hot key of a later join.
    """
    path = work_dir(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    _STORED[path.rsplit("/", 1)[1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*steps: DataFrame) -> None:
    """Delete the files of ``stored`` steps that nothing will read again; other tables are left alone."""
    for df in steps:
        for name in {file.rsplit("/", 2)[-2] for file in df.inputFiles()}:
            if path := _STORED.pop(name, None):
                jvm_path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                jvm_path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``key``.

    One key may hold most rows, so its rows are numbered in many salted
    parts, and each part starts where the parts before it end.  ``df`` is read
    twice and should be a stored table.  Rows equal in ``order`` are numbered
    in any order among themselves.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(4 * shuffle_partitions(df))).cast("int"))
    sizes = salted.groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(key, "_salt").orderBy(*order)
    return (
        salted.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, [key, "_salt"])
        .select(*df.columns, (F.col("_first") + F.col("_at")).cast("long").alias(name))
    )


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes."""
    step = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def map_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], pa.Table | None],
    schema: str,
    batch_bytes: int = 8 << 20,
    order: list[str | Column] | None = None,
) -> DataFrame:
    """Call ``work`` on tables of whole groups, many small groups at a time.

    Rows are shuffled by ``key`` and sorted by it, so each group is contiguous.
    A table holds whole groups only and about ``batch_bytes``, or one larger
    group; callers keep groups bounded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in (part for whole in batches for part in _slices(whole, batch_bytes)):
            held.append(batch)
            size += batch.nbytes
            if size < batch_bytes:
                continue
            table = pa.Table.from_batches(held)
            keys = table[key]
            last = keys[-1]
            whole = pc.index(keys, last).as_py()  # rows before the group that may go on in the next batch
            if whole:
                yield from _results(work(table.slice(0, whole)))
                # Copied, so that the finished rows can be freed.
                rest = table.slice(whole).take(pa.array(range(table.num_rows - whole)))
                held = rest.combine_chunks().to_batches()
                size = rest.nbytes
            else:
                size = 0  # one group larger than a batch: gather as much again before the next look
        if held:
            yield from _results(work(pa.Table.from_batches(held)))

    def _results(out: pa.Table | None) -> Iterator[pa.RecordBatch]:
        if out is not None and out.num_rows:
            yield from out.to_batches()

    parts = df.repartition(shuffle_partitions(df), key).sortWithinPartitions(key, *(order or []))
    return parts.mapInArrow(run, schema)
