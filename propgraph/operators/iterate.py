"""Loop machinery for iterative graph algorithms.

Every algorithm here is a driver loop whose body is a DataFrame plan over
the previous round's vertex state.  ``Rounds`` keeps such loops flat:

* every ``checkpoint_every`` rounds (by default every round) the state is
  written as Parquet in the shared checkpoint folder and read back, which
  truncates the logical plan and the lineage, so a lost executor
  recomputes at most that many rounds.  Most round bodies read the
  previous state more than once (a join of the state with an aggregate of
  itself), so without truncation the plan would grow geometrically with
  the rounds since the last save.  States in between are persisted;
* the files of a round are deleted two saves later, so disk use does not grow
  with the number of rounds.

``localCheckpoint`` is never used: its blocks die with their executor.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.graph import attach
from propgraph.operators.messaging import MessageEdges
from propgraph.session import brief_shuffles, delete_dir, session_settings, work_dir

DEFAULT_CHECKPOINT_EVERY = 1


class ConvergenceError(RuntimeError):
    """A run-to-convergence loop reached its round cap before converging."""


class Rounds:
    """Materializes loop state round by round and releases older rounds.

    A state can be read until two later ones have been saved; the last two stay.
    """

    def __init__(self, spark, checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY):
        self.spark = spark
        self.checkpoint_every = max(1, checkpoint_every)
        self.round = 0
        self._held: list[DataFrame] = []
        self._saved: list[str] = []

    def advance(self, state: DataFrame, measure: Column | None = None, summarize=None) -> tuple[DataFrame, object]:
        """Materialize ``state`` and return it with the count of rows matching ``measure``.

        ``measure`` is a boolean Column (e.g. "this vertex changed"); the count
        is the loop's convergence figure.  Without it, all rows are counted.
        ``summarize(state)``, when given, replaces the count; it must be an
        action that reads every row (an aggregate), since it is what
        materializes a state that is only persisted.
        """
        self.round += 1
        path = None
        if self.round % self.checkpoint_every == 0:
            path = work_dir(self.spark, "rounds")
            state.write.parquet(path)
            state = self.spark.read.schema(state.schema).parquet(path)
        else:
            state = state.persist(StorageLevel.MEMORY_AND_DISK)
        if summarize is not None:
            n = summarize(state)
        else:
            counted = state if measure is None else state.where(measure)
            n = counted.count()
        for old in self._held:
            old.unpersist()
        self._held = [] if path else [state]
        if path:
            self._saved.append(path)
            for old_path in self._saved[:-2]:
                delete_dir(self.spark, old_path)
            self._saved = self._saved[-2:]
        return state, n

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist a loop-invariant input (such as the edge layout) for the loop's lifetime."""
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        for old in self._held:
            old.unpersist()
        self._held = []


@contextmanager
def loop_settings(spark):
    """Session settings for the duration of an iterative loop, restored after it.

    Adaptive execution and its skew-join handling stay on inside loops.
    Several round bodies join edge rows to one row per vertex on a key that
    can be very hot: the centre of a star in connected components once a
    giant component forms, or the most-followed account when ``pregel``
    attaches destination values.  Adaptive execution splits such a skewed
    partition into several tasks and replicates the single matching row.
    Joins whose inputs are already hash-partitioned alike (the cached edge
    layout of ``MessageEdges`` and the vertex state) need no exchange either
    way, so their co-partitioning is unaffected.

    Every round's shuffle files are deleted when it ends.
    """
    adaptive = {key: "true" for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")}
    with session_settings(spark, adaptive), brief_shuffles(spark):
        yield


def iterative(func):
    """Run ``func`` (whose first argument is a DataFrame) under ``loop_settings``."""

    @functools.wraps(func)
    def wrapper(first, *args, **kwargs):
        with loop_settings(first.sparkSession):
            return func(first, *args, **kwargs)

    return wrapper


@iterative
def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    vprog: Callable[[Column, Column], Column],
    merge: Callable[[Column], Column],
    send_to_dst: Callable[[Column, Column], Column] | None = None,
    send_to_src: Callable[[Column, Column], Column] | None = None,
    initial_msg: Column | None = None,
    max_rounds: int | None = None,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
) -> DataFrame:
    """Bulk-synchronous vertex programs over ``vertices(id, value)``.

    * ``vprog(value, msg)`` gives a vertex's new value; it first runs on every
      vertex with ``initial_msg`` (skipped when that is None), then only on
      vertices that received a message.
    * ``send_to_dst(src_value, dst_value)`` / ``send_to_src(...)`` give the
      message an edge sends (they may also read edge columns by name); NULL
      means "send nothing".  An edge is considered only if one of its ends
      received a message in the previous round (all edges in the first).
    * ``merge`` aggregates a vertex's messages (e.g. ``F.max``).

    The loop ends when no message is sent.  Hitting ``max_rounds`` first
    raises ``ConvergenceError``; by default there is no such cap.
    Returns ``(id, value)`` for every vertex.
    """
    spark = vertices.sparkSession
    loop = Rounds(spark, checkpoint_every)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_type = vertices.schema["value"].dataType

    state = vertices.select("id", "value").repartition(num_partitions, "id")
    if initial_msg is not None:
        state = state.withColumn("value", vprog(F.col("value"), initial_msg.cast(value_type)))
    state = state.withColumn("_active", F.lit(True))
    state, _ = loop.advance(state)

    # Edges are laid out once by ``src`` (hot sources split off), so attaching
    # source values never shuffles the edges.  Each round then keeps only the
    # edges with an active end: the active set is one column of ids, which
    # adaptive execution broadcasts once it is small, so in the later rounds
    # of a shrinking frontier only the surviving edges are shuffled to meet
    # their destination values.
    edge_cols = [c for c in edges.columns if c not in ("src", "dst")]
    layout = MessageEdges(edges.select("src", "dst", *edge_cols))

    while True:
        if max_rounds is not None and loop.round > max_rounds:
            loop.release()
            layout.unpersist()
            raise ConvergenceError(f"pregel did not converge in {max_rounds} rounds")
        src_values = state.select("id", F.col("value").alias("src_value"), F.col("_active").alias("_sa"))
        active = state.where(F.col("_active")).select(F.col("id").alias("_aid"))
        from_src = layout.gather(src_values)
        candidates = (
            from_src.join(active, from_src["dst"] == active["_aid"], "left")
            .where(F.col("_sa") | F.col("_aid").isNotNull())
            .drop("_aid")
        )
        d = state.select(F.col("id").alias("_did"), F.col("value").alias("dst_value"))
        t = attach(candidates, d, "dst", "_did", "inner").drop("_did")
        parts = []
        if send_to_dst is not None:
            parts.append(t.select(F.col("dst").alias("id"), send_to_dst(F.col("src_value"), F.col("dst_value")).alias("msg")))
        if send_to_src is not None:
            parts.append(t.select(F.col("src").alias("id"), send_to_src(F.col("src_value"), F.col("dst_value")).alias("msg")))
        msgs = parts[0]
        for p in parts[1:]:
            msgs = msgs.unionByName(p)
        merged = msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("_m"))
        nxt = state.join(merged, "id", "left").select(
            "id",
            F.when(F.col("_m").isNotNull(), vprog(F.col("value"), F.col("_m"))).otherwise(F.col("value")).cast(value_type).alias("value"),
            F.col("_m").isNotNull().alias("_active"),
        )
        state, received = loop.advance(nxt, F.col("_active"))
        if received == 0:
            break
    result = state.select("id", "value")
    layout.unpersist()
    return result


def iterate_vertex_values(
    start: DataFrame,
    rounds: int,
    update: Callable[[Column, Column], Column],
    state_dir: str,
    save_every: int = 50,
) -> DataFrame:
    """Apply a round-dependent update to every vertex ``value``, ``rounds`` times, resumably.

    ``update(value, i)`` gives the value after round ``i`` (``i`` is a
    Column); it runs as a SQL ``aggregate`` over the round numbers of a block,
    so a block of rounds is one projection, however long, with no
    expression growth.  After every ``save_every`` rounds the state is
    written under ``state_dir/round=<r>/attempt=<id>``; a run that finds a
    completed save there resumes from the latest one, so a stopped run and
    an uninterrupted one give the same rows.  Edges play no part.
    ``start`` holds ``(id, value)``; returns the same shape.
    """
    import uuid

    from propgraph.session import list_dir, path_exists

    spark = start.sparkSession
    value_type = start.schema["value"].dataType
    done, resume_path = 0, None
    for name in list_dir(spark, state_dir):
        if not name.startswith("round="):
            continue
        r = int(name.split("=", 1)[1])
        if r <= done or r > rounds:
            continue
        for attempt in list_dir(spark, f"{state_dir}/{name}"):
            path = f"{state_dir}/{name}/{attempt}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                done, resume_path = r, path
                break
    state = spark.read.parquet(resume_path) if resume_path else start.select("id", "value")
    while done < rounds:
        block_end = min(rounds, (done // save_every + 1) * save_every)
        steps = F.sequence(F.lit(done + 1), F.lit(block_end)).cast("array<bigint>")
        state = state.select(
            "id", F.aggregate(steps, F.col("value").cast(value_type), lambda acc, i: update(acc, i).cast(value_type)).alias("value")
        )
        path = f"{state_dir}/round={block_end}/attempt={uuid.uuid4().hex}"
        state.write.parquet(path)
        state = spark.read.parquet(path)
        done = block_end
    return state
