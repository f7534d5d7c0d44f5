"""Structured Streaming jobs over the follow-event stream.

The follow table is read as a file stream.  Each job:

* drops exact repeated rows, whenever they arrive.  Files may come in any order, so no
  watermark can say when a row is too old to be repeated.  128-bit fingerprints of all rows seen are
  kept in a table, sorted by event day, and a batch reads only the days
  between its first and its last.  Memory does not grow with the rows seen;
* aggregates each micro-batch and appends the partial aggregates to a batch
  log with ``foreachBatch``.  Every batch is written to its own
  ``batch=<id>/attempt=<uuid>`` folder and readers take exactly one
  completed attempt per batch, so a batch replayed after a failure is never
  counted twice and nothing is ever deleted;
* merges the new batches (sums, minima, maxima) into a keyed table, written as a
  snapshot that names the last batch in it.  The next run reads that snapshot and
  the batches after it, not the whole log.

The stream's progress lives in a checkpoint folder under the shared
checkpoint root, keyed by the source path: running the job again resumes
where the last run stopped, without losing or re-counting rows.  Spark takes a file
of a known name as read.  So each run notes the files it finds, and starts from
nothing if one of those noted before was replaced or is gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.functions.columns import normalize_rel
from propgraph.session import file_versions, list_dir, path_exists, stable_dir

FOLLOW_SCHEMA = "src BIGINT, dst BIGINT, rel STRING, weight INT, created_at TIMESTAMP, ingested_at TIMESTAMP"
FOLLOW_COLUMNS = ["src", "dst", "rel", "weight", "created_at", "ingested_at"]
MICROS_PER_DAY = 86_400_000_000
STATE_LAYOUT = 2  # of the tables that a job keeps; those of another layout are not read


def follow_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The follow rows in the files of ``folder`` matching ``file_glob``, as a stream.

    New files that appear in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(FOLLOW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def on_time(stream: DataFrame, lateness: str) -> DataFrame:
    """Rows that arrived no more than ``lateness`` after their event time."""
    return stream.where(F.col("ingested_at") <= F.col("created_at") + F.expr(f"INTERVAL {lateness}"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


class BatchLog:
    """An append-only log of per-batch results with exactly-once reads."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{self.folder}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    def paths(self) -> dict[int, str]:
        """One finished attempt of each batch, by the batch's number."""
        chosen = {}
        for name in list_dir(self.spark, self.folder):
            if not name.startswith("batch="):
                continue
            for attempt in sorted(list_dir(self.spark, f"{self.folder}/{name}")):
                path = f"{self.folder}/{name}/{attempt}"
                if path_exists(self.spark, f"{path}/_SUCCESS"):
                    chosen[int(name.removeprefix("batch="))] = path
                    break
        return chosen


class SeenRows:
    """Fingerprints of the rows of earlier batches, sorted by event day.

    A few sorted files hold all days, and Parquet's ranges tell which parts of them to
    read.  A folder for each day would have a file from every task that met the day.
    """

    SCHEMA = "a BIGINT, b BIGINT, day DATE"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = BatchLog(spark, folder)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``batch`` that no earlier batch had, each once; they are noted as seen.

        The result is cached.  A batch that runs again is compared with
        the batches before it only, so it finds the same rows.
        """
        prints = {
            "a": F.xxhash64(*FOLLOW_COLUMNS),
            "b": F.xxhash64(F.lit(1), *reversed(FOLLOW_COLUMNS)),
            "day": utc_day("created_at"),
        }
        rows = batch.withColumns(prints).dropDuplicates(["a", "b"])
        earlier = [path for done, path in self.log.paths().items() if done < batch_id]
        if earlier:
            first, last = batch.select(utc_day("created_at").alias("day")).agg(F.min("day"), F.max("day")).first()
            seen = self.spark.read.schema(self.SCHEMA).parquet(*earlier).where(F.col("day").between(F.lit(first), F.lit(last)))
            rows = rows.join(seen, ["day", "a", "b"], "left_anti")
        rows = rows.persist()
        self.log.write(rows.select("a", "b", "day").repartitionByRange("day", "a").sortWithinPartitions("day"), batch_id)
        return rows.drop("a", "b", "day")


def _current_state(spark: SparkSession, name: str, folder: str, file_glob: str) -> str:
    """The folder with what earlier runs left, or a new one if a file that they read has changed since."""
    root = stable_dir(spark, name, f"{folder}/{file_glob}#{STATE_LAYOUT}")
    files = file_versions(spark, folder, file_glob)
    runs = [int(run.removeprefix("state=")) for run in list_dir(spark, root) if run.startswith("state=")]
    state = max(runs, default=0)
    notes = BatchLog(spark, f"{root}/state={state}/files")
    known: dict[str, str] = {}
    if paths := notes.paths():
        known = dict(spark.read.schema("name STRING, version STRING").parquet(paths[max(paths)]).collect())
        if any(files.get(file) != version for file, version in known.items()):
            state, known = state + 1, {}
            notes, paths = BatchLog(spark, f"{root}/state={state}/files"), {}
    if files != known:
        notes.write(spark.createDataFrame(sorted(files.items()), "name STRING, version STRING"), max(paths, default=-1) + 1)
    return f"{root}/state={state}"


def _run(
    spark: SparkSession,
    name: str,
    source: tuple[str, str],
    stream: DataFrame,
    per_batch,
    schema: str,
    keys: list[str],
    merge: list,
    repeats_count: bool = True,
) -> DataFrame:
    """Run ``stream`` until the input is drained and return the job's keyed table.

    ``per_batch`` gives each micro-batch's partial rows, and ``merge`` the
    aggregates that make one row for each of ``keys`` from partial or merged ones.
    ``repeats_count`` says whether repeated rows would change those, and so must be dropped.
    """
    root = _current_state(spark, name, *source)
    log, table, seen = BatchLog(spark, f"{root}/log"), BatchLog(spark, f"{root}/table"), SeenRows(spark, f"{root}/seen")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = seen.new_rows(batch, batch_id) if repeats_count else batch
        log.write(per_batch(rows), batch_id)
        if repeats_count:
            rows.unpersist()

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    snapshots = table.paths()
    merged = max(snapshots, default=-1)
    new = {batch: path for batch, path in log.paths().items() if batch > merged}
    if new:
        parts = [*new.values(), *([snapshots[merged]] if snapshots else [])]
        table.write(spark.read.schema(schema).parquet(*parts).groupBy(*keys).agg(*merge), max(new))
        snapshots = table.paths()
    if not snapshots:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshots[max(snapshots)])


# ------------------------------------------------------------------ jobs
def running_in_degree(spark: SparkSession, source: str, file_glob: str = "*", lateness: str = "2 days") -> DataFrame:
    """In-degree per account over rows that arrived within ``lateness`` of their event time."""
    stream = on_time(follow_stream(spark, source, file_glob), lateness)
    return _run(
        spark,
        "streaming_in_degree",
        (source, file_glob),
        stream,
        lambda b: b.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree")),
        "id BIGINT, in_degree BIGINT",
        ["id"],
        [F.sum("in_degree").alias("in_degree")],
    )


def daily_new_follows(spark: SparkSession, source: str, file_glob: str = "*", lateness: str = "2 days") -> DataFrame:
    """New edges per UTC event day and normalized relation, rows later than ``lateness`` excluded.

    A day's count stops changing once arrivals pass the day's end plus the
    lateness limit: later rows for it fail the lateness rule.
    """
    stream = on_time(follow_stream(spark, source, file_glob), lateness)
    return _run(
        spark,
        "streaming_daily_new_follows",
        (source, file_glob),
        stream,
        lambda b: b.groupBy(utc_day("created_at").alias("day"), normalize_rel("rel").alias("rel")).agg(
            F.count(F.lit(1)).alias("n")
        ),
        "day DATE, rel STRING, n BIGINT",
        ["day", "rel"],
        [F.sum("n").alias("n")],
    )


EDGE_LOG_SCHEMA = (
    "src BIGINT, dst BIGINT, rel STRING, first_created_at TIMESTAMP, last_created_at TIMESTAMP, events BIGINT, "
    "last STRUCT<created_at: TIMESTAMP, ingested_at: TIMESTAMP, weight: INT>"
)


def edge_upsert(spark: SparkSession, source: str, file_glob: str = "*") -> DataFrame:
    """Edge table keyed by (src, dst, normalized rel) with first/last event time, event count and last weight.

    Every row applies, however late.  The last weight is that of the row with
    the latest ``created_at``, then the later ``ingested_at``, then the larger
    weight (NULL lowest): the maximum of that triple.
    """
    stream = follow_stream(spark, source, file_glob)

    def per_batch(b: DataFrame) -> DataFrame:
        return b.groupBy("src", "dst", normalize_rel("rel").alias("rel")).agg(
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.count(F.lit(1)).alias("events"),
            F.max(F.struct("created_at", "ingested_at", "weight")).alias("last"),
        )

    merge = [
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
        F.sum("events").alias("events"),
        F.max("last").alias("last"),
    ]
    keys = ["src", "dst", "rel"]
    merged = _run(spark, "streaming_edge_upsert", (source, file_glob), stream, per_batch, EDGE_LOG_SCHEMA, keys, merge)
    return merged.select(
        "src", "dst", "rel", "first_created_at", "last_created_at", "events", F.col("last.weight").alias("last_weight")
    )


def mutual_follows(spark: SparkSession, source: str, file_glob: str = "*") -> DataFrame:
    """Account pairs that follow each other, with the time at which the second of them began to.

    The keyed table holds the first time of each direction, so the two may be any time
    apart.  Minima are the same for repeated rows and in any order, late rows included.
    """
    follows = (normalize_rel("rel") == "follows") & (F.col("src") != F.col("dst"))
    forth = F.col("src") < F.col("dst")
    times = ["forth_since", "back_since"]
    table = _run(
        spark,
        "streaming_mutual_follows",
        (source, file_glob),
        follow_stream(spark, source, file_glob).where(follows),
        lambda b: b.groupBy(F.least("src", "dst").alias("account_a"), F.greatest("src", "dst").alias("account_b")).agg(
            F.min(F.when(forth, F.col("created_at"))).alias(times[0]), F.min(F.when(~forth, F.col("created_at"))).alias(times[1])
        ),
        "account_a BIGINT, account_b BIGINT, forth_since TIMESTAMP, back_since TIMESTAMP",
        ["account_a", "account_b"],
        [F.min(time).alias(time) for time in times],
        repeats_count=False,
    )
    both = table.where(F.col("forth_since").isNotNull() & F.col("back_since").isNotNull())
    return both.select("account_a", "account_b", F.greatest(*times).alias("mutual_since"))


# ------------------------------------------------------- over stored tables
def stored_follows(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder and file pattern of the follow table, which is one file or a folder of part files."""
    folder, name = data_dir.rstrip("/"), "follows.parquet"
    if list_dir(spark, f"{folder}/{name}") == [name]:
        return folder, name
    return f"{folder}/{name}", "*.parquet"


def streaming_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree from the stored follow table read as a stream (lateness limit 2 days)."""
    return running_in_degree(spark, *stored_follows(spark, data_dir))


def streaming_daily_new_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new edges per relation from the stored follow table read as a stream."""
    return daily_new_follows(spark, *stored_follows(spark, data_dir))


def streaming_edge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed edge table upserted from the stored follow table read as a stream."""
    return edge_upsert(spark, *stored_follows(spark, data_dir))


def streaming_mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that follow each other, from the stored follow table read as a stream."""
    return mutual_follows(spark, *stored_follows(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their own names): the
# results the streaming jobs reach once the whole table has been read.
STREAMING_IN_DEGREE_SQL = """SELECT dst AS id, count(*) AS in_degree FROM (SELECT DISTINCT * FROM follows)
WHERE ingested_at - created_at <= INTERVAL 2 DAYS GROUP BY dst"""

STREAMING_DAILY_NEW_FOLLOWS_SQL = """SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(rel)) AS rel, count(*) AS n
FROM (SELECT DISTINCT * FROM follows) WHERE ingested_at - created_at <= INTERVAL 2 DAYS GROUP BY 1, 2"""

STREAMING_EDGE_UPSERT_SQL = """SELECT src, dst, lower(trim(rel)) AS rel, min(created_at) AS first_created_at,
  max(created_at) AS last_created_at, count(*) AS events,
  first(weight ORDER BY created_at DESC, ingested_at DESC, weight DESC NULLS LAST) AS last_weight
FROM (SELECT DISTINCT * FROM follows) GROUP BY 1, 2, 3"""

STREAMING_MUTUAL_FOLLOWS_SQL = """WITH f AS (
  SELECT src, dst, min(created_at) AS since FROM follows WHERE lower(trim(rel)) = 'follows' AND src <> dst GROUP BY src, dst)
SELECT x.src AS account_a, x.dst AS account_b, greatest(x.since, y.since) AS mutual_since
FROM f x JOIN f y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""
