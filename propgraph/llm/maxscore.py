"""Exact top-k search by inner product, with score bounds that rule most vectors out early.

Each component is a term: its postings are the values that the vectors of a
shard have there.  For a query, the terms that can add least to a score are
set aside as long as they could not lift a vector among the best by
themselves.  The remaining, essential terms are added up for the whole shard;
only vectors that can still compete are looked up in the others.  Shards are
searched apart and their best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_ROWS = 8192
QUERY_ROWS = 1024
PROBED = 256


def usable(vector: Column) -> Column:
    """Not null, and without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def best_of_shard(ids: np.ndarray, postings: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query the ``k`` best vectors (columns of ``postings``), the query's own id left out.

    Returns arrays of query ids, vector ids and scores.
    """
    low, high = postings.min(axis=1), postings.max(axis=1)
    own = {int(i): at for at, i in enumerate(ids)}
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
        order = np.argsort(least - most, kind="stable")  # terms that can change a score most come first
        # What the terms from each place on can add at most.
        rest = np.concatenate([np.cumsum(most[order][::-1])[::-1], [0]])
        at = own.get(int(query_id))
        probe = query @ postings[:, :PROBED]
        if at is not None and at < PROBED:
            probe = np.delete(probe, at)
        bar = np.partition(probe, -k)[-k] if len(probe) >= k else -np.inf
        # Essential terms: without them, no vector can reach the bar even if it has the least of each.
        base = np.concatenate([[0], np.cumsum(least[order])])
        essential = int(np.argmax(base + rest < bar)) if (base + rest < bar).any() else len(order)
        score = query[order[:essential]] @ postings[order[:essential]]
        if at is not None:
            score[at] = -np.inf
        there = np.flatnonzero(score + rest[essential] >= bar)
        score = score[there]
        for start in range(essential, len(order), 8):
            terms = order[start : start + 8]
            score = score + query[terms] @ postings[np.ix_(terms, there)]
            keep = score + rest[min(start + 8, len(order))] >= bar
            there, score = there[keep], score[keep]
        there, score = there[score > -np.inf], score[score > -np.inf]
        top = np.lexsort((ids[there], -score))[:k]
        found.append((np.full(len(top), query_id), ids[there[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(rows: pa.ListScalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of a list of (id, vector), missing components as 0."""
    ids, vectors = rows.values.flatten()
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(ids), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids.to_numpy(), out


def search_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, exactly.

    Both tables have ``vec_id`` and ``terms``, an array of integers; a shorter
    array counts as padded with zeros.  A query's own ``vec_id`` is not
    returned for it, ties go to the smaller ``vec_id``, and a query has fewer
    rows if there are fewer vectors.  Scores are exact while they stay below
    2**53.  Returns ``(query_id, rank, vec_id, score)``; an empty side
    gives no rows.
    """
    n, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("terms"))).first()
    wanted, other = queries.agg(F.count(F.lit(1)), F.max(F.size("terms"))).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-wanted // QUERY_ROWS))
    width = max(width or 0, other or 0)

    def dealt(rows: DataFrame, parts: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)
        return rows.groupBy(part).agg(F.collect_list(F.struct("vec_id", "terms")).alias(f"{name}_rows"))

    # Both sides are bounded blocks, and every shard meets every block of queries.  Neither side is
    # copied for that: a small one is broadcast as it is, and of two large ones each task reads a part.
    left, right = dealt(vectors, shards, "shard"), dealt(queries, blocks, "block")

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ids, matrix = _matrix(batch["shard_rows"][i], width)
                found = best_of_shard(ids, matrix.T.copy(), *_matrix(batch["block_rows"][i], width), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[0]), pa.array(found[1]), pa.array(found[2].astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    pairs = left.crossJoin(right).select("shard_rows", "block_rows")
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others of highest inner product, in units of 1/256."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    terms = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = rows.where(usable(F.col("embedding"))).select("vec_id", terms.alias("terms"))
    return search_inner_product(vectors, vectors.where("vec_id % 50 = 0"), 5)
