"""Compress vectors to a few bytes each with codebooks for their parts, in exact integer arithmetic.

Components become integers, and every vector is cut into equal parts.  Each part
position has a codebook of a few entries, refined by rounds of assigning every part
to its nearest entry and replacing entries by the mean of their parts.

Squared distances are needed for all parts and all entries.  They come from
matrix products, which BLAS only has for floating point.  Integers are therefore split
into limbs so small that a product of two limbs, summed over a part, stays below
2**53 and is exact in double precision; the limbs' products are put together again
as 64-bit integers.  So ties are real ties, and every machine finds the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK = 8192


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as doubles below ``2**bits`` in size: the sum of ``limb[i] * 2**(i * bits)``."""
    limbs = []
    while True:
        if not len(limbs) or x.any():
            low = x & ((1 << bits) - 1) if (np.abs(x) >> bits).any() else x
            limbs.append(low.astype(np.float64))
            x = (x - low) >> bits
        else:
            return limbs


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for 64-bit integers.  The products themselves must fit 64 bits."""
    bits = (53 - max(1, x.shape[1] - 1).bit_length()) // 2
    out = np.zeros((len(x), len(y)), np.int64)
    right = _limbs(y, bits)
    for i, a in enumerate(_limbs(x, bits)):
        for j, b in enumerate(right):
            if (i + j) * bits < 64:
                out += (a @ b.T).astype(np.int64) << ((i + j) * bits)
    return out


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest of ``entries`` for each row of ``part``, the first among equals, and the squared distance."""
    distance = (part * part).sum(axis=1)[:, None] + (entries * entries).sum(axis=1) - 2 * exact_products(part, entries)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(part)), nearest]


@dataclass
class Codebooks:
    """``entries[part, index]`` holds the integer components of an entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_vectors(rows: DataFrame, vector: str, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """``rows`` with ``vector`` as ``floor(scale * x)``, without those that are null or hold a null or non-finite component.

    Shorter vectors are filled up with zeros to the longest one's length, and that to a
    multiple of ``parts``.  A component of 2**27 or more in size after scaling
    is an error, because squared distances might not fit 64 bits.
    """
    x = F.col(vector)
    whole = rows.where(x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < F.lit(float("inf")))))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))))
    too_large = F.exists(scaled, lambda v: F.abs(v) >= F.lit(1 << 27))
    checked = F.when(too_large, F.raise_error(F.lit("vector component too large to be coded exactly"))).otherwise(scaled)
    made = stored(whole.withColumn(vector, checked.cast("array<long>")), "codes-vectors")
    longest = made.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts)) * parts
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))
    return made.withColumn(vector, F.when(F.size(vector) < width, F.concat(vector, missing)).otherwise(F.col(vector)))


def _blocks(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, part[vector].flatten().to_numpy().reshape(part.num_rows, -1)


def train_codebooks(
    vectors: DataFrame, id_column: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks | None:
    """Codebooks for the integer vectors of one length in ``vectors``; none if there is no vector.

    They start as the parts of the vectors with the smallest ids.  Where an id recurs, its
    smallest vector counts, and null ids are passed over.  Entries become the
    rounded-down mean of their parts, and stay as they are without any.  Only sums for each entry
    reach Spark's driver.
    """
    ids = vectors.select(id_column).where(F.col(id_column).isNotNull()).distinct().orderBy(id_column).limit(entries)
    first = vectors.join(F.broadcast(ids), id_column, "left_semi").groupBy(id_column).agg(F.min(vector).alias(vector))
    start = [row[vector] for row in first.orderBy(id_column).collect()]
    if not start:
        return None
    books = np.array(start, np.int64).reshape(len(start), parts, -1).swapaxes(0, 1)

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for _, x in _blocks(batches, vector):
                for p, part in enumerate(np.split(x, parts, axis=1)):
                    nearest, _ = nearest_entries(part, books[p])
                    count[p] += np.bincount(nearest, minlength=len(count[p]))
                    np.add.at(total[p], nearest, part)
            place = np.arange(books[..., 0].size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(count.ravel()), pa.array(total.reshape(len(place), -1).tolist(), pa.list_(pa.int64()))],
                ["place", "n", "total"],
            )

        found = vectors.select(vector).mapInArrow(sums, "place long, n long, total array<long>").where("n > 0")
        by_entry = found.select("place", "n", F.posexplode("total").alias("at", "x")).groupBy("place", "at")
        rows = by_entry.agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()
        books = books.copy()
        flat = books.reshape(-1, books.shape[2])
        for row in rows:
            flat[row["place"], row["at"]] = int(row["x"]) // row["n"]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code``, the index of each part's nearest entry as one byte, and ``error``, the squared distances summed."""
    parts = len(books.entries)

    def encode(column: pa.Array) -> pa.Array:
        codes, errors = [], np.zeros(len(column), np.int64)
        for at in range(0, len(column), BLOCK):
            own = column.slice(at, BLOCK)
            x = own.flatten().to_numpy().reshape(len(own), -1)
            found = [nearest_entries(part, books.entries[p]) for p, part in enumerate(np.split(x, parts, axis=1))]
            code = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            codes += [row.tobytes() for row in code]
            errors[at : at + len(own)] = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors)], ["code", "error"])

    found = F.arrow_udf(encode, "struct<code binary, error long>")(F.col(vector))
    return vectors.withColumn("_found", found).select(*vectors.columns, "_found.*")


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight one-byte codes, with its error and that of all embeddings of the same label."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors = integer_vectors(rows, "embedding")
    books = train_codebooks(vectors, "vec_id", "embedding")
    if books is None:
        books = Codebooks(np.zeros((PARTS, 1, 1), np.int64))  # no row will ask for a code
    coded = stored(encode_vectors(vectors, "embedding", books).drop("embedding"), "codes-rows")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    # The hash as a second key makes Spark deal both sides out for this join, so that it can split a hot label.
    same = F.col("label").eqNullSafe(F.col("_label")) & (F.hash("label") == F.hash("_label"))
    return coded.join(totals, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
