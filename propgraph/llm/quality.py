"""Quality scores learned from trusted good texts and unlabelled web text.

Only positive labels are trusted; everything else is unlabelled and holds good
and bad texts.  With an estimated share of good texts (the class prior), the
risk of a classifier can be written without negative examples, and a linear
model minimises it, its negative part held at or above zero as over-fitting
would push it below.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.textbytes import chunks, words

POSITIVE_ROWS = 6000
UNLABELLED_ROWS = 6000
EPOCHS = 400
#: Kinds of bytes: other, lower case, upper case, digit, blank, line break, sentence marks, other marks by their look.
KINDS = 12
_KIND = np.zeros(256, np.int64)
for _at, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?", b"!", b"'\"()-", b"|/\\<>=_", b"*#%&$@~^+", b"[]{}`"), 1):
    _KIND[list(_bytes)] = _at
_KIND[128:] = 1  # parts of letters beyond ASCII, nearly always
WORD_FEATURES = 8
FEATURES = KINDS**3 + WORD_FEATURES


def text_features(texts: pa.Array) -> np.ndarray:
    """How a text is written: shares of runs of three kinds of bytes, and how much its words repeat."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, data, offsets in chunks(texts):
        n = len(offsets) - 1
        rows = out[row : row + n]
        lengths = np.diff(offsets)
        if len(data) > 2:
            kind = _KIND[data]
            text = np.repeat(np.arange(n), lengths)
            code = kind[:-2] * KINDS**2 + kind[1:-1] * KINDS + kind[2:]
            same = text[:-2] == text[2:]
            counts = np.bincount((text[:-2] * KINDS**3 + code)[same], minlength=n * KINDS**3).reshape(n, -1)
            rows[:, : KINDS**3] = np.sqrt(counts / np.maximum(1, lengths - 2)[:, None])
        text, word, length = words(data, offsets)
        total = np.maximum(1, np.bincount(text, minlength=n))
        new = np.zeros(len(word), bool)
        new[np.unique(word ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]] = True
        again = np.concatenate([[False], (word[1:] == word[:-1]) & (text[1:] == text[:-1])]) if len(word) else new
        distinct = np.bincount(text[new], minlength=n) / total
        rows[:, KINDS**3 :] = np.stack(
            [
                np.ones(n),
                np.log1p(lengths) / 10,
                distinct,
                distinct**4,
                np.sqrt(np.bincount(text[again], minlength=n) / total),
                np.bincount(text, length, minlength=n) / total / 10,
                np.bincount(text[length > 20], minlength=n) / total,
                lengths == 0,
            ],
            axis=1,
        )
    return out


@dataclass
class QualityModel:
    """Weights of a linear model over ``text_features``."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """0 to 1, higher for texts more like the trusted ones; null and empty texts are scored as empty."""
        weights = self.weights

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            found = [_sigmoid(text_features(texts.slice(at, 500)) @ weights) for at in range(0, len(texts), 500)]
            return pa.array(np.concatenate(found).astype(float) if found else [], pa.float64())

        return scored(text)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = EPOCHS, rate: float = 0.05, decay: float = 1e-4
) -> np.ndarray:
    """Weights of least non-negative unbiased risk (logistic loss, Adam steps over all rows)."""
    w = np.zeros(positive.shape[1], np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, epochs + 1):
        p, u = _sigmoid(positive @ w), _sigmoid(unlabelled @ w)
        # Risk of calling unlabelled texts bad, less the part that good ones among them cause.
        negative = -np.log(1 - u + 1e-9).mean() + prior * np.log(1 - p + 1e-9).mean()
        grad_negative = unlabelled.T @ (u / len(u)) - prior * positive.T @ (p / len(p))
        if negative >= 0:
            grad = grad_negative - prior * positive.T @ ((1 - p) / len(p))
        else:
            grad = -grad_negative  # step back from the over-fitted part alone
        grad = grad + decay * w
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w.astype(np.float32)


def train_quality(
    docs: DataFrame, labels: DataFrame, positive_rows: int = POSITIVE_ROWS, unlabelled_rows: int = UNLABELLED_ROWS
) -> QualityModel:
    """Learn from ``docs`` ``(doc_id, text)`` and ``labels`` ``(doc_id, quality)``.

    Texts of quality 1 are the trusted ones, all of ``docs`` the unlabelled text,
    and the share of 1 among the labels estimates the class prior.  About
    ``positive_rows`` and ``unlabelled_rows`` rows are used, chosen by a hash of
    ``doc_id``.  Null qualities are ignored.  Without a trusted text, every
    text scores 0.5.
    """
    judged = labels.where("quality is not null").select("doc_id", "quality")
    judged_count, good = judged.agg(F.count(F.lit(1)), F.sum(F.when(F.col("quality") == 1, 1))).first()
    if not good:
        return QualityModel(np.zeros(FEATURES, np.float32))

    def sample(rows: DataFrame, wanted: int, count: int) -> DataFrame:
        return rows.where(F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 20)) < int(min(1, wanted / max(1, count)) * (1 << 20)))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in text_features(texts).astype(np.float16)], pa.binary())

    texts = docs.select("doc_id", "text")
    trusted = texts.join(F.broadcast(sample(judged.where("quality = 1"), positive_rows, good)), "doc_id", "left_semi")
    unlabelled = sample(texts, unlabelled_rows, texts.count())

    def collected(rows: DataFrame) -> np.ndarray:
        found = [row[0] for row in rows.select(features("text")).collect()]
        return np.frombuffer(b"".join(found), np.float16).reshape(-1, FEATURES).astype(np.float32)

    positive, mixed = collected(trusted), collected(unlabelled)
    if not len(positive) or not len(mixed):
        return QualityModel(np.zeros(FEATURES, np.float32))
    return QualityModel(fit_positive_unlabelled(positive, mixed, prior=min(0.99, good / judged_count)))


def training_fold(doc_id: Column) -> Column:
    """Two thirds of the documents; labels of the others are never read."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def document_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return train_quality(docs.where(training_fold(F.col("doc_id"))), labels.where(training_fold(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a third of them is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = document_quality_model(docs, data_dir)
    return docs.select(
        "doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), model.score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
