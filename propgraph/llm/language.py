"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, rotated by their place in it; a text is the
sum of its trigrams' vectors, and a language the sum of its texts.  A text has the
language whose sum points in the most similar direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
TRAINING_ROWS = 20_000
UNKNOWN = "und"
CHARACTERS = 1 << 19
KEPT_TRIGRAMS = 20_000
LETTER_BITS = 21  # enough for every Unicode character, so three letters fit into 63 bits


class LetterVectors:
    """Trigram vectors, made from letter vectors when first needed."""

    def __init__(self, dimensions: int):
        self.dimensions = dimensions
        self.index = np.full(0x110000, -1, np.int32)  # of each character; 0 for all that aren't letters
        self.letters = np.packbits(np.ones((1, dimensions), np.uint8), axis=1)  # bits, as there may be 100,000s
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, dimensions), np.float32)
        self._learn(np.array([32]))

    def _learn(self, characters: np.ndarray) -> None:
        new = [int(c) for c in characters if chr(c).isalpha() or c == 32]
        self.index[characters] = 1
        self.index[new] = np.arange(len(new)) + len(self.letters)
        rows = [np.packbits(np.random.default_rng(c).integers(0, 2, self.dimensions, np.int8)) for c in new]
        self.letters = np.concatenate([self.letters, *(row[None] for row in rows)])

    def profiles(self, texts: list[str]) -> np.ndarray:
        """A row for each text, of length 1, or 0 for a text without letters."""
        # With a word end in front, the n-th trigram has the n-th character of the texts in its middle.
        joined = " " + "  ".join([*texts, ""]).lower()
        # Lower case can be longer than the text, so the lengths are taken afterwards.
        lengths = np.array([len(t.lower()) for t in texts]) + 2
        characters = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        letters = self.index[characters]
        if (letters < 0).any():
            self._learn(np.unique(characters[letters < 0]))
            letters = self.index[characters]
        letters = letters.astype(np.int64)
        a, b, c = letters[:-2], letters[1:-1], letters[2:]
        text = np.repeat(np.arange(len(texts)), lengths)[: len(a)]
        real = b > 1  # a letter in the middle; its neighbours may be word ends
        code = (a[real] << 2 * LETTER_BITS) | (b[real] << LETTER_BITS) | c[real]
        trigrams, column = np.unique(code, return_inverse=True)
        pairs, counts = np.unique(text[real] * len(trigrams) + column, return_counts=True)
        row, column = np.divmod(pairs, max(1, len(trigrams)))
        out = np.zeros((len(texts), self.dimensions), np.float32)
        for at in range(0, len(trigrams), KEPT_TRIGRAMS):
            here = (column >= at) & (column < at + KEPT_TRIGRAMS)
            weights = np.zeros((len(texts), min(KEPT_TRIGRAMS, len(trigrams) - at)), np.float32)
            weights[row[here], column[here] - at] = counts[here]
            out += weights @ self._bound(trigrams[at : at + KEPT_TRIGRAMS])
        norm = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norm, out=out, where=norm > 0)

    def _signs(self, letters: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.letters[letters], axis=1, count=self.dimensions).view(np.int8) * 2 - 1

    def _bound(self, trigrams: np.ndarray) -> np.ndarray:
        new = np.setdiff1d(trigrams, self.known)
        if len(new):
            mask = (1 << LETTER_BITS) - 1
            a, b, c = (self._signs((new >> place * LETTER_BITS) & mask) for place in (2, 1, 0))
            made = (np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c).astype(np.float32)
            if len(self.known) + len(new) > KEPT_TRIGRAMS:
                self.known, self.vectors = self.known[:0], self.vectors[:0]
                return self._bound(trigrams) if len(new) < len(trigrams) else made[np.searchsorted(new, trigrams)]
            self.known, self.vectors = np.concatenate([self.known, new]), np.concatenate([self.vectors, made])
            order = np.argsort(self.known)
            self.known, self.vectors = self.known[order], self.vectors[order]
        return self.vectors[np.searchsorted(self.known, trigrams)]


_VECTORS: dict[int, LetterVectors] = {}


def text_profiles(texts: pa.Array, dimensions: int):
    """``(first row, profiles)`` for runs of texts of bounded total length."""
    vectors = _VECTORS.get(dimensions) or _VECTORS.setdefault(dimensions, LetterVectors(dimensions))
    run: list[str] = []
    row = size = 0
    for i, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= CHARACTERS or len(run) == 500 or i == len(texts) - 1:
            yield row, vectors.profiles(run)
            row, size, run = i + 1, 0, []


@dataclass
class LanguageModel:
    """The direction of each language's bundle of texts."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``, the cosine (0 to 1) with that language's prototype.

        A text that is null or has no letter is ``und`` with score 0, and so is
        every text if the model has learned no language.
        """
        languages, prototypes = self.languages, self.prototypes

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for _, profiles in text_profiles(texts, prototypes.shape[1]):
                if not languages:
                    names += [UNKNOWN] * len(profiles)
                    scores += [0.0] * len(profiles)
                    continue
                cosines = profiles @ prototypes.T
                best = cosines.argmax(axis=1)
                there = profiles.any(axis=1)
                names += [languages[b] if ok else UNKNOWN for b, ok in zip(best, there, strict=True)]
                scores += np.where(there, cosines.max(axis=1).clip(0, 1), 0).astype(float).tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return predicted(text)


def train_languages(
    labelled: DataFrame, dimensions: int = DIMENSIONS, training_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Learn prototypes from ``(doc_id, text, lang)``; rows with a null text or language teach nothing.

    About ``training_rows`` rows of each language are used, and at least one however
    rare it is, chosen by a hash of ``doc_id`` and the text's start; this bounds the
    training, not what the model is applied to.
    """
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id", F.substring("text", 1, 64)), F.lit(1 << 40))
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", draw.alias("draw"))
    share = F.lit(float(training_rows)) / F.count(F.lit(1))
    limits = labelled.groupBy("lang").agg(F.greatest(share * (1 << 40), F.min("draw") + 1.0).alias("limit"))

    def sums(batches):
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), dtype=object)
            total = {lang: np.zeros(dimensions) for lang in set(languages)}
            for row, profiles in text_profiles(batch["text"], dimensions):
                for lang in set(languages[row : row + len(profiles)]):
                    total[lang] += profiles[languages[row : row + len(profiles)] == lang].sum(axis=0)
            yield pa.RecordBatch.from_pydict({"lang": list(total), "profile": [x.tolist() for x in total.values()]})

    chosen = labelled.join(F.broadcast(limits), "lang").where("draw < limit").select("text", "lang")
    parts = chosen.mapInArrow(sums, "lang string, profile array<double>")
    rows = (
        parts.select("lang", F.posexplode("profile").alias("at", "x"))
        .groupBy("lang", "at")
        .agg(F.sum("x").alias("x"))
        .groupBy("lang")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "x"))), lambda p: p["x"]).alias("profile"))
        .orderBy("lang")
        .collect()
    )
    prototypes = np.array([row["profile"] for row in rows], dtype=np.float32).reshape(-1, dimensions)
    norm = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel([row["lang"] for row in rows], prototypes / np.where(norm > 0, norm, 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = train_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
