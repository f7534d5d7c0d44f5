"""Pack tokenized documents into fixed windows with little padding.

Documents are cut into pieces of at most one window.  The pieces' lengths are
counted, a non-negative least squares problem says how often each shallow
combination of lengths that fills a window exactly should be used, and what
rounding leaves over is packed greedily.  Only the length histogram, of at
most ``window`` rows, reaches Spark's driver; pieces find their place in the
resulting plan by their number among the pieces of the same length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import numbered, stored

WINDOW = 2048
END_ID = 1
CACHED_WORDS = 600_000
COMMON_LENGTHS = 24

_TOKENIZERS: dict[str, "WordTokenizer"] = {}


class WordTokenizer(dict):
    """Token ids of white-space separated words, each as little-endian 32-bit integers.

    The vocabulary never joins characters across white space, nor letters with
    other characters, so a text's ids are those of its words in a row, and a
    word is tokenized once while it stays in this cache.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = {end: self._encode([end])[0] for end in ".,;:!?"}
        # Byte-level vocabularies write bytes without a printable character as characters from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.visible = {b: 256 + i for i, b in enumerate(hidden)}

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added) or any(c in text for c in "\x1c\x1d\x1e\x1f\x85"):
            return self._encode([text])[0]  # added tokens, and white space that split() sees differently
        words = text.split()
        new = {word for word in words if word not in self}
        if new:
            if len(self) + len(new) > CACHED_WORDS:
                self.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        mixed = []
        for word in words:
            end = self.ends.get(word[-1])
            letters = word[:-1] if end else word
            if not letters.isalpha() or "Σ" in letters or "İ" in letters or not is_normalized("NFC", letters):
                mixed.append(word)
                continue
            lower = letters.lower()
            ids = self.get(lower)
            if ids is None:
                shown = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.visible)
                ids = self[lower] = array("I", [token.id for token in self.tokenizer.model.tokenize(shown)]).tobytes()
            self[word] = ids + end if end else ids
        self.update(zip(mixed, self._encode(mixed), strict=True))

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def tokenize_pieces(
    docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Cut every text's token ids, with ``end_id`` behind them, into pieces of at most ``window``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  A null
    text counts as empty, so it has one piece that holds ``end_id`` alone.
    ``tokenizer`` is a vocabulary file that every executor can read; by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.  Returns
    ``(doc_id, start, length, ids, doc_tokens)`` with ``ids`` as little-endian
    unsigned 32-bit integers.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        words = _TOKENIZERS.get(path) or _TOKENIZERS.setdefault(path, WordTokenizer(path))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = words.encode(text or "") + end
                    n = len(ids) // 4
                    rows += [
                        (doc_id, i, min(window, n - i), ids[4 * i : 4 * (i + window)], n) for i in range(0, n, window)
                    ]
                doc_ids, starts, lengths, ids, totals = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, batch.schema.field(0).type),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; all other columns stay.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``window``).
    Offsets have no gaps, and a sequence holds at most ``window`` tokens.  An
    empty table stays empty; repeated rows are packed as pieces of their own.
    """
    pieces = stored(pieces, "packing-pieces")
    counts = np.zeros(window + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each possible length
        counts[length] = n
    plan = plan_windows(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["_number"].to_numpy())
            rest = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(sequence), pa.array(offset)], [*rest.schema.names, "sequence_id", "offset"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered(pieces, "length", ["doc_id", "start"], "_number").mapInArrow(
        place, f"{schema}, sequence_id long, offset long"
    )


class WindowPlan:
    """Where the n-th piece of each length goes.

    An entry says: pieces ``first`` to ``first + repeats * each - 1`` of
    ``length`` go, ``each`` to a sequence, to the sequences from ``sequence``
    on, the first of them at ``offset``.
    """

    def __init__(self, entries: list[tuple[int, int, int, int, int]], sequences: int):
        table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
        self.length, self.first, self.each, self.sequence, self.offset = table.T.copy()
        self.sequences = sequences

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Entries are sorted by (length, first); a search inside each length's own range.
        at = np.empty(len(length), dtype=np.int64)
        for n in np.unique(length):
            low, high = np.searchsorted(self.length, [n, n + 1])
            rows = length == n
            at[rows] = low + np.searchsorted(self.first[low:high], number[rows], side="right") - 1
        turn, slot = np.divmod(number - self.first[at], self.each[at])
        return self.sequence[at] + turn, self.offset[at] + slot * length


def plan_windows(counts: np.ndarray) -> WindowPlan:
    """Plan windows for ``counts[length]`` pieces of every length up to ``len(counts) - 1``."""
    window = len(counts) - 1
    left = counts.copy()
    used = np.zeros(window + 1, dtype=np.int64)
    entries: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def use(lengths: list[int], repeats: int) -> None:
        """Fill ``repeats`` new sequences with ``lengths``, equal ones side by side."""
        nonlocal sequences
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            entries.append((length, int(used[length]), each, sequences, offset))
            used[length] += repeats * each
            left[length] -= repeats * each
            offset += each * length
        sequences += repeats

    if left[window]:
        use([window], int(left[window]))
    combos = exact_combinations(left)
    if len(combos):
        wanted = np.rint(solve_repeats(combos, left)).astype(np.int64)
        for i in np.argsort(-wanted, kind="stable"):
            lengths = [int(x) for x in combos[i] if x]
            repeats = min(int(wanted[i]), min(int(left[x]) // lengths.count(x) for x in lengths))
            if repeats > 0:
                use(lengths, repeats)
    while len(lengths := np.flatnonzero(left)):
        pattern: list[int] = []
        room = window
        spare = left.copy()
        while room:
            fits = lengths[: np.searchsorted(lengths, room, side="right")]
            fits = fits[spare[fits] > 0]
            if not len(fits):
                break
            length = int(fits[-1])
            n = min(int(spare[length]), room // length)
            pattern += [length] * n
            spare[length] -= n
            room -= n * length
        use(pattern, min(int(left[x]) // pattern.count(x) for x in set(pattern)))
    return WindowPlan(entries, sequences)


def exact_combinations(counts: np.ndarray, common: int = COMMON_LENGTHS) -> np.ndarray:
    """Pairs, and triples with one of the ``common`` most frequent lengths, that fill a window exactly.

    Each row holds three lengths; a pair has 0 as the third.
    """
    window = len(counts) - 1
    there = counts > 0
    there[window] = False
    lengths = np.flatnonzero(there)
    found = [np.stack([a := lengths[2 * lengths >= window], window - a, 0 * a], axis=1)]
    for third in lengths[np.argsort(-counts[lengths], kind="stable")][:common]:
        a = lengths[(lengths < window - third) & (2 * lengths >= window - third)]
        found.append(np.stack([a, window - third - a, np.full_like(a, third)], axis=1))
    combos = np.concatenate(found)
    combos = combos[there[combos[:, 0]] & there[combos[:, 1]]]
    return np.unique(np.sort(combos, axis=1)[:, ::-1], axis=0)


def solve_repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats of each combination whose lengths add up to ``counts``.

    Accelerated projected gradient steps; the matrix is never built, since each
    of its columns has three ones at most.
    """
    target = counts.astype(float)
    target[0] = 0
    weight = (combos > 0).astype(float)

    def times(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (weight * x[:, None]).ravel(), minlength=len(counts))

    def transposed(r: np.ndarray) -> np.ndarray:
        return (weight * r[combos]).sum(axis=1)

    step = 1 / max(1.0, transposed(times(np.ones(len(combos)))).max())  # the largest row sum bounds the norm
    x = ahead = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - step * transposed(times(ahead) - target))
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - x)
        x = new
    return x


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``; one row for each piece, with a checksum in place of its ids."""
    pieces = tokenize_pieces(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
