"""Align the tokens that two tokenizers give for the same text.

Both token sequences spell out the same bytes, so each is a growing list of byte
ends.  Where both lists share an end, the tokens up to it form a group that
spells the same bytes in both vocabularies.  The shorter list drives: each of its
ends is looked for in the longer one by an exponential search around the place
where an even spread would put it, then by a binary search in the range found.

The two tokens that finish a group are linked.  One of them is always a suffix of
the other, so the number of different linked pairs can't exceed the summed
length of both vocabularies' tokens, however large the corpus: the table of their
counts may be sent to every worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import stored

ROWS = 200
# How byte-level BPE vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""

_PAIRS: dict[tuple[str, str], "TokenizerPair"] = {}
_NAMES: list[bytes] = []


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: those without a print form start at 256."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Token ids of one text in a byte-level BPE vocabulary and in a piece vocabulary."""

    def __init__(self, byte_level: str, pieces: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        value = byte_characters()
        vocabulary = Tokenizer.from_file(byte_level).get_vocab(with_added_tokens=False)
        # Ids grow in the order of the merges, so they serve as ranks, and added tokens are ordinary text.
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if value.keys() >= set(token)}
        ranks = {token: i for token, i in ranks.items() if i < len(ranks)}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(names)
        ]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit integers; none if the pieces spell other bytes than a space and the text."""
        if not text:
            return b"", b""
        b = self.b.encode(text)  # puts the space before the text by itself
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return b"", b""
        return np.array(self.a.encode_ordinary(" " + text), "<u4").tobytes(), np.array(b, "<u4").tobytes()


def gallop(ends: np.ndarray, others: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each of ``ends``, the place of the first of ``others`` that is not smaller.

    ``others`` grows, and its last value is at least as large as all ``ends``.
    Each search starts at its own ``guess`` and doubles its steps until it has
    passed the value, then halves the range.
    """
    low, high = guess - 1, guess.copy()  # wanted: others[low] < end <= others[high]
    last = len(others) - 1
    open_, step = np.flatnonzero(others[high] < ends), 1
    while len(open_):
        low[open_] = high[open_]
        high[open_] = np.minimum(high[open_] + step, last)
        open_, step = open_[others[high[open_]] < ends[open_]], 2 * step
    open_ = np.flatnonzero(low >= 0)
    open_, step = open_[others[low[open_]] >= ends[open_]], 1
    while len(open_):
        high[open_] = low[open_]
        low[open_] = np.maximum(low[open_] - step, -1)
        open_ = open_[low[open_] >= 0]
        open_, step = open_[others[low[open_]] >= ends[open_]], 2 * step
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = others[middle] < ends[open_]
        low[open_[below]] = middle[below]
        high[open_[~below]] = middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def shared_ends(a: np.ndarray, b: np.ndarray, a_count: np.ndarray, b_count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold.

    Both are growing lists of byte ends of the same texts in a row, with
    ``a_count`` and ``b_count`` tokens for each text.
    """
    if len(a) > len(b):
        return shared_ends(b, a, b_count, a_count)[::-1]
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a_first, b_first = np.cumsum(a_count) - a_count, np.cumsum(b_count) - b_count
    text = np.repeat(np.arange(len(a_count)), a_count)
    within = (np.arange(len(a)) - a_first[text]) * b_count[text] // a_count[text]
    found = gallop(a, b, b_first[text] + within)
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def _values(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of binary values, without a copy, and how many each row has.  Nulls have none."""
    column = column.fill_null(b"")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    values = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return values.view(kind), np.diff(ends) // np.dtype(kind).itemsize


def _align(pair: TokenizerPair, rows: pa.RecordBatch) -> pa.RecordBatch:
    a_ids, b_ids = zip(*(pair.encode(text or "") for text in rows["text"].to_pylist()), strict=True)
    a_count, b_count = (np.array([len(x) // 4 for x in ids]) for ids in (a_ids, b_ids))
    a = np.cumsum(pair.a_sizes[np.frombuffer(b"".join(a_ids), "<u4")])
    b = np.cumsum(pair.b_sizes[np.frombuffer(b"".join(b_ids), "<u4")])
    a_last, b_last = shared_ends(a, b, a_count, b_count)
    # Each text's last end is shared, so groups never cross texts.
    cuts = np.searchsorted(a_last, np.cumsum(a_count))[:-1]
    groups = [[x.astype("<u4").tobytes() for x in np.split(np.diff(last, prepend=-1), cuts)] for last in (a_last, b_last)]
    return pa.RecordBatch.from_arrays(
        [rows["doc_id"], *(pa.array(x, pa.binary()) for x in (a_ids, b_ids, *groups))],
        ["doc_id", "a_ids", "b_ids", "a_groups", "b_groups"],
    )


def _summary(aligned: pa.RecordBatch) -> pa.RecordBatch:
    links, hashes, counts = [], [], []
    for a, b, a_groups, b_groups in zip(*(aligned[i].to_pylist() for i in (1, 2, 3, 4)), strict=True):
        a, b, a_groups, b_groups = (np.frombuffer(x, "<u4").astype(np.int64) for x in (a, b, a_groups, b_groups))
        counts.append((len(a), len(b), len(a_groups)))
        ends = [x[np.cumsum(n) - 1] if len(x) else x for x, n in ((a, a_groups), (b, b_groups))]
        links.append(np.stack(ends, axis=1).astype("<u4").tobytes())
        hashes.append(sha256(group_text(a, b, a_groups, b_groups)).hexdigest() if len(a) else "")
    return pa.RecordBatch.from_arrays(
        [aligned["doc_id"], *(pa.array(x, pa.int64()) for x in zip(*counts, strict=True)), pa.array(links, pa.binary()), pa.array(hashes, pa.string())],
        ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"],
    )


def group_text(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    sizes = np.stack([a_groups, b_groups], axis=1).ravel()
    side = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    ids, mark = np.empty(len(side), np.int64), np.zeros(len(side), np.int64)
    ids[side], ids[~side] = a, b
    last = np.cumsum(sizes) - 1
    mark[last[::2]], mark[last[1::2]] = 1, 2
    for i in range(len(_NAMES) // 3, int(ids.max()) + 1):
        _NAMES.extend(f"{i}{end}".encode() for end in ",|;")
    return b"".join(map(_NAMES.__getitem__, (3 * ids + mark).tolist()))[:-1]


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, summary: bool = False) -> DataFrame:
    """``(doc_id, a_ids, b_ids, a_groups, b_groups)`` for every row of ``docs`` ``(doc_id, text)``.

    ``a_ids`` and ``b_ids`` are the text's token ids in a byte-level BPE vocabulary
    (a ``tokenizers`` file) and in a piece vocabulary (a ``sentencepiece`` file);
    ``a_groups`` and ``b_groups`` say how many tokens of each make up each group.  All
    four are little-endian unsigned 32-bit integers.  By default the files are
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by
    ``TOKENIZER_DIR``.  Null and empty texts, and those that either vocabulary can't spell
    exactly, have no tokens.  ``doc_id`` may be null or recur; other columns are left out.

    With ``summary``, a row has ``n_a``, ``n_b`` and ``n_groups`` instead, ``links`` with the two ids that
    finish each group in turn, and ``groups_sha256``, a hash of ``group_text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
        )
        pair = _PAIRS.get(paths) or _PAIRS.setdefault(paths, TokenizerPair(*paths))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                aligned = _align(pair, batch.slice(at, ROWS))
                yield _summary(aligned) if summary else aligned

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    columns = "n_a long, n_b long, n_groups long, links binary, groups_sha256 string"
    return rows.mapInArrow(run, f"doc_id {kind}, {columns if summary else 'a_ids binary, b_ids binary, a_groups binary, b_groups binary'}")


def _counted(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(codes)), bool), codes[1:] != codes[:-1]]))
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """``(a_id, b_id, links, best)``: how often each pair finishes a group, and whether no other pair of ``b_id`` does so more.

    ``aligned`` is a summary made by ``align_tokens``, best a stored one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for links in (batch["links"].slice(at, 5 * ROWS) for batch in batches for at in range(0, batch.num_rows, 5 * ROWS)):
            new = _values(links, "<u8")[0]
            codes, counts = _counted(np.concatenate([codes, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        low = np.uint64(0xFFFFFFFF)
        yield pa.RecordBatch.from_arrays(
            [pa.array((codes & low).astype(np.int64)), pa.array((codes >> np.uint64(32)).astype(np.int64)), pa.array(counts)],
            ["a_id", "b_id", "links"],
        )

    pairs = aligned.select("links").mapInArrow(run, "a_id long, b_id long, links long")
    pairs = stored(pairs.groupBy("a_id", "b_id").agg(F.sum("links").alias("links")), "alignment-pairs")
    most = pairs.groupBy("b_id").agg(F.max("links").alias("most"))
    return pairs.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def with_link_counts(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with ``n_links``, ``n_best`` and ``count_sum``: their links, those that are best for their piece, and all counts summed.

    ``pairs`` comes from ``linked_pairs``; its size is bounded by the vocabularies, so every worker gets it.
    """
    table = pairs.toArrow()
    codes = table["a_id"].to_numpy().astype(np.uint64) | (table["b_id"].to_numpy().astype(np.uint64) << np.uint64(32))
    order = np.argsort(codes)
    codes, counts = codes[order], table["links"].to_numpy()[order]
    best = table["best"].to_numpy(zero_copy_only=False)[order]

    def look_up(column: pa.Array) -> pa.Array:
        found = [np.zeros((0, 3), np.int64)]
        for begin in range(0, len(column), ROWS):
            links, n = _values(column.slice(begin, ROWS), "<u8")
            at = np.searchsorted(codes, links)
            last = np.cumsum(n)
            sums = [np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (best, counts)]
            found.append(np.stack([n, *(s[last] - s[last - n] for s in sums)], axis=1))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found).T.copy()], ["n_links", "n_best", "count_sum"])

    found = F.arrow_udf(look_up, "struct<n_links long, n_best long, count_sum long>")(F.col("links"))
    return rows.withColumn("_found", found).select(*rows.columns, "_found.*")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = stored(align_tokens(docs, summary=True), "alignment-documents")
    return with_link_counts(rows, linked_pairs(rows)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
