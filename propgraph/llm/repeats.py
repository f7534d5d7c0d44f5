"""Remove long passages that occur more than once anywhere in a corpus, exactly.

A passage of ``length`` bytes that starts at two places is repeated.  To find
all of them without sorting every suffix of the corpus:

1. Each text is cut into pieces so that equal passages always lie in pieces
   with the same key, a hash of bytes that all passages of a piece contain.
   Pieces whose key occurs once can't hold a repeat.  Where very many pieces have
   one key, as around a notice that much of the corpus shares, they are cut into
   smaller ones, whose keys cover more of each passage.
2. Pieces with a common key meet in one task.  There, shards of them get
   Burrows-Wheeler transforms of their own, which are merged by refining their
   interleaving symbol by symbol.  Neighbours that agree in all symbols of
   a passage form an interval; an interval with two starts is a repeat.
3. The repeated starts of each text are joined to spans and cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import discard, map_groups, stored
from propgraph.llm.textbytes import MIX, chunks, rolling, run_hashes, span_hash

LENGTH = 400
GRAM = 24
SYMBOLS = 4
SHARD_BYTES = 1 << 17
BATCH_BYTES = 1 << 19
GROUP_PIECES = 4096
SECOND_BASE = np.uint64(0xA0761D6478BD642F)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM, band: int | None = None):
    """Group the starts of all ``length``-byte passages by the least gram hash inside them.

    Returns for each piece: the text, its first start there, the number of
    starts, the key and a hash of all its bytes.  Equal passages choose the same gram at the
    same distance.  Starts are told apart by their distance to it in steps of ``band``
    (by default half of all distances), and the key covers the bytes that all
    passages of such a step contain: all but ``band - 1`` of a passage.
    """
    window = length - gram + 1
    starts = np.diff(offsets) - length + 1
    if len(data) < length or starts.max() <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    sums = rolling(data)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    # Sliding minimum: every window is the end of one block and the beginning of the next.
    count = len(data) - gram + 1
    blocks = np.full((-(-count // window), window), ~np.uint64(0))
    grams = blocks.reshape(-1)[:count]
    grams[:] = run_hashes(sums, gram)
    grams &= ~low
    grams |= np.arange(count, dtype=np.uint64)
    n = len(data) - length + 1
    least = np.minimum.accumulate(blocks, axis=1).ravel()[window - 1 : window - 1 + n].copy()
    np.minimum.accumulate(blocks[:, ::-1], axis=1, out=blocks[:, ::-1])
    np.minimum(least, grams[:n], out=least)
    del blocks, grams
    least &= low
    anchor = least.astype(np.int32)
    del least

    band = band or (window + 1) // 2
    step = (anchor - np.arange(n, dtype=np.int32)) // np.int32(band)
    valid = np.zeros(len(data) + 1, np.int8)
    has = starts > 0
    valid[offsets[:-1][has]] += 1
    valid[offsets[:-1][has] + starts[has]] -= 1
    valid = np.cumsum(valid[:n]).astype(bool)
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (step[1:] != step[:-1]) | ~valid[:-1]
    # Two texts may follow each other without an invalid start between them only if passages were a byte long.
    first = np.flatnonzero(new)
    edges = np.flatnonzero(np.concatenate([new | ~valid, [True]]))
    count = edges[np.searchsorted(edges, first, side="right")] - first
    anchor, step = anchor[first].astype(np.int64), step[first].astype(np.int64)
    nearest, farthest = anchor - step * band, anchor - np.minimum((step + 1) * band, window) + 1
    key = span_hash(sums, nearest, farthest + length) ^ (step.astype(np.uint64) * MIX)
    whole = span_hash(rolling(data, SECOND_BASE), first, first + count - 1 + length, SECOND_BASE)
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first - offsets[text], count, key, whole


class ShardTransform:
    """The Burrows-Wheeler transform of a shard of pieces over blocks of bytes.

    A suffix is read block by block, so its symbols are ``symbol[p]``,
    ``symbol[p + block]`` and so on to the piece's end.  ``order`` holds the
    suffixes sorted by their symbols, those without a whole block first, and
    ``last`` each one's preceding symbol, or -1 at a piece's beginning.
    """

    def __init__(self, symbol: np.ndarray, begins: np.ndarray, ends: np.ndarray, block: int, symbols: int):
        place = np.arange(begins[0], ends[-1] + 1)
        begin = np.repeat(begins, ends - begins + 1)
        own = symbol[place].astype(np.int64)
        has = own >= 0
        rank = own + 1
        step = block
        while step < block * symbols:  # ranks by twice as many symbols from ranks by half of them
            ahead = np.zeros_like(rank)
            ahead[:-step] = rank[step:]
            ahead[~has] = 0
            rank = np.unique(rank * (rank.max() + 1) + ahead, return_inverse=True)[1]
            step *= 2
        order = np.concatenate([np.flatnonzero(~has), np.flatnonzero(has)[np.argsort(rank[has], kind="stable")]])
        self.order = place[order].astype(np.int32)
        self.empty = int((~has).sum())
        inside = self.order - block >= begin[order]
        self.last = np.where(inside, symbol[np.where(inside, self.order - block, 0)], np.int32(-1))


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """A stable sort by two passes over 16 bits each, which NumPy sorts by counting."""
    first = np.argsort((symbols & 0xFFFF).astype(np.uint16), kind="stable").astype(np.int32)
    high = (symbols >> 16).astype(np.uint16)
    return first[np.argsort(high[first], kind="stable")] if high.any() else first


def merge_transforms(shards: list[ShardTransform], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes and find those that agree in their first ``symbols`` symbols.

    Each round moves every suffix of the interleaving to the one before it,
    sorted by the symbol in between; after round n the interleaving is right by
    n symbols.  Only the shards' numbers are moved, never suffixes.  Returns all
    suffixes in merged order, and whether each differs from the one before it.
    """
    last = np.concatenate([s.last for s in shards])
    shard = np.arange(len(shards), dtype=np.uint16)
    empty = np.repeat(shard, [s.empty for s in shards])
    # Round 0: suffixes without a block, then all others, shard by shard.
    turn = np.concatenate([empty, np.repeat(shard, [len(s.order) - s.empty for s in shards])])
    group = np.zeros(len(turn), np.int32)

    def places(turn: np.ndarray) -> np.ndarray:
        """The n-th suffix of a shard in the interleaving is the n-th in the shard's order."""
        found = np.empty(len(turn), np.int32)
        found[np.argsort(turn, kind="stable")] = np.arange(len(turn), dtype=np.int32)
        return found

    for _ in range(symbols):
        before = last[places(turn)]
        moved = np.flatnonzero(before >= 0).astype(np.int32)
        moved = moved[_stable_order(before[moved])]
        own, ahead = before[moved], group[moved]
        differs = np.ones(len(moved), bool)
        differs[1:] = (own[1:] != own[:-1]) | (ahead[1:] != ahead[:-1])
        del before, own, ahead
        turn = np.concatenate([empty, turn[moved]])
        del moved
        group = np.concatenate([np.arange(len(empty), dtype=np.int32), np.cumsum(differs, dtype=np.int32) + np.int32(len(empty) - 1)])
        if differs.all():
            break
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    return np.concatenate([s.order for s in shards])[places(turn)], new


def _ranks(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the order of the values, equal ones alike."""
    order = np.argsort(values)
    values = values[order]
    new = np.zeros(len(values), np.int32)
    new[1:] = values[1:] != values[:-1]
    del values
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int = LENGTH, symbols: int = SYMBOLS) -> np.ndarray:
    """For every byte of the joined pieces: whether a passage starts there that also starts elsewhere.

    ``copies`` says how many places each piece stands for.
    """
    block = length // symbols
    sizes = np.array([len(p) for p in pieces])
    # A byte between pieces gives each end a place of its own.
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    left = np.repeat(ends.astype(np.int32), sizes + 1) - np.arange(len(data), dtype=np.int32)
    symbol = np.full(len(data), -1, np.int32)
    if len(data) > block:
        symbol[: len(data) - block + 1] = _ranks(run_hashes(rolling(data), block))
    symbol[left < block] = -1
    cuts = [0, *np.flatnonzero(np.diff(begins // SHARD_BYTES)) + 1, len(pieces)]
    shards = [ShardTransform(symbol, begins[a:b], ends[a:b], block, symbols) for a, b in zip(cuts, cuts[1:])]
    order, new = merge_transforms(shards, symbols)
    del shards, symbol
    interval = np.cumsum(new, dtype=np.int32) - np.int32(1)
    starts = np.bincount(interval, np.repeat(copies.astype(np.float32), sizes + 1)[order])
    found = np.zeros(len(data), bool)
    found[order] = (starts > 1)[interval]
    found &= left >= length
    return np.delete(found, ends)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _text_keys(docs: DataFrame) -> tuple[Column, Column]:
    """Two columns that are equal only for equal texts, even if a ``doc_id`` is null or has several texts."""
    text = F.col("text").cast("string")
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)), F.hash(text)


def _cut(rows: DataFrame, length: int, band: int) -> DataFrame:
    """The pieces of ``rows`` ``(doc_id, print, start, text)``, where ``text`` begins at byte ``start``."""

    def run(batches):
        for batch in batches:
            begins = batch["start"].to_numpy()
            for row, data, offsets in chunks(batch["text"]):
                text, start, count, key, whole = cut_pieces(data, offsets, length, band=band)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(row + text)),
                        batch["print"].take(pa.array(row + text)),
                        pa.array((begins[row + text] + start).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    ["doc_id", "print", "start", "starts", "key", "whole"],
                )

    return rows.mapInArrow(run, "doc_id long, print int, start int, starts int, key long, whole long")


def _read(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with their bytes as ``text``."""
    columns = [c for c in pieces.columns if c not in ("doc_id", "print")]
    wanted = pieces.groupBy("doc_id", "print").agg(F.collect_list(F.struct(*columns)).alias("pieces"))
    found = texts.join(wanted, ["doc_id", "print"]).select("doc_id", "print", F.col("text").cast("binary").alias("bytes"), F.inline("pieces"))
    return found.select(*pieces.columns, F.substring("bytes", F.col("start") + 1, F.col("starts") + (length - 1)).alias("text"))


def _few_copies(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` without repeated rows, and with each repeated row twice, which makes all its passages recur."""
    keys = ["doc_id", "print"]
    several = stored(texts.groupBy(*keys).count().where("count > 1").select(*keys), "repeats-rows")
    if several.isEmpty():
        return texts, texts
    again = stored(texts.join(several, keys, "left_semi").dropDuplicates(keys), "repeats-rows")
    once = texts.join(several, keys, "left_anti").unionByName(again)
    return once, once.unionByName(again)


def shared_pieces(once: DataFrame, texts: DataFrame, length: int, group_pieces: int) -> DataFrame:
    """Pieces of ``texts`` ``(doc_id, print, text)`` whose key recurs; ``once`` has each text once.

    A key has at most ``group_pieces`` different pieces; copies of a piece don't count.
    """
    band = (length - GRAM + 2) // 2
    pieces = _cut(texts.select("doc_id", "print", F.lit(0).alias("start"), "text"), length, band)
    found = None
    while True:
        cut = pieces = stored(pieces, "repeats-pieces")
        several = (F.count(F.lit(1)) > group_pieces) & (F.min("whole") != F.max("whole"))
        keys = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n"), several.alias("several")).where("n > 1")
        keys = stored(keys.drop("n"), "repeats-keys")
        pieces = stored(pieces.join(keys, "key"), "repeats-shared")
        discard(cut, keys)
        kinds = pieces.where("several").select("key", "whole").distinct().groupBy("key").count()
        crowded = stored(kinds.where(F.col("count") > group_pieces).select("key"), "repeats-crowded")
        pieces = pieces.drop("several")
        # Pieces cut by steps of one hold a single passage, so those with a common key are equal.
        if band == 1 or crowded.isEmpty():
            return pieces if found is None else found.unionByName(pieces)
        settled = pieces.join(crowded, "key", "left_anti")
        found = settled if found is None else found.unionByName(settled)
        band = max(1, band // 8)
        crowd = pieces.join(crowded, "key", "left_semi").select("doc_id", "print", "start", "starts")
        pieces = _cut(_read(once, crowd, length).drop("starts"), length, band)


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``(doc_id, print, start, end)``: byte spans covered by repeated passages; spans of a text may overlap.

    ``docs`` needs ``doc_id`` and ``text``; the first two columns identify a text.
    """
    doc_id, text_print = _text_keys(docs)
    texts = docs.select(doc_id.alias("doc_id"), text_print.alias("print"), F.col("text").cast("string").alias("text"))
    once, texts = _few_copies(texts)
    pieces = shared_pieces(once, texts, length, group_pieces)

    # Equal pieces are read from one of their places only.
    distinct = pieces.groupBy("key", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "print", "start", "starts")).alias("at")
    )
    read = _read(once, distinct.select("at.*", "key", "whole", "copies"), length)

    def find(table: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        flags = repeated_starts(texts, table["copies"].to_numpy(), length)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        first, last = _runs(flags)  # a piece ends with bytes where no passage starts, so runs stay inside
        piece = np.searchsorted(offsets, first, side="right") - 1
        begin = table["start"].to_numpy()[piece] - offsets[piece]
        found = table.select(["doc_id", "print", "key", "whole", "copies"]).take(pa.array(piece))
        found = found.append_column("start", pa.array((begin + first).astype(np.int32)))
        return found.append_column("end", pa.array((begin + last + length - 1).astype(np.int32)))

    runs = map_groups(read, "key", find, "doc_id long, print int, key long, whole long, copies long, start int, end int", BATCH_BYTES)
    runs = stored(runs, "repeats-runs")
    # A piece with copies is repeated from end to end, at all of its places.
    copied = pieces.join(runs.where("copies > 1"), ["key", "whole"], "left_semi")
    copied = copied.select("doc_id", "print", "start", (F.col("start") + F.col("starts") + (length - 1)).alias("end"))
    return runs.where("copies = 1").select("doc_id", "print", "start", "end").unionByName(copied)


def _without(texts: pa.Array, spans: pa.Array, as_text: bool) -> pa.Array:
    kept, removed, count = [], [], []
    for text, own in zip(texts, spans, strict=True):
        text = text.as_py() or b""
        if not own.is_valid or not len(own.values):
            kept.append(text)
            removed.append(0)
            count.append(0)
            continue
        start, end = (x.to_numpy() for x in own.values.flatten())
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, end, -1)
        gone = np.cumsum(cover)[:-1] > 0
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        removed.append(int(gone.sum()))
        count.append(len(_runs(gone)[0]))
    left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    return pa.StructArray.from_arrays(
        [left, pa.array(removed, pa.int64()), pa.array(count, pa.int64())], ["kept", "removed", "spans"]
    )


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, as_text: bool = False, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """All columns of ``docs``, with ``repeats``: ``kept`` bytes, and numbers of ``removed`` bytes and ``spans``.

    Every occurrence of a passage of ``length`` bytes that starts at two places
    is removed, the first one too; passages may overlap and are judged on the
    texts as given.  Texts are UTF-8 bytes, null texts are empty, and no
    passage crosses from one text to another.  ``doc_id`` may be null or recur.  An
    own column ``repeats`` of ``docs`` is left out.  With ``as_text``, ``kept`` is a string, and a character that lost some
    of its bytes goes as a whole.
    """
    spans = repeated_spans(docs, length, group_pieces).groupBy("doc_id", "print")
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))  # repeated rows bring equal spans
    whole = F.struct(*(docs[c] for c in docs.columns if c != "repeats")).alias("doc")
    doc_id, text_print = _text_keys(docs)
    joined = docs.select(whole, doc_id.alias("doc_id"), text_print.alias("print")).join(spans, ["doc_id", "print"], "left")
    kind = "string" if as_text else "binary"
    without = F.arrow_udf(lambda text, own: _without(text, own, as_text), f"struct<kept {kind}, removed long, spans long>")
    return joined.select("doc.*", without(F.col("doc.text").cast("string").cast("binary"), F.col("spans")).alias("repeats"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after passages of 400 bytes that recur in the corpus are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("repeats.removed").alias("n_removed"),
        F.col("repeats.spans").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
