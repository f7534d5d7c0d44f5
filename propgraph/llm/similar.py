"""Similarity join on word shingles: groups of documents that are near copies of each other.

Candidates come from a chosen-path join.  A text's set of shingles is reduced
to a fixed number of min-hash tokens.  Each run starts with one bucket of all
texts and splits it on sampled tokens: a text follows a token with a chance
that leaves about one common path to any two texts at the wanted similarity.
Buckets that are still large are split again, small ones are compared by brute
force, and enough runs are made to reach the target recall.  Then the exact
similarity of all texts of a candidate group decides about links and classes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.tables import discard, map_groups, stored
from propgraph.llm.textbytes import chunks, mixed, shingles, words
from propgraph.operators.community import connected_components

SIMILARITY = 0.8
SHINGLE_WORDS = 5
TOKENS = 64
TARGET_RECALL = 0.999
SMALL_BUCKET = 64
DEPTH = 4
TILE_ROWS = 256


def shingle_sets(texts: pa.Array, size: int):
    """For runs of texts: the first row, and the distinct shingles in order of text."""
    for row, data, offsets in chunks(texts):
        text, word, _ = words(data, offsets)
        text, found = shingles(text, word, size)
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        yield row, text[new], found[new]


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``(_row, doc_id, a, b, tokens)``: 128 bits that identify the shingle set, and its min-hash tokens.

    Texts without a word have no row.
    """
    factors = np.random.default_rng(7).integers(1 << 62, size=TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            for row, text, found in shingle_sets(batch["text"], size):
                if not len(text):
                    continue
                begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
                tokens = np.empty((len(begins), TOKENS), np.uint32)
                for i, factor in enumerate(factors):
                    tokens[:, i] = np.minimum.reduceat(found * factor >> np.uint64(32), begins)
                ids = batch.select(["_row", "doc_id"]).take(pa.array(row + text[begins]))
                a, b = (np.add.reduceat(x, begins).view(np.int64) for x in (found, mixed(found)))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(a), pa.array(b), pa.array([t.tobytes() for t in tokens], pa.binary())],
                    ["_row", "doc_id", "a", "b", "tokens"],
                )

    rows = docs.select("_row", F.col("doc_id").cast("long"), F.lower(F.col("text").cast("string")).alias("text"))
    return rows.mapInArrow(run, "_row long, doc_id long, a long, b long, tokens binary")


def runs_for(recall: float, depth: int = DEPTH) -> int:
    """Runs after which two texts at the threshold have met with probability ``recall``.

    They take about one path in common at each split, so the chance that one is
    left after a split is ``1 - exp(-chance before)``.
    """
    chance = 1.0
    for _ in range(depth):
        chance = 1 - math.exp(-chance)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance))


def _split(rows: DataFrame, similarity: float) -> DataFrame:
    """Follow sampled tokens from ``(node, rep, tokens)``: one row ``(node, rep)`` for each path taken."""
    limit = np.uint64(int(2.0**64 / (similarity * TOKENS)))
    places = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                tokens = np.frombuffer(b"".join(part["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
                nodes = part["node"].to_numpy().view(np.uint64)
                path = mixed(nodes[:, None] ^ mixed(tokens.astype(np.uint64) ^ places))
                row, column = np.nonzero(mixed(path) < limit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(path[row, column].view(np.int64)), part["rep"].take(pa.array(row))], ["node", "rep"]
                )

    return rows.select("node", "rep", "tokens").mapInArrow(run, "node long, rep long")


def _components(alike: np.ndarray) -> np.ndarray:
    """The first member of each row's connected component in a symmetric matrix."""
    label = np.arange(len(alike))
    while True:
        new = np.where(alike, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _groups(keys: np.ndarray):
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return zip(begins, np.append(begins[1:], len(keys)), strict=True)


def _compare_tokens(table: pa.Table, least: float) -> pa.Table:
    """Brute force in small buckets: a link from each text to the first one of its kind."""
    tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
    reps, src, dst = table["rep"].to_numpy(), [], []
    for begin, end in _groups(table["node"].to_numpy()):
        own = tokens[begin:end]
        label = _components((own[:, None] == own[None]).mean(axis=2) >= least)
        linked = label != np.arange(end - begin)
        src.append(reps[begin:end][linked])
        dst.append(reps[begin + label[linked]])
    return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def candidate_links(reps: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``(src, dst)`` that connect all texts likely to be similar, from ``(rep, tokens)``."""
    runs = F.explode(F.array(*(F.xxhash64(F.lit("run"), F.lit(i)) for i in range(runs_for(recall)))))
    rows = reps.select(runs.alias("node"), "rep", "tokens")
    # Five standard deviations below the threshold, so that the estimate loses no similar pair.
    least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    links = []
    for depth in range(1, DEPTH + 1):
        paths = stored(_split(rows, similarity), "similar-paths")
        sizes = stored(paths.groupBy("node").count().where("count > 1"), "similar-buckets")
        small = paths.join(sizes.where(F.col("count") <= SMALL_BUCKET), "node").join(reps, "rep")
        small = map_groups(
            small.select("node", "rep", "tokens"), "node", lambda t: _compare_tokens(t, least), "src long, dst long"
        )
        links.append(stored(small.distinct(), "similar-links"))
        large = sizes.where(F.col("count") > SMALL_BUCKET)
        if large.isEmpty():
            break
        large = paths.join(large, "node").select("node", "rep")
        if depth < DEPTH:
            rows = large.join(reps, "rep")
        else:
            # Texts with so many tokens in common all count as candidates of each other.
            first = stored(large.groupBy("node").agg(F.min("rep").alias("dst")), "similar-first")
            links.append(large.join(first, "node").select(F.col("rep").alias("src"), "dst").where("src <> dst"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found.distinct()


def _compare_sets(table: pa.Table, similarity: float) -> pa.Table:
    """Exact similarities in each tile: every text's number of links, and its connected component there."""
    reps, halves, others, copies = (table[name].to_numpy() for name in ("rep", "half", "other", "copies"))
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    out = []
    for begin, end in _groups(table["tile"].to_numpy()):
        own = np.arange(begin, end)
        if len(own) < 2:
            continue
        sizes = np.array([len(sets[i]) for i in own])
        text = np.repeat(np.arange(len(own)), sizes)
        _, column, count = np.unique(np.concatenate([sets[i] for i in own]), return_inverse=True, return_counts=True)
        shared = count[column] > 1  # others add nothing to an intersection
        text, column = text[shared], column[shared]
        _, column = np.unique(column, return_inverse=True)
        common = np.zeros((len(own), len(own)), np.float32)
        width = 1 << 14
        order = np.argsort(column, kind="stable")
        text, column = text[order], column[order]
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            low, high = np.searchsorted(column, [at, at + width])
            there = np.zeros((len(own), min(width, int(column[-1]) + 1 - at)), np.float32)
            there[text[low:high], column[low:high] - at] = 1
            common += there @ there.T
        alike = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-3
        np.fill_diagonal(alike, False)
        if halves[begin] != others[begin]:
            alike &= halves[own][:, None] != halves[own][None]  # pairs inside a part have a tile of their own
        links = alike @ copies[own]
        first = reps[own][_components(alike)]
        linked = links > 0
        out.append((reps[own][linked], links[linked], first[linked]))
    rep, links, first = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (reps[:0],) * 3
    return pa.table({"rep": rep, "links": links, "first": first})


def _numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored so that it stays the same: ``doc_id`` may be null or recur."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "similar-rows")


def _row_classes(docs: DataFrame, similarity: float, size: int, recall: float) -> DataFrame:
    """``(_row, doc_id, first, links)`` for every row; ``first`` has ``doc_id`` and ``_row`` of the first row in its class.

    The first row is the one with the smallest ``doc_id``; rows without one come last.
    """
    prints = stored(_fingerprints(docs, size), "similar-prints")
    first_row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    reps = stored(
        prints.groupBy("a", "b")
        .agg(F.min(first_row).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"))
        .withColumn("rep", F.col("first._row")),
        "similar-sets",
    )
    candidates = stored(candidate_links(reps.select("rep", "tokens"), similarity, recall), "similar-candidates")
    ends = candidates.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = stored(connected_components(ends, candidates), "similar-groups")

    # A group is compared in square tiles, so that no task holds more than two parts of it.
    parts = stored(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts")), "similar-parts")
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    active = groups.join(parts, "component").withColumnRenamed("id", "rep").withColumn("half", part)
    active = active.join(reps.select("rep", "copies"), "rep")

    def sets(batches):
        for batch in batches:
            for row, text, found in shingle_sets(batch["text"], size):
                begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]])) if len(text) else text
                cells = [x.tobytes() for x in np.split(found, begins[1:])] if len(text) else []
                rest = batch.drop_columns(["text"]).take(pa.array(row + text[begins]))
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(cells, pa.binary())], [*rest.schema.names, "shingles"])

    texts = docs.select(F.col("_row").alias("rep"), F.lower(F.col("text").cast("string")).alias("text"))
    members = active.join(texts, "rep").select("rep", "component", "parts", "half", "copies", "text")
    members = members.mapInArrow(sets, "rep long, component long, parts int, half int, copies long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = members.select("rep", "component", "half", "copies", "shingles", other).select(
        F.xxhash64("component", F.least("half", "other"), F.greatest("half", "other")).alias("tile"),
        "rep",
        "half",
        "other",
        "copies",
        "shingles",
    )
    result = "rep long, links long, first long"
    linked = stored(map_groups(tiles, "tile", lambda t: _compare_sets(t, similarity), result), "similar-linked")

    classes = connected_components(
        linked.select(F.col("rep").alias("id")).distinct(), linked.select(F.col("rep").alias("src"), F.col("first").alias("dst"))
    )
    known = linked.groupBy("rep").agg(F.sum("links").alias("links")).join(classes.withColumnRenamed("id", "rep"), "rep", "left")
    by_set = stored(
        reps.join(known, "rep", "left").select(
            "a",
            "b",
            "first",
            F.coalesce("component", "rep").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "similar-classes",
    )
    # Only classes of several sets need a look at the others' first rows.
    several = by_set.groupBy("component").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    several = stored(several.select("component", "least"), "similar-firsts")
    discard(reps, candidates, groups, parts, linked)
    by_set = by_set.join(several, "component", "left").select("a", "b", F.coalesce("least", "first").alias("first"), "links")
    found = prints.select("_row", "doc_id", "a", "b").join(by_set, ["a", "b"]).select("_row", "doc_id", "first", "links")
    blank = F.length(F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x00-\x20]+", "")) == 0
    alone = docs.where(blank).select("_row", F.col("doc_id").cast("long"))
    return found.union(alone.select("_row", "doc_id", first_row.alias("first"), F.lit(0).cast("long").alias("links")))


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS, recall: float = TARGET_RECALL
) -> DataFrame:
    """The class of every document: those joined by chains of links, texts of high Jaccard similarity.

    ``docs`` needs ``doc_id`` (an integer) and ``text``.  Texts are compared as
    sets of ``size`` lower-case words in a row; a text of fewer words is one
    shingle.  Null texts and texts without a word link to nothing.  Returns
    ``(doc_id, class_id, links)`` for every row: the smallest ``doc_id`` of the
    class (null if no row of it has one), and the number of other rows at
    ``similarity`` or more, exact copies included.
    Any two texts at the threshold meet with probability ``recall`` at least,
    and nearly surely if they are closer or have a third one in common.
    """
    found = _row_classes(_numbered_rows(docs.select("doc_id", "text")), similarity, size, recall)
    return found.select("doc_id", F.col("first.doc_id").alias("class_id"), "links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first row of each class in ``docs``: the one with the smallest ``doc_id``, or any if no row has one."""
    rows = _numbered_rows(docs)
    rest = _row_classes(rows, SIMILARITY, SHINGLE_WORDS, TARGET_RECALL).where("_row <> first._row").select("_row")
    return rows.join(rest, "_row", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document, at a similarity of 0.8 over five-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
