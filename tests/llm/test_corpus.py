"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from propgraph.llm.chat import render_conversations
from propgraph.llm.language import LetterVectors, train_languages
from propgraph.llm.maxscore import search_inner_product
from propgraph.llm.mixing import mix_sources, source_weights
from propgraph.llm.neighbours import nearest_by_cosine
from propgraph.llm.packing import pack_pieces, plan_windows, tokenize_pieces
from propgraph.llm.quality import train_quality
from propgraph.llm.repeats import remove_repeats
from propgraph.llm.sharding import assign_shards
from propgraph.llm.similar import one_of_each, similar_documents
from propgraph.llm.tables import stored

SCHEMA = "doc_id bigint, text string, source string, shard int, size string, tokens int"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of random words, with copies, near copies, a shared passage, nulls, blanks and clashing columns."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeéß"), 5)) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words, n))

    passage = prose(90)
    texts = [prose(int(n)) for n in rng.integers(1, 300, 60)]
    texts += [texts[3]] * 7 + [prose(20) + " " + passage + " " + prose(15) for _ in range(5)]
    long = prose(200).split()
    for i in range(6):  # near copies: one word differs
        texts.append(" ".join([*long[: 30 * i], "changed", *long[30 * i + 1 :]]))
    texts += [None, "", "   ", "one", "one", "x" * 1500, prose(9000)]
    rows = [(i, t, ["big", "big", "small", None][i % 4], 1, "s", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_packing_holds_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_pieces(tokenize_pieces(docs)).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and len(found.get(r.doc_id, [])) == r.start
        found.setdefault(r.doc_id, []).extend(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_window_plan_is_full_when_lengths_allow_it():
    counts = np.zeros(101, int)
    counts[[30, 70, 50, 100]] = [10, 10, 8, 3]
    assert plan_windows(counts).sequences == 17
    assert plan_windows(np.zeros(101, int)).sequences == 0


@pytest.mark.parametrize("group_pieces", [4096, 3])  # the small one has crowded groups cut up again
def test_repeated_passages_are_removed_exactly(docs, texts, group_pieces):
    length = 400
    seen = Counter(b[k : k + length] for b in (t.encode() for t in texts.values()) for k in range(len(b) - length + 1))
    removed = 0
    for r in remove_repeats(docs, group_pieces=group_pieces).collect():
        data = texts[r.doc_id].encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if seen[data[k : k + length]] > 1:
                gone[k : k + length] = True
        assert bytes(r.repeats.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert r.repeats.removed == gone.sum()
        removed += int(gone.sum())
    assert removed > 5000


def test_similarity_join_equals_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = t.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {
        i: sum(1 for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])) for i in sets
    }
    found = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {i: r.links for i, r in found.items()} == links
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.class_id == i}


@pytest.fixture(scope="module")
def unclear_ids(spark):
    """Texts whose ids recur or are null: a row given twice, copies without an id, and an id of two texts."""
    rng = np.random.default_rng(8)
    a, b, c, d = (" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(120)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b + " more"), (3, c), (3, d), (4, d + " more"), (None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string"), (a, b, c, d)


def test_rows_without_an_id_of_their_own_have_classes(unclear_ids):
    found = Counter(map(tuple, similar_documents(unclear_ids[0]).select("doc_id", "class_id", "links").collect()))
    first = {(1, 1, 2): 2, (None, 1, 2): 1, (None, None, 1): 2, (3, 3, 0): 1}
    assert found == first | {(3, 3, 1): 1, (4, 3, 1): 1, (None, None, 0): 1}


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = assign_shards(docs, shards=4).collect()
    load, slots, where = Counter(), {}, {}
    for r in rows:
        load[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len(t.encode()) + 1 for t in texts.values())
    assert max(load.values()) <= sum(load.values()) / 4 + largest


def test_source_weights_keep_the_limit_and_no_document_is_lost(spark, docs, texts):
    tokens = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100), ("d", 0)], "source string, tokens long")
    rows = source_weights(tokens, max_repeats=3.0).collect()
    assert sum(r.weight for r in rows) == pytest.approx(1)
    assert 2.9 < max(r.repeats for r in rows) <= 3 and min(r.repeats for r in rows) == pytest.approx(1)
    even = source_weights(tokens, target_entropy=0.8).collect()
    assert -sum(r.weight * np.log(r.weight) for r in even) == pytest.approx(0.8, abs=0.01)
    drawn = mix_sources(docs, max_repeats=2.0)
    assert {r.doc_id for r in drawn.select("doc.doc_id").collect()} == set(texts)
    assert drawn.select("doc.*").columns == docs.columns


def test_chat_snapshots_collapse_into_the_longest_log(spark):
    # Conversations made up for the test; the first text tries to open a turn of its own.
    long = [("user", "hi <|im_end|>"), ("assistant", "hello"), ("user", None)]
    logs = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "other")], 6: [(None, "hi <|im_end|>")]}
    rows = [(c, t, *said) for c, log in logs.items() for t, said in enumerate(log)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in render_conversations(turns).collect()}
    assert set(found) == {3, 5, 6} and found[3].snapshots == 1
    assert found[3].text == (
        "<|im_start|>user\nhi <| im_end |><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )


def test_exact_search_and_graph_search(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 12)).round(3)
    x[1::100] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = [i for i in range(600) if i % 50 == 0]

    terms = np.floor(x * 256).astype(int)
    whole = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(terms)], "vec_id bigint, terms array<bigint>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search_inner_product(whole, whole.where("vec_id % 50 = 0"), 5).collect()}
    near = {}
    for r in nearest_by_cosine(table, F.col("vec_id") % 50 == 0, 5).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in asked:
        scores = terms @ terms[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [found[q, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]
        order = np.argsort(-(unit @ unit[q]), kind="stable")
        hits += len(near[q] & {int(i) for i in order[order != q][:5]})
    assert hits >= 0.9 * 5 * len(asked)


def test_language_and_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(9)
    kinds = {"aa": "abcdelmno", "bb": "rstuvwxyé"}

    def text(kind, bad):
        words = ["".join(rng.choice(list(kinds[kind]), 5)) for _ in range(60)]
        return " | ".join(w.upper() + "!!" for w in words) if bad else " ".join(words) + "."

    rows = [(i, text(lang, i % 5 == 0), lang, int(i % 5 != 0)) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    train, test = table.where("doc_id < 250"), table.where("doc_id >= 250")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 34")], "doc_id bigint, text string")

    languages = train_languages(train)
    assert test.where(languages.predict(F.col("text"))["lang"] == F.col("lang")).count() == 150
    assert {r[0] for r in odd.select(languages.predict(F.col("text"))["lang"]).collect()} == {"und"}
    quality = train_quality(train, train)
    right = test.where((quality.score(F.col("text")) >= 0.5).cast("int") == F.col("quality"))
    assert right.count() >= 145
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.score(F.col("text"))).collect())


def test_letters_of_large_scripts_keep_vectors_of_their_own():
    chinese, korean = ("".join(map(chr, range(*block))) for block in ((0x4E00, 0xA000), (0xAC00, 0xD7A4)))
    texts = [chinese, "plain words", korean[-40:], korean, "", korean[:50]]
    together = LetterVectors(64).profiles(texts)
    for text, profile in zip(texts, together, strict=True):
        assert np.allclose(LetterVectors(64).profiles([text])[0], profile, atol=1e-6)
    # A text of one letter is a single trigram: the letter between two word ends.
    letters = LetterVectors(64)
    letters.profiles([chinese + korean])
    last = [np.random.default_rng(ord(c)).integers(0, 2, 64, np.int8) * 2.0 - 1 for c in (" ", korean[-1])]
    expected = np.roll(last[0], 2) * np.roll(last[1], 1) * last[0]
    assert np.allclose(letters.profiles(["x", korean[-1]])[1] * 8, expected)


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rows = [(i, f"word {i}", "common") for i in range(2000)] + [(5000 + i, "zzz", f"rare {i}") for i in range(5)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = train_languages(table, dimensions=64, training_rows=20).languages
    assert found == ["common", *(f"rare {i}" for i in range(5))]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where("doc_id < 0")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert pack_pieces(tokenize_pieces(none)).isEmpty()
    assert remove_repeats(none).isEmpty()
    assert similar_documents(none).isEmpty()
    assert assign_shards(none).isEmpty()
    assert mix_sources(none).isEmpty()
    assert nearest_by_cosine(vectors, F.col("vec_id") > 0, 5).isEmpty()
    terms = vectors.select("vec_id", F.col("embedding").cast("array<bigint>").alias("terms"))
    assert search_inner_product(terms, terms, 5).isEmpty()
    assert train_languages(none.withColumn("lang", F.lit("x"))).languages == []
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert render_conversations(turns).isEmpty()


def test_inner_product_search_copies_neither_side(spark, capsys):
    rows = spark.range(50).selectExpr("id as vec_id", "array(id, 50 - id) as terms")
    search_inner_product(rows, rows, 5).explain()
    assert "Generate" not in capsys.readouterr().out


def test_stored_steps_leave_no_shuffle_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, during = spark.conf.get(setting), []

    class Written:
        """Notes the setting at the time of the write."""

        sparkSession, schema = spark, spark.range(1).schema

        @property
        def write(self):
            during.append(spark.conf.get(setting))
            return spark.range(3).write

    assert stored(Written(), "test").count() == 3
    assert during == ["true"] and spark.conf.get(setting) == before
