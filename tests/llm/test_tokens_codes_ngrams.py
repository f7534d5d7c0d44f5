"""Token alignment, vector codes and the language model against brute force, on rows made up here."""

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from propgraph.llm.alignment import align_tokens, gallop, linked_pairs, with_link_counts
from propgraph.llm.codes import Codebooks, encode_vectors, exact_products, integer_vectors, train_codebooks

# Made-up texts: white space of all kinds, special tokens' names, characters that pieces can't spell, ties and repeats.
TEXTS = [
    None,
    "",
    " ",
    "The quick brown fox",
    "The quick brown fox",
    "the quick  brown\n\n fox \t",
    "don't über-naïve 日本語 😀😀",
    "<|endoftext|> <s> \x00",
    "a ▁ b",
    "x" * 3000,
    " " * 2000 + "end",
    "to be or not to be " * 300,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else 3, text, 1, "a") for i, text in enumerate(TEXTS)] + [(None, "to be", 1, "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, links int, _found string")


def test_gallop_finds_first_value_not_smaller():
    rng = np.random.default_rng(3)
    others = np.unique(rng.integers(1, 5000, 900))
    ends = np.sort(rng.integers(1, others[-1] + 1, 400))
    found = gallop(ends, others, rng.integers(0, len(others), len(ends)))
    assert (found == np.searchsorted(others, ends)).all()


def test_alignment_equals_set_intersection(spark, docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def spelled(text):
        """Ids and byte ends in both vocabularies, from the ends of growing decoded prefixes."""
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        pieces = [b.id_to_piece(i) for i in ids[1]]
        sizes = [1 if b.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(ids[1], pieces)]
        names = [len(a.id_to_token(i)) for i in ids[0]]  # one character for each byte
        return ids, np.cumsum(names).tolist(), np.cumsum(sizes).tolist()

    expected, counts = [], Counter()
    rows = [r.text for r in docs.collect()]
    for text in rows:
        if not text or "▁" in text:
            expected.append(([], [], [], []))
            continue
        (x, y), ends_a, ends_b = spelled(text)
        shared = sorted(set(ends_a) & set(ends_b))
        groups, i, j = [], 0, 0
        for end in shared:
            p, q = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((x[i:p], y[j:q]))
            i, j = p, q
        links = [(g[0][-1], g[1][-1]) for g in groups]
        counts.update(links)
        expected.append((x, y, groups, links))
    best = defaultdict(int)
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)

    found = align_tokens(docs, summary=True).cache()
    got = with_link_counts(found, linked_pairs(found)).collect()
    assert len(got) == len(rows)
    for r, (x, y, groups, links) in zip(got, expected, strict=True):
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(x), len(y), len(groups), len(links))
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        text = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        assert r.groups_sha256 == (sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_of_no_documents(docs):
    found = align_tokens(docs.limit(0), summary=True).cache()
    assert with_link_counts(found, linked_pairs(found)).count() == 0


def test_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(1)
    x, y = rng.integers(-(2**28), 2**28, (40, 9)), rng.integers(-(2**28), 2**28, (6, 9))
    assert (exact_products(x, y) == x @ y.T).all()
    assert ((x[:, :1].astype(float) @ y[:, :1].T.astype(float)).astype(np.int64) != x[:, :1] @ y[:, :1].T).any()


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(80, 6)).round(2)
    vectors[40:60] = vectors[:20]  # ties and repeated rows
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [1.0, None], 1), (102, [float("nan")] * 6, 1), (-5, [float("inf")] * 6, 1), (None, [0.5] * 6, 1)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, label int")
    made = integer_vectors(df, "v", scale=64, parts=3)
    books = train_codebooks(made, "vec_id", "v", parts=3, entries=4, rounds=5)

    x = np.array([[math.floor(64 * c) for c in v] for v in [*vectors, [0.5] * 6]]).reshape(-1, 3, 2)
    own = x[:4].swapaxes(0, 1).copy()
    for _ in range(6):
        distance = ((x[:, :, None] - own) ** 2).sum(axis=-1)
        nearest = distance.argmin(axis=-1)
        final = own.copy()
        for p in range(3):
            for k in range(4):
                if (nearest[:, p] == k).any():
                    own[p, k] = x[nearest[:, p] == k, p].sum(axis=0) // (nearest[:, p] == k).sum()
    assert (books.entries == final).all()
    got = {r.vec_id: r for r in encode_vectors(made, "v", books).collect()}
    assert set(got) == {*range(80), None}
    for i, vec_id in enumerate([*range(80), None]):
        assert list(got[vec_id].code) == nearest[i].tolist()
        assert got[vec_id].error == distance.min(axis=-1)[i].sum()


def test_vector_codes_of_unequal_lengths_and_of_nothing(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, [])]
    made = integer_vectors(spark.createDataFrame(rows, "id long, v array<float>"), "v", scale=1, parts=2)
    assert {r.id: r.v for r in made.collect()} == {1: [1, 2, 3, 0], 2: [1, 0, 0, 0], 3: [0, 0, 0, 0]}
    empty = made.limit(0)
    assert train_codebooks(empty, "id", "v") is None
    assert encode_vectors(empty, "v", Codebooks(np.zeros((2, 1, 2), np.int64))).count() == 0


def tokens(text):
    low = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    return [*re.findall(rb"[^\x20\x09-\x0D]+", low), None]


def kneser_ney(training, texts, order):
    """Log10 probabilities by the textbook formulas, with discounts of 0.5, 1 and 1.5."""
    discount = [0, 0.5, 1, 1.5]
    levels = {order: Counter()}
    for text in training:
        row = ["begin"] * (order - 1) + tokens(text)
        levels[order].update(tuple(row[i : i + order]) for i in range(len(row) - order + 1))
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    scores = []
    for text in texts:
        row, total = ["begin"] * (order - 1) + tokens(text), 0.0
        for i in range(order - 1, len(row)):
            p = 1 / (len(levels[1]) + 1)
            for k in range(1, order + 1):
                gram = tuple(row[i - k + 1 : i + 1])
                after = [n for g, n in levels[k].items() if g[:-1] == gram[:-1]]
                if after:
                    n = levels[k][gram]
                    p = (n - discount[min(n, 3)] + sum(discount[min(m, 3)] for m in after) * p) / sum(after)
            total += math.log10(p)
        scores.append(total)
    return scores
