"""Whole batches of texts as NumPy arrays of UTF-8 bytes: words, shingles and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[int, np.ndarray] = {}


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``size`` bytes; a longer text is a run of its own.

    Yields ``(row, data, offsets)``: text ``row + i`` is ``data[offsets[i]:offsets[i + 1]]``.
    Nulls are empty.
    """
    kind = pa.large_binary()
    texts = pc.fill_null(texts.cast(pa.large_string() if pa.types.is_string(texts.type) else texts.type).cast(kind), b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h ^= h >> np.uint64(29)
    h *= BASE
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    found = _POWERS.get(int(base))
    if found is None or len(found) < n:
        found = np.full(max(n, CHUNK + 1), base, dtype=np.uint64)
        found[0] = 1
        found = np.cumprod(found, dtype=np.uint64)
        if n <= 4 * CHUNK:
            _POWERS[int(base)] = found
    return found[:n]


def rolling(data: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Prefix sums with which ``span_hash`` gives the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(len(data), base), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Equal for equal spans wherever they stand: ``(sum over the span) / base**start``."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * powers(len(sums), inverse)[starts])


def run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """``span_hash`` of all spans of ``size`` bytes, in the order of their starts."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    found = sums[size:] - sums[:-size]
    found *= powers(len(sums), inverse)[: len(found)]
    return mixed(found)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space: each one's text, its hash and its length in bytes."""
    empty = np.zeros(0, np.int64)
    if not len(data):
        return empty, empty.astype(np.uint64), empty
    inside = data > 32
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.concatenate([inside[1:], [False]])
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    return text, span_hash(rolling(data), starts, ends), ends - starts


def shingles(text: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text; a shorter text is one run of all its words."""
    n = len(word)
    if not n:
        return text, word
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    lengths = np.diff(np.concatenate([begins, [n]]))
    short = begins[lengths < size]
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    owner = np.concatenate([text, np.full(size, -1)])
    total = np.zeros(n, np.uint64)
    for k in range(size):
        same = owner[k : k + n] == text
        total = total * BASE + np.where(same, padded[k : k + n], np.uint64(0))
    whole = owner[size - 1 : size - 1 + n] == text
    whole[short] = True
    return text[whole], mixed(total[whole])
