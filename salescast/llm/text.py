"""Word and word-sequence hashes of Arrow text columns, computed with NumPy over the raw UTF-8 bytes.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15  # odd, so powers are invertible modulo 2**64
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_GRAM_STEP = 0xD1342543DE82EF95
_WORDS_AT_ONCE = 1 << 16
_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)

_powers = {_STEP: np.ones(1, np.uint64), _STEP_BACK: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP)) | np.uint64(1)
    values[_SPACES] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[_SPACES] = False
_FOLDED = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the ``n + 1`` offsets of its rows; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def folded_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column with A-Z as a-z, and the ``n + 1`` word offsets of its rows; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
    data, offsets = utf8_buffer(texts)
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts = np.flatnonzero(begins)
    letters = _FOLDED[data[inside]]
    # Without the white space each word begins where the one before it ends.
    ends = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
    return words, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column and the ``n + 1`` word offsets of its rows.

    ``fold_case`` treats A-Z as a-z. Work arrays hold a bounded number of words at a time.
    """
    data, offsets = utf8_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    values = _VALUES[fold_case]
    for lo in range(0, len(starts), _WORDS_AT_ONCE):
        hi = min(lo + _WORDS_AT_ONCE, len(starts))
        end = starts[hi] if hi < len(starts) else len(data)
        piece = values[data[starts[lo]:end]]
        piece *= _power(_STEP, len(piece))
        at = starts[lo:hi] - starts[lo]
        out[lo:hi] = mix(np.add.reduceat(piece, at) * _power(_STEP_BACK, at[-1] + 1)[at])
    return out, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries of ``words`` (runs may cross rows; the caller cuts them)."""
    count = max(0, len(words) - n + 1)
    total = np.full(count, n, dtype=np.uint64)
    for j in range(n):
        total *= np.uint64(_GRAM_STEP)
        total += words[j:j + count]
    return mix(total)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark long."""
    return values.view(np.int64)


def in_slices(batches, column: str = "text", max_bytes: int = 4 << 20):
    """Cut Arrow batches so that the texts of each piece stay near ``max_bytes`` (one text may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
