"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes that a 256-entry class table accepts. Each word's
64-bit hash is a polynomial over its bytes, taken from one prefix sum per block of
documents, so no word ever becomes a Python string. Hashes depend only on the
word's bytes: they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK_BYTES = 1 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: One random number per byte value; the folded table gives A-Z the numbers of a-z.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20260302)).integers(0, 1 << 64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2^64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = np.multiply.accumulate(known, out=known)
    return _powers[int(base)][:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive items, by prefix sums."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, n), out=total[1:])
    return (total[width:] - total[:-width]) * powers(INVERSE, n)[: n - width + 1]


class Words(NamedTuple):
    """The words of rows ``first`` to ``last - 1`` of a batch."""

    first: int
    last: int
    bounds: np.ndarray  #: row i has words bounds[i - first] to bounds[i - first + 1] - 1
    hashes: np.ndarray
    data: np.ndarray  #: the rows' bytes
    starts: np.ndarray  #: first byte of each word in data
    ends: np.ndarray
    offsets: np.ndarray  #: first byte of each row in data, and the end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and bytes of a string or binary array; a null is empty."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint8)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of every span; long data are taken piece by piece, so memory stays bounded."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right")))
        low, high = starts[i], ends[j - 1]
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * powers(BASE, high - low), out=total[1:])
        s = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[s]) * powers(INVERSE, high - low)[s]
        i = j
    return mix(out)


def word_counts(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """Number of words of every text; a null has none."""
    at, data = text_buffers(texts)
    counts, i = np.zeros(len(texts), np.int64), 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, side="right")) - 1)
        inside = ~separators[data[at[i] : at[j]]]
        first, edges = inside.copy(), at[i:j][at[i:j] < at[j]] - at[i]
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        counts[i:j] = np.diff(np.searchsorted(np.flatnonzero(first), at[i : j + 1] - at[i]))
        i = j
    return counts


def word_blocks(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = WHITE_SPACE,
                block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column, in blocks of whole rows of about ``block_bytes``.

    ``separators`` says which bytes stand between words (default: ASCII white
    space). With ``fold_case`` words that differ only in A-Z against a-z hash
    alike. Null and empty texts have no words; a longer text is a block of its own.
    """
    at, everything = text_buffers(texts)
    values, i = FOLDED_VALUES if fold_case else BYTE_VALUES, 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, side="right")) - 1)
        data, offsets = everything[at[i] : at[j]], at[i : j + 1] - at[i]
        inside = ~separators[data]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        final = inside.copy()
        final[:-1] &= ~inside[1:]
        edges = offsets[1:][offsets[1:] > 0] - 1
        final[edges] = inside[edges]
        starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
        yield Words(i, j, np.searchsorted(starts, offsets), _hash_spans(data, starts, ends, values),
                    data, starts, ends, offsets)
        i = j


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, pa.Table]]:
    """Rows with equal values in the first column, from batches sorted by it."""
    held, current = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[low] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            current = keys[low]
    if held:
        yield current, pa.Table.from_batches(held)
