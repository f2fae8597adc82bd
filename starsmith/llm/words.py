"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and tab to carriage return; A-Z count
as a-z.  A word's hash is a polynomial over its bytes, read off one running sum
over the whole buffer, so no Python object is made for a word.  Buffers are
worked through in blocks cut at white space, which bounds memory for texts of
any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_CODE = mix(_LOWER + 1)
_STEP = 0x9E3779B97F4A7C15
_WEIGHT = mix(np.arange(1, 65)) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2**64, n of each at least."""
    if n <= BLOCK * 2:
        n = BLOCK * 2
        if n in _powers:
            return _powers[n]
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if n == BLOCK * 2:
        _powers[n] = tuple(tables)
    return tuple(tables)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column in one array, and where each text starts; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of about BLOCK bytes that end after white space or at the end."""
    lo = 0
    while lo < len(data):
        hi = lo + BLOCK
        if hi < len(data):
            back = np.flatnonzero(_SPACE[data[hi - 4096:hi]])
            if len(back):
                hi += int(back[-1]) + 1 - 4096
            while not len(back) and hi < len(data):  # a word longer than the look-back
                back = np.flatnonzero(_SPACE[data[hi:hi + BLOCK]])
                hi += int(back[0]) + 1 if len(back) else BLOCK
        hi = min(hi, len(data))
        yield lo, hi
        lo = hi


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash and first byte, in order, and the index of each text's first word."""
    hashes, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data):
        part = data[lo:hi]
        word = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[0] = edge[-1] = True
        edge[bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, hi, "right")] - lo] = True
        edge[1:-1] |= word[1:] != word[:-1]
        starts = np.flatnonzero(word & edge[:-1])
        ends = np.flatnonzero(word & edge[1:]) + 1
        powers, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODE[part] * powers[:len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        at.append(starts + lo)
    starts = np.concatenate(at)
    return np.concatenate(hashes), starts, np.searchsorted(starts, bounds)


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, by its first word."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out += words[j:j + n] * _WEIGHT[j]
    return mix(out)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    data, bounds = flat_texts(column)
    words, _, first = hash_words(data, bounds)
    runs = hash_runs(words, width)
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= width:
            yield np.unique(runs[lo:hi - width + 1])
        elif hi > lo:
            yield hash_runs(words[lo:hi], int(hi - lo)) ^ np.uint64(hi - lo)
        else:
            yield runs[:0]


def text_slices(batch: pa.RecordBatch, text: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` text bytes, one row at least."""
    size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(size, (size[lo - 1] if lo else 0) + limit, "right")))
        yield batch.slice(lo, hi - lo)
        lo = hi
