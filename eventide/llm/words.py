"""Words, shingles and their 64-bit hashes for whole Arrow batches of text.

A text's bytes are hashed in one vectorised pass, without a Python object per
word.  Texts are handled whole; the work is cut into slices of a few megabytes
to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE = 0xD6E8FEB86659FD93

_bytes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
#: All but ASCII letters and the bytes of other alphabets: words without punctuation.
NOT_LETTERS = ~(((LOWER >= 97) & (LOWER <= 122)) | (_bytes >= 128))
#: All but ASCII letters and digits and the bytes of other alphabets.
NOT_WORDS = NOT_LETTERS & ~((_bytes >= 48) & (_bytes <= 57))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, _PIECE + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches again, in slices of at most ``limit`` bytes of ``column`` or one row."""
    for batch in batches:
        if batch.num_rows:
            offsets, _ = text_bytes(batch.column(column))
            yield from cut(batch, offsets, limit)


def cut(batch: pa.RecordBatch, offsets: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of one row, or of more whose ``offsets`` span at most ``limit``."""
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and UTF-8 bytes of a text column; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return offsets - offsets[0], np.zeros(0, dtype=np.uint8)
    return offsets - offsets[0], np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]


def word_spans(offsets: np.ndarray, data: np.ndarray,
               separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    gaps = np.append(separators[data], True)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.append(True, gaps[:-1]) | edge
    return (np.flatnonzero(~gaps & before),
            np.flatnonzero(~gaps[:-1] & (gaps | edge)[1:]) + 1)


def word_hashes(offsets: np.ndarray, data: np.ndarray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, lower-cased in A-Z, and each text's bounds among the words."""
    starts, stops = word_spans(offsets, data, separators)
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = max(int(np.searchsorted(stops, first + _PIECE, side="right")), done + 1)
        last = stops[upto - 1]
        n = int(last - first)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[first:last]] * _powers_of(_BASE, n)[:n], out=sums[1:])
        at = starts[done:upto] - first
        hashes[done:upto] = ((sums[stops[done:upto] - first] - sums[at])
                             * _powers_of(_BASE_INVERSE, n + 1)[at])
        done = upto
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words, repeats included, and each text's bounds.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(bounds)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(many)))
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], many)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    total = padded[at]
    room = np.repeat(counts, many)
    short = room < size
    for k in range(1, size):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (room <= k), np.uint64(0), word)
        total = total + word * np.uint64(pow(_SHINGLE, k, 1 << 64))
    return mix(total), out
