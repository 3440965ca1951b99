"""Vectorised word and shingle hashing over Arrow text columns.

Executor-side helpers: a whole Arrow column is read as one flat UTF-8 buffer and
cut into blocks of a few megabytes, so memory stays bounded whatever the batch
holds; only one text longer than a block makes a larger block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_LONG_WORD = 1 << 12

#: Word separators: space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = mix(np.arange(1001, 1001 + _LONG_WORD, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_WORD_PLACE = mix(np.arange(9001, 9033, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, bytes, offsets)`` blocks of about ``limit`` bytes.

    ``offsets`` has one entry more than the block has rows and starts at 0.  A
    NULL text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the index of each row's first word (one entry more than rows)."""
    space = SPACES[data]
    first = ~space
    first[1:] &= space[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = ~space[rows]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, offsets)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Row and text, with A-Z in lower case, of every run of letters and characters beyond ASCII."""
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    letters = _LOWER[data[inside]]
    ends = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return np.searchsorted(offsets, starts, "right") - 1, runs.dictionary_encode()


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of a block, and the index of each row's first word.

    Words are maximal runs of bytes outside ``SPACES``; ``lower`` folds A-Z first.
    """
    starts, rows = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    gaps = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    codes = _BYTE_CODES[_LOWER[data[starts[0] :]] if lower else data[starts[0] :]]
    codes *= _PLACE[np.minimum(place, _LONG_WORD - 1)]
    codes[SPACES[data[starts[0] :]]] = 0
    hashes = mix(np.add.reduceat(codes, starts - starts[0]))
    for i in np.flatnonzero(gaps >= _LONG_WORD):
        word = data[starts[i] : starts[i] + gaps[i]]
        word = word[~SPACES[word]]
        if len(word) >= _LONG_WORD:
            raw = (_LOWER[word] if lower else word).tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little")
    return hashes, rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's ``width``-word shingles.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    words, rows = hash_words(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width if len(runs) else 0):
        runs += words[k : k + len(runs)] * _WORD_PLACE[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            short = (words[a:b] * _WORD_PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
