"""Words and word hashes of whole text columns, computed on Arrow buffers.

A column's UTF-8 bytes are handled as one numpy array, so the cost is per
byte, not per Python call. Words are maximal runs of bytes outside a set of
ASCII separators; bytes of non-ASCII characters always belong to words.
A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of alphanumeric words: every ASCII character but digits and letters.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

#: Text bytes handled at once; about 40 times as much memory is in use meanwhile.
CHUNK_BYTES = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: For a word's last eight bytes or fewer: keeps the bytes that belong to it.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``text[start:end]``, eight bytes at a time."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, np.uint64, padded, strides=(1,))
    code = mix((end - start).astype(np.uint64))
    going, at, left = np.arange(len(start)), start, end - start
    while len(going):
        code[going] = mix(code[going] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        going, at, left = going[more], at[more] + 8, left[more] - 8
    return code


@dataclass
class Words:
    """The words of a run of texts.

    ``text`` holds the lower-cased bytes; word i is ``text[start[i]:end[i]]``,
    has the 64-bit hash ``code[i]`` and belongs to row ``row[i]``; ``first``
    has, for each row and one past the last, the index of its first word, and
    ``offset`` the place in ``text`` where the row begins.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    row: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def word(self, i: int) -> bytes:
        return self.text[self.start[i] : self.end[i]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its row offsets; null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(text: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Split rows into words and hash each word."""
    text = LOWER[text]
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(separators, np.uint8)] = False
    inside = np.zeros(len(text) + 1, bool)
    inside[:-1] = is_word[text]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[row_starts] = inside[row_starts]
    ends = inside[:-1] & ~inside[1:]
    row_ends = row_starts[1:] - 1
    ends[row_ends] = inside[row_ends]
    start = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    code = word_codes(text, start, end)
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(text, start, end, code, row, first, offsets)


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``chunk_bytes`` of text each; one row at least."""
    sizes = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(column):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + chunk_bytes, side="right")))
        yield begin, end
        begin = end


def words_of(column: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """The words of one column slice."""
    return find_words(*text_bytes(column), separators)


def window_codes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` consecutive words of a row.

    Returns the hashes and the index of each window's first word.
    """
    n = len(words.code) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    code = np.full(len(at), width, np.uint64)
    for i in range(width):
        code = (code ^ words.code[i:][at]) * _STEP
        code ^= code >> np.uint64(29)
    return mix(code), at
