"""Stretches of a text that repeat themselves: find them, and keep one copy of each.

A run is a stretch of words that repeats with some period, at least twice over,
and that no neighbouring word extends. Words are taken in as they come. Each
completed block of a power of two words becomes a catcher: later words are
compared with it while they are between about two and four block lengths away,
so that two catchers of each length are alive at any word. A match is a square
in the making; neighbouring matches at one distance merge into a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lakeshift.llm.words import WHITE_SPACE, Words, chunks, find_words, mix, text_bytes, word_codes

#: Runs of fewer words are left alone.
LEAST_WORDS = 12
#: Words that are taken in at once.
APPEND_WORDS = 1 << 15

RUN = StructType().add("start", "long").add("length", "long").add("period", "long")
REPEATS = StructType().add("runs", ArrayType(RUN)).add("text", "string")
_ARROW_RUN = to_arrow_type(RUN)
_ARROW = to_arrow_type(REPEATS)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs by their first word, one past their last word, and period."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class SquareCatcher:
    """Finds the runs among words that are appended piece by piece.

    ``capacity`` bounds the number of words, ``longest`` the length of a run.
    ``windows[k][i]`` is a hash of the 2**k words from word i on.
    """

    def __init__(self, capacity: int, longest: int):
        levels = max(1, (longest // 2 + 1).bit_length() - 1)
        self.windows = [np.zeros(capacity, np.uint64) for _ in range(levels)]
        self.matches: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(levels)]
        self.seen = 0

    def append(self, codes: np.ndarray) -> None:
        """Take in the next words and compare every new suffix with the live catchers."""
        before, self.seen = self.seen, self.seen + len(codes)
        self.windows[0][before : self.seen] = codes
        for level, windows in enumerate(self.windows):
            size = 1 << level
            begin, end = max(0, before - size + 1), self.seen - size + 1
            if begin >= end:
                return
            if level:
                half, shorter = size // 2, self.windows[level - 1]
                both = shorter[begin:end] * _STEP ^ shorter[begin + half : end + half]
                windows[begin:end] = both ^ (both >> np.uint64(31))
            nearest = 2 * size - 1  # shorter periods are left to smaller blocks
            suffix = np.arange(max(begin, nearest), end)
            newest = (suffix - nearest) >> level << level
            for catcher in (newest, newest - size):
                same = np.flatnonzero(windows[catcher] == windows[suffix])
                same = same[catcher[same] >= 0]
                if len(same):
                    self.matches[level].append((catcher[same], suffix[same] - catcher[same]))

    def runs(self, least: int = LEAST_WORDS) -> Runs:
        """All runs of ``least`` words or more so far, by start and period."""
        found = []
        for level, matches in enumerate(self.matches):
            if matches:
                block, period = (np.concatenate(part) for part in zip(*matches, strict=True))
                start, end, period = self._merge(level, block, period)
                whole = end - start >= np.maximum(least, 2 * period)
                found.append(np.stack([start[whole], end[whole], period[whole]]))
        start, end, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        order = np.lexsort([period, end, start])
        start, end, period = start[order], end[order], period[order]
        # a multiple of a run's period gives the same stretch again
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        start, end, period = start[new], end[new], period[new]
        order = np.lexsort([period, start])
        return Runs(start[order], end[order], period[order])

    def _merge(self, level: int, block: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
        """Join matches of neighbouring blocks at one distance, then extend both ends word by word, in halving steps."""
        size = 1 << level
        order = np.lexsort([block, period])
        block, period = block[order], period[order]
        first = np.ones(len(block), bool)
        first[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + size)
        last = np.roll(first, -1)
        start, end, period = block[first], block[last] + size, period[first]
        for lower in reversed(range(level)):
            step, windows = 1 << lower, self.windows[lower]
            back = np.maximum(start - step, 0)
            start = np.where((start >= step) & (windows[back] == windows[back + period]), start - step, start)
            room = end + period + step <= self.seen
            at = np.where(room, end, 0)
            end = np.where(room & (windows[at] == windows[at + period]), end + step, end)
        return start, end + period, period


def words_in_case(column: pa.Array) -> tuple[np.ndarray, Words]:
    """The column's bytes and its words between white space; A and a differ."""
    text, offsets = text_bytes(column)
    words = find_words(text, offsets, WHITE_SPACE)
    words.code = word_codes(text, words.start, words.end)
    return text, words


def find_runs(words: Words, least: int = LEAST_WORDS) -> Runs:
    """The runs of all rows; no run crosses from one row into the next."""
    codes = mix(words.code ^ (words.row.astype(np.uint64) * _STEP))  # words of different rows never match
    catcher = SquareCatcher(len(codes), int(np.diff(words.first).max(initial=0)))
    for i in range(0, len(codes), APPEND_WORDS):
        catcher.append(codes[i : i + APPEND_WORDS])
    return catcher.runs(least)


def collapse(text: np.ndarray, words: Words, runs: Runs) -> pa.Array:
    """Each row's words without those that a run repeats, with one space between them."""
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.end, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    spaced = np.flatnonzero(row[:-1] == row[1:])  # a word before another one of its row is followed by white space
    text = np.append(text, np.uint8(0))
    text[end[spaced]] = 0x20
    stop = end.copy()
    stop[spaced] += 1
    edges = np.zeros(len(text) + 1, np.int8)
    edges[start] += 1
    edges[stop] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    size = np.bincount(row, stop - start, len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(text[keep])])


def _repeats(texts: pa.Array, least: int) -> pa.Array:
    text, words = words_in_case(texts)
    runs = find_runs(words, least)
    row = words.row[runs.start]
    values = [runs.start - words.first[row], runs.end - runs.start, runs.period]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], fields=list(_ARROW_RUN)),
    )
    return pa.StructArray.from_arrays([lists.cast(_ARROW.field("runs").type), collapse(text, words, runs)], fields=list(_ARROW))


def _finder(least: int):
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_repeats(texts.slice(a, b - a), least) for a, b in chunks(texts)]
            yield pa.concat_arrays([pa.array([], _ARROW), *parts])

    return F.arrow_udf(find, REPEATS)


def find_repeats(docs: DataFrame, text: str = "text", into: str = "repeats", least: int = LEAST_WORDS) -> DataFrame:
    """Add the runs of each text, and the text without what they repeat.

    The new column (one of that name is replaced) holds ``runs``, each with
    the number of its first word, its words and its smallest period, in order
    of start and period, and ``text``: the words that are left when each run
    keeps its first period only, joined by single spaces. Null and empty texts
    have no runs and an empty text. Copies of a text get equal results.

    A text is held whole by one task, with about 8 bytes for each word and each
    doubling of its length.
    """
    return docs.withColumn(into, _finder(least)(docs[text]))


def run_digests(found: DataFrame, key: str = "doc_id", repeats: str = "repeats") -> DataFrame:
    """Per row: the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first is shown, then the one of
    the smaller period; without runs its columns are null.
    """
    runs = F.col(repeats)["runs"]
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    found = found.select(key, repeats, longest.alias("longest")).select(
        key, repeats, F.col("longest.length").alias("length"), (-F.col("longest")["col2"]).alias("start"), (-F.col("longest")["col3"]).alias("period")
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        key,
        F.size(runs).cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.floor(F.col("length") * 1000 / F.col("period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col(repeats)["text"], 256).alias("collapsed_sha256"),
    )
