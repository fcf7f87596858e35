"""Benchmark passages in training documents: find them, cut them out or drop the documents.

Benchmark items and documents are split into alphanumeric words, with A-Z as
a-z. A window is ``width`` consecutive words of an item; an item of fewer
words is one window. The hashes of all windows travel to the executors, where
every window of every document is looked up and each match is confirmed word
by word.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeshift.llm.words import NOT_ALPHANUMERIC, Words, chunks, window_codes, words_of

WIDTH = 10
#: Benchmark text that is held in memory at once; a larger benchmark takes several passes.
PASS_BYTES = 4_000_000

_SPANS = ArrayType(StructType().add("begin", "integer").add("end", "integer"))
PASSAGES = StructType().add("n_words", "long").add("words", _SPANS).add("bytes", _SPANS).add("items", ArrayType(StringType()))
_ARROW = to_arrow_type(PASSAGES)


class WindowIndex:
    """The windows of benchmark items: by width, sorted hashes; by hash, the words and their items."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        words = words_of(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        counts = np.diff(words.first)
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        self.codes: dict[int, np.ndarray] = {}
        for n in {min(width, int(count)) for count in counts if count}:
            codes, at = window_codes(words, n)
            wanted = (counts[words.row[at]] == n) | (n == width)
            for i in at[wanted]:
                item = items[words.row[i]][0]
                self.windows[n][_window(words, i, n)] |= set() if item is None else {item}
            self.codes[n] = np.unique(codes[wanted])
        self.windows = {n: dict(found) for n, found in self.windows.items()}

    def matches(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """Confirmed windows in ``words``: first word, number of words, items."""
        for n, known in self.codes.items():
            codes, at = window_codes(words, n)
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            for i in at[known[place] == codes]:
                if (found := self.windows[n].get(_window(words, i, n))) is not None:
                    yield int(i), n, found


def _window(words: Words, first: int, n: int) -> bytes:
    return b" ".join(words.word(i) for i in range(first, first + n))


def _spans(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of each run of true values."""
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _find(texts: pa.Array, earlier: pa.Array, index: WindowIndex) -> pa.Array:
    words = words_of(texts, NOT_ALPHANUMERIC)
    change = np.zeros(len(words.code) + 1, np.int32)
    items: dict[int, set[str]] = defaultdict(set)
    for row, before in enumerate(earlier):
        if before.is_valid:
            items[row].update(before["items"].as_py())
            for span in before["words"].as_py():
                change[words.first[row] + span["begin"]] += 1
                change[words.first[row] + span["end"]] -= 1
    for i, n, found in index.matches(words):
        change[i] += 1
        change[i + n] -= 1
        items[int(words.row[i])] |= found
    hit = np.cumsum(change[:-1]) > 0
    results = [{"n_words": n, "words": [], "bytes": [], "items": []} for n in np.diff(words.first).tolist()]
    for row in np.unique(words.row[hit]).tolist():
        first, offset = words.first[row], words.offset[row]
        begin, end = _spans(hit[first : words.first[row + 1]])
        text_begin, text_end = words.start[first + begin] - offset, words.end[first + end - 1] - offset
        results[row] |= {
            "words": _pairs(begin, end),
            "bytes": _pairs(text_begin, text_end),
            "items": sorted(items[row]),
        }
    return pa.array(results, _ARROW)


def _pairs(begin: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    return [{"begin": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)]


def _finder(index: WindowIndex):
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            parts = [_find(texts.slice(a, b - a), earlier.slice(a, b - a), index) for a, b in chunks(texts)]
            yield pa.concat_arrays([pa.array([], _ARROW), *parts])

    return F.arrow_udf(find, PASSAGES)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WIDTH,
    text: str = "text",
    into: str = "passages",
    item_id: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add where each document repeats benchmark windows.

    The new column (one of that name is replaced) holds ``n_words`` of the
    document, the hit stretches as ``words`` (word numbers) and ``bytes``
    (UTF-8 offsets), end excluded, and the sorted ids of the ``items`` with an
    occurring window. Null and empty texts have no words. Items without text
    have no windows; windows of an item without id count, but name no item.

    The benchmark is read in passes of about ``pass_bytes``, so its size is
    not limited by memory.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / pass_bytes))
    share = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    docs = docs.withColumn(into, F.lit(None).cast(PASSAGES))
    for i in range(passes):
        if i:
            docs = docs.checkpoint()
        index = WindowIndex([(row.id, row.text) for row in items.where(share == i).collect()], width)
        docs = docs.withColumn(into, _finder(index)(docs[text], F.col(f"`{into}`")))
    return docs


def _cutter():
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, stretches in zip(texts, spans, strict=True):
            whole, done, parts = (text.as_py() or "").encode(), 0, []
            for stretch in stretches.as_py() or []:
                parts.append(whole[done : stretch["begin"]])
                done = stretch["end"]
            kept.append(b"\n".join([*parts, whole[done:]]).decode() if text.is_valid else None)
        return pa.array(kept, pa.string())

    return F.arrow_udf(cut, "string")


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, **options) -> DataFrame:
    """Drop the documents that repeat benchmark windows, or cut only the repeated stretches.

    A cut stretch leaves a line break. Columns stay as they are otherwise.
    ``options`` go to :func:`find_passages`.
    """
    text, into = options.get("text", "text"), "_".join([*docs.columns, "passages"])  # a name that no column has
    found = find_passages(docs, benchmark, into=into, **options)
    if whole_documents:
        return found.where(F.size(F.col(f"`{into}`")["words"]) == 0).drop(into)
    spans = F.col(f"`{into}`")
    cut = F.when(F.size(spans["words"]) > 0, _cutter()(F.col(text), spans["bytes"])).otherwise(F.col(text))
    return found.withColumn(text, cut).drop(into)


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and the items they come from.

    ``items_sha256`` is the SHA-256, in lower-case hex, of the sorted ids joined by commas.
    """
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{table_dir}/benchmark.parquet")).select("doc_id", "passages.*")
    n_hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
