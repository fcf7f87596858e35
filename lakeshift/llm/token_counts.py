"""Token counts of text columns, without keeping the tokens.

Texts are cut at every place that no token can span, and each different part
is tokenized once: common words make up most of a corpus. Parts go to the
tokenizer joined into batches of equal size; which tokens belong to which part
follows from the tokens' lengths in bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeshift.llm.tokenizers import json_tokenizer, safe_parts, vocabulary_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Characters that are handled, or given to the tokenizer, in one batch.
BATCH_CHARS = 500_000
#: Different parts whose counts are remembered, about 100 bytes each.
KNOWN_PARTS = 400_000

_CUTS = re.compile(r"(?<=\S)(?=[ \n])")
#: A part that can stand between others of its kind without changing their tokens.
_JOINABLE = re.compile(r"[ \n].*\S", re.DOTALL)


class PartCounter:
    """Counts the tokens of text parts by a byte-level tokenizer, and remembers them."""

    def __init__(self, definition: bytes):
        self.tokenizer = json_tokenizer(definition)
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.token_bytes = np.zeros(max([*sizes, *added]) + 1, np.int64)
        for i, size in (sizes | added).items():  # a byte-level token has one character per byte
            self.token_bytes[i] = size
        self.known: dict[str, int] = {}

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its parts."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        new = sorted({part for parts in texts for part in parts} - self.known.keys())
        alone = [part for part in new if not _JOINABLE.fullmatch(part)]
        for part, tokens in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self.known[part] = len(tokens)
        self._count_joined([part for part in new if part not in self.known])
        return [sum(map(self.known.__getitem__, parts)) for parts in texts]

    def _count_joined(self, parts: list[str]) -> None:
        if parts:
            tokens = self.tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0]
            token_ends = np.cumsum(self.token_bytes[tokens.ids])
            part_ends = np.cumsum([len(part.encode()) for part in parts])
            counts = np.diff(np.searchsorted(token_ends, part_ends, side="right"), prepend=0)
            self.known.update(zip(parts, counts.tolist(), strict=True))


@lru_cache(maxsize=2)
def part_counter(definition: bytes) -> PartCounter:
    """The counter of a Python worker, shared by its tasks."""
    return PartCounter(definition)


def balanced_batches(texts: Iterator[str], batch_chars: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Batches of about equal size: for each, the rows and their parts. A long text spreads over several."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for stretch in safe_parts(text):
            rows.append(row)
            parts.append(_CUTS.split(stretch))
            size += len(stretch)
            if size >= batch_chars:
                yield rows, parts
                rows, parts, size = [], [], 0
    yield rows, parts


def token_counter(definition: bytes):
    """A column function from text to its number of tokens (null and empty text: 0)."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = part_counter(definition)
        for texts in batches:
            counts = [0] * len(texts)
            for rows, parts in balanced_batches(text.as_py() or "" for text in texts):
                for row, n in zip(rows, counter.count(parts), strict=True):
                    counts[row] += n
            yield pa.array(counts, pa.int64())

    return F.arrow_udf(count, LongType())


def count_tokens(docs: DataFrame, definition: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    ``definition`` is the content of a byte-level ``tokenizer.json`` that
    splits words as :data:`lakeshift.llm.tokenizers.SPLIT_PATTERN` does. No
    begin, end or other tokens are added. Strings of special tokens inside a
    text count as those tokens. A column named ``into`` is replaced.
    """
    return docs.withColumn(into, token_counter(definition)(docs[text]))


def document_token_counts(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens, and whether they exceed a model's context of ``limit``."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_bytes(TOKENIZER_FILE, tokenizer_dir))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
