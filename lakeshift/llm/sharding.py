"""Reproducible shuffles of a corpus into shards.

A Feistel network permutes the global row numbers. Its domain is the next
power of four; a number that lands beyond the last row is permuted again until
it lands inside. Any row's shard and slot can so be computed from its number
alone, and back, without a table of the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeshift.llm.numbering import number_rows
from lakeshift.llm.words import mix

SHARDS = 40
SEED = 2024
TURNS = 6


def permute(numbers: np.ndarray, n_rows: int, seed: int = SEED) -> np.ndarray:
    """Where a shuffle of ``n_rows`` rows puts the rows with these numbers."""
    half = np.uint64(max(1, ((n_rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(TURNS, dtype=np.uint64) + np.uint64(seed % 2**64))
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = places[walking] >> half, places[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        places[walking] = (left << half) | right
        walking = walking[places[walking] >= n_rows]
    return places.astype(np.int64)


def shard_and_slot(number: int, n_rows: int, shards: int = SHARDS, seed: int = SEED) -> tuple[int, int]:
    """The shard of a row, and its place there."""
    place = int(permute(np.array([number]), n_rows, seed)[0])
    return place % shards, place // shards


def _permuter(n_rows: int, seed: int):
    def permuted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            yield pa.array(permute(numbers.to_numpy(), n_rows, seed))

    return F.arrow_udf(permuted, LongType())


def assign_shards(numbered: DataFrame, n_rows: int, shards: int = SHARDS, seed: int = SEED, number: str = "row_number") -> DataFrame:
    """Add ``shard`` and ``slot`` to rows numbered from 0 to ``n_rows`` - 1.

    Shards differ by one row at most, and their slots have no gaps. Columns of
    these names are replaced.
    """
    place = "_".join([*numbered.columns, "place"])  # a name that no column has
    placed = numbered.withColumn(place, _permuter(n_rows, seed)(F.col(number)))
    return placed.withColumns(
        {"shard": (F.col(f"`{place}`") % shards).cast("int"), "slot": F.floor(F.col(f"`{place}`") / shards)}
    ).drop(place)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard; its files, by name, hold its rows in the order of their slots."""
    dealt = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts.

    ``size`` is the UTF-8 length plus 16 bytes for the record; a null text has
    no bytes. The shuffle depends on the set of ids and nothing else, so the
    same documents always get the same shards; ``grown_shard`` stays empty,
    because a shuffle into more shards moves most rows.
    """
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    numbered = number_rows(docs, F.col("doc_id"), F.col("text_crc32"), F.col("size"))
    assigned = assign_shards(numbered, numbered.count())
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
