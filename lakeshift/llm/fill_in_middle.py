"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, which are written
in another order with a marker before each. Cuts fall between units only: a
run of the letters A-Z and a-z, or any other single character. The places where
units end are kept as a compressed set of integers, which finds the end of the
n-th unit without going through the text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

#: Places per container of a boundary set.
CONTAINER = 1 << 16
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_ONES = np.array([c.bit_count() for c in range(256)], np.uint8)

CUTS = StructType().add("n_units", "long").add("first", "long").add("second", "long")


class ArrayContainer(NamedTuple):
    """The places themselves, for few of them."""

    places: np.ndarray

    def select(self, k: int) -> int:
        return int(self.places[k])


class BitmapContainer(NamedTuple):
    """One bit per place, and how many are set up to each byte."""

    bits: np.ndarray
    up_to: np.ndarray

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.up_to, k, side="right"))
        before = int(self.up_to[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[k - before])


class RunContainer(NamedTuple):
    """Starts of runs of neighbouring places, and how many places there are up to each run's end."""

    starts: np.ndarray
    up_to: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.up_to, k, side="right"))
        return int(self.starts[run]) + k - (int(self.up_to[run - 1]) if run else 0)


def container(is_member: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the places that are true."""
    edges = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    count = int((ends - starts).sum())
    if 4 * len(starts) <= min(2 * count, CONTAINER // 8):
        return RunContainer(starts.astype(np.uint16), np.cumsum(ends - starts))
    if 2 * count <= CONTAINER // 8:
        return ArrayContainer(np.flatnonzero(is_member).astype(np.uint16))
    bits = np.packbits(is_member)
    return BitmapContainer(bits, np.cumsum(_ONES[bits], dtype=np.int64))


class BoundarySet:
    """Places in a text where a unit may end, in containers of 65,536 places each."""

    def __init__(self, is_member: np.ndarray):
        parts = [is_member[i : i + CONTAINER] for i in range(0, len(is_member), CONTAINER)]
        self.containers = [container(part) for part in parts]
        self.up_to = np.cumsum([np.count_nonzero(part) for part in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.up_to[-1]) if len(self.up_to) else 0

    def select(self, k: int) -> int:
        """The k-th smallest place, from 0."""
        i = int(np.searchsorted(self.up_to, k, side="right"))
        before = int(self.up_to[i - 1]) if i else 0
        return i * CONTAINER + self.containers[i].select(k - before)


def unit_ends(text: bytes) -> BoundarySet:
    """The characters, by number, after which a unit of a UTF-8 text ends."""
    data = np.frombuffer(text, np.uint8)
    letter = _LETTER[data[(data & 0xC0) != 0x80]]  # one byte per character tells whether it is a letter
    ends = np.ones(len(letter), bool)
    ends[:-1] = ~(letter[:-1] & letter[1:])
    return BoundarySet(ends)


def cut_text(text: bytes, draw: int, other_draw: int) -> tuple[int, int, int]:
    """The number of units, and the characters before either cut.

    Each draw picks a number of units by its remainder; the smaller number comes first.
    """
    ends = unit_ends(text)
    units = sorted((draw % (len(ends) + 1), other_draw % (len(ends) + 1)))
    first, second = (ends.select(n - 1) + 1 if n else 0 for n in units)
    return len(ends), first, second


def _cutter():
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, draws, others in batches:
            rows = zip(texts.cast(pa.large_binary()), draws.to_pylist(), others.to_pylist(), strict=True)
            cuts = [cut_text(text.as_py() or b"", a, b) for text, a, b in rows]
            columns = np.array(cuts, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(to_arrow_type(CUTS)))

    return F.arrow_udf(cut, CUTS)


def _draw(digest: Column, i: int) -> Column:
    """The i-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    into: str = "rearranged",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Add each text in its rearranged form.

    The new column (one of that name is replaced) holds ``n_units``, the
    ``form``, the rearranged ``text`` and the characters in ``prefix_chars``
    and ``middle_chars``. Forms: ``psm`` puts the suffix after the prefix,
    ``spm`` before it, the middle comes last in both; ``plain`` leaves the text
    as it is, without cuts. Cuts and forms are drawn from the seed and the
    key, so a rerun gives the same; rows with equal keys share their draws,
    null keys too. Texts that are empty, null or contain a marker stay plain;
    null counts as empty.
    """
    cuts = "_".join([*docs.columns, "cuts"])  # a name that no column has
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    whole = F.coalesce(F.col(text), F.lit(""))
    first, second = F.col(f"`{cuts}`.first"), F.col(f"`{cuts}`.second")
    prefix = F.substring(whole, F.lit(1), first.cast("int"))
    middle = F.substring(whole, (first + 1).cast("int"), (second - first).cast("int"))
    suffix = F.substring(whole, (second + 1).cast("int"), F.length(whole))
    form = (
        F.when((whole == "") | whole.rlike(MARKERS) | (_draw(digest, 2) % 100 >= 100 - plain_percent), "plain")
        .when(_draw(digest, 3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    rearranged = (
        F.when(form == "plain", whole)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    cut = docs.withColumn(cuts, _cutter()(F.col(text), _draw(digest, 0), _draw(digest, 1)))
    return cut.withColumn(
        into,
        F.struct(
            F.col(f"`{cuts}`.n_units").alias("n_units"),
            form.alias("form"),
            F.when(form != "plain", first).alias("prefix_chars"),
            F.when(form != "plain", second - first).alias("middle_chars"),
            rearranged.alias("text"),
        ),
    ).drop(cuts)


def restore_text(rearranged: Column, form: Column) -> Column:
    """The original text, from its rearranged text and form alone."""
    parts = F.split(rearranged, MARKERS)
    return (
        F.when(form == "plain", rearranged)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )


def rearranged_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: units, form and cuts, with digests of the rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs).select("doc_id", "rearranged.*")
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
