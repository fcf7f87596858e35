"""Near-duplicate documents: similarity sketches, banding and exact verification.

Each document's set of word shingles gets a sketch whose coordinates are
filled in rounds: in each round every shingle is thrown into one bin, and an
empty bin keeps the smallest value of the first round that reaches it. Later
rounds go through the bins in order, so every coordinate is filled after at
most twice as many rounds as there are bins (Dahlgaard, Knudsen and Thorup,
"Fast Similarity Sketching"). Bands of coordinates are hashed into buckets;
documents that share a bucket may be linked, and every link is confirmed on
the full shingle sets.

Large groups never turn into all their pairs:

* documents with equal shingle sets are one class, which one of them stands for;
* a document too much of whose set occurs nowhere else cannot be linked;
* the members of a bucket are compared with its most typical member, its leader,
  first; only those that this leaves outside the leader's component are compared
  with all documents that have the same leader, in cells of bounded size, and a
  cell returns no more links than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.words import Words, chunks, mix, window_codes, words_of
from lakeshift.operators.graphs import connected_components

#: Coordinates that make up a band.
BAND_ROWS = 5
#: Chance that a pair at the similarity threshold shares no bucket.
MISSED = 1e-7
#: Ids that may be broadcast: 16 MB.
BROADCAST_IDS = 1_000_000
#: Shingles on either side of a cell in which members of a large group are compared.
CELL_SHINGLES = 500_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row as (row, code), in row order.

    A row of fewer than ``width`` words has its whole sequence as one shingle.
    """
    counts = np.diff(words.first)
    codes, at = window_codes(words, width)
    codes, rows = [codes], [words.row[at]]
    for n in range(1, width):
        short, at = window_codes(words, n)
        whole = counts[words.row[at]] == n
        codes.append(short[whole])
        rows.append(words.row[at][whole])
    codes, rows = np.concatenate(codes), np.concatenate(rows)
    _, once = np.unique(mix(codes + rows.astype(np.uint64) * _GOLDEN), return_index=True)
    once = once[np.argsort(rows[once], kind="stable")]
    return rows[once], codes[once]


def sketch(rows: np.ndarray, codes: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """Similarity sketches, one line of ``bins`` coordinates per row that has codes."""
    lines = np.full(n_rows * bins, _EMPTY)
    rows = rows.astype(np.int64)
    for turn in range(2 * bins):
        value = mix(codes + np.uint64((turn + 1) * int(_GOLDEN) % 2**64))
        place = value % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        cell = rows * bins + np.asarray(place, np.int64)
        free = lines[cell] == _EMPTY
        np.minimum.at(lines, cell[free], value[free])
        open_rows = (lines.reshape(n_rows, bins) == _EMPTY).any(axis=1)
        going = open_rows[rows]
        if not going.any():
            break
        rows, codes = rows[going], codes[going]
    return lines.reshape(n_rows, bins)


def _signatures(width: int, bands: int, band_rows: int):
    """A column function from text to set size, set fingerprint and band buckets."""

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_sign_chunk(texts.slice(a, b - a), width, bands, band_rows) for a, b in chunks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], SIGNATURE)

    return F.arrow_udf(sign, "size long, print_a long, print_b long, buckets array<long>")


SIGNATURE = pa.struct(
    [("size", pa.int64()), ("print_a", pa.int64()), ("print_b", pa.int64()), ("buckets", pa.list_(pa.int64()))]
)


def _sign_chunk(texts: pa.Array, width: int, bands: int, band_rows: int) -> pa.Array:
    n = len(texts)
    rows, codes = shingle_sets(words_of(texts), width)
    size = np.bincount(rows, minlength=n)
    full = np.flatnonzero(size)
    prints = np.zeros((2, n), np.uint64)
    if len(full):
        begin = np.concatenate([[0], np.cumsum(size[full])[:-1]])
        prints[0, full] = np.add.reduceat(mix(codes ^ _GOLDEN), begin)
        prints[1, full] = np.add.reduceat(mix(codes + _GOLDEN), begin)
    lines = sketch(np.searchsorted(full, rows), codes, len(full), bands * band_rows).reshape(-1, bands, band_rows)
    buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), lines.shape[:2]).copy()
    for i in range(band_rows):
        buckets = mix(buckets ^ lines[:, :, i]) + _GOLDEN
    ends = np.concatenate([[0], np.cumsum(np.where(size > 0, bands, 0))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets.reshape(-1).view(np.int64)))
    return pa.StructArray.from_arrays(
        [pa.array(size, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), lists], fields=list(SIGNATURE)
    )


def _shingle_codes(width: int):
    """A column function from text to the codes of its distinct shingles."""

    def codes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int64()))]
            for a, b in chunks(texts):
                rows, codes = shingle_sets(words_of(texts.slice(a, b - a)), width)
                ends = np.searchsorted(rows, np.arange(b - a + 1))
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes.view(np.int64))))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(codes_of, "array<long>")


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether ``shared`` common shingles make two sets similar enough."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _linkable(percent: int) -> Column:
    """Whether sizes and shingles of their own leave room for a link between rows a and b."""
    most = F.least(F.col("a.size") - F.col("a.own"), F.col("b.size") - F.col("b.own"))
    return _similar(most, F.col("a.size"), F.col("b.size"), percent)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("codes").alias("codes_a"))
    b = sets.select(F.col("id").alias("b"), F.col("codes").alias("codes_b"))
    shared = F.size(F.array_intersect("codes_a", "codes_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .where(_similar(shared, F.size("codes_a"), F.size("codes_b"), percent))
        .select("a", "b")
    )


def _in_shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, id, ...) whose bucket holds two documents or more."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(shared.select("bucket"), "bucket", "left_semi")


def link_classes(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar classes.

    ``docs`` has id and text; ``classes`` has id, size and buckets of each
    class's representative. Not every link is returned, but the links returned
    join the same components as all links would.
    """
    members = _in_shared_buckets(classes.select("id", "size", F.explode("buckets").alias("bucket"))).checkpoint()
    wanted = members.select("id").distinct()
    n_wanted = wanted.count()
    wanted = F.broadcast(wanted) if n_wanted <= BROADCAST_IDS else wanted
    sets = docs.join(wanted, "id", "left_semi").select("id", _shingle_codes(width)("text").alias("codes")).checkpoint()

    own = (
        sets.select("id", F.explode("codes").alias("code"))
        .groupBy("code").agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    )
    members = (
        members.join(own, "id", "left").fillna(0, "own")
        .where(_similar(F.col("size") - F.col("own"), F.col("size"), F.lit(0), percent))
    )
    members = _in_shared_buckets(members).checkpoint()

    typical = members.groupBy("bucket").agg(F.min(F.struct("own", "id", "size")).alias("first"))
    near = (
        members.alias("a").join(typical.select("bucket", "first.*").alias("b"), "bucket")
        .where("a.id <> b.id").where(_linkable(percent))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )
    links = _confirmed(near, sets, percent).checkpoint()

    leaders = typical.select("bucket", F.col("first.id").alias("leader"))
    groups = members.join(leaders, "bucket").select("leader", "id", "size").distinct()
    labels = connected_components(links)
    groups = _labelled(_labelled(groups, labels, "id", "component"), labels, "leader", "main").checkpoint()
    return links.unionByName(_links_inside(groups, sets, percent))


def _links_inside(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each group that connect what is similar.

    ``groups`` has leader, id, size, component, and the leader's component as
    ``main``. Documents outside the main component are compared with the whole
    group, in cells of bounded size.
    """
    outside = F.col("component") != F.col("main")
    cells = lambda size: F.ceil(F.sum(size) / CELL_SHINGLES).cast("int")
    grid = groups.groupBy("leader").agg(cells(F.when(outside, F.col("size"))).alias("down"), cells("size").alias("across"))
    members = groups.join(grid.where("down > 0"), "leader").join(sets, "id")
    row, column = (F.pmod(F.xxhash64("id"), n).cast("int") for n in ("down", "across"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.where(outside).select("leader", row.alias("row"), every("across").alias("column"), "id", "codes")
    right = members.select("leader", every("down").alias("row"), column.alias("column"), "id", "codes")
    both = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))
    id_type = dict(groups.dtypes)["id"]
    return both.groupBy("leader", "row", "column").applyInArrow(_compare(percent), f"a {id_type}, b {id_type}")


def _compare(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        left, right = cell.filter(cell["left"]), cell.filter(pc.invert(cell["left"]))
        pairs = np.zeros((0, 2), np.int64)
        if len(left) and len(right):
            pairs = spanning_pairs(similar_sets(left["codes"].combine_chunks(), right["codes"].combine_chunks(), percent))
        return pa.table({"a": left["id"].take(pa.array(pairs[:, 0])), "b": right["id"].take(pa.array(pairs[:, 1]))})

    return compare


def similar_sets(left: pa.ListArray, right: pa.ListArray, percent: int) -> np.ndarray:
    """Which sets of ``left`` (lines) and ``right`` (columns) are similar enough; all sets have a member."""
    known, place = np.unique(right.flatten().to_numpy(), return_inverse=True)
    size = np.diff(right.offsets.to_numpy())
    begin = np.cumsum(size) - size
    similar = np.zeros((len(left), len(right)), bool)
    for i, codes in enumerate(left):
        codes = codes.values.to_numpy()
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        inside = np.zeros(len(known), np.int64)
        inside[at[known[at] == codes]] = 1
        shared = np.add.reduceat(inside[place], begin)
        similar[i] = 100 * shared >= percent * (len(codes) + size - shared)
    return similar


def spanning_pairs(linked: np.ndarray) -> np.ndarray:
    """Pairs (line, column) that connect everything that the true cells connect, as few as possible."""
    new_lines, new_columns = linked.any(axis=1), np.ones(linked.shape[1], bool)
    pairs = [np.zeros((0, 2), np.int64)]
    while new_lines.any():
        lines = np.flatnonzero(new_lines)[:1]
        new_lines[lines] = False
        while len(lines):
            reached = linked[lines] & new_columns
            columns = np.flatnonzero(reached.any(axis=0))
            pairs.append(np.stack([lines[reached[:, columns].argmax(axis=0)], columns], axis=1))
            new_columns[columns] = False
            reached = linked[:, columns] & new_lines[:, None]
            lines = np.flatnonzero(reached.any(axis=1))
            if len(lines):
                pairs.append(np.stack([lines, columns[reached[lines].argmax(axis=1)]], axis=1))
            new_lines[lines] = False
    return np.concatenate(pairs)


def _labelled(rows: DataFrame, labels: DataFrame, column: str, into: str) -> DataFrame:
    """Add the component of the class in ``column``; a class without links is its own."""
    labels = labels.select(F.col("node").alias(column), F.col("component").alias(into))
    return rows.join(labels, column, "left").withColumn(into, F.coalesce(into, column))


def bands_for(percent: int, band_rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands needed so that a pair of ``percent`` similarity shares one, but for a chance of ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** band_rows))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are ``percent`` % similar or more.

    Words are runs of anything but ASCII white space, with A-Z as a-z. A text
    of fewer than ``width`` words has its whole sequence as its one shingle; a
    text without words, or null, is similar to nothing. Similarity is the size
    of the intersection over the size of the union.

    Returns one row per document: its id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept``
    (whether it is that document). Ids are expected to be unique.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = docs.withColumn("s", _signatures(width, bands_for(percent), BAND_ROWS)("text")).select("id", "s.*").checkpoint()
    prints = ["size", "print_a", "print_b"]
    classes = (
        signed.where("size > 0").groupBy(prints).agg(F.min("id").alias("id"), F.first("buckets").alias("buckets")).checkpoint()
    )
    links = link_classes(docs, classes, width, percent)
    classes = _labelled(classes, connected_components(links), "id", "component").select(*prints, "component").checkpoint()
    component = F.coalesce("component", "id")
    return signed.drop("buckets").join(classes, prints, "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles or more."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    return near_duplicate_groups(docs, width=3, percent=85)


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; columns stay as they are.

    Ids may repeat or be null, since rows are told apart by a number of their
    own; a null id counts as the largest. ``options`` go to
    :func:`near_duplicate_groups`.
    """
    number = "_".join([*docs.columns, "number"])  # a name that no column has
    numbered = docs.withColumn(number, F.monotonically_increasing_id()).checkpoint()
    rows = numbered.select(F.col(f"`{number}`").alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    groups = near_duplicate_groups(rows, "row", "text", **options).select("row", "component_id")
    groups = groups.join(rows.select("row", "id"), "row").checkpoint()
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("first"))
    copies = groups.join(first.select("first.row"), "row", "left_anti").select(F.col("row").alias(number)).checkpoint()
    copies = F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies
    return numbered.join(copies, number, "left_anti").select(docs.columns)
