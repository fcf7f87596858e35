"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector over hashed byte n-grams. The labelled
texts of each language are clustered, so that kinds of text that differ within
a language get centroids of their own; a text takes the language of the
centroid with the largest cosine, and is rejected if even that one is far. How
far is too far is measured on held-out texts and their beginnings, since a
short text has a small cosine in its own language too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.words import LOWER, chunks, text_bytes

#: Labelled texts to learn from, for each language.
TEXTS_PER_LANGUAGE = 500
CENTROIDS_PER_LANGUAGE = 3
DIMENSIONS = 2**13
GRAM_BYTES = (2, 3)
#: A text is rejected below this share of the cosine that all but ``FAR_SHARE`` of its language's texts reach.
REJECTION_MARGIN = 0.8
FAR_SHARE = 0.01
#: Characters of the beginnings that stand for short texts.
BEGINNINGS = (2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)
#: Cosines that a limit is drawn from, at least.
LEAST_COSINES = 20
UNKNOWN = "und"

_ROWS_AT_ONCE = 256
_SIZE_CLASSES = DIMENSIONS.bit_length()
_PLAIN = LOWER.copy()
_PLAIN[[c for c in range(128) if not chr(c).isalpha()]] = 32


class LanguageModel(NamedTuple):
    """Languages and centroids, one line each; n-gram weights; each centroid's smallest accepted cosine by size class."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed n-gram occurs in each text, as log(1 + n).

    A-Z count as a-z, and runs of other ASCII characters than letters as one space.
    """
    text, offsets = text_bytes(texts)
    text = _PLAIN[text]
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != 32) | (text[:-1] != 32) | (row[1:] != row[:-1])
    text, row = text[keep].astype(np.uint32), row[keep]
    counts = np.zeros(len(texts) * DIMENSIONS, np.int64)
    for n in GRAM_BYTES:
        if len(text) < n:
            continue
        code = np.full(len(text) - n + 1, n, np.uint32)
        for i in range(n):
            code = (code ^ text[i : len(text) - n + 1 + i]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        inside = row[: len(code)] == row[n - 1 :]
        cell = row[: len(code)][inside] * DIMENSIONS + code[inside] % DIMENSIONS
        counts += np.bincount(cell, minlength=len(counts))
    return np.log1p(counts.reshape(-1, DIMENSIONS).astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    return _unit(gram_counts(texts) * weights)


def _clusters(vectors: np.ndarray, k: int, turns: int = 10) -> np.ndarray:
    """Spherical k-means; each start is the vector farthest from the earlier ones."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres = _unit(centres)
    return centres


def _size_classes(vectors: np.ndarray) -> np.ndarray:
    """The binary order of magnitude of each text's number of different n-grams."""
    return np.log2(np.maximum((vectors > 0).sum(axis=1), 1)).astype(int)


def _held_out_cosines(texts: pa.Array, vectors: np.ndarray, weights: np.ndarray, k: int) -> list[np.ndarray]:
    """For each size class, the cosines of one language's texts and their beginnings to centroids of its other half."""
    if len(texts) < 2:
        return [np.zeros(0)] * _SIZE_CLASSES
    even = np.arange(len(texts)) % 2 == 0
    centres = [_clusters(vectors[~even], k), _clusters(vectors[even], k)]
    classes, cosines = [], []
    for length in (None, *BEGINNINGS):
        for i in range(0, len(texts), _ROWS_AT_ONCE):
            rows = slice(i, i + _ROWS_AT_ONCE)
            if length is None:
                part = vectors[rows]
            else:
                part = _vectors(pc.utf8_slice_codeunits(texts[rows], 0, length), weights)
            near = np.where(even[rows], (part @ centres[0].T).max(axis=1), (part @ centres[1].T).max(axis=1))
            some = part.any(axis=1)
            classes.append(_size_classes(part)[some])
            cosines.append(near[some])
    classes, cosines = np.concatenate(classes), np.concatenate(cosines)
    return [cosines[classes == c] for c in range(_SIZE_CLASSES)]


def _limits(own: list[np.ndarray], every: list[np.ndarray]) -> np.ndarray:
    """The smallest accepted cosine of each size class.

    A class that the language has too few texts of is judged by those of every
    language, and one that is rare there too by the next smaller class.
    """
    limits = [0.0]
    for cosines, pooled in zip(own, every):
        cosines = cosines if len(cosines) >= LEAST_COSINES else pooled
        limits.append(REJECTION_MARGIN * np.quantile(cosines, FAR_SHARE) if len(cosines) >= LEAST_COSINES else limits[-1])
    return np.array(limits[1:])


def fit_languages(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from about ``texts_per_language`` whole texts of each language, chosen by hash.

    Copies of a text count once, both for a language's number of texts and in
    the sample, so a text with many copies makes the sample neither large nor
    small. Rows without a language, or without a letter in their text,
    are left out.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where(
        F.col("language").isNotNull() & has_letter(F.col("text"))
    )
    different = labelled.select("language", F.xxhash64("text").alias("hash")).distinct()
    counts = {row["language"]: row["n"] for row in different.groupBy("language").agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    for name, n in counts.items():
        share = int(min(1, texts_per_language / n) * 10**9)
        chosen = chosen | ((F.col("language") == name) & (F.pmod(F.xxhash64("text"), F.lit(10**9)) < share))
    sample = labelled.where(chosen).distinct().toArrow().sort_by([("language", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    if not len(texts):
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros((0, _SIZE_CLASSES)))
    vectors = np.empty((len(texts), DIMENSIONS), np.float32)  # the one copy of all vectors
    blocks = [slice(i, i + _ROWS_AT_ONCE) for i in range(0, len(texts), _ROWS_AT_ONCE)]
    for rows in blocks:
        vectors[rows] = gram_counts(texts[rows])
    weights = np.log((1 + len(texts)) / (1 + np.count_nonzero(vectors, axis=0))) + 1
    weights = weights.astype(np.float32)
    for rows in blocks:
        vectors[rows] = _unit(vectors[rows] * weights)
    languages, centroids, cosines = [], [], []
    of_row = np.array(sample["language"].to_pylist())
    for name in sorted(counts):
        own = vectors[of_row == name]
        if len(own):
            centres = _clusters(own, centroids_per_language)
            languages += [name] * len(centres)
            centroids.append(centres)
            cosines.append(_held_out_cosines(texts.filter(pa.array(of_row == name)), own, weights, centroids_per_language))
    every = [np.concatenate(of_class) for of_class in zip(*cosines)]
    least = [np.tile(_limits(own, every), (len(centres), 1)) for own, centres in zip(cosines, centroids)]
    return LanguageModel(languages, np.vstack(centroids), weights, np.vstack(least))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; not so for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identifier(model: LanguageModel):
    """A column function from text to (lang, similarity, accepted)."""

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, classes = [], [np.zeros(0, int)]
            for a, b in chunks(texts):
                for i in range(a, b, _ROWS_AT_ONCE):
                    vectors = _vectors(texts.slice(i, min(b - i, _ROWS_AT_ONCE)), model.weights)
                    found.append(vectors @ model.centroids.T)
                    classes.append(_size_classes(vectors))
            cosines = np.vstack([np.zeros((0, len(model.languages))), *found])
            best = cosines.argmax(axis=1)
            similarity = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            accepted = (similarity > 0) & (similarity >= model.least[best, np.concatenate(classes)])
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(model.languages)[best]), pa.array(similarity, pa.float64()), pa.array(accepted)],
                names=["lang", "similarity", "accepted"],
            )

    return F.arrow_udf(identify, "lang string, similarity double, accepted boolean")


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the language of each whole text as (lang, similarity, accepted).

    A null text or one without a letter is ``und`` with similarity 0, not
    accepted; so is every text if the model has learned nothing. A rejected
    text still names its nearest language. A column named ``into`` is replaced.
    """
    unknown = F.struct(
        F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("similarity"), F.lit(False).alias("accepted")
    )
    if not model.languages:
        return docs.withColumn(into, unknown)
    return docs.withColumn(into, F.when(has_letter(F.col(text)), identifier(model)(F.col(text))).otherwise(unknown))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.similarity").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def documents_in_known_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents whose text is close to a language that the labelled ones show; columns stay as they are.

    Texts that are null, have no letter, or are far from every language go.
    Without any labelled text nothing is far, so only the first two kinds go.
    """
    model = fit_languages(docs, text, language)
    if not model.languages:
        return docs.where(has_letter(F.col(text)))
    found = "_".join([*docs.columns, "language"])  # a name that no column has
    return identify_languages(docs, model, text, found).where(F.col(f"`{found}`")["accepted"]).drop(found)
