"""Importance resampling: pick the documents that look most like target text.

Two bag-of-n-grams models over hashed words and word pairs are counted, one of
the target texts and one of all texts. A document's weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log weights and taking
the largest k draws k documents without replacement in proportion to their
weights (Xie et al., "Data Selection for Language Models via Importance
Resampling").
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeshift.llm.numbering import number_rows
from lakeshift.llm.words import chunks, window_codes, words_of

#: Hash buckets of the n-gram models; the models have this size for any corpus.
BUCKETS = 2**16
SEED = 7
#: Ids of target documents that may be broadcast: 16 MB.
BROADCAST_IDS = 1_000_000


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words."""
    words = words_of(texts)
    pairs, at = window_codes(words, 2)
    buckets = np.concatenate([words.code, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([words.row, words.row[at]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of one task's texts, all and target ones, by bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for a, b in chunks(batch["text"]):
            part = batch.slice(a, b - a)
            buckets, rows = _grams(part["text"])
            target = part["target"].to_numpy(zero_copy_only=False)[rows]
            counts += [np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[target], minlength=BUCKETS)]
    full = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[0, full]), pa.array(counts[1, full])], ["bucket", "n", "n_target"])


def fit_importance(texts: DataFrame) -> np.ndarray:
    """The log ratio of target and general frequency of each bucket, from (text, target) rows.

    Every bucket gets one n-gram more than counted. All rows are counted; the
    result has ``BUCKETS`` numbers.
    """
    counted = texts.select("text", "target").mapInArrow(_count, "bucket long, n long, n_target long")
    total = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()
    counts = np.ones((2, BUCKETS))
    counts[:, total["bucket"].to_numpy()] += [total["n"].to_numpy(), total["n_target"].to_numpy()]
    frequency = np.log(counts / counts.sum(axis=1, keepdims=True))
    return frequency[1] - frequency[0]


def _weigher(ratios: np.ndarray):
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            weights = [np.zeros(0)]
            for a, b in chunks(texts):
                buckets, rows = _grams(texts.slice(a, b - a))
                weights.append(np.bincount(rows, ratios[buckets], minlength=b - a))
            yield pa.array(np.concatenate(weights))

    return F.arrow_udf(weigh, DoubleType())


def _gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, target: Column, share: float, id_column: str = "doc_id", text: str = "text", seed: int = SEED
) -> DataFrame:
    """Draw ``share`` of the documents by their likeness to those where ``target`` is true.

    Returns one row per document: its id, ``log_weight`` (0 for a text without
    words), ``draw`` (the weight with noise) and ``kept``. Ties go to the
    smaller id. Without target rows all weights follow general frequency alone.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target")
    )
    weighed = texts.select("id", _weigher(fit_importance(texts))("text").alias("log_weight"))
    drawn = number_rows(weighed.withColumn("draw", F.col("log_weight") + _gumbel(F.col("id"), seed)), F.desc("draw"), F.col("id"))
    wanted = round(share * drawn.count())
    return drawn.select(F.col("id").alias(id_column), "log_weight", "draw", (F.col("row_number") < wanted).alias("kept"))


def target_like_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Draw documents that resemble those labelled as good.

    As many are kept as the labels suggest: the share of good ones among them.
    """
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    n_good, n_labelled = labels.agg(F.sum("quality"), F.count("quality")).first()
    good = F.broadcast(good) if (n_good or 0) <= BROADCAST_IDS else good
    share = (n_good or 0) / n_labelled if n_labelled else 1.0
    return resample(docs.join(good, "doc_id", "left"), F.col("good"), share)
