"""Prepare a document table for language-model training, stage by stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/corpus-tokens")

Each stage takes the documents that the one before has kept and is written as
Parquet before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.llm import byte_bpe, contamination, languages, near_duplicates, quality_rules
from lakeshift.llm.tokenizers import vocabulary_bytes
from lakeshift.session import run_dir


def keep_fit_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that the quality rules, taken together, find unfit."""
    return quality_rules.fit_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that are in no language of the labelled ones."""
    return languages.documents_in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop all but one of each group of documents that share 80 % of their five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return contamination.remove_passages(docs, spark.read.parquet(f"{table_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    tokens = byte_bpe.encode_texts(docs, vocabulary_bytes(byte_bpe.RANK_FILE))
    return tokens.select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", keep_fit_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
