"""Byte-level BPE encoding of text columns and decoding to the original bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from lakeshift.llm.tokenizers import rank_encoding, safe_parts, vocabulary_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def encoder(ranks: bytes):
    """A column function from text to token ids (null and empty text: no ids)."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = rank_encoding(ranks)
        for texts in batches:
            ids, ends = [], [0]
            for text in texts:
                parts = [encoding.encode_to_numpy(part, disallowed_special=()) for part in safe_parts(text.as_py() or "")]
                ids.extend(parts)
                ends.append(ends[-1] + sum(map(len, parts)))
            values = np.concatenate([np.zeros(0, np.int32), *ids], dtype=np.int32, casting="unsafe")
            ids.clear()  # the batch's ids are held once while they are sent
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return F.arrow_udf(encode, ArrayType(IntegerType()))


def decoder(ranks: bytes):
    """A column function from token ids to bytes (null: no bytes)."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = rank_encoding(ranks)
        for lists in batches:
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            # row by row: a whole batch of ids as Python numbers would take much memory
            yield pa.array([encoding.decode_bytes(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return F.arrow_udf(decode, BinaryType())


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text.

    Each match of the split pattern is encoded on its own, without special
    tokens. Null and empty texts get an empty list. A column that is named
    ``into`` already is replaced.
    """
    return docs.withColumn(into, encoder(ranks)(docs[text]))


def decode_ids(tokens: DataFrame, ranks: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; a null list gives none."""
    return tokens.withColumn(into, decoder(ranks)(tokens[ids]))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def document_tokens(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, as sizes and digests.

    One row per document: doc_id, n_tokens, ids_sha256 over the ids, and
    decoded_sha256 over the decoded bytes, which are the text's own UTF-8.
    """
    ranks = vocabulary_bytes(RANK_FILE, tokenizer_dir)
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
