import hashlib

from pyspark.sql import functions as F

from lakeshift.llm import byte_bpe, token_counts
from lakeshift.llm.tokenizers import json_tokenizer, rank_encoding, safe_parts, vocabulary_bytes

TRICKY = ["don't stop", "a  b\n\n c \n", "<|endoftext|> and <|endoftext|>", "日本 語!?", "\x1c \x85x", "it's 12 34\t5 ", "\x00 \x00"]


def test_parts_have_the_tokens_of_the_whole():
    encoding = rank_encoding(vocabulary_bytes(byte_bpe.RANK_FILE))
    for text in [*TRICKY, " ".join(TRICKY * 20)]:
        parts = safe_parts(text, 7)
        assert "".join(parts) == text
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)


def test_encoding_and_decoding_round_trip(spark, docs, texts):
    ranks = vocabulary_bytes(byte_bpe.RANK_FILE)
    clashing = docs.withColumn("token_ids", F.lit("replaced"))
    both = byte_bpe.decode_ids(byte_bpe.encode_texts(clashing, ranks), ranks)
    rows = both.withColumn("digest", byte_bpe.ids_digest(F.col("token_ids"))).collect()
    encoding = rank_encoding(ranks)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.token_ids == ids and bytes(row.decoded) == text.encode()
        assert row.digest == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_counts_match_the_library(spark, docs, texts, no_docs):
    definition = vocabulary_bytes(token_counts.TOKENIZER_FILE)
    tokenizer = json_tokenizer(definition)
    expected = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
    for row in token_counts.count_tokens(docs, definition).collect():
        assert row.n_tokens == expected(texts[row.doc_id])
    counter = token_counts.PartCounter(definition)
    for rows, parts in token_counts.balanced_batches(iter(TRICKY), 1):
        assert counter.count(parts) == [expected(TRICKY[row]) for row in rows] or not rows
    assert token_counts.count_tokens(no_docs, definition).count() == 0
