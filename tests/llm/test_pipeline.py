import pytest
from corpora import invented_words

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = invented_words(500, 8)
    prose = [" ".join(words[(i * 37 + k * (i % 11 + 1)) % 500] for k in range(90)) for i in range(60)]
    texts = [*prose, prose[3], prose[5] + " and more", "!! ".join(prose[6].upper().split()), None, "", "123 456"]
    rows = [(i, text, "aa", "s", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{folder}/documents.parquet")
    passage = " ".join(prose[9].split()[20:40])
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    kept = {r.doc_id: len(r.token_ids) for r in result.collect()}
    assert {60, 61, 62, 63, 64, 65, 9}.isdisjoint(kept)
    assert len(kept) >= 50 and min(kept.values()) > 90


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, corpus)
        assert found.count() == 0, name
        docs = found if "token_ids" not in found.columns else docs
