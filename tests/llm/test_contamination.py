import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshift.llm import contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    """Passages of the texts, in other letters and signs, with a short, an empty and a repeated item."""
    pick = random.Random(2)
    items = []
    for i in range(12):
        text = words(texts[pick.randrange(40)])
        begin = pick.randrange(len(text) - 30)
        items.append((str(i), "; ".join(text[begin : begin + pick.randint(10, 25)]).upper()))
    items += [("12", "two, WORDS"), ("13", ""), ("14", None), (None, items[0][1]), ("1", items[2][1]), ("15", "not in any text at all")]
    return spark.createDataFrame(items, "item_id string, text string")


@pytest.mark.parametrize("pass_bytes", [10**6, 300])
def test_passages_match_a_plain_search(docs, texts, benchmark, pass_bytes):
    windows = {}
    for item, text in benchmark.collect():
        text = words(text)
        for i in range(max(1, len(text) - 9)) if text else ():
            windows.setdefault(tuple(text[i : i + 10]), set()).update({item} - {None})
    found = contamination.find_passages(docs, benchmark, pass_bytes=pass_bytes).collect()
    assert len(found) == len(texts)
    for row in found:
        text, hit, items = words(texts[row.doc_id]), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(text) - width + 1):
                if tuple(text[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    items |= windows[tuple(text[i : i + width])]
        got = row.passages
        assert got.n_words == len(text) and got["items"] == sorted(items)
        assert {i for span in got.words for i in range(span.begin, span.end)} == hit
    assert sum(bool(row.passages.words) for row in found) >= 12


def test_removal_leaves_clean_documents_alone(docs, texts, benchmark, no_docs):
    kept = contamination.remove_passages(docs, benchmark)
    cut = contamination.remove_passages(docs, benchmark, whole_documents=False)
    assert kept.columns == cut.columns == docs.columns
    assert 0 < kept.count() < cut.count() == docs.count()
    assert contamination.remove_passages(cut, benchmark).count() == cut.count()
    clean = {r.doc_id for r in kept.collect()}
    assert all(r.text == texts[r.doc_id] for r in cut.collect() if r.doc_id in clean)
    assert contamination.remove_passages(no_docs, benchmark).count() == 0
    assert contamination.remove_passages(docs, benchmark.limit(0)).count() == docs.count()


def test_no_column_is_lost(docs, benchmark):
    named = docs.withColumn("passages_found", F.lit("mine")).withColumn("a.b", F.lit(1))
    for whole in (True, False):
        kept = contamination.remove_passages(named, benchmark, whole_documents=whole)
        assert kept.columns == named.columns and kept.where("passages_found = 'mine'").count() == kept.count() > 0
