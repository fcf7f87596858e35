"""The jobs over a documents table, every column against plain Python. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from lakeshift.llm import byte_bpe, contamination, fill_in_middle, near_duplicates, sharding, token_counts


@pytest.fixture(scope="module")
def tables(docs, texts, tmp_path_factory):
    """A folder with the documents and a benchmark that some of them repeat."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    passage = lambda i, a, b: " ".join(texts[i].split()[a:b])
    items = [("b", passage(0, 3, 20)), ("a", passage(0, 10, 40)), ("c", "never seen " * 8), ("d", "one"), (None, None)]
    docs.sparkSession.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, items


def by_id(found, texts):
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) == len(texts)
    return rows


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_token_counts(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, r in by_id(token_counts.document_token_counts(spark, tables[0]), texts).items():
        text = texts[i] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)


def test_token_ids_decode_to_the_text(spark, tables, texts):
    for i, r in by_id(byte_bpe.document_tokens(spark, tables[0]), texts).items():
        assert r.decoded_sha256 == sha256(texts[i] or "")
        assert (r.n_tokens == 0) == (r.ids_sha256 == sha256("")) == (not texts[i])


def test_shards(spark, tables, texts):
    rows = by_id(sharding.document_shards(spark, tables[0]), texts)
    slots = {}
    for i, r in rows.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and set(slots) == set(range(40))


def test_contamination(spark, tables, texts):
    folder, items = tables
    words = lambda text: re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for name, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(name)
    found = 0
    for i, r in by_id(contamination.contaminated_documents(spark, folder), texts).items():
        own, hit, names = words(texts[i]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (window := tuple(own[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[window]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(names), bool(hit))
        assert r.items_sha256 == sha256(",".join(sorted(names)))
        found += r.contaminated
    assert found >= 2


def test_similar_documents(spark, tables, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for i in sets:  # in rising order, so each group keeps its smallest id
        for k in range(i):
            if sets[i] and sets[k] and 100 * len(sets[i] & sets[k]) >= 85 * len(sets[i] | sets[k]):
                low, high = sorted((group[i], group[k]))
                group = {d: low if g == high else g for d, g in group.items()}
    for i, r in by_id(near_duplicates.similar_documents(spark, tables[0]), texts).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), group[i], group[i] == i)


def test_rearranged_documents(spark, tables, texts):
    for i, r in by_id(fill_in_middle.rearranged_documents(spark, tables[0]), texts).items():
        assert r.n == len(re.findall("[A-Za-z]+|[^A-Za-z]", texts[i] or ""))
        assert r.restored_sha256 == sha256(texts[i] or "")
        assert (r.form == "plain") == (r.prefix_chars is None) == (r.output_sha256 == r.restored_sha256)
