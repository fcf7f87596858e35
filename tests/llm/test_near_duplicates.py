import re
from itertools import combinations

import numpy as np
import pytest

from lakeshift.llm import near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups(nodes, links):
    lowest = {i: i for i in nodes}
    while True:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            return lowest


@pytest.mark.parametrize("width, percent, cell", [(3, 85, 500_000), (5, 80, 200)])
def test_groups_match_all_pairs(docs, texts, monkeypatch, width, percent, cell):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", cell)
    sets = {i: shingles(text, width) for i, text in texts.items()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = groups(sets, links)
    found = near_duplicates.near_duplicate_groups(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(set(expected.values())) < len(sets) - 10


def test_copies_go_and_columns_stay(docs, no_docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert near_duplicates.without_near_duplicates(no_docs).count() == 0


def test_every_coordinate_of_a_sketch_is_filled():
    rows = np.repeat(np.arange(3), [1, 2, 500])
    lines = near_duplicates.sketch(rows, np.arange(503, dtype=np.uint64) + np.uint64(9), 3, 40)
    assert lines.shape == (3, 40) and (lines != np.uint64(2**64 - 1)).all()


def test_spanning_pairs_connect_the_same():
    linked = np.random.default_rng(3).random((30, 40)) < 0.04
    pairs = near_duplicates.spanning_pairs(linked)
    nodes = [("line", i) for i in range(30)] + [("row", i) for i in range(40)]
    number = {node: i for i, node in enumerate(nodes)}
    as_links = lambda found: [(number["line", a], number["row", b]) for a, b in found]
    assert all(linked[a, b] for a, b in pairs) and len(pairs) < 70
    assert groups(range(70), as_links(pairs.tolist())) == groups(range(70), as_links(np.argwhere(linked).tolist()))


def test_repeated_rows_and_null_ids_are_removed(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text), (1, text), (None, text), (None, text + " more"), (0, text + " end"), (None, "alone"), (7, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(0, text + " end"), (None, "alone"), (7, None), (7, None)], key=str)
