"""Cuts between units and the way back. All texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from lakeshift.llm.fill_in_middle import CONTAINER, BoundarySet, cut_text, fill_in_middle, restore_text


@pytest.mark.parametrize("pattern", ["few", "many", "runs", "all", "none"])
def test_every_boundary_is_found(pattern):
    pick = np.random.default_rng(3)
    size = CONTAINER + 5000
    member = {
        "few": pick.random(size) < 0.01,
        "many": pick.random(size) < 0.5,
        "runs": np.arange(size) % 4000 < 1500,
        "all": np.ones(size, bool),
        "none": np.zeros(size, bool),
    }[pattern]
    places = np.flatnonzero(member)
    found = BoundarySet(member)
    assert len(found) == len(places)
    asked = range(0, len(places), 97)
    assert [found.select(k) for k in asked] == [int(places[k]) for k in asked]


def rearranged_by_definition(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    pick = random.Random(2)
    texts = [None, "", "word", "<P", "a<S>b", "<M>", "\n\n", "<" * 50, "S>P>M>" * 20, "ab1 " * 40_000, "é漢😀\x00 x" * 300]
    texts += ["".join(pick.choices("abC <>PSM\né1😀", k=pick.randint(1, 60))) for _ in range(300)]
    rows = [(None if i == 3 else i // 2 * 2, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs)
    restored = made.withColumn("restored", restore_text(made["rearranged.text"], made["rearranged.form"]))
    got = sorted((repr((r.doc_id, r.text)), tuple(r.rearranged), r.restored == (r.text or ""), r.form) for r in restored.collect())
    assert got == sorted((repr((k, t)), rearranged_by_definition(k, t), True, "mine") for k, t, _ in rows)
    assert {row[1][1] for row in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_cuts_fall_between_units():
    assert cut_text(b"ab, cd", 0, 4) == (4, 0, 6)
    assert cut_text(b"ab, cd", 3, 1) == (4, 2, 4)
    assert cut_text(b"", 5, 6) == (0, 0, 0)
