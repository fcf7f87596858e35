"""Runs of repeated words against their definition. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakeshift.llm.periodic_runs import SquareCatcher, find_repeats, run_digests, words_in_case
from lakeshift.llm.words import mix


def runs_by_definition(words, least=12):
    """Every maximal stretch with its smallest period, by trying each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repetitive_texts():
    pick = random.Random(5)
    texts = [None, "", " \n", "one", "again " * 500, "a b " * 6, "a b " * 5 + "a", "A a " * 3, "tic tac\ntoe\t" * 7 + "end"]
    for letters in (2, 3, 20):
        for _ in range(30):
            words = [chr(97 + pick.randrange(letters)) for _ in range(pick.randrange(150))]
            if words:
                cut, period = pick.randrange(len(words)), pick.randint(1, 20)
                words = words[:cut] + (words[cut : cut + period] * pick.randint(1, 9)) + words[cut:]
            texts.append(pick.choice([" ", "\n", "  "]).join(words))
    texts.append("Ünï çödé\x0bwörds " * 9)
    texts.append(" ".join(f"w{pick.randrange(3000)}" for _ in range(3000)) + " w1 w2 w3" * 700)
    return texts


@pytest.mark.parametrize("piece", [1, 7, 1000])
def test_words_may_arrive_in_pieces_of_any_size(piece):
    words = [i % 9 for i in range(70)] + [1, 1, 2] * 30 + [5] * 40
    catcher = SquareCatcher(len(words), len(words))
    codes = mix(np.array(words, np.uint64) + np.uint64(1))
    for i in range(0, len(codes), piece):
        catcher.append(codes[i : i + piece])
    runs = catcher.runs()
    found = list(zip(runs.start.tolist(), (runs.end - runs.start).tolist(), runs.period.tolist(), strict=True))
    assert found == runs_by_definition(words)


def test_runs_and_collapsed_texts(spark):
    texts = repetitive_texts()
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        runs = runs_by_definition(words_of(text))
        assert [tuple(r) for r in found[i].repeats.runs] == runs, text
        assert found[i].repeats.text == collapsed(words_of(text), runs)
        assert found[i].runs == "mine"


def test_digests_show_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 12 + "y " * 12), (2, "plain words"), (2, None)], "doc_id long, text string")
    rows = run_digests(find_repeats(docs)).orderBy("doc_id", "n_runs").collect()
    assert tuple(rows[0])[:6] == (1, 2, 0, 12, 1, 12000)
    assert [tuple(r)[:6] for r in rows[1:]] == [(2, 0, None, None, None, None)] * 2
    assert run_digests(find_repeats(docs.limit(0))).collect() == []


def test_case_counts():
    assert len(set(words_in_case(pa.array(["a A a"]))[1].code.tolist())) == 2
