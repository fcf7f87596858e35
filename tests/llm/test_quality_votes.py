"""Which documents the votes keep, against a plain recomputation. All texts are made up for the tests."""

import math
import random
import re

from corpora import invented_words

from lakeshift.llm import quality_rules
from lakeshift.llm.quality_rules import RULES


def excited_corpus(seed=6):
    """Prose, a third of it with many exclamation marks, and two kinds of junk."""
    pick = random.Random(seed)
    words = invented_words(900, seed)
    rows = []
    for i in range(400):
        text = pick.choices(words, k=pick.randint(80, 200))
        kind = "prose"
        if i % 10 == 0:
            kind, text = "symbols", [w + "$$" for w in text]
        elif i % 10 == 1:
            kind, text = "repeats", text[:4] * 30
        elif i % 3 == 0:
            kind, text = "excited", [w + "!" * (k % 3 == 0) for k, w in enumerate(text)]
        rows.append((i, kind, " ".join(text)))
    return [*rows, (400, "empty", None), (401, "empty", ""), (401, "empty", " ")]


def votes(text):
    """Every rule's vote, from signals counted anew."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
    signals = {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_lines": len(lines), "n_repeat_words": len(again),
        "n_distinct_words": len(set(words)), "n_capitals": sum(c.isupper() for c in text), "n_exclamations": text.count("!"),
        "root_words": math.sqrt(len(words)),
    }
    found = []
    for rule in RULES:
        whole = max(signals[rule.whole], rule.least)
        share = signals[rule.part] / whole if whole else None
        found.append(0 if share is None else 1 if share <= rule.good else -1 if share >= rule.bad else 0)
    return found


def probabilities(ballots):
    """Expectation-maximisation, one document at a time."""
    share, fit, unfit = 0.8, [0.999] * len(RULES), [0.7] * len(RULES)
    chance = lambda rates, ballot: math.prod(r if v > 0 else 1 - r for r, v in zip(rates, ballot) if v)
    for turn in range(101):
        odds = [share * chance(fit, b) / ((1 - share) * chance(unfit, b)) for b in ballots]
        good = [o / (1 + o) for o in odds]
        if turn == 100:
            return good
        mean = lambda weights, i, before: (sum(w for w, b in zip(weights, ballots) if b[i] > 0) + 10 * before) / (
            sum(w for w, b in zip(weights, ballots) if b[i]) + 10)
        fit = [mean(good, i, 0.999) for i in range(len(RULES))]
        unfit = [mean([1 - g for g in good], i, 0.7) for i in range(len(RULES))]
        share = (sum(good) + 8) / (len(good) + 10)


def test_weak_rules_are_outvoted_and_junk_goes(spark):
    rows = excited_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string").repartition(3)
    kept = {(r.doc_id, r.kind, r.text) for r in quality_rules.fit_documents(docs).collect()}
    ballots = [votes(text) for *_, text in rows]
    assert kept == {row for row, p in zip(rows, probabilities(ballots), strict=True) if p >= 0.5}
    assert {kind for _, kind, _ in kept} == {"prose", "excited", "empty"}
    excited = [(row, b) for row, b in zip(rows, ballots, strict=True) if row[1] == "excited"]
    assert all(row in kept and sum(v < 0 for v in b) == 1 for row, b in excited)


def test_registered_columns(spark, tmp_path):
    rows = excited_corpus()
    spark.createDataFrame(rows, "doc_id long, kind string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = quality_rules.document_quality(spark, str(tmp_path)).collect()
    good = dict(zip(range(400), probabilities([votes(text) for *_, text in rows])))
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id < 400:
            text = rows[r.doc_id][2]
            words = text.split()
            assert (r.n_words, r.n_symbols) == (len(words), text.count("$"))
            failed = len(words) < 50 or 2 * r.n_repeat_words > len(words)
            assert (r.base_failed, r.kept) == (failed, not failed and good[r.doc_id] >= 0.5)
        else:
            assert (r.n_words, r.base_failed, r.kept) == (0, True, False)
