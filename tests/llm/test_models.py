import math
import re
from collections import Counter

import pytest
from corpora import COLUMNS, invented_words
from pyspark.sql import functions as F

from lakeshift.llm import importance, language_model, languages, licenses, quality_rules


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_a_plain_model(docs, texts, no_docs, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 30_000)
    counts = Counter()
    for i, text in texts.items():
        if i % 3:
            tokens = ("<", *plain_words(text), ">")
            counts.update(tokens[a : a + n] for n in range(1, order + 1) for a in range(len(tokens) - n + 1))
    words = {gram[0]: n for gram, n in counts.items() if len(gram) == 1 and gram != ("<",)}
    total, prior = sum(words.values()), language_model.PRIOR_WEIGHT
    root = lambda w: (words.get(w, 0) + 0.1) / (total + 0.1 * (len(words) + 1))

    def chance(context, word):
        if not context:
            return root(word)
        return (counts[*context, word] + prior * chance(context[1:], word)) / (counts[context] + prior)

    found = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order=order).collect()
    assert len(found) == len(texts)
    for row in found:
        tokens = ("<", *plain_words(texts[row.doc_id]), ">")
        assert (row.n_tokens, row.train_tokens) == (len(tokens) - 1, total)
        assert row.n_known == sum(w in words for w in tokens[1:])
        assert row.base_score == pytest.approx(sum(math.log10(root(w)) for w in tokens[1:]))
        assert row.score == pytest.approx(sum(
            math.log10(chance(tokens[max(0, i - order + 1) : i], tokens[i])) for i in range(1, len(tokens))))
    assert language_model.score_texts(no_docs, F.lit(True), order=order).count() == 0
    assert language_model.score_texts(docs, F.lit(False), order=order).count() == len(texts)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (None, "c b"), (1, "a b c"), (1, None), (1, "")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = [tuple(r) for r in language_model.score_texts(docs, F.lit(True)).select("doc_id", "n_tokens", "score").collect()]
    assert Counter(row[:2] for row in found) == {(None, 4): 6, (None, 3): 3, (1, 4): 3, (1, 1): 6}
    assert len({round(score, 9) for _, n_tokens, score in found if n_tokens == 4}) == 1


def test_longer_contexts_give_chances_that_sum_to_one(spark):
    corpus = [(0, "a b a b b"), (1, "b a a"), (2, None)]
    ends = [(10 + i, text) for i, text in enumerate(["a b a", "a b b", "a b c"])]
    docs = spark.createDataFrame(corpus + ends, "doc_id bigint, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 10, order=3).collect()}
    assert all(row.score < 0 for row in scores.values())
    assert scores[10].score > scores[12].score


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = []
    for lang, letters in (("aa", "aeiktmn"), ("bb", "ouszrpl")):
        words = invented_words(200, lang, letters)
        rows += [(i, " ".join(words[(i * 7 + k * 3) % 200] for k in range(30)), lang, "s", 0) for i in range(60)]
    return spark.createDataFrame([(n, *row[1:]) for n, row in enumerate(rows)], COLUMNS)


def test_held_out_languages_are_found(spark, two_languages, no_docs):
    held_out = F.col("doc_id") % 4 == 0
    model = languages.fit_languages(two_languages.where(~held_out))
    found = languages.identify_languages(two_languages.where(held_out), model)
    assert found.where("language.accepted AND lang = language.lang").count() == found.count() == 30
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ж")], "doc_id bigint, text string")
    named = {r.doc_id: r.language for r in languages.identify_languages(odd, model).collect()}
    assert all(named[i] == ("und", 0.0, False) for i in (1, 2, 3))
    assert named[4].lang in ("aa", "bb") and not named[4].accepted
    assert languages.documents_in_known_languages(no_docs).count() == 0
    assert languages.documents_in_known_languages(two_languages).count() == 120


def test_paragraphs_of_other_languages_are_rejected(spark, two_languages):
    others = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
        "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
        "sumieniem i powinni postępować wobec innych w duchu braterstwa.",
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di "
        "coscienza e devono agire gli uni verso gli altri in spirito di fratellanza.",
    ]
    odd = spark.createDataFrame([(900, "Xyq wxyq, qyx!", "aa", "s", 0)], COLUMNS)  # made up, with a wrong label
    model = languages.fit_languages(two_languages.unionByName(odd))
    texts = spark.createDataFrame([(i, text) for i, text in enumerate(others)], "doc_id bigint, text string")
    assert languages.identify_languages(texts, model).where("language.accepted").count() == 0
    short = two_languages.withColumn("text", F.substring("text", 1, 40))
    assert languages.identify_languages(short, model).where("language.accepted").count() >= 118


def test_copies_do_not_grow_the_sample(two_languages):
    copies = two_languages.where("doc_id = 3").crossJoin(two_languages.sparkSession.range(5000)).drop("id")
    model = languages.fit_languages(two_languages.unionByName(copies), texts_per_language=10_000)
    plain = languages.fit_languages(two_languages, texts_per_language=10_000)
    assert (model.centroids == plain.centroids).all()


def test_copies_do_not_shrink_the_sample(two_languages):
    copies = two_languages.where("doc_id = 3").crossJoin(two_languages.sparkSession.range(5000)).drop("id")
    model = languages.fit_languages(two_languages.unionByName(copies), texts_per_language=30)
    plain = languages.fit_languages(two_languages, texts_per_language=30)
    assert model.languages == plain.languages and set(model.languages) == {"aa", "bb"}
    assert (model.centroids == plain.centroids).all()


def test_signals_match_plain_counts(docs, texts):
    for row in docs.select("doc_id", quality_rules.text_signals(F.col("text")).alias("s")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.s.n_words, row.s.word_chars, row.s.n_repeat_words, row.s.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_votes_find_unfit_documents(spark, no_docs):
    words = invented_words(400, 4)
    prose = [" ".join(words[(i * 31 + k * (i % 7 + 1)) % 400] for k in range(80)) for i in range(90)]
    junk = [text.upper().replace(" ", "!! ") for text in prose[:4]] + [text.replace(" ", "### ") for text in prose[4:8]]
    junk += ["same words " * 60] * 2
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(prose + junk + [None, "short"])], COLUMNS)
    kept = quality_rules.fit_documents(docs.withColumn("signals", F.lit(1)))
    assert {r.doc_id for r in kept.collect()} == {*range(90), 100, 101}
    assert kept.columns == [*docs.columns, "signals"]
    assert quality_rules.fit_documents(no_docs).count() == 0


def test_resampling_prefers_target_text(two_languages, no_docs):
    drawn = importance.resample(two_languages, (F.col("lang") == "aa") & (F.col("doc_id") % 2 == 0), 0.5)
    kept = drawn.where("kept").join(two_languages, "doc_id")
    assert drawn.count() == 120 and kept.count() == 60 and kept.where("lang = 'aa'").count() == 60
    assert importance.resample(no_docs, F.lit(True), 0.5).count() == 0


def test_noise_draws_equal_weights_evenly(spark):
    same = spark.range(4000).selectExpr("id AS doc_id", "'word' AS text")
    kept = importance.resample(same, F.lit(None).cast("boolean"), 0.25).where("kept")
    low = kept.where("doc_id < 2000").count()
    assert kept.count() == 1000 and 400 < low < 600


def test_license_lines_are_found(spark):
    lines = {
        1: "Some text.\nReleased under the MIT license\nmore text",
        2: "LICENSED under the  Apache License, version 2.0!\n\nAll rights reserved.",
        3: "Licensed under the old oak tree we sat down.",
        4: None, 5: "", 6: "MIT",
    }
    docs = spark.createDataFrame(list(lines.items()), "doc_id bigint, text string")
    found = {r.doc_id: [m.license for m in r.m] for r in docs.select("doc_id", licenses.license_matches(F.col("text")).alias("m")).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0", "proprietary"], 3: [], 4: [], 5: [], 6: []}


def test_license_texts_are_found_anywhere(spark):
    """The texts around the licences are made up."""
    whole = {name: (licenses._TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD", "Apache-2.0")}
    texts = {
        1: "This project is released under the MIT License.",
        2: "Copyright 2024 Acme Ltd. All rights reserved.",
        3: "Some code.\nLicensed under the Apache License,\n  Version 2.0.\nMore code.",
        4: "Copyright 2024 Acme Ltd.\n\n" + whole["MIT"].replace("AUTHORS OR COPYRIGHT HOLDERS", "ACME COMPANY"),
        5: "# " + whole["BSD"].replace("\n", "\n# "),
        6: whole["Apache-2.0"],
        7: "Licensed under the Apache Software License, Version 2.0",
        8: "The software is sold without any license, and all persons have rights to use the above copy.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r.m for r in docs.select("doc_id", licenses.license_matches(F.col("text")).alias("m")).collect()}
    assert {i: {m.license for m in found[i]} for i in texts} == {
        1: {"MIT"}, 2: {"proprietary"}, 3: {"Apache-2.0"}, 4: {"MIT"}, 5: {"BSD"}, 6: {"Apache-2.0"}, 7: {"Apache-2.0"}, 8: set()}
    assert [m.line for m in found[3]] == ["Licensed under the Apache License,\n  Version 2.0."]
