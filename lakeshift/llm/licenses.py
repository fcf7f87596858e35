"""Licence texts and notices in documents, found by likeness to licence templates.

Windows of a text, of about a template's length and across line breaks, are
compared with the template by the Dice coefficient of their word pairs: twice
the common pairs over the sum of both set sizes. Long licence texts are cut
into passages, each a template of its own. A template is only tried on texts
that have enough of its rarer pairs for the wanted coefficient, and only where
those pairs place it. Everything is a column expression.
"""

from __future__ import annotations

import json
import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8
#: Words of a passage that a long licence text is cut into.
PASSAGE_WORDS = 150

_TEXTS = Path(__file__).parent / "license_texts"

#: Licence and notice texts, by licence.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        (_TEXTS / "Apache-2.0.txt").read_text(),
    ],
    "BSD": [(_TEXTS / "BSD.txt").read_text()],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", (_TEXTS / "MIT.txt").read_text()],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "proprietary": ["All rights reserved."],
}

_NOT_WORD = r"[^\p{L}\p{N}]+"
_PASSAGE = (
    "array<struct<license: string, pairs: array<string>, known: array<string>, rare: array<string>, need: int, "
    "least: int, most: int, shifts: array<int>>>"
)


def _passages(license: str, text: str, least: float) -> list[dict]:
    """A template's passages: their word pairs, and what a window needs to be ``least`` like them."""
    words = re.findall(r"[^\W_]+", text.lower())
    n_passages = math.ceil(len(words) / PASSAGE_WORDS)
    cuts = [len(words) * i // n_passages for i in range(n_passages + 1)]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        pairs = [f"{x} {y}" for x, y in zip(words[a:b], words[a + 1 : b])]
        known = sorted(set(pairs), key=lambda pair: (-len(pair), pair))  # long pairs are rare ones
        fewest, most = math.ceil(len(known) * least / (2 - least)), math.floor(len(known) * (2 - least) / least)
        missing = len(known) - fewest
        rare = known[: max(missing + 1, len(known) // 2)]
        step = math.ceil(len(pairs) / 12)
        shifts = [*range(0, len(pairs) // 2 + 1, step), *range(-step, -missing - 1, -step)]
        found.append({
            "license": license, "pairs": pairs, "known": known, "rare": rare, "need": len(rare) - missing,
            "least": fewest, "most": most, "shifts": shifts,
        })
    return found


def _with(value: Column, result) -> Column:
    """``result`` of a value that is computed once."""
    return F.transform(F.array(value), result)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _NOT_WORD), "")


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    seconds = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    firsts = F.slice(words, F.lit(1), F.size(seconds))
    return F.zip_with(firsts, seconds, lambda a, b: F.concat_ws(" ", a, b))


def _best_window(pairs: Column, passage: Column, start: Column) -> Column:
    """The window (dice, shorter, first) most like a passage that is expected to begin at pair ``start``."""
    length = F.size(passage["pairs"])

    def window(before: Column, after: Column) -> Column:
        first = F.greatest(start - before, F.lit(0))
        end = F.least(start + length + after, F.size(pairs))

        def compared(own: Column) -> Column:
            common = F.size(F.array_intersect(own, passage["known"]))
            dice = F.when(F.size(own).between(passage["least"], passage["most"]), 2.0 * common / (F.size(own) + F.size(passage["known"])))
            return F.struct(F.coalesce(dice, F.lit(0.0)).alias("dice"), (first - end).alias("shorter"), first.alias("first"))

        return _with(F.array_distinct(F.slice(pairs, first + 1, F.greatest(end - first, F.lit(0)))), compared)

    shifted = F.flatten(F.transform(passage["shifts"], lambda x: F.transform(passage["shifts"], lambda y: window(x, y))))
    return _with(window(F.lit(0), F.lit(0)), lambda straight: F.when(straight["dice"] == 1, straight).otherwise(F.array_max(shifted)))


def license_matches(text: Column, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_DICE) -> Column:
    """All (license, dice, line) of a text whose coefficient is ``least`` or more, in the order of the lines.

    ``line`` has the whole lines that the match touches. Letters count in
    lower case, anything but letters and digits as a gap. A null text, or one
    without two words, has no match.
    """
    passages = [p for name, texts in templates.items() for template in texts for p in _passages(name, template, least)]
    rare = sorted({pair for p in passages for pair in p["rare"]})
    firsts = sorted({pair.split(" ")[0] for pair in rare})
    known = F.from_json(F.lit(json.dumps(passages)), _PASSAGE)
    text = F.coalesce(text, F.lit(""))

    def places(words: Column) -> Column:
        """Where a rare pair of any passage begins."""
        at = lambda i: words[i].isin(firsts) & F.concat_ws(" ", words[i], words[i + 1]).isin(rare)
        return F.when(F.size(words) > 1, F.filter(F.sequence(F.lit(0), F.size(words) - 2), at)).otherwise(F.array().cast("array<int>"))

    def of_passage(passage: Column, pairs: Column, hits: Column) -> Column:
        own = F.filter(hits, lambda i: F.array_contains(passage["rare"], pairs[i]))
        starts = F.array_distinct(F.transform(own, lambda i: i - F.array_position(passage["pairs"], pairs[i]).cast("int") + 1))
        windows = F.filter(F.transform(starts, lambda start: _best_window(pairs, passage, start)), lambda w: w["dice"] >= least)
        return F.transform(windows, lambda w: F.struct(passage["license"].alias("license"), w["dice"].alias("dice"), w["first"].alias("first"), (w["first"] - w["shorter"]).alias("last")))

    def in_lines(found: Column) -> Column:
        """The matches with their lines instead of word numbers; the best one of each licence in the same lines."""
        lines = F.split(text, "\n")
        line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(_words(line)))))
        placed = _with(line_of, lambda of: F.array_sort(F.transform(found, lambda m: F.struct(
            of[m["first"]].alias("first"), of[m["last"]].alias("last"), m["license"].alias("license"), (-m["dice"]).alias("unlike")))))
        same = lambda m, n: (m["first"] == n["first"]) & (m["last"] == n["last"]) & (m["license"] == n["license"])
        best = _with(placed, lambda every: F.filter(every, lambda m, i: F.when(i > 0, ~same(m, F.get(every, i - 1))).otherwise(True)))
        return _with(lines, lambda every: F.transform(best, lambda m: F.struct(
            m["license"].alias("license"), (-m["unlike"]).alias("dice"),
            F.array_join(F.slice(every, m["first"] + 1, m["last"] - m["first"] + 1), "\n").alias("line"))))

    def matches(words: Column, hits: Column) -> Column:
        def of_pairs(pairs: Column) -> Column:
            present = F.array_distinct(F.transform(hits, lambda i: pairs[i]))
            likely = _with(present, lambda p: F.filter(known, lambda k: F.size(F.array_intersect(k["rare"], p)) >= k["need"]))
            return F.flatten(F.transform(likely, lambda passage: of_passage(passage, pairs, hits)))

        return _with(_with(_pairs(words), of_pairs), lambda found: F.when(F.size(found) > 0, in_lines(found)).otherwise(F.array()))

    return _with(_words(text), lambda words: _with(places(words), lambda hits: F.when(F.size(hits) > 0, matches(words, hits)).otherwise(F.array())))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: the licences that its text names or holds, the best coefficient, and the matching lines."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    found = docs.select("doc_id", license_matches(F.col("text")).alias("matches"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.col("matches.license"))).alias("licenses"),
        F.array_max("matches.dice").alias("dice"),
        F.array_distinct(F.col("matches.line")).alias("lines"),
    )
