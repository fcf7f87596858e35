"""Quality of documents by voting rules whose accuracies are estimated without labels.

Each rule votes that a text is fit for training, votes that it is not, or
abstains. Expectation-maximisation over the counts of all vote patterns
estimates how common fit documents are and how often each rule votes for
documents of either kind; together the votes give each document a probability.
So a rule that also dislikes fit documents counts for little. Each kind of
unfit document is known to two rules at least, since the estimates rest on
rules that agree.
Everything that touches texts is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
A_WORD = r"[^\x20\x09-\x0D]"
#: Fewer words than this, or a larger share of words in repeated windows, fail a document at once.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: What is assumed of the rules before any votes are counted, and how many documents that is worth.
FIT_SHARE, FOR_FIT, FOR_UNFIT = 0.8, 0.999, 0.7
ASSUMED_DOCUMENTS = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _removed(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that match."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""
    windows = F.when(
        F.size(words) > 2,
        F.transform(
            F.slice(words, F.lit(1), F.size(words) - 2),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<long>"))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda place, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - place, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["window"] == x["window"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | same(x, i + 1))
        return _let(F.array_sort(F.transform(twice, lambda x: x["place"])), covered)

    def count(codes: Column) -> Column:
        ordered = F.array_sort(F.transform(codes, lambda code, i: F.struct(code.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(codes)) < F.size(codes), _let(ordered, repeated)).otherwise(F.lit(0).cast("long"))

    return _let(windows, count)


def text_signals(text: Column) -> Column:
    """Counts that the rules look at, as one struct; a null text counts as empty.

    ``word_chars`` are the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    line, ``n_repeat_words`` words in three-word windows that occur again.
    """
    text = F.coalesce(text, F.lit(""))

    def signals(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _removed(text, r"[#*$%&|<>]+").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            F.sqrt(F.size(words)).alias("root_words"),
            _removed(text, r"\p{Lu}+").alias("n_capitals"),
            _removed(text, r"!+").alias("n_exclamations"),
        )

    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(A_WORD))
    return _let(words, lambda w: _let(lines, lambda x: signals(w, x)))


class Rule(NamedTuple):
    """Votes for a document while ``part`` of ``whole`` is at most ``good``, against it from ``bad`` on, else abstains.

    A smaller whole than ``least`` counts as that many, so a few repeats do not condemn a short text.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float
    least: int = 0

    def vote(self, signals: Column) -> Column:
        """1, -1 or 0; a share of nothing abstains."""
        share = F.try_divide(signals[self.part], F.greatest(signals[self.whole], F.lit(self.least)))
        return F.when(share <= self.good, 1).when(share >= self.bad, -1).otherwise(0)


RULES = (
    Rule("long_words", "word_chars", "n_words", 8, 12),
    Rule("short_words", "n_words", "word_chars", 1 / 3.5, 1 / 2.5),
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.2, 0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.15, 0.4, 50),
    Rule("capitals", "n_capitals", "word_chars", 0.15, 0.3),
    Rule("exclamations", "n_exclamations", "n_words", 0.05, 0.2),
    Rule("symbol_characters", "n_symbols", "word_chars", 0.01, 0.05),
    Rule("few_words", "root_words", "n_distinct_words", 0.2, 0.3, 15),  # distinct words grow about as the root of all
)


class VoteModel(NamedTuple):
    """The share of fit documents, and each rule's chance to vote for a fit and for an unfit one."""

    fit_share: float
    for_fit: tuple[float, ...]
    for_unfit: tuple[float, ...]

    def log_odds(self, votes: list) -> Column | float:
        """Log odds of being fit, from votes as numbers or columns."""
        total = math.log(self.fit_share / (1 - self.fit_share))
        for vote, fit, unfit in zip(votes, self.for_fit, self.for_unfit, strict=True):
            good, bad = math.log(fit / unfit), math.log((1 - fit) / (1 - unfit))
            if isinstance(vote, Column):
                total = F.when(vote == 1, good).when(vote == -1, bad).otherwise(0.0) + total
            else:
                total += good if vote == 1 else bad if vote == -1 else 0
        return total


def estimate_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, turns: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    The assumed rates weigh as much as ``ASSUMED_DOCUMENTS`` documents, so no
    rule becomes certain and small tables give sound estimates. Without
    patterns they are the result.
    """
    assumed = model = VoteModel(FIT_SHARE, (FOR_FIT,) * n_rules, (FOR_UNFIT,) * n_rules)
    estimate = lambda found, of, before: (found + ASSUMED_DOCUMENTS * before) / (of + ASSUMED_DOCUMENTS)
    for _ in range(turns if patterns else 0):
        fit = [(votes, n / (1 + math.exp(-model.log_odds(votes))), n) for votes, n in patterns]
        unfit = [(votes, n - good) for votes, good, n in fit]
        rates = []
        for before, kind in ((assumed.for_fit, [(votes, good) for votes, good, _ in fit]), (assumed.for_unfit, unfit)):
            voted = [sum(n for votes, n in kind if votes[i]) for i in range(n_rules)]
            in_favour = [sum(n for votes, n in kind if votes[i] > 0) for i in range(n_rules)]
            rates.append(tuple(map(estimate, in_favour, voted, before)))
        share = estimate(sum(good for _, good, _ in fit), sum(n for _, n in patterns), assumed.fit_share)
        model = VoteModel(share, *rates)
    return model


def judge(signals: DataFrame, column: str = "signals", rules: tuple[Rule, ...] = RULES) -> Column:
    """The probability that a document is fit for training, from its column of text signals.

    Counts all vote patterns of ``signals`` (at most three to the power of the
    number of rules) and estimates the rules' accuracies from them.
    """
    rule_votes = [rule.vote(F.col(column)) for rule in rules]
    votes = signals.select(*(vote.alias(rule.name) for rule, vote in zip(rules, rule_votes, strict=True)))
    patterns = votes.groupBy(*votes.columns).agg(F.count("*")).collect()
    model = estimate_votes([(tuple(row)[:-1], row[-1]) for row in patterns], len(rules))
    return 1 / (1 + F.exp(-model.log_odds(rule_votes)))


def fit_documents(docs: DataFrame, text: str = "text", least_probability: float = 0.5) -> DataFrame:
    """The documents that are fit for training by the vote of all rules; columns stay as they are.

    No rule votes on a text without words, so it counts like the average document.
    """
    signals = "_".join([*docs.columns, "signals"])  # a name that no column has
    judged = docs.withColumn(signals, text_signals(F.col(text))).checkpoint()  # they cost more than storing the texts
    return judged.where(judge(judged, f"`{signals}`") >= least_probability).drop(signals)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per document: its signals, whether it fails the base rule, and whether it is kept.

    The base rule fails short and mostly repeated texts; the others are kept
    if the votes of all rules make them more likely fit than not.
    """
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    signals = docs.select("doc_id", text_signals(F.col("text")).alias("signals")).checkpoint()
    probability = judge(signals)
    n_words, n_repeat_words = F.col("signals.n_words"), F.col("signals.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    return signals.select(
        "doc_id",
        *(f"signals.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (probability >= 0.5)).alias("kept"),
        probability.alias("fit_probability"),
    )
