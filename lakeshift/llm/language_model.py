"""N-gram language-model scores of documents, learned from the documents themselves.

The model is a weighted automaton. Its states are contexts: the root, every
word seen in training, and longer word sequences up to ``order`` - 1. A state
has an arc for each word that followed it in training, and a failure arc to
the context that is one word shorter. With counts c, prior weight m and the
shorter context's probability p(w), the arc of word w from context h weighs

    (c(h w) + m p(w)) / (c(h) + m)

and the failure arc m / (c(h) + m), so the probabilities of all words sum to
one in every state. The root gives word w (c(w) + 0.1) / (N + 0.1 (V + 1)). A
text is read once from left to right, from the start marker to the end marker:
the reader stands in a state, follows failure arcs until the state has an arc
for the next word, takes it, and adds up the logarithms of all arcs on its way.

The automaton grows with the corpus and is never held in one place. Documents
are dealt into blocks. Each block lists the distinct n-grams that it contains
and its own training counts; the lists are cut by hash range, counts of equal
n-grams are summed over all blocks, and each block gets back the totals of
the n-grams it asked for: the part of the automaton that its texts can reach.
A block sends one row per range that it has n-grams of, so never more rows
than it has distinct n-grams.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.words import chunks, mix, words_of

#: Words of the longest n-grams.
ORDER = 3
#: Pseudo-counts that a context's shorter context contributes.
PRIOR_WEIGHT = 20.0
#: Text bytes of the documents that are scored together.
BLOCK_BYTES = 4_000_000
#: Text bytes of the corpus for each hash range of n-grams.
RANGE_BYTES = 16_000_000

#: Words that a reader reads on its own; a longer text has several readers.
LANE_WORDS = 64
#: Training words that are gathered before they are passed on.
WORD_LIST = 1_000_000

_START, _END = np.uint64(1), np.uint64(2)
#: N-grams of two words or more have the upper half of all codes, and there only multiples of 2 ** 16.
_LONGER, _UNUSED_BITS = np.uint64(1 << 63), 16
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Corpus(NamedTuple):
    """Training tokens and distinct ones (end markers included), and text bytes of all documents."""

    tokens: int
    distinct: int
    text_bytes: int


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part of the texts and hash range: the distinct training words."""
    found, tokens, text_bytes = [], 0, 0

    def listed() -> pa.RecordBatch:
        distinct = np.unique(np.concatenate(found))
        cuts = np.searchsorted(distinct >> np.uint64(56), np.arange(257))
        return pa.RecordBatch.from_pydict(
            {
                "share": pa.array(range(256), pa.int32()),
                "codes": pa.array([_pack_codes(distinct[x:y]) for x, y in zip(cuts, cuts[1:])], pa.binary()),
                "tokens": pa.array([tokens, *[0] * 255], pa.int64()),
                "text_bytes": pa.array([text_bytes, *[0] * 255], pa.int64()),
            }
        )

    for batch in batches:
        for a, b in chunks(batch["text"]):
            part = batch.slice(a, b - a)
            words = words_of(part["text"])
            learn = part["learn"].to_numpy(zero_copy_only=False)
            codes = words.code[learn[words.row]]
            found.append(np.unique(codes))
            tokens += len(codes) + int(learn.sum())
            text_bytes += len(words.text)
            if sum(map(len, found)) > WORD_LIST:
                yield listed()
                found, tokens, text_bytes = [], 0, 0
    if found:
        yield listed()


def _count_words(lists: pa.Table) -> pa.Table:
    codes = np.concatenate([_unpack_codes(codes.as_py()) for codes in lists["codes"]])
    sums = {name: [lists[name].to_numpy().sum()] for name in ("tokens", "text_bytes")}
    return pa.table({"distinct": pa.array([len(np.unique(codes))], pa.int64()), **sums})


def measure_corpus(texts: DataFrame) -> Corpus:
    """Count the training tokens of (text, learn)."""
    lists = texts.select("text", "learn").mapInArrow(_word_lists, "share int, codes binary, tokens long, text_bytes long")
    counted = lists.groupBy("share").applyInArrow(_count_words, "distinct long, tokens long, text_bytes long")
    row = counted.agg(F.sum("tokens"), F.sum("distinct"), F.sum("text_bytes")).first()
    tokens, distinct, text_bytes = (value or 0 for value in row)
    return Corpus(tokens, distinct + (tokens > 0), text_bytes)


class Grams:
    """The n-grams of a block of texts, each text between a start and an end marker.

    ``codes`` has the distinct n-grams of all lengths in ascending order, and
    ``length`` their words; ``of[n - 1, i]`` is the index there of the n-gram
    that ends at token i, or -1 where the text has fewer tokens before it.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = words_of(texts)
        rows = np.arange(len(texts))
        self.tokens = np.diff(words.first) + 1
        self.row = np.repeat(rows, self.tokens + 1)
        self.start = words.first[:-1] + 2 * rows
        token = np.empty(len(self.row), np.uint64)
        token[np.arange(len(words.code)) + 2 * words.row + 1] = words.code >> np.uint64(1)
        token[self.start] = _START
        token[self.start + self.tokens] = _END
        place = np.arange(len(token)) - self.start[self.row]
        gram, grams, whole = token, [token], [np.ones(len(token), bool)]
        tag_bits = max(0, order - 2).bit_length()  # so that n-grams of different lengths never share a code
        hashed = np.uint64(2**64 - 2 ** (_UNUSED_BITS + tag_bits))
        for n in range(1, order):
            longer = np.zeros(len(token), np.uint64)
            longer[1:] = mix(gram[:-1] * _STEP + token[1:])
            gram = longer
            grams.append(gram & hashed | _LONGER | np.uint64(n - 1 << _UNUSED_BITS))
            whole.append(place >= n)
        self.codes, index = np.unique(np.concatenate([g[w] for g, w in zip(grams, whole)]), return_inverse=True)
        self.of = np.full((order, len(token)), -1, np.int32)
        self.of[np.array(whole)] = index
        self.length = np.zeros(len(self.codes), np.int8)
        for n, exists in enumerate(whole):
            self.length[self.of[n, exists]] = n + 1

    def counts(self, copies: np.ndarray) -> np.ndarray:
        """How often each distinct n-gram occurs, if row i counts ``copies[i]`` times."""
        total = np.zeros(len(self.codes))
        for index in self.of:
            exists = index >= 0
            total += np.bincount(index[exists], copies[self.row[exists]], minlength=len(self.codes))
        return total.astype(np.int64)

    def cut(self, ranges: int) -> np.ndarray:
        """Where each of ``ranges`` (a power of two) equal hash ranges begins in ``codes``, and the end."""
        if ranges == 1:
            return np.array([0, len(self.codes)])
        firsts = np.arange(ranges, dtype=np.uint64) << np.uint64(64 - ranges.bit_length() + 1)
        return np.append(np.searchsorted(self.codes, firsts), len(self.codes))


def _pack_codes(codes: np.ndarray) -> bytes:
    """Ascending codes as differences, whose upper bytes are mostly zero."""
    return _pack(np.diff(codes, prepend=np.zeros(1, np.uint64)))


def _unpack_codes(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed).view(np.uint64), dtype=np.uint64)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane: those of small numbers are mostly empty."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _distinct_texts(docs: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The distinct texts of a block, and the index of each row's text there."""
    coded = pa.concat_arrays(docs["text"].chunks).fill_null("").dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def _ask(order: int, ranges: int):
    """Per block: its distinct n-grams and their training counts, by hash range."""

    def ask(docs: pa.Table) -> pa.Table:
        texts, text_of = _distinct_texts(docs)
        grams = Grams(texts, order)
        counts = grams.counts(np.bincount(text_of, docs["learn"].to_numpy(), minlength=len(texts)))
        cuts = grams.cut(ranges)
        full = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "block": pa.array([docs["block"][0].as_py()] * len(full), pa.int64()),
                "range": pa.array(full, pa.int64()),
                "codes": pa.array([_pack_codes(grams.codes[cuts[i] : cuts[i + 1]]) for i in full], pa.binary()),
                "counts": pa.array([_pack(counts[cuts[i] : cuts[i + 1]]) for i in full], pa.binary()),
            }
        )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For one hash range: the n-grams' counts over all blocks, in the order in which each block asked."""
    codes = [_unpack_codes(codes.as_py()) for codes in asked["codes"]]
    distinct, index = np.unique(np.concatenate(codes), return_inverse=True)
    counts = np.concatenate([_unpack(counts.as_py()) for counts in asked["counts"]])
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, index, counts)
    ends = np.cumsum([0, *map(len, codes)])
    answers = [_pack(total[index[a:b]]) for a, b in zip(ends, ends[1:])]
    return pa.table({"block": asked["block"], "range": asked["range"], "totals": pa.array(answers, pa.binary())})


class Automaton:
    """The states and arcs that the texts of a block can reach.

    N-gram i of the block is, if training texts have it, the arc of its last
    word from the state of the words before, with the weight ``arc[i]`` and the
    next state ``after[i]``. Unless it has the full length it is a state too,
    with a failure arc to ``shorter[i]`` of the weight ``failure[i]``. Weights
    are log10 probabilities. The root has the number -1 and arcs for all words.
    """

    ROOT = -1

    def __init__(self, grams: Grams, totals: np.ndarray, corpus: Corpus, prior_weight: float):
        order = len(grams.of)
        self.grams, self.seen = grams, totals > 0
        self.depth = np.append(grams.length, 0)  # the root's is last, at -1
        self.shorter = np.full(len(totals), self.ROOT, np.int32)
        chance = (totals + 0.1) / (corpus.tokens + 0.1 * (corpus.distinct + 1))
        for n in range(1, order):
            at = np.flatnonzero(grams.of[n] >= 0)
            gram, context, shorter = grams.of[n, at], grams.of[n - 1, at - 1], grams.of[n - 1, at]
            self.shorter[gram] = shorter
            chance[gram] = (totals[gram] + prior_weight * chance[shorter]) / (totals[context] + prior_weight)
        self.arc = np.log10(chance)
        self.failure = np.log10(prior_weight / (totals + prior_weight))
        self.after = np.where(grams.length < order, np.arange(len(totals), dtype=np.int32), self.shorter)
        self.after[~self.seen] = self.ROOT

    def step(self, state: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read token ``at[i]`` in ``state[i]``: the states reached and the weights of the ways there."""
        state, weight = state.copy(), np.zeros(len(state))
        going = np.arange(len(state))
        while len(going):
            here = state[going]
            arc = self.grams.of[self.depth[here], at[going]]
            found = self.seen[arc] | (here == self.ROOT)
            weight[going] += np.where(found, self.arc[arc], self.failure[here])
            state[going] = np.where(found, self.after[arc], self.shorter[here])
            going = going[~found]
        return state, weight

    def read(self) -> np.ndarray:
        """The weight of every token, read from left to right.

        Long texts are shared by readers that walk side by side. A state
        depends on the last ``order`` - 1 tokens alone, so a reader that starts
        as many tokens early stands where a single one would.
        """
        grams = self.grams
        lanes = -(-(grams.tokens + 1) // LANE_WORDS)
        lane_row = np.repeat(np.arange(len(lanes)), lanes)
        number = np.arange(len(lane_row)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        first = grams.start[lane_row] + number * LANE_WORDS
        end = np.minimum(first + LANE_WORDS, grams.start[lane_row] + grams.tokens[lane_row] + 1)
        at = np.maximum(first - len(grams.of) + 1, grams.start[lane_row])
        state, weights = np.full(len(at), self.ROOT, np.int32), np.zeros(len(grams.row))
        while len(at):
            state, weight = self.step(state, at)
            own = at >= first
            weights[at[own]] = weight[own]
            at = at + 1
            left = at < end
            at, first, end, state = at[left], first[left], end[left], state[left]
        return weights


def _score(order: int, corpus: Corpus, prior_weight: float):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts, text_of = _distinct_texts(docs)
        grams = Grams(texts, order)
        parts = sorted(zip(answers["range"].to_pylist(), answers["totals"], strict=True), key=lambda part: part[0])
        automaton = Automaton(grams, np.concatenate([_unpack(part.as_py()) for _, part in parts]), corpus, prior_weight)
        scored = np.ones(len(grams.row), bool)
        scored[grams.start] = False
        of_text = lambda values: np.add.reduceat(np.where(scored, values, 0), grams.start)[text_of]
        words = grams.of[0]
        return pa.table(
            {
                "id": docs["id"],
                "n_tokens": pa.array(grams.tokens[text_of], pa.int64()),
                "n_known": pa.array(of_text(automaton.seen[words]), pa.int64()),
                "base_score": of_text(automaton.arc[words]),
                "score": of_text(automaton.read()),
            }
        )

    return score


def score_texts(
    docs: DataFrame,
    learn: Column,
    id_column: str = "doc_id",
    text: str = "text",
    order: int = ORDER,
    prior_weight: float = PRIOR_WEIGHT,
) -> DataFrame:
    """Score every text with a model learned from the rows where ``learn`` is true.

    Tokens are runs of anything but ASCII white space, with A-Z as a-z, and
    one end marker; a null or empty text has only that. Returns the id, and

    * ``n_tokens``, and ``n_known`` of them that occur in training texts,
    * ``train_tokens``, the tokens learned from,
    * ``base_score``, the log10 probability by the root's word frequencies,
    * ``score``, the log10 probability by the whole automaton.

    Ids may repeat or be null: every row gets its own line, and rows are dealt
    out by their text and place too. A single text is read in one task, which
    needs about 60 times the text's size in memory.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    corpus = measure_corpus(texts)
    blocks = math.ceil(max(1, corpus.text_bytes) / BLOCK_BYTES)
    ranges = 2 ** math.ceil(math.log2(max(1, corpus.text_bytes / RANGE_BYTES)))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text", F.spark_partition_id()), F.lit(blocks)))
    asked = texts.groupBy("block").applyInArrow(_ask(order, ranges), "block long, range long, codes binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_answer, "block long, range long, totals binary")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(order, corpus, prior_weight),
        f"id {dict(texts.dtypes)['id']}, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
