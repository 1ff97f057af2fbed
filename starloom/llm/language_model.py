"""Scores texts with a log-bilinear language model trained on the corpus.

The model predicts the class of each word from the two before it. The most
frequent words are classes of their own; others share one with words of the
same ending. A context word at each position is turned by that position's
matrix, the sum is compared with every class vector, and a softmax makes it a
distribution. A word's chance within its class comes from counts over the whole
training corpus, so every text has a proper, comparable probability.

Training is noise-contrastive: the model learns to tell real next classes from
drawn ones, which needs no sum over all classes. Every task trains on its own
share of the documents and Spark averages the parameters, round by round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.text import raw, read_documents, words
from starloom.operators.staging import stage

#: Ends every text and counts as a token; no word is empty.
END = b""
#: Classes: the most frequent tokens, then frequent endings, then other endings.
TOKEN_CLASSES, ENDING_CLASSES, OTHER_CLASSES = 256, 240, 16
CLASSES = TOKEN_CLASSES + ENDING_CLASSES + OTHER_CLASSES
ENDING = 3
#: Tokens whose counts go to every task, about 3 MB. Others are joined.
FREQUENT = 100_000
WIDTH = 24
BATCH = 1024
NOISE = 48
RATE = 0.1
#: Each round trains on another share of the documents, from the last average.
ROUNDS = 2
COUNTED = 500_000
SMOOTHING = 0.5


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``token`` and ``count`` over all words and ends of the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in raw(batch.column(0)):
                counts.update(words(text))
                counts[END] += 1
                if len(counts) > COUNTED:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return docs.select(text_col).mapInArrow(count, "token binary, count long").groupBy("token").agg(
        F.sum("count").alias("count"))


def _counted(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      ["token", "count"])


@dataclass
class Vocabulary:
    """Frequent tokens with their counts, and the totals of the ending classes."""

    frequent: list[tuple[bytes, int]]
    endings: dict[bytes, int]
    class_counts: np.ndarray
    class_sizes: np.ndarray
    total: int
    distinct: int

    def __post_init__(self):
        self.index = {token: i for i, (token, _) in enumerate(self.frequent)}
        self.counts = np.array([count for _, count in self.frequent], np.int64)
        #: log10 of what a token's smoothed count is divided by, within its class.
        self.class_weight = np.log10(self.class_counts + SMOOTHING * (self.class_sizes + 1))
        self.classes = np.array([self.class_of(token) for token, _ in self.frequent], np.int64)

    def class_of(self, token: bytes) -> int:
        at = self.index.get(token, FREQUENT)
        return at if at < TOKEN_CLASSES else self._ending_class(token)

    def _ending_class(self, token: bytes) -> int:
        ending = token[-ENDING:]
        return self.endings.get(ending, CLASSES - OTHER_CLASSES + zlib.crc32(ending) % OTHER_CLASSES)

    def lookup(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The index of each token among the frequent ones, -1 for others, and
        its class."""
        at = np.fromiter((self.index.get(t, -1) for t in tokens), np.int64, len(tokens))
        classes = self.classes[at] if len(self.classes) else np.zeros(len(tokens), np.int64)
        for i in np.flatnonzero(at < 0).tolist():
            classes[i] = self._ending_class(tokens[i])
        return at, classes


def _least_count(counts: DataFrame) -> int:
    """The count from which on there are at most ``FREQUENT`` tokens, to about 5%. Read off a
    histogram of a few hundred bars, so that only those tokens go to the driver."""
    bar = F.floor(F.log2("count") * 16)
    bars = counts.groupBy(bar.alias("bar")).agg(F.count("*").alias("tokens"), F.min("count").alias("least"))
    least, taken = 1 << 62, 0
    for _, tokens, count in sorted(bars.collect(), reverse=True):
        taken += tokens
        if taken > FREQUENT:
            break
        least = count
    return least


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """What tasks need to know of ``counts``; its size is bounded."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    above = counts.where((F.col("count") >= _least_count(counts)) | (F.col("token") == F.lit(END))).collect()
    frequent = sorted(((bytes(r.token), r["count"]) for r in above), key=lambda t: (t[0] != END, -t[1], t[0]))
    own = [token for token, _ in frequent[:TOKEN_CLASSES]]
    endings = stage(counts.where(~F.col("token").isin(own)).groupBy(F.substring("token", -ENDING, ENDING).alias("ending"))
                    .agg(F.sum("count").alias("count"), F.count("*").alias("size")), "endings")
    top = endings.orderBy(F.desc("count"), "ending").limit(ENDING_CLASSES).collect()
    known = {bytes(row.ending): TOKEN_CLASSES + i for i, row in enumerate(top)}
    rest = endings.where(~F.col("ending").isin(list(known))).groupBy(
        (F.crc32("ending") % OTHER_CLASSES).alias("other")).agg(F.sum("count").alias("count"), F.sum("size").alias("size"))
    class_counts, sizes = np.zeros(CLASSES), np.zeros(CLASSES)
    for i, (_, count) in enumerate(frequent[:TOKEN_CLASSES]):
        class_counts[i], sizes[i] = count, 1
    for i, row in [*((TOKEN_CLASSES + i, r) for i, r in enumerate(top)),
                   *((CLASSES - OTHER_CLASSES + r.other, r) for r in rest.collect())]:
        class_counts[i], sizes[i] = row["count"], row["size"]
    return Vocabulary(frequent, known, class_counts, sizes, total[0], total[1])


class LogBilinear:
    """Parameters as rows of one matrix: context vectors, class vectors, a
    matrix for each of the two positions, and the classes' biases."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        parts = np.split(rows, np.cumsum([CLASSES, CLASSES, WIDTH, WIDTH]))
        self.context, self.target, self.before, self.last, biases = parts
        self.bias = biases.reshape(-1)[:CLASSES]

    @classmethod
    def start(cls, class_counts: np.ndarray) -> LogBilinear:
        """Small random vectors and the classes' log frequencies as biases, so
        that an untrained model predicts by frequency."""
        height = 2 * CLASSES + 2 * WIDTH + -(-CLASSES // WIDTH)
        rows = np.random.default_rng(0).normal(0, 0.1, (height, WIDTH)).astype(np.float32)
        model = cls(rows)
        model.bias[:] = np.log(_frequencies(class_counts))
        return model

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables a, b and z such that the log10 probability of class w after
        the classes u, v is a[u, w] + b[v, w] - z[u, v]. The sum over all
        classes is one matrix product for all pairs of context words."""
        first = self.context @ self.before @ self.target.T + self.bias
        second = self.context @ self.last @ self.target.T
        first -= first.max(axis=1, keepdims=True)  # drops out in z
        second -= second.max(axis=1, keepdims=True)
        sums = np.exp(first.astype(np.float64)) @ np.exp(second.astype(np.float64)).T
        return first / np.log(10), second / np.log(10), np.log10(np.maximum(sums, 1e-300))


def _frequencies(class_counts: np.ndarray) -> np.ndarray:
    return (class_counts + SMOOTHING) / (class_counts + SMOOTHING).sum()


def _scatter(into: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Adds each value to its row; repeated rows add up."""
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    into[found] += np.add.reduceat(values[order], starts)


class Trainer:
    """Noise-contrastive steps with step sizes adapted to each parameter."""

    def __init__(self, rows: np.ndarray, class_counts: np.ndarray):
        self.model = LogBilinear(rows.copy())
        self.squares = np.full_like(rows, 1e-6)
        self.noise = _frequencies(class_counts)
        self.log_noise = np.log(NOISE * self.noise).astype(np.float32)
        self.random = np.random.default_rng(1)

    def step(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> None:
        """Learns from classes ``w`` that followed ``u`` and ``v``."""
        m = self.model
        drawn = self.random.choice(CLASSES, NOISE, p=self.noise)
        cu, cv = m.context[u], m.context[v]
        predicted = cu @ m.before + cv @ m.last
        real = np.einsum("ij,ij->i", predicted, m.target[w]) + m.bias[w] - self.log_noise[w]
        fake = predicted @ m.target[drawn].T + m.bias[drawn] - self.log_noise[drawn]
        up = (1 / (1 + np.exp(np.clip(real, -30, 30)))).astype(np.float32)  # towards real
        down = (-1 / (1 + np.exp(np.clip(-fake, -30, 30)))).astype(np.float32)  # away from drawn

        gradient = LogBilinear(np.zeros_like(m.rows))
        pull = up[:, None] * m.target[w] + down @ m.target[drawn]
        _scatter(gradient.target, w, up[:, None] * predicted)
        np.add.at(gradient.target, drawn, down.T @ predicted)
        gradient.bias += np.bincount(w, up, CLASSES) + np.bincount(drawn, down.sum(axis=0), CLASSES)
        gradient.before += cu.T @ pull
        gradient.last += cv.T @ pull
        _scatter(gradient.context, u, pull @ m.before.T)
        _scatter(gradient.context, v, pull @ m.last.T)
        gradient.rows /= len(w)
        self.squares += gradient.rows ** 2
        m.rows += RATE * gradient.rows / np.sqrt(self.squares)


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one before each; ends stand before the start."""
    padded = np.concatenate([[0, 0], classes])
    return padded[:-2], padded[1:-1]


def _train_share(vocabulary: Vocabulary, rows: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trainer, waiting, seen = Trainer(rows, vocabulary.class_counts), [], 0

    def learn(everything: bool) -> None:
        nonlocal waiting
        u, v, w = (np.concatenate(part) for part in zip(*waiting))
        full = len(w) if everything else len(w) - len(w) % BATCH
        for at in range(0, full, BATCH):
            trainer.step(*(part[at:min(at + BATCH, full)] for part in (u, v, w)))
        waiting = [(u[full:], v[full:], w[full:])]

    for batch in batches:
        for text in raw(batch.column(0)):
            _, classes = vocabulary.lookup([*words(text), END])
            waiting.append((*_contexts(classes), classes))
            seen += len(classes)
            if len(waiting) > 64:
                learn(False)
    if seen:
        learn(True)
        values = trainer.model.rows.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(values)), pa.int32()), pa.array(np.full(len(values), seen), pa.int64()),
             pa.array(list(values), pa.list_(pa.float64()))], ["row", "tokens", "parameters"])


def train(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> LogBilinear:
    """A model trained once over all texts of ``docs``. Each task's parameters
    count in the average by the tokens it has seen."""
    model = LogBilinear.start(vocabulary.class_counts)
    for round_ in range(ROUNDS):
        share = docs.where(F.pmod(F.xxhash64(text_col), F.lit(ROUNDS)) == round_).select(text_col)
        trained = share.mapInArrow(partial(_train_share, vocabulary, model.rows),
                                   "row int, tokens long, parameters array<double>")
        weighted = [(F.sum(F.col("parameters")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"p{i}") for i in range(WIDTH)]
        averaged = trained.groupBy("row").agg(*weighted).orderBy("row").collect()
        if averaged:
            model = LogBilinear(np.array([row[1:] for row in averaged], np.float32))
    return model


_SCORED = "n_tokens long, n_known long, base double, model double, rare array<binary>"


def _score(vocabulary: Vocabulary, rows: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores up to the counts of rare words, which are listed: each of them
    still adds the logarithm of its smoothed count to both scores."""
    first, second, sums = LogBilinear(rows).log_probabilities()
    smoothed = np.log10(vocabulary.counts + SMOOTHING)
    whole = np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    within = np.where(np.arange(CLASSES) < min(TOKEN_CLASSES, len(vocabulary.frequent)), 0.0, vocabulary.class_weight)
    for batch in batches:
        found = []
        for text in raw(batch.column(1)):
            tokens = [*words(text), END]
            at, w = vocabulary.lookup(tokens)
            u, v = _contexts(w)
            known = at[at >= 0]
            frequent = smoothed[known].sum()
            grouped = smoothed[known[known >= TOKEN_CLASSES]].sum()
            found.append((len(tokens), len(known), frequent - len(tokens) * whole,
                          (first[u, w] + second[v, w] - sums[u, v] - within[w]).sum() + grouped,
                          [tokens[i] for i in np.flatnonzero(at < 0).tolist()]))
        columns = list(zip(*found)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                         ["row", *(f.split()[0] for f in _SCORED.split(", "))])


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: LogBilinear, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_tokens``, ``n_known`` (seen in
    training), ``base_score`` (log10 probability by smoothed frequency alone) and
    ``score`` (by the model). A NULL text is an empty one: just its end."""
    source = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row"),
                         F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["row"], *T._parse_datatype_string(_SCORED).fields])
    scored = stage(source.mapInArrow(partial(_score, vocabulary, model.rows), schema)
                   .withColumn("position", F.monotonically_increasing_id()), "scored")
    rare = scored.select("position", F.explode("rare").alias("token")).join(counts, "token", "left")
    sums = rare.groupBy("position").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("sum"), F.count("count").alias("seen"))
    extra = F.coalesce("sum", F.lit(0.0))
    return scored.join(sums, "position", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("base") + extra).alias("base_score"), (F.col("model") + extra).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by the CRC-32 of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 1


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by the model and by word frequency;
    both learn from the four fifths that are not held out."""
    docs = read_documents(spark, data_dir).select("doc_id", held_out().alias("held_out"), "text")
    known = docs.where(~F.coalesce("held_out", F.lit(False)))
    counts = stage(count_tokens(known), "token-counts")
    vocabulary = build_vocabulary(counts)
    scored = score(docs, counts, vocabulary, train(known, vocabulary))
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known",
                         F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")
