"""Scoring of texts by a log-bilinear language model.

The model predicts a word's class from the two words before it: their vectors,
weighted by position, add up to a predicted vector, and its product with the
vector of each class, plus a bias, gives the class's score. Each of the most
frequent words is a class of its own; all other words share one, within which a
word's probability follows its count. So every text has a normalised
probability, unseen words included.

Training uses noise-contrastive estimation in numpy, which needs no
normalisation. Each task of Spark trains a copy of the same first model on all
of its texts, and the copies are averaged by their number of tokens, in a tree.
The vocabulary and its counts come from all training texts.

For scoring, one batch of matrix products normalises the classes after every
possible pair of words. Counts of the most frequent words travel with the tasks,
and those of all other words, which no document holds in large numbers, are
joined in Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged

#: The end of a text; no word is empty.
END = ""
CLASSES = 512
DIMENSIONS = 16
#: Words whose counts every task holds, and the longest of them.
FREQUENT_WORDS = 100_000
FREQUENT_WORD_CHARS = 64
NOISE_SAMPLES = 25
BATCH = 4096
LEARNING_RATE = 0.05
#: Different words a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000


def text_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``text``; each text also counts one ``END``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text_words(text))
                counts[b""] += 1
                if len(counts) > COUNTED_AT_ONCE:
                    yield as_rows(counts)
                    counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [word.decode() for word in counts], "n": list(counts.values())}).astype(
            {"word": object, "n": "int64"})

    return texts.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Frequent(NamedTuple):
    """The most frequent words, ``END`` first, with their counts."""

    words: tuple[bytes, ...]
    counts: np.ndarray

    def places(self) -> dict[bytes, int]:
        return {word: k for k, word in enumerate(self.words)}

    @classmethod
    def of(cls, counts: DataFrame) -> Frequent:
        """At most ``FREQUENT_WORDS`` short words are read from the corpus counts."""
        end = F.col("word") == END
        rows = (counts.where(F.length("word") <= FREQUENT_WORD_CHARS)
                .orderBy(end.desc(), F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
        if not rows:
            return cls((b"",), np.zeros(1))
        return cls(tuple(row["word"].encode() for row in rows), np.array([row["n"] for row in rows], float))


class Model(NamedTuple):
    """Vectors of context words and of classes, weights of the two positions, and biases."""

    context: np.ndarray
    target: np.ndarray
    position: np.ndarray
    bias: np.ndarray

    @classmethod
    def first(cls, shares: np.ndarray) -> Model:
        """Small random vectors, with the classes' frequencies as biases."""
        random = np.random.default_rng(7)
        vectors = random.normal(0, 0.1, (2, len(shares), DIMENSIONS))
        return cls(*(part.astype(np.float32) for part in (
            vectors[0], vectors[1], np.ones((2, DIMENSIONS)), np.log(shares))))

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return self.context[before[:, 0]] * self.position[0] + self.context[before[:, 1]] * self.position[1]


def pairs_before(classes: np.ndarray) -> np.ndarray:
    """For each class of a text that ends with ``END`` the two before it; texts start after an ``END``."""
    padded = np.concatenate([[1, 1], classes[:-1]])
    return np.stack([padded[:-1], padded[1:]], axis=1)


def _summed(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(at, column, size) for column in rows.T], axis=1).astype(np.float32)


def gradient(model: Model, before: np.ndarray, seen: np.ndarray, noise: np.ndarray, shares: np.ndarray) -> Model:
    """How to change the model to tell the words seen from noise drawn by ``shares``."""
    context, target, position, bias = model
    log_noise = np.log(NOISE_SAMPLES * shares).astype(np.float32)
    predicted = model.predicted(before)
    score = (predicted * target[seen]).sum(axis=1) + bias[seen] - log_noise[seen]
    up = 1 / (1 + np.exp(np.clip(score, -30, 30)))
    score = predicted @ target[noise].T + bias[noise] - log_noise[noise]
    down = -1 / (1 + np.exp(-np.clip(score, -30, 30)))
    to_predicted = up[:, None] * target[seen] + down @ target[noise]
    to_target, to_bias = _summed(seen, up[:, None] * predicted, len(shares)), np.bincount(seen, up, len(shares)).astype(np.float32)
    np.add.at(to_target, noise, down.T @ predicted)
    np.add.at(to_bias, noise, down.sum(axis=0))
    to_context = sum(_summed(before[:, k], to_predicted * position[k], len(shares)) for k in (0, 1))
    to_position = np.stack([(to_predicted * context[before[:, k]]).sum(axis=0) for k in (0, 1)])
    return Model(to_context, to_target, to_position, to_bias)


class Trainer:
    """Steps whose size shrinks with what each weight has moved before."""

    def __init__(self, shares: np.ndarray):
        self.shares, self.model, self.tokens = shares, Model.first(shares), 0
        self.moved = [np.full_like(part, 1e-6) for part in self.model]
        self.random = np.random.default_rng(11)

    def learn(self, before: np.ndarray, seen: np.ndarray) -> None:
        for at in range(0, len(seen), BATCH):
            noise = self.random.choice(len(self.shares), NOISE_SAMPLES, p=self.shares)
            change = gradient(self.model, before[at:at + BATCH], seen[at:at + BATCH], noise, self.shares)
            for moved, part in zip(self.moved, change):
                moved += part ** 2
            self.model = Model(*(weights + LEARNING_RATE * part / np.sqrt(moved)
                                 for weights, part, moved in zip(self.model, change, self.moved)))
        self.tokens += len(seen)


def word_numbers(words: list[bytes], places: dict[bytes, int]) -> np.ndarray:
    """The place of each word, and of the end, among the frequent ones; -1 for other words."""
    return np.fromiter(map(places.get, [*words, b""], repeat(-1)), np.int64, len(words) + 1)


def word_classes(numbers: np.ndarray, classes: int) -> np.ndarray:
    """Class 0 for words that share one, ``END`` as 1, and so on by frequency."""
    return np.where(numbers < classes - 1, numbers + 1, 0)  # -1, for other words, gives 0 too


def class_shares(frequent: Frequent, total: int, classes: int) -> np.ndarray:
    """The smoothed share of each class in the training tokens."""
    own = frequent.counts[:classes - 1]
    counts = np.concatenate([[max(total - own.sum(), 0)], own]) + 1
    return counts / counts.sum()


def train_on_all(texts: DataFrame, frequent: Frequent, total: int, classes: int) -> Model:
    """The average of the models that the tasks train on their texts."""
    shares = class_shares(frequent, total, classes)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer, places = Trainer(shares), frequent.places()
        before, seen, waiting = [], [], 0
        for text in (text for batch in batches for text in batch["text"]):
            found = word_classes(word_numbers(text_words(text), places), classes)
            before.append(pairs_before(found))
            seen.append(found)
            waiting += len(found)
            if waiting >= BATCH:
                trainer.learn(np.concatenate(before), np.concatenate(seen))
                before, seen, waiting = [], [], 0
        if waiting:
            trainer.learn(np.concatenate(before), np.concatenate(seen))
        if trainer.tokens:
            yield pd.DataFrame({"tokens": [trainer.tokens],
                                "weights": [np.concatenate([part.ravel() for part in trainer.model])]})

    first = Model.first(shares)
    learned = staged(texts.select("text").mapInPandas(learn, "tokens long, weights array<double>"), "task-models")
    if learned.isEmpty():
        return first
    tokens, weights = (learned.rdd.map(lambda row: (row["tokens"], row["tokens"] * np.array(row["weights"])))
                       .treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1])))
    parts = np.split(weights / tokens, np.cumsum([x.size for x in first])[:-1])
    return Model(*(part.reshape(x.shape) for part, x in zip(parts, first)))


class Scorer:
    """Log-probabilities of classes, normalised once for every pair of classes before."""

    def __init__(self, model: Model):
        self.model = model
        size = len(model.bias)
        self.normaliser = np.empty((size, size))
        for k in range(size):
            pairs = np.stack([np.full(size, k), np.arange(size)], axis=1)
            scores = model.predicted(pairs) @ model.target.T + model.bias
            highest = scores.max(axis=1)
            self.normaliser[k] = highest + np.log(np.exp(scores - highest[:, None]).sum(axis=1))

    def log10(self, classes: np.ndarray) -> float:
        """The sum of log10 probabilities of a text's classes."""
        before = pairs_before(classes)
        scores = (self.model.predicted(before) * self.model.target[classes]).sum(axis=1) + self.model.bias[classes]
        return float((scores - self.normaliser[before[:, 0], before[:, 1]]).sum() / np.log(10))


@lru_cache(maxsize=1)
def _scorer(sizes: tuple[int, int], weights: bytes) -> Scorer:
    size, dims = sizes
    parts = np.split(np.frombuffer(weights), np.cumsum([size * dims, size * dims, 2 * dims]))
    return Scorer(Model(parts[0].reshape(size, dims), parts[1].reshape(size, dims), parts[2].reshape(2, dims), parts[3]))


def text_scores(docs: DataFrame, frequent: Frequent, model: Model) -> DataFrame:
    """For every row the sums over its frequent words, and its other words with their numbers."""
    classes, weights = len(model.bias), b"".join(x.astype(np.float64).tobytes() for x in model)

    @F.pandas_udf("n_tokens long, n_known long, frequent double, shared double, n_shared long, classes double, "
                  "others array<struct<word:string,times:long>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer, logs, places = _scorer((classes, DIMENSIONS), weights), np.log10(frequent.counts + 1), frequent.places()
        for batch in batches:
            rows = []
            for text in batch:
                words = text_words(text)
                numbers = word_numbers(words, places)
                found, other = word_classes(numbers, classes), numbers < 0
                counts = Counter(compress(words, other.tolist()))
                own = numbers[~other]
                rows.append((len(numbers), int((frequent.counts[own] > 0).sum()), logs[own].sum(),
                             logs[own[own >= classes - 1]].sum(), int((found == 0).sum()), scorer.log10(found),
                             [{"word": w.decode(), "times": n} for w, n in counts.items()]))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "frequent", "shared", "n_shared", "classes", "others"])

    return docs.withColumn("s", score("text")).drop("text").select("*", "s.*").drop("s")


def score_texts(docs: DataFrame, held_out: Column, classes: int = CLASSES) -> DataFrame:
    """Base and model score of every row of ``docs``, learned from the rows not ``held_out``.

    ``base_score`` is the text's log10 probability by add-one smoothed counts,
    with one place for all unseen words, and ``score`` that by the model. A NULL
    text is empty and has one token, its end. A NULL in ``held_out`` counts as
    false. Repeated rows are scored and learned from each. Without training
    texts both scores follow from the smoothing alone.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = staged(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = Frequent.of(counts)
    classes = min(classes, len(frequent.words) + 1)
    model = train_on_all(training, frequent, total, classes)
    scored = staged(text_scores(rows, frequent, model).withColumn("row", F.monotonically_increasing_id()), "text-scores")

    others = scored.select("row", F.explode("others").alias("o")).select("row", "o.*")
    joined = (others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("other"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("other_known")))
    own = frequent.counts[:classes - 1]
    shared_mass = float(total - own.sum() + distinct - (own > 0).sum() + 1)
    other = F.coalesce("other", F.lit(0.0))
    base = F.col("frequent") + other - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    score = F.col("classes") + F.col("shared") + other - F.col("n_shared") * float(np.log10(shared_mass))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"))
