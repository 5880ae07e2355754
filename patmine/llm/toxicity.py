"""Toxicity scores from a small convolutional network over words.

A word is embedded by the sum of hashed pieces (the word and its beginnings), so
inflected forms of a known word are known too.  Filters over one, two and three
words are followed by their greatest value in the text and a logistic output.
The network is trained in numpy on a bounded sample of labelled documents; part
of the sample sets one threshold for each language, which is told by function
words in the text itself.  Scores are shifted such that 0.5 is the threshold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patmine.llm.corpus import read_table, spare_name

SAMPLE_ROWS = 2_000
"""Most labelled documents of each class that are used for training."""
SAMPLE_CHARS = 20_000
"""Longer documents are scored like all others, but not used for training."""
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 8, 4, (1, 2, 3)
WORDS_KEPT = 100_000
MARKS = ".,;:!?&|()\"'"

FUNCTION_WORDS = {
    word: n for n, words in enumerate((
        "the and of to is that with for was", "der die und von das mit ist den zu",
        "le les et des une dans pour du est", "el los y del por con una las se"))
    for word in words.split()
}
LANGUAGES = 4


def pieces(word: str) -> list[int]:
    """Buckets of a word and of its first four, five and six letters."""
    word = word.lower().strip(MARKS)
    return [zlib.crc32(x.encode()) % BUCKETS for x in (f"{word}>", word[:4], word[:5], word[:6])]


@dataclass
class Network:
    """Weights of the network and, in each Python worker, the filter values of the words met so far."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    shift: np.ndarray = field(default_factory=lambda: np.zeros(LANGUAGES))

    def __post_init__(self):
        self.known: dict[str, int] = {}

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "values", "languages")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.known = {}

    @classmethod
    def start(cls, odds: np.ndarray) -> Network:
        """Small random weights; the first dimension begins with the evidence of each bucket."""
        rng = np.random.default_rng(1)
        table = rng.normal(0, 0.05, (BUCKETS, SIZE))
        table[:, 0] = odds
        filters = [rng.normal(0, 0.1, (width, SIZE, FILTERS)) for width in WIDTHS]
        for weights in filters:
            weights[:, 0, 0] = 1 / len(weights)
        output = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
        output[::FILTERS] = 1.0
        return cls(table, filters, output, -2.0)

    def _pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Greatest value of each filter over embedded words, and where it is."""
        values, places = [], []
        for weights in self.filters:
            width = len(weights)
            if len(words) < width:
                values.append(np.zeros(FILTERS))
                places.append(np.zeros(0, int))
                continue
            found = sum(words[i:len(words) - width + 1 + i] @ weights[i] for i in range(width))
            places.append(found.argmax(0))
            values.append(np.maximum(found.max(0), 0))
        return np.concatenate(values), places

    def learn(self, buckets: np.ndarray, toxic: int, rate: float) -> None:
        """One gradient step on a text given by the buckets of its words."""
        words = self.table[buckets].mean(1)
        pooled, places = self._pooled(words)
        error = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - toxic
        back = error * self.output * (pooled > 0)
        self.output -= rate * error * pooled
        self.bias -= rate * error
        for n, (weights, at) in enumerate(zip(self.filters, places)):
            if len(at):
                part = back[n * FILTERS:(n + 1) * FILTERS]
                for i in range(len(weights)):
                    step = part[:, None] * weights[i].T
                    weights[i] -= rate * part * words[at + i].T
                    np.subtract.at(self.table, buckets[at + i], rate * step[:, None, :] / buckets.shape[1])

    def _learn_words(self, new: list[str]) -> None:
        """Filter values of new words, kept for the texts to come."""
        if len(self.known) > WORDS_KEPT or not self.known:
            self.known, self.values, self.languages = {}, np.zeros((0, sum(WIDTHS) * FILTERS), np.float32), np.zeros(0, np.int8)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        vectors = self.table[np.array([pieces(x) for x in new])].mean(1)
        values = np.concatenate([vectors @ weights[i] for weights in self.filters for i in range(len(weights))], 1)
        self.values = np.concatenate([self.values, values.astype(np.float32)])
        self.languages = np.concatenate([self.languages, np.array([FUNCTION_WORDS.get(x.lower(), LANGUAGES) for x in new], np.int8)])

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Output before the logistic function, and the language, of each text."""
        split = [x.split() for x in texts]
        if len(self.known) > WORDS_KEPT:
            self.known = {}
        new = [x for x in set().union(*split) if x not in self.known]
        if new:
            self._learn_words(new)
        out, languages = np.full(len(texts), self.bias), np.zeros(len(texts), int)
        for n, words in enumerate(split):
            if not words:
                continue
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            values, column, pooled = self.values[at], 0, []
            for width in WIDTHS:
                if len(words) >= width:
                    found = sum(values[i:len(words) - width + 1 + i, column + i * FILTERS:column + (i + 1) * FILTERS] for i in range(width))
                    pooled.append(np.maximum(found.max(0), 0))
                else:
                    pooled.append(np.zeros(FILTERS))
                column += width * FILTERS
            out[n] += np.concatenate(pooled) @ self.output
            languages[n] = np.bincount(self.languages[at], minlength=LANGUAGES + 1)[:LANGUAGES].argmax()
        return out, languages

    def scores(self, texts: list[str]) -> np.ndarray:
        margins, languages = self.margins(texts)
        return 1 / (1 + np.exp(-np.clip(margins - self.shift[languages], -30, 30)))


def train(texts: list[str], toxic: list[int], rounds: int = 3) -> Network:
    """A network fitted to three quarters of the texts, with thresholds from the rest."""
    marks = np.array(toxic)
    split = [np.array([pieces(x) for x in text.split()] or [pieces("")]) for text in texts]
    order = np.random.default_rng(2).permutation(len(texts))
    fit, rest = order[len(order) // 4:], order[:len(order) // 4]
    # In how many toxic and clean texts each bucket occurs; rare ones say little.
    seen = np.zeros((2, BUCKETS))
    for i in fit:
        seen[marks[i], np.unique(split[i])] += 1
    share = max(marks[fit].mean(), 1e-3) if len(fit) else 0.5
    prior = 10 * min(1.0, len(fit) / 500) + 1
    odds = np.log((seen[1] + prior * share) / (seen.sum(0) + prior) / share)
    network = Network.start(np.clip(odds, -1, 3))
    rng = np.random.default_rng(3)
    for n in range(rounds):
        for i in rng.permutation(fit):
            network.learn(split[i], int(marks[i]), 0.05 / (n + 1))
    margins, languages = network.margins([texts[i] for i in order])
    judged = marks[order]
    used = np.arange(len(order)) < len(rest)
    for language in range(LANGUAGES):
        own = used & (languages == language)
        if min(judged[own].sum(), (1 - judged[own]).sum()) < 5:  # too few to go by: all texts of the sample
            own = np.ones(len(order), bool)
        network.shift[language] = _threshold(margins[own], judged[own])
    return network


def _threshold(margins: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the widest gap with the least errors; a clean text called toxic counts thrice."""
    if not len(margins) or toxic.min() == toxic.max():
        return 0.0
    order = np.argsort(margins)
    margins, toxic = margins[order], toxic[order]
    missed = np.r_[0, np.cumsum(toxic)]
    wrong = np.r_[0, np.cumsum((1 - toxic)[::-1])][::-1]
    errors = missed + 3 * wrong
    gaps = np.r_[0, np.diff(margins), 0]
    best = max(np.flatnonzero(errors == errors.min()), key=lambda i: gaps[i])
    return float((margins[max(best - 1, 0)] + margins[min(best, len(margins) - 1)]) / 2)


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` documents of each class, chosen by a hash of their ids."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").where(usable).select("doc_id", "toxic")
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionAll(part)
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    found = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect()
    found.sort(key=lambda r: (r.doc_id, r.text, r.toxic))
    return [r.text for r in found], [r.toxic for r in found]


def scored(docs: DataFrame, network: Network, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text in ``column``.

    Null texts count as empty.  Repeated rows get equal scores.  A column of
    that name is replaced; all others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        return pd.Series(np.concatenate([shared.value.scores(texts[i:i + 256]) for i in range(0, len(texts), 256)] or [np.zeros(0)]))

    return docs.withColumn(column, score(F.coalesce(F.col("text"), F.lit(""))))


def held_out() -> Column:
    """Documents that are never used for training: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame) -> Network:
    return train(*training_sample(docs, labels, ~held_out()))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is judged toxic, all columns unchanged."""
    score = spare_name(docs, "toxicity")
    return scored(docs, fitted(docs, labels), score).where(F.col(score) < 0.5).select(*docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, fitted(docs, read_table(spark, folder, "labels"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
