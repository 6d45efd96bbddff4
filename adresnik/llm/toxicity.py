"""Toxicity of texts from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the vectors that its spelling and its beginnings hash to, so that
unseen endings of a known stem still count. Filters of several widths slide over the whole text, the
highest response of each filter is kept, and a logistic layer turns these into a score. The
threshold that marks a text as toxic is calibrated for each language on texts the network has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.storage import labelled_sample, stored
from adresnik.llm.words import NOT_ALPHANUMERIC, Texts, chunks, runs, word_hashes

MAX_TRAINING_ROWS = 10_000
BUCKETS = 1 << 15
DIMENSIONS = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
STEM_BYTES = (4, 5, 6)
#: Scores from which on a text may count as toxic; calibration chooses among them.
THRESHOLDS = np.linspace(0.2, 0.8, 13)


def hashed_features(words: pa.LargeBinaryArray) -> np.ndarray:
    """The buckets of each word: one for the whole word, one for each of its beginnings."""
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2], np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
    features = [word_hashes(words)]
    stem = np.zeros(len(words), np.uint64)
    for k in range(max(STEM_BYTES)):
        long_enough = offsets[:-1] + k < offsets[1:]
        stem[long_enough] = stem[long_enough] * np.uint64(257) + data[offsets[:-1][long_enough] + k] + np.uint64(1)
        if k + 1 in STEM_BYTES:
            mixed = (stem + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            features.append(mixed ^ (mixed >> np.uint64(31)))
    return (np.stack(features, axis=1) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class Encoded:
    """Texts as word codes with the feature buckets behind each code; text i has words first[i]:first[i + 1]."""

    codes: np.ndarray
    features: np.ndarray
    first: np.ndarray

    def shifted(self, by: int) -> np.ndarray:
        """The code of the word ``by`` places on in the same text, or the number of codes past its end."""
        out = np.full(len(self.codes), len(self.features))
        out[: len(out) - by] = self.codes[by:]
        for k in range(1, by + 1):
            ends = self.first[1:] - k
            out[ends[ends >= self.first[:-1]]] = len(self.features)
        return out


def encode(texts: Texts) -> Encoded:
    words = runs(texts.lowered(), NOT_ALPHANUMERIC)
    return Encoded(words.codes, hashed_features(words.distinct), words.first)


@dataclass
class Network:
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    _squares: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    @classmethod
    def new(cls, seed: int = 7) -> Network:
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        return cls(
            normal(BUCKETS, DIMENSIONS, scale=0.1), [normal(w, DIMENSIONS, FILTERS, scale=0.3) for w in WIDTHS],
            np.zeros((len(WIDTHS), FILTERS), np.float32), normal(len(WIDTHS), FILTERS, scale=0.3), np.zeros(1, np.float32),
        )

    def pooled(self, texts: Encoded, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest response of each filter in each text, not below zero, and on request where it stands."""
        embedded = self.vectors[texts.features].sum(axis=1)
        n = len(texts.first) - 1
        best, where = np.zeros((n, len(WIDTHS), FILTERS), np.float32), []
        filled = np.flatnonzero(np.diff(texts.first))
        for w, kernel in enumerate(self.filters):
            response = np.zeros((len(texts.codes), FILTERS), np.float32)
            for k in range(len(kernel)):
                table = np.vstack([embedded @ kernel[k], np.zeros((1, FILTERS), np.float32)])
                response += table[texts.shifted(k)]
            if len(filled):
                best[filled, w] = np.maximum.reduceat(response, texts.first[filled], axis=0) + self.bias[w]
            if places:
                at = np.zeros((n, FILTERS), np.int64)
                for i in filled:
                    at[i] = texts.first[i] + response[texts.first[i] : texts.first[i + 1]].argmax(axis=0)
                where.append(at)
        return np.maximum(best, 0), where

    def score(self, texts: Encoded) -> np.ndarray:
        return self.probability(self.pooled(texts)[0])

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        total = (pooled * self.output).sum(axis=(1, 2)) + self.offset[0]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30).astype(float)))

    def step(self, name: str, values: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        squares = self._squares.setdefault(name, np.full_like(values, 1e-4))
        squares += gradient**2
        values -= rate * gradient / np.sqrt(squares)

    def learn(self, texts: Encoded, labels: np.ndarray, rate: float = 0.05) -> None:
        """One step of gradient descent; only the words behind the highest responses receive a gradient."""
        pooled, where = self.pooled(texts, places=True)
        error = ((self.probability(pooled) - labels) / len(labels)).astype(np.float32)
        live = (pooled > 0) * error[:, None, None] * self.output
        embedded = np.vstack([self.vectors[texts.features].sum(axis=1), np.zeros((1, DIMENSIONS), np.float32)])
        word_gradient = np.zeros_like(embedded)
        for w, kernel in enumerate(self.filters):
            change = np.zeros_like(kernel)
            if len(texts.codes):
                for k in range(len(kernel)):
                    word = texts.shifted(k)[np.minimum(where[w], len(texts.codes) - 1)]
                    change[k] = np.einsum("nfd,nf->df", embedded[word], live[:, w])
                    np.add.at(word_gradient, word, live[:, w][..., None] * kernel[k].T[None])
            self.step(f"filter{w}", kernel, change, rate)
        vectors = np.zeros_like(self.vectors)
        touched = np.flatnonzero(np.abs(word_gradient[:-1]).sum(axis=1))
        np.add.at(vectors, texts.features[touched], word_gradient[touched][:, None])
        self.step("vectors", self.vectors, vectors, rate)
        self.step("output", self.output, (pooled * error[:, None, None]).sum(axis=0), rate)
        self.step("bias", self.bias, live.sum(axis=0), rate)
        self.step("offset", self.offset, error.sum(keepdims=True), rate)


def train(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 64, min_steps: int = 200, seed: int = 7) -> Network:
    """Fit a network in at least ``epochs`` passes and ``min_steps`` steps; with one label only, it keeps its start."""
    network, random = Network.new(seed), np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    network.offset[:] = np.log(share / (1 - share))
    column = pa.array(texts, pa.large_string())
    passes = max(epochs, -(-min_steps * batch // max(1, len(texts))))
    for _ in range(passes if 0 < labels.sum() < len(labels) else 0):
        order = random.permutation(len(texts))
        for rows in np.split(order, np.arange(batch, len(order), batch)):
            [chunk] = chunks(column.take(pa.array(rows)), chunk_bytes=1 << 62)
            network.learn(encode(chunk), labels[rows])
    return network


def best_threshold(counts: np.ndarray) -> float:
    """The threshold with the highest F1 value; of equally good ones the middle.

    ``counts`` has the number of harmless and of toxic texts (rows) that reach 0, 1, ... of the THRESHOLDS.
    """
    reaching = counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
    f1 = 2 * reaching[1] / np.maximum(1, reaching.sum(axis=0) + counts[1].sum())
    return float(np.median(THRESHOLDS[f1 >= f1.max() - 1e-12]))


def calibrate(scored: DataFrame, min_toxic: int = 20) -> dict[str | None, float]:
    """A threshold per language with enough toxic examples; the one under None serves all others.

    Every row of ``scored`` (language, label, score) counts; only the counts reach the driver.
    """
    reached = sum((F.col("score") >= float(t)).cast("int") for t in THRESHOLDS)
    counted = scored.groupBy("language", (F.col("label") > 0).cast("int").alias("toxic"), reached.alias("reached")).count()
    counts: dict[str | None, np.ndarray] = {}
    for language, toxic, k, n in counted.collect():
        counts.setdefault(language, np.zeros((2, len(THRESHOLDS) + 1), np.int64))[toxic, k] += n
    total = sum(counts.values(), np.zeros((2, len(THRESHOLDS) + 1), np.int64))
    thresholds: dict[str | None, float] = {None: best_threshold(total) if total[1].any() else 0.5}
    own = {k: best_threshold(c) for k, c in counts.items() if k is not None and c[1].sum() >= min_toxic}
    return thresholds | own


@dataclass
class ToxicityModel:
    network: Network
    thresholds: dict[str | None, float]

    def score(self, text: F.Column) -> F.Column:
        """Toxicity of a text column from 0 to 1; a null text is scored as an empty one."""
        network = self.network

        def scores(column: pa.Array) -> pa.Array:
            parts = [network.score(encode(chunk)) for chunk in chunks(column)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return arrow_udf(scores, "double").asNondeterministic()(text)  # evaluated once, also below a filter

    def threshold(self, language: F.Column) -> F.Column:
        """The calibrated threshold of a language column; unknown and null languages share one."""
        named = [(F.lit(k), F.lit(v)) for k, v in self.thresholds.items() if k is not None]
        default = F.lit(self.thresholds[None])
        return F.coalesce(F.create_map(*[x for pair in named for x in pair])[language], default) if named else default


def fit_network(
    documents: DataFrame, labels: DataFrame, in_training: F.Column, label_column: str, id_column: str, text_column: str,
    max_training_rows: int,
) -> tuple[ToxicityModel, DataFrame]:
    """A model without thresholds of its own yet, and the training labels that its network has not seen."""
    labels = labels.select("doc_id", F.col(label_column).alias("label")).filter("label IS NOT NULL").filter(in_training)
    chosen = labelled_sample(labels, max_training_rows)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas()
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    sample = sample[np.arange(len(sample)) % 5 != 4]
    model = ToxicityModel(train(sample["text"].tolist(), sample["label"].to_numpy(np.float32)), {None: 0.5})
    model.network._squares.clear()
    learned = documents.sparkSession.createDataFrame([(i,) for i in sample["doc_id"].tolist()], labels.select("doc_id").schema)
    return model, labels.join(F.broadcast(learned), "doc_id", "leftanti")


def train_toxicity(
    documents: DataFrame, labels: DataFrame, in_training: F.Column, label_column: str = "toxic",
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit the network and its thresholds on labelled documents for which ``in_training`` holds.

    The network learns from four fifths of at most about ``max_training_rows`` documents, chosen by a hash
    of their id and brought to the driver. All other labelled documents are scored on the executors and
    calibrate the thresholds. Without labels every score is a half.
    """
    model, unseen = fit_network(documents, labels, in_training, label_column, id_column, text_column, max_training_rows)
    scored = documents.select(
        F.col(id_column).alias("doc_id"), F.col(language_column).alias("language"), model.score(F.col(text_column)).alias("score")
    )
    model.thresholds = calibrate(scored.join(unseen, "doc_id"))  # no text is shuffled
    return model


def score_documents(
    documents: DataFrame, labels: DataFrame, in_training: F.Column, keep: list[str] | None = None, label_column: str = "toxic",
    id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train as ``train_toxicity`` does and score the same documents: (row, score, threshold) for each of them.

    ``row`` holds the columns named in ``keep``, or all. Each text is scored once: the scores are
    written, and both the thresholds and the result are taken from there. Repeated rows stay; a null
    text is scored as an empty one, and a null language has the threshold shared by rare languages.
    """
    model, unseen = fit_network(documents, labels, in_training, label_column, id_column, text_column, max_training_rows)
    scored = stored(documents.select(
        F.struct(*(keep or ["*"])).alias("row"), F.col(id_column).alias("doc_id"), F.col(language_column).alias("language"),
        model.score(F.col(text_column)).alias("score"),
    ), "toxicity-scores")
    model.thresholds = calibrate(scored.select("doc_id", "language", "score").join(unseen, "doc_id"))
    return scored.select("row", "score", model.threshold(F.col("language")).alias("threshold"))
