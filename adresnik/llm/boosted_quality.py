"""Document quality scored by gradient-boosted trees over statistics of the whole text.

The statistics are computed once for every document; a bounded sample of labelled ones trains the
trees on histograms of binned values. The fitted trees are flat arrays, so that scoring walks all
rows of a batch through a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from adresnik.llm.host_rules import measured
from adresnik.llm.storage import labelled_sample, stored
from adresnik.llm.words import WHITESPACE, Texts, chunks, runs

MAX_TRAINING_ROWS = 20_000
CLASSES = {
    "upper": np.isin(np.arange(256), np.arange(65, 91)),
    "digit": np.isin(np.arange(256), np.arange(48, 58)),
    "stop": np.isin(np.arange(256), list(b".?,;:")),
    "shout": np.isin(np.arange(256), list(b"!")),
    "table": np.isin(np.arange(256), list(b"|\t")),
    "foreign": np.arange(256) >= 0xC0,
}


def statistics(texts: Texts) -> np.ndarray:
    """One row of numbers per text; all are finite, also for an empty text."""
    words, letters, symbols, repeated_lines, repeated_words, lines = measured(texts)
    found = runs(texts, WHITESPACE)
    different = np.unique(found.text_of * (len(found) + 1) + found.codes) // (len(found) + 1)
    different = np.bincount(different, minlength=len(texts))
    n, chars = np.maximum(words, 1), np.maximum(letters, 1)
    shares = [texts.count(np.flatnonzero(c[texts.data])) / chars for c in CLASSES.values()]
    columns = [
        np.log1p(words), letters / n, words / np.maximum(lines, 1), symbols / chars, repeated_lines / np.maximum(lines, 1),
        repeated_words / n, different / n, different / np.sqrt(n), *shares,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def statistics_column(text: pa.Array) -> pa.Array:
    rows = np.concatenate([statistics(t) for t in chunks(text)] or [np.zeros((0, 1), np.float32)])
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


@dataclass
class Trees:
    """Complete binary trees side by side: node i has children 2i + 1 and 2i + 2; the last level holds values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64) -> Trees:
    """Boost trees on the logistic loss. Without both labels every score is the share of label 1, or a half."""
    share = np.clip(labels.mean(), 0.001, 0.999) if len(labels) else 0.5
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not 0 < labels.sum() < len(labels):
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), depth, start)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
    features, thresholds, values = [], [], []
    total = np.full(len(rows), start)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            place = (node - first) * bins
            g, h = (
                np.stack([np.bincount(place + b, w, n * bins).reshape(n, bins) for b in binned]).cumsum(axis=2)
                for w in (gradient, weight)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.transpose(1, 0, 2).reshape(n, -1)
            choice = best.argmax(axis=1)
            for k in np.flatnonzero(best[np.arange(n), choice] > 1e-6):
                f, cut = divmod(int(choice[k]), bins)
                feature[first + k], threshold[first + k] = f, edges[f][min(cut, len(edges[f]) - 1)]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), depth, start)


def score_quality(
    documents: DataFrame, labels: DataFrame, in_training: F.Column, label_column: str = "quality",
    id_column: str = "doc_id", text_column: str = "text", max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Each document's id, whether it was held out of training, and its score from 0 to 1.

    ``in_training`` is a condition on ``doc_id``; other documents' labels are never read. About
    ``max_training_rows`` labelled documents, chosen by a hash of their id, train the trees. One row
    per input row; a null text counts as empty; null labels and ids are not used for training.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), arrow_udf(statistics_column, "array<float>")(F.col(text_column)).alias("x")
    )
    rows = stored(rows.withColumn("held_out", ~F.coalesce(in_training, F.lit(False))), "quality-statistics")
    labels = labels.select("doc_id", F.col(label_column).alias("label")).filter("label IS NOT NULL").filter(in_training)
    chosen = labelled_sample(labels, max_training_rows)
    sample = rows.join(chosen, "doc_id").select("doc_id", "x", "label").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(sample["x"]) if len(sample) else np.zeros((0, 1), np.float32)
    trees = fit(x, sample["label"].to_numpy(float))

    def score(x: pa.Array) -> pa.Array:
        return pa.array(trees.score(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)) if len(x) else [], pa.float64())

    return rows.select("doc_id", "held_out", arrow_udf(score, "double")("x").alias("score"))
