"""A text quality classifier: naive Bayes features under a linear support vector machine.

Indicators of byte three-grams are scaled by the log-ratio of their smoothed counts in the two
classes. A linear hinge-loss model is then fitted by dual coordinate descent, and its margins
are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import by_batch
from .texts import LOWER, Slice, running_sums, slices, span_fingerprints, words

FEATURES = 1 << 18
#: Indicators of word two-grams of one word: such pairs make up more than these shares of all pairs.
SAME_PAIR_SHARES = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.4])


def indicators(part: Slice) -> Iterator[np.ndarray]:
    """Distinct hashed three-grams of every text, and how often a word follows itself."""
    data = LOWER[part.data].astype(np.uint32)
    codes = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        codes[:-2] = (grams * np.uint32(2654435761)) >> np.uint32(14)
    found = words(part)
    hashes = span_fingerprints(running_sums(part.data), found.starts, found.ends)
    same = np.r_[0, np.cumsum(hashes[1:] == hashes[:-1])] if len(hashes) else np.zeros(1, np.int64)
    for a, b, first, last in zip(part.offsets, part.offsets[1:], found.first, found.first[1:]):
        share = (same[last - 1] - same[first]) / (last - first - 1) if last > first + 1 else 0.0
        marks = np.flatnonzero(share > SAME_PAIR_SHARES).astype(np.uint32) + np.uint32(FEATURES - len(SAME_PAIR_SHARES))
        yield np.unique(np.r_[codes[a:max(a, b - 2)], marks])


@dataclass
class Model:
    """Weights for each feature, already multiplied by its log-count ratio."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        norm = np.sqrt((self.ratio[features] ** 2).sum()) or 1.0
        return float(self.weight[features].sum() / norm + self.bias)

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -30, 30))))


def log_count_ratio(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    share = counts / counts.sum(1, keepdims=True)
    return np.log(share[1] / share[0])


def descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 3) -> tuple[np.ndarray, float]:
    """Fit the hinge loss with an L2 penalty by dual coordinate descent; the bias is one more feature."""
    values = []
    for features in rows:
        x = ratio[features]
        values.append(x / (np.sqrt((x**2).sum()) or 1.0))
    sign, alpha, w, bias = labels * 2.0 - 1, np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (w[rows[i]] @ values[i] + bias) - 1
            step = np.clip(alpha[i] - gradient / 2, 0, cost) - alpha[i]  # the squared norm of a row is 2 with its bias
            if step:
                alpha[i] += step
                w[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
    return w, bias


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to labels, by Newton's method."""
    x = np.c_[margins, np.ones(len(margins))]
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
    return float(max(theta[0], 0.1)), float(theta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on all rows; the curve to probabilities comes from margins of rows left out in turn."""
    ratio = log_count_ratio(rows, labels)
    folds, margins = np.arange(len(rows)) % 3, np.zeros(len(rows))
    for k in range(3):
        part = [r for r, f in zip(rows, folds) if f != k]
        own = log_count_ratio(part, labels[folds != k])
        w, bias = descend(part, labels[folds != k], own)
        model = Model(own, w * own, bias, 1, 0)
        margins[folds == k] = [model.margin(r) for r, f in zip(rows, folds) if f == k]
    w, bias = descend(rows, labels, ratio)
    return Model(ratio, w * ratio, bias, *calibrate(margins, labels))


def train(docs: DataFrame, labels: DataFrame, most: int = 6000) -> Model | None:
    """Learn from texts of ``docs`` whose ``doc_id`` has one ``label``, 0 or 1, in ``labels``.

    At most ``most`` labelled rows are used, chosen by a hash of their id, so the driver holds
    a bounded number of feature lists. Ids with contradicting or null labels are left out.
    Returns None when a class has no rows.
    """
    chosen = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch["text"]):
            yield pa.RecordBatch.from_arrays([
                *(batch[c][part.first:part.last] for c in ("doc_id", "label")), pa.array([x.tobytes() for x in indicators(part)], pa.binary()),
            ], ["doc_id", "label", "features"])

    rows = by_batch(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int")),
                    features, "doc_id long, label int, features binary").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    if rows["label"].nunique() < 2:
        return None
    return fit([np.frombuffer(x, np.uint32) for x in rows["features"]], rows["label"].to_numpy(np.int64))


def score(docs: DataFrame, model: Model | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``: how likely each whole text is of label 1, from 0 to 1.

    Null and empty texts get the score of a text without features; without a model all get 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch["text"]):
            scores = [shared.value.score(x) if shared.value else 0.5 for x in indicators(part)]
            yield pa.RecordBatch.from_arrays([*(batch[c][part.first:part.last] for c in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    return by_batch(docs.select(*dict.fromkeys([*keep, "text"])), scored, docs.select(*keep).schema.add("score", "double"))
