"""Small NumPy models fitted in one task on a bounded sample of labelled rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import blocks


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(key, text, label) of at most ``rows`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1, and null ids, are left out. The picked ids are the only
    thing broadcast, so its size is bounded by ``rows``.
    """
    picked = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("key"))
        .orderBy("key", "label").limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("key", "text", "label")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], object]) -> Broadcast:
    """Run ``fit(texts, labels)`` over the whole sample in one executor task; broadcast what it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            model = fit(table["text"].combine_chunks(), table["label"].to_numpy().astype(float))
            yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = sample.withColumn("text", F.coalesce("text", F.lit("")))
    trained = sample.repartition(1).sortWithinPartitions("key", "text", "label").mapInArrow(run, "model binary")
    found = trained.head()
    model = pickle.loads(found["model"]) if found else fit(pa.array([], pa.string()), np.zeros(0))
    return sample.sparkSession.sparkContext.broadcast(model)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, width: int,
                 steps: int = 60, rate: float = 0.5, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on sparse rows, by full-batch AdaGrad."""
    weights, seen = np.zeros(width), np.full(width, 1e-8)
    prior = (y.sum() + 1) / (len(y) + 2)
    bias, bias_seen = float(np.log(prior / (1 - prior))), 1e-8
    for _ in range(steps):
        error = sigmoid(np.bincount(rows, weights[columns] * values, len(y)) + bias) - y
        slope = np.bincount(columns, error[rows] * values, width) / max(len(y), 1) + decay * weights
        seen += slope * slope
        weights -= rate * slope / np.sqrt(seen)
        slope = error.mean() if len(y) else 0.0
        bias_seen += slope * slope
        bias -= rate * slope / bias_seen ** 0.5
    return weights, bias


def fit_platt(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities, by Newton steps on smoothed labels."""
    good, bad = y.sum(), len(y) - y.sum()
    if not good or not bad:
        return 0.0, float(np.log((good + 1) / (bad + 1)))
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones_like(margins)], 1)
    point = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ point)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        point = point - np.clip(np.linalg.solve(bend, x.T @ (p - target)), -2, 2)
    return max(0.0, float(point[0])), float(point[1])


def fit_isotonic(scores: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing steps (score, probability), by pooling adjacent violators; use with ``np.interp``."""
    if not len(scores):
        return np.array([0.0]), np.array([0.5])
    points, at = np.unique(scores, return_inverse=True)
    weight = np.bincount(at).astype(float)
    mean = np.bincount(at, y) / weight
    pools: list[list[float]] = []  # mean, weight, first score, last score
    for m, w, s in zip(mean, weight, points):
        pools.append([m, w, s, s])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            m2, w2, _, last = pools.pop()
            m1, w1, first, _ = pools.pop()
            pools.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, first, last])
    x = np.array([s for p in pools for s in (p[2], p[3])])
    # one imagined row of each label keeps small pools off the ends of the scale
    value = np.array([(p[0] * p[1] + y.mean()) / (p[1] + 1) for p in pools]).repeat(2)
    keep = np.append(np.diff(x) > 0, True)
    return x[keep], np.maximum.accumulate(value[keep])


def score_texts(documents: DataFrame, model: Broadcast,
                score: Callable[[object, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``documents`` and a double ``score`` from ``score(model, bytes, bounds)`` of its texts, block by block."""
    own = documents.drop("score")
    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in own.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for first, end, data, bounds in blocks(batch.column(at)):
                rows = batch.slice(first, end - first)
                scores = np.clip(score(model.value, data, bounds), 0, 1)
                yield pa.record_batch([*rows.columns, pa.array(scores)], names=[*rows.schema.names, "score"])

    return own.mapInArrow(run, ", ".join([*columns, "score double"]))
