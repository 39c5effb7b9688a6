"""Gradient-boosted trees, grown for all classes and several training sets at once.

Boosting takes many small steps one after another, so what counts is how many Spark jobs it needs.
Here one job serves one level of the trees of every class and every training set. Each task counts
its own rows by tree node and feature bin; only these counts reach the driver, which picks the splits.

The method is that of MLlib's binary boosting: logistic loss, trees fitted to its gradient by
least squares, one model per class whose positive probabilities are normalised.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task gets about, as long as there are fewer tasks than cores, and at most. A level takes a task
# few milliseconds for so many rows, less than it takes to start one more task.
TASK_ROWS = 100_000
MOST_TASK_ROWS = 1_000_000

# Values per feature and task from which the split candidates are chosen.
SUMMARY_VALUES = 4096

# Scores build on those of the round before; after so many rounds they are stored, which ends that chain.
STORE_EVERY = 20

KEPT = StorageLevel.MEMORY_AND_DISK


def leaves(values: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The leaf of each column of ``values`` in a full binary tree whose nodes stand level by level."""
    n = values.shape[1]
    flat, at = values.ravel(), np.arange(n)
    leaf = np.zeros(n, np.intp)
    for level in range((len(features) + 1).bit_length() - 1):
        node = leaf + (2 ** level - 1)
        leaf = 2 * leaf + ~(flat[features[node] * n + at] <= cuts[node])
    return leaf


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Class probabilities of boosted trees; ``trees`` holds the nodes and leaves of every round and class."""

    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector", typeConverter=TypeConverters.toString)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "class probabilities", typeConverter=TypeConverters.toString)
    shape = Param(Params._dummy(), "shape", "rounds, classes and depth", typeConverter=TypeConverters.toListInt)
    trees = Param(Params._dummy(), "trees", "split features, cuts and leaf values as base64 doubles",
                  typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCol: str = "features", probabilityCol: str = "probability", shape: list | None = None,
                 trees: str = ""):
        super().__init__()
        self._setDefault(featuresCol="features", probabilityCol="probability", shape=[0, 1, 0], trees="")
        self._set(**self._input_kwargs)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split features and cuts (round, class, node) and leaf values (round, class, leaf)."""
        rounds, classes, depth = self.getOrDefault(self.shape)
        inner = 2 ** depth - 1
        packed = np.frombuffer(base64.b64decode(self.getOrDefault(self.trees)), "<f8").reshape(rounds, classes, 3 * inner + 1)
        return packed[..., :inner].astype(np.intp), packed[..., inner:2 * inner], packed[..., 2 * inner:]

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = df.sparkSession.sparkContext.broadcast(self.arrays())

        @F.arrow_udf("array<double>")
        def probabilities(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.float64()))
            features, cuts, values = trees.value
            rounds, classes = features.shape[:2]
            x = np.ascontiguousarray(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T)
            margin = np.zeros((len(vectors), classes))
            for r in range(rounds):
                for c in range(classes):
                    margin[:, c] += values[r, c][leaves(x, features[r, c], cuts[r, c])]
            p = 1 / (1 + np.exp(-2 * margin))
            p /= p.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, classes), pa.int32()), p.ravel())

        return df.withColumn(self.getOrDefault(self.probabilityCol),
                             array_to_vector(probabilities(vector_to_array(self.getOrDefault(self.featuresCol)))))


def _packed(batches):
    """Feature vectors and class codes of each batch as the bytes of two arrays."""
    for b in batches:
        if b.num_rows:
            yield pa.record_batch({"x": [b.column(0).flatten().to_numpy(zero_copy_only=False).tobytes()],
                                   "y": [b.column(1).to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()]})


def _blocks(sets: Sequence[DataFrame], features_col: str, label_col: str):
    """(key, features by rows, class codes) of the rows of each set, in as few partitions as their number needs."""
    sc = sets[0].sparkSession.sparkContext
    sizes = [rows.count() for rows in sets]

    def tasks(n):
        return max(1, min(sc.defaultParallelism, n // TASK_ROWS), math.ceil(n / MOST_TASK_ROWS))

    def blocks(key, rows):
        def whole(packed):
            packed = list(packed)
            if packed:
                y = np.concatenate([np.frombuffer(p.y, np.uint8) for p in packed])
                x = np.concatenate([np.frombuffer(p.x, np.float64) for p in packed]).reshape(len(y), -1)
                yield key, np.ascontiguousarray(x.T), y

        rows = rows.select(vector_to_array(features_col).alias("x"), F.col(label_col).alias("y"))
        parts = tasks(sizes[key])
        rows = rows.repartition(parts) if rows.rdd.getNumPartitions() < parts else rows.coalesce(parts)
        return rows.mapInArrow(_packed, "x binary, y binary").rdd.mapPartitions(whole)

    return sc.union([blocks(key, rows) for key, rows in enumerate(sets)]).coalesce(tasks(sum(sizes)))


def _summed(counted):
    """The counts and sums of each key, added up."""
    totals: dict = {}
    for key, counts, sums in counted:
        if key in totals:
            totals[key][0][...] += counts
            totals[key][1][...] += sums
        else:
            totals[key] = counts, sums
    return [(key, *both) for key, both in totals.items()]


def _summary(block):
    """Per feature, its distinct values with their counts, or evenly spaced ones if they are many."""
    key, x, _ = block
    out = []
    for row in x:
        values, counts = np.unique(row, return_counts=True)
        if len(values) > SUMMARY_VALUES:
            ends = np.linspace(0, len(row), SUMMARY_VALUES + 1).astype(np.intp)
            values, counts = np.sort(row)[ends[1:] - 1], np.diff(ends)
        out.append((values, counts))
    return key, out


def split_candidates(summaries: Sequence, bins: int) -> list[np.ndarray]:
    """Per feature at most ``bins`` - 1 cuts, between neighbouring values and with about as many rows between them."""
    cuts = []
    for feature in zip(*summaries):
        values, place = np.unique(np.concatenate([v for v, _ in feature]), return_inverse=True)
        below = np.cumsum(np.bincount(place, np.concatenate([c for _, c in feature])))
        between = (values[:-1] + values[1:]) / 2
        if len(between) >= bins:
            wanted = below[-1] * np.arange(1, bins) / bins
            between = between[np.unique(np.minimum(np.searchsorted(below, wanted), len(between) - 1))]
        cuts.append(between)
    return cuts


def _best_splits(counts: np.ndarray, sums: np.ndarray, allowed: np.ndarray):
    """Per node (feature, bin, gains, means left and right) of the split that leaves the least squared error.

    ``counts`` and ``sums`` are by (node, feature, bin).
    """
    n, s = counts.cumsum(axis=2), sums.cumsum(axis=2)
    all_n, all_s = n[:, :1, -1:], s[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n
    gain[(n == 0) | (n == all_n) | ~allowed[:, :, None]] = -np.inf
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    feature, cut = np.divmod(best, counts.shape[2])
    node = np.arange(len(gain))
    left_n, left_s = n[node, feature, cut], s[node, feature, cut]
    right_n, right_s = all_n[:, 0, 0] - left_n, all_s[:, 0, 0] - left_s
    gains = gain[node, feature, cut] > 1e-12 * np.maximum(all_n[:, 0, 0], 1)
    return feature, cut, gains, left_s / np.maximum(left_n, 1), right_s / np.maximum(right_n, 1)


def fit_boosted(sets: Sequence[DataFrame], classes: int, features_col: str, label_col: str, probability_col: str,
                rounds: int = 100, rate: float = 0.1, depth: int = 3, subsample: float = 1.0, colsample: float = 1.0,
                bins: int = 256, seed: int = 42) -> list[BoostedTrees]:
    """Boosted trees for each training set; ``label_col`` holds class codes from 0."""
    sc = sets[0].sparkSession.sparkContext
    raw = _blocks(sets, features_col, label_col).persist(KEPT)
    summaries = raw.map(_summary).collect()
    candidates = [split_candidates([s for k, s in summaries if k == key], bins) for key in range(len(sets))]
    width = len(candidates[0])

    def start(part, blocks):
        for place, (key, x, y) in enumerate(blocks):
            binned = np.stack([np.searchsorted(c, row).astype(np.uint8) for c, row in zip(candidates[key], x)])
            target = np.where(y == np.arange(classes)[:, None], 1.0, -1.0)
            # The first trees are fitted to the classes themselves.
            yield (part, place), key, binned, y, np.zeros(target.shape), target

    def advance(trees, scale):
        def step(block):
            part, key, binned, y, margin, _ = block
            features, cuts, values = trees[key]
            margin = margin + np.stack([scale * values[c][leaves(binned, features[c], cuts[c])] for c in range(classes)])
            sign = np.where(y == np.arange(classes)[:, None], 1.0, -1.0)
            return part, key, binned, y, margin, 4 * sign / (1 + np.exp(2 * sign * margin))
        return step

    def count(trees, level, number):
        def step(block):
            part, key, binned, _, _, target = block
            if subsample < 1:
                kept = np.random.default_rng([seed, number, *part]).random(binned.shape[1]) < subsample
                binned, target = np.ascontiguousarray(binned[:, kept]), target[:, kept]
            features, cuts, _ = trees[key]
            counts, sums = np.empty((2, classes, 2 ** level, width, bins))
            inner = 2 ** level - 1
            for c in range(classes):
                node = leaves(binned, features[c, :inner], cuts[c, :inner]) * bins
                for f in range(width):
                    cell = node + binned[f]
                    counts[c, :, f] = np.bincount(cell, minlength=2 ** level * bins).reshape(-1, bins)
                    sums[c, :, f] = np.bincount(cell, target[c], 2 ** level * bins).reshape(-1, bins)
            return key, counts, sums
        return step

    rng = np.random.default_rng(seed)
    tried = max(1, math.ceil(colsample * width))
    state = raw.mapPartitionsWithIndex(start).persist(KEPT)
    before, grown = raw, []
    for number in range(rounds):
        trees = [(np.zeros((classes, 2 ** depth - 1), np.intp), np.full((classes, 2 ** depth - 1), bins),
                  np.zeros((classes, 1))) for _ in sets]
        for level in range(depth):
            step = count(trees, level, number)
            totals = _summed(state.mapPartitions(lambda blocks, step=step: _summed(map(step, blocks))).collect())
            if before is not None:
                before.unpersist()
                before = None
            for key, counts, sums in totals:
                features, cuts, means = trees[key]
                nodes = classes * 2 ** level
                allowed = rng.random((nodes, width)).argsort(axis=1) < tried
                feature, cut, gains, left, right = _best_splits(counts.reshape(nodes, width, bins),
                                                                sums.reshape(nodes, width, bins), allowed)
                if not level:
                    means = (sums[:, 0, 0].sum(axis=1) / counts[:, 0, 0].sum(axis=1))[:, None]
                # A node without a gain sends every row left, and both its children keep its mean.
                here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                features[:, here] = np.where(gains, feature, 0).reshape(classes, -1)
                cuts[:, here] = np.where(gains, cut, bins).reshape(classes, -1)
                both = np.where(gains[:, None], np.stack([left, right], axis=1), means.reshape(-1, 1))
                trees[key] = features, cuts, both.reshape(classes, -1)
        scale = rate if number else 1.0
        grown.append([(f, c, scale * v) for f, c, v in trees])
        if number + 1 < rounds:
            before, state = state, state.map(advance(trees, scale)).persist(KEPT)
            if (number + 1) % STORE_EVERY == 0:
                state.checkpoint() if sc.getCheckpointDir() else state.localCheckpoint()
    state.unpersist()
    return [_model([g[key] for g in grown], candidates[key], features_col, probability_col, depth)
            for key in range(len(sets))]


def _model(grown: list, candidates: list, features_col: str, probability_col: str, depth: int) -> BoostedTrees:
    """The transformer of these trees, their bins turned back into feature values."""
    features, cuts, values = (np.stack(a) for a in zip(*grown))
    edges = np.full((len(candidates), max(len(c) for c in candidates) + 1), np.inf)
    for f, c in enumerate(candidates):
        edges[f, :len(c)] = c
    cuts = edges[features, np.minimum(cuts, edges.shape[1] - 1)]
    packed = np.concatenate([features, cuts, values], axis=2).astype("<f8")
    return BoostedTrees(featuresCol=features_col, probabilityCol=probability_col,
                        shape=[packed.shape[0], packed.shape[1], depth], trees=base64.b64encode(packed.tobytes()).decode())
