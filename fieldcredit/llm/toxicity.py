"""Toxicity: gradient-boosted trees over a few dense features of each text, with isotonic calibration.

The features are densities of a lexicon of toxic words, how near those words stand to a
second-person pronoun, and rates of capitals, punctuation and obfuscated spelling. The
lexicon is learned from one half of the labelled sample; trees and calibration use the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fitting import fit_in_task, fit_isotonic, labelled_sample, score_texts, sigmoid
from .texts import AS_IS, IS_DIGIT, IS_LETTER, PLAIN, Block, blocks

SAMPLE_ROWS = 8000
MIN_SCORE = 0.3
TREES, DEPTH, RATE, BINS = 80, 3, 0.15, 32

#: Second-person pronouns of English, German, French and Spanish.
PRONOUNS = ("you your yours yourself du dich dir dein deine euch euer tu te toi ton ta vous votre vos "
            "tú ti tus usted ustedes vosotros").split()

#: Characters that stand for letters in disguised words.
_disguise = IS_DIGIT | np.isin(AS_IS, list(b"*@$!#"))


def _hashes(words: list[str]) -> np.ndarray:
    column = pa.array(words, pa.string())
    return np.sort(np.concatenate([Block(data, bounds, PLAIN).words() for _, _, data, bounds in blocks(column)]))


def fit_lexicon(texts: pa.Array, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that label-1 texts hold far more often, and the log-odds of each."""
    words, owners, at = [], [], 0
    for _, _, data, bounds in blocks(texts):
        block = Block(data, bounds, PLAIN)
        words.append(block.words())
        owners.append(block.text_of_word + at)
        at += len(bounds) - 1
    if not at:
        return np.zeros(0, np.uint64), np.zeros(0)
    names, word = np.unique(np.concatenate(words), return_inverse=True)
    pairs = np.unique(word * at + np.concatenate(owners))
    word, toxic = pairs // at, y[pairs % at]
    held, hits = np.bincount(word, minlength=len(names)), np.bincount(word, toxic, len(names))
    share = (y.sum() + 0.5) / (len(y) + 1)
    surprise = (hits - held * share) / np.sqrt(held * share * (1 - share) + 0.25)
    odds = np.log((hits + 0.5) / (held - hits + 0.5)) - np.log(share / (1 - share))
    chosen = (surprise > 5) & (hits >= 4) & (odds > 1)
    return names[chosen], odds[chosen]


def features(lexicon: tuple[np.ndarray, np.ndarray], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of dense features per text; an empty text has zeros."""
    names, odds = lexicon
    n = len(bounds) - 1
    block = Block(data, bounds, PLAIN)
    words, text = block.words(), block.text_of_word
    count, size = np.maximum(1, np.diff(block.word_bounds)), np.maximum(1, np.diff(bounds))
    if len(names):
        place = np.minimum(np.searchsorted(names, words), len(names) - 1)
        hit = np.flatnonzero(names[place] == words)
        weight = odds[place[hit]]
    else:
        hit, weight = np.zeros(0, np.int64), np.zeros(0)
    owner = text[hit]
    hits, total = np.bincount(owner, minlength=n), np.bincount(owner, weight, n)
    strong = np.bincount(owner, weight > 3, n)
    top = np.zeros(n)
    np.maximum.at(top, owner, weight)

    person = np.flatnonzero(np.isin(words, _hashes(PRONOUNS)))
    near = np.zeros(n)
    if len(person) and len(hit):
        after = np.searchsorted(person, hit)
        for side in (np.minimum(after, len(person) - 1), np.maximum(after - 1, 0)):
            close = np.where(text[person[side]] == owner, 1 / (1 + np.abs(person[side] - hit)), 0)
            np.maximum.at(near, owner, close)

    upper = (data >= 65) & (data <= 90)
    disguised = np.zeros(len(data), bool)
    if len(data) > 2:
        letter = IS_LETTER[data]
        disguised[1:-1] = letter[:-2] & _disguise[data[1:-1]] & letter[2:]
    return np.stack([
        hits, hits / count, total, total / count, strong, strong / count, top, near,
        block.per_text(upper) / size, block.per_text(data == 33) / size, block.per_text(data == 63) / size,
        block.per_text((data < 128) & ~IS_LETTER[data] & ~IS_DIGIT[data] & (data > 32)) / size,
        block.per_text(disguised) / count, np.log(count),
    ], 1)


def fit_trees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Boosted trees of equal depth: the feature, cut and leaf values of each, and the first margin."""
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if len(x) else []
    bins = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1) if len(x) else np.zeros((0, 1), int)
    inner = (1 << DEPTH) - 1
    feature, cut = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    margin = np.full(len(y), start)
    for tree in range(TREES if 0 < y.sum() < len(y) else 0):
        p = sigmoid(margin)
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = (1 << depth) - 1, 1 << depth
            best = np.full(width, 1e-6)
            for f, edges in enumerate(cuts):
                key = (node - first) * BINS + bins[:, f]
                g, h = (np.bincount(key, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, bend))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain = gain[:, :len(edges)]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    for k in np.flatnonzero(gain[np.arange(width), at] > best):
                        best[k] = gain[k, at[k]]
                        feature[tree, first + k], cut[tree, first + k] = f, edges[at[k]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[tree, node]] > cut[tree, node])
        leaf = node - inner
        leaves[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += leaves[tree, leaf]
    return feature, cut, leaves, start


def margins(trees: tuple[np.ndarray, np.ndarray, np.ndarray, float], x: np.ndarray) -> np.ndarray:
    feature, cut, leaves, start = trees
    total, rows = np.full(len(x), start), np.arange(len(x))
    for f, c, leaf in zip(feature, cut, leaves):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, f[node]] > c[node])
        total += leaf[node - len(f)]
    return total


def fit_toxicity(texts: pa.Array, y: np.ndarray) -> tuple:
    """Lexicon, trees and calibration steps, each from rows that the earlier ones have not seen."""
    part = np.arange(len(y)) % 8
    lexicon = fit_lexicon(texts.filter(pa.array(part < 4)), y[part < 4])
    found = [features(lexicon, data, bounds) for _, _, data, bounds in blocks(texts)]
    x = np.concatenate(found) if found else np.zeros((0, 14))
    grown, held = (part >= 4) & (part < 7), part == 7
    trees = fit_trees(x[grown], y[grown])
    return lexicon, trees, fit_isotonic(margins(trees, x[held]), y[held])


def _score(model: tuple, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lexicon, trees, steps = model
    return np.interp(margins(trees, features(lexicon, data, bounds)), *steps)


def score_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with ``score``, the calibrated probability that its text is toxic.

    Only rows of ``labels`` with a ``toxic`` of 0 or 1 are learned from, ``sample_rows`` at
    most. A null text counts as empty and gets the score of a text without any sign of
    toxicity. Without labels every score is 0.5. A column named ``score`` is replaced.
    """
    model = fit_in_task(labelled_sample(documents, labels, "toxic", sample_rows), fit_toxicity)
    return score_texts(documents, model, _score)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_toxicity(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
