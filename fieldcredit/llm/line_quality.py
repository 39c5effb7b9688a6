"""Document quality from its lines: a linear-chain conditional random field labels each line good or bad.

A line is judged by its own features and those of the lines beside it, and neighbouring lines
tend to share a label. Forward-backward gives each line's probability of being good; their mean,
weighted by line length, is calibrated into the quality of the document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fitting import fit_in_task, fit_isotonic, labelled_sample, score_texts, sigmoid
from .texts import Block, blocks, mixed

SAMPLE_ROWS = 4000
MIN_SCORE = 0.3
STEPS = 60

_bytes = np.arange(256)
_KINDS = {
    "upper": (_bytes >= 65) & (_bytes <= 90),
    "digit": (_bytes >= 48) & (_bytes <= 57),
    "symbol": np.isin(_bytes, list(b"#*$%&|<>{}[]\\^~=_/@")),
    "loud": np.isin(_bytes, list(b"!?")),
    "stop": np.isin(_bytes, list(b".,;:")),
    "not_ascii": _bytes >= 128,
}


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that holds a word, its length, and where each text's lines begin and end."""
    block = Block(data, bounds)
    begin = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    first, last = np.searchsorted(block.starts, begin), np.searchsorted(block.starts, end)
    begin, end, first, last = (x[first < last] for x in (begin, end, first, last))
    size, count = end - begin, last - first
    own = [np.log(size), np.log(count), size / count]
    for kind in _KINDS.values():
        total = np.append(0, np.cumsum(kind[data], dtype=np.int64))
        own.append((total[end] - total[begin]) / size)

    words, text = block.words(), block.text_of_word
    order = np.argsort(mixed(words + mixed(text.astype(np.uint64))), kind="stable")
    same = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    before = np.zeros(len(words), bool)
    before[order[1:][same]] = True
    beside = np.zeros(len(words), bool)
    beside[1:] = words[1:] == words[:-1]
    for flag in (before, beside):
        total = np.append(0, np.cumsum(flag))
        own.append((total[last] - total[first]) / count)
    lines = np.searchsorted(begin, bounds)
    own = np.stack(own, 1)
    up, down = np.zeros_like(own), np.zeros_like(own)
    inner = np.ones(len(own), bool)
    inner[lines[:-1][lines[:-1] < len(own)]] = False
    inner = np.flatnonzero(inner)  # lines with another line of their text above
    up[inner], down[inner - 1] = own[inner - 1], own[inner]
    return np.concatenate([own, up, down, np.ones((len(own), 1))], 1), size, lines


def _passed(message: np.ndarray, stay: float) -> np.ndarray:
    """Log-odds that a neighbour with these log-odds gives, when equal labels weigh ``stay`` more."""
    return np.logaddexp(message + stay, 0) - np.logaddexp(message, stay)


def marginals(own: np.ndarray, lines: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that each line is good, and the probability that it has the label of the line above.

    All texts advance together, one line at a time, the longest first.
    """
    count = np.diff(lines)
    order = np.argsort(-count, kind="stable")
    start, count = lines[:-1][order], count[order]
    from_above, from_below = np.zeros(len(own)), np.zeros(len(own))
    steps = int(count.max(initial=0))
    live = np.searchsorted(-count, -np.arange(steps + 1), "left")  # texts with more than k lines
    for k in range(1, steps):
        at = start[:live[k]] + k
        from_above[at] = _passed(own[at - 1] + from_above[at - 1], stay)
    for k in range(steps - 1, 0, -1):
        at = start[:live[k]] + k
        from_below[at - 1] = _passed(own[at] + from_below[at], stay)
    same = np.zeros(len(own))
    inner = np.ones(len(own), bool)
    inner[start[count > 0]] = False
    inner = np.flatnonzero(inner)
    above, here = own[inner - 1] + from_above[inner - 1], own[inner] + from_below[inner]
    equal = np.logaddexp(above + here, 0) + stay
    same[inner] = sigmoid(equal - np.logaddexp(above, here))
    return own + from_above + from_below, same


def _good_share(model: tuple, x: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good; 0 for a text without words."""
    mean, spread, weights, stay = model
    odds, _ = marginals((x - mean) / spread @ weights, lines, stay)
    total = np.append(0.0, np.cumsum(sigmoid(odds) * size))
    length = np.append(0, np.cumsum(size))
    return (total[lines[1:]] - total[lines[:-1]]) / np.maximum(1, length[lines[1:]] - length[lines[:-1]])


def fit_field(x: np.ndarray, lines: np.ndarray, good: np.ndarray) -> tuple:
    """Field weights by gradient steps on labelled lines.

    Only whole texts are labelled. Every line of a good text is good. The lines of a bad text
    start as bad; halfway, those that look good keep that label, but for the worst line.
    """
    mean, spread = x.mean(0), x.std(0) + 1e-6
    mean[-1], spread[-1] = 0, 1
    z = (x - mean) / spread
    owner = np.repeat(np.arange(len(lines) - 1), np.diff(lines))
    label = good[owner].astype(float)
    weight = 1 / np.diff(lines)[owner]
    weights, seen, stay, stay_seen = np.zeros(z.shape[1]), np.full(z.shape[1], 1e-8), 0.0, 1e-8
    inner = np.append(False, owner[1:] == owner[:-1])
    for step in range(STEPS):
        odds, same = marginals(z @ weights, lines, stay)
        if step == STEPS // 2:
            worst = np.full(len(good), np.inf)
            np.minimum.at(worst, owner, odds)
            label = np.where(good[owner] > 0, 1.0, (odds > 0) & (odds > worst[owner]))
        slope = ((label - sigmoid(odds)) * weight) @ z / weight.sum() - 1e-4 * weights
        seen += slope * slope
        weights += 0.3 * slope / np.sqrt(seen)
        observed = np.append(False, label[1:] == label[:-1])
        slope = ((observed - same) * weight)[inner].sum() / weight.sum()
        stay_seen += slope * slope
        stay = float(np.clip(stay + 0.1 * slope / stay_seen ** 0.5, 0, 4))
    return mean, spread, weights, stay


def fit_line_quality(texts: pa.Array, y: np.ndarray) -> tuple | None:
    """The field and the calibration of document scores, each from its own part of the sample.

    None if the field's part has no words to learn from.
    """
    parts, at, base = [], 0, 0
    for _, _, data, bounds in blocks(texts):
        x, size, lines = line_features(data, bounds)
        parts.append((x, size, lines[:-1] + base))
        base += len(x)
    if not base:
        return None
    x, size, first = (np.concatenate(p) for p in zip(*parts))
    lines = np.append(first, base)
    fitted = np.arange(len(y)) % 4 < 3
    chosen = np.repeat(fitted, np.diff(lines))
    if not chosen.any():
        return None
    field = fit_field(x[chosen], np.append(0, np.cumsum(np.diff(lines)[fitted])), y[fitted])
    share = _good_share(field, x, size, lines)
    return field, fit_isotonic(share[~fitted], y[~fitted])


def _score(model: tuple | None, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    if model is None:
        return np.full(len(bounds) - 1, 0.5)
    field, steps = model
    return np.interp(_good_share(field, *line_features(data, bounds)), *steps)


def score_line_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with ``score``, the calibrated probability that its quality is good.

    Only rows of ``labels`` with a ``quality`` of 0 or 1 are learned from, ``sample_rows`` at
    most. A null text counts as empty; a text without words is scored as one whose lines are
    all bad. Without labels every score is 0.5. A column named ``score`` is replaced.
    """
    model = fit_in_task(labelled_sample(documents, labels, "quality", sample_rows), fit_line_quality)
    return score_texts(documents, model, _score)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the rest is held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_line_quality(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
