"""Quality rules: text statistics and an n-gram classifier that decide which documents stay.

The classifier is a logistic regression on hashed word and character n-grams, trained on a
bounded sample of labelled documents and calibrated on a part it has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .fitting import fit_in_task, fit_logistic, fit_platt, labelled_sample, sigmoid
from .texts import Block, blocks, mixed

SAMPLE_ROWS = 3000
BUCKETS = 1 << 17
CHARACTERS = 4
SCALE = 40.0
MIN_GOOD = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _ngrams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, word pair and byte n-gram; a pair starts at its first word."""
    words = block.words()
    pairs = mixed(words[:-1] * np.uint64(31) + words[1:])
    n = max(0, len(block.data) - CHARACTERS + 1)
    grams = mixed((block.sums[CHARACTERS:] - block.sums[:n]) * block.inverses[:n]) if n else np.zeros(0, np.uint64)
    top = np.uint64(BUCKETS - 1)
    return tuple((h & top).astype(np.int64) + BUCKETS * k for k, h in enumerate((words, pairs, grams)))


def _ranges(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """First and end position of each text's items in the three arrays of ``_ngrams``."""
    first, end = block.word_bounds[:-1], block.word_bounds[1:]
    return [(first, end), (first, np.maximum(first, end - 1)),
            (block.bounds[:-1], np.maximum(block.bounds[:-1], block.bounds[1:] - CHARACTERS + 1))]


def fit_quality(texts: pa.Array, y: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights by bucket, and the calibrated scale and intercept of a document's margin."""
    rows, columns, values, at = [], [], [], 0
    for _, _, data, bounds in blocks(texts):
        block = Block(data, bounds)
        for items, (first, end) in zip(_ngrams(block), _ranges(block)):
            for t, (a, b) in enumerate(zip(first, end)):
                found, count = np.unique(items[a:b], return_counts=True)
                rows.append(np.full(len(found), at + t))
                columns.append(found)
                values.append(count * (SCALE / max(1, b - a)))
        at += len(bounds) - 1
    if not at:
        return np.zeros(3 * BUCKETS, np.float32), 0.0, 0.0
    rows, columns, values = (np.concatenate(x) for x in (rows, columns, values))
    held = np.arange(at) % 4 == 3
    fitted = ~held[rows]
    place = np.cumsum(~held) - 1
    weights, _ = fit_logistic(place[rows[fitted]], columns[fitted], values[fitted], y[~held], 3 * BUCKETS)
    margins = np.bincount(rows, weights[columns] * values, at)
    slope, intercept = fit_platt(margins[held], y[held])
    return weights.astype(np.float32), slope * SCALE, intercept


def statistics(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their code points, symbols, repeated lines and repeated words of each text."""
    block = Block(data, bounds)
    n = len(bounds) - 1
    words, text = block.words(), block.text_of_word
    lead = (block.data & 0xC0) != 0x80

    breaks = np.flatnonzero(block.data == 10)
    begin = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))
    end = end - np.isin(end - 1, breaks, assume_unique=True)
    full = np.searchsorted(block.starts, begin) < np.searchsorted(block.starts, end)
    begin, end = begin[full], end[full]
    line_text = np.searchsorted(bounds, begin, "right") - 1
    _, first = np.unique(mixed(block.spans(begin, end) + line_text.astype(np.uint64)), return_index=True)
    repeated_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

    windows = np.flatnonzero(text[:-2] == text[2:]) if len(words) > 2 else np.zeros(0, np.int64)
    key = mixed(mixed(words[windows] * np.uint64(31) + words[windows + 1]) * np.uint64(31) + words[windows + 2]
                + mixed(text[windows].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = windows[order[np.append(same, False) | np.append(False, same)]] if len(key) else windows
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": np.diff(block.word_bounds), "word_chars": block.per_text(lead & block.solid),
        "n_symbols": block.per_text(SYMBOLS[block.data]), "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(text[covered], minlength=n),
    }, block


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``documents`` with word statistics, ``base_failed``, the probability ``good`` and ``kept``.

    A document fails the base rule with fewer than 50 words, or when more than half of its
    words lie in three-word windows that occur twice or more. It is kept if it passes and
    the probability of label 1 is at least 0.3. Null and empty texts have no words and fail.
    Every other column, whatever its name, is left as it was unless it has a result's name,
    in which case the result replaces it. Without labels every document that passes is kept.
    """
    model = fit_in_task(labelled_sample(documents, labels, "quality", sample_rows), fit_quality)
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "good": "double"}
    own = documents.drop(*added)
    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in own.schema]
                       + [f"{k} {v}" for k, v in added.items()])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, intercept = model.value
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for first, end, data, bounds in blocks(batch.column(at)):
                found, block = statistics(data, bounds)
                margin = np.zeros(end - first)
                for items, (a, b) in zip(_ngrams(block), _ranges(block)):
                    total = np.append(0.0, np.cumsum(weights[items], dtype=float))
                    a, b = np.minimum(a, len(items)), np.minimum(b, len(items))  # short texts may end the block
                    margin += (total[b] - total[a]) / np.maximum(1, b - a)
                good = sigmoid(slope * margin + intercept)
                failed = (found["n_words"] < MIN_WORDS) | (
                    100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                found |= {"base_failed": failed, "kept": ~failed & (good >= MIN_GOOD), "good": good}
                rows = batch.slice(first, end - first)
                yield pa.record_batch([*rows.columns, *(pa.array(found[k]) for k in added)],
                                      names=[*rows.schema.names, *added])

    return own.mapInArrow(score, schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(documents, labels)
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good")
