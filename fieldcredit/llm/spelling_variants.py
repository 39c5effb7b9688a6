"""Words that differ by one letter, found in a trie that only tables hold.

An edge of the trie leads from a node, the first letters of some words, to the node with one letter
more, or several where no words part. A frontier of states (word, place, node, edits) is joined with the edges level by level: a state
follows its word's own letter or, once, another letter in its place or before it. As one edit leaves
half of a word as it is, states start behind that half, in a trie of the words and one of the reversed
words. Where only two words are left below a node, they are compared at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_files import kept
from .texts import mixed

LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS, MIN_COUNT = 7, 2
#: How much more frequent a form is than its variant.
RATIO = 10
#: Fewer words below a node than this are compared, not searched.
SEARCHED = 3

PATHS = "id long, depth int, node long, label string, child long, ending long"
STARTS = "id long, depth int, node long, rest string"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: What three letters and their number count for in the number (0 to 63) of an ending.
WEIGHTS = (31, 17, 7, 5)


def spelled(texts: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``texts`` with ``word`` for ``text``: a row per run of letters, A to Z in lower case; shorter runs have none."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return texts.select(*(c for c in texts.columns if c not in ("text", "word")), F.explode(runs).alias("word"))


class _Oriented:
    """The letters of several words, read forward or backward, and the nodes that their beginnings lead to."""

    def __init__(self, words: pa.Array, backward: bool):
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.backward = backward
        place = np.arange(len(letters)) - np.repeat(self.starts, self.sizes)
        if backward:
            letters = letters[np.repeat(self.starts + self.sizes - 1, self.sizes) - place]
        powers = np.full(int(self.sizes.max(initial=0)) + 1, BASE).cumprod(dtype=np.uint64)
        values = (letters.astype(np.uint64) + np.uint64(1)) * powers[place]
        self.sums = np.concatenate([[np.uint64(0)], values.cumsum(dtype=np.uint64)])
        self.letters = np.append(letters, 0)

    def node(self, word: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        start = self.starts[word]
        return mixed(self.sums[start + np.minimum(depth, self.sizes[word])] - self.sums[start] + np.uint64(self.backward)).view(np.int64)

    def letter(self, word: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The letter after ``depth`` others, 0 behind the end."""
        inside = depth < self.sizes[word]
        return np.where(inside, self.letters[np.where(inside, self.starts[word] + depth, 0)], 0)

    def text(self, word: int, start: int, end: int | None = None) -> str:
        first = self.starts[word]
        end = self.sizes[word] if end is None else end
        return self.letters[first + start:first + end].astype("<u4").tobytes().decode("utf-32-le")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Oriented]]:
    for batch in batches:
        for k in range(0, len(batch), 2000):
            for backward in (False, True):
                yield batch.slice(k, 2000), _Oriented(batch.slice(k, 2000).column("word"), backward)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``PATHS``: the edges in the second half of each word and each reversed word; the one at its end has no letter."""
    for batch, read in _slices(batches):
        first = (read.sizes - 1) // 2
        edges = read.sizes - first + 1
        word = np.repeat(np.arange(len(edges)), edges)
        depth = np.arange(len(word)) - np.repeat(np.cumsum(edges) - edges, edges) + first[word]
        letter = read.letter(word, depth)
        ending = sum(w * read.letter(word, depth + k) for k, w in enumerate(WEIGHTS[:3], 1))
        ending += WEIGHTS[3] * np.maximum(read.sizes[word] - depth - 1, 0)
        text = pa.array(np.where(letter > 0, letter, 32).astype("<u4").view("<U1"))
        yield pa.record_batch({
            "id": batch.column("id").take(pa.array(word)), "depth": depth.astype(np.int32), "node": read.node(word, depth),
            "label": pc.if_else(pa.array(letter > 0), text, ""), "child": read.node(word, depth + 1),
            "ending": np.left_shift(np.int64(1), ending % 64)})


def _starts(levels: list[int]) -> Callable:
    """``STARTS``: where the search for each word begins, at the first level in its second half."""

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, read in _slices(batches):
            depth = np.array([*levels, 1 << 30])[np.searchsorted(levels, read.sizes // 2)]
            word = np.flatnonzero(depth <= read.sizes)
            depth = depth[word]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(word)), "depth": depth.astype(np.int32), "node": read.node(word, depth),
                "rest": pa.array([read.text(w, d) for w, d in zip(word, depth)], pa.string())})

    return begin


def _lengthened(edges: DataFrame, words: DataFrame, depth: int, next_depth: int) -> DataFrame:
    """Edges that lead on to ``next_depth``, as no words part before it. Those with few words end where they did."""

    def lengthen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, read in _slices(batches):
            word = np.arange(len(batch))
            word = word[read.node(word, depth) == batch.column("node").to_numpy()]
            yield pa.record_batch({
                "node": batch.column("node").take(pa.array(word)), "child": read.node(word, next_depth),
                "label": pa.array([read.text(w, depth, next_depth) for w in word], pa.string())})

    many = edges.where(F.col("words") >= SEARCHED).join(words.withColumnRenamed("id", "low"), "low").select("node", "word")
    longer = many.mapInArrow(lengthen, "node long, child long, label string").select(
        "node", "label", "child", F.lit(SEARCHED).cast("long").alias("words"), *(F.lit(x).cast("long").alias(y) for x, y in ((0, "low"), (0, "high"), (-1, "endings"))))
    return edges.where(F.col("words") < SEARCHED).select(*longer.columns).union(longer)


def _ending(rest: Column) -> Column:
    """The bit that an edge's ``endings`` has if a word below it may go on as ``rest``."""
    letters = [F.ascii(F.substring(rest, k, 1)) * w for k, w in enumerate(WEIGHTS[:3], 1)]
    number = (reduce(Column.__add__, letters) + F.length(rest) * WEIGHTS[3]) % 64
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The states at the next level, and rows with words to compare (``low``, ``high``) where few are left."""
    rest, label = F.col("rest"), F.col("label")
    own, letter, behind = F.col("own"), F.left(label, F.lit(1)), F.substring(label, 2, 1 << 30)
    without = lambda n: F.substring(rest, n + 1, F.lit(1 << 30))
    states = frontier.withColumns({"own": F.left(rest, F.lit(1)), "with_own": _ending(rest), "without_own": _ending(without(F.lit(1)))})
    goes_on = lambda ending: F.col("endings").bitwiseAND(F.col(ending)) != 0
    followed = (letter == own) & F.when(F.col("edits") == 1, goes_on("without_own") & rest.startswith(label)).otherwise(F.col("words") > 1)
    may_differ = (F.col("edits") == 0) & (letter != own) & (letter != "")
    replaced = may_differ & (letter > own) & (own != "") & goes_on("without_own") & without(F.lit(1)).startswith(behind)
    inserted = may_differ & goes_on("with_own") & rest.startswith(behind)
    met = states.join(edges, "node").where(followed | replaced | inserted)
    searched = F.col("words") >= SEARCHED
    ways = F.when(searched & replaced & inserted, F.array(F.lit(0), F.lit(1))).when(searched & inserted, F.array(F.lit(1))).otherwise(F.array(F.lit(0)))
    compared = lambda column: F.when(~searched, F.col(column))
    return met.select(
        "id", F.when(searched, F.col("child")).alias("node"), "rest", "label", F.when(letter == own, F.col("edits")).otherwise(1).alias("edits"),
        compared("low").alias("low"), compared("high").alias("high"), F.explode(ways).alias("kept")).select(
        "id", "node", F.when(F.col("node").isNotNull(), without(F.length(label) - F.col("kept"))).alias("rest"), "edits", "low", "high")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Pairs (a, b) of ids of the distinct ``words`` (id, word) that one inserted, deleted or replaced letter parts, each once."""
    words = words.select("id", "word")
    edges = words.mapInArrow(_paths, PATHS).groupBy("node", "label").agg(
        F.first("depth").alias("depth"), F.first("child").alias("child"), F.count("*").alias("words"),
        F.min("id").alias("low"), F.max("id").alias("high"), F.bit_or("ending").alias("endings"))
    node = Window.partitionBy("node")
    edges = edges.withColumns({"below": F.sum("words").over(node), "ways": F.count("*").over(node),
                               "least": F.min("low").over(node), "most": F.max("high").over(node)})
    edges = kept(edges.where("below > 1"), f"{folder}/edges")
    found = [edges.where(F.col("below") < SEARCHED).select(F.col("least").alias("id"), F.col("most").alias("other"))]
    edges = edges.where(F.col("below") >= SEARCHED).select("depth", "node", "label", "child", "words", "low", "high", "endings", "ways")

    # words part only at these levels, few, however long words are
    levels = sorted(row.depth for row in edges.where("ways > 1").select("depth").distinct().collect())
    starts = kept(words.mapInArrow(_starts(levels), STARTS), f"{folder}/starts")
    frontier = None
    for depth, next_depth in zip(levels, [*levels[1:], None]):
        begun = starts.where(F.col("depth") == depth).select("id", "node", "rest", F.lit(0).alias("edits"))
        frontier = frontier.union(begun) if frontier else begun
        here = edges.where(F.col("depth") == depth).drop("depth", "ways")
        if next_depth and next_depth > depth + 1:
            here = _lengthened(here, words, depth, next_depth)
        reached = kept(_step(frontier, here), f"{folder}/level-{depth}")
        few = reached.where("node is null")
        found += [few.select("id", "low"), few.where("high <> low").select("id", "high")]
        frontier = reached.where("node is not null").select("id", "node", "rest", "edits")
    pairs = reduce(DataFrame.union, found).toDF("id", "other").where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    spelled = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    met = pairs.join(spelled("a"), "a").join(spelled("b"), "b")
    return met.where(F.levenshtein("a_word", "b_word", 1) == 1).select("a", "b")


def spelling_variants(words: DataFrame, folder: str, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: float = RATIO) -> DataFrame:
    """Each distinct word of column ``word`` with the form it is probably a variant of.

    Words of fewer letters or occurrences (``n``) and nulls are left out. ``n_near`` counts the words that
    one inserted, deleted or replaced letter parts from it. ``form`` is the one of them with the most
    occurrences, equal ones by code points, if it has ``ratio`` times the word's own; else null. ``root``
    is where forms of forms end, the word itself if it has none.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    known = kept(counted.withColumn("id", F.monotonically_increasing_id()), f"{folder}/words")
    pairs = kept(near_words(known, folder), f"{folder}/pairs")
    both = pairs.union(pairs.select("b", "a")).toDF("id", "near")
    named = known.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("n"), "word").alias("form"))
    best = both.join(named, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("form").alias("form"))
    is_form = -F.col("form.n") >= ratio * F.col("n")
    result = kept(known.join(best, "id", "left").select(
        "word", F.when(is_form, F.col("form.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("form.n")).alias("form_n")), f"{folder}/forms")
    roots = roots_of(result.where("form is not null").select("word", "form"), f"{folder}/roots")
    return result.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots_of(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) for links (word, form) without circles; each round doubles how far links reach."""
    links, number = forms.toDF("word", "root"), 0
    while True:
        further = links.toDF("root", "next")
        links = kept(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/{number}")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links, number = links.drop("moved"), number + 1
