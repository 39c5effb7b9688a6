"""Benchmark decontamination: which documents hold a test item, copied, edited or paraphrased.

Rare n-grams of the test items are seeds: from each word of an item on, the shortest n-gram that
is rare in the corpus. Where a document has a seed, and enough of the item's words are around it,
these are aligned with the item by Smith-Waterman, and the score decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_files import kept, new_folder
from .texts import PLAIN, Block, blocks, shingles, shingles_at

#: Lengths of seeds. A common n-gram gives way to the next longer one.
SEED_WORDS = (2, 3, 5, 8)
#: An n-gram is rare if the corpus has it in so many places at most,
RARE = 200
#: or if one in so many of them goes on like the item: then these are mostly copies of the item itself.
COPIES = 4
PASSAGE_WORDS = 64
MIN_ITEM_WORDS = 8
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_WORDS = 1 << 20
ALIGNED_AT_ONCE = 256
HITS_AT_ONCE = 1 << 20
WORD_BITS = 12


class Passages:
    """Passages of test items, at most 64 words each, and the n-grams in them; short items as a whole."""

    def __init__(self, items: list[int], words: list[np.ndarray]):
        short = [(len(w), shingles(w, len(w))[0], item) for item, w in zip(items, words) if len(w) < MIN_ITEM_WORDS]
        #: By number of words: sorted hashes of the short items, and the items.
        self.short = {}
        for size in {n for n, _, _ in short}:
            names, own = zip(*sorted((name, item) for n, name, item in short if n == size))
            self.short[size] = np.array(names, np.uint64), np.array(own, np.int64)
        items = [item for item, w in zip(items, words) if len(w) >= MIN_ITEM_WORDS]
        words = [w for w in words if len(w) >= MIN_ITEM_WORDS]
        self.items = np.array(items, np.int64)
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.words = np.zeros((len(words), max(self.sizes, default=1)), np.uint64)
        for row, w in zip(self.words, words):
            row[:len(w)] = w
        #: Of every word: its passage and its place there.
        self.passage = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.concatenate([*(np.arange(n) for n in self.sizes), np.zeros(0, np.int64)])
        joined = np.concatenate([*words, np.zeros(0, np.uint64)])
        starts = [np.flatnonzero(self.place + size <= self.sizes[self.passage]) for size in SEED_WORDS]
        grams = [shingles_at(joined, at, size) for at, size in zip(starts, SEED_WORDS)]
        #: Sorted hashes of all n-grams, and by length and first word where each is among them, else -1.
        self.names = np.unique(np.concatenate(grams))
        self.grams = np.full((len(SEED_WORDS), len(joined)), -1)
        for row, at, gram in zip(self.grams, starts, grams):
            row[at] = np.searchsorted(self.names, gram)

    def seeds(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages and places of the seeds in order of their names, and where each name's seeds begin.

        ``counts`` tells how often the corpus has each n-gram. N-grams of the greatest length are
        seeds however common they are, so no whole copy is missed.
        """
        n = np.append(counts, 0)[self.grams]
        longer = np.vstack([n[1:], n[-1:]])
        rare = (n <= RARE) | (COPIES * longer >= n)
        first = rare & (np.cumsum(rare & (self.grams >= 0), axis=0) == 1) & (n > 0)
        size, word = np.nonzero(first)
        name = self.grams[size, word]
        order = np.argsort(name, kind="stable")
        bounds = np.searchsorted(name[order], np.arange(len(self.names) + 1))
        return self.passage[word[order]], self.place[word[order]], bounds


def item_blocks(benchmark: DataFrame) -> Iterator[Passages]:
    """All test items, in blocks of about a million words, so that a block can be broadcast."""
    items, words, size = [], [], 0
    for row in benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        for _, _, data, bounds in blocks(pa.array([row.text])):
            found = Block(data, bounds, PLAIN).words()
            if not len(found):
                continue
            for part in np.array_split(found, -(-len(found) // PASSAGE_WORDS)):
                items.append(-1 if row.item_id is None else row.item_id)
                words.append(part)
                size += len(part)
        if size >= BLOCK_WORDS:
            yield Passages(items, words)
            items, words, size = [], [], 0
    if items:
        yield Passages(items, words)


def _lookup(names: np.ndarray) -> np.ndarray:
    """Flags by the lower bits of a hash: a first test that most n-grams of a document fail."""
    flags = np.zeros(1 << max(16, int(8 * len(names)).bit_length()), bool)
    flags[names & np.uint64(len(flags) - 1)] = True
    return flags


def _windows(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every n-gram of ``size`` words that lies within one text."""
    words = block.words()
    found = shingles(words, size) if len(words) >= size else np.zeros(0, np.uint64)
    whole = block.text_of_word[:len(found)] == block.text_of_word[size - 1:size - 1 + len(found)]
    return found[whole], np.flatnonzero(whole)


def _grams(block: Block, names: np.ndarray, flags: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of seeds: which n-grams of the passages the texts have, and their first words.

    A longer n-gram begins with a shorter one, so only places of the shorter are looked at again.
    """
    found, at = _windows(block, SEED_WORDS[0])
    for size in SEED_WORDS:
        if size > SEED_WORDS[0]:
            at = at[at + size <= block.word_bounds[block.text_of_word[at] + 1]]
            found = shingles_at(block.words(), at, size)
        near = flags[found & np.uint64(len(flags) - 1)]
        found, at = found[near], at[near]
        name = np.minimum(np.searchsorted(names, found), len(names) - 1)
        there = names[name] == found
        at = at[there]
        yield name[there], at


def corpus_counts(documents: DataFrame, passages: Passages) -> np.ndarray:
    """How often each n-gram of the passages occurs in all documents."""
    names = documents.sparkSession.sparkContext.broadcast(passages.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flags = names.value, _lookup(names.value)
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, bounds in blocks(batch.column(0)):
                for gram, _ in _grams(Block(data, bounds, PLAIN), known, flags):
                    np.add.at(total, gram, 1)
        there = np.flatnonzero(total)
        yield pa.record_batch({"gram": pa.array(there), "n": pa.array(total[there])})

    found = documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(passages.names), np.int64)
    for gram, n in found.toLocalIterator():
        counts[gram] = n
    return counts


def align(passages: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage with its text, both rows of word hashes.

    A row of the table is computed at once for all pairs; a running maximum carries gaps along it.
    Zeros fill up short rows and match nothing.
    """
    width = texts.shape[1]
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    row = np.zeros((len(passages), width + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(int(sizes.max(initial=0))):
        word = passages[:, k:k + 1]
        step = np.where((texts == word) & (word != 0), MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + step)
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        np.maximum(best, np.where(k < sizes, row.max(1), 0), out=best)
    return best


def _spots(block: Block, seeds: tuple, flags: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, passage and spot, in steps of a margin, of all places where a seed lets a passage begin."""
    passage, place, bounds = seeds
    name, at = map(np.concatenate, zip(*_grams(block, passages.names, flags)))
    first, last = bounds[name], bounds[name + 1]
    parts = np.flatnonzero(np.diff(np.cumsum(last - first) // HITS_AT_ONCE)) + 1
    width = len(block.starts) + 2 * PASSAGE_WORDS  # a passage may begin before its text
    spots = [np.zeros(0, np.int64)]
    for first, last, at in zip(*(np.split(x, parts) for x in (first, last, at))):
        n = last - first
        seed = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        start = at - place[seed]
        # seeds whose passages would begin within a few words of each other mark the same place
        margin = 8 + passages.sizes[passage[seed]] // 4
        pair = block.text_of_word[at] * len(passages.sizes) + passage[seed]
        spots.append(np.unique(pair * width + start // margin + PASSAGE_WORDS))
    pair, spot = np.divmod(np.unique(np.concatenate(spots)), width)
    return *np.divmod(pair, len(passages.sizes)), spot - PASSAGE_WORDS


def _pairs(block: Block, seeds: tuple, flags: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, passage, score) of every pair that shares a seed and aligns well enough."""
    text, passage, spot = _spots(block, seeds, flags, passages)
    margin = 8 + passages.sizes[passage] // 4
    begin = np.maximum(block.word_bounds[text], (spot - 1) * margin)
    end = np.minimum(block.word_bounds[text + 1], (spot + 2) * margin + passages.sizes[passage])
    score = np.zeros(len(text))
    words = block.words()
    order = np.argsort(end - begin, kind="stable")
    for k in range(0, len(order), ALIGNED_AT_ONCE):
        rows = order[k:k + ALIGNED_AT_ONCE]
        columns = begin[rows, None] + np.arange((end - begin)[rows].max())
        texts = np.where(columns < end[rows, None], words[np.minimum(columns, len(words) - 1)], 0)
        wanted, sizes = passages.words[passage[rows]], passages.sizes[passage[rows]]
        # no alignment scores more than all words that both have; equal lower bits only let more through
        there = np.zeros((len(rows), 1 << WORD_BITS), bool)
        row, low = np.arange(len(rows))[:, None], np.uint64((1 << WORD_BITS) - 1)
        there[row, texts & low] = True
        shared = (there[row, wanted & low] & (wanted != 0)).sum(1)
        able = shared >= MIN_SCORE * sizes
        score[rows[able]] = align(wanted[able], sizes[able], texts[able]) / (MATCH * sizes[able])
    good = score >= MIN_SCORE
    return text[good], passage[good], score[good]


def _copies(block: Block, passages: Passages) -> Iterator[tuple[int, int]]:
    """(text, item) of every short item that a text holds word for word."""
    for size, (names, items) in passages.short.items():
        found, at = _windows(block, size)
        first, last = np.searchsorted(names, found, "left"), np.searchsorted(names, found, "right")
        hit = last > first
        for text, k, end in np.unique(np.stack([block.text_of_word[at[hit]], first[hit], last[hit]]), axis=1).T:
            yield from ((int(text), int(item)) for item in items[k:end])


def find_leaks(documents: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """``documents`` with ``leaks``: the test items that each text holds, with their scores.

    A score is the alignment's share of a perfect one, 0.5 at least. An edited copy is found if a
    seed is left in it: two adjacent words, or more where the corpus has these in over 200 other places. Words are compared without case and ASCII punctuation. An item of over 64 words counts as found when any of its passages
    is. Items of under 8 words are found only word for word, with a score of 1; null texts
    hold nothing; an item without an id is reported as -1. A column ``leaks`` is replaced.
    The items are searched in blocks of bounded size, each against all documents.
    """
    leaks = "leaks array<struct<item_id:bigint,score:double>>"
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
    result = documents.withColumn("leaks", F.array().cast(leaks.partition(" ")[2]))
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in result.schema)
    for number, passages in enumerate(item_blocks(benchmark)):
        if number:  # one block's tables at a time in memory
            result = kept(result, f"{folder}/searched-{number}")
        shared = documents.sparkSession.sparkContext.broadcast((passages, passages.seeds(corpus_counts(documents, passages))))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages, seeds = shared.value
            flags = _lookup(passages.names)
            for batch in batches:
                at, to = (batch.schema.get_field_index(x) for x in ("text", "leaks"))
                found = batch.column(to).to_pylist()
                for first, _, data, bounds in blocks(batch.column(at)):
                    best: dict[tuple[int, int], float] = {}
                    block = Block(data, bounds, PLAIN)
                    for text, passage, score in zip(*_pairs(block, seeds, flags, passages)):
                        key = first + int(text), int(passages.items[passage])
                        best[key] = max(best.get(key, 0.0), float(score))
                    best.update({(first + text, item): 1.0 for text, item in _copies(block, passages)})
                    for (text, item), score in sorted(best.items()):
                        found[text] = [*found[text], {"item_id": item, "score": score}]
                yield batch.set_column(to, batch.schema.field(to).name, pa.array(found, kind))

        result = result.mapInArrow(search, columns)
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the alignment score."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"), new_folder(spark, "leaks"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score")
