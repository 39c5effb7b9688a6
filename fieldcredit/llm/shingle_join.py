"""N-gram Jaccard join: which texts share nearly all their word shingles, and the groups that forms.

1. All shingles get one order, from rare to common. Two sets that are similar enough share one of
   their few first, so only texts that do, and are of similar size, can link. Chains of such texts
   form neighbourhoods. Spark counts exactly in how many sets each shingle of a fixed share of all
   hashes occurs; these come first, and those of a single set tie nothing.
2. Each neighbourhood goes through a signature tree. Its nodes hold the range of set sizes and the
   OR of their sets' token bitmaps. Pairs of nodes are followed down together, and dropped when
   even the largest overlap they allow is too small, or when all their sets are linked already.

No link is lost: common shingles only come later in the order, and large neighbourhoods are split
into blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .components import components
from .shared_files import kept, new_folder
from .texts import LOWER, Block, blocks, mixed, shingles

SHINGLE_WORDS = 5
MIN_PERCENT = 80
COUNTERS = 1 << 21
SLICES = 64
TOP_COUNT = (1 << 32) - 1
BLOCK_SETS = 2048
BLOCK_SHINGLES = 1 << 21
FANOUT = 8
BITS = 1 << 14
#: Shingles counted exactly, as a multiple of those by which a similar set must be found.
COUNTED_SHARE = 1.7
#: A shingle is common if its counter passes twice the mean by this much.
COMMON = 1000
PAIRS_AT_ONCE = 1 << 13
SETS_AT_ONCE = 256


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle hashes of every text; texts without words have none."""
    for first, _, data, bounds in blocks(column):
        block = Block(data, bounds, LOWER)
        words = block.words()
        for t, (a, b) in enumerate(zip(block.word_bounds[:-1], block.word_bounds[1:])):
            yield first + t, np.unique(shingles(words[a:b], size))


def set_key(found: np.ndarray) -> int:
    """64-bit identity of a set. Sets of the same key are taken as equal."""
    return int(mixed(np.append(found, np.uint64(len(found)))).sum(dtype=np.uint64).view(np.int64))


def _counter(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(COUNTERS - 1)).astype(np.int64)


def counted(values: DataFrame, hashes) -> Broadcast:
    """Counts of 64-bit hashes in a table of fixed size, over all rows of ``values``.

    ``hashes(batch)`` gives arrays. Each task adds up a table; slices of the tables are then
    added up in a stream, so that no task holds more than two.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for found in hashes(batch):
                waiting.append(found)
                size += len(found)
                if size >= COUNTERS:  # many at once, for each count goes over the whole table
                    total += np.bincount(_counter(np.concatenate(waiting)), minlength=COUNTERS)
                    waiting, size = [], 0
        total += np.bincount(_counter(np.concatenate([np.zeros(0, np.uint64), *waiting])), minlength=COUNTERS)
        yield from parts({k: x for k, x in enumerate(total.reshape(SLICES, -1)) if x.any()})

    def parts(tables: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k, x in tables.items():
            yield pa.record_batch({"slice": pa.array([k]), "counts": pa.array([np.minimum(x, TOP_COUNT).astype(np.uint32).tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, x in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                tables[k] = tables.get(k, 0) + np.frombuffer(x, np.uint32).astype(np.int64)
        yield from parts(tables)

    kind = "slice long, counts binary"
    table = np.zeros((SLICES, COUNTERS // SLICES), np.uint32)
    for k, x in values.mapInArrow(count, kind).repartition(SLICES // 4, "slice").mapInArrow(add, kind).toLocalIterator():
        table[k] = np.frombuffer(x, np.uint32)
    return values.sparkSession.sparkContext.broadcast(table.ravel())


def _sketches(documents: DataFrame, counts: Broadcast, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, least, counted, others) of every text.

    A similar set has one of the ``least`` first shingles of this one. ``counted`` holds those to be
    counted exactly, which come first; ``others`` fills up to ``least`` where they are too few.
    """
    share = np.uint64(min(1.0, COUNTED_SHARE * (100 - percent) / 100) * ((1 << 32) - 1))
    common = 2 * int(counts.value.mean(dtype=np.float64)) + COMMON

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, leasts, counted_ones, others = [], [], [], [], []
            for _, found in shingle_sets(batch.column("text"), size):
                n.append(len(found))
                keys.append(set_key(found) if len(found) else None)
                least = len(found) + percent * len(found) // -100 + 1 if len(found) else 0
                leasts.append(least)
                count = counts.value[_counter(found)]
                first = (found >> np.uint64(32) <= share) & (count <= common)
                counted_ones.append(found[first].view(np.int64))
                found, count, lack = found[~first], count[~first], least - int(first.sum())
                order = np.lexsort((found, count))[:lack] if lack > 0 else []
                others.append(found[order].view(np.int64) if lack > 0 else [])
            longs = pa.list_(pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()),
                "set_key": pa.array(keys, pa.int64()), "least": pa.array(leasts, pa.int64()),
                "counted": pa.array(counted_ones, longs), "others": pa.array(others, longs)})

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, least long, counted array<long>, others array<long>")


def _first_shingles(sets: DataFrame) -> DataFrame:
    """(set_key, n_shingles, shingle): each set's ``least`` first shingles, without those of no other set."""
    held = sets.select("set_key", "n_shingles", (F.col("least") - F.size("counted")).alias("lack"),
                       F.explode("counted").alias("shingle"))
    shared = held.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    of_set = Window.partitionBy("set_key")
    # shingles of one set come before all others, so the shared ones fill what they leave of ``least``
    first = shared.withColumn("place", F.row_number().over(of_set.orderBy("sets", "shingle"))).withColumn(
        "shared", F.count("*").over(of_set)).where("place <= lack + shared")
    return first.select("set_key", "n_shingles", "shingle").union(
        sets.select("set_key", "n_shingles", F.explode("others")))


class _Groups:
    """Sets joined so far: each has the number of its group."""

    def __init__(self, size: int):
        self.of = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.of[a], self.of[b]), np.maximum(self.of[a], self.of[b])
            apart = low < high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            if len(a):
                to = np.arange(len(self.of))
                np.minimum.at(to, high, low)
                while (to != to[to]).any():
                    to = to[to]
                self.of = to[self.of]


def _numbered(tokens: np.ndarray) -> tuple[np.ndarray, int]:
    """A number from 0 for each token that occurs more than once, -1 for others, and how many numbers there are."""
    order = np.argsort(tokens)
    ordered = tokens[order]
    same = ordered[1:] == ordered[:-1]
    del ordered
    again = np.append(False, same)  # equals the one before it
    several = again | np.append(same, False)
    names = np.cumsum(several & ~again, dtype=np.int32) - np.int32(1)
    total = int(names[-1]) + 1
    names[~several] = -1
    numbers = np.empty_like(names)
    numbers[order] = names
    return numbers, total


def linked(sets: list[np.ndarray], percent: int, cut: int | None = None) -> np.ndarray:
    """Group number of each set, after joining all pairs with a Jaccard similarity of ``percent`` or more.

    With ``cut``, only sets before it are compared with those from it on.
    """
    groups = _Groups(len(sets))
    size = np.array([len(s) for s in sets])
    side = np.arange(len(sets)) >= (len(sets) if cut is None else cut)
    token, common = _numbered(np.concatenate(sets))
    held = token >= 0  # only tokens of several sets can overlap
    owner, token = np.repeat(np.arange(len(sets), dtype=np.int32), size)[held], token[held]
    width = int(min(BITS, max(64, -(-(common or 1) // 64) * 64)))
    # sets of one order stand together, so that nodes are narrow in size and alike in tokens
    first = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(first, owner, token)
    order = np.lexsort((first, size))
    rank = np.argsort(order)
    masks, lost = np.zeros((len(sets), width // 64), np.uint64), np.bincount(owner, minlength=len(sets))
    for k in range(0, len(sets), SETS_AT_ONCE):
        a, b = np.searchsorted(owner, [k, k + SETS_AT_ONCE])
        bits = np.zeros((min(SETS_AT_ONCE, len(sets) - k), width), bool)
        bits[owner[a:b] - k, token[a:b] % width] = True
        masks[k:k + SETS_AT_ONCE] = np.packbits(bits, axis=1).view(np.uint64)
        lost[k:k + SETS_AT_ONCE] -= bits.sum(1)  # tokens that share a bit with another of their set
    exact = common <= width

    def enough(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (a + b - overlap)

    levels = [(masks[order], size[order], size[order], lost[order])]
    while len(levels[-1][1]) > 1:
        masks, low, high, spare = levels[-1]
        starts = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(masks, starts), np.minimum.reduceat(low, starts),
                       np.maximum.reduceat(high, starts), np.maximum.reduceat(spare, starts)))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        masks, low, high, spare = levels[level]
        overlap = np.bitwise_count(masks[a] & masks[b]).sum(1, dtype=np.int64) + np.minimum(spare[a], spare[b])
        return enough(np.minimum(overlap, np.minimum(high[a], high[b])), low[a], low[b])

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        """Join the similar ones among pairs of leaves."""
        for k in range(0, len(a), PAIRS_AT_ONCE):
            x, y = order[a[k:k + PAIRS_AT_ONCE]], order[b[k:k + PAIRS_AT_ONCE]]
            new = groups.of[x] != groups.of[y]
            if cut is not None:
                new &= side[x] != side[y]
            x, y = x[new], y[new]
            near = possible(0, rank[x], rank[y])
            x, y = x[near], y[near]
            if not exact:
                shared = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(x, y)], np.int64)
                near = enough(shared, size[x], size[y])
                x, y = x[near], y[near]
            groups.join(x, y)

    leaves = np.arange(len(sets))
    for gap in range(1, min(FANOUT, len(sets))):  # neighbours in the order first: what they join needs no more tests
        compare(leaves[:-gap], leaves[gap:])

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> None:
        if level == 0:
            return compare(a, b)
        width = FANOUT ** level
        group = groups.of[order]
        starts = np.arange(0, len(order), width)
        least, most = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
        done = (least[a] == most[a]) & (least[b] == most[b]) & (least[a] == least[b])
        a, b = a[~done], b[~done]
        near = (a == b) | possible(level, a, b)
        a, b = a[near], b[near]
        below = len(levels[level - 1][1])
        for k in range(0, len(a), PAIRS_AT_ONCE // FANOUT ** 2):
            x, y = a[k:k + PAIRS_AT_ONCE // FANOUT ** 2], b[k:k + PAIRS_AT_ONCE // FANOUT ** 2]
            i, j = (x[:, None] * FANOUT + np.arange(FANOUT)), (y[:, None] * FANOUT + np.arange(FANOUT))
            i, j = np.repeat(i, FANOUT, 1).ravel(), np.tile(j, FANOUT).ravel()
            inner = (i < below) & (j < below) & ((i < j) if level == 1 else (i <= j))
            descend(level - 1, i[inner], j[inner])

    top = len(levels) - 1
    if top:
        descend(top, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return groups.of


def _near_links(documents: DataFrame, nodes: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Links (a, b) between set keys: for each similar pair a path of links."""

    def chosen(key: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        return mixed(key.view(np.uint64) ^ mixed(doc_id.view(np.uint64)))

    column = lambda batch, name: pc.fill_null(batch.column(name), 0).to_numpy().astype(np.int64)
    # a filter of fixed size keeps most texts that have no neighbour out of the shuffle; the join is exact
    wanted = counted(nodes.select("set_key", "doc_id"), lambda b: [chosen(column(b, "set_key"), column(b, "doc_id"))])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.int64)
        for batch in batches:
            ids = batch.column("doc_id")
            keys = np.array([set_key(s) if len(s) else 0 for _, s in shingle_sets(batch.column("text"), size)], np.int64)
            there = wanted.value[_counter(chosen(keys, column(batch, "doc_id")))] > 0
            # copies without an id can't be told apart: one of each set is enough
            nameless = np.flatnonzero(there & ids.is_null().to_numpy(zero_copy_only=False))
            if len(nameless):
                new, first = np.unique(keys[nameless], return_index=True)
                fresh = ~np.isin(new, sent)
                there[nameless] = False
                there[nameless[first[fresh]]] = True
                sent = np.append(sent, new[fresh])
            found = pa.record_batch([pa.array(keys), ids, batch.column("text")], names=["key", "id", "text"])
            yield found.filter(pa.array(there))

    # texts are shuffled and not their sets, for they pack to a third of the size
    found = documents.select("doc_id", "text").mapInArrow(near, "key long, id long, text string")
    sizes = nodes.groupBy("area").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = nodes.join(sizes, "area").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    # block i meets every block j >= i once, in one unit each
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    units = found.join(placed, (F.col("key") == F.col("set_key")) & F.col("id").eqNullSafe(F.col("doc_id"))).select(
        "area", "block", "set_key", "text", F.explode(meets).alias("unit")).select("area", "unit.i", "unit.j", "block", "set_key", "text")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, {}

        def solved() -> pa.RecordBatch:
            keys = np.array(list(held), np.int64)
            blocks_of = [b for b, _ in held.values()]
            groups = linked([s for _, s in held.values()], percent, blocks_of.count(unit[1]) if unit[1] != unit[2] else None)
            other = keys[groups] != keys
            return pa.record_batch({"a": pa.array(keys[other]), "b": pa.array(keys[groups][other])})

        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(5)))
            for (area, i, j, block, key), (_, found) in zip(rows, shingle_sets(batch.column("text"), size)):
                if (area, i, j) != unit:
                    if len(held) > 1:
                        yield solved()
                    unit, held = (area, i, j), {}
                held[key] = block, found
        if len(held) > 1:
            yield solved()

    order = ["area", "i", "j", "block", "set_key"]
    return units.repartition("area", "i", "j").sortWithinPartitions(*order).mapInArrow(links, "a long, b long")


def similar_groups(documents: DataFrame, folder: str, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text).

    A text's set has its distinct windows of ``size`` words, A-Z lower-cased; a shorter text is one
    window. Two sets link at a Jaccard similarity of ``percent`` or more. ``component_id`` is the
    smallest doc_id that links lead to, the row's own id included. Texts without words, and nulls,
    link with nothing. Rows without an id count as texts but can't name a group: theirs is named by
    the others, or null. Rows that repeat an id are judged each by its own text.
    """
    return _grouped(documents, folder, size, percent).select("doc_id", "n_shingles", "component_id")


def _grouped(documents: DataFrame, folder: str, size: int, percent: int) -> DataFrame:
    """``similar_groups`` with each row's ``set_key``, and ``first_key``: the set that comes first in its group."""
    counts = counted(documents.select("text"), lambda b: (s for _, s in shingle_sets(b.column("text"), size)))
    rows = kept(_sketches(documents, counts, size, percent), f"{folder}/sketches")
    sets = kept(rows.where("set_key is not null").groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("least", "counted", "others")]), f"{folder}/sets")

    # Of the sets that share a first shingle, each is tied to the next smaller one if both could be similar.
    # Sets between two of similar size are of similar size too, so these chains hold every possible pair.
    first = _first_shingles(sets)
    sets = sets.select("set_key", "n_shingles", "doc_id")
    rising = Window.partitionBy("shingle").orderBy("n_shingles", "set_key")
    near = first.select(F.col("set_key").alias("a"), F.lag("set_key").over(rising).alias("b"),
                       (100 * F.lag("n_shingles").over(rising) >= percent * F.col("n_shingles")).alias("close"))
    areas = components(near.where("close").select("a", "b"), f"{folder}/areas")
    areas = areas.union(areas.select("root", "root").distinct()).toDF("set_key", "area")
    nodes = kept(areas.join(sets, "set_key"), f"{folder}/nodes")

    roots = components(_near_links(documents, nodes, size, percent, folder), f"{folder}/links")
    labelled = sets.join(roots, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    least = labelled.groupBy("root").agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "set_key"))).alias("first"))
    named = kept(labelled.join(least, "root").select(
        "set_key", F.col("first.doc_id").alias("component_id"), F.col("first.set_key").alias("first_key")), f"{folder}/named")
    return rows.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", "set_key", "first_key", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(documents: DataFrame, folder: str, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with one row of each group of near duplicates only, of the smallest doc_id.

    Rows that repeat an id are judged each by its own text. Rows without an id or without words
    stay. What goes is a table of ids, which Spark broadcasts while it is small, so texts need not
    be shuffled; only rows that repeat an id are compared by their sets as well.
    """
    stays = F.col("set_key").isNull() | (F.col("doc_id") == F.col("component_id")) & (F.col("set_key") == F.col("first_key"))
    rows = _grouped(documents, folder, size, percent).where("doc_id is not null").withColumn("stays", stays)
    ids = kept(rows.groupBy("doc_id").agg(F.max("stays").alias("near_stays"), F.count("*").alias("near_rows")).where(
        "not near_stays or near_rows > 1"), f"{folder}/ids")
    gone, repeated = ids.where("not near_stays").select("doc_id"), ids.where("near_stays").select("doc_id")
    left = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    if repeated.isEmpty():
        return left

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [set_key(s) if len(s) else None for _, s in shingle_sets(batch.column(batch.schema.get_field_index("text")), size)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], [*batch.schema.names, "near_key"])

    again = left.join(repeated, "doc_id", "left_semi").select(*documents.columns)
    again = again.mapInArrow(keyed, StructType([*again.schema.fields, StructField("near_key", LongType())]))
    staying = rows.where("stays").select("doc_id", F.col("set_key").alias("near_key"))
    one = again.join(staying, ["doc_id", "near_key"], "left_semi").dropDuplicates(["doc_id", "near_key"])
    parts = left.join(repeated, "doc_id", "left_anti"), one, again.where("near_key is null")
    return reduce(DataFrame.unionByName, (part.select(*documents.columns) for part in parts))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their four-word shingles."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return similar_groups(documents, new_folder(spark, "shingles"), size=4, percent=85)
