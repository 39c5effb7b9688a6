"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected the same number of times: the source's target over
its size. The documents stand in one order, by size; a running sum of the expected copies
starts at one random offset, and a document is taken once for each whole number that the sum
passes. So a source's words come within about one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared_files import kept, new_folder

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """(source, mix_source_size, mix_target) from one row (source, mix_source_size) per source.

    Sources in code-point order, null last, get the weights in turn. All targets together equal
    all sizes together; none is above ``max_copies`` times its source's size. The excess of such
    a source goes to the others by weight. That is one water level: sources whose limit per
    weight is lowest reach their limit first, and the rest share what is left.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = max_copies * F.col("mix_source_size").cast("double")
    rising = Window.orderBy(limit / F.col("w"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    left = F.sum("mix_source_size").over(everything) - before
    level = left / F.sum("w").over(rising.rowsBetween(0, Window.unboundedFollowing))
    # the level rises while sources still reach their limit and falls after that, so its maximum holds
    final = F.max("level").over(everything)
    return weighed.withColumn("level", level).select("source", "mix_source_size", F.least(limit, final * F.col("w")).alias("mix_target"))


def with_copies(documents: DataFrame, size: F.Column | str, folder: str, weights: Sequence[float] = WEIGHTS,
                max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """``documents`` with ``mix_size``, its source's size and target, and ``mix_copies``, how often to take it.

    ``size`` is the expression of a document's size; null counts as 0. Null sources form one
    source. Repeated rows are taken independently. All other columns stay, but for those whose
    names begin with ``mix_``. The rows are range-partitioned and written once to
    ``folder``, so that no source, however large, is ever in one task, and the order is fixed.
    """
    own = [c for c in documents.columns if not c.startswith("mix_")]
    sized = documents.withColumn("mix_size", F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long"))
    order = [F.col("source").asc_nulls_last(), F.col("mix_size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    placed = kept(
        sized.select(*own, "mix_size").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("mix_order", F.monotonically_increasing_id()), f"{folder}/placed")

    # the upper bits of the order are the partition; a source fills whole partitions but for its first and last
    part = F.shiftright("mix_order", 33)
    chunks = placed.groupBy("source", part.alias("part")).agg(
        F.min("mix_order").alias("mix_first"), F.count("*").alias("n"), F.sum("mix_size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("mix_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(chunks.groupBy("source").agg(F.sum("words").alias("mix_source_size")), weights, max_copies)
    chunks = kept(chunks.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("mix_source"), F.col("part").alias("mix_part"), "mix_first", "mix_before", "mix_source_size", "mix_target"),
        f"{folder}/chunks")

    rank = F.col("mix_before") + F.col("mix_order") - F.col("mix_first")
    expected = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    passed = lambda k: F.floor(k * expected + offset)
    joined = placed.join(chunks, (part == F.col("mix_part")) & F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.select(*own, "mix_size", "mix_source_size", "mix_target", (passed(rank + 1) - passed(rank)).alias("mix_copies"))


def mix(documents: DataFrame, folder: str, **settings) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns.

    Null and empty texts have no words, but are taken like other documents. Only numbers, sources and
    sizes are put in order; the texts meet their copies in a join that doesn't sort them.
    """
    rows = kept(documents.select(F.struct(*documents.columns).alias("document"), F.monotonically_increasing_id().alias("number")), f"{folder}/rows")
    sizes = kept(rows.select("number", "document.doc_id", "document.source", F.regexp_count("document.text", F.lit(WORD)).alias("words")),
                 f"{folder}/sizes")
    copies = with_copies(sizes, "words", folder, **settings).where("mix_copies > 0").select("number", "mix_copies")
    taken = rows.join(copies.hint("shuffle_hash"), "number")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("document.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_folder(spark, "mixing")
    sizes = kept(documents.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words")), f"{work}/sizes")
    return with_copies(sizes, "words", work).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
