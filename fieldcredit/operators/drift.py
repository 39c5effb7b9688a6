"""How far the values of one table have moved from those of another, per group and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcredit.functions.scoring import nan_to_null


def _values(df: DataFrame, cols: Sequence[str], *keys: str) -> DataFrame:
    return df.select(*keys, F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c)).alias("x")) for c in cols))))


def drift(now: DataFrame, base: DataFrame, cols: Sequence[str], by: str, folder: str) -> DataFrame:
    """Per value of ``by`` in ``now`` and column: scored, missing_share, mean_shift and distance against ``base``.

    ``mean_shift`` is in population deviations of ``base``; ``distance`` is the largest gap between the
    two shares of values up to any number. NaN is missing. Equal values are counted first, then spread
    by ranges of values, so that running sums never put a whole column into one task.
    """
    spark = now.sparkSession
    new, old = _values(now, cols, by), _values(base, cols)
    counts = new.groupBy("feature", "x", by).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("old")).unionByName(
        old.groupBy("feature", "x").agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("old")), allowMissingColumns=True)
    ranged = counts.repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id())
    ranged.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    known = counts.where("x is not null")
    parts = known.groupBy("part", "feature", by).agg(F.sum("n").alias("n"), F.sum("old").alias("old"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
    before = parts.withColumns({"n_before": F.coalesce(F.sum("n").over(earlier("feature", by)), F.lit(0)),
                                "old_before": F.coalesce(F.sum("old").over(earlier("feature")), F.lit(0)),
                                "n_all": F.sum("n").over(Window.partitionBy("feature", by)),
                                "old_all": F.sum("old").over(Window.partitionBy("feature"))}).drop("n", "old")
    up_to = lambda *keys: Window.partitionBy("part", "feature", *keys).orderBy("x")
    sums = known.withColumns({"n_sum": F.sum("n").over(up_to(by)), "old_sum": F.sum("old").over(up_to()),
                              "old_here": F.sum("old").over(Window.partitionBy("part", "feature", "x"))})
    placed = sums.where(F.col(by).isNotNull() & (F.col("n") > 0)).join(before, ["part", "feature", by])
    gap = lambda n, old: F.abs(F.try_divide(F.col("n_before") + n, F.col("n_all")) - F.try_divide(F.col("old_before") + old, F.col("old_all")))
    distance = placed.groupBy(by, "feature").agg(F.max(F.greatest(
        gap(F.col("n_sum"), F.col("old_sum")), gap(F.col("n_sum") - F.col("n"), F.col("old_sum") - F.col("old_here")))).alias("distance"))

    usual = old.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"))
    groups = new.groupBy(by, "feature").agg(F.count("x").alias("scored"), F.count("*").alias("rows"), F.avg("x").alias("now"))
    return groups.join(usual, "feature", "left").join(distance, [by, "feature"], "left").select(
        by, "feature", "scored", (1 - F.col("scored") / F.col("rows")).alias("missing_share"),
        F.try_divide(F.col("now") - F.col("mean"), F.col("deviation")).alias("mean_shift"), "distance")
