"""Unbroken periods of one value, from single observations in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """(key, value, valid_from, valid_to, moments) of every period in which a key keeps its value.

    A period begins with its first observation and ends where the key's next one begins; the last
    is open (null). Of several values at one time, the smallest counts; rows with a null are left
    out. ``moments`` counts the distinct times in the period.

    A key may hold a large share of all rows: each day of a key is ordered by itself, and only one
    row per key and day is ordered along the whole history, to carry periods over midnight.
    """
    seen = (rows.dropna(subset=[key, time, value]).groupBy(F.col(key).alias("key"), F.col(time).alias("time"))
            .agg(F.min(value).alias("value")).withColumn("day", F.to_date("time")))
    within = Window.partitionBy("key", "day").orderBy("time")
    changed = F.coalesce(F.col("value") != F.lag("value").over(within), F.lit(True)).cast("int")
    parts = (seen.withColumn("changed", changed).withColumn("part", F.sum("changed").over(within))
             .groupBy("key", "day", "part").agg(F.min("time").alias("start"), F.first("value").alias("value"), F.count("*").alias("moments")))

    days = parts.groupBy("key", "day").agg(
        F.min_by("value", "part").alias("first"), F.max_by("value", "part").alias("last"), F.min("start").alias("start"),
        F.min(F.when(F.col("part") > 1, F.col("start"))).alias("second_start"), F.max("start").alias("last_start"))
    along = Window.partitionBy("key").orderBy("day")
    before, after = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(along), F.lit(False))
    days = days.withColumn("goes_on", goes_on).select(
        "key", "day", "goes_on",
        F.last(F.when(~F.col("goes_on") | F.col("second_start").isNotNull(), F.col("last_start")), True).over(before).alias("open_since"),
        F.first(F.when(F.col("goes_on"), F.col("second_start")).otherwise(F.col("start")), True).over(after).alias("next_start"))

    carried = F.col("goes_on") & (F.col("part") == 1)
    following = F.lead("start").over(Window.partitionBy("key", "day").orderBy("part"))
    return (parts.withColumn("following", following).join(days, ["key", "day"])
            .select("key", "value", "moments", F.when(carried, F.col("open_since")).otherwise(F.col("start")).alias("valid_from"),
                    F.coalesce("following", "next_start").alias("valid_to"))
            .groupBy(F.col("key").alias(key), "valid_from")
            .agg(F.first("value").alias(value), F.max("valid_to").alias("valid_to"), F.sum("moments").alias("moments"))
            .select(key, value, "valid_from", "valid_to", "moments"))
