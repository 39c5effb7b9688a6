"""Exact quantiles without holding a column's values anywhere.

The values between a range's ends are counted in some thousand steps of equal width. The steps that
hold a wanted rank are the next ranges, until each is a single value. So every pass is one aggregation
whose result is small, and the number of passes grows with the digits of the values, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 4096
LARGEST = 1.7976931348623157e308


def _step(value: Column, low: Column, high: Column) -> Column:
    """0 to ``STEPS``: which part of the range a value is in; the upper end has a step of its own."""
    finite = lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) / 2  # halves, so that no difference overflows
    share = F.try_divide(finite(value) - finite(low), finite(high) - finite(low))
    return F.when(value == high, STEPS).otherwise(F.least(F.floor(F.coalesce(share, F.lit(0.0)) * STEPS), F.lit(STEPS - 1))).cast("int")


def exact_quantiles(df: DataFrame, cols: Sequence[str], shares: Sequence[float], by: str | None = None) -> dict:
    """{(group, column): [quantile of each share]} over the values that are neither null nor NaN.

    Quantiles between two values are interpolated linearly; a column without values has None. Groups,
    one for all rows without ``by``, must be few, such as classes. ``df`` is read several times: pass a
    stored table, not a long computation.
    """
    group = F.col(by) if by else F.lit(None).cast("string")
    records = F.array(*(F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)))
    values = df.select(group.alias("g"), F.inline(records))
    present = values.where(F.col("v").isNotNull() & ~F.isnan("v"))
    ends = values.groupBy("g", "c").agg(*(f(F.when(~F.isnan("v"), F.col("v"))).alias(n) for f, n in ((F.count, "n"), (F.min, "low"), (F.max, "high"))))

    # a range: (group, column, low, high), with how many values lie before it and the ranks wanted in it
    sizes, ranges, found = {}, {}, {}
    for g, c, n, low, high in ends.collect():
        sizes[g, c] = n
        if n:
            ranks = {rank for share in shares for rank in (floor((n - 1) * share), min(n - 1, floor((n - 1) * share) + 1))}
            ranges[g, c, low, high] = (0, ranks)
    while ranges:
        for (g, c, low, high), (_, ranks) in list(ranges.items()):
            if low == high:
                found.update({(g, c, rank): low for rank in ranks})
                del ranges[g, c, low, high]
        if not ranges:
            break
        table = df.sparkSession.createDataFrame([(*key, i) for i, key in enumerate(ranges)], "rg string, rc int, low double, high double, i int")
        inside = present.join(F.broadcast(table), F.col("g").cast("string").eqNullSafe(F.col("rg")) & (F.col("c") == F.col("rc"))
                              & F.col("v").between(F.col("low"), F.col("high")))
        steps = inside.groupBy("i", _step(F.col("v"), F.col("low"), F.col("high")).alias("step")).agg(
            F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"))
        keys, before, narrower = list(ranges), {key: start for key, (start, _) in ranges.items()}, {}
        for i, _, n, least, most in sorted(steps.collect()):
            key = keys[i]
            ranks = {rank for rank in ranges[key][1] if before[key] <= rank < before[key] + n}
            if ranks:
                narrower[*key[:2], least, most] = (before[key], ranks)
            before[key] += n
        ranges = narrower

    def quantile(g, c, n, share):
        if not n:
            return None
        rank = floor((n - 1) * share)
        part = (n - 1) * share - rank
        low, high = found[g, c, rank], found[g, c, min(n - 1, rank + 1)]
        return low if low == high or not part else low * (1 - part) + high * part

    return {(g, cols[c]): [quantile(g, c, n, share) for share in shares] for (g, c), n in sizes.items()}
