"""Profiling statistics and the tables behind the analysis charts.

Every statistic is an aggregate: per-group results are small (one row per
column, bin or status) and are joined back as broadcast rows where needed.
Exact quantiles read a stored table several times; the ``approximate`` forms
use a quantile sketch in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcredit.functions.scoring import nan_to_null
from fieldcredit.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)

# Relative rank accuracy of approximate quantiles (rank error <= n / accuracy).
APPROX_ACCURACY = 10000


def _unpivot(df: DataFrame, ids: Sequence[str], records: list[Column]) -> DataFrame:
    return df.select(*ids, F.inline(F.array(*records)))


def value_counts(df: DataFrame, col: str, normalize: bool = False) -> DataFrame:
    """Count (or share) per non-null value, largest first."""
    per = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if normalize:
        total = per.agg(F.sum("count").alias("_total"))
        per = per.crossJoin(F.broadcast(total)).select(
            col, (F.col("count") / F.col("_total")).alias("share"), "count")
    return per.orderBy(F.col("count").desc(), F.col(col))


def describe(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per column over non-null values."""
    aggs = []
    exact = {} if approximate else exact_quantiles(df, cols, QUARTILES)
    for c in cols:
        q = (F.percentile_approx(c, list(QUARTILES), APPROX_ACCURACY) if approximate
             else F.first(F.array(*[F.lit(x).cast("double") for x in exact.get((None, c)) or [None] * 3])))
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"), F.min(c).alias(f"{c}__min"),
                 q.alias(f"{c}__q"), F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    recs = [F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__n").cast("bigint").alias("count"),
        F.col(f"{c}__mean").cast("double").alias("mean"),
        F.col(f"{c}__std").cast("double").alias("std"),
        F.col(f"{c}__min").cast("double").alias("min"),
        F.get(F.col(f"{c}__q"), 0).cast("double").alias("q25"),
        F.get(F.col(f"{c}__q"), 1).cast("double").alias("q50"),
        F.get(F.col(f"{c}__q"), 2).cast("double").alias("q75"),
        F.col(f"{c}__max").cast("double").alias("max"),
    ) for c in cols]
    return _unpivot(wide, [], recs)


def null_counts(df: DataFrame) -> DataFrame:
    """Type, missing (null or NaN) and present counts per column, in table order."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m{len(aggs)}"))
    wide = df.agg(*aggs)
    recs = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"m{i + 1}").alias("missing"),
                     (F.col("__rows") - F.col(f"m{i + 1}")).alias("present"))
            for i, f in enumerate(df.schema.fields)]
    return _unpivot(wide, [], recs)


def equal_width_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin; the maximum falls in the last bin."""
    raw = F.floor(F.try_divide(x - lo, width)) + F.lit(1)
    return F.least(F.greatest(F.coalesce(raw, F.lit(1)), F.lit(1)), F.lit(bins)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (widened by 0.5 each way when equal), empty bins kept."""
    spark = df.sparkSession
    vals = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("start"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("stop"),
    ).select("start", ((F.col("stop") - F.col("start")) / F.lit(float(bins))).alias("w"))
    counted = (vals.crossJoin(F.broadcast(rng))
               .select(equal_width_bin(F.col("x"), F.col("start"), F.col("w"), bins).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counted, "bin", "left")
            .select("bin",
                    (F.col("start") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("start") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .where(F.col("lower").isNotNull()))


def density(df: DataFrame, col: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min to max.

    Bandwidth: sample deviation * n^(-1/5).  Scores are first reduced to
    (group, value, count), so the grid expansion grows with the number of
    distinct values, not rows.  Groups with fewer than two distinct values
    give no rows.
    """
    spark = df.sparkSession
    vals = df.select(by, F.col(col).alias("s")).where(F.col("s").isNotNull())
    distinct = vals.groupBy(by, "s").agg(F.count(F.lit(1)).alias("c"))
    stats = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("s").alias("sd"), F.min("s").alias("lo"),
        F.max("s").alias("hi"), F.count_distinct("s").alias("k"),
    ).where(F.col("k") >= 2).select(
        by, "n", "lo", "hi", (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"))
    grid = stats.crossJoin(spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))).select(
        by, "point", "n", "h",
        (F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("x"))
    # The grid has points x groups rows, a fixed bound, so it is broadcast.
    kernel = F.exp(-F.pow((F.col("x") - F.col("s")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    joined = distinct.join(F.broadcast(grid), by)
    return (joined.groupBy(by, "point", "x", "n")
            .agg(F.sum(kernel * F.col("c")).alias("_total"))
            .select(by, "point", "x", (F.col("_total") / F.col("n")).alias("density")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation per ordered pair over pairwise-complete rows.

    Built from stable central moments (covar_pop, var_pop) of the complete
    pairs; a constant column or fewer than two rows gives null, never an error.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            key = f"{i}_{cols.index(b)}"
            aggs += [F.count_if(both).alias(f"n_{key}"), F.covar_pop(xa, xb).alias(f"c_{key}"),
                     F.var_pop(xa).alias(f"va_{key}"), F.var_pop(xb).alias(f"vb_{key}")]
            pairs.append((a, b, key))
    wide = df.agg(*aggs)
    recs = []
    for a, b, key in pairs:
        n = F.col(f"n_{key}")
        va, vb = F.col(f"va_{key}"), F.col(f"vb_{key}")
        defined = (n >= 2) & (va > 0) & (vb > 0)
        if a == b:
            corr = F.when(defined, F.lit(1.0))
        else:
            corr = F.when(defined, F.least(F.greatest(
                F.try_divide(F.col(f"c_{key}"), F.sqrt(va * vb)), F.lit(-1.0)), F.lit(1.0)))
        recs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.alias("n"), corr.alias("corr")))
        if a != b:
            recs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), n.alias("n"),
                                 corr.alias("corr")))
    return _unpivot(wide, [], recs)


def box_stats(df: DataFrame, col: str, by: str | None = None, overall: str = "ALL") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group and overall."""
    groups = F.array(F.col(by), F.lit(overall)) if by else F.array(F.lit(overall))
    rows = df.select(F.explode(groups).alias("group_name"), F.col(col).alias("x"))
    quartiles = {overall: exact_quantiles(df, [col], QUARTILES).get((None, col))}
    if by:
        quartiles |= {group: q for (group, _), q in exact_quantiles(df, [col], QUARTILES, by).items()}
    known = df.sparkSession.createDataFrame([(group, *(q or [None] * 3)) for group, q in quartiles.items()],
                                            "group_name string, q1 double, median double, q3 double")
    quart = rows.groupBy("group_name").agg(F.count("x").alias("n")).join(F.broadcast(known), "group_name")
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # One row per group: a fixed, small bound, broadcast back to the rows.
    fences = rows.join(F.broadcast(quart), "group_name").groupBy("group_name").agg(
        F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < lo_f) | (F.col("x") > hi_f)).alias("outliers"),
    )
    return quart.join(fences, "group_name").select(
        "group_name", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low",
        "whisker_high", F.when(F.col("n") > 0, F.col("outliers")).cast("bigint").alias("outliers"))


def pair_counts(df: DataFrame, cols: Sequence[str], by: str, bins: int = 10) -> DataFrame:
    """Joint bin counts of every unordered column pair per group; empty cells omitted."""
    rng = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols])
    binned = df.crossJoin(F.broadcast(rng)).select(by, *[
        F.when(F.col(c).isNotNull(), equal_width_bin(
            F.col(c), F.col(f"{c}__lo"), (F.col(f"{c}__hi") - F.col(f"{c}__lo")) / F.lit(float(bins)), bins)
        ).alias(f"b{i}") for i, c in enumerate(cols)])
    recs = []
    for i, a in enumerate(cols):
        for j in range(i + 1, len(cols)):
            recs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(cols[j]).alias("feature_b"),
                                 F.col(f"b{i}").alias("bin_a"), F.col(f"b{j}").alias("bin_b")))
    exploded = binned.select(by, F.inline(F.array(*recs)))
    return (exploded.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("feature_a", "feature_b", by, "bin_a", "bin_b")
            .agg(F.count(F.lit(1)).alias("count")))


def profile(df: DataFrame) -> DataFrame:
    """Per column: distinct, missing, zeros, mean; plus the duplicate-row count."""
    numeric = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count_distinct(c).alias(f"d{i}"), F.count_if(c.isNull()).alias(f"m{i}")]
        if isinstance(f.dataType, numeric):
            aggs += [F.count_if(c == 0).alias(f"z{i}"), F.avg(c).alias(f"a{i}")]
    wide = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    wide = wide.crossJoin(distinct_rows)
    recs = []
    for i, f in enumerate(df.schema.fields):
        is_num = isinstance(f.dataType, numeric)
        recs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"d{i}").cast("bigint").alias("distinct"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
            (F.col(f"z{i}") if is_num else F.lit(None)).cast("bigint").alias("zeros"),
            (F.col(f"a{i}") if is_num else F.lit(None)).cast("double").alias("mean"),
            (F.col("__rows") - F.col("__distinct")).cast("bigint").alias("duplicate_rows")))
    return _unpivot(wide, [], recs)


def compare_to_population(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Each key's mean per feature beside the population mean, with the largest of them."""
    per = df.groupBy(key).agg(*[F.avg(c).alias(c) for c in cols])
    pop = df.agg(*[F.avg(c).alias(f"{c}__pop") for c in cols])
    wide = per.crossJoin(F.broadcast(pop)).withColumn(
        "ceiling", F.greatest(*[F.col(c) for c in cols], *[F.col(f"{c}__pop") for c in cols]))
    recs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("field_value"),
                     F.col(f"{c}__pop").alias("population_mean")) for c in cols]
    return wide.select(key, "ceiling", F.inline(F.array(*recs))).select(
        key, "feature", "field_value", "population_mean", "ceiling")


def uniform_draw(seed: int, *cols: str | Column) -> Column:
    """Reproducible uniform number in [0, 1) from the seed and row content (md5-based)."""
    content = F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), content))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def sample_rows(df: DataFrame, n: int = 1, seed: int = 42) -> DataFrame:
    """``n`` rows drawn uniformly, the same for the same seed and data under any partitioning.

    Identical rows are first counted; a row seen c times competes with the
    minimum of c uniform draws, 1 - (1 - u)^(1/c), so every stored row is
    equally likely even when copies abound.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    u = uniform_draw(seed, *cols)
    key = F.lit(1.0) - F.pow(F.lit(1.0) - u, F.lit(1.0) / F.col("__copies"))
    return counted.withColumn("__key", key).orderBy("__key", *cols).limit(n).select(*cols)


def rows_at(df: DataFrame, order: Sequence[Column], offset: int = 0, n: int = 5) -> DataFrame:
    """Rows at positions offset .. offset + n - 1 of an explicit order."""
    return df.orderBy(*order).offset(offset).limit(n)


def nan_safe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in cols})
