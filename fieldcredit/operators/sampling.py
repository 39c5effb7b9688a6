"""Reproducible splits, folds and class resampling.

Rows are ordered inside their class by a seeded md5 draw of their content,
so results depend on the seed and the data only, never on partitioning.
Class ranks are computed without a window over a whole class: rows are
spread over (class, bucket) groups by their draw, the small table of bucket
counts gives each bucket's offset, and rows are ranked inside their bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcredit.operators.stats import uniform_draw

# Number of draw buckets per class used for ranking (at least), and the
# largest number of rows one bucket should hold.
RANK_BUCKETS = 256
ROWS_PER_BUCKET = 1_000_000


# Largest number of points, for each neighbour sought, in the grid cell from which a point's search starts.
CELL_POINTS = 4


def buckets_for(largest_class: int) -> int:
    """Enough buckets that no ranking window holds more than ~ROWS_PER_BUCKET rows."""
    return max(RANK_BUCKETS, math.ceil(largest_class / ROWS_PER_BUCKET))


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class (one row per class reaches the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def ranked(df: DataFrame, label: str | None, seed: int, rank_col: str = "_rank",
           buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``rank_col``: 1-based position of each row inside its class in seeded order."""
    cols = df.columns
    strat = F.col(label) if label else F.lit(0)
    base = df.withColumns({"_u": uniform_draw(seed, *cols), "_stratum": strat})
    base = base.withColumn("_bucket", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)))
    counts = base.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # At most classes x buckets rows: the offsets are broadcast back.
    w = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    inner = Window.partitionBy("_stratum", "_bucket").orderBy("_u", *cols)
    out = base.join(F.broadcast(offsets), ["_stratum", "_bucket"]).withColumn(
        rank_col, F.col("_offset") + F.row_number().over(inner))
    return out.drop("_u", "_bucket", "_offset", "_stratum")


def test_quotas(sizes: dict, test_size: float = 0.2) -> dict:
    """Test rows per class: ceil(test_size * n) in all, training seats by largest remainder.

    Training seats n - t go to classes in proportion (floor), leftovers one
    each to the largest fractional remainders, ties to the first class in
    alphabetical order.
    """
    n = sum(sizes.values())
    t = math.ceil(test_size * n - 1e-9)
    seats_total = n - t
    labels = sorted(sizes)
    # Whole-number division, so that equal remainders are ties.
    shares = {c: divmod(sizes[c] * seats_total, n) for c in labels} if n else {}
    seats = {c: whole for c, (whole, _) in shares.items()}
    left = seats_total - sum(seats.values())
    order = sorted(labels, key=lambda c: (-shares[c][1], c)) if n else []
    for c in order[:left]:
        seats[c] += 1
    return {c: sizes[c] - seats[c] for c in labels}


def split(df: DataFrame, label: str | None, test_size: float = 0.2, seed: int = 42,
          part_col: str = "part") -> DataFrame:
    """Every row tagged 'train' or 'test'; exact per-class test counts (one class if label is None)."""
    strat = label if label else None
    sizes = class_sizes(df.withColumn("_one", F.lit(0)), strat or "_one")
    quotas = test_quotas(sizes, test_size)
    r = ranked(df, strat, seed, buckets=buckets_for(max(sizes.values(), default=0)))
    key = F.col(strat) if strat else F.lit(0)
    quota = F.lit(0)
    expr = None
    for c, q in quotas.items():
        cond = key == F.lit(c) if strat else F.lit(True)
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    quota = expr if expr is not None else quota
    return r.withColumn(part_col, F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank")


def stratified_split(df: DataFrame, label: str = "loan_status", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    return split(df, label, test_size, seed)


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return split(df, None, test_size, seed)


def stratified_folds(df: DataFrame, label: str = "loan_status", k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Rows of each class shuffled by the seed and dealt to folds 1..k in turn."""
    sizes = class_sizes(df, label)
    r = ranked(df, label, seed, buckets=buckets_for(max(sizes.values(), default=0)))
    return r.withColumn(fold_col, (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int")).drop("_rank")


def _draws(df: DataFrame, label: str, need: dict, seed: int) -> DataFrame:
    """One row per extra row to create: (label, draw index j), generated with spark.range."""
    spark = df.sparkSession
    most = max(need.values()) if need else 0
    classes = spark.createDataFrame([(c, int(n)) for c, n in need.items() if n > 0],
                                    f"{label} string, _need long")
    if most <= 0:
        return classes.select(label, F.lit(0).cast("long").alias("_j")).where(F.lit(False))
    return (spark.range(most).withColumnRenamed("id", "_j")
            .crossJoin(F.broadcast(classes)).where(F.col("_j") < F.col("_need")).drop("_need"))


def draw_uniform(seed: int, tag: str, *cols) -> Column:
    return uniform_draw(seed, F.lit(tag), *cols)


def random_oversample(df: DataFrame, label: str = "loan_status", seed: int = 42,
                      copy_col: str = "copy") -> DataFrame:
    """Every smaller class grows to the majority count with copies drawn with replacement."""
    sizes = class_sizes(df, label)
    most = max(sizes.values())
    need = {c: most - n for c, n in sizes.items()}
    r = ranked(df, label, seed, buckets=buckets_for(most))
    size_of = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(n))])
    draws = _draws(df, label, need, seed).withColumn(
        "_rank", (F.floor(draw_uniform(seed, "copy", label, "_j") * size_of[F.col(label)]) + 1).cast("long"))
    copies = draws.join(r, [label, "_rank"]).select(*df.columns).withColumn(copy_col, F.lit(True))
    originals = df.withColumn(copy_col, F.lit(False))
    return originals.unionByName(copies)


def _cell(cols: Sequence[str], width: Column) -> list[Column]:
    return [F.floor(F.col(c) / width).cast("long") for c in cols]


def _with_cell_width(points: DataFrame, cols: Sequence[str], label: str, most: int) -> DataFrame:
    """Adds ``_w``: the widest of the halved spans of a class at which the point's cell holds ``most`` points or fewer.

    Cells are counted at every width, so they get thin where points lie close together and also where
    one feature spans far more than the others.
    """
    stats = points.groupBy(label).agg(
        F.greatest(*[F.max(c) - F.min(c) for c in cols], F.lit(1e-9)).alias("_span"),
        F.ceil(F.log2(F.count(F.lit(1)).cast("double"))).cast("int").alias("_finest"))
    levels = points.join(F.broadcast(stats), label).select(
        "_pid", label, *cols, "_span", "_finest", F.explode(F.sequence(F.lit(0), F.col("_finest"))).alias("_level"))
    width = F.col("_span") / F.pow(F.lit(2.0), F.col("_level"))
    keys = [label, "_level", *[f"_g{i}" for i in range(len(cols))]]
    cells = levels.select("_pid", "_span", "_finest", label, "_level",
                          *[c.alias(f"_g{i}") for i, c in enumerate(_cell(cols, width))])
    thin = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("_held")).where(
        (F.col("_held") <= most)).drop("_held")
    # Every point has a width: where even the finest cells are full, that is the finest.
    found = cells.join(thin.withColumn("_thin", F.lit(True)), keys, "left").where(
        F.col("_thin") | (F.col("_level") == F.col("_finest")))
    widths = found.groupBy("_pid").agg((F.first("_span") / F.pow(F.lit(2.0), F.min("_level"))).alias("_w"))
    return points.join(widths, "_pid")


def nearest_neighbours(points: DataFrame, cols: Sequence[str], label: str, k: int = 1,
                       work: str | None = None) -> DataFrame:
    """Exact k nearest other points of the same class (Euclidean), via a grid join.

    ``points`` holds distinct points with a ``_pid`` and ``_copies`` count.
    A point with ``_copies > k`` has its k neighbours among its own copies (at
    distance 0).  Others are joined only to points in adjacent grid cells;
    a point whose k-th distance is within one cell width is resolved
    exactly, the rest retry with cells twice as wide, until none is left.  Only
    unresolved points are copied to the cells around them.
    Returns (_pid, _nn, _nn_pid) with _nn in 0..k-1.  With ``work`` each
    round's results and remaining points are written there and read back, so
    no round is recomputed by later ones.
    """
    d = len(cols)
    spark = points.sparkSession
    todo = _with_cell_width(points, cols, label, CELL_POINTS * k)
    if work:
        todo.write.mode("overwrite").parquet(f"{work}/widths")
        todo = spark.read.parquet(f"{work}/widths")
    found = []
    offsets = list(itertools.product((-1, 0, 1), repeat=d))
    offs = spark.createDataFrame([tuple(o) for o in offsets], ", ".join(f"_o{i} int" for i in range(d)))
    self_nn = points.where(F.col("_copies") > k).select(
        "_pid", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_nn"), F.col("_pid").alias("_nn_pid"))
    found.append(self_nn)
    todo = todo.where(F.col("_copies") <= k)
    for rnd in itertools.count():
        q = todo.withColumn("_width", F.col("_w"))
        qc = q.select("_pid", label, "_width", "_copies", *[F.col(c).alias(f"q_{c}") for c in cols],
                      *[F.floor(F.col(c) / F.col("_width")).cast("long").alias(f"_k{i}") for i, c in enumerate(cols)])
        wmap = q.select(label, "_width").distinct()
        cand = points.join(F.broadcast(wmap), label).select(
            F.col("_pid").alias("c_pid"), label, "_width", F.col("_copies").alias("c_copies"),
            *[F.col(c).alias(f"c_{c}") for c in cols],
            *[F.floor(F.col(c) / F.col("_width")).cast("long").alias(f"_k{i}") for i, c in enumerate(cols)])
        shifted = qc.crossJoin(F.broadcast(offs)).select(
            "_pid", label, "_width", "_copies", *[f"q_{c}" for c in cols],
            *[(F.col(f"_k{i}") + F.col(f"_o{i}")).alias(f"_k{i}") for i in range(d)])
        pairs = shifted.join(cand, [label, "_width"] + [f"_k{i}" for i in range(d)])
        dist = F.sqrt(sum((F.col(f"q_{c}") - F.col(f"c_{c}")) ** 2 for c in cols))
        pairs = pairs.withColumn("_dist", dist)
        # The point's own copies (beyond itself) count as neighbours at distance 0.
        own = F.when(F.col("c_pid") == F.col("_pid"), F.col("c_copies") - 1).otherwise(F.col("c_copies"))
        pairs = pairs.withColumn("_mult", own).where(F.col("_mult") > 0)
        rank_w = Window.partitionBy("_pid").orderBy("_dist", "c_pid")
        # The k nearest points fill all slots; Spark drops the others before the pairs are shuffled.
        pairs = pairs.withColumn("_place", F.row_number().over(rank_w)).where(F.col("_place") <= k)
        pairs = pairs.withColumn("_before", F.coalesce(F.sum("_mult").over(
            rank_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        pairs = pairs.where(F.col("_before") < k)
        # Expand multiplicities into neighbour slots 0..k-1.
        slots = pairs.select("_pid", "_width", "_dist", "c_pid", F.explode(F.sequence(
            F.col("_before"), F.least(F.col("_before") + F.col("_mult"), F.lit(k)) - 1)).alias("_nn"))
        kth = slots.groupBy("_pid").agg(F.max("_nn").alias("_top"), F.max("_dist").alias("_kdist"),
                                        F.first("_width").alias("_wd"))
        ok = kth.where((F.col("_top") == k - 1) & (F.col("_kdist") <= F.col("_wd")))
        if work:
            ok.select("_pid").write.mode("overwrite").parquet(f"{work}/resolved_{rnd}")
            ok = spark.read.parquet(f"{work}/resolved_{rnd}")
        done = slots.join(ok.select("_pid"), "_pid").select("_pid", "_nn", F.col("c_pid").alias("_nn_pid"))
        if work:
            done.write.mode("overwrite").parquet(f"{work}/neighbours_{rnd}")
            done = spark.read.parquet(f"{work}/neighbours_{rnd}")
        found.append(done)
        todo = todo.join(ok.select("_pid"), "_pid", "left_anti").withColumn("_w", F.col("_w") * 2)
        if work:
            todo.write.mode("overwrite").parquet(f"{work}/todo_{rnd}")
            todo = spark.read.parquet(f"{work}/todo_{rnd}")
        if todo.isEmpty():
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def smote(df: DataFrame, cols: Sequence[str], label: str = "loan_status", k: int = 1, seed: int = 42,
          synthetic_col: str = "synthetic", checkpoint_dir: str | None = None) -> DataFrame:
    """Grow every smaller class to the majority count with points x + u (y - x).

    x is drawn uniformly from the class (with replacement), y uniformly from
    x's k nearest other rows of the same class and u uniformly from [0, 1).
    Original rows are kept (synthetic false).  A class with k rows or fewer
    is an error, and so is a row without a label or one of the values.
    """
    incomplete = df.where(reduce(Column.__or__, (F.col(c).isNull() for c in (label, *cols)))).count()
    if incomplete:
        raise ValueError(f"SMOTE needs complete rows; {incomplete} lack a label or a value")
    sizes = class_sizes(df, label)
    small = {c: n for c, n in sizes.items() if n <= k}
    if small:
        raise ValueError(f"SMOTE needs more than k={k} rows in every class; too few in {small}")
    most = max(sizes.values())
    need = {c: most - n for c, n in sizes.items()}
    minority = [c for c, n in need.items() if n > 0]
    # Zero with a minus sign groups as plain zero but hashes otherwise, so it is made plain first.
    base = df.select(*[F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in cols], label)
    originals = base.withColumn(synthetic_col, F.lit(False))
    if not minority:
        return originals
    pts = (base.where(F.col(label).isin(*minority)).groupBy(label, *cols)
           .agg(F.count(F.lit(1)).alias("_copies"))
           .withColumn("_pid", F.md5(F.to_json(F.struct(label, *cols)))))
    if checkpoint_dir:
        pts.write.mode("overwrite").parquet(checkpoint_dir + "/points")
        pts = df.sparkSession.read.parquet(checkpoint_dir + "/points")
    nn = nearest_neighbours(pts, cols, label, k, work=checkpoint_dir)
    # Rank every stored row (copies included) so x is uniform over rows.
    rows = base.where(F.col(label).isin(*minority)).withColumn(
        "_pid", F.md5(F.to_json(F.struct(label, *cols))))
    r = ranked(rows, label, seed, buckets=buckets_for(most))
    size_of = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(n))])
    draws = _draws(df, label, need, seed).select(
        label, "_j",
        (F.floor(draw_uniform(seed, "row", label, "_j") * size_of[F.col(label)]) + 1).cast("long").alias("_rank"),
        F.least(F.floor(draw_uniform(seed, "nn", label, "_j") * k), F.lit(k - 1)).cast("int").alias("_nn"),
        draw_uniform(seed, "step", label, "_j").alias("_step"))
    picked = draws.join(r, [label, "_rank"])
    neighbour = pts.select(F.col("_pid").alias("_nn_pid"), *[F.col(c).alias(f"n_{c}") for c in cols])
    joined = picked.join(nn, ["_pid", "_nn"]).join(neighbour, "_nn_pid")
    synth = joined.select(*[(F.col(c) + F.col("_step") * (F.col(f"n_{c}") - F.col(c))).alias(c) for c in cols],
                          label, F.lit(True).alias(synthetic_col))
    return originals.unionByName(synth)
