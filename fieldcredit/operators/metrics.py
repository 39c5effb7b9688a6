"""Classification metrics over tables of actual and predicted labels.

Every metric is an aggregate over the confusion counts, so a table of any
size reduces to a classes x classes grid before anything reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcredit.functions.rules import display_name
from fieldcredit.functions.scoring import round_half_even
from fieldcredit.session import shared_root

# Score buckets used to split running sums over thresholds into parallel work.
CURVE_BUCKETS = 1000


def classes_of(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """The union of actual and predicted labels (a table of labels)."""
    return (df.select(F.col(actual).alias("cls")).union(df.select(F.col(predicted).alias("cls")))
            .where(F.col("cls").isNotNull()).distinct())


def _pairs(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def confusion_matrix(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     by: str | None = None, weight: str | None = None) -> DataFrame:
    """Counts per (actual, predicted) over every class pair, zero cells included.

    Here and below, ``weight`` names a column of how many pairs a row stands for (one by default).
    """
    keys = [by] if by else []
    counts = df.groupBy(*keys, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.sum(_pairs(weight)).alias("count"))
    if by:
        cls = (counts.select(by, F.col("actual").alias("cls")).union(counts.select(by, F.col("predicted")))
               .distinct())
        grid = cls.withColumnRenamed("cls", "actual").join(cls.withColumnRenamed("cls", "predicted"), by)
    else:
        cls = classes_of(counts, "actual", "predicted")
        # classes x classes rows: bounded by the label set.
        grid = cls.withColumnRenamed("cls", "actual").crossJoin(F.broadcast(cls.withColumnRenamed("cls", "predicted")))
    return grid.join(counts, keys + ["actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _per_class(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
               by: str | None = None, weight: str | None = None) -> DataFrame:
    """tp, support, predicted count, precision, recall and f1 per class, in one aggregation.

    Each pair contributes an 'actual' record and a 'predicted' record, so
    the classes are the union of both columns and the pairs are read once.
    """
    keys = [by] if by else []
    n, none = _pairs(weight).cast("bigint"), F.lit(0).cast("bigint")
    recs = F.array(
        F.struct(F.col(actual).alias("cls"), n.alias("s"), none.alias("p"),
                 F.when(F.col(actual) == F.col(predicted), n).otherwise(none).alias("t")),
        F.struct(F.col(predicted).alias("cls"), none.alias("s"), n.alias("p"), none.alias("t")),
    )
    j = (df.select(*keys, F.inline(recs)).where(F.col("cls").isNotNull())
         .groupBy(*keys, "cls").agg(F.sum("t").alias("tp"), F.sum("s").alias("support"), F.sum("p").alias("pred")))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    j = j.withColumns({"precision": p.cast("double"), "recall": r.cast("double")})
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return j.withColumn("f1", f1.cast("double")).withColumn("support", F.col("support").cast("bigint"))


def classification_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                          label_col: str = "row_label", weight: str | None = None) -> DataFrame:
    """Per-class precision, recall, f1 and support, then accuracy, macro and weighted rows."""
    per = _per_class(df, actual, predicted, weight=weight)
    tot = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("correct"), F.col("n")), F.lit(0.0)).cast("double")

    def rec(name, p, r, f):
        return F.struct(F.lit(name).alias(label_col), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        F.col("n").cast("bigint").alias("support"))

    summary = tot.select(F.inline(F.array(
        rec("accuracy", acc, acc, acc),
        rec("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        rec("weighted avg", F.try_divide(F.col("wp"), F.col("n")), F.try_divide(F.col("wr"), F.col("n")),
            F.try_divide(F.col("wf"), F.col("n"))),
    )))
    rows = per.select(F.col("cls").alias(label_col), "precision", "recall", "f1", "support")
    return rows.unionByName(summary)


def per_class_report(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     label_col: str = "class_label") -> DataFrame:
    """Only the per-class rows of classification_report."""
    return _per_class(df, actual, predicted).select(
        F.col("cls").alias(label_col), "precision", "recall", "f1", "support")


def weighted_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     by: str | None = None, digits: int | None = 4, weight: str | None = None) -> DataFrame:
    """Support-weighted precision, recall, f1 and accuracy (per group when ``by`` is given)."""
    keys = [by] if by else []
    per = _per_class(df, actual, predicted, by, weight)
    agg = per.groupBy(*keys).agg(
        F.sum("support").alias("pairs"), F.sum("tp").alias("_correct"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))

    def rnd(c):
        return round_half_even(c, digits) if digits is not None else c

    return agg.select(*keys, F.col("pairs").cast("bigint").alias("pairs"),
                      rnd(F.try_divide(F.col("_correct"), F.col("pairs")).cast("double")).alias("accuracy"),
                      rnd(F.try_divide(F.col("_wp"), F.col("pairs"))).alias("precision"),
                      rnd(F.try_divide(F.col("_wr"), F.col("pairs"))).alias("recall"),
                      rnd(F.try_divide(F.col("_wf"), F.col("pairs"))).alias("f1"))


def accuracy(df: DataFrame, actual: str = "actual", predicted: str = "predicted",
             weight: str | None = None) -> DataFrame:
    n = _pairs(weight)
    right = F.when(F.col(actual) == F.col(predicted), n)
    return df.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(name)
                    for name, x in (("pairs", n), ("correct", right))]).select(
        "pairs", "correct", F.try_divide(F.col("correct"), F.col("pairs")).cast("double").alias("accuracy"))


def _curve(df: DataFrame, score: str, positive: str | None, actual: str, is_positive: str | None,
           buckets: int, weight: str | None) -> DataFrame:
    """Per distinct score: positives at it (_pt), cumulative tp and fp from the top, and P."""
    pos = F.col(is_positive) if is_positive else (F.col(actual) == F.lit(positive))
    per = (df.where(F.col(score).isNotNull())
           .groupBy(F.col(score).alias("threshold"))
           .agg(*(F.coalesce(F.sum(F.when(x, _pairs(weight))), F.lit(0)).cast("bigint").alias(name)
                  for name, x in (("_pt", pos), ("_nt", ~pos)))))
    # Every later step reads this per-score table; checkpointing it (in the
    # cluster's checkpoint folder) computes the input pairs once.
    shared_root(df.sparkSession)
    per = per.checkpoint(eager=True)
    rng = per.agg(F.min("threshold").alias("_lo"), F.max("threshold").alias("_hi"),
                  F.sum("_pt").alias("_positives"), F.sum(F.col("_pt") + F.col("_nt")).alias("_pairs"))
    width = F.try_divide(F.col("_hi") - F.col("_lo"), F.lit(float(buckets)))
    b = per.crossJoin(F.broadcast(rng)).withColumn(
        "_b", F.least(F.coalesce(F.floor(F.try_divide(F.col("threshold") - F.col("_lo"), width)), F.lit(0)),
                      F.lit(buckets - 1)))
    # One row per score bucket: the offsets of every bucket come from this small table.
    sums = b.groupBy("_b").agg(F.sum("_pt").alias("_bp"), F.sum("_nt").alias("_bn"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offs = sums.select("_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                       F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    inner = Window.partitionBy("_b").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return b.join(F.broadcast(offs), "_b").select(
        "threshold", "_pt", "_positives", "_pairs",
        (F.col("_op") + F.sum("_pt").over(inner)).alias("tp"),
        (F.col("_on") + F.sum("_nt").over(inner)).alias("fp"))


def counts_by_threshold(df: DataFrame, score: str, is_positive: str, weight: str | None = None,
                        buckets: int = 256) -> DataFrame:
    """(threshold, tp, fp, fn, tn) when rows with at least the threshold are flagged, for every distinct score."""
    c = _curve(df, score, None, "", is_positive, buckets, weight)
    return c.select("threshold", "tp", "fp", (F.col("_positives") - F.col("tp")).alias("fn"),
                    (F.col("_pairs") - F.col("_positives") - F.col("fp")).alias("tn"))


def pr_curve(df: DataFrame, score: str, positive: str | None = None, actual: str = "actual",
             is_positive: str | None = None, buckets: int = CURVE_BUCKETS, weight: str | None = None) -> DataFrame:
    """Precision and recall at every distinct score (predicting positive when score >= t), plus the end point.

    Scores are first reduced to distinct values; running sums from the top
    are split by score-range buckets so no single task orders every value.
    """
    cum = _curve(df, score, positive, actual, is_positive, buckets, weight)
    curve = cum.select(
        "threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("_positives")).cast("double").alias("recall"))
    end = df.sparkSession.createDataFrame([(None, 0, 0, 1.0, 0.0)],
                                          "threshold double, tp bigint, fp bigint, precision double, recall double")
    return curve.unionByName(end)


def average_precision(df: DataFrame, score: str, positive: str | None = None, actual: str = "actual",
                      is_positive: str | None = None, buckets: int = CURVE_BUCKETS,
                      weight: str | None = None) -> DataFrame:
    """Step-wise average precision: sum over thresholds of (positives at t / P) * precision(t).

    This equals the sum of (recall - previous recall) * precision in
    descending threshold order, without needing an ordered pass.
    """
    cum = _curve(df, score, positive, actual, is_positive, buckets, weight)
    s = cum.agg(F.sum(F.col("_pt") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
                F.max("_positives").alias("positives"), F.max("_pairs").alias("pairs"))
    return s.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("average_precision"))


def prediction_audit(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Display names of both labels and a correct-or-wrong flag for every row."""
    return df.withColumns({
        "actual_name": display_name(actual),
        "predicted_name": display_name(predicted),
        "correct": F.col(actual) == F.col(predicted),
    })
