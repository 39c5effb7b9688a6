"""Splits, folds and resampling: exact sizes, invariants and brute-force neighbours."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcredit.operators import sampling

FEATS = ["a", "b", "c", "d"]


def test_golden_quotas():
    assert sampling.test_quotas({"HIGH_RISK": 403, "PREMIUM_ELIGIBLE": 3, "STANDARD_ELIGIBLE": 2571}) == {
        "HIGH_RISK": 81, "PREMIUM_ELIGIBLE": 0, "STANDARD_ELIGIBLE": 515}


def labelled_rows(spark, sizes, seed=0, dup=True):
    rng = np.random.default_rng(seed)
    rows = []
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((*[float(v) for v in rng.normal(size=4).round(3)], label))
    if dup:
        rows.append(rows[0])
    return spark.createDataFrame(rows, "a double, b double, c double, d double, loan_status string")


def test_stratified_split_is_exact_and_partition_free(spark):
    df = labelled_rows(spark, {"HIGH_RISK": 40, "PREMIUM_ELIGIBLE": 3, "STANDARD_ELIGIBLE": 57})
    one = sampling.stratified_split(df)
    other = sampling.stratified_split(df.repartition(7))
    counts = {(r[0], r[1]): r[2] for r in one.groupBy("loan_status", "part").count().collect()}
    quotas = sampling.test_quotas({"HIGH_RISK": 41, "PREMIUM_ELIGIBLE": 3, "STANDARD_ELIGIBLE": 57})
    for label, q in quotas.items():
        assert counts.get((label, "test"), 0) == q
    assert one.count() == df.count()
    key = FEATS + ["loan_status", "part"]
    assert sorted(map(tuple, one.select(key).collect())) == sorted(map(tuple, other.select(key).collect()))


def test_random_split_size(spark):
    df = labelled_rows(spark, {"X": 33})
    out = sampling.random_split(df)
    assert out.where(F.col("part") == "test").count() == math.ceil(0.2 * 34)


def test_folds_balanced(spark):
    df = labelled_rows(spark, {"HIGH_RISK": 23, "STANDARD_ELIGIBLE": 11})
    out = sampling.stratified_folds(df, k=5)
    per = {}
    for r in out.groupBy("loan_status", "fold").count().collect():
        per.setdefault(r[0], []).append(r[2])
    for label, counts in per.items():
        assert max(counts) - min(counts) <= 1


def test_random_oversample_invariants(spark):
    df = labelled_rows(spark, {"HIGH_RISK": 7, "PREMIUM_ELIGIBLE": 2, "STANDARD_ELIGIBLE": 20})
    out = sampling.random_oversample(df)
    counts = {r[0]: r[1] for r in out.groupBy("loan_status").count().collect()}
    assert set(counts.values()) == {20}
    originals = set(map(tuple, df.collect()))
    for r in out.where("copy").drop("copy").collect():
        assert tuple(r) in originals
    assert out.where("not copy").count() == df.count()


def brute_nn(points, k):
    out = {}
    for i, p in enumerate(points):
        d = np.sqrt(((points - p) ** 2).sum(axis=1))
        d[i] = np.inf
        out[i] = sorted(d)[k - 1]
    return out


def test_smote_invariants(spark):
    df = labelled_rows(spark, {"HIGH_RISK": 9, "PREMIUM_ELIGIBLE": 2, "STANDARD_ELIGIBLE": 25})
    out = sampling.smote(df, FEATS, "loan_status", k=1, seed=42)
    counts = {r[0]: r[1] for r in out.groupBy("loan_status").count().collect()}
    assert set(counts.values()) == {25}
    pdf = df.toPandas()
    synth = out.where("synthetic").toPandas()
    for label, group in pdf.groupby("loan_status"):
        pts = group[FEATS].to_numpy()
        kth = brute_nn(pts, 1)
        for s in synth[synth.loan_status == label][FEATS].to_numpy():
            ok = False
            for i, x in enumerate(pts):
                for j, y in enumerate(pts):
                    if i == j or not np.isclose(np.sqrt(((y - x) ** 2).sum()), kth[i]):
                        continue
                    seg = y - x
                    t = np.dot(s - x, seg) / max(np.dot(seg, seg), 1e-18)
                    if -1e-9 <= t <= 1 + 1e-9 and np.allclose(x + t * seg, s, atol=1e-9):
                        ok = True
            assert ok


def test_smote_rejects_tiny_class(spark):
    df = labelled_rows(spark, {"HIGH_RISK": 9, "PREMIUM_ELIGIBLE": 1}, dup=False)
    with pytest.raises(ValueError):
        sampling.smote(df, FEATS, "loan_status", k=1)


def test_neighbours_exact_in_dense_cluster(spark):
    rng = np.random.default_rng(5)
    dense = rng.normal(0, 0.001, size=(300, 4))
    sparse = rng.normal(0, 5, size=(40, 4))
    pts = np.vstack([dense, sparse]).round(6)
    rows = [(f"p{i}", 1, "A", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "_pid string, _copies long, loan_status string, a double, b double, "
                                     "c double, d double")
    nn = {r["_pid"]: r["_nn_pid"] for r in sampling.nearest_neighbours(df, FEATS, "loan_status", 1).collect()}
    assert len(nn) == len(pts)
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        d[i] = np.inf
        j = int(nn[f"p{i}"][1:])
        assert np.isclose(d[j], d.min())


def test_neighbour_search_starts_from_thin_cells_where_one_feature_spans_most(spark):
    rng = np.random.default_rng(6)
    pts = rng.uniform(0, 1, size=(2000, 4)) * [1000, 0.5, 0.5, 0.5]
    df = spark.createDataFrame([(f"p{i}", 1, "A", *map(float, p)) for i, p in enumerate(pts)],
                               "_pid string, _copies long, loan_status string, a double, b double, c double, d double")
    started = sampling._with_cell_width(df, FEATS, "loan_status", 4).toPandas()
    assert len(started) == len(pts)
    for width, group in started.groupby("_w"):
        cells, held = np.unique(np.floor(pts / width), axis=0, return_counts=True)
        own = np.floor(group[FEATS].to_numpy() / width)
        sizes = dict(zip(map(tuple, cells), held))
        assert all(sizes[tuple(c)] <= 4 for c in own)


def test_equal_remainders_go_to_the_first_class():
    assert sampling.test_quotas({"a": 2, "b": 22, "c": 61}) == {"a": 0, "b": 5, "c": 12}


def test_smote_keeps_rows_with_a_negative_zero(spark):
    rows = [(-0.0, float(k), "small") for k in range(6)] + [(1.0, float(k), "large") for k in range(20)]
    grown = sampling.smote(spark.createDataFrame(rows, "x double, y double, label string"), ["x", "y"], "label", k=1)
    assert {r["label"]: r["count"] for r in grown.groupBy("label").count().collect()} == {"small": 20, "large": 20}


def test_smote_rejects_incomplete_rows(spark):
    rows = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (None, "b"), (3.0, "b"), (4.0, "b")], "x double, loan_status string")
    with pytest.raises(ValueError, match="1 lack"):
        sampling.smote(rows, ["x"])
