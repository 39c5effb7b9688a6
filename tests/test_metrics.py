"""Metrics against a recovered golden report and brute-force curves."""

import numpy as np
import pytest

from fieldcredit.operators import metrics

GOLDEN = {("HIGH_RISK", "HIGH_RISK"): 55, ("HIGH_RISK", "STANDARD_ELIGIBLE"): 26,
          ("STANDARD_ELIGIBLE", "HIGH_RISK"): 51, ("STANDARD_ELIGIBLE", "PREMIUM_ELIGIBLE"): 1,
          ("STANDARD_ELIGIBLE", "STANDARD_ELIGIBLE"): 463}


def golden_pairs(spark):
    rows = [(a, p) for (a, p), n in GOLDEN.items() for _ in range(n)]
    return spark.createDataFrame(rows, "actual string, predicted string")


def test_golden_report(spark):
    rep = {r["row_label"]: r for r in metrics.classification_report(golden_pairs(spark)).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.8691275167785235)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.8769078836647095)
    assert round(rep["weighted avg"]["precision"], 2) == 0.89
    assert (round(rep["macro avg"]["precision"], 2), round(rep["macro avg"]["recall"], 2),
            round(rep["macro avg"]["f1"], 2)) == (0.49, 0.53, 0.50)
    assert rep["PREMIUM_ELIGIBLE"]["support"] == 0 and rep["PREMIUM_ELIGIBLE"]["f1"] == 0.0


def test_confusion_has_zero_cells(spark):
    cm = metrics.confusion_matrix(golden_pairs(spark)).collect()
    assert len(cm) == 9
    assert sum(r["count"] for r in cm) == 596


def test_weighted_metrics_rounded(spark):
    wm = metrics.weighted_metrics(golden_pairs(spark)).first()
    assert wm["accuracy"] == 0.8691 and wm["f1"] == 0.8769


def test_pr_curve_and_average_precision_brute_force(spark):
    rng = np.random.default_rng(1)
    scores = rng.integers(0, 20, size=200) / 20.0
    labels = rng.random(200) < 0.3
    rows = [("HIGH_RISK" if y else "OTHER", float(s)) for y, s in zip(labels, scores)]
    df = spark.createDataFrame(rows, "actual string, risk double")
    curve = {r["threshold"]: r for r in metrics.pr_curve(df, "risk", "HIGH_RISK").collect()}
    P = labels.sum()
    ap = 0.0
    prev = 0.0
    for t in sorted(set(scores), reverse=True):
        tp = int(((scores >= t) & labels).sum())
        fp = int(((scores >= t) & ~labels).sum())
        assert (curve[t]["tp"], curve[t]["fp"]) == (tp, fp)
        assert curve[t]["precision"] == pytest.approx(tp / (tp + fp))
        assert curve[t]["recall"] == pytest.approx(tp / P)
        ap += (tp / P - prev) * tp / (tp + fp)
        prev = tp / P
    assert curve[None]["precision"] == 1.0 and curve[None]["recall"] == 0.0
    got = metrics.average_precision(df, "risk", "HIGH_RISK").first()
    assert got["average_precision"] == pytest.approx(ap)
    assert got["positives"] == P


def test_a_weighted_row_stands_for_that_many_pairs(spark):
    pairs = [("a", "a", 3), ("a", "b", 2), ("c", "b", 1)]
    weighted = spark.createDataFrame(pairs, "actual string, predicted string, pairs long")
    single = spark.createDataFrame([p[:2] for p in pairs for _ in range(p[2])], "actual string, predicted string")
    for metric in (metrics.accuracy, metrics.confusion_matrix, metrics.classification_report):
        assert sorted(map(str, metric(weighted, weight="pairs").collect())) == sorted(map(str, metric(single).collect()))
    assert metrics.accuracy(weighted.limit(0), weight="pairs").first()["pairs"] == 0
