"""Boosted trees against MLlib's binary boosting, and several training sets boosted together."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fieldcredit import FEATURES, TARGET
from fieldcredit.operators import models
from fieldcredit.operators.boosting import fit_boosted
from fieldcredit.operators.models import Member
from fieldcredit.plans import training as T
from fieldcredit.plans.model_jobs import cross_validate


def rows(spark, seed, n=400):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 12, (n, 3)).astype(float)
    y = np.digitize(x[:, 0] + x[:, 1] * x[:, 2] / 6 + rng.normal(size=n) * 2, [8, 15])
    data = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, c double, y double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(data)


def test_probabilities_are_those_of_one_binary_model_per_class(spark):
    data = rows(spark, 1)
    out = fit_boosted([data], 3, "x", "y", "p", rounds=3, rate=0.3, depth=2)[0].transform(data)
    for c in range(3):
        binary = GBTClassifier(featuresCol="x", labelCol=f"y{c}", maxIter=3, stepSize=0.3, maxDepth=2, maxBins=256,
                               predictionCol=f"d{c}")
        binary._set(probabilityCol=f"p{c}", rawPredictionCol=f"r{c}")
        out = binary.fit(data.withColumn(f"y{c}", (F.col("y") == c).cast("double"))).transform(out)
    for r in out.collect():
        positive = np.array([r.p0[1], r.p1[1], r.p2[1]])
        assert list(r.p) == pytest.approx(list(positive / positive.sum()))


def test_sets_boosted_together_get_the_trees_they_get_alone(spark):
    sets = [rows(spark, 2), rows(spark, 3, 250)]
    together = fit_boosted(sets, 3, "x", "y", "p", rounds=2, depth=3)
    for data, model in zip(sets, together):
        alone, = fit_boosted([data], 3, "x", "y", "p", rounds=2, depth=3)
        for a, b in zip(alone.arrays(), model.arrays()):
            assert np.allclose(a, b)


def test_cross_validation_boosts_all_folds_in_the_same_steps(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(4)
    values = [(f"F{i}", *map(float, rng.normal(size=4) + 6 * (i % 2)), 50.0, "HIGH_RISK" if i % 2 else "STANDARD_ELIGIBLE")
              for i in range(60)]
    gold = spark.createDataFrame(values, f"field_id string, {', '.join(f'{c} double' for c in FEATURES)}, "
                                         f"credit_score double, {TARGET} string")
    calls, fit = [], models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted", lambda sets, *a, **k: calls.append(len(sets)) or fit(sets, *a, **k))
    recipe = T.Recipe("small", [Member("gb", {"rounds": 2, "max_depth": 2}, name="gb")], order="scale")
    found = cross_validate(gold, recipe, str(tmp_path), k=3).collect()
    assert calls == [3]
    assert sum(r.test_rows for r in found) == 60 and all(r.weighted_f1 > 0.9 for r in found)
