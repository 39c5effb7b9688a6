"""Model bundle invariants on small rows built here (few trees, for speed)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldcredit import GOLD_COLUMNS
from fieldcredit.operators import models
from fieldcredit.operators.models import Member
from fieldcredit.plans import training as T
from fieldcredit.plans.model_jobs import _single_models, cross_validate, score_requests
from fieldcredit.streaming import jobs as S

LABELS = ["HIGH_RISK", "PREMIUM_ELIGIBLE", "STANDARD_ELIGIBLE"]


@pytest.fixture(scope="module")
def gold(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(90):
        label = LABELS[0] if i < 20 else (LABELS[1] if i < 32 else LABELS[2])
        shift = {LABELS[0]: -1.0, LABELS[1]: 1.5, LABELS[2]: 0.3}[label]
        f = rng.normal(size=4) + shift
        precip = None if i % 17 == 0 else float(60 + 10 * f[0])
        rows.append((f"F{i:04d}", precip, float(6 + 0.5 * f[1]), float(40 + 10 * f[2]), float(30 + 5 * f[3]),
                     1.5, 60.0, label))
    schema = ", ".join(f"{c} {'string' if c in ('field_id', 'loan_status') else 'double'}" for c in GOLD_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def trained(gold, tmp_path_factory):
    recipe = T.Recipe("small", [Member("rf", {"trees": 5, "max_depth": 4}, balanced=True, name="rf"),
                                Member("gb", {"rounds": 3, "rate": 0.1, "max_depth": 2}, name="gb"),
                                Member("lr", {"max_iter": 50}, balanced=True, name="lr")])
    return T.train(gold, recipe, str(tmp_path_factory.mktemp("train")))


def test_probabilities_and_argmax(trained):
    for r in trained.test_scored.collect():
        probs = r["all_probabilities"]
        assert sum(probs.values()) == pytest.approx(1.0)
        assert all(0 <= p <= 1 for p in probs.values())
        assert r["confidence_score"] == max(probs.values())
        assert r["predicted_label"] == LABELS[r["predicted_class"]]
        assert probs[r["predicted_label"]] == r["confidence_score"]


def test_split_sizes(trained, gold):
    # Missing precipitation is filled with the median, so no row is dropped.
    assert trained.n_train + trained.test_scored.count() == gold.count()
    assert trained.test_scored.count() == int(np.ceil(0.2 * gold.count()))


def test_reloaded_bundle_scores_the_same(spark, trained, gold, tmp_path):
    uri = str(tmp_path / "bundle")
    models.save_bundle(trained.bundle, uri)
    loaded = models.load_bundle(uri)
    a = models.score(trained.bundle, gold, keep=["field_id"]).orderBy("field_id").collect()
    b = models.score(loaded, gold, keep=["field_id"]).orderBy("field_id").collect()
    assert [(r["predicted_label"], r["confidence_score"]) for r in a] == [
        (r["predicted_label"], r["confidence_score"]) for r in b]


def test_missing_bundle_is_clear(tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_bundle(str(tmp_path / "absent"))


def test_stream_equals_batch_and_restarts(spark, trained, gold, tmp_path):
    uri = str(tmp_path / "bundle")
    models.save_bundle(trained.bundle, uri)
    req = gold.select(F.monotonically_increasing_id().alias("request_id"), F.current_timestamp().alias("received_at"),
                      "field_id", F.create_map(F.lit("ph_level"), F.col("ph_level"),
                                               F.lit("final_precipitation"), F.col("final_precipitation"),
                                               F.lit("nitrogen_content"), F.col("nitrogen_content")).alias("features"),
                      F.lit("api").alias("channel"))
    src = str(tmp_path / "requests")
    req.repartition(3).write.parquet(src)
    batch = score_requests(uri, spark.read.parquet(src)).orderBy("request_id").collect()
    stream = S.table_stream(spark, src)
    out = str(tmp_path / "scored")
    S.score_stream(models.load_bundle(uri), stream, out, str(tmp_path / "log"), str(tmp_path / "ckpt"))
    S.score_stream(models.load_bundle(uri), S.table_stream(spark, src), out, str(tmp_path / "log"),
                   str(tmp_path / "ckpt"))
    got = spark.read.parquet(out).orderBy("request_id").collect()
    assert len(got) == len(batch)
    for x, y in zip(got, batch):
        assert (x["request_id"], x["predicted_label"]) == (y["request_id"], y["predicted_label"])
        assert x["confidence_score"] == pytest.approx(y["confidence_score"])
        assert (len(x["advisories"]) > 0) <= x["is_risk"]
    assert spark.read.parquet(str(tmp_path / "log")).count() == len(batch)


def test_cross_validation_scores_every_row_once(gold, tmp_path):
    recipe = T.Recipe("small", [Member("dt", {"max_depth": 3}, name="dt")], order="scale")
    rows = cross_validate(gold, recipe, str(tmp_path), k=3).collect()
    assert sorted(r.fold for r in rows) == [1, 2, 3]
    assert sum(r.test_rows for r in rows) == gold.count()
    scores = [r.weighted_f1 for r in rows]
    assert all(0 < s <= 1 for s in scores)
    assert rows[0].mean_f1 == pytest.approx(np.mean(scores)) and rows[0].spread == pytest.approx(2 * np.std(scores))


def test_compared_models_share_one_resampling(spark, gold, tmp_path, monkeypatch):
    grown, smote = [], T.sampling.smote
    monkeypatch.setattr(T.sampling, "smote", lambda *a, **k: grown.append(1) or smote(*a, **k))
    recipe = T.Recipe("small", [], order="smote_scale")
    members = [Member("dt", {"max_depth": 3}, name="dt"), Member("lr", {"max_iter": 5}, name="lr")]
    fitted = _single_models(spark, gold, recipe, members, str(tmp_path))
    assert len(grown) == 1
    assert [t.n_train for t in fitted] == [72, 72] and fitted[0].means == fitted[1].means


def test_a_large_forest_is_grown_in_parts(gold, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "TREES_PER_FIT", 2)
    recipe = T.Recipe("forest", [Member("rf", {"trees": 5}, name="rf")], order="scale")
    trained = T.train(gold, recipe, str(tmp_path / "train"))
    assert [m.getNumTrees for m in trained.models] == [2, 2, 1]
    models.save_bundle(trained.bundle, str(tmp_path / "bundle"))
    bundle = models.load_bundle(str(tmp_path / "bundle"))
    for r in bundle.transform(gold).collect():
        # The vote is the mean over all five trees, whichever part they are in.
        mean = (2 * r.rf_p0_prob.toArray() + 2 * r.rf_p1_prob.toArray() + r.rf_p2_prob.toArray()) / 5
        assert [r.all_probabilities[c] for c in LABELS] == pytest.approx(list(mean))
    trees = [t.featureImportances.toArray() for m in trained.models for t in m.trees]
    shares = models.feature_importance(trained.models, trained.features)
    assert [v for _, v in shares] == pytest.approx(list(np.mean(trees, axis=0)))
