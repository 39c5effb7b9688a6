"""Releases: complete refreshes, failed ones that change nothing, and the way back to a working model."""

import os

import pytest
from pyspark.sql import functions as F

from fieldcredit import FEATURES
from fieldcredit.operators import models
from fieldcredit.operators.models import Member
from fieldcredit.plans import decisions, training
from fieldcredit.sources import warehouse
from fieldcredit.sources.files import Releases
from fieldcredit.sources.landed import Landed

QUICK = training.Recipe("quick", [Member("lr", {"max_iter": 20}, name="lr")], order="scale")
TABLE = "tested_decisions"


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory):
    releases = Releases(str(tmp_path_factory.mktemp("releases")))
    landed = Landed(spark, f"{data_dir}/sf0.001")
    return releases, landed, decisions.refresh_decisions(landed, releases, QUICK, TABLE)


def test_refresh_puts_all_outputs_in_service(spark, refreshed):
    releases, _, name = refreshed
    gold, made = (spark.read.parquet(f"{releases.folder(name)}/{x}") for x in ("gold", "decisions"))
    assert releases.in_service == name and releases.runs == [name]
    assert warehouse.read_warehouse(spark, TABLE).exceptAll(gold).isEmpty()
    assert gold.select("field_id", "credit_score").exceptAll(made.select("field_id", "credit_score")).isEmpty()
    assert decisions.run_records(spark, releases).select("run_name").collect()[0][0] == name
    rows = made.collect()
    assert all(0 < r.confidence <= 1 and r.model_label for r in rows)
    for row in rows:
        rules = [("Soil Acidification", row.ph_level, 5.8), ("Hydraulic Deficit", row.final_precipitation, 750),
                 ("Nitrogen Depletion", row.nitrogen_content, 30)]
        expected = [topic for topic, value, limit in rules if value is not None and value < limit]
        assert row.topics == (expected if row.model_label == "HIGH_RISK" else [])


@pytest.mark.parametrize("step", ["decide", "serve"])
def test_a_failed_refresh_changes_nothing(spark, refreshed, monkeypatch, step):
    releases, landed, name = refreshed
    before = warehouse.table_place(spark, TABLE)

    def fail(*args):
        raise OSError("made to fail by the test")

    monkeypatch.setattr(*((decisions, "decide") if step == "decide" else (Releases, "serve")), fail)
    with pytest.raises(OSError):
        decisions.refresh_decisions(landed, releases, QUICK, TABLE)
    assert releases.in_service == name and releases.runs == [name]
    assert warehouse.table_place(spark, TABLE) == before and warehouse.read_warehouse(spark, TABLE).count()


def damage(bundle):
    """Deliberately cut the stored model files of a bundle to nothing."""
    for folder, _, files in os.walk(bundle):
        for file in files:
            if "data" in folder.split(os.sep):
                open(os.path.join(folder, file), "w").close()


def test_the_newest_working_model_serves(spark, refreshed, tmp_path):
    made, _, name = refreshed
    gold = spark.read.parquet(f"{made.folder(name)}/gold")
    bundle = models.load_bundle(f"{made.folder(name)}/bundle")
    releases = Releases(str(tmp_path))
    for run in ("first", "second", "third"):
        models.save_bundle(bundle, f"{releases.folder(run)}/bundle")
        releases.serve(run)
    damage(f"{releases.folder('third')}/bundle")
    expected = models.score(bundle, gold, keep=["field_id"]).select("field_id", "predicted_label", "confidence_score")
    for _ in range(2):  # a second run changes nothing
        scored = decisions.restore_stable(spark, releases, gold)
        assert releases.in_service == "second" and releases.runs == ["first", "second", "third"]
        assert {r[0] for r in scored.select("run_name").distinct().collect()} == {"second"}
        assert scored.drop("run_name").exceptAll(expected).isEmpty() and scored.count() == gold.count()
    damage(f"{releases.folder('first')}/bundle")
    damage(f"{releases.folder('second')}/bundle")
    with pytest.raises(RuntimeError, match="No recorded bundle works"):
        decisions.restore_stable(spark, releases, gold)
    assert releases.in_service == "second"


def test_rows_without_a_probability_are_noticed(spark):
    rows = spark.createDataFrame([("a", 0.5), ("b", float("nan"))], "predicted_label string, confidence_score double")
    assert decisions.works(rows.where("predicted_label = 'a'")) and not decisions.works(rows)
    assert not decisions.works(rows.select(F.lit(None).cast("string").alias("predicted_label"), F.lit(1.0).alias("confidence_score")))
    assert len(FEATURES) == 4
