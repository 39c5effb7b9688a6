"""From landed files to published credit decisions in one run, and back to a working model when one breaks.

All outputs of a run lie in one release (see ``fieldcredit.sources.files.Releases``):
bronze, silver, gold, bundle, run (its record) and decisions.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit import FEATURES
from fieldcredit.functions.rules import advisories
from fieldcredit.operators import models
from fieldcredit.plans import layers, training
from fieldcredit.session import shared_root
from fieldcredit.sources import lake, warehouse
from fieldcredit.sources.climate import latest_climate_mean
from fieldcredit.sources.files import Releases
from fieldcredit.sources.landed import Landed

log = logging.getLogger(__name__)


def decide(bundle: PipelineModel, gold: DataFrame) -> DataFrame:
    """Gold rows with the model's label, its probability and the advice topics of risky ones."""
    scored = models.score(bundle, gold, keep=["field_id", *FEATURES, "credit_score", "loan_status"])
    topics = F.transform(advisories(), lambda advice: advice["topic"])
    return scored.select(
        "field_id", *FEATURES, "credit_score", "loan_status", F.col("predicted_label").alias("model_label"),
        F.col("confidence_score").alias("confidence"),
        F.when(F.col("is_risk"), topics).otherwise(F.array().cast("array<string>")).alias("topics"))


def refresh_decisions(landed: Landed, releases: Releases, recipe: training.Recipe,
                      table: str = warehouse.SCORING_TABLE) -> str:
    """Build all layers, train, score every gold row and put the results in service; returns the release's name.

    Everything is written to a new release first. Then the warehouse table and the release in service
    change, the first back again if the second fails. So a run that fails at any step changes nothing
    that readers see.
    """
    spark = landed.spark
    name = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    work = releases.folder(name)
    bronze = layers.build_bronze(landed.landing_files, landed.field_yields, landed.field_attributes, f"{work}/bronze")
    tables = [spark.read.parquet(bronze[x]) for x in ("yields", "attributes", "images")]
    layers.write_silver(layers.build_silver(*tables), f"{work}/silver")
    recent = latest_climate_mean(landed.climate_payloads)
    lake.write_layer(layers.build_gold(spark.read.parquet(f"{work}/silver"), recent), f"{work}/gold")
    gold = spark.read.parquet(f"{work}/gold")
    trained = training.train(gold, recipe, f"{work}/training")
    models.save_bundle(trained.bundle, f"{work}/bundle")
    training.append_run(training.run_record(trained, name, recipe, spark), f"{work}/run")
    lake.write_layer(decide(trained.bundle, gold), f"{work}/decisions")

    before = warehouse.table_place(spark, table)
    warehouse.point_table(spark, table, f"{work}/gold")
    try:
        releases.serve(name)
    except Exception:
        warehouse.point_table(spark, table, before)
        raise
    return name


def run_records(spark: SparkSession, releases: Releases) -> DataFrame:
    """The records of all training runs that were put in service."""
    return spark.read.parquet(*(f"{releases.folder(name)}/run" for name in releases.runs))


def refresh_credit_decisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh everything from the landed tables and return the decisions now in service."""
    releases = Releases(f"{shared_root(spark)}/fieldcredit/releases")
    name = refresh_decisions(Landed(spark, folder), releases, training.RECIPES["production"])
    return spark.read.parquet(f"{releases.folder(name)}/decisions")


def works(scored: DataFrame) -> bool:
    """Whether every row has a label and a probability."""
    score = F.col("confidence_score")
    lacking = F.col("predicted_label").isNull() | score.isNull() | F.isnan(score) | (score <= 0) | (score > 1)
    return scored.where(lacking).isEmpty()


def restore_stable(spark: SparkSession, releases: Releases, gold: DataFrame) -> DataFrame:
    """Score ``gold`` with the bundle in service, or with the newest recorded one that works, which then serves.

    A bundle works if it loads and gives every gold row a label and a probability. Recorded runs stay as
    they are. If none works, this is an error and the run in service stays.
    """
    current = releases.in_service
    failures = []
    for name in [current, *(x for x in reversed(releases.runs) if x != current)]:
        place = f"{releases.folder(name)}/scored-{uuid.uuid4().hex[:8]}"
        try:
            bundle = models.load_bundle(f"{releases.folder(name)}/bundle", reuse=False)
            scored = models.score(bundle, gold, keep=["field_id"]).select(
                "field_id", F.lit(name).alias("run_name"), "predicted_label", "confidence_score")
            lake.write_layer(scored, place)
            scored = spark.read.parquet(place)
            if not works(scored):
                raise ValueError("some rows get no label or probability")
        except Exception as error:  # whatever keeps a bundle from scoring makes it unfit for service
            failures.append(f"{name}: {str(error).splitlines()[0]}")
            log.warning("bundle unfit for service: %s", failures[-1])
            continue
        if name != current:
            releases.serve(name)
        return scored
    raise RuntimeError("No recorded bundle works: " + "; ".join(failures))
