"""Training recipes for the loan-status classifier.

One trainer, several presets.  Each recipe says how gold rows are cleaned,
how the hold-out is drawn, in which order scaling and resampling happen,
and which members vote with which weights.  Training rows after resampling
are written to the run folder and read back, so the iterative fits start
from a short lineage.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.feature import VectorAssembler

from fieldcredit import FEATURES, TARGET
from fieldcredit.functions import scoring
from fieldcredit.operators import clean, metrics, models, sampling
from fieldcredit.operators.models import Member
from fieldcredit.plans.analysis_jobs import balanced_weights

SEED = 42
ROWS_PER_PARTITION = 50_000
TEST_SIZE = 0.2

log = logging.getLogger(__name__)


@dataclass
class Recipe:
    """How to prepare, split, resample and fit one ensemble."""

    name: str
    members: list
    weights: list | None = None
    median_cols: tuple = ("final_precipitation",)
    mean_score: bool = False
    stratified: bool = True
    order: str = "scale_smote"  # scale_smote, smote_scale, oversample_scale, scale_oversample, scale
    features: tuple = tuple(FEATURES)
    engineered: bool = False
    k: int = 1
    extra: dict = field(default_factory=dict)


def production_members() -> list:
    return [Member("rf", {"trees": 200, "max_depth": 12}, balanced=True, name="rf"),
            Member("gb", {"rounds": 200, "rate": 0.05, "max_depth": 6}, name="gb"),
            Member("lr", {"max_iter": 2000, "c": 1.0}, balanced=True, name="lr")]


RECIPES = {
    "production": Recipe("production", production_members()),
    "modular": Recipe("modular", production_members(), mean_score=True),
    "recovery": Recipe("recovery", [Member("lr", {"max_iter": 1000}, name="lr"),
                                    Member("rf", {"trees": 200}, name="rf"),
                                    Member("dt", {"max_depth": 10}, name="dt")],
                       median_cols=tuple(FEATURES), order="smote_scale"),
    "weighted": Recipe("weighted", [Member("lr", {"max_iter": 1000}, name="lr"),
                                    Member("rf", {"trees": 200}, balanced=True, name="rf"),
                                    Member("dt", {}, name="dt")],
                       weights=[1.0, 3.0, 1.0], median_cols=tuple(FEATURES), stratified=False,
                       order="oversample_scale"),
    "service": Recipe("service", [Member("rf", {"trees": 100}, name="rf"),
                                  Member("gb", {"rounds": 100, "rate": 0.3, "max_depth": 6}, name="gb")],
                      median_cols=tuple(FEATURES), order="scale_oversample"),
}

# Extra features of the engineered comparison.
ENGINEERED = ("rain_efficiency", "soil_fertility_idx", "ph_deviation")


def prepare(gold: DataFrame, recipe: Recipe) -> tuple[DataFrame, dict]:
    """Clean gold rows for a recipe; returns (rows, fill values of the four features).

    The fill values are the exact medians over all gold rows and are saved
    in the bundle so that scoring fills gaps the same way.
    """
    meds = clean.median_values(gold, FEATURES).first().asDict()
    rows = gold
    if recipe.mean_score:
        rows = clean.impute_mean(rows, ["credit_score"])
    fills = {c: meds[c] for c in recipe.median_cols if meds.get(c) is not None}
    rows = rows.fillna(fills) if fills else rows
    feats = list(FEATURES)
    if recipe.engineered:
        rows = rows.withColumns({"rain_efficiency": scoring.rain_efficiency(),
                                 "soil_fertility_idx": scoring.soil_fertility_idx(),
                                 "ph_deviation": scoring.ph_deviation()})
        feats += list(ENGINEERED)
    rows = clean.drop_incomplete(rows, feats + [TARGET], count_col=None)
    return rows.select("field_id", *feats, TARGET), meds


def _scale(df: DataFrame, feats, means, stds) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(means[c])) / F.lit(stds[c]) for c in feats})


def resample(train: DataFrame, recipe: Recipe, feats, work: str | None):
    """Apply the recipe's scaling and resampling order; returns (rows, means, stds)."""
    base = train.select(*feats, TARGET)
    order = recipe.order
    if order == "scale_smote":
        means, stds = models.scaling_stats(base, feats)
        out = sampling.smote(_scale(base, feats, means, stds), feats, TARGET, recipe.k, SEED,
                             checkpoint_dir=work)
    elif order == "smote_scale":
        res = sampling.smote(base, feats, TARGET, recipe.k, SEED, checkpoint_dir=work)
        if work:
            res.write.mode("overwrite").parquet(work + "/resampled_raw")
            res = train.sparkSession.read.parquet(work + "/resampled_raw")
        means, stds = models.scaling_stats(res, feats)
        out = _scale(res, feats, means, stds)
    elif order == "oversample_scale":
        res = sampling.random_oversample(base, TARGET, SEED)
        means, stds = models.scaling_stats(res, feats)
        out = _scale(res, feats, means, stds)
    elif order == "scale_oversample":
        means, stds = models.scaling_stats(base, feats)
        out = sampling.random_oversample(_scale(base, feats, means, stds), TARGET, SEED)
    else:
        means, stds = models.scaling_stats(base, feats)
        out = _scale(base, feats, means, stds)
    return out.select(*feats, TARGET), means, stds


@dataclass
class Trained:
    bundle: object
    labels: list
    features: list
    test_scored: DataFrame
    report: DataFrame
    n_train: int
    accuracy: float
    weighted_f1: float
    models: list
    specs: list
    started: dt.datetime
    seconds: float
    means: dict | None = None
    stds: dict | None = None


def coded_rows(train_rows: DataFrame, feats, labels) -> DataFrame:
    """Training rows with their ``_features`` vector and their ``_label`` code."""
    code = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(c), F.lit(float(i)))])
    return VectorAssembler(inputCols=list(feats), outputCol="_features").transform(
        train_rows.withColumn("_label", code[F.col(TARGET)]))


def fit_ensemble(train_rows: DataFrame, recipe: Recipe, feats, labels, members=None, boosted=None):
    """Fit the members on prepared (scaled, resampled) rows."""
    data = coded_rows(train_rows, feats, labels)
    w = balanced_weights(train_rows, TARGET).select(TARGET, F.col("weight").alias("_weight"))
    data = data.join(F.broadcast(w), TARGET).select("_features", "_label", "_weight").persist()
    try:
        fitted, specs = models.fit_members(data, members or recipe.members, labels, "_features", "_label",
                                           "_weight", SEED, boosted=boosted)
    finally:
        data.unpersist()
    return fitted, specs


def store_parts(gold: DataFrame, recipe: Recipe, work: str) -> tuple[DataFrame, dict]:
    """Clean rows with their ``part``, written to the run folder, and the fill values."""
    # The input is read several times (medians, class sizes, the split):
    # materialise it once in the run folder.
    gold.write.mode("overwrite").parquet(work + "/input")
    rows, fills = prepare(gold.sparkSession.read.parquet(work + "/input"), recipe)
    split_rows = sampling.split(rows, TARGET if recipe.stratified else None, TEST_SIZE, SEED)
    split_rows.write.mode("overwrite").parquet(work + "/split")
    return gold.sparkSession.read.parquet(work + "/split"), fills


def feature_names(recipe: Recipe) -> list:
    return list(FEATURES) + (list(ENGINEERED) if recipe.engineered else [])


def store_training_rows(parts: DataFrame, recipe: Recipe, work: str) -> tuple[DataFrame, dict, dict]:
    """Scaled and resampled rows of the training part, written to the run folder, and the scaling's means and deviations."""
    res, means, stds = resample(parts.where(F.col("part") == "train"), recipe, feature_names(recipe), work + "/smote")
    res.write.mode("overwrite").parquet(work + "/train_rows")
    return parts.sparkSession.read.parquet(work + "/train_rows"), means, stds


def train(gold: DataFrame | None, recipe: Recipe, work: str, members=None, weights=None,
          parts: DataFrame | None = None, fills: dict | None = None, resampled: tuple | None = None,
          boosted: dict | None = None) -> Trained:
    """Clean, split, scale, resample, fit, evaluate; the bundle is returned (not saved).

    With ``parts``, stored rows that ``prepare`` cleaned and that a ``part`` column splits, and the
    ``fills`` that came with them, ``gold`` is neither cleaned nor split again.  With ``resampled``,
    what ``store_training_rows`` gave for these parts, neither are they scaled and resampled again.
    ``boosted`` holds the boosted members if they are fitted already.
    """
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.time()
    marks = [time.time()]

    def mark(step):
        marks.append(time.time())
        log.info("%s: %s took %.1f s", recipe.name, step, marks[-1] - marks[-2])

    if parts is None:
        parts, fills = store_parts(gold, recipe, work)
    feats = feature_names(recipe)
    spark = parts.sparkSession
    labels = sorted(r[0] for r in parts.select(TARGET).distinct().collect())
    n_train = parts.where(F.col("part") == "train").count()
    mark("prepare and split")
    res, means, stds = resampled or store_training_rows(parts, recipe, work)
    # Tree fits run many small jobs over these rows, so they get no more partitions than they fill.
    res = res.coalesce(max(1, -(-res.count() // ROWS_PER_PARTITION)))
    mark("scale and resample")
    fitted, specs = fit_ensemble(res, recipe, feats, labels, members, boosted)
    mark("fit members")
    fill_all = {c: fills.get(c) for c in feats}
    bundle = models.build_bundle(feats, fill_all, means, stds, fitted, specs,
                                 weights or recipe.weights or [1.0] * len(specs), labels)
    test = parts.where(F.col("part") == "test")
    scored = models.score(bundle, test, keep=["field_id", *feats, TARGET])
    scored.write.mode("overwrite").parquet(work + "/test_scored")
    scored = spark.read.parquet(work + "/test_scored")
    pairs = scored.select(F.col(TARGET).alias("actual"), F.col("predicted_label").alias("predicted"))
    report = metrics.per_class_report(pairs)
    wm = metrics.weighted_metrics(pairs, digits=None).first()
    mark("score the hold-out")
    return Trained(bundle, labels, feats, scored, report, n_train, wm["accuracy"], wm["f1"], fitted, specs,
                   started, time.time() - t0, means, stds)


def run_record(trained: Trained, run_name: str, recipe: Recipe, spark) -> DataFrame:
    """One run-table row: name, model type, UTC start, training size, target, params, metrics."""
    params = {"recipe": recipe.name, "seed": str(SEED), "test_size": str(TEST_SIZE), "order": recipe.order,
              "members": json.dumps([{"kind": m.kind, **m.params, "balanced": m.balanced} for m in recipe.members]),
              "weights": json.dumps(recipe.weights or [1.0] * len(recipe.members)), "k": str(recipe.k)}
    return spark.createDataFrame(
        [(run_name, "soft_vote", trained.started, int(trained.n_train), TARGET, params,
          float(trained.accuracy), float(trained.weighted_f1))],
        "run_name string, model_type string, training_date timestamp, n_samples_train bigint, "
        "target_column string, params map<string,string>, accuracy double, weighted_f1 double")


def append_run(record: DataFrame, uri: str) -> None:
    record.write.mode("append").parquet(uri)


def write_metrics(trained: Trained, uri: str, spark) -> None:
    """Accuracy and weighted F1, rounded half to even to 4 decimals."""
    spark.createDataFrame([(round(float(trained.accuracy), 4), round(float(trained.weighted_f1), 4))],
                          "accuracy double, weighted_f1 double").write.mode("overwrite").json(uri)
