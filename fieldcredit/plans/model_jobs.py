"""Model jobs: splits and resampling, training recipes, scoring and evaluation.

The production bundle is trained once per data folder and session and then
reused by every job that scores with it (see ``production_bundle``).
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit import FEATURES, TARGET
from fieldcredit.functions.rules import advisories, is_risk
from fieldcredit.operators import clean, metrics, models, sampling
from fieldcredit.operators.models import Member
from fieldcredit.plans import training as T
from fieldcredit.plans.lake_jobs import build_gold_job, gold_rows
from fieldcredit.session import run_folder, shared_root
from fieldcredit.sources import lake, warehouse
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.logs import append_predictions, clean_log, export_csv, prediction_rows

_CACHE: dict = {}
_LOCK = threading.Lock()

GOLD_INPUTS = ("field_yields", "field_attributes", "landing_files", "climate_payloads")


def _signature(spark: SparkSession, folder: str) -> str:
    """Key of the inputs' names, sizes and times, as their own file system reports them."""
    parts = [folder]
    for name in GOLD_INPUTS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        store = path.getFileSystem(spark._jsc.sc().hadoopConfiguration())
        for found in store.globStatus(path) or ():
            for file in store.listStatus(found.getPath()):
                parts.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.md5("|".join(parts).encode()).hexdigest()[:16]


def production_bundle(spark: SparkSession, folder: str):
    """(Trained, bundle uri, run record) of the production recipe on ``folder``, trained and recorded once per session."""
    key = ("production", _signature(spark, folder), spark.sparkContext.applicationId)
    with _LOCK:
        if key in _CACHE:
            return _CACHE[key]
        work = run_folder(spark, "production")
        trained = T.train(gold_rows(spark, folder), T.RECIPES["production"], work)
        uri = f"{shared_root(spark)}/fieldcredit/bundles/production-{key[1]}"
        models.save_bundle(trained.bundle, uri)
        _CACHE[key] = (trained, uri, _finish(spark, trained, T.RECIPES["production"], work, saved_uri=uri))
        return _CACHE[key]


# Splits and resampling.

def stratified_split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_split(gold_rows(spark, folder), TARGET).select("field_id", TARGET, "part")


def random_split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.random_split(gold_rows(spark, folder)).select("field_id", TARGET, "part")


def stratified_folds_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_folds(gold_rows(spark, folder), TARGET, 5, 42).select("field_id", TARGET, "fold")


def _prepared_split(spark: SparkSession, folder: str, recipe: T.Recipe) -> DataFrame:
    rows, _ = T.prepare(gold_rows(spark, folder), recipe)
    return sampling.split(rows, TARGET if recipe.stratified else None, T.TEST_SIZE, T.SEED)


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four features centred and scaled with training-part statistics."""
    parts = _prepared_split(spark, folder, T.RECIPES["production"])
    work = run_folder(spark, "standardize")
    parts.write.mode("overwrite").parquet(work + "/split")
    parts = spark.read.parquet(work + "/split")
    means, stds = models.scaling_stats(parts.where(F.col("part") == "train"), FEATURES)
    return parts.select("field_id", "part", *[((F.col(c) - F.lit(means[c])) / F.lit(stds[c])).alias(c)
                                              for c in FEATURES])


def smote_resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """SMOTE (k = 1) on the standardised production training part."""
    work = run_folder(spark, "smote")
    parts = _prepared_split(spark, folder, T.RECIPES["production"])
    parts.write.mode("overwrite").parquet(work + "/split")
    train = spark.read.parquet(work + "/split").where(F.col("part") == "train")
    means, stds = models.scaling_stats(train, FEATURES)
    scaled = train.select(*[((F.col(c) - F.lit(means[c])) / F.lit(stds[c])).alias(c) for c in FEATURES], TARGET)
    return sampling.smote(scaled, FEATURES, TARGET, 1, 42, checkpoint_dir=work + "/smote")


def random_oversample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random oversampling of the training part of the random split, features median-filled."""
    gold = build_gold_job(spark, folder)
    work = run_folder(spark, "oversample")
    sampling.random_split(gold).write.mode("overwrite").parquet(work + "/split")
    train = spark.read.parquet(work + "/split").where(F.col("part") == "train").drop("part")
    filled = clean.fill_values(train, clean.median_values(gold, FEATURES), FEATURES)
    return sampling.random_oversample(filled.select("field_id", *FEATURES, TARGET), TARGET, 42)


# Training recipes.

def _finish(spark, trained, recipe, work, run_table=None, run_name=None, saved_uri=None):
    """Save the bundle (unless ``saved_uri`` already holds it), the metrics and the run record."""
    if saved_uri is None:
        models.save_bundle(trained.bundle, work + "/bundle")
    T.write_metrics(trained, work + "/metrics", spark)
    record = T.run_record(trained, run_name or f"{recipe.name}-{os.path.basename(work)}", recipe, spark)
    T.append_run(record, run_table or (shared_root(spark) + "/fieldcredit/runs"))
    return record


def train_production_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return production_bundle(spark, folder)[0].report


def train_modular_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Production ensemble on the first readable gold source with mean-filled scores."""
    recipe = T.RECIPES["modular"]
    work = run_folder(spark, "modular")
    gold_uri = work + "/gold"
    lake.write_layer(gold_rows(spark, folder), gold_uri)
    gold = warehouse.read_first_available(
        [("lake " + gold_uri, lambda: spark.read.parquet(gold_uri)),
         ("warehouse " + warehouse.SCORING_TABLE, lambda: warehouse.read_warehouse(spark))],
        required=[*FEATURES, TARGET, "credit_score"])
    trained = T.train(gold, recipe, work)
    _finish(spark, trained, recipe, work)
    report = metrics.classification_report(
        trained.test_scored.select(F.col(TARGET).alias("actual"), F.col("predicted_label").alias("predicted")))
    lines = report.select(F.concat_ws("  ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in report.columns]))
    lines.coalesce(1).write.mode("overwrite").text(work + "/classification_report")
    return trained.report


def train_recovery_model_job(spark: SparkSession, folder: str) -> DataFrame:
    recipe = T.RECIPES["recovery"]
    work = run_folder(spark, "recovery")
    trained = T.train(gold_rows(spark, folder), recipe, work)
    export_csv(spark.read.parquet(work + "/train_rows"), work + "/training_features_csv")
    _finish(spark, trained, recipe, work)
    return trained.report


def train_weighted_model_job(spark: SparkSession, folder: str) -> DataFrame:
    recipe = T.RECIPES["weighted"]
    work = run_folder(spark, "weighted")
    trained = T.train(gold_rows(spark, folder), recipe, work)
    _finish(spark, trained, recipe, work)
    return trained.report


def train_service_model_job(spark: SparkSession, folder: str) -> DataFrame:
    recipe = T.RECIPES["service"]
    work = run_folder(spark, "service")
    trained = T.train(gold_rows(spark, folder), recipe, work)
    _finish(spark, trained, recipe, work)
    return trained.report


def _compare(spark, trained_list, names) -> DataFrame:
    rows = [(n, float(t.accuracy), float(t.weighted_f1)) for n, t in zip(names, trained_list)]
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    return spark.createDataFrame([(n, a, f, i == best) for i, (n, a, f) in enumerate(rows)],
                                 "model string, accuracy double, weighted_f1 double, champion boolean")


def _single_models(spark, gold, recipe, members, work):
    """One fit per member on the same split and the same resampled rows; returns a Trained per member."""
    from concurrent.futures import ThreadPoolExecutor

    parts, fills = T.store_parts(gold, recipe, work)
    resampled = T.store_training_rows(parts, recipe, work)

    def one(i_m):
        i, m = i_m
        return T.train(None, recipe, f"{work}/m{i}", members=[m], parts=parts, fills=fills, resampled=resampled)

    with ThreadPoolExecutor(max_workers=len(members)) as pool:
        return list(pool.map(one, enumerate(members)))


def compare_engineered_models_job(spark: SparkSession, folder: str) -> DataFrame:
    recipe = T.Recipe("engineered", [], engineered=True, order="scale")
    members = [Member("lr", {"max_iter": 1000}, name="lr"), Member("rf", {"trees": 100}, name="rf"),
               Member("gb", {"rounds": 100, "rate": 0.3, "max_depth": 6}, name="gb")]
    work = run_folder(spark, "engineered")
    trained = _single_models(spark, gold_rows(spark, folder), recipe, members, work)
    return _compare(spark, trained, ["logistic", "forest", "boosting"])


def benchmark_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Production members singly and the forest-plus-boosting vote, on one hold-out."""
    recipe = T.Recipe("benchmark", [], order="smote_scale")
    rf = Member("rf", {"trees": 200, "max_depth": 12}, balanced=True, name="rf")
    gb = Member("gb", {"rounds": 200, "rate": 0.05, "max_depth": 6, "subsample": 0.8, "colsample": "0.8"},
                name="gb")
    lr = Member("lr", {"max_iter": 2000}, balanced=True, name="lr")
    work = run_folder(spark, "benchmark")
    gold = gold_rows(spark, folder)
    single = _single_models(spark, gold, recipe, [rf, gb, lr], work)
    # The vote reuses the fitted forest and boosting models of the single runs.
    rf_t, gb_t = single[0], single[1]
    vote_bundle = models.build_bundle(rf_t.features, {c: None for c in rf_t.features},
                                      rf_t.means, rf_t.stds, rf_t.models + gb_t.models, rf_t.specs + gb_t.specs,
                                      [1.0, 1.0], rf_t.labels)
    test = spark.read.parquet(f"{work}/split").where(F.col("part") == "test")
    scored = models.score(vote_bundle, test, keep=[TARGET])
    wm = metrics.weighted_metrics(scored.select(F.col(TARGET).alias("actual"),
                                                F.col("predicted_label").alias("predicted")), digits=None).first()

    class _R:
        accuracy, weighted_f1 = wm["accuracy"], wm["f1"]

    return _compare(spark, single + [_R], ["forest", "boosting", "logistic", "forest+boosting"])


def cross_validate(gold: DataFrame, recipe: T.Recipe, work: str, k: int = 5) -> DataFrame:
    """Weighted F1 of ``recipe`` on each of ``k`` stratified folds, fitted on the others; mean and spread."""
    from concurrent.futures import ThreadPoolExecutor

    spark = gold.sparkSession
    gold.write.mode("overwrite").parquet(work + "/input")
    rows, fills = T.prepare(spark.read.parquet(work + "/input"), recipe)
    sampling.stratified_folds(rows, TARGET, k, T.SEED).write.mode("overwrite").parquet(work + "/folds")
    folds = spark.read.parquet(work + "/folds")

    labels = sorted(r[0] for r in folds.select(TARGET).distinct().collect())

    def resampled(fold):
        parts = folds.withColumn("part", F.when(F.col("fold") == fold, "test").otherwise("train")).drop("fold")
        return parts, T.store_training_rows(parts, recipe, f"{work}/fold{fold}")

    def one(fold, parts, rows, boosted):
        trained = T.train(None, recipe, f"{work}/fold{fold}", parts=parts, fills=fills, resampled=rows, boosted=boosted)
        return fold, int(trained.test_scored.count()), float(trained.weighted_f1)

    with ThreadPoolExecutor(max_workers=k) as pool:
        parts, rows = zip(*pool.map(resampled, range(1, k + 1)))
        # Boosting is many small steps, so all folds take them together.
        sets = [T.coded_rows(r[0], T.feature_names(recipe), labels) for r in rows]
        boosted = models.fit_boosting(sets, recipe.members, labels, "_features", "_label", T.SEED)
        df = spark.createDataFrame(list(pool.map(one, range(1, k + 1), parts, rows, boosted)),
                                   "fold int, test_rows bigint, weighted_f1 double")
    s = df.agg(F.avg("weighted_f1").alias("mean_f1"), (2 * F.stddev_pop("weighted_f1")).alias("spread"))
    return df.crossJoin(s)


def cross_validate_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five stratified folds; the production recipe is fitted on four and scored on the fifth."""
    return cross_validate(gold_rows(spark, folder), T.RECIPES["production"], run_folder(spark, "cv"))


def feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    trained, _, _ = production_bundle(spark, folder)
    forest = [m for m in trained.models if isinstance(m, RandomForestClassificationModel)]
    pairs = models.feature_importance(forest, trained.features)
    order = sorted(range(len(pairs)), key=lambda i: (-pairs[i][1], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(f, v, ranks[i]) for i, (f, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")


def record_training_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The record that training has appended to the run table."""
    return production_bundle(spark, folder)[2]


# Scoring.

def score_requests(bundle_uri: str, requests: DataFrame) -> DataFrame:
    """Score every request with a saved bundle (loaded here; absent is an error)."""
    bundle = models.load_bundle(bundle_uri)
    aligned = clean.align_features(requests, FEATURES)
    return models.score(bundle, aligned, keep=["request_id", "received_at", "field_id", *FEATURES])


def score_requests_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    _, uri, _ = production_bundle(spark, folder)
    return score_requests(uri, Landed(spark, folder).score_requests)


def reload_and_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score gold with the in-memory bundle and with a freshly loaded copy; compare."""
    trained, uri, _ = production_bundle(spark, folder)
    gold = gold_rows(spark, folder).withColumn("_row", F.monotonically_increasing_id())
    work = run_folder(spark, "reload")
    gold.write.mode("overwrite").parquet(work + "/gold")
    gold = spark.read.parquet(work + "/gold")
    models.save_bundle(trained.bundle, work + "/bundle")
    loaded = models.load_bundle(work + "/bundle", reuse=False)
    before = models.score(trained.bundle, gold, keep=["_row", "field_id"]).select(
        "_row", "field_id", F.col("predicted_label").alias("label_before"),
        F.col("confidence_score").alias("confidence_before"))
    after = models.score(loaded, gold, keep=["_row"]).select(
        "_row", F.col("predicted_label").alias("label_after"), F.col("confidence_score").alias("confidence_after"))
    both = before.join(after, "_row")
    return both.select("field_id", "label_before", "label_after", "confidence_before", "confidence_after",
                       ((F.col("label_before") == F.col("label_after"))
                        & (F.col("confidence_before") == F.col("confidence_after"))).alias("same"))


def prediction_log(spark: SparkSession) -> str:
    """The log that all scoring jobs append to."""
    return f"{shared_root(spark)}/fieldcredit/prediction_log"


def append_prediction_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the requests and append them to the shared prediction log; returns the appended rows."""
    _, uri, _ = production_bundle(spark, folder)
    scored = score_requests(uri, Landed(spark, folder).score_requests)
    return spark.read.parquet(append_predictions(prediction_rows(scored), prediction_log(spark), uuid.uuid4().hex))


# Evaluation of the logged predictions against gold.

def logged_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned log row (verdict and field known) paired with each gold row of its field."""
    gold = gold_rows(spark, folder).select("field_id", F.col(TARGET).alias("actual"))
    return known_verdicts(spark, folder).join(gold, "field_id")


def known_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned log rows whose verdict and field are known, the verdict as ``predicted``."""
    log = clean_log(Landed(spark, folder).prediction_log).where(F.col("verdict").isNotNull() & F.col("field_id").isNotNull())
    return log.withColumn("predicted", F.col("verdict"))


def counted_pairs(spark: SparkSession, folder: str, log: DataFrame | None = None, keys: tuple = ()) -> DataFrame:
    """How many pairs of logged_pairs have each (actual, predicted, *keys), computed once.

    Log and gold are counted per field before they meet, so a field scored over and over is a few rows.
    """
    log = known_verdicts(spark, folder) if log is None else log
    log = log.groupBy("field_id", "predicted", *keys).agg(F.count("*").alias("logged"))
    gold = gold_rows(spark, folder).groupBy("field_id", F.col(TARGET).alias("actual")).agg(F.count("*").alias("scored"))
    counts = log.join(gold, "field_id").groupBy("actual", "predicted", *keys).agg(
        F.sum(F.col("logged") * F.col("scored")).alias("pairs"))
    path = run_folder(spark, "pairs") + "/counts"
    counts.write.parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def live_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy(counted_pairs(spark, folder), weight="pairs")


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(counted_pairs(spark, folder), weight="pairs")


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(counted_pairs(spark, folder), weight="pairs")


def weighted_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted metrics over all logged predictions and per channel of the requests they answer."""
    log = known_verdicts(spark, folder).select("field_id", "predicted", "request_id")
    req = Landed(spark, folder).score_requests.select("request_id", "channel").dropDuplicates(["request_id"])
    # Log rows without a request id (a large share) skip the join instead of
    # all hashing to one partition as null keys.
    unmatched = log.where(F.col("request_id").isNull()).withColumn("channel", F.lit(None).cast("string"))
    matched = log.where(F.col("request_id").isNotNull()).join(req, "request_id", "left")
    pairs = counted_pairs(spark, folder, unmatched.unionByName(matched), ("channel",))
    tagged = pairs.select("actual", "predicted", "pairs", F.explode(
        F.array_compact(F.array(F.lit("ALL"), F.col("channel")))).alias("group_name"))
    return metrics.weighted_metrics(tagged, by="group_name", digits=4, weight="pairs")


def _risk_pairs(spark, folder):
    """Counted pairs with the risk that each logged confidence states."""
    log = known_verdicts(spark, folder).where(F.col("confidence_pct").isNotNull())
    p = F.col("confidence_pct") / 100
    return counted_pairs(spark, folder, log, ("confidence_pct",)).withColumn(
        "risk", F.when(F.col("predicted") == "HIGH_RISK", p).otherwise(1 - p))


def pr_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pr_curve(_risk_pairs(spark, folder), "risk", "HIGH_RISK", weight="pairs")


def average_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(_risk_pairs(spark, folder), "risk", "HIGH_RISK", weight="pairs")


def prediction_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    audited = metrics.prediction_audit(logged_pairs(spark, folder))
    return audited.select("field_id", "timestamp", "actual", "predicted", "actual_name", "predicted_name",
                          "correct")


def score_with_advice(scored: DataFrame) -> DataFrame:
    """Attach the ordered advice list to risky scored rows (empty otherwise)."""
    return scored.withColumn("advisories", F.when(is_risk("predicted_label"), advisories()).otherwise(
        F.array().cast("array<struct<topic:string,value:string,impact:string,action:string>>")))
