"""Model bundle: imputation, scaling, ensemble members and soft voting in one PipelineModel.

The bundle's stages are

1. an imputation SQLTransformer (fill values stated in its statement),
2. a scaling SQLTransformer ((x - mean) / deviation, training statistics),
3. a VectorAssembler,
4. the fitted members, each writing its own probability column,
5. a SoftVote transformer that averages the members' class probabilities.

All stages are persistable, so one ``PipelineModel.save`` stores everything
a later job needs to score, and ``PipelineModel.load`` restores it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcredit.functions.rules import is_risk
from fieldcredit.operators.boosting import BoostedTrees, fit_boosted

# Split candidates per feature for tree members (finer than MLlib's default 32).
TREE_BINS = 256

# Deepest tree MLlib grows; used where a tree is meant to be unlimited.
MAX_TREE_DEPTH = 30

# Trees that one fit of a forest grows; the fits of a larger forest run side by side.
TREES_PER_FIT = 25

# Every partition sends statistics of every tree node, so forests get few partitions, of at most
# so many rows each. Other members get one partition per core, and more only for very many rows.
FOREST_PARTITION_ROWS = 250_000
MEMBER_PARTITION_ROWS = 1_000_000

# Trees deeper than this get too large to be sent with every pass; rows keep their node's number instead.
SENT_TREE_DEPTH = 12


class SoftVote(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Weighted mean of member class probabilities; the highest wins, ties to the lowest code.

    ``members`` is a JSON list of {"kind": "multi", "col": c} (a probability
    vector over all classes), {"kind": "forest", "cols": [c0, ...], "trees":
    [n0, ...]} (such vectors of the parts of one forest, averaged over all
    trees) or {"kind": "ovr", "cols": [c0, c1, ...]} (one binary model per
    class; their positive probabilities are normalised).
    """

    members = Param(Params._dummy(), "members", "member specs as JSON", typeConverter=TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "member weights", typeConverter=TypeConverters.toListFloat)
    labels = Param(Params._dummy(), "labels", "class labels in code order", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, members: str = "[]", weights: list | None = None, labels: list | None = None):
        super().__init__()
        self._setDefault(members="[]", weights=[], labels=[])
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _member_probs(self, spec: dict, n_labels: int):
        if spec["kind"] == "multi":
            return vector_to_array(F.col(spec["col"]))
        if spec["kind"] == "forest":
            parts = [vector_to_array(F.col(c)) for c in spec["cols"]]
            return F.array(*[
                sum((F.get(p, i) * F.lit(float(n)) for p, n in zip(parts, spec["trees"])), F.lit(0.0))
                / F.lit(float(sum(spec["trees"]))) for i in range(n_labels)])
        pos = [F.get(vector_to_array(F.col(c)), 1) for c in spec["cols"]]
        total = sum(pos[1:], pos[0])
        return F.array(*[F.try_divide(p, total) for p in pos])

    def _transform(self, df: DataFrame) -> DataFrame:
        specs = json.loads(self.getOrDefault(self.members))
        weights = list(self.getOrDefault(self.weights)) or [1.0] * len(specs)
        labels = list(self.getOrDefault(self.labels))
        wsum = float(sum(weights))
        arrays = [self._member_probs(s, len(labels)) for s in specs]
        probs = F.array(*[
            sum((F.get(a, i) * F.lit(w) for a, w in zip(arrays, weights)), F.lit(0.0)) / F.lit(wsum)
            for i in range(len(labels))])
        out = df.withColumn("_probs", probs)
        top = F.array_max("_probs")
        return (out.withColumn("confidence_score", top)
                .withColumn("predicted_class", (F.array_position("_probs", top) - 1).cast("int"))
                .withColumn("predicted_label", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                            F.col("predicted_class") + 1))
                .withColumn("all_probabilities", F.map_from_arrays(F.array(*[F.lit(x) for x in labels]),
                                                                   F.col("_probs")))
                .drop("_probs"))


@dataclass
class Member:
    """One ensemble member: kind is 'rf', 'gb', 'lr' or 'dt'."""

    kind: str
    params: dict = field(default_factory=dict)
    balanced: bool = False
    name: str = ""


def fit_labels(df: DataFrame, col: str = "loan_status", out: str = "label_code"):
    """Label coder in alphabetical order; coding an unseen label is an error."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="alphabetAsc",
                         handleInvalid="error").fit(df)


def decode_labels(indexer_model, col: str = "label_code", out: str = "label") -> IndexToString:
    """The inverse of fit_labels: code back to label."""
    return IndexToString(inputCol=col, outputCol=out, labels=indexer_model.labels)


def imputer_stage(features: Sequence[str], fills: dict) -> SQLTransformer:
    cols = ", ".join(
        f"coalesce(`{c}`, CAST({float(fills[c])!r} AS DOUBLE)) AS `i_{c}`" if fills.get(c) is not None
        else f"CAST(`{c}` AS DOUBLE) AS `i_{c}`" for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scaler_stage(features: Sequence[str], means: dict, stds: dict) -> SQLTransformer:
    cols = ", ".join(
        f"(`i_{c}` - CAST({float(means[c])!r} AS DOUBLE)) / CAST({float(stds[c])!r} AS DOUBLE) AS `z_{c}`"
        for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def identity_scaler(features: Sequence[str]) -> SQLTransformer:
    cols = ", ".join(f"`i_{c}` AS `z_{c}`" for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scaling_stats(train: DataFrame, features: Sequence[str]) -> tuple[dict, dict]:
    """Training mean and population deviation per feature (a zero deviation becomes 1)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    means = {c: row[f"m_{c}"] for c in features}
    stds = {c: (row[f"s_{c}"] if row[f"s_{c}"] else 1.0) for c in features}
    return means, stds


def _estimator(member: Member, features_col: str, label_col: str, weight_col: str | None, prefix: str,
               n_rows: int, seed: int = 42):
    p = dict(member.params)
    by_number = p.get("max_depth", MAX_TREE_DEPTH) > SENT_TREE_DEPTH
    out = dict(probabilityCol=f"{prefix}_prob", rawPredictionCol=f"{prefix}_raw", predictionCol=f"{prefix}_pred")
    if member.kind == "rf":
        est = RandomForestClassifier(featuresCol=features_col, labelCol=label_col, numTrees=p.get("trees", 100),
                                     maxDepth=p.get("max_depth", MAX_TREE_DEPTH), featureSubsetStrategy="sqrt",
                                     impurity="gini", maxBins=TREE_BINS, cacheNodeIds=by_number, seed=seed, **out)
    elif member.kind == "dt":
        est = DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col,
                                     maxDepth=p.get("max_depth", MAX_TREE_DEPTH), impurity="gini",
                                     maxBins=TREE_BINS, cacheNodeIds=by_number, seed=seed, **out)
    elif member.kind == "lr":
        c = p.get("c", 1.0)
        est = LogisticRegression(featuresCol=features_col, labelCol=label_col, family="multinomial",
                                 maxIter=p.get("max_iter", 100), regParam=1.0 / (c * max(n_rows, 1)),
                                 elasticNetParam=0.0, standardization=False, **out)
    else:
        raise ValueError(f"unknown member kind {member.kind}")
    if weight_col and member.balanced and member.kind in ("rf", "lr", "dt"):
        est.setWeightCol(weight_col)
    return est


def forest_parts(trees: int) -> list[int]:
    """Numbers of trees, as equal as can be, of the fits that grow a forest."""
    parts = max(1, math.ceil(trees / TREES_PER_FIT))
    return [trees // parts + (i < trees % parts) for i in range(parts)]


def member_prefix(i: int, member: Member) -> str:
    return member.name or f"m{i}_{member.kind}"


def fit_boosting(sets: Sequence[DataFrame], members: Sequence[Member], labels: Sequence[str], features_col: str,
                 label_idx: str, seed: int = 42) -> list[dict[str, BoostedTrees]]:
    """The boosted members, by their prefix, for each training set; all sets are boosted in the same steps."""
    fitted: list[dict] = [{} for _ in sets]
    for i, m in enumerate(members):
        if m.kind == "gb":
            p, prefix = m.params, member_prefix(i, m)
            share = p.get("colsample", "all")
            models = fit_boosted(sets, len(labels), features_col, label_idx, f"{prefix}_prob", p.get("rounds", 100),
                                 p.get("rate", 0.1), p.get("max_depth", 3), p.get("subsample", 1.0),
                                 1.0 if share == "all" else float(share), TREE_BINS, seed)
            for found, model in zip(fitted, models):
                found[prefix] = model
    return fitted


def fit_members(train: DataFrame, members: Sequence[Member], labels: Sequence[str], features_col: str,
                label_idx: str, weight_col: str | None, seed: int = 42, parallel: bool = True,
                boosted: dict[str, BoostedTrees] | None = None):
    """Fit every member (several forests of ``TREES_PER_FIT`` trees or fewer for a large 'rf'); fits run concurrently.

    ``boosted`` holds the 'gb' members if ``fit_boosting`` has fitted them already.
    Returns (fitted models in stage order, SoftVote member specs).
    """
    from concurrent.futures import ThreadPoolExecutor

    n_rows = train.count()
    for_forests = train.coalesce(max(1, math.ceil(n_rows / FOREST_PARTITION_ROWS)))
    train = train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism,
                               math.ceil(n_rows / MEMBER_PARTITION_ROWS)))
    if boosted is None:
        boosted = fit_boosting([train], members, labels, features_col, label_idx, seed)[0]
    jobs, specs = [], []
    for i, m in enumerate(members):
        prefix = member_prefix(i, m)
        if m.kind == "rf":
            trees = forest_parts(m.params.get("trees", 100))
            names = [prefix] if len(trees) == 1 else [f"{prefix}_p{j}" for j in range(len(trees))]
            for j, (name, n) in enumerate(zip(names, trees)):
                part = replace(m, params={**m.params, "trees": n})
                est = _estimator(part, features_col, label_idx, weight_col, name, n_rows, seed + j)
                jobs.append(lambda est=est: est.fit(for_forests))
            specs.append({"kind": "multi", "col": f"{prefix}_prob"} if len(trees) == 1 else
                         {"kind": "forest", "cols": [f"{name}_prob" for name in names], "trees": trees})
            continue
        if m.kind == "gb":
            jobs.append(lambda model=boosted[prefix]: model)
        else:
            est = _estimator(m, features_col, label_idx, weight_col, prefix, n_rows, seed)
            jobs.append(lambda est=est: est.fit(train))
        specs.append({"kind": "multi", "col": f"{prefix}_prob"})
    with ThreadPoolExecutor(max_workers=min(len(jobs), 8) if parallel else 1) as pool:
        return list(pool.map(lambda job: job(), jobs)), specs


def build_bundle(features: Sequence[str], fills: dict, means: dict | None, stds: dict | None,
                 models: Sequence, specs: Sequence[dict], weights: Sequence[float], labels: Sequence[str],
                 features_col: str = "_features") -> PipelineModel:
    scale = scaler_stage(features, means, stds) if means is not None else identity_scaler(features)
    stages = [imputer_stage(features, fills), scale,
              VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol=features_col,
                              handleInvalid="keep"),
              *models,
              SoftVote(members=json.dumps(list(specs)), weights=[float(w) for w in weights], labels=list(labels))]
    return PipelineModel(stages)


def spread_for_scoring(df: DataFrame) -> DataFrame:
    """Tree-ensemble scoring is CPU-heavy per row: a batch with fewer partitions
    than the cluster has cores is spread over all of them first."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def score(bundle: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Scores rows with the bundle: predicted_class, predicted_label, confidence_score,
    all_probabilities and is_risk, beside the ``keep`` columns (all input columns by default)."""
    keep = list(df.columns) if keep is None else list(keep)
    out = bundle.transform(spread_for_scoring(df))
    return out.select(*keep, "predicted_class", "predicted_label", "confidence_score", "all_probabilities",
                      is_risk("predicted_label").alias("is_risk"))


_LOADED: dict = {}


def save_bundle(bundle: PipelineModel, uri: str) -> None:
    bundle.write().overwrite().save(uri)
    for key in [k for k in _LOADED if k[0] == uri]:
        _LOADED.pop(key)


def load_bundle(uri: str, reuse: bool = True) -> PipelineModel:
    """Load a saved bundle; a missing bundle is a clear error.

    Loading large tree ensembles is slow, so a bundle read once is kept for
    the rest of the Spark application (like a scoring service loading its
    model at start-up); saving to the same location drops the kept copy.
    ``reuse=False`` always reads from storage.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (uri, sc.applicationId if sc else None)
    if reuse and key in _LOADED:
        return _LOADED[key]
    try:
        bundle = PipelineModel.load(uri)
    except Exception as exc:
        raise FileNotFoundError(f"No model bundle could be loaded from {uri}: {exc}") from exc
    _LOADED[key] = bundle
    return bundle


def bundle_features(bundle: PipelineModel) -> list[str]:
    for st in bundle.stages:
        if isinstance(st, VectorAssembler):
            return [c[2:] for c in st.getInputCols()]
    return []


def feature_importance(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, normalised impurity-decrease importance) pairs of a tree model, or of a forest given as a list of its parts."""
    if isinstance(model, list):
        # Only trees with a split have importances, and each of them counts alike.
        imp = sum(part.featureImportances.toArray() * sum(tree.depth > 0 for tree in part.trees) for part in model)
    else:
        imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, imp)]
