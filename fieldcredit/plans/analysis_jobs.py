"""Analysis tables over the gold layer: features, profiles, charts and advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcredit import FEATURES, GOLD_COLUMNS, LABELS
from fieldcredit.functions import scoring
from fieldcredit.functions.rules import (ACIDITY_RULE, ADVICE_TYPE, NITROGEN_RULE, RISK_FACTOR_DEFAULTS, WATER_RULE, advice_rule_orders, advisories,
                                         advisory_summary, is_risk)
from fieldcredit.operators import clean, stats
from fieldcredit.plans import layers
from fieldcredit.plans.lake_jobs import build_gold_job, gold_rows, silver_rows
from fieldcredit.sources.landed import Landed

# Numeric gold columns, in gold order.
GOLD_NUMERIC = ["final_precipitation", "ph_level", "nitrogen_content", "organic_matter", "avg_yield",
                "credit_score"]


def engineer_features(gold: DataFrame) -> DataFrame:
    """Rain efficiency, soil fertility index and pH deviation of every gold row."""
    dev = scoring.ph_deviation("ph_level")
    return gold.select("field_id", "loan_status",
                       scoring.rain_efficiency().alias("rain_efficiency"),
                       scoring.soil_fertility_idx().alias("soil_fertility_idx"),
                       dev.alias("ph_deviation"), dev.alias("ideal_ph_dist"))


def score_by_ph_bin(gold: DataFrame, edges=scoring.PH_EDGES) -> DataFrame:
    """Mean credit score per right-closed pH bin; every bin is listed."""
    spark = gold.sparkSession
    labels = scoring.bin_labels(edges)
    per = (gold.select(scoring.cut("ph_level", edges).alias("bin_order"), "credit_score")
           .where(F.col("bin_order").isNotNull())
           .groupBy("bin_order").agg(F.count(F.lit(1)).alias("fields"), F.avg("credit_score").alias("mean_score")))
    bins = spark.createDataFrame(list(enumerate(labels, start=1)), "bin_order int, label string")
    return bins.join(per, "bin_order", "left").select(
        "bin_order", "label", F.coalesce("fields", F.lit(0)).cast("bigint").alias("fields"), "mean_score")


def top_scored(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest credit scores (ties by field id), ranked from 1."""
    order = [F.col("credit_score").desc(), F.col("field_id").asc()]
    top = gold.where(F.col("credit_score").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "field_id", "credit_score", "loan_status", "avg_yield")


def dataset_kpis(gold: DataFrame, log: DataFrame, features=FEATURES) -> DataFrame:
    """Scored rows, feature count, logged predictions, mean score and mean of the first feature."""
    g = gold.agg(F.count(F.lit(1)).alias("rows"), F.avg("credit_score").alias("mean_score"),
                 F.avg(features[0]).alias("main_value"))
    p = log.agg(F.count(F.lit(1)).alias("logged_predictions"))
    return g.crossJoin(p).select("rows", F.lit(len(features)).cast("int").alias("features"),
                                 "logged_predictions", "mean_score", "main_value")


def field_advisories(gold: DataFrame) -> DataFrame:
    """Every advice rule that fires for a risky gold row, in rule order."""
    risky = gold.where(is_risk("loan_status"))
    return risky.select("field_id", "loan_status", F.inline(advice_rule_orders())).select(
        "field_id", "loan_status", F.col("rule_order").cast("int"), "topic", "value", "impact", "action",
        "severe")


def advisory_summaries(gold: DataFrame) -> DataFrame:
    """One decision text per gold row: advice, a review notice or an all-clear."""
    risky = is_risk("loan_status")
    advice = F.when(risky, advisories()).otherwise(F.array().cast(ADVICE_TYPE))
    with_advice = gold.select("field_id", "loan_status", advice.alias("_advice"), risky.alias("_risky"))
    n = F.size("_advice").cast("int")
    return with_advice.select(
        "field_id", "loan_status", n.alias("advice_count"),
        F.when(n > 0, F.lit("advice")).when(F.col("_risky"), F.lit("review")).otherwise(F.lit("clear")).alias("kind"),
        advisory_summary("loan_status", "_advice").alias("summary"))


def risk_factors(gold: DataFrame) -> DataFrame:
    """pH, precipitation / 10 and nitrogen of every gold row, as a long table."""
    d = RISK_FACTOR_DEFAULTS
    recs = F.array(
        F.struct(F.lit("pH").alias("factor"), F.coalesce("ph_level", F.lit(d["ph_level"])).alias("value")),
        F.struct(F.lit("Precipitation").alias("factor"),
                 (F.coalesce("final_precipitation", F.lit(d["final_precipitation"])) / 10).alias("value")),
        F.struct(F.lit("Nitrogen").alias("factor"),
                 F.coalesce("nitrogen_content", F.lit(d["nitrogen_content"])).alias("value")),
    )
    return gold.select("field_id", F.inline(recs))


def balanced_weights(df: DataFrame, label: str = "loan_status") -> DataFrame:
    """Row weight n / (classes * class rows) per class."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    tot = per.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return per.crossJoin(F.broadcast(tot)).select(
        label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))


def label_codes(gold: DataFrame, label: str = "loan_status") -> DataFrame:
    """Alphabetical 0-based code per label, with its row count (a table of labels only)."""
    per = gold.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return per.select(label, (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("code"), "rows")


def district_risk_summary(gold: DataFrame, district: str = "district") -> DataFrame:
    """Per district: scored rows, the count and share of each loan status, and the mean score.

    Rows without a district are grouped under a null district.
    """
    per = gold.groupBy(district).agg(
        F.count(F.lit(1)).alias("fields"),
        *[F.count_if(F.col("loan_status") == F.lit(s)).alias(f"{s.lower()}_fields") for s in LABELS],
        F.avg("credit_score").alias("mean_score"))
    return per.select(district, "fields",
                      *[F.col(f"{s.lower()}_fields") for s in LABELS],
                      (F.col("high_risk_fields") / F.col("fields")).alias("high_risk_share"), "mean_score")


# Jobs of (spark, data folder).

def engineer_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return engineer_features(gold_rows(spark, folder))


def score_by_ph_bin_job(spark: SparkSession, folder: str) -> DataFrame:
    return score_by_ph_bin(gold_rows(spark, folder))


def describe_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe(build_gold_job(spark, folder), GOLD_NUMERIC)


def approx_describe_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe(gold_rows(spark, folder), GOLD_NUMERIC, approximate=True)


def column_null_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.null_counts(Landed(spark, folder).field_attributes)


def score_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.histogram(gold_rows(spark, folder), "credit_score", 30)


def score_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.density(gold_rows(spark, folder), "credit_score", "loan_status", 200)


def correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(gold_rows(spark, folder), GOLD_NUMERIC)


def box_stats_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_stats(build_gold_job(spark, folder), "credit_score", "loan_status")


def feature_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.pair_counts(gold_rows(spark, folder), FEATURES, "loan_status", 10)


def gold_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.profile(gold_rows(spark, folder))


def field_vs_population_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.compare_to_population(gold_rows(spark, folder), "field_id", FEATURES)


def top_scored_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_scored(gold_rows(spark, folder), 10)


def sample_scenario_job(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sample_rows(gold_rows(spark, folder), n=1, seed=42)


def dataset_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_kpis(gold_rows(spark, folder), Landed(spark, folder).prediction_log)


def impute_median_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_median(build_gold_job(spark, folder), FEATURES).select(*GOLD_COLUMNS)


def approx_median_impute_job(spark: SparkSession, folder: str) -> DataFrame:
    filled = clean.impute_median(gold_rows(spark, folder), FEATURES, approximate=True)
    return filled.select("field_id", *FEATURES, "loan_status")


def drop_incomplete_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    kept = clean.drop_incomplete(gold_rows(spark, folder), FEATURES + ["loan_status"])
    return kept.select("field_id", *FEATURES, "loan_status", "dropped")


def impute_mean_features_job(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["yield", "soil_phh2o_5_15cm_mean", "soil_nitrogen_5_15cm_mean", "soil_ocd_5_15cm_mean",
            "soil_clay_5_15cm_mean", "pixel_mean"]
    silver = silver_rows(spark, folder).select("field_id", *cols)
    return clean.impute_mean(silver, cols)


def field_advisories_job(spark: SparkSession, folder: str) -> DataFrame:
    return field_advisories(gold_rows(spark, folder))


def advice_coverage(gold: DataFrame) -> DataFrame:
    """Per advice topic, the risky rows that it applies to and their share of all risky rows."""
    topics = {"ph_level": ACIDITY_RULE, "final_precipitation": WATER_RULE, "nitrogen_content": NITROGEN_RULE}
    counts = gold.where(is_risk("loan_status")).agg(
        F.count(F.lit(1)).alias("risky_rows"), *[F.count_if(F.col(c) < rule[1]).alias(c) for c, rule in topics.items()])
    rows = F.array(*[F.struct(F.lit(rule[0]).alias("topic"), F.col(c).alias("advised_rows")) for c, rule in topics.items()])
    share = F.when(F.col("risky_rows") > 0, F.col("advised_rows") / F.col("risky_rows"))
    return counts.select("risky_rows", F.inline(rows)).select("topic", "advised_rows", "risky_rows", share.alias("share"))


def advice_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return advice_coverage(gold_rows(spark, folder))


def advisory_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return advisory_summaries(gold_rows(spark, folder))


def risk_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    return risk_factors(gold_rows(spark, folder))


def balanced_class_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    return balanced_weights(gold_rows(spark, folder))


def label_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_codes(gold_rows(spark, folder))


def district_risk_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where the risky fields are: loan-status mix and mean score per district."""
    t = Landed(spark, folder)
    gold = layers.gold_from_landed(t.field_yields, t.field_attributes, t.landing_files, t.climate_payloads,
                                   carry=("district",))
    return district_risk_summary(gold)
