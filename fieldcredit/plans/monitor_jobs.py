"""Monitoring jobs over the prediction history and the request stream's inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcredit import FEATURES
from fieldcredit.functions.rules import APPROVED_VERDICTS, extract_audit, extract_feedback, grade
from fieldcredit.operators.clean import align_features, missing_keys
from fieldcredit.operators.drift import drift
from fieldcredit.plans.lake_jobs import build_gold_job
from fieldcredit.session import run_folder
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.logs import cell_columns, clean_log, read_ragged

# Mean confidence above which the monitor reports 'Optimal'.
OPTIMAL_CONFIDENCE = 75.0

# Confidence below which a logged prediction is in the risk zone.
RISK_LINE = 75.0

# Columns that give the place of a history line.
HISTORY_ORDER = ("file_name", "line_no")


def ragged_history(audit: DataFrame) -> DataFrame:
    return read_ragged(audit)


def audit_entries(audit: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Verdict, confidence and time parsed from raw lines; lines without a verdict drop."""
    parsed = read_ragged(audit, carry=carry).select("line_id", *carry, extract_audit(cell_columns()).alias("e"))
    return parsed.where(F.col("e.verdict").isNotNull()).select(
        "line_id", *carry, "e.time", "e.verdict", "e.confidence")


def feedback_entries(audit: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The looser parse of the same lines (verdict case kept, score text)."""
    parsed = read_ragged(audit, carry=carry).select("line_id", *carry, extract_feedback(cell_columns()).alias("e"))
    return parsed.where(F.col("e.verdict").isNotNull()).select(
        "line_id", *carry, "e.time", "e.verdict", "e.score")


def latest_grade(audit: DataFrame) -> DataFrame:
    """Letter grade of the newest feedback entry (history order: file_name, line_no)."""
    latest = (feedback_entries(audit, HISTORY_ORDER)
              .orderBy(F.col("file_name").desc(), F.col("line_no").desc(), F.col("line_id").desc())
              .limit(1))
    g = grade("verdict", "score")
    return latest.select("line_id", "verdict", g["score"].alias("score"), g["grade"].alias("grade"))


def latest_audit_entries(audit: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest parsed audit entries, newest first (a top-k, not a full sort)."""
    top = (audit_entries(audit, HISTORY_ORDER)
           .orderBy(F.col("file_name").desc(), F.col("line_no").desc(), F.col("line_id").desc())
           .limit(n))
    w = Window.orderBy(F.col("file_name").desc(), F.col("line_no").desc(), F.col("line_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_id", "time", "verdict",
                      "confidence")


def confidence_trend(log: DataFrame, n: int = 20, risk_line: float = RISK_LINE) -> DataFrame:
    """The ``n`` latest logged confidences, oldest first, flagged below the risk line."""
    clean = clean_log(log)
    newest = [F.col("timestamp").desc(), F.col("request_id").desc_nulls_last(),
              F.col("confidence").desc_nulls_last()]
    top = clean.orderBy(*newest).limit(n)
    oldest = [F.col("timestamp").asc(), F.col("request_id").asc_nulls_first(),
              F.col("confidence").asc_nulls_first()]
    return top.select(
        F.row_number().over(Window.orderBy(*oldest)).cast("int").alias("position"),
        "timestamp", "verdict", "confidence_pct",
        (F.col("confidence_pct") < F.lit(risk_line)).alias("risk_zone"))


def clean_prediction_log(log: DataFrame) -> DataFrame:
    return clean_log(log).select("field_id", "timestamp", "request_id", "verdict", "confidence_value",
                                 "confidence_pct")


def monitor_kpis(log: DataFrame, approved=APPROVED_VERDICTS) -> DataFrame:
    """Inference count, mean confidence with its status, and approval rate."""
    rows = clean_log(log).where(F.col("verdict").isNotNull())
    kpis = rows.agg(
        F.count(F.lit(1)).alias("inferences"),
        F.avg("confidence_pct").alias("mean_confidence"),
        F.count_if(F.col("verdict").isin(*approved)).alias("_approved"),
    )
    return kpis.select(
        "inferences", "mean_confidence",
        F.when(F.col("mean_confidence") > F.lit(OPTIMAL_CONFIDENCE), F.lit("Optimal"))
        .otherwise(F.lit("Stable")).alias("confidence_status"),
        F.try_divide(F.col("_approved"), F.col("inferences")).cast("double").alias("approval_rate"),
    )


def decision_mix(log: DataFrame) -> DataFrame:
    """Count and share of logged predictions per cleaned verdict."""
    rows = clean_log(log).where(F.col("verdict").isNotNull())
    per = rows.groupBy("verdict").agg(F.count(F.lit(1)).alias("predictions"))
    total = F.sum("predictions").over(Window.partitionBy())  # over one row per verdict
    return per.select("verdict", "predictions", (F.col("predictions") / total).alias("share"))


def requests_per_field(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests, logged predictions, last time and last verdict per field.

    The latest verdict is found in two aggregations: rows are first reduced
    per (field, time), so a field with a huge share of the log is combined
    map-side before its single key is shuffled.
    """
    req = (requests.where(F.col("field_id").isNotNull())
           .groupBy("field_id").agg(F.count_distinct("request_id").alias("requests")))
    clean = clean_log(log).where(F.col("field_id").isNotNull())
    per_time = clean.groupBy("field_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.min("verdict").alias("_verdict"))
    logged = per_time.groupBy("field_id").agg(
        F.sum("_n").alias("logged"),
        F.max("timestamp").alias("last_seen"),
        F.max_by("_verdict", "timestamp").alias("last_verdict"),
    )
    joined = req.join(logged, "field_id", "full_outer")
    return joined.select(
        "field_id",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("logged", F.lit(0)).cast("bigint").alias("logged"),
        "last_seen", "last_verdict")


def align_request_features(requests: DataFrame, names=FEATURES) -> DataFrame:
    """The model's four ordered features of every request; absent values are 0."""
    aligned = align_features(requests, names)
    return aligned.select("request_id", *names, missing_keys("features", names).alias("missing_keys"))


def monthly_drift(log: DataFrame) -> DataFrame:
    """Per calendar month of the log: predictions, mean confidence and the verdict mix.

    A drifting model shows as a falling mean confidence or a moving high-risk share.
    """
    rows = clean_log(log).where(F.col("verdict").isNotNull())
    return (rows.groupBy(F.date_trunc("month", "timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.avg("confidence_pct").alias("mean_confidence"),
                 (F.count_if(F.col("verdict") == "HIGH_RISK") / F.count(F.lit(1))).alias("high_risk_share"),
                 (F.count_if(F.col("verdict").isin(*APPROVED_VERDICTS)) / F.count(F.lit(1))).alias("approval_rate")))


# Jobs of (spark, data folder).

def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month and model feature: how far the logged inputs have moved from the gold table."""
    month = F.date_format(F.to_utc_timestamp("timestamp", F.current_timezone()), "yyyy-MM")
    log = Landed(spark, folder).prediction_log.select(month.alias("month"), *FEATURES)
    return drift(log, build_gold_job(spark, folder), FEATURES, "month", run_folder(spark, "drift"))


def score_drift_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_drift(Landed(spark, folder).prediction_log)


def read_ragged_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return ragged_history(Landed(spark, folder).audit_lines)


def parse_audit_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return audit_entries(Landed(spark, folder).audit_lines)


def parse_feedback_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return feedback_entries(Landed(spark, folder).audit_lines)


def latest_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_grade(Landed(spark, folder).audit_lines)


def latest_audit_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_audit_entries(Landed(spark, folder).audit_lines)


def confidence_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return confidence_trend(Landed(spark, folder).prediction_log)


def clean_prediction_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_prediction_log(Landed(spark, folder).prediction_log)


def monitor_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return monitor_kpis(Landed(spark, folder).prediction_log)


def decision_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return decision_mix(Landed(spark, folder).prediction_log)


def requests_per_field_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return requests_per_field(t.score_requests, t.prediction_log)


def align_request_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return align_request_features(Landed(spark, folder).score_requests)


# Reference SQL (DuckDB) for the jobs above whose result SQL states exactly.

CLEAN_LOG_CTE = r"""
WITH b AS (
  SELECT field_id, "timestamp", request_id, confidence,
         CASE WHEN regexp_extract(target_label, '(\S+)\s*$', 1) <> ''
              THEN upper(regexp_extract(target_label, '(\S+)\s*$', 1)) END AS verdict,
         CASE WHEN regexp_matches(trim(replace(confidence, '%', '')),
                                  '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(replace(confidence, '%', '')) AS DOUBLE) END AS confidence_value
  FROM prediction_log
), c AS (
  SELECT b.*, CASE WHEN (SELECT max(confidence_value) FROM b) <= 1
                   THEN confidence_value * 100 ELSE confidence_value END AS confidence_pct
  FROM b
)
"""

CLEAN_PREDICTION_LOG_SQL = CLEAN_LOG_CTE + """
SELECT field_id, "timestamp", request_id, verdict, confidence_value, confidence_pct FROM c
"""

DECISION_MIX_SQL = CLEAN_LOG_CTE + """
SELECT verdict, count(*) AS predictions,
       count(*) / (SELECT count(*) FROM c WHERE verdict IS NOT NULL) AS share
FROM c WHERE verdict IS NOT NULL GROUP BY verdict
"""

MONITOR_KPIS_SQL = CLEAN_LOG_CTE + """
SELECT count(*) AS inferences, avg(confidence_pct) AS mean_confidence,
       CASE WHEN avg(confidence_pct) > 75 THEN 'Optimal' ELSE 'Stable' END AS confidence_status,
       count(*) FILTER (WHERE verdict IN ('ELIGIBLE', 'STANDARD', 'APPROVED', 'STANDARD_ELIGIBLE',
                                          'PREMIUM_ELIGIBLE')) / count(*) AS approval_rate
FROM c WHERE verdict IS NOT NULL
"""

REQUESTS_PER_FIELD_SQL = CLEAN_LOG_CTE + """
, req AS (
  SELECT field_id, count(DISTINCT request_id) AS requests
  FROM score_requests WHERE field_id IS NOT NULL GROUP BY field_id
), lg AS (
  SELECT field_id, count(*) AS logged, max("timestamp") AS last_seen FROM c
  WHERE field_id IS NOT NULL GROUP BY field_id
), lv AS (
  SELECT c.field_id, min(c.verdict) AS last_verdict
  FROM c JOIN lg ON c.field_id = lg.field_id AND c."timestamp" = lg.last_seen
  GROUP BY c.field_id
)
SELECT coalesce(req.field_id, lg.field_id) AS field_id,
       CAST(coalesce(req.requests, 0) AS BIGINT) AS requests,
       CAST(coalesce(lg.logged, 0) AS BIGINT) AS logged,
       lg.last_seen, lv.last_verdict
FROM req FULL OUTER JOIN lg ON req.field_id = lg.field_id
LEFT JOIN lv ON lv.field_id = lg.field_id
"""

ALIGNED_REQUEST_FEATURES_SQL = """
SELECT request_id,
       CASE WHEN features['final_precipitation'] IS NULL OR isnan(features['final_precipitation']) THEN 0.0
            ELSE features['final_precipitation'] END AS final_precipitation,
       CASE WHEN features['ph_level'] IS NULL OR isnan(features['ph_level']) THEN 0.0
            ELSE features['ph_level'] END AS ph_level,
       CASE WHEN features['nitrogen_content'] IS NULL OR isnan(features['nitrogen_content']) THEN 0.0
            ELSE features['nitrogen_content'] END AS nitrogen_content,
       CASE WHEN features['organic_matter'] IS NULL OR isnan(features['organic_matter']) THEN 0.0
            ELSE features['organic_matter'] END AS organic_matter,
       CAST(CASE WHEN features IS NULL THEN 4
            ELSE 4 - (list_contains(map_keys(features), 'final_precipitation')::INT
                      + list_contains(map_keys(features), 'ph_level')::INT
                      + list_contains(map_keys(features), 'nitrogen_content')::INT
                      + list_contains(map_keys(features), 'organic_matter')::INT) END AS INTEGER) AS missing_keys
FROM score_requests
"""

CONFIDENCE_TREND_SQL = CLEAN_LOG_CTE + """
, top AS (
  SELECT * FROM c
  ORDER BY "timestamp" DESC, request_id DESC NULLS LAST, confidence DESC NULLS LAST
  LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY "timestamp", request_id NULLS FIRST, confidence NULLS FIRST) AS INTEGER)
         AS position,
       "timestamp", verdict, confidence_pct, confidence_pct < 75 AS risk_zone
FROM top
"""

SCORE_DRIFT_BY_MONTH_SQL = CLEAN_LOG_CTE + """
SELECT date_trunc('month', "timestamp") AS month, count(*) AS predictions,
       avg(confidence_pct) AS mean_confidence,
       count(*) FILTER (WHERE verdict = 'HIGH_RISK') / count(*) AS high_risk_share,
       count(*) FILTER (WHERE verdict IN ('ELIGIBLE', 'STANDARD', 'APPROVED', 'STANDARD_ELIGIBLE',
                                          'PREMIUM_ELIGIBLE')) / count(*) AS approval_rate
FROM c WHERE verdict IS NOT NULL GROUP BY 1
"""
