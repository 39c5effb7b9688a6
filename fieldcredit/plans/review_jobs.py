"""Looking back at logged verdicts: their history per field, doubtful ones, and how loans turned out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit.operators.metrics import counts_by_threshold
from fieldcredit.operators.periods import periods
from fieldcredit.plans.monitor_jobs import CLEAN_LOG_CTE, RISK_LINE
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.logs import clean_log

RISKY_WORDS = ("RISK", "REJECTED", "HIGH")


def is_risky(verdict: str = "verdict") -> Column:
    return F.col(verdict).rlike("|".join(RISKY_WORDS))


def verdict_history(log: DataFrame) -> DataFrame:
    """One row per field and unbroken period of the same verdict; periods of a field leave no gaps."""
    return periods(clean_log(log), "field_id", "timestamp", "verdict").withColumnRenamed("moments", "predictions")


def review_queue(requests: DataFrame, log: DataFrame, risk_line: float = RISK_LINE) -> DataFrame:
    """Requests without an answer, with contradictory answers, or whose latest answer is uncertain.

    Of answers equally late, the least certain counts as latest. The log is reduced to one row per
    request before the join, so repeated answers cost nothing there.
    """
    latest = F.struct("timestamp", F.col("confidence_pct").isNull(), -F.col("confidence_pct"))
    answers = clean_log(log).where("request_id is not null and verdict is not null").groupBy("request_id").agg(
        F.bool_or(is_risky()).alias("risky"), F.bool_and(is_risky()).alias("all_risky"),
        F.max_by("confidence_pct", latest).alias("confidence_pct"))
    uncertain = F.col("confidence_pct").isNull() | (F.col("confidence_pct") < risk_line)
    reason = (F.when(F.col("risky").isNull(), "unanswered").when(F.col("risky") != F.col("all_risky"), "contradictory")
              .when(uncertain, "uncertain"))
    asked = requests.select("request_id", "received_at", "field_id", "channel").dropDuplicates(["request_id"])
    return asked.join(answers, "request_id", "left").withColumn("reason", reason).where("reason is not null").select(
        "request_id", "received_at", "field_id", "channel", "reason", "confidence_pct")


def judged_loans(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """(request_id, defaulted, risk, risky) of every closed loan, by the last verdict known when it was paid out.

    ``risk`` is the verdict's confidence, or what is left of it to 1 for a verdict that isn't risky.
    Of verdicts at one time, the one with the higher risk counts.
    """
    loans = outcomes.withColumn("outcome", F.lower(F.trim("outcome"))).where(F.col("outcome").isin("repaid", "defaulted"))
    loans = loans.dropDuplicates(["request_id"]).select("request_id", "funded_at", (F.col("outcome") == "defaulted").alias("defaulted"))
    share = F.col("confidence_pct") / 100
    known = clean_log(log).where("request_id is not null and verdict is not null and confidence_pct is not null").select(
        "request_id", "timestamp", is_risky().alias("risky"), F.round(F.when(is_risky(), share).otherwise(1 - share), 6).alias("risk"))
    decided = loans.join(known, "request_id").where("timestamp <= funded_at").groupBy("request_id").agg(
        F.first("defaulted").alias("defaulted"), F.max(F.struct("timestamp", "risk", "risky")).alias("last"))
    return decided.select("request_id", "defaulted", "last.risk", "last.risky")


def judge_by_repayments(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """How well each threshold of risk tells defaulted loans from repaid ones.

    A threshold flags the loans with at least its risk; the row without one flags those with a risky verdict.
    """
    loans = judged_loans(outcomes, log).groupBy("defaulted", "risk", "risky").agg(F.count("*").alias("loans"))
    count = lambda flagged, defaulted: F.coalesce(F.sum(F.when(
        (F.col("risky") == flagged) & (F.col("defaulted") == defaulted), F.col("loans"))), F.lit(0))
    by_verdict = loans.agg(count(True, True).alias("tp"), count(True, False).alias("fp"),
                           count(False, True).alias("fn"), count(False, False).alias("tn"))
    counts = counts_by_threshold(loans, "risk", "defaulted", "loans").unionByName(
        by_verdict.withColumn("threshold", F.lit(None).cast("double")))
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts.select("threshold", "tp", "fp", "fn", "tn", F.try_divide(tp, tp + fp).alias("precision"),
                         F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"))


# Jobs of (spark, data folder).

def verdict_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return verdict_history(Landed(spark, folder).prediction_log)


def review_queue_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return review_queue(t.score_requests, t.prediction_log)


def judge_by_repayments_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return judge_by_repayments(t.loan_outcomes, t.prediction_log)


# Reference SQL (DuckDB) for the jobs above.

VERDICT_HISTORY_SQL = CLEAN_LOG_CTE + """
, moments AS (
  SELECT field_id, "timestamp", min(verdict) AS verdict FROM c
  WHERE field_id IS NOT NULL AND verdict IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, coalesce(verdict <> lag(verdict) OVER w, true)::INT AS changed FROM moments
  WINDOW w AS (PARTITION BY field_id ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(changed) OVER (PARTITION BY field_id ORDER BY "timestamp") AS period FROM changes
), spans AS (
  SELECT field_id, period, min(verdict) AS verdict, min("timestamp") AS valid_from, count(*) AS predictions
  FROM numbered GROUP BY ALL
)
SELECT field_id, verdict, valid_from, lead(valid_from) OVER (PARTITION BY field_id ORDER BY period) AS valid_to, predictions
FROM spans
"""

REVIEW_QUEUE_SQL = CLEAN_LOG_CTE + """
, answers AS (
  SELECT request_id, confidence_pct, regexp_matches(verdict, 'RISK|REJECTED|HIGH') AS risky,
         row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, confidence_pct NULLS FIRST) AS age
  FROM c WHERE verdict IS NOT NULL
), summed AS (
  SELECT request_id, count(DISTINCT risky) AS kinds, max(confidence_pct) FILTER (WHERE age = 1) AS confidence_pct
  FROM answers GROUP BY request_id
), judged AS (
  SELECT r.*, s.confidence_pct,
         CASE WHEN s.kinds IS NULL THEN 'unanswered' WHEN s.kinds > 1 THEN 'contradictory'
              WHEN s.confidence_pct IS NULL OR s.confidence_pct < 75 THEN 'uncertain' END AS reason
  FROM (SELECT DISTINCT request_id, received_at, field_id, channel FROM score_requests) r LEFT JOIN summed s USING (request_id)
)
SELECT request_id, received_at, field_id, channel, reason, confidence_pct FROM judged WHERE reason IS NOT NULL
"""

JUDGE_BY_REPAYMENTS_SQL = CLEAN_LOG_CTE + """
, loans AS (
  SELECT DISTINCT request_id, funded_at, lower(trim(outcome)) = 'defaulted' AS defaulted
  FROM loan_outcomes WHERE lower(trim(outcome)) IN ('repaid', 'defaulted')
), known AS (
  SELECT request_id, "timestamp", regexp_matches(verdict, 'RISK|REJECTED|HIGH') AS risky,
         round(CASE WHEN risky THEN confidence_pct / 100 ELSE 1 - confidence_pct / 100 END, 6) AS risk
  FROM c WHERE verdict IS NOT NULL AND confidence_pct IS NOT NULL
), decided AS (
  SELECT request_id, defaulted, risky, risk FROM loans JOIN known USING (request_id) WHERE "timestamp" <= funded_at
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, risk DESC, risky DESC) = 1
), flags AS (
  SELECT t.risk AS threshold, d.defaulted, d.risk >= t.risk AS flagged FROM (SELECT DISTINCT risk FROM decided) t, decided d
  UNION ALL SELECT NULL, defaulted, risky FROM decided
), counts AS (
  SELECT threshold, count(*) FILTER (WHERE flagged AND defaulted) AS tp, count(*) FILTER (WHERE flagged AND NOT defaulted) AS fp,
         count(*) FILTER (WHERE NOT flagged AND defaulted) AS fn, count(*) FILTER (WHERE NOT flagged AND NOT defaulted) AS tn
  FROM flags GROUP BY threshold
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM counts
"""
