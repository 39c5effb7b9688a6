"""Streaming jobs of (spark, data folder): each runs its stream to completion and returns the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcredit.operators import models
from fieldcredit.plans.model_jobs import prediction_log, production_bundle
from fieldcredit.session import run_folder
from fieldcredit.streaming import jobs as S


def score_request_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    _, uri, _ = production_bundle(spark, folder)
    bundle = models.load_bundle(uri)
    work = run_folder(spark, "score-stream")
    requests = S.table_stream(spark, f"{folder.rstrip('/')}/score_requests.parquet")
    S.score_stream(bundle, requests, work + "/scored", prediction_log(spark), work + "/checkpoint", work.rsplit("/", 1)[1])
    return S.read_batches(spark, work + "/scored", [
        "request_id", "received_at", "field_id", "final_precipitation", "ph_level", "nitrogen_content",
        "organic_matter", "predicted_class", "predicted_label", "confidence_score", "all_probabilities",
        "is_risk", "advisories"])


def monitor_prediction_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "monitor-stream")
    log = S.table_stream(spark, f"{folder.rstrip('/')}/prediction_log.parquet")
    S.monitor_stream(log, work + "/state", work + "/checkpoint")
    return spark.read.parquet(work + "/state")


def bronze_image_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    work = run_folder(spark, "image-stream")
    files = S.table_stream(spark, f"{folder.rstrip('/')}/landing_files.parquet")
    S.image_stream(files, work + "/images", work + "/skipped", work + "/checkpoint")
    return S.read_batches(spark, work + "/images", ["path", "image_id", "data", "shape"])
