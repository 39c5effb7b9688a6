"""Streaming versions of scoring, monitoring and the bronze image decode.

Each stream is checkpointed; sinks are written per micro-batch into a folder
named by the batch id with overwrite, so a batch replayed after a restart
replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit import FEATURES
from fieldcredit.functions.rules import ADVICE_TYPE, advisories, clean_status, parse_confidence
from fieldcredit.operators import clean, models
from fieldcredit.sources import arrays
from fieldcredit.sources.logs import append_predictions, prediction_rows


def table_stream(spark: SparkSession, path: str, max_bytes: int = 1 << 30) -> DataFrame:
    """A Parquet table read as a stream of arriving files (schema taken from the table).

    ``path`` is a table folder, or a single Parquet file: then its folder is
    watched for files of that name.  A micro-batch takes about ``max_bytes``.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    if path.rstrip("/").endswith(".parquet") and _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hadoop_path)


def landing_stream(spark: SparkSession, root: str) -> DataFrame:
    """New files of a landing folder as (path, modification_time, length, content)."""
    files = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def score_stream(bundle: PipelineModel, requests: DataFrame, sink: str, log: str, checkpoint: str, name: str = "stream"):
    """Score requests as they arrive, attach advice to risky ones and log them.

    Writes each micro-batch to ``sink`` (scored rows with advice) and appends
    its log rows to ``log``; both are keyed by batch id, in the log beside the
    stream's ``name``, so a replayed batch overwrites itself.  Late rows are scored like any other.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        aligned = clean.align_features(batch, FEATURES)
        scored = models.score(bundle, aligned, keep=["request_id", "received_at", "field_id", *FEATURES])
        scored = scored.withColumn("advisories", F.when(F.col("is_risk"), advisories()).otherwise(
            F.array().cast(ADVICE_TYPE))).persist()
        try:
            scored.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
            append_predictions(prediction_rows(scored), log, f"{name}-{batch_id}")
        finally:
            scored.unpersist()

    return _run(requests.writeStream.foreachBatch(handle), checkpoint)


def monitor_stream(log: DataFrame, state_sink: str, checkpoint: str):
    """Per-verdict counts and confidence totals over the growing log, republished each batch."""
    verdict = clean_status("target_label")
    conf = parse_confidence("confidence")
    state = (log.select(verdict.alias("verdict"), conf.alias("confidence"))
             .where(F.col("verdict").isNotNull())
             .groupBy("verdict")
             .agg(F.count(F.lit(1)).alias("predictions"), F.count("confidence").alias("confidence_count"),
                  F.sum("confidence").alias("confidence_sum"), F.max("confidence").alias("confidence_max")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(state_sink)

    return _run(state.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def image_stream(files: DataFrame, images_sink: str, skipped_sink: str, checkpoint: str):
    """Decode landed '.npy' files as they arrive; decodable rows and failures go to two tables."""
    decoded = arrays.decode_images(files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(F.col("status") == "ok").select(
                "path", arrays.image_id("path").alias("image_id"), "data", "shape").write.mode(
                "overwrite").parquet(f"{images_sink}/batch={batch_id}")
            batch.where(F.col("status") != "ok").select("path", "status").write.mode("overwrite").parquet(
                f"{skipped_sink}/batch={batch_id}")
        finally:
            batch.unpersist()

    return _run(decoded.writeStream.foreachBatch(handle), checkpoint)


def read_batches(spark: SparkSession, path: str, columns) -> DataFrame:
    """All batch folders of a per-batch sink as one table (without the batch column)."""
    return spark.read.parquet(path).select(*columns)

