"""Jobs over the lake layers, each a function of (spark, data folder).

The data folder holds the landed tables; outputs go to a new run folder
under the cluster's shared root (see fieldcredit.session.run_folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcredit import GOLD_COLUMNS, TARGET
from fieldcredit.functions.scoring import nan_to_null
from fieldcredit.operators.clean import feature_schema
from fieldcredit.plans import layers
from fieldcredit.session import run_folder
from fieldcredit.sources import arrays, lake, warehouse
from fieldcredit.sources.climate import climate_means
from fieldcredit.sources.landed import Landed


def gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table computed from the landed tables of ``folder`` (lazy)."""
    t = Landed(spark, folder)
    return layers.gold_from_landed(t.field_yields, t.field_attributes, t.landing_files,
                                   t.climate_payloads)


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return layers.build_silver_from_means(t.field_yields, t.field_attributes, layers.readable_images(t.landing_files, "pixel_mean"))


def build_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw inputs as bronze tables; returns the bronze image table."""
    t = Landed(spark, folder)
    root = run_folder(spark, "bronze")
    paths = layers.build_bronze(t.landing_files, t.field_yields, t.field_attributes, root)
    return spark.read.parquet(paths["images"])


def build_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the silver table, failing when nothing joins."""
    uri = run_folder(spark, "silver") + "/silver"
    layers.write_silver(silver_rows(spark, folder), uri)
    return spark.read.parquet(uri)


def build_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the silver rows and replace the gold table."""
    uri = run_folder(spark, "gold") + "/gold"
    lake.write_layer(gold_rows(spark, folder), uri)
    return spark.read.parquet(uri)


def climate_precip_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily corrected precipitation of every landed climate payload."""
    return climate_means(Landed(spark, folder).climate_payloads)


def field_pixel_means_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pixel and element count of every decodable landed image."""
    images = arrays.decode_images(Landed(spark, folder).landing_files, pixels=False).where(F.col("status") == "ok")
    return images.select("path", arrays.image_id("path").alias("image_id"), "n_values", "pixel_mean")


def status_summary(gold: DataFrame) -> DataFrame:
    """Rows, share and mean credit score per loan status."""
    per = gold.groupBy("loan_status").agg(F.count(F.lit(1)).alias("fields"),
                                          F.avg("credit_score").alias("mean_score"))
    total = F.sum("fields").over(Window.partitionBy())  # over one row per status
    return per.select("loan_status", "fields", (F.col("fields") / total).alias("share"), "mean_score")


def status_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many fields fall in each loan status, and their mean score."""
    return status_summary(gold_rows(spark, folder))


def image_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode status of every landed file."""
    return arrays.quality_report(Landed(spark, folder).landing_files)


def duplicate_yield_report(yields: DataFrame, key: str = "Field_ID", value: str = "Yield") -> DataFrame:
    """Ids that repeat in the landed yields, with row and distinct-yield counts."""
    clean = nan_to_null(value)
    return (yields.groupBy(F.col(key).alias("field_id"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(clean).alias("distinct_yields"),
                 F.count_if(clean.isNull()).alias("null_yields"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("distinct_yields") > 1))


def duplicate_yield_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_yield_report(Landed(spark, folder).field_yields)


def publish_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold to the lake, then replace the warehouse scoring table with it."""
    run = run_folder(spark, "publish")
    gold_uri = run + "/gold"
    lake.write_layer(gold_rows(spark, folder), gold_uri)
    return warehouse.publish_gold(spark, gold_uri, path=run + "/warehouse/" + warehouse.SCORING_TABLE)


def load_gold_first_available_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from the lake, else from the warehouse; fails naming both when neither reads."""
    run = run_folder(spark, "first-available")
    gold_uri = run + "/gold"
    lake.write_layer(gold_rows(spark, folder), gold_uri)
    warehouse.publish_gold(spark, gold_uri, path=run + "/warehouse/" + warehouse.SCORING_TABLE)
    return warehouse.read_first_available(
        [("lake " + gold_uri, lambda: spark.read.parquet(gold_uri)),
         ("warehouse " + warehouse.SCORING_TABLE, lambda: warehouse.read_warehouse(spark))],
        required=GOLD_COLUMNS,
    ).select(*GOLD_COLUMNS)


def snapshot_features(spark: SparkSession, gold: DataFrame, root: str,
                      target: str = TARGET) -> DataFrame:
    """Write gold as headed CSV and a schema-description table; return the description."""
    gold.write.mode("overwrite").option("header", "true").csv(root + "/gold_csv")
    rows = feature_schema(gold, target)
    desc = spark.createDataFrame(rows, "position int, column_name string, kind string").withColumn(
        "n_features", F.lit(len(rows)).cast("int"))
    desc.write.mode("overwrite").parquet(root + "/feature_schema")
    return spark.read.parquet(root + "/feature_schema")


def snapshot_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_features(spark, gold_rows(spark, folder), run_folder(spark, "snapshot"))


# Reference SQL (DuckDB) for the jobs above whose result SQL states exactly.

DUPLICATE_YIELDS_SQL = """
SELECT "Field_ID" AS field_id,
       count(*) AS rows,
       count(DISTINCT CASE WHEN NOT isnan("Yield") THEN "Yield" END) AS distinct_yields,
       count(*) FILTER (WHERE "Yield" IS NULL OR isnan("Yield")) AS null_yields,
       count(DISTINCT CASE WHEN NOT isnan("Yield") THEN "Yield" END) > 1 AS conflicting
FROM field_yields
GROUP BY "Field_ID"
HAVING count(*) > 1
"""

CLIMATE_PRECIP_MEANS_SQL = """
WITH parsed AS (
  SELECT payload_id, fetched_at,
         CASE WHEN json_valid(body)
              THEN json_extract(body, '$.properties.parameter.PRECTOTCORR') END AS series
  FROM climate_payloads
), vals AS (
  SELECT payload_id, fetched_at,
         CASE WHEN json_type(series) = 'OBJECT'
              THEN list_filter(list_transform(json_keys(series),
                     lambda k: TRY_CAST(json_extract(series, '$."' || k || '"') AS DOUBLE)),
                     lambda x: x IS NOT NULL)
         END AS v
  FROM parsed
)
SELECT payload_id, fetched_at,
       CAST(CASE WHEN coalesce(len(v), 0) > 0 THEN len(v) ELSE 0 END AS BIGINT) AS days,
       CASE WHEN coalesce(len(v), 0) > 0 THEN list_sum(v) / len(v) ELSE 3.5 END AS precip_mean,
       NOT (coalesce(len(v), 0) > 0) AS fallback
FROM vals
"""
