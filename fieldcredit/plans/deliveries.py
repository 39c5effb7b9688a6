"""Scoring from files and tables as they are delivered: image files, CSV folders, separate measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit import GOLD_COLUMNS
from fieldcredit.functions import scoring
from fieldcredit.operators import clean
from fieldcredit.operators.nearest import nearest_places
from fieldcredit.plans import layers
from fieldcredit.session import run_folder
from fieldcredit.sources import lake
from fieldcredit.sources.climate import FALLBACK_PRECIP, climate_means, latest_climate_mean
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.shards import shard_means


def silver_from_shards(yields: DataFrame, attributes: DataFrame, shards: str, root: str) -> DataFrame:
    """Replace ``root/silver`` from every image file under ``shards``, and ``root/skipped`` by the unreadable ones.

    The rows of all readable files are joined to yields and attributes; ``shard`` is the file each came
    from. When no row results, the job fails before it writes either table.
    """
    spark = yields.sparkSession
    work = run_folder(spark, "shards") + "/means"
    lake.write_layer(shard_means(spark, shards), work)
    read = spark.read.parquet(work)
    means = read.where("problem is null").select(F.col("image_id").alias("field_id"), "pixel_mean", "shard")
    silver = layers.build_silver_from_means(yields, attributes, means)
    layers.write_silver(silver, f"{root}/silver")
    lake.write_layer(read.where("problem is not null").select("shard", "problem"), f"{root}/skipped")
    return spark.read.parquet(f"{root}/silver")


def filled_counts(table: DataFrame) -> DataFrame:
    """(position, column_name, row_count, filled, distinct_values) per column; null, NaN and empty text aren't filled."""
    filled = []
    for name, kind in table.dtypes:
        value = F.col(f"`{name}`")
        empty = F.isnan(value) if kind in ("double", "float") else value == "" if kind == "string" else F.lit(False)
        filled.append(F.when(~empty, value))
    counts = table.select(*(x.alias(f"c{i}") for i, x in enumerate(filled))).agg(
        F.count("*").alias("rows"), *(F.count(f"c{i}").alias(f"n{i}") for i in range(len(filled))),
        *(F.count_distinct(f"c{i}").alias(f"d{i}") for i in range(len(filled))))
    columns = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.col("rows").alias("row_count"),
                                 F.col(f"n{i}").alias("filled"), F.col(f"d{i}").alias("distinct_values"))
                        for i, name in enumerate(table.columns)))
    return counts.select(F.inline(columns))


def ingest_and_describe(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Land every CSV file of a folder as a bronze table and say what each column holds."""
    tables = [filled_counts(spark.read.parquet(place)).select(F.lit(name).alias("table_name"), "*")
              for name, place in lake.ingest_csv_folder(spark, src, dst).items()]
    if not tables:
        raise FileNotFoundError(f"{src} holds no CSV file")
    return clean.concat(tables)


def climate_table(attributes: DataFrame, payloads: DataFrame) -> DataFrame:
    """(field_id, final_precipitation) per attributes row, with the latest payload's rain for all."""
    rain = scoring.row_mean(clean.columns_containing(attributes, layers.PRECIP_MARK))
    blended = scoring.blend_precipitation(rain, "recent_precip").alias("final_precipitation")
    return attributes.crossJoin(F.broadcast(latest_climate_mean(payloads))).select("field_id", blended)


def soil_table(attributes: DataFrame) -> DataFrame:
    """(field_id, ph_level, nitrogen_content, organic_matter) per attributes row, gaps filled with column means."""
    filled = clean.impute_mean(attributes.select("field_id", layers.SOIL_PH, layers.SOIL_NITROGEN, layers.SOIL_OCD),
                               [layers.SOIL_PH, layers.SOIL_NITROGEN, layers.SOIL_OCD])
    return filled.select("field_id", (F.col(layers.SOIL_PH) / 10.0).alias("ph_level"), F.col(layers.SOIL_NITROGEN).alias("nitrogen_content"),
                         (F.col(layers.SOIL_OCD) / 10.0).alias("organic_matter"))


def score_deliveries(climate: DataFrame, soil: DataFrame, yields: DataFrame) -> DataFrame:
    """Credit score and status of every combination of a climate, a soil and a yield row of one field.

    Ids match exactly and null ids never; the maxima that scores relate to are those of the combined rows.
    """
    ceilings = ["avg_yield", "final_precipitation", "ph_level"]
    rows = clean.max_normalize(layers.assemble_features(climate, soil, yields), ceilings)
    scored = rows.withColumn("credit_score", scoring.credit_score(*(f"{c}_ratio" for c in ceilings)))
    return scored.withColumn("loan_status", scoring.loan_status("credit_score")).select(*GOLD_COLUMNS)


def score_from_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all fields with attributes and a yield, whether or not they have an image."""
    t = Landed(spark, folder)
    attributes = clean.nan_as_null(clean.normalize_columns(t.field_attributes))
    yields = clean.nan_as_null(clean.normalize_columns(t.field_yields, {"yield": "avg_yield"})).select("field_id", "avg_yield")
    return score_deliveries(climate_table(attributes, t.climate_payloads), soil_table(attributes), yields)


def local_rain(attributes: DataFrame, payloads: DataFrame, folder: str) -> DataFrame:
    """Per attributes row the nearest readable payload's rain, blended with the field's own history.

    Payloads that can't be read or have no valid place don't count. Of equally near ones the latest
    fetched wins, then the larger id. A field without a place gets the usual mean.
    """
    measured = climate_means(payloads, keep=("latitude", "longitude")).where("not fallback").select(
        "latitude", "longitude", F.array(F.unix_micros("fetched_at"), "payload_id").alias("preference"),
        F.struct("payload_id", "precip_mean").alias("found"))
    fields = attributes.select("field_id", "latitude", "longitude", scoring.row_mean(
        clean.columns_containing(attributes, layers.PRECIP_MARK)).alias("history"))
    near = nearest_places(fields, measured, folder)
    recent = F.coalesce(F.col("found.precip_mean"), F.lit(FALLBACK_PRECIP))
    return fields.join(near, ["latitude", "longitude"], "left").select(
        "field_id", F.col("found.payload_id").alias("payload_id"), "distance_km", recent.alias("recent_precipitation"),
        scoring.blend_precipitation("history", recent).alias("final_precipitation"))


def local_recent_rain_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed field with the recent rain measured nearest to it."""
    t = Landed(spark, folder)
    attributes = clean.nan_as_null(clean.normalize_columns(t.field_attributes))
    return local_rain(attributes, t.climate_payloads, run_folder(spark, "local-rain"))


def unscored_fields(yields: DataFrame, attributes: DataFrame, images: DataFrame, gold: DataFrame) -> DataFrame:
    """Every id of the three sources (``field_id``) without a credit score, and what it lacks.

    ``missing`` names sources without a row for the id and, where it has gold rows, the values that are
    null on all of them. ``spacing``: another id differs from it only by spaces at its ends.
    """
    sources = {"yields": yields, "attributes": attributes, "image": images}
    seen = clean.concat([table.select("field_id", F.lit(name).alias("source")) for name, table in sources.items()])
    has = lambda name: F.max(F.col("source") == name).alias(name)
    ids = seen.where("field_id is not null").groupBy("field_id").agg(*map(has, sources))
    bare = F.trim("field_id")
    shared = ids.groupBy(bare.alias("bare")).agg(F.count("*").alias("spellings")).where("spellings > 1")
    scored = gold.groupBy("field_id").agg(F.count("credit_score").alias("scores"), F.count("avg_yield").alias("yield_values"),
                                          F.count("final_precipitation").alias("rain_values"))
    lacking = ids.join(scored, "field_id", "left").where("coalesce(scores, 0) = 0")
    in_gold = F.col("scores").isNotNull()
    missing = F.array_compact(F.array(
        *(F.when(~F.col(name), name) for name in sources),
        F.when(in_gold & (F.col("yield_values") == 0), "yield value"), F.when(in_gold & (F.col("rain_values") == 0), "rain value")))
    return lacking.join(shared, bare == F.col("bare"), "left").select(
        "field_id", in_gold.alias("in_gold"), missing.alias("missing"), F.col("spellings").isNotNull().alias("spacing"))


def unscored_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the landed tables that end up without a credit score, and why."""
    t = Landed(spark, folder)
    work = run_folder(spark, "unscored")
    images = layers.readable_images(t.landing_files)
    lake.write_layer(images, f"{work}/images")
    images = spark.read.parquet(f"{work}/images")
    yields, attributes = (clean.normalize_columns(x) for x in (t.field_yields, t.field_attributes))
    silver = layers.build_silver_from_means(yields, attributes, images)
    gold = layers.build_gold(silver, latest_climate_mean(t.climate_payloads))
    return unscored_fields(yields, attributes, images, gold)
