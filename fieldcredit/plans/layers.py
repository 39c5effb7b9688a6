"""Bronze, silver and gold layers of the field-scoring lake.

* bronze: landed tables stored unchanged, decoded image arrays, text notes;
* silver: yields joined to field attributes and per-image pixel means;
* gold:   blended precipitation, imputed soil measures, credit score and status.

Each layer is one lazy plan ended by its write.  Table-wide statistics
(soil means, maxima) are single-row aggregates broadcast back to the rows,
so no step funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcredit import GOLD_COLUMNS
from fieldcredit.functions import scoring
from fieldcredit.operators.clean import columns_containing, nan_as_null, normalize_columns, require_rows
from fieldcredit.sources import arrays, lake
from fieldcredit.sources.climate import latest_climate_mean

# Silver soil columns feeding the gold soil measures.
SOIL_PH = "soil_phh2o_5_15cm_mean"
SOIL_NITROGEN = "soil_nitrogen_5_15cm_mean"
SOIL_OCD = "soil_ocd_5_15cm_mean"
SOIL_COLUMNS = [SOIL_PH, SOIL_NITROGEN, SOIL_OCD, "soil_clay_5_15cm_mean"]

# Substring that marks a historical precipitation column.
PRECIP_MARK = "_pr"


def build_bronze(files: DataFrame, yields: DataFrame, attributes: DataFrame, root: str) -> dict[str, str]:
    """Land raw inputs as bronze tables under ``root``, replacing earlier outputs.

    Writes tabular/Train and tabular/fields_w_additional_info unchanged,
    images (at most 250 rows per file), notes (.txt files) and skipped (the
    undecodable .npy files).  Returns the written paths by name.
    """
    root = root.rstrip("/")
    paths = {
        "yields": f"{root}/tabular/Train",
        "attributes": f"{root}/tabular/fields_w_additional_info",
        "images": f"{root}/images",
        "notes": f"{root}/metadata",
        "skipped": f"{root}/skipped",
    }
    lake.write_layer(yields, paths["yields"])
    lake.write_layer(attributes, paths["attributes"])
    # Files are decoded once more for the list of failures, which costs less than caching all pixels.
    lake.write_batched(arrays.image_table(files), paths["images"])
    failed = arrays.decode_images(files, pixels=False).where(F.col("status") != "ok").select("path", "status")
    lake.write_layer(failed, paths["skipped"])
    lake.write_layer(lake.text_notes(files), paths["notes"])
    return paths


def image_means(images: DataFrame) -> DataFrame:
    """Per-image pixel means keyed by field: the arrays are reduced before any join."""
    return images.select(F.col("image_id").alias("field_id"),
                         scoring.array_mean("data").alias("pixel_mean"))


def build_silver(yields: DataFrame, attributes: DataFrame, images: DataFrame) -> DataFrame:
    """Inner join of yields, attributes and image means on the exact field id.

    Names are lower-cased, NaN becomes null, repeated rows multiply and null
    ids never match.  ``images`` is a bronze image table (image_id, data).
    """
    return build_silver_from_means(yields, attributes, image_means(images))


def build_silver_from_means(yields: DataFrame, attributes: DataFrame, means: DataFrame) -> DataFrame:
    """build_silver with the images already reduced to (field_id, pixel_mean)."""
    y = nan_as_null(normalize_columns(yields))
    a = nan_as_null(normalize_columns(attributes))
    clash = (set(y.columns) & set(a.columns)) - {"field_id"}
    if clash:
        y = y.withColumnsRenamed({c: c + "_x" for c in clash})
        a = a.withColumnsRenamed({c: c + "_y" for c in clash})
    meta = y.join(a, "field_id", "inner")
    return meta.join(means, "field_id", "inner")


def write_silver(silver: DataFrame, uri: str) -> None:
    """Fail when silver is empty, else replace the silver table."""
    require_rows(silver, "silver layer")
    lake.write_layer(silver, uri)


def build_gold(silver: DataFrame, recent: DataFrame, carry: tuple = ()) -> DataFrame:
    """Score every silver row.

    ``recent`` is a one-row table with ``recent_precip`` (latest_climate_mean).
    final_precipitation blends the row mean of the ``*_pr*`` columns with it;
    soil gaps take the column mean; credit_score weights the yield,
    precipitation and pH ratios to their table maxima.  The soil means and the
    three maxima come from one aggregate over silver, broadcast as one row.
    ``carry`` names extra silver columns kept after the gold columns.
    """
    pr_cols = columns_containing(silver, PRECIP_MARK)
    rows = silver.crossJoin(F.broadcast(recent)).select(
        "field_id",
        scoring.blend_precipitation(scoring.row_mean(pr_cols), "recent_precip").alias("final_precipitation"),
        F.col(SOIL_PH),
        F.col(SOIL_NITROGEN),
        F.col(SOIL_OCD),
        F.col("yield").alias("avg_yield"),
        *carry,
    )
    stats = rows.agg(
        F.avg(SOIL_PH).alias("mean_ph"),
        F.avg(SOIL_NITROGEN).alias("mean_nitrogen"),
        F.avg(SOIL_OCD).alias("mean_ocd"),
        F.max("avg_yield").alias("max_yield"),
        F.max("final_precipitation").alias("max_precip"),
        F.max(SOIL_PH).alias("max_ph_raw"),
    )
    # An imputed value is a mean, never above the maximum, so max(ph_level) is
    # the largest observed pH / 10 (or the mean when all are missing: null).
    scored = rows.crossJoin(F.broadcast(stats)).select(
        "field_id",
        "final_precipitation",
        (F.coalesce(F.col(SOIL_PH), F.col("mean_ph")) / F.lit(10.0)).alias("ph_level"),
        F.coalesce(F.col(SOIL_NITROGEN), F.col("mean_nitrogen")).alias("nitrogen_content"),
        (F.coalesce(F.col(SOIL_OCD), F.col("mean_ocd")) / F.lit(10.0)).alias("organic_matter"),
        "avg_yield",
        "max_yield",
        "max_precip",
        (F.col("max_ph_raw") / F.lit(10.0)).alias("max_ph"),
        *carry,
    )
    score = scoring.credit_score(
        scoring.ratio("avg_yield", "max_yield"),
        scoring.ratio("final_precipitation", "max_precip"),
        scoring.ratio("ph_level", "max_ph"),
    )
    return scored.withColumn("credit_score", score).withColumn(
        "loan_status", scoring.loan_status("credit_score")).select(*GOLD_COLUMNS, *carry)


def assemble_features(climate: DataFrame, soil: DataFrame, yields: DataFrame) -> DataFrame:
    """Three separately computed gold inputs joined on field_id (inner).

    build_gold derives all three from one projection of silver instead, which
    avoids multiplying repeated keys; this join is for inputs that arrive apart.
    """
    return climate.join(soil, "field_id").join(yields, "field_id")


def readable_images(files: DataFrame, *columns: str) -> DataFrame:
    """(field_id, *columns) of every landed image that can be decoded; no pixels leave the decoder."""
    decoded = arrays.decode_images(files, pixels=False).where(F.col("status") == "ok")
    return decoded.select(arrays.image_id("path").alias("field_id"), *columns)


def gold_from_landed(yields: DataFrame, attributes: DataFrame, files: DataFrame,
                     payloads: DataFrame, carry: tuple = ()) -> DataFrame:
    """Gold rows straight from the landed inputs, as one lazy plan.

    Of an image, gold needs only that it can be decoded, so no pixels leave the
    decoder.  Gold reads silver twice (table-wide statistics, then the rows);
    the image ids are cached so the executors decode each landed file once.
    """
    images = readable_images(files).persist()
    silver = build_silver_from_means(yields, attributes, images)
    return build_gold(silver, latest_climate_mean(payloads), carry)
