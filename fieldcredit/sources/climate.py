"""Landed climate API payloads: mean daily corrected precipitation per payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Value used when a payload cannot be read (typical local daily mean, mm/day).
FALLBACK_PRECIP = 3.5

# Daily corrected precipitation parameter of the climate API.
PRECIP_PARAMETER = "PRECTOTCORR"


def _payload_schema(parameter: str) -> str:
    return f"struct<properties: struct<parameter: struct<`{parameter}`: map<string, double>>>>"


def climate_means(payloads: DataFrame, parameter: str = PRECIP_PARAMETER,
                  fallback: float = FALLBACK_PRECIP, body: str = "body", keep: tuple = ()) -> DataFrame:
    """One row per payload: payload_id, fetched_at, days, precip_mean, fallback, and the columns in ``keep``.

    Malformed JSON, a null body, a missing parameter object or one without
    numeric values all give the fallback mean, 0 days and fallback = true.
    Fill values such as -999 count as ordinary numbers.
    """
    parsed = F.from_json(F.col(body), _payload_schema(parameter), {"mode": "PERMISSIVE"})
    series = parsed.getField("properties").getField("parameter").getField(parameter)
    values = F.array_compact(F.map_values(series))
    n = F.coalesce(F.size(values), F.lit(0))
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    ok = n > 0
    return payloads.select(
        "payload_id",
        "fetched_at",
        F.when(ok, n).otherwise(F.lit(0)).cast("bigint").alias("days"),
        F.when(ok, total / n).otherwise(F.lit(fallback)).alias("precip_mean"),
        (~ok).alias("fallback"),
        *keep,
    )


def latest_climate_mean(payloads: DataFrame, parameter: str = PRECIP_PARAMETER,
                        fallback: float = FALLBACK_PRECIP) -> DataFrame:
    """One-row table ``recent_precip``: the mean of the most recently fetched payload.

    Ties on fetched_at go to the larger payload_id; no payload at all gives
    the fallback.  The result is a single row, safe to broadcast.
    """
    means = climate_means(payloads, parameter, fallback)
    latest = means.agg(F.max_by("precip_mean", F.struct("fetched_at", "payload_id")).alias("m"))
    return latest.select(F.coalesce(F.col("m"), F.lit(fallback)).alias("recent_precip"))
