"""The nearest of many places on the globe, found by cells of space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Distances that differ by less than a millimetre count as equal.
KM_DIGITS = 6
#: Candidates that share a cell with the average candidate when the search begins.
CELL_CANDIDATES = 4
#: About 6 cm on the ground; cells get no smaller.
LEAST_CELL = 1e-8


def great_circle_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places in degrees on a sphere of the Earth's mean radius."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    h = half(lat, lat2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half(lon, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def valid_place(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180) & ~F.isnan(lat) & ~F.isnan(lon)


def _cell(size: float) -> Column:
    """The cube of space that a place lies in. Cubes know no poles and no 180th meridian."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return F.struct(*(F.floor(axis / size).cast("int").alias(x) for x, axis in zip("xyz", axes)))


def first_cell_size(candidates: DataFrame) -> float:
    """The width of cells that are small enough where candidates lie closest, however uneven their spread."""
    size = 2.0
    while size > LEAST_CELL:
        cells = candidates.groupBy(_cell(size).alias("cell")).agg(F.count("*").cast("double").alias("n"))
        crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
        if crowd is None or crowd <= CELL_CANDIDATES:
            break
        # candidates lie on a surface, so half the width leaves about a quarter of them in a cell
        size /= 2 if crowd <= 4 * CELL_CANDIDATES else 4
    return size


def nearest_places(places: DataFrame, candidates: DataFrame, folder: str) -> DataFrame:
    """(latitude, longitude, distance_km, found) per distinct place: its nearest candidate.

    ``candidates`` are (latitude, longitude, preference, found); of equally near ones the greatest
    ``preference`` wins. Places meet only the candidates in their own and the 26 neighbouring cells;
    those with none within a cell's width look again in cells four times as wide, up to the whole globe.
    """
    spark = places.sparkSession
    here = (F.col("latitude"), F.col("longitude"))
    best = candidates.where(valid_place(*here)).groupBy("latitude", "longitude").agg(F.max(F.struct("preference", "found")).alias("best"))
    best.write.parquet(f"{folder}/candidates")
    best = spark.read.parquet(f"{folder}/candidates")
    places.where(valid_place(*here)).select(*here).distinct().write.parquet(f"{folder}/places-0")
    left, size, number, found = spark.read.parquet(f"{folder}/places-0"), first_cell_size(best), 0, []
    around = F.explode(F.expr("flatten(transform(sequence(-1, 1), i -> flatten(transform(sequence(-1, 1), j -> transform(sequence(-1, 1), k -> struct(i, j, k))))))"))
    while not left.isEmpty() and not best.isEmpty():
        near = best.select(F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), "best", _cell(size).alias("c"), around.alias("d")).select(
            "lat2", "lon2", "best", F.struct(*((F.col(f"c.{x}") + F.col(f"d.{y}")).cast("int").alias(x) for x, y in zip("xyz", ("i", "j", "k")))).alias("cell"))
        km = great_circle_km(*here, F.col("lat2"), F.col("lon2"))
        met = left.withColumn("cell", _cell(size)).join(near, "cell", "left").groupBy(*here).agg(
            F.min_by(F.struct(km.alias("km"), "best"), F.struct(F.round(km, KM_DIGITS), *_descending("best.preference"))).alias("hit"))
        # a straight line of a cell's width is this far on the sphere; nothing outside the cells is nearer
        reach = 2 * EARTH_KM * F.asin(F.lit(min(1.0, size / 2)))
        sure = F.coalesce(F.col("hit.km") < reach, F.lit(False)) | F.lit(size >= 2)
        met.withColumn("sure", sure).write.parquet(f"{folder}/met-{number}")
        met = spark.read.parquet(f"{folder}/met-{number}")
        found.append(met.where("sure").select(*here, F.col("hit.km").alias("distance_km"), F.col("hit.best.found").alias("found")))
        left, size, number = met.where("not sure").select(*here), size * 4, number + 1
    if not found:
        return left.select(*here, F.lit(None).cast("double").alias("distance_km"), F.lit(None).cast(best.schema["best"].dataType["found"].dataType).alias("found"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _descending(preference: str) -> list[Column]:
    """A preference of whole numbers, turned round."""
    return [F.transform(F.col(preference), lambda x: -x)]
