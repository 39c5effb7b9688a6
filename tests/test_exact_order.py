"""Quantiles, nearest places and drift against plain recomputation."""

import math
import random

import numpy as np

from fieldcredit.operators.drift import drift
from fieldcredit.operators.nearest import first_cell_size, nearest_places
from fieldcredit.operators.quantiles import exact_quantiles
from fieldcredit.session import run_folder


def test_quantiles_equal_numpy(spark):
    rng = random.Random(2)
    draws = {"even": lambda: rng.gauss(0, 1), "repeats": lambda: float(rng.randrange(3)), "wide": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300)}
    rows = [(rng.choice("ab"), *(None if rng.random() < 0.1 else draw() for draw in draws.values()), None) for _ in range(600)]
    rows += [("a", float("nan"), 1e300, -0.0, None)]
    table = spark.createDataFrame(rows, "g string, even double, repeats double, wide double, none double").repartition(3).cache()
    shares = [0, 0.25, 0.5, 0.9, 1]
    for by in (None, "g"):
        found = exact_quantiles(table, [*draws, "none"], shares, by)
        for group in ("ab" if by else [None]):
            mine = [r for r in rows if group in (None, r[0])]
            for k, name in enumerate(draws, 1):
                values = [r[k] for r in mine if r[k] is not None and r[k] == r[k]]
                assert np.allclose(found[group, name], np.quantile(values, shares), rtol=1e-12)
            assert found[group, "none"] == [None] * 5
    assert exact_quantiles(table.limit(0), ["even"], [0.5]) == {}


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nothing_is_nearer(spark):
    rng = random.Random(3)
    spots = [(rng.uniform(10, 14), rng.uniform(176, 184)) for _ in range(60)] + [(89.9, 10.0), (-90.0, 0.0), (11.0, 179.99), (11.0, 179.99)]
    spots = [(a, b - 360 if b > 180 else b) for a, b in spots]
    stations = spark.createDataFrame([(a, b, [i], i) for i, (a, b) in enumerate(spots)] + [(95.0, 0.0, [99], 99)], "latitude double, longitude double, preference array<long>, found long")
    fields = [(rng.uniform(9, 15), rng.choice([-1, 1]) * rng.uniform(176, 180)) for _ in range(80)]
    fields += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, -170.0), (11.0, -180.0)]
    places = spark.createDataFrame([*fields, *fields[:5], (None, 1.0), (91.0, 1.0)], "latitude double, longitude double")
    found = nearest_places(places, stations, run_folder(spark, "nearest")).collect()
    assert len(found) == len(fields)
    for row in found:
        least = min(km((row.latitude, row.longitude), spot) for spot in spots)
        assert abs(row.distance_km - least) < 1e-6 and abs(km((row.latitude, row.longitude), spots[row.found]) - least) < 1e-6
        assert row.found != 62  # its copy has the greater preference
    assert nearest_places(places, stations.limit(0), run_folder(spark, "nearest")).where("found is not null").count() == 0


def test_search_begins_with_few_stations_per_cell(spark):
    """Stations of one small region and a few far away: cells as wide as an even spread asks for would hold them all."""
    stations = spark.range(900).selectExpr("10 + id % 30 / 1000.0D latitude", "3 + floor(id / 30) / 1000.0D longitude").union(
        spark.createDataFrame([(-40.0, 170.0), (60.0, -120.0)], "latitude double, longitude double"))
    width = first_cell_size(stations) / 2 / np.pi * 360
    assert 0.0005 < width < 0.003



def test_drift_of_every_number(spark):
    rng = random.Random(4)
    draw = lambda shift: rng.choice([None, float("nan"), *[round(rng.gauss(shift, 1), 1) for _ in range(8)]])
    old = [(draw(0), 1.0) for _ in range(300)]
    new = [(m, draw(m), 2.0) for m in (0, 1, 2) for _ in range(150)] + [(3, None, 1.0)]
    table = spark.createDataFrame(new, "month int, a double, b double")
    found = {(r.month, r.feature): r for r in drift(table, spark.createDataFrame(old, "a double, b double"), ["a", "b"], "month", run_folder(spark, "drift")).collect()}
    assert len(found) == 8
    real = lambda values: np.array([v for v in values if v is not None and v == v])
    usual = real(r[0] for r in old)
    for month in (0, 1, 2):
        values, row = real(r[1] for r in new if r[0] == month), found[month, "a"]
        gaps = [abs((values <= x).mean() - (usual <= x).mean()) for x in {*values, *usual}]
        assert math.isclose(row.distance, max(gaps), abs_tol=1e-12) and row.scored == len(values)
        assert math.isclose(row.mean_shift, (values.mean() - usual.mean()) / usual.std(), rel_tol=1e-9)
        assert math.isclose(row.missing_share, 1 - len(values) / 150, abs_tol=1e-12)
    assert found[0, "b"].distance == 1 and found[0, "b"].mean_shift is None and found[3, "b"].distance == 0
    assert (found[3, "a"].distance, found[3, "a"].missing_share, found[3, "a"].scored) == (None, 1, 0)
