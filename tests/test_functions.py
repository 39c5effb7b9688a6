"""Edge cases of the column functions, on rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from fieldcredit.functions import scoring
from fieldcredit.operators import clean
from fieldcredit.sources import arrays
from fieldcredit.sources.climate import climate_means
from fieldcredit.sources.logs import read_ragged, rescale_confidence


def col_values(df, name):
    return [r[name] for r in df.collect()]


def test_loan_status_cuts(spark):
    df = spark.createDataFrame([(80.0,), (80.01,), (50.0,), (50.01,), (None,), (float("nan"),)], "s double")
    out = df.select(scoring.loan_status(scoring.nan_to_null("s")).alias("x"))
    assert col_values(out, "x") == ["STANDARD_ELIGIBLE", "PREMIUM_ELIGIBLE", "HIGH_RISK", "STANDARD_ELIGIBLE",
                                    "HIGH_RISK", "HIGH_RISK"]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(50.005,), (80.005,), (0.125,)], "s double")
    assert col_values(df.select(scoring.round_half_even("s").alias("x")), "x") == [50.0, 80.0, 0.12]


def test_ratio_of_zero_column_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "x double, m double")
    assert col_values(df.select(scoring.ratio("x", "m").alias("r")), "r") == [None]


def test_array_mean(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 6.0],), (None,), ([],), ([1.0, None],)], "a array<double>")
    assert col_values(df.select(scoring.array_mean("a").alias("m")), "m") == [3.0, 0.0, 0.0, None]
    assert col_values(df.select(scoring.array_mean_strict("a").alias("m")), "m") == [3.0, None, 0.0, None]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(10.0, None, 20.0), (None, None, None)], "a double, b double, c double")
    assert col_values(df.select(scoring.row_mean(["a", "b", "c"]).alias("m")), "m") == [15.0, None]


def test_cut_is_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (5.01,), (14.0,), (15.0,)], "x double")
    labels = scoring.bin_labels()
    got = [None if b is None else labels[b - 1] for b in col_values(df.select(scoring.cut("x").alias("b")), "b")]
    assert got == [None, "(0, 5]", "(5, 6]", "(8, 14]", None]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert col_values(clean.impute_median(df, ["x"]), "x")[-1] == 2.5


def test_map_value_defaults(spark):
    df = spark.createDataFrame([({"ph_level": 6.0, "PH_LEVEL": 9.0},), ({"ph_level": float("nan")},), (None,),
                                ({"other": 1.0},)], "features map<string,double>")
    out = df.select(clean.map_value("features", "ph_level").alias("v"),
                    clean.missing_keys("features", ["ph_level", "other"]).alias("m"))
    assert col_values(out, "v") == [6.0, 0.0, 0.0, 0.0]
    assert col_values(out, "m") == [1, 1, 2, 1]


def test_rescale_confidence(spark):
    small = spark.createDataFrame([("0.5",), ("1.0",)], "confidence string")
    assert col_values(rescale_confidence(small), "confidence_pct") == [50.0, 100.0]
    big = spark.createDataFrame([("0.5",), ("85",)], "confidence string")
    assert col_values(rescale_confidence(big), "confidence_pct") == [0.5, 85.0]


def test_ragged_lines_are_padded_or_skipped(spark):
    lines = spark.createDataFrame([(1, "a,b"), (2, "a,b,c"), (3, ""), (4, '"x, y",z')], "line_id long, line string")
    out = {r["line_id"]: r for r in read_ragged(lines, width=2).collect()}
    assert set(out) == {1, 3, 4}
    assert (out[1]["c1"], out[1]["c2"]) == ("a", "b")
    assert (out[3]["c1"], out[3]["c2"]) == ("", None)
    assert (out[4]["c1"], out[4]["c2"]) == ("x, y", "z")


def test_malformed_climate_payload_falls_back(spark):
    body = '{"properties": {"parameter": {"PRECTOTCORR": {"20240101": 1.0, "20240102": -999.0}}}}'
    df = spark.createDataFrame([(1, body), (2, '{"properties": {"param'), (3, None), (4, '{"header": {}}')],
                               "payload_id long, body string").withColumn("fetched_at", F.current_timestamp())
    out = {r["payload_id"]: r for r in climate_means(df).collect()}
    assert out[1]["days"] == 2 and math.isclose(out[1]["precip_mean"], -499.0) and not out[1]["fallback"]
    for k in (2, 3, 4):
        assert (out[k]["days"], out[k]["precip_mean"], out[k]["fallback"]) == (0, 3.5, True)


def test_image_id_stops_at_first_dot(spark):
    df = spark.createDataFrame([("landing/images/abc.v2.npy",)], "path string")
    assert df.select(arrays.image_id("path").alias("i")).first()["i"] == "abc"


def test_label_codes_round_trip_and_unseen_label(spark):
    from fieldcredit.operators import models
    df = spark.createDataFrame([("STANDARD_ELIGIBLE",), ("HIGH_RISK",), ("PREMIUM_ELIGIBLE",), ("HIGH_RISK",)], "loan_status string")
    coder = models.fit_labels(df)
    assert list(coder.labels) == ["HIGH_RISK", "PREMIUM_ELIGIBLE", "STANDARD_ELIGIBLE"]
    back = models.decode_labels(coder).transform(coder.transform(df)).collect()
    assert all(r["label"] == r["loan_status"] for r in back)
    unseen = spark.createDataFrame([("APPROVED",)], "loan_status string")
    with pytest.raises(Exception):
        coder.transform(unseen).collect()


def test_concat_and_max_normalize(spark):
    a = spark.createDataFrame([(1, 2.0)], "k int, x double")
    b = spark.createDataFrame([(2, 0.0, "z")], "k int, x double, extra string")
    both = clean.concat([a, b, a])
    assert both.count() == 3 and "extra" in both.columns
    ratios = clean.max_normalize(both, ["x"]).orderBy("k").collect()
    assert [r["x_ratio"] for r in ratios] == [1.0, 1.0, 0.0]
    zeros = clean.max_normalize(spark.createDataFrame([(0.0,)], "x double"), ["x"]).first()
    assert zeros["x_ratio"] is None
