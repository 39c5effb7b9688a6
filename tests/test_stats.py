"""Analysis statistics against NumPy / pandas on rows built here (with gaps and copies)."""

import math

import numpy as np
import pandas as pd
import pytest

from fieldcredit.operators import stats


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 120
    a = rng.normal(50, 10, n).round(2)
    b = (a * 0.5 + rng.normal(0, 3, n)).round(2)
    a[::11] = np.nan
    groups = np.array(["G1", "G2", "G3"])[rng.integers(0, 3, n)]
    pdf = pd.DataFrame({"a": a, "b": b, "c": 5.0, "g": groups})
    pdf = pd.concat([pdf, pdf.iloc[:5]], ignore_index=True)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in pdf.itertuples(index=False)]
    return pdf, spark.createDataFrame(rows, "a double, b double, c double, g string")


def test_describe(frame):
    pdf, df = frame
    got = {r["column_name"]: r for r in stats.describe(df, ["a", "b"]).collect()}
    for c in ["a", "b"]:
        s = pdf[c].dropna()
        assert got[c]["count"] == len(s)
        assert got[c]["mean"] == pytest.approx(s.mean())
        assert got[c]["std"] == pytest.approx(s.std(ddof=1))
        for q, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert got[c][key] == pytest.approx(np.quantile(s, q))


def test_histogram(frame):
    pdf, df = frame
    got = sorted(stats.histogram(df, "a", 30).collect(), key=lambda r: r["bin"])
    s = pdf["a"].dropna().to_numpy()
    counts, edges = np.histogram(s, bins=30)
    assert [r["count"] for r in got] == counts.tolist()
    assert got[0]["lower"] == pytest.approx(edges[0]) and got[-1]["upper"] == pytest.approx(edges[-1])


def test_correlation(frame):
    pdf, df = frame
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    both = pdf[["a", "b"]].dropna()
    assert got[("a", "b")]["corr"] == pytest.approx(np.corrcoef(both.a, both.b)[0, 1])
    assert got[("a", "b")]["n"] == len(both)
    assert got[("a", "c")]["corr"] is None and got[("c", "c")]["corr"] is None
    assert got[("a", "a")]["corr"] == 1.0


def test_box_stats(frame):
    pdf, df = frame
    got = {r["group_name"]: r for r in stats.box_stats(df, "a", "g").collect()}
    for name, part in list(pdf.groupby("g")) + [("ALL", pdf)]:
        s = part["a"].dropna().to_numpy()
        q1, med, q3 = np.quantile(s, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[name]
        assert r["n"] == len(s)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["whisker_low"] == s[s >= lo].min() and r["whisker_high"] == s[s <= hi].max()
        assert r["outliers"] == int(((s < lo) | (s > hi)).sum())


def test_density(frame):
    pdf, df = frame
    got = {(r["g"], r["point"]): r for r in stats.density(df, "a", "g", 200).collect()}
    for name, part in pdf.groupby("g"):
        s = part["a"].dropna().to_numpy()
        h = s.std(ddof=1) * len(s) ** (-0.2)
        grid = np.linspace(s.min(), s.max(), 200)
        exp = np.exp(-((grid[:, None] - s[None, :]) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        for i in (0, 57, 199):
            assert got[(name, i + 1)]["x"] == pytest.approx(grid[i])
            assert got[(name, i + 1)]["density"] == pytest.approx(exp[i])


def test_profile_counts_duplicates(frame):
    pdf, df = frame
    got = {r["column_name"]: r for r in stats.profile(df).collect()}
    assert got["a"]["duplicate_rows"] == len(pdf) - len(pdf.drop_duplicates())
    assert got["a"]["missing"] == pdf["a"].isna().sum()
    assert got["g"]["zeros"] is None and got["g"]["mean"] is None
    assert got["b"]["distinct"] == pdf["b"].nunique()


def test_sample_is_partition_free(frame):
    _, df = frame
    one = stats.sample_rows(df, 1, 42).collect()
    two = stats.sample_rows(df.repartition(5), 1, 42).collect()
    assert one == two and len(one) == 1
