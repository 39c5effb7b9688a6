"""Metrics of logged predictions against gold, recomputed with pandas."""

import numpy as np
import pandas as pd
import pytest

from fieldcredit.plans import model_jobs as MJ


def weighted(part):
    classes = sorted(set(part.actual) | set(part.predicted))
    n = len(part)
    wp = wr = wf = 0.0
    for c in classes:
        tp = ((part.actual == c) & (part.predicted == c)).sum()
        sup = (part.actual == c).sum()
        pred = (part.predicted == c).sum()
        p = tp / pred if pred else 0.0
        r = tp / sup if sup else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        wp, wr, wf = wp + p * sup, wr + r * sup, wf + f * sup
    acc = (part.actual == part.predicted).mean()
    return n, np.round(acc, 4), np.round(wp / n, 4), np.round(wr / n, 4), np.round(wf / n, 4)


def test_weighted_metrics_per_channel(spark, data_dir):
    folder = f"{data_dir}/odd"
    pairs = MJ.logged_pairs(spark, folder).select("request_id", "actual", "predicted").toPandas()
    req = pd.read_parquet(f"{folder}/score_requests.parquet")[["request_id", "channel"]].drop_duplicates("request_id")
    tagged = pairs.merge(req, on="request_id", how="left")
    got = {r["group_name"]: r for r in MJ.weighted_metrics_job(spark, folder).collect()}
    groups = [("ALL", tagged)] + [(c, g) for c, g in tagged.dropna(subset=["channel"]).groupby("channel")]
    assert set(got) == {name for name, _ in groups}
    for name, part in groups:
        n, acc, p, r, f = weighted(part)
        row = got[name]
        assert row["pairs"] == n
        assert (row["accuracy"], row["precision"], row["recall"], row["f1"]) == pytest.approx((acc, p, r, f), abs=1e-9)
