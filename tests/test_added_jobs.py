"""District risk summary and monthly drift against pandas group-bys."""

import pandas as pd
import pytest

from fieldcredit.plans import analysis_jobs as A
from fieldcredit.plans import layers, lake_jobs
from fieldcredit.plans import monitor_jobs as M
from fieldcredit.sources.landed import Landed


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_district_summary(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = Landed(spark, folder)
    carried = layers.gold_from_landed(t.field_yields, t.field_attributes, t.landing_files, t.climate_payloads,
                                      carry=("district",)).toPandas()
    plain = lake_jobs.gold_rows(spark, folder).toPandas()
    key = list(plain.columns)
    assert sorted(map(str, carried[key].values.tolist())) == sorted(map(str, plain.values.tolist()))
    got = A.district_risk_summary_job(spark, folder).toPandas()
    assert got.fields.sum() == len(carried)
    for district, part in carried.groupby("district", dropna=False):
        match = got[got.district.isna()] if pd.isna(district) else got[got.district == district]
        assert len(match) == 1
        row = match.iloc[0]
        assert row["fields"] == len(part)
        assert row["high_risk_fields"] == (part.loan_status == "HIGH_RISK").sum()
        assert row["mean_score"] == pytest.approx(part.credit_score.mean(), nan_ok=True)


def test_monthly_drift(spark, data_dir):
    folder = f"{data_dir}/odd"
    clean = M.clean_prediction_log_job(spark, folder).toPandas()
    clean = clean[clean.verdict.notna()]
    clean["month"] = clean["timestamp"].dt.to_period("M").dt.to_timestamp()
    got = M.score_drift_by_month_job(spark, folder).toPandas().set_index("month")
    for month, part in clean.groupby("month"):
        row = got.loc[month]
        assert row["predictions"] == len(part)
        assert row["mean_confidence"] == pytest.approx(part.confidence_pct.mean(), nan_ok=True)
        assert row["high_risk_share"] == pytest.approx((part.verdict == "HIGH_RISK").mean())
