"""Jobs whose result SQL can state, compared with that SQL run by DuckDB on the same tables."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from fieldcredit.plans import lake_jobs as L
from fieldcredit.plans import monitor_jobs as M
from fieldcredit.plans import review_jobs as R

CASES = [
    ("duplicate_yield_report", L.duplicate_yield_report_job, L.DUPLICATE_YIELDS_SQL),
    ("climate_precip_means", L.climate_precip_means_job, L.CLIMATE_PRECIP_MEANS_SQL),
    ("clean_prediction_log", M.clean_prediction_log_job, M.CLEAN_PREDICTION_LOG_SQL),
    ("decision_mix", M.decision_mix_job, M.DECISION_MIX_SQL),
    ("monitor_kpis", M.monitor_kpis_job, M.MONITOR_KPIS_SQL),
    ("align_request_features", M.align_request_features_job, M.ALIGNED_REQUEST_FEATURES_SQL),
    ("requests_per_field", M.requests_per_field_job, M.REQUESTS_PER_FIELD_SQL),
    ("confidence_trend", M.confidence_trend_job, M.CONFIDENCE_TREND_SQL),
    ("score_drift_by_month", M.score_drift_by_month_job, M.SCORE_DRIFT_BY_MONTH_SQL),
    ("verdict_history", R.verdict_history_job, R.VERDICT_HISTORY_SQL),
    ("review_queue", R.review_queue_job, R.REVIEW_QUEUE_SQL),
    ("judge_by_repayments", R.judge_by_repayments_job, R.JUDGE_BY_REPAYMENTS_SQL),
]

TABLES = ["field_yields", "field_attributes", "climate_payloads", "score_requests", "prediction_log",
          "audit_lines", "loan_outcomes"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def canon(df):
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(8)
        if df[c].dtype == object or df[c].dtype.kind in "iub":
            df[c] = df[c].astype(object).where(df[c].notna(), None)
    return df.sort_values(list(df.columns), na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_dir, scale, name, job, sql):
    folder = f"{data_dir}/{scale}"
    got = canon(job(spark, folder).toPandas())
    exp = canon(duck(folder, sql)[list(got.columns)])
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c].tolist(), exp[c].tolist()
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if (x is None or (isinstance(x, float) and np.isnan(x))) and \
                        (y is None or (isinstance(y, float) and np.isnan(y))):
                    continue
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (name, c)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (name, c, x, y)
