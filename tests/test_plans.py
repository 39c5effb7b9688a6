"""Plan checks: Python runs only in the image decoder, scans prune columns."""

import pytest

from fieldcredit.plans import analysis_jobs as A
from fieldcredit.plans import lake_jobs as L
from fieldcredit.plans import model_jobs as MJ
from fieldcredit.plans import monitor_jobs as M


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def gold_job(spark, folder):
    return L.gold_rows(spark, folder)


@pytest.mark.parametrize("job", [gold_job, A.describe_gold_job, A.correlation_matrix_job, M.parse_audit_lines_job,
                                 M.requests_per_field_job, MJ.weighted_metrics_job, MJ.pr_curve_job,
                                 MJ.stratified_split_fields_job])
def test_no_row_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    python_nodes = [line for line in plan.splitlines() if "MapInArrow" in line or "MapInPandas" in line]
    assert all("_decode_batches" in line or "_describe_batches" in line for line in python_nodes)


def test_gold_scans_only_needed_columns(spark, data_dir):
    plan = plan_of(L.gold_rows(spark, f"{data_dir}/sf0.001"))
    landing = [line for line in plan.splitlines() if "landing_files" in line]
    assert landing and all("modification_time" not in line for line in landing)
    assert all("EndsWith(path" in line for line in landing)
