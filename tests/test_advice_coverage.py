"""Advice coverage on hand-made gold rows."""

from fieldcredit.plans.analysis_jobs import advice_coverage

GOLD = "loan_status string, ph_level double, final_precipitation double, nitrogen_content double"


def test_shares_of_risky_rows(spark):
    rows = [("HIGH_RISK", 5.0, 700.0, None), ("HIGH_RISK", 5.8, 750.0, 29.9), ("HIGH_RISK", 5.0, 900.0, 31.0), ("PREMIUM", 1.0, 1.0, 1.0)]
    found = {r.topic: (r.advised_rows, r.risky_rows, round(r.share, 3)) for r in advice_coverage(spark.createDataFrame(rows, GOLD)).collect()}
    assert found == {"Soil Acidification": (2, 3, 0.667), "Hydraulic Deficit": (1, 3, 0.333), "Nitrogen Depletion": (1, 3, 0.333)}


def test_no_risky_rows(spark):
    assert [(r.advised_rows, r.share) for r in advice_coverage(spark.createDataFrame([], GOLD)).collect()] == [(0, None)] * 3
