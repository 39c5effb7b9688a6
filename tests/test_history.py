"""History-line parsers on a few made-up lines with their expected results."""

import pytest

from fieldcredit.plans import monitor_jobs as M

#: line, its cells, the audit entry and the feedback entry (None: no entry)
CASES = [
    ("high_risk, 87.31% ,10:15", ["high_risk", " 87.31% ", "10:15"],
     ("HIGH_RISK", "87.31%", "10:15"), ("high_risk", "87.31%", "Recent")),
    ("2024-03-01 10:15:00,nan,Standard_Eligible", ["2024-03-01 10:15:00", "nan", "Standard_Eligible"],
     ("STANDARD_ELIGIBLE", "0%", "2024-03-01 10:15:00"), ("Standard_Eligible", "N/A", "2024-03-01 10:15:00")),
    ("APPROVED,4,120,5.5.5", ["APPROVED", "4", "120", "5.5.5"], ("APPROVED", "0%", "Live"), ("APPROVED", "5.5.5", "Recent")),
    ("field,verdict", ["field", "verdict"], None, None),
    ("1,2,3,4,RISK,6,7,8,9", None, None, None),  # too many cells
    ('"REJECTED, final",42,9.5', ["REJECTED, final", "42", "9.5"],
     ("REJECTED, FINAL", "42", "Live"), ("REJECTED, final", "9.5", "Recent")),
    ("no decision yet,50%", ["no decision yet", "50%"], None, None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history"))
    rows = [(k, "a.csv", k + 1, line) for k, (line, *_) in enumerate(CASES)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(f"{path}/audit_lines.parquet")
    return path


def expected(place):
    return {k: case[place] for k, case in enumerate(CASES) if case[place] is not None}


def test_cells(spark, folder):
    found = {r.line_id: [r[f"c{k}"] for k in range(1, 8)] for r in M.read_ragged_history_job(spark, folder).collect()}
    assert found == {k: cells + [None] * (7 - len(cells)) for k, cells in expected(1).items()}


def test_audit_entries(spark, folder):
    found = M.parse_audit_lines_job(spark, folder).collect()
    assert {r.line_id: (r.verdict, r.confidence, r.time) for r in found} == expected(2)


def test_feedback_entries(spark, folder):
    found = M.parse_feedback_lines_job(spark, folder).collect()
    assert {r.line_id: (r.verdict, r.score, r.time) for r in found} == expected(3)


def test_latest_grade_reads_the_newest_entry(spark, folder):
    assert M.latest_grade_job(spark, folder).first().line_id == 5


def test_latest_audit_entries_are_newest_first(spark, folder):
    found = M.latest_audit_entries_job(spark, folder).collect()
    assert [(r["rank"], r.line_id) for r in found] == [(1, 5), (2, 2), (3, 1), (4, 0)]
