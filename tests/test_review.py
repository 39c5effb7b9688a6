"""Verdict periods, repayments and imported history on made-up rows."""

import random
from datetime import datetime, timedelta

from fieldcredit.operators.periods import periods
from fieldcredit.plans import imports, review_jobs
from fieldcredit.session import run_folder


def test_periods_match_a_plain_walk(spark):
    random_ = random.Random(3)
    start = datetime(2024, 5, 1)
    rows = [(random_.choice("aab"), start + timedelta(hours=random_.choice([1, 5, 30]) * random_.randint(0, 60)), random_.choice("xxxy"))
            for _ in range(400)] + [(None, start, "x"), ("a", None, "x"), ("a", start, None)]
    expected = []
    for key in "ab":
        seen = {}
        for k, time, value in rows:
            if k == key and time and value:
                seen[time] = min(value, seen.get(time, value))
        found = []
        for time in sorted(seen):
            if found and found[-1][1] == seen[time]:
                found[-1][4] += 1
            else:
                if found:
                    found[-1][3] = time
                found.append([key, seen[time], time, None, 1])
        expected += found
    table = spark.createDataFrame([*rows, *rows[:50]], "k string, t timestamp, v string")
    got = sorted((list(r) for r in periods(table, "k", "t", "v").collect()), key=lambda r: (r[0], r[2]))
    assert got == expected and len(got) > 30
    assert periods(table.limit(0), "k", "t", "v").count() == 0


def test_loans_are_judged_by_the_last_verdict_before_payout(spark):
    day = lambda n: datetime(2024, 1, n)
    outcomes = spark.createDataFrame([(1, day(5), "DEFAULTED "), (1, day(5), "DEFAULTED "), (2, day(5), "repaid"), (3, day(5), None), (4, day(1), "repaid")],
                                     "request_id long, funded_at timestamp, outcome string")
    log = spark.createDataFrame([(1, "high_risk", "80%", day(2)), (1, "STANDARD_ELIGIBLE", "90%", day(6)), (2, "HIGH_RISK", "70%", day(2)),
                                 (2, "APPROVED", "60%", day(3)), (2, "REJECTED", "nan", day(4)), (4, "APPROVED", "60%", day(3))],
                                "request_id long, target_label string, confidence string, timestamp timestamp")
    found = {r.threshold: tuple(r)[1:] for r in review_jobs.judge_by_repayments(outcomes, log).collect()}
    assert found == {0.8: (1, 0, 0, 1, 1.0, 1.0, 1.0), 0.4: (1, 1, 0, 0, 0.5, 1.0, 0.5), None: (1, 0, 0, 1, 1.0, 1.0, 1.0)}
    nothing = review_jobs.judge_by_repayments(outcomes.limit(0), log).collect()
    assert [tuple(r) for r in nothing] == [(None, 0, 0, 0, 0, None, None, None)]


def test_history_lines_are_imported_once(spark):
    good = "3.5,6.1, nan ,-2,Approved ,87%,2024-02-29 10:00:00"
    lines = [  # made-up history lines, some deliberately broken
        (good, None), (good, None), ("final_precipitation,ph_level,nitrogen_content,organic_matter,target_label,confidence,timestamp", "header"),
        ("1,2,3", "cells"), ("", "cells"), (good + ",9,9,9", "cells"), (good + ",9", "cells"), ("1e3,6,1,2,RISK,1,2024-01-01 00:00:00", "features"),
        (".5,6,1,2,RISK,1,2024-01-01 00:00:00", "features"), ("1,6,1,2,maybe,1,2024-01-01 00:00:00", "verdict"),
        ("1,6,1,2,RISK,1,2023-02-29 00:00:00", "time"), ("1,6,1,2,RISK,1,10:00", "time"), ('1,6,,2,"HIGH, RISK",,2024-01-01 00:00:00', None)]
    table = spark.createDataFrame([(k, "old.csv", k, line) for k, (line, _) in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    root = run_folder(spark, "import-test")
    for part in (table.where("line_id < 6"), table, table):
        found = {r.line_id: r for r in imports.import_history(part, f"{root}/log", f"{root}/aside").collect()}
    assert {k: r.problem for k, r in found.items()} == {k: problem for k, (_, problem) in enumerate(lines)}
    assert tuple(found[0])[2:] == (3.5, 6.1, None, -2.0, "Approved", "87%", datetime(2024, 2, 29, 10))
    assert tuple(found[7])[2:] == (None,) * 7
    assert sorted(r.target_label for r in spark.read.parquet(f"{root}/log").collect()) == ["Approved", "Approved", "HIGH, RISK"]
    assert sorted(r.line_id for r in spark.read.parquet(f"{root}/aside").collect()) == [3, 4, 5, 6, 7, 8, 9, 10, 11]
