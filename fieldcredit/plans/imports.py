"""Old history files brought into the prediction log as typed rows."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcredit import FEATURES
from fieldcredit.plans.model_jobs import prediction_log
from fieldcredit.session import run_folder
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.logs import append_predictions, cell_columns, read_ragged

LOG_COLUMNS = (*FEATURES, "target_label", "confidence", "timestamp")
VERDICTS = "ELIGIBLE|STANDARD|APPROVED|RISK|REJECTED"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def typed_history(lines: DataFrame) -> DataFrame:
    """(line_id, origin, problem, log columns) of every line; a line with a problem has no values.

    A problem is 'header', 'cells' (not exactly seven), 'features' (a measure that is neither missing nor
    a plain decimal), 'verdict' (no known one) or 'time' (not a valid UTC time). ``origin`` tells a line
    apart from all others, equal ones included.
    """
    origin = F.sha2(F.to_json(F.struct("line_id", "file_name", "line_no", "line")), 256)
    cells = [F.trim(c) for c in cell_columns()]
    rows = read_ragged(lines.withColumn("origin", origin), carry=["origin"], keep_long=True).select(
        "line_id", "origin", *(c.alias(name) for c, name in zip(cells, LOG_COLUMNS)))
    text = {name: F.col(name) for name in LOG_COLUMNS}
    missing = lambda c: (c == "") | (F.lower(c) == "nan")
    time = F.try_to_timestamp(F.concat(F.when(text["timestamp"].rlike(TIME), text["timestamp"]), F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    header = F.lit(True)
    readable = F.lit(True)
    for name in LOG_COLUMNS:
        header = header & (text[name] == name)
    for name in FEATURES:
        readable = readable & (missing(text[name]) | text[name].rlike(PLAIN_DECIMAL))
    problem = (F.when(header, "header").when(text["timestamp"].isNull(), "cells").when(~readable, "features")
               .when(~F.upper("target_label").rlike(VERDICTS), "verdict").when(time.isNull(), "time"))
    values = {name: F.when(~missing(text[name]), text[name]).try_cast("double") for name in FEATURES} | {
        "target_label": text["target_label"], "confidence": text["confidence"], "timestamp": time}
    judged = rows.withColumn("problem", problem)
    return judged.select("line_id", "origin", "problem", *(F.when(F.col("problem").isNull(), v).alias(k) for k, v in values.items()))


def append_new(rows: DataFrame, path: str) -> None:
    """Append the rows whose ``origin`` isn't yet in the log at ``path``, as one batch; all others stay as they are."""
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place, recursive=True)
    there = rows.sparkSession.read.schema("origin string, batch string").parquet(path).where("batch like 'history-%' and origin is not null")
    append_predictions(rows.join(there.select("origin"), "origin", "left_anti"), path, f"history-{uuid.uuid4().hex}")


def import_history(lines: DataFrame, log: str, quarantine: str) -> DataFrame:
    """Append every readable line to ``log`` and the others, except headers, to ``quarantine``; returns all lines, judged.

    Running it again, also after a failure, adds only lines that are missing. Run one import at a time.
    """
    spark = lines.sparkSession
    work = run_folder(spark, "history") + "/typed"
    typed_history(lines).write.parquet(work)
    typed = spark.read.parquet(work)
    good = typed.where("problem is null").drop("problem", "line_id")
    append_new(good.withColumns({"field_id": F.lit(None).cast("string"), "env": F.lit("history")}), log)
    bad = typed.where("problem <> 'header'").select("origin", "line_id", "problem")
    append_new(bad.join(lines.select("line_id", "file_name", "line_no", "line"), "line_id"), quarantine)
    return typed.drop("origin")


def import_history_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Import the old history lines into the shared prediction log; unreadable ones go to ``history_quarantine`` beside it."""
    log = prediction_log(spark)
    return import_history(Landed(spark, folder).audit_lines, log, f"{log.rsplit('/', 1)[0]}/history_quarantine")
