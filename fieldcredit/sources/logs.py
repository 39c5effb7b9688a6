"""Prediction history: ragged raw lines, the typed log, appends and CSV snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcredit.functions.rules import clean_status, fixed, parse_confidence

# Cells of one raw history line.
HISTORY_WIDTH = 7

# CSV reading of one history line: quoted cells keep their commas, doubled
# quotes inside them stand for one quote, and no text counts as null.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "maxCharsPerColumn": "-1", "unescapedQuoteHandling": "STOP_AT_DELIMITER"}

# Marker cell appended to every line; its position gives the line's cell count.
_END = "\u0001"


def read_ragged(lines: DataFrame, width: int = HISTORY_WIDTH, line: str = "line",
                key: str = "line_id", carry: Sequence[str] = (), keep_long: bool = False) -> DataFrame:
    """Rows of ``width`` text cells: longer lines are skipped, shorter ones padded with nulls.

    With ``keep_long``, longer lines stay as rows of nulls.

    ``carry`` names further columns of ``lines`` to keep beside the key.

    Lines are parsed by Spark's CSV reader (linear time, no regular
    expressions).  A marker cell appended to each line tells real empty cells
    from padding.  Cells stay untrimmed text; an empty line is one empty cell.
    Kept rows come out of a generator rather than a filter, so the optimizer
    cannot copy the CSV parse into the filter condition.
    """
    n = width + 2
    schema = ", ".join(f"_t{i} string" for i in range(1, n + 1))
    own = [key, *carry]
    parsed = lines.select(*own, F.from_csv(F.concat(F.col(line), F.lit("," + _END)), F.lit(schema),
                                          CSV_OPTIONS).alias("_p"))
    toks = [F.col(f"_p._t{i}") for i in range(1, n + 1)]
    marker_at = F.array_position(F.array(*toks), _END)
    # An unclosed quote swallows the marker into the last real cell.
    holder = F.array_position(F.array(*[F.coalesce(t.endswith("," + _END), F.lit(False)) for t in toks]),
                              True)
    counted = parsed.select(*own, "_p", F.when(marker_at > 0, marker_at - 1).otherwise(holder).alias("_n"))
    cells = []
    for i in range(1, width + 1):
        tok = F.col(f"_p._t{i}")
        real = F.when(tok.endswith("," + _END), F.expr(f"substring(_p._t{i}, 1, length(_p._t{i}) - 2)")) \
            .otherwise(F.coalesce(tok, F.lit("")))
        cells.append(F.when(F.lit(i) <= F.col("_n"), real).alias(f"c{i}"))
    row = F.struct(*cells)
    keep = (F.col("_n") >= 1) & (F.col("_n") <= width)
    row_type = f"array<struct<{', '.join(f'c{i}:string' for i in range(1, width + 1))}>>"
    skipped = F.array(F.lit(None)) if keep_long else F.array()
    kept = counted.select(*own, F.explode(F.when(keep, F.array(row)).otherwise(skipped.cast(row_type)))
                          .alias("_r"))
    return kept.select(*own, *[F.col(f"_r.c{i}").alias(f"c{i}") for i in range(1, width + 1)])


def cell_columns(width: int = HISTORY_WIDTH) -> list[Column]:
    """The cell columns c1 .. c<width> of read_ragged, in order."""
    return [F.col(f"c{i + 1}") for i in range(width)]


def read_ragged_text(spark, path: str, width: int = HISTORY_WIDTH) -> DataFrame:
    """Headerless history files read as text, then split as read_ragged does."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    return read_ragged(lines, width)


def clean_log(log: DataFrame) -> DataFrame:
    """Verdict label and confidence of the typed log on one scale.

    confidence_pct rescales confidence_value by 100 when the largest value in
    the whole log is at most 1 (a one-row aggregate, broadcast).
    """
    base = log.withColumns({
        "verdict": clean_status("target_label"),
        "confidence_value": parse_confidence("confidence"),
    })
    top = base.agg(F.max("confidence_value").alias("_max_conf"))
    return base.crossJoin(F.broadcast(top)).withColumn(
        "confidence_pct",
        F.when(F.col("_max_conf") <= 1, F.col("confidence_value") * 100).otherwise(F.col("confidence_value")),
    ).drop("_max_conf")


def rescale_confidence(df: DataFrame, col: str = "confidence", out: str = "confidence_pct") -> DataFrame:
    """Cast to a number and multiply the whole column by 100 if its maximum is <= 1."""
    base = df.withColumn(out, parse_confidence(F.col(col).cast("string")))
    top = base.agg(F.max(out).alias("_max_conf"))
    return base.crossJoin(F.broadcast(top)).withColumn(
        out, F.when(F.col("_max_conf") <= 1, F.col(out) * 100).otherwise(F.col(out))).drop("_max_conf")


def prediction_rows(scored: DataFrame, env: str = "production") -> DataFrame:
    """Log rows of scored requests: inputs, verdict, confidence text and scoring time."""
    return scored.select(
        "field_id", "final_precipitation", "ph_level", "nitrogen_content", "organic_matter",
        F.col("predicted_label").alias("target_label"),
        F.concat(fixed(F.col("confidence_score") * 100, 2), F.lit("%")).alias("confidence"),
        F.current_timestamp().alias("timestamp"),
        F.lit(env).alias("env"),
    )


def append_predictions(rows: DataFrame, path: str, batch: str) -> str:
    """Append log rows as one batch of the log at ``path``; returns where the batch lies.

    Other batches are never rewritten. The same batch written again, as after a restart, replaces itself.
    """
    place = f"{path}/batch={batch}"
    rows.write.mode("overwrite").parquet(place)
    return place


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV snapshot, replacing an earlier one."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    return spark.read.option("header", "true").schema(schema).csv(path)
