"""Parquet lake layers, landed CSV and text files, and the landing listing."""

from __future__ import annotations

import re
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldcredit.sources.files import listed

# Largest number of image rows per bronze file.
IMAGE_ROWS_PER_FILE = 250


def read_table(spark: SparkSession, uri: str, missing_ok: bool = False,
               schema=None) -> DataFrame:
    """Parquet scan of a local path or object-store URI.

    With ``missing_ok`` a missing table reads as an empty table of ``schema``.
    """
    try:
        return spark.read.parquet(uri)
    except AnalysisException:
        if missing_ok and schema is not None:
            return spark.createDataFrame([], schema)
        raise


def write_layer(df: DataFrame, uri: str) -> None:
    """Replace a layer table with the rows of ``df``."""
    df.write.mode("overwrite").parquet(uri)


def write_batched(df: DataFrame, uri: str, rows: int = IMAGE_ROWS_PER_FILE) -> None:
    """Replace a table, writing at most ``rows`` rows per file."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows).parquet(uri)


def read_landing_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """List a landing folder as (path, modification_time, length, content).

    ``path`` starts at the landing folder's own name ('landing/images/...'),
    so ids derived from file names do not depend on where it is mounted.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    name = root.rstrip("/").rsplit("/", 1)[-1]
    rel = F.concat(F.lit(name + "/"), F.regexp_extract("path", r".*?/" + re.escape(name) + r"/(.*)$", 1))
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def read_landed_csv(spark: SparkSession, uri: str) -> DataFrame:
    """A CSV file with a header row and inferred types.

    Cells keep commas, doubled quotes, backslashes, line breaks and outer spaces. A file with line breaks
    in cells can't be split, so each file is one task's work, which reads it as a stream.
    """
    return (spark.read.option("header", "true").option("inferSchema", "true").option("multiLine", "true")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(uri))


def ingest_csv_folder(spark: SparkSession, src: str, dst: str) -> dict[str, str]:
    """Replace a table ``dst/<name>`` for each file ``<name>.csv`` directly in ``src``; returns their places by name."""
    written = {}
    for address, _ in listed(src, ".csv"):
        name = address.rsplit("/", 1)[1].removesuffix(".csv")
        written[name] = f"{dst.rstrip('/')}/{name}"
        write_layer(read_landed_csv(spark, address), written[name])
    return written


def text_notes(files: DataFrame) -> DataFrame:
    """The '.txt' files of a landing listing as (name, content), content unchanged."""
    return files.where(F.col("path").endswith(".txt")).select(
        F.substring_index("path", "/", -1).alias("name"), "content")


def ingest_text_files(spark: SparkSession, src: str) -> DataFrame:
    """Every '*.txt' file under ``src`` as (name, content), content unchanged."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.txt").load(src))
    return files.select(F.substring_index("path", "/", -1).alias("name"), "content")
