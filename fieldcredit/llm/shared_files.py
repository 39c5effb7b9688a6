"""Files that tasks write to and read from the shared work folder.

Each attempt of a task writes under names of its own and reports them as rows. Only the
rows of attempts that Spark commits reach the table of files, so a lost executor or a
repeated task leaves at most files that nobody reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run under the cluster's shared work folder, ready for files."""
    folder = run_folder(spark, name)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return folder


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file of a name that no other task uses, and its full address."""
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(name)
    return name, store.open_output_stream(path, compression=None)


def opened(name: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(name)
    return store.open_input_file(path)


def removed(name: str) -> None:
    """Delete a file that the caller made with ``create``."""
    store, path = fs.FileSystem.from_uri(name)
    store.delete_file(path)


def kept(table: DataFrame, folder: str) -> DataFrame:
    """``table`` written once as Parquet and read again, so that later steps never recompute it."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def one_file_each(files: DataFrame, most: int = 20_000) -> DataFrame:
    """The table of files dealt out so that tasks have about one file each, more beyond ``most`` files."""
    return files.repartition(min(max(1, files.count()), most))


def record_batches(rows: Iterator[dict], schema: pa.Schema, limit: int = 1000, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``limit``, fewer where their ``payload`` fields pass ``size`` bytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row.get("payload") or b"")
        if len(held) >= limit or weight >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
