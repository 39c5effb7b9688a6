"""Stored image files read one by one, so that a broken one costs only its own rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from fieldcredit.sources import files

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(files)

IMAGE_MEANS = "shard string, image_id string, pixel_mean double, problem string"
_means = pa.schema([(x.split()[0], pa.float64() if x.endswith("double") else pa.string()) for x in IMAGE_MEANS.split(", ")])
FILES_PER_TASK = 8


def pixel_means(arrays: pa.ListArray) -> list[float | None]:
    """Mean of each array, added up in order; null if an element is null or NaN, 0 for an empty or null array."""
    means = []
    for pixels in arrays:
        values = pixels.values
        if values is None or not len(values):
            means.append(0.0)
        elif values.null_count:
            means.append(None)
        else:
            total = float(np.cumsum(values.to_numpy(zero_copy_only=False).astype(np.float64))[-1])
            means.append(total / len(values) if total == total else None)
    return means


def read_shard(address: str, rows: int = 256) -> Iterator[tuple[list, list]]:
    """(image ids, pixel means) of one stored file, some rows at a time. Names match in any case.

    Without a ``data`` column all means are null; without ``image_id`` the file is unreadable.
    """
    with files.opened(address) as source:
        shard = pq.ParquetFile(source)
        names = {name.lower(): name for name in shard.schema_arrow.names}
        if "image_id" not in names:
            raise ValueError("no column image_id")
        wanted = [names[x] for x in ("image_id", "data") if x in names]
        for batch in shard.iter_batches(rows, columns=wanted):
            ids = batch.column(names["image_id"]).to_pylist()
            yield ids, pixel_means(batch.column(names["data"])) if "data" in names else [None] * len(ids)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for address in (x for b in batches for x in b.column(0).to_pylist()):
        try:
            ids, means = [], []
            for some_ids, some_means in read_shard(address):  # a file counts only once it is read to its end
                ids += some_ids
                means += some_means
            problem = [None] * len(ids)
        except (pa.ArrowException, OSError, ValueError) as error:
            ids, means, problem = [None], [None], [str(error).splitlines()[0] if str(error) else type(error).__name__]
        yield pa.record_batch([pa.array([address] * len(ids)), pa.array(ids, pa.string()), pa.array(means, pa.float64()),
                               pa.array(problem, pa.string())], schema=_means)


def shard_means(spark: SparkSession, folder: str, ending: str = ".parquet") -> DataFrame:
    """(shard, image_id, pixel_mean, problem) of all images in the files under ``folder``.

    A file that can't be read to its end gives one row with its ``problem`` and no images, and never
    stops the others. Only ids and means leave the reader, and it holds no more than those of one file.
    """
    found = listed_shards(spark, folder, ending)
    return found.select("shard").mapInArrow(_read, IMAGE_MEANS)


def listed_shards(spark: SparkSession, folder: str, ending: str) -> DataFrame:
    """The addresses under ``folder``, dealt to tasks of a few files each."""
    found = files.listed(folder, ending, nested=True)
    table = spark.createDataFrame([(address, size) for address, size in found], "shard string, bytes long")
    return table.repartition(max(1, -(-len(found) // FILES_PER_TASK)))
