"""Distributed decode of landed NumPy ``.npy`` files.

Each landed file is one row of a ``binaryFile``-shaped listing
(``path``, ``modification_time``, ``length``, ``content``).  Decoding runs on
the executors with ``mapInArrow``: every Arrow batch of file rows becomes a
batch of decoded rows, so no file ever passes through the Spark driver.
"""

from __future__ import annotations

import io
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

try:
    from pyspark import cloudpickle

    # Ship the decoder to executors by value, so workers need not have this
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:
    pass

#: Decoded values (8 bytes each) that a task gathers before it passes them on.
BATCH_VALUES = 1_000_000

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("data", T.ArrayType(T.DoubleType())),
    T.StructField("n_values", T.LongType()),
    T.StructField("nan_values", T.LongType()),
    T.StructField("pixel_mean", T.DoubleType()),
])

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("status", pa.string()),
    ("dtype", pa.string()),
    ("shape", pa.list_(pa.int32())),
    ("data", pa.list_(pa.float64())),
    ("n_values", pa.int64()),
    ("nan_values", pa.int64()),
    ("pixel_mean", pa.float64()),
])


def decode_npy(content: bytes | None):
    """Return (dtype name, shape, flat float64 values) or None when undecodable.

    Only numeric arrays (integer, unsigned or float) count as decoded; pickled
    objects are never loaded.
    """
    if not content:
        return None
    try:
        arr = np.load(io.BytesIO(content), allow_pickle=False)
    except Exception:
        return None
    if not isinstance(arr, np.ndarray) or arr.dtype.kind not in "iuf":
        return None
    flat = np.ascontiguousarray(arr).ravel(order="C").astype(np.float64)
    return arr.dtype.name, [int(d) for d in arr.shape], flat


def mean_pixel(flat: np.ndarray) -> float | None:
    """Mean of all values, added up in order; None if one is NaN, 0 if there are none."""
    if not flat.size:
        return 0.0
    total = float(np.cumsum(flat)[-1])
    return None if np.isnan(total) and np.isnan(flat).any() else total / flat.size


def _described(path: str, length: int | None, content: pa.Scalar) -> tuple[dict, np.ndarray | None]:
    """What is told of one file, and its values if it can be decoded."""
    if not path.endswith(".npy"):
        return {"path": path, "status": "skipped"}, None
    decoded = decode_npy(content.as_py())
    if decoded is None:
        return {"path": path, "status": "corrupt" if length else "empty"}, None
    dtype, shape, flat = decoded
    return {"path": path, "status": "ok", "dtype": dtype, "shape": shape, "n_values": int(flat.size),
            "nan_values": int(np.isnan(flat).sum()), "pixel_mean": mean_pixel(flat)}, flat


def _value_lists(values: list[np.ndarray | None]) -> pa.ListArray:
    """One list per file, NaN as null; a file without values has no list."""
    offsets = np.cumsum([0, *(0 if v is None else v.size for v in values)])
    flat = np.concatenate([np.empty(0), *(v for v in values if v is not None)])
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(flat, type=pa.float64(), mask=np.isnan(flat)),
                                    mask=pa.array([v is None for v in values], type=pa.bool_()))


def _decode_batches(batches, pixels: bool = True):
    """Decoded rows, passed on as soon as they hold BATCH_VALUES values; without ``pixels`` no file's values are kept."""
    schema = pa.schema([f for f in _ARROW_SCHEMA if pixels or f.name != "data"])
    for rb in batches:
        rows, values, held = [], [], 0
        files = zip(*(rb.column(rb.schema.get_field_index(name)) for name in ("path", "length", "content")))
        for i, (path, length, content) in enumerate(files, 1):
            row, flat = _described(path.as_py(), length.as_py(), content)
            rows.append(row)
            if pixels:
                values.append(flat)
                held += 0 if flat is None else flat.size
            if i == rb.num_rows or held >= BATCH_VALUES:
                yield pa.RecordBatch.from_arrays(
                    [_value_lists(values) if f.name == "data" else pa.array([r.get(f.name) for r in rows], type=f.type)
                     for f in schema], schema=schema)
                rows, values, held = [], [], 0


def _describe_batches(batches):
    return _decode_batches(batches, pixels=False)


def file_name(path: str | Column = "path") -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def image_id(path: str | Column = "path") -> Column:
    """File name up to its first '.', so 'X.v2.npy' gives 'X'."""
    return F.substring_index(file_name(path), ".", 1)


def file_kind(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.endswith(".npy"), F.lit("image"))
            .when(p.endswith(".txt"), F.lit("note"))
            .otherwise(F.lit("other")))


def decode_files(files: DataFrame, pixels: bool = True) -> DataFrame:
    """Decode every '.npy' row of a landed-file listing; other rows are 'skipped'.

    Returns path, status ('ok', 'empty', 'corrupt' or 'skipped'), dtype,
    shape, data (row-major doubles, NaN as null), n_values, nan_values and pixel_mean.
    Only the three columns the decoder needs are shipped to Python, and without
    ``pixels`` no ``data`` comes back.
    """
    content = files.select("path", "length", "content")
    if pixels:
        return content.mapInArrow(_decode_batches, DECODED_SCHEMA)
    return content.mapInArrow(_describe_batches, T.StructType([f for f in DECODED_SCHEMA if f.name != "data"]))


def decode_images(files: DataFrame, pixels: bool = True) -> DataFrame:
    """decode_files restricted to '.npy' paths; the filter runs before the decode."""
    return decode_files(files.where(F.col("path").endswith(".npy")), pixels)


def image_table(files: DataFrame) -> DataFrame:
    """Bronze image rows: path, image_id, data, shape of every decodable file."""
    decoded = decode_images(files).where(F.col("status") == "ok")
    return decoded.select("path", image_id("path").alias("image_id"), "data", "shape")


def quality_report(files: DataFrame) -> DataFrame:
    """Decode status of every landed file; non-images are 'skipped'."""
    decoded = decode_files(files, pixels=False)
    return decoded.select("path", file_kind("path").alias("kind"), "status", "dtype",
                          "n_values", "nan_values")
