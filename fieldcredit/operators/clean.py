"""Projections, filters and cleaning of field tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldcredit.functions.scoring import nan_to_null
from fieldcredit.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
                 T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def normalize_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case every column name, then apply ``renames`` to the lower-cased names."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    if renames:
        lowered = lowered.withColumnsRenamed({k: v for k, v in renames.items() if k in lowered.columns})
    return lowered


def nan_as_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating columns (all of them by default)."""
    cols = floating_columns(df) if cols is None else list(cols)
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df


def select_columns(df: DataFrame, names: Sequence[str] | None = None, contains: str | None = None,
                   exclude: Sequence[str] | None = None) -> DataFrame:
    """Pick columns by list, by substring of the name, or everything but ``exclude``."""
    cols = list(df.columns)
    if names is not None:
        cols = list(names)
    if contains is not None:
        cols = [c for c in cols if contains in c]
    if exclude:
        cols = [c for c in cols if c not in set(exclude)]
    return df.select(*cols)


def columns_containing(df: DataFrame, text: str) -> list[str]:
    return [c for c in df.columns if text in c]


def drop_incomplete(df: DataFrame, cols: Sequence[str], count_col: str | None = "dropped") -> DataFrame:
    """Rows with every listed column present; ``count_col`` holds how many were removed.

    The count comes from one aggregate joined back as a broadcast single row.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    kept = df.where(complete)
    if count_col is None:
        return kept
    dropped = df.agg(F.count_if(~complete).alias(count_col))
    return kept.crossJoin(F.broadcast(dropped))


def fill_values(df: DataFrame, fills: DataFrame, cols: Sequence[str], suffix: str = "__fill") -> DataFrame:
    """Replace nulls in ``cols`` by the values of a one-row table ``fills``.

    ``fills`` holds one column per name in ``cols``; it is broadcast.
    """
    renamed = fills.select(*[F.col(c).alias(c + suffix) for c in cols])
    joined = df.crossJoin(F.broadcast(renamed))
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(c + suffix)) for c in cols}).drop(
        *[c + suffix for c in cols])


def mean_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the mean of each column's non-null values."""
    return df.agg(*[F.avg(c).alias(c) for c in cols])


def median_values(df: DataFrame, cols: Sequence[str], approximate: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """One row: each column's median over its non-null values.

    Exact medians interpolate between the middle values and read ``df``, a stored
    table, several times; the approximate form is a sketch whose rank error is at
    most 1/accuracy of the count.
    """
    if approximate:
        return df.agg(*[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(c) for c in cols])
    medians = exact_quantiles(df, cols, [0.5])
    return df.sparkSession.createDataFrame([[medians.get((None, c), [None])[0] for c in cols]],
                                           ", ".join(f"`{c}` double" for c in cols))


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill gaps with the column mean; an all-missing column stays missing."""
    cols = numeric_columns(df) if cols is None else list(cols)
    return fill_values(df, mean_values(df, cols), cols)


def impute_median(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """Fill gaps with the exact (or approximate) median of each column."""
    return fill_values(df, median_values(df, cols, approximate), cols)


def require_rows(df: DataFrame, what: str = "table") -> DataFrame:
    """Fail when ``df`` has no row, before anything is written."""
    if df.isEmpty():
        raise ValueError(f"The {what} is empty: the joins matched no row.")
    return df


def feature_schema(df: DataFrame, target: str, exclude: Sequence[str] = ()) -> list[tuple[int, str, str]]:
    """(position, name, kind) of every column but the target; strings are categorical."""
    out = []
    for f in df.schema.fields:
        if f.name == target or f.name in set(exclude):
            continue
        kind = "categorical" if isinstance(f.dataType, T.StringType) else "numerical"
        out.append((len(out) + 1, f.name, kind))
    return out


def map_value(features: str | Column, key: str, default: float = 0.0) -> Column:
    """Value under exactly ``key``; missing key, null map, null or NaN give ``default``."""
    m = F.col(features) if isinstance(features, str) else features
    v = F.try_element_at(m, F.lit(key))
    return F.when(v.isNull() | F.isnan(v), F.lit(default)).otherwise(v)


def align_features(df: DataFrame, names: Sequence[str], features: str = "features",
                   default: float = 0.0) -> DataFrame:
    """Order a request map into the model's feature columns; extra keys are ignored."""
    return df.withColumns({n: map_value(features, n, default) for n in names})


def missing_keys(features: str | Column, names: Sequence[str]) -> Column:
    """How many of ``names`` are absent from the map (all of them for a null map)."""
    m = F.col(features) if isinstance(features, str) else features
    present = sum((F.array_contains(F.map_keys(m), F.lit(n)).cast("int") for n in names), F.lit(0))
    return F.when(m.isNull(), F.lit(len(names))).otherwise(F.lit(len(names)) - present).cast("int")


def concat(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and padding absent columns with nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def max_normalize(df: DataFrame, cols: Sequence[str], suffix: str = "_ratio") -> DataFrame:
    """x / max(x) over the whole table for each column; null where the maximum is zero.

    The maxima come from one aggregate, broadcast as a single row.
    """
    top = df.agg(*[F.max(c).alias(f"{c}__max") for c in cols])
    joined = df.crossJoin(F.broadcast(top))
    return joined.withColumns({f"{c}{suffix}": F.try_divide(F.col(c), F.col(f"{c}__max")) for c in cols}).drop(
        *[f"{c}__max" for c in cols])
