"""Scoring arithmetic on columns: means, ratios, the credit score and bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan-status cut points: above 80 premium, above 50 standard, else high risk.
PREMIUM_CUT = 80.0
STANDARD_CUT = 50.0

# Credit-score weights of the yield, precipitation and pH ratios.
SCORE_WEIGHTS = (40.0, 30.0, 30.0)

# Weights of historical and recent precipitation in the blend.
PRECIP_WEIGHTS = (0.7, 0.3)

# Right-closed pH bins (0, 5], (5, 6], (6, 7], (7, 8], (8, 14].
PH_EDGES = (0.0, 5.0, 6.0, 7.0, 8.0, 14.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that aggregates skip it and comparisons stay false."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def array_mean(c: str | Column) -> Column:
    """Mean of every element of a (possibly nested) numeric array.

    A null element makes the mean null, an empty array gives 0 and a null
    array gives 0, as for an image whose pixels were never loaded.
    """
    arr = _col(c)
    total = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    n = F.size(arr)
    return F.when(arr.isNull() | (n == 0), F.lit(0.0)).otherwise(total / n)


def array_mean_strict(c: str | Column) -> Column:
    """As array_mean, but a null array gives null."""
    arr = _col(c)
    total = F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    n = F.size(arr)
    return F.when(arr.isNull(), F.lit(None).cast("double")).when(n == 0, F.lit(0.0)).otherwise(total / n)


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean across columns, skipping nulls; null when every value is null."""
    values = F.array_compact(F.array(*[_col(c).cast("double") for c in cols]))
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values).cast("double"))


def blend_precipitation(hist: str | Column, recent: str | Column,
                        weights: tuple[float, float] = PRECIP_WEIGHTS) -> Column:
    """Historical mean times 0.7 plus the recent climate mean times 0.3."""
    return _col(hist) * F.lit(weights[0]) + _col(recent) * F.lit(weights[1])


def ratio(c: str | Column, ceiling: str | Column) -> Column:
    """x / max(x); null where the ceiling is zero or null."""
    return F.try_divide(_col(c), _col(ceiling))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the binary value half to even, as NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def credit_score(yield_ratio: str | Column, precip_ratio: str | Column, ph_ratio: str | Column,
                 weights: tuple[float, float, float] = SCORE_WEIGHTS) -> Column:
    """Weighted sum of the three ratios, in this order, rounded to 2 decimals."""
    raw = (_col(yield_ratio) * F.lit(weights[0])
           + _col(precip_ratio) * F.lit(weights[1])
           + _col(ph_ratio) * F.lit(weights[2]))
    return round_half_even(raw, 2)


def loan_status(score: str | Column, cuts: tuple[float, float] = (PREMIUM_CUT, STANDARD_CUT)) -> Column:
    """> 80 premium, > 50 standard; anything else, missing included, high risk."""
    s = _col(score)
    return (F.when(s > F.lit(cuts[0]), F.lit("PREMIUM_ELIGIBLE"))
            .when(s > F.lit(cuts[1]), F.lit("STANDARD_ELIGIBLE"))
            .otherwise(F.lit("HIGH_RISK")))


def rain_efficiency(avg_yield: str | Column = "avg_yield",
                    precipitation: str | Column = "final_precipitation") -> Column:
    """Yield per unit of rain: avg_yield / (final_precipitation + 1)."""
    return F.try_divide(_col(avg_yield), _col(precipitation) + F.lit(1.0))


def soil_fertility_idx(nitrogen: str | Column = "nitrogen_content",
                       organic: str | Column = "organic_matter") -> Column:
    return _col(nitrogen) * _col(organic)


def ph_deviation(ph: str | Column = "ph_level", ideal: float = 5.5) -> Column:
    return F.abs(_col(ph) - F.lit(ideal))


def bin_labels(edges: Sequence[float] = PH_EDGES) -> list[str]:
    """Interval labels in the form '(0, 5]'."""
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)
    return [f"({fmt(lo)}, {fmt(hi)}]" for lo, hi in zip(edges[:-1], edges[1:])]


def cut(c: str | Column, edges: Sequence[float] = PH_EDGES) -> Column:
    """1-based index of the right-closed bin holding the value; null outside."""
    x = _col(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = (x > F.lit(float(lo))) & (x <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
