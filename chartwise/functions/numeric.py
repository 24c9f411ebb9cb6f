"""Numeric column expressions and normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwise.functions.text import col_of


def round_half_up(c, places: int) -> Column:
    """Round half away from zero: ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``.

    Spark's ``round`` and DuckDB's disagree on binary halves; this formula gives the
    same digits everywhere.
    """
    x = col_of(c).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(num, den) -> Column:
    """``num / den`` as double, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def minmax_normalize(df: DataFrame, value: str, out: str, by: list[str] | None = None,
                     over: Column | None = None) -> DataFrame:
    """Add ``out = (v - min) / (max - min)`` with bounds per ``by`` group.

    ``over`` optionally restricts which rows define the bounds (others still get a
    value computed from those bounds).  When the spread is 0 (or no row defines the
    bounds) every value is 0.  Bounds come from one partial aggregation, joined back
    on the group key: there is no unpartitioned window.
    """
    by = list(by or [])
    source = df if over is None else df.where(over)
    bounds = source.groupBy(*by).agg(F.min(value).alias("_mm_lo"), F.max(value).alias("_mm_hi"))
    joined = df.join(F.broadcast(bounds), by, "left") if by else df.join(F.broadcast(bounds), how="left")
    spread = F.col("_mm_hi") - F.col("_mm_lo")
    norm = F.when(spread.isNull() | (spread == 0), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("_mm_lo")).cast("double") / spread.cast("double"))
    return joined.withColumn(out, norm).drop("_mm_lo", "_mm_hi")
