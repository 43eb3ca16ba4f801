"""Imputation of missing values: constants, the mode, the exact median, seeded random ranges."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.scalars import hash_uniform
from tablelearn.operators.profile import exact_quantiles


def most_frequent_value(df: DataFrame, col: str):
    """The most frequent non-null value (ties to the smallest); None when all are null.

    Counts are a grouped aggregate; only the winning value reaches the driver.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(1).collect()
    return top[0][col] if top else None


def median_value(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values (mean of the two middle values for an even count)."""
    return exact_quantiles(df, [col], [0.5])[col][0.5]


def fill_value(col: Column, value) -> Column:
    """``coalesce(col, value)``; a None value leaves nulls in place."""
    return col if value is None else F.coalesce(col, F.lit(value))


def random_range_bounds(df: DataFrame, col: str, width: float = 3.0) -> tuple[int, int] | None:
    """trunc(mean - width x sd), trunc(mean + width x sd) of the known values (sample sd)."""
    row = df.agg(F.avg(F.col(col).cast("double")).alias("m"), F.stddev_samp(F.col(col).cast("double")).alias("s"),
                 F.count(col).alias("n")).first()
    if not row["n"]:
        return None
    s = row["s"] if row["s"] is not None and not math.isnan(row["s"]) else 0.0
    return int(math.trunc(row["m"] - width * s)), int(math.trunc(row["m"] + width * s))


def random_integer_fill(col: Column, key: Column, bounds: tuple[int, int] | None, seed: int = 0) -> Column:
    """Nulls get an integer drawn uniformly from [lo, hi) (lo when the range is empty), per key."""
    if bounds is None:
        return col
    lo, hi = bounds
    if hi <= lo:
        draw = F.lit(lo).cast("double")
    else:
        draw = (F.lit(lo) + F.floor(hash_uniform(seed, key) * F.lit(hi - lo))).cast("double")
    return F.coalesce(col.cast("double"), draw)
