"""Row-level flags, categories and numeric helpers as native expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_int(x: Column) -> Column:
    """Toward zero, as an integer (null stays null)."""
    return F.when(x.isNotNull(), x.cast("double").cast("long").cast("int"))


def positive_sum_flag(*cols: Column) -> Column:
    """1 when the sum of the columns is positive, else 0."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return F.when(total > 0, F.lit(1)).otherwise(F.lit(0))


def presence_flag(x: Column, present: str = "Yes", absent: str = "No") -> Column:
    """Label present values (any text, even empty) and missing ones."""
    return F.when(x.isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def threshold_category(value: Column, fallback: Column, limit: float = 16, below: str = "child") -> Column:
    """``below`` when value < limit, the fallback otherwise; null when value is null."""
    return F.when(value.isNull(), F.lit(None).cast("string")).when(value < limit, F.lit(below)).otherwise(fallback)


def hash_uniform(seed: int | str, *keys: Column) -> Column:
    """A reproducible uniform number in [0, 1) per key and seed.

    The first 8 hex digits of md5("seed:key") read as an unsigned 32-bit
    integer, divided by 2^32.  It depends only on the key, never on the
    partitioning, so reruns and retries draw the same value.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same draw as :func:`hash_uniform`, written for DuckDB."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::UBIGINT"
            f"::DOUBLE / 4294967296.0)")


def poisson_draw(u: Column, mean: float, max_count: int = 16) -> Column:
    """Turn a uniform number in [0, 1) into a Poisson(``mean``) count by its inverse distribution function.

    With one hash draw per (row, replicate) this gives bootstrap weights that a
    distributed job can compute anywhere, in any order, with the same result.
    """
    total, p, count = 0.0, math.exp(-mean), F.lit(0)
    for k in range(max_count):
        total += p
        count = count + F.when(u >= F.lit(total), 1).otherwise(0)
        p *= mean / (k + 1)
    return count


def composite_key(*cols: Column, sep: str = "_") -> Column:
    """Values joined by ``sep`` as one text key, for display and output files.

    ``concat_ws`` skips nulls, so two different tuples can give the same text;
    joins and groupings use the columns themselves.
    """
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
