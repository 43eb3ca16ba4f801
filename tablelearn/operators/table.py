"""Column selection by pattern and prediction scoring."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_matching(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then every column whose name contains a match of ``pattern`` (case-sensitive), in table order."""
    regex = re.compile(pattern)
    chosen = [c for c in df.columns if regex.search(c) and c not in keep]
    return df.select(*keep, *chosen)


def accuracy(predictions: DataFrame, truth: DataFrame, key: str, predicted: str, actual: str) -> DataFrame:
    """One row: rows paired on ``key`` and the share whose prediction equals the truth (null with no pairs)."""
    pairs = predictions.select(key, F.col(predicted).alias("_p")).join(truth.select(key, F.col(actual).alias("_t")), key)
    return pairs.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg((F.col("_p") == F.col("_t")).cast("double")).alias("accuracy"))
