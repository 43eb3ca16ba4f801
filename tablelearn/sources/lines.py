"""Text files whose lines have no ids: number them by their place.

A line's number is its place in its file plus the lines of all files before it, in the order of file
names.  Spark may cut the files into splits of any size and read them in any order: lines are numbered
within their split, and each split is moved on by the lines of the splits before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.sampling import ordinal_in_order


def numbered_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``line`` (from 1) and ``text`` of every line below ``path``, blank ones too.

    With ``header``, the first line of each file is left out and not counted.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("text"), F.monotonically_increasing_id().alias("_read"),  # rises within a split
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split"))
    numbered = ordinal_in_order(lines, F.col("_split"), [F.col("_read")], "line", skip_first=F.col("_split.file_block_start") == 0 if header else None)
    return numbered.select("line", "text")
