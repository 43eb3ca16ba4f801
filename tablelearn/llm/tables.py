"""Intermediate tables in the shared folder, for results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelearn.session import new_output_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet below ``spark.checkpoint.dir`` and read them back.

    The table outlives lost executors, and later steps start from it instead of its history.
    """
    spark = rows.sparkSession
    path = new_output_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
