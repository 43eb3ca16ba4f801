import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["searches", "search_queries", "destinations", "passengers", "passenger_queries",
          "digit_images", "digit_queries", "digit_benchmark"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` below the test data folder."""
    if name == "odd":
        return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-test-"))
    yield session


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())


def assert_same_as_sql(df, sql: str, data_dir: str):
    expected = sorted(repr(tuple(_norm(x) for x in r)) for r in duck_for(data_dir).execute(sql).fetchall())
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
