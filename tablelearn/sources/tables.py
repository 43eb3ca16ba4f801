"""Declared schemas of the input tables and explicit-schema scans.

Every job reads with the schema declared here instead of inferring one, so a
file whose layout drifted fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEARCH_CONTEXT = [
    ("site_name", T.IntegerType()),
    ("posa_continent", T.IntegerType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.LongType()),
    ("is_mobile", T.IntegerType()),
    ("is_package", T.IntegerType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.StringType()),
    ("srch_co", T.StringType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.LongType()),
    ("srch_destination_type_id", T.IntegerType()),
]
_HOTEL = [
    ("hotel_continent", T.IntegerType()),
    ("hotel_country", T.IntegerType()),
    ("hotel_market", T.IntegerType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SEARCHES = _struct(
    [("search_id", T.LongType()), ("date_time", T.TimestampNTZType())]
    + _SEARCH_CONTEXT
    + [("is_booking", T.IntegerType()), ("cnt", T.IntegerType())]
    + _HOTEL
    + [("hotel_cluster", T.IntegerType())]
)

SEARCH_QUERIES = _struct(
    [("id", T.LongType()), ("date_time", T.TimestampNTZType())] + _SEARCH_CONTEXT + _HOTEL
)

DESTINATION_FEATURES = [f"d{i}" for i in range(1, 150)]
DESTINATIONS = _struct(
    [("srch_destination_id", T.LongType())] + [(c, T.DoubleType()) for c in DESTINATION_FEATURES]
)

_PASSENGER_TAIL = [
    ("Pclass", T.IntegerType()),
    ("Name", T.StringType()),
    ("Sex", T.StringType()),
    ("Age", T.DoubleType()),
    ("SibSp", T.IntegerType()),
    ("Parch", T.IntegerType()),
    ("Ticket", T.StringType()),
    ("Fare", T.DoubleType()),
    ("Cabin", T.StringType()),
    ("Embarked", T.StringType()),
]
PASSENGERS = _struct([("PassengerId", T.LongType()), ("Survived", T.IntegerType())] + _PASSENGER_TAIL)
PASSENGER_QUERIES = _struct([("PassengerId", T.LongType())] + _PASSENGER_TAIL)

DIGIT_IMAGES = _struct([
    ("image_id", T.LongType()),
    ("label", T.IntegerType()),
    ("pixels", T.ArrayType(T.IntegerType(), True)),
])
DIGIT_QUERIES = _struct([
    ("image_no", T.LongType()),
    ("pixels", T.ArrayType(T.IntegerType(), True)),
])
DIGIT_BENCHMARK = _struct([("image_no", T.LongType()), ("label", T.IntegerType())])

SCHEMAS: dict[str, T.StructType] = {
    "searches": SEARCHES,
    "search_queries": SEARCH_QUERIES,
    "destinations": DESTINATIONS,
    "passengers": PASSENGERS,
    "passenger_queries": PASSENGER_QUERIES,
    "digit_images": DIGIT_IMAGES,
    "digit_queries": DIGIT_QUERIES,
    "digit_benchmark": DIGIT_BENCHMARK,
}

# The column that identifies one logical record; repeated deliveries share it.
RECORD_KEYS = {
    "searches": "search_id",
    "search_queries": "id",
    "destinations": "srch_destination_id",
    "passengers": "PassengerId",
    "passenger_queries": "PassengerId",
    "digit_images": "image_id",
    "digit_queries": "image_no",
    "digit_benchmark": "image_no",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """One row per record key.

    Re-delivered rows are exact copies, so keeping any one is correct.  Column
    pruning runs through the deduplication, so only the columns a job uses
    are shuffled on the key.
    """
    return df.dropDuplicates([key])


def distinct_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``cols`` of each record, for jobs that read many of them; the record key must be among them.

    As copies are equal in every column, whole rows are compared.  A task then holds each row once, while keeping the
    first of each column by key takes it two more fields a column.
    """
    return df.select(*cols).distinct()


# Tables whose feed may deliver a record more than once; the others promise a
# unique first column, so deduplicating them would only add a shuffle.
REDELIVERED = {"searches", "passengers"}


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table and keep one row per record key."""
    df = read_table(spark, data_dir, name)
    return distinct_records(df, RECORD_KEYS[name]) if name in REDELIVERED else df
