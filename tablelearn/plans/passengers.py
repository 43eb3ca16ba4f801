"""Passenger table: profile, summaries, imputation and encodings.

Training passengers may be delivered twice (same PassengerId, equal rows);
jobs that say "each PassengerId once" read deduplicated records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.scalars import hash_uniform_sql, positive_sum_flag, presence_flag, threshold_category, truncate_to_int
from tablelearn.operators.encode import levels_present, one_hot_named, population_moments, standardized
from tablelearn.operators.impute import (
    fill_value,
    median_value,
    most_frequent_value,
    random_integer_fill,
    random_range_bounds,
)
from tablelearn.operators.profile import (
    bootstrap_rate_interval,
    crosstab_counts,
    describe_numeric,
    describe_sql,
    equal_width_histogram,
    gaussian_density,
    profile_sql,
    rate_by_values,
    table_profile,
)
from tablelearn.operators.sampling import stratified_folds
from tablelearn.session import new_output_dir
from tablelearn.sources.csv import write_and_reload
from tablelearn.sources.tables import PASSENGERS, read_records, read_table

TABLES = ["passengers", "passenger_queries"]
PORTS = ["S", "C", "Q"]
CLASSES = [1, 2, 3]
SEXES = ["female", "male"]
PERSONS = ["child", "female", "male"]
DEFAULT_PORT = "S"
AGE_SEED = 1912
FOLD_SEED = 5


def passengers_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: position, name, type, rows and nulls (empty text is a value)."""
    return table_profile(read_table(spark, data_dir, "passengers"), "nulls", count_nulls=True)


def passengers_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, exact quartiles and max of the numeric columns."""
    return describe_numeric(read_table(spark, data_dir, "passengers"),
                            ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"])


def _per_table(spark: SparkSession, data_dir: str, build) -> DataFrame:
    parts = [build(name, read_records(spark, data_dir, name)) for name in TABLES]
    return parts[0].unionByName(parts[1])


def age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and missing ages with mean, sample deviation and maximum, per table."""
    def build(name, df):
        return df.agg(F.lit(name).alias("table"), F.count("Age").alias("known"),
                      F.count(F.when(F.col("Age").isNull(), 1)).alias("missing"), F.avg("Age").alias("mean"),
                      F.when(F.count("Age") >= 2, F.stddev_samp("Age")).alias("stddev"), F.max("Age").alias("max"))
    return _per_table(spark, data_dir, build)


def fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known fares and their exact median, per table."""
    rows = []
    for name in TABLES:
        df = read_records(spark, data_dir, name)
        rows.append((name, df.where(F.col("Fare").isNotNull()).count(), median_value(df, "Fare")))
    return spark.createDataFrame(rows, "table string, known bigint, median double")


def _port(col: str = "Embarked"):
    return F.coalesce(F.col(col), F.lit(DEFAULT_PORT))


def survival_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per port, class and sex in a fixed display order."""
    df = read_records(spark, data_dir, "passengers").withColumn("Embarked", _port())
    return rate_by_values(df, "Survived", {"Embarked": PORTS, "Pclass": CLASSES, "Sex": SEXES})


def fare_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the truncated fare per survival value."""
    df = read_records(spark, data_dir, "passengers").where(F.col("Fare").isNotNull())
    fare = truncate_to_int(F.col("Fare")).cast("double")
    return df.groupBy("Survived").agg(F.count(F.lit(1)).alias("rows"), F.avg(fare).alias("mean"),
                                      F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(fare)).alias("stddev"))


def survival_counts_by_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts by survival (rows) and port (columns S, C, Q)."""
    df = read_records(spark, data_dir, "passengers").withColumn("Embarked", _port())
    return crosstab_counts(df, "Survived", "Embarked", PORTS)


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 70) -> DataFrame:
    """Truncated known ages in equal-width bins between the smallest and largest."""
    df = read_records(spark, data_dir, "passengers")
    return equal_width_histogram(df.select(truncate_to_int(F.col("Age")).alias("a")), "a", bins)


def fare_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Truncated known fares in equal-width bins between the smallest and largest."""
    df = read_records(spark, data_dir, "passengers")
    return equal_width_histogram(df.select(truncate_to_int(F.col("Fare")).alias("f")), "f", bins)


def age_density_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of truncated ages per survival value on a 101-point grid."""
    df = read_records(spark, data_dir, "passengers").select(
        "Survived", truncate_to_int(F.col("Age")).alias("a"))
    return gaussian_density(df, "Survived", "a", 101, x_alias="age")


def survival_rate_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per port with a 95% interval from 1000 bootstrap resamples."""
    df = read_records(spark, data_dir, "passengers").withColumn("Embarked", _port())
    return bootstrap_rate_interval(df, "Embarked", "Survived", replicates=1000, seed=95)


def survival_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per whole-year age of training passengers, after missing ages get random ages.

    Ages are filled as in :func:`age_random_fill` and truncated, so every
    passenger has an age; one row per age present.
    """
    df = read_records(spark, data_dir, "passengers")
    _, age = _random_age(df)
    return df.groupBy(age.alias("Age")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("Survived") == 1, 1)).alias("survived"),
        F.avg(F.col("Survived").cast("double")).alias("rate"))


def survival_rate_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate of the child (filled age below 16), female and male categories of training passengers.

    The category is the one the rule-based features encode: missing ages get
    the random fill of :func:`age_random_fill` first.  Categories with no
    passengers still appear, with rate null.
    """
    df = read_records(spark, data_dir, "passengers")
    _, age = _random_age(df)
    with_person = df.withColumn("person", threshold_category(age, F.col("Sex")))
    return rate_by_values(with_person, "Survived", {"person": PERSONS}).select(
        F.col("value").alias("person"), "position", "rows", "survived", "rate")


def embarked_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ports replaced by the most frequent port; ``filled`` marks replaced rows."""
    df = read_records(spark, data_dir, "passengers")
    mode = most_frequent_value(df, "Embarked")
    return df.select("PassengerId", fill_value(F.col("Embarked"), mode).alias("Embarked"),
                     F.col("Embarked").isNull().alias("filled"))


def fare_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query fares with nulls replaced by the median known fare, truncated to whole units."""
    df = read_records(spark, data_dir, "passenger_queries")
    m = median_value(df, "Fare")
    return df.select("PassengerId", truncate_to_int(fill_value(F.col("Fare"), m)).alias("Fare"))


def _random_age(df: DataFrame) -> tuple:
    bounds = random_range_bounds(df, "Age")
    filled = random_integer_fill(F.col("Age"), F.col("PassengerId"), bounds, AGE_SEED)
    return bounds, truncate_to_int(filled)


def age_random_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages drawn uniformly from the table's mean +/- 3 sd range; all ages truncated."""
    def build(name, df):
        _, age = _random_age(df)
        return df.select(F.lit(name).alias("table"), "PassengerId", age.alias("Age"),
                         F.col("Age").isNull().alias("filled"))
    return _per_table(spark, data_dir, build)


ONE_HOT_COLUMNS = ["Cabin_No", "Cabin_Yes", "Embarked_C", "Embarked_Q", "Embarked_S", "Sex_female", "Sex_male",
                   "Pclass_1", "Pclass_2", "Pclass_3"]


def learned_passenger_levels(train: DataFrame) -> dict[str, list]:
    """Listed category levels seen in the training passengers (cabin presence is always No/Yes)."""
    return levels_present(train, {"Embarked": ["C", "Q", "S"], "Sex": ["female", "male"], "Pclass": [1, 2, 3]})


def one_hot_columns(levels: dict[str, list]) -> list:
    """Indicator expressions for cabin presence, port, sex and class, in the listed column order."""
    named = one_hot_named(presence_flag(F.col("Cabin")), ["No", "Yes"], "Cabin")
    for col in ["Embarked", "Sex", "Pclass"]:
        named.update(one_hot_named(F.col(col), levels[col], col))
    return [named.get(c, F.lit(0)).alias(c) for c in ONE_HOT_COLUMNS]


def passenger_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators with levels learned from the training passengers, applied to both tables."""
    train = read_records(spark, data_dir, "passengers")
    cols = one_hot_columns(learned_passenger_levels(train))
    return _per_table(spark, data_dir, lambda name, df: df.select("PassengerId", *cols))


def baseline_columns() -> list:
    """Port and class indicators leaving out the S and third-class baselines."""
    port = _port()
    return [(port == "C").cast("int").alias("C"), (port == "Q").cast("int").alias("Q"),
            (F.col("Pclass") == 1).cast("int").alias("Class_1"), (F.col("Pclass") == 2).cast("int").alias("Class_2")]


def passenger_one_hot_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_table(spark, data_dir, lambda name, df: df.select("PassengerId", *baseline_columns()))


def standardize_age_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare scaled by the training passengers' mean and population deviation."""
    df = read_records(spark, data_dir, "passengers")
    moments = population_moments(df, ["Age", "Fare"])
    return df.select("PassengerId", standardized(F.col("Age"), *moments["Age"]).alias("Age_scaled"),
                     standardized(F.col("Fare"), *moments["Fare"]).alias("Fare_scaled"))


def passenger_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family flag, cabin presence label and child-or-sex category of every passenger."""
    def build(name, df):
        return df.select("PassengerId", positive_sum_flag(F.col("SibSp"), F.col("Parch")).alias("family"),
                         presence_flag(F.col("Cabin")).alias("cabin"),
                         threshold_category(F.col("Age"), F.col("Sex")).alias("person"))
    return _per_table(spark, data_dir, build)


def passenger_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Shuffled folds 0..4 stratified by survival."""
    df = read_records(spark, data_dir, "passengers").select("PassengerId", "Survived")
    return stratified_folds(df, "PassengerId", "Survived", folds, FOLD_SEED).select("PassengerId", "fold")


def passenger_csv_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every passenger row as headed CSV and read it back with the declared schema."""
    df = read_table(spark, data_dir, "passengers")
    return write_and_reload(spark, df, new_output_dir(spark, "passenger_csv_roundtrip", output_dir), PASSENGERS)


RULE_FEATURES = ["Age", "Fare", "C", "Q", "Family", "Child", "Female", "Class_1", "Class_2"]


def rule_features(df: DataFrame, split: str, carry: Sequence[str] = ()) -> DataFrame:
    """The nine rule-based features of one table, imputed with that table's own statistics.

    ``carry`` names input columns (such as the label) passed through unchanged.
    """
    fare = truncate_to_int(fill_value(F.col("Fare"), median_value(df, "Fare")))
    _, age = _random_age(df)
    with_age = df.withColumn("_age", age)
    person = F.when(F.col("_age") < 16, F.lit("child")).otherwise(F.col("Sex"))
    port = _port()
    return with_age.select(
        "PassengerId", F.lit(split).alias("split"), F.col("_age").alias("Age"), fare.alias("Fare"),
        (port == "C").cast("int").alias("C"), (port == "Q").cast("int").alias("Q"),
        positive_sum_flag(F.col("SibSp"), F.col("Parch")).alias("Family"),
        (person == "child").cast("int").alias("Child"),
        F.coalesce((person == "female").cast("int"), F.lit(0)).alias("Female"),
        (F.col("Pclass") == 1).cast("int").alias("Class_1"), (F.col("Pclass") == 2).cast("int").alias("Class_2"),
        *carry)


def passenger_rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = rule_features(read_records(spark, data_dir, "passengers"), "train")
    test = rule_features(read_records(spark, data_dir, "passenger_queries"), "test")
    return train.unionByName(test)


_P = "p AS (SELECT DISTINCT * FROM passengers)"
_BOTH = ("b AS (SELECT 'passengers' AS tbl, PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, Cabin, Embarked FROM p "
         "UNION ALL SELECT 'passenger_queries', PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, Cabin, Embarked "
         "FROM passenger_queries)")

PASSENGERS_PROFILE_SQL = profile_sql("passengers", PASSENGERS, count_nulls=True)

PASSENGERS_DESCRIBE_SQL = describe_sql("passengers", ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch",
                                                      "Fare"])

AGE_STATS_SQL = f"""
WITH {_P}, {_BOTH}
SELECT tbl AS "table", count(Age) AS known, count(*) - count(Age) AS missing, avg(Age) AS mean,
       CASE WHEN count(Age) >= 2 THEN stddev_samp(Age) END AS stddev, max(Age) AS max
FROM b GROUP BY tbl
"""

FARE_MEDIAN_SQL = f"""
WITH {_P}, {_BOTH}
SELECT tbl AS "table", count(Fare) AS known, median(Fare)::DOUBLE AS median FROM b GROUP BY tbl
"""

SURVIVAL_RATE_BY_VALUE_SQL = f"""
WITH {_P}, q AS (SELECT coalesce(Embarked, 'S') AS Embarked, CAST(Pclass AS VARCHAR) AS Pclass, Sex, Survived FROM p),
listed AS (SELECT * FROM (VALUES ('Embarked', 'S', 1), ('Embarked', 'C', 2), ('Embarked', 'Q', 3),
                                 ('Pclass', '1', 1), ('Pclass', '2', 2), ('Pclass', '3', 3),
                                 ('Sex', 'female', 1), ('Sex', 'male', 2)) t("column", value, position)),
long AS (SELECT 'Embarked' AS "column", Embarked AS value, Survived FROM q
         UNION ALL SELECT 'Pclass', Pclass, Survived FROM q UNION ALL SELECT 'Sex', Sex, Survived FROM q),
c AS (SELECT "column", value, count(*) AS rows, count(*) FILTER (WHERE Survived = 1) AS survived
      FROM long GROUP BY ALL)
SELECT l."column", l.value, l.position::INT AS position, coalesce(c.rows, 0) AS rows,
       coalesce(c.survived, 0) AS survived, CASE WHEN c.rows > 0 THEN c.survived / c.rows END AS rate
FROM listed l LEFT JOIN c ON c."column" = l."column" AND c.value = l.value
"""

FARE_BY_SURVIVAL_SQL = f"""
WITH {_P}
SELECT Survived, count(*) AS rows, avg(trunc(Fare)) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(trunc(Fare)) END AS stddev
FROM p WHERE Fare IS NOT NULL GROUP BY Survived
"""

SURVIVAL_COUNTS_BY_EMBARKED_SQL = f"""
WITH {_P}
SELECT Survived, count(*) FILTER (WHERE coalesce(Embarked, 'S') = 'S') AS S,
       count(*) FILTER (WHERE Embarked = 'C') AS C, count(*) FILTER (WHERE Embarked = 'Q') AS Q
FROM p GROUP BY Survived
"""


def _histogram_sql(col: str, bins: int) -> str:
    return f"""
WITH {_P}, v AS (SELECT trunc({col})::DOUBLE AS x FROM p WHERE {col} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, CASE WHEN min(x) = max(x) THEN 1 ELSE {bins} END AS nb FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((x - b.lo) * b.nb / (b.hi - b.lo)) + 1, b.nb) END
             AS bin, count(*) AS cnt FROM v, b GROUP BY 1),
g AS (SELECT unnest(range(1, nb + 1)) AS bin, lo, hi, nb FROM b WHERE n > 0)
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / nb) AS lower,
       CASE WHEN g.bin = nb THEN hi ELSE lo + g.bin * ((hi - lo) / nb) END AS upper, coalesce(cnt, 0) AS count
FROM g LEFT JOIN c ON c.bin = g.bin
"""


AGE_HISTOGRAM_SQL = _histogram_sql("Age", 70)
FARE_HISTOGRAM_SQL = _histogram_sql("Fare", 100)

AGE_DENSITY_BY_SURVIVAL_SQL = f"""
WITH {_P}, v AS (SELECT Survived, trunc(Age)::DOUBLE AS x FROM p WHERE Age IS NOT NULL),
s AS (SELECT Survived, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY Survived
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT unnest(range(0, 101)) AS k, max(x) AS m FROM v)
SELECT s.Survived, g.k::INT AS k, g.k * g.m / 100 AS age,
       sum(exp(-0.5 * pow((g.k * g.m / 100 - v.x) / s.h, 2)) / sqrt(2 * pi())) / (s.n * s.h) AS density
FROM v JOIN s ON s.Survived = v.Survived CROSS JOIN g
GROUP BY s.Survived, g.k, g.m, s.n, s.h
"""

EMBARKED_MODE_FILL_SQL = f"""
WITH {_P}, m AS (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked
                 ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId, coalesce(p.Embarked, (SELECT Embarked FROM m)) AS Embarked, p.Embarked IS NULL AS filled FROM p
"""

FARE_MEDIAN_FILL_SQL = """
SELECT PassengerId, trunc(coalesce(Fare, (SELECT median(Fare) FROM passenger_queries)))::INT AS Fare
FROM passenger_queries
"""


def _random_age_sql(source: str) -> str:
    u = hash_uniform_sql(AGE_SEED, "PassengerId")
    return (f"(SELECT PassengerId, CASE WHEN Age IS NOT NULL THEN trunc(Age) WHEN hi <= lo THEN lo "
            f"ELSE lo + floor({u} * (hi - lo)) END::INT AS rand_age, * EXCLUDE (PassengerId) FROM {source}, "
            f"(SELECT trunc(avg(Age) - 3 * stddev_samp(Age))::INT AS lo, trunc(avg(Age) + 3 * stddev_samp(Age))::INT "
            f"AS hi FROM {source}))")


AGE_RANDOM_FILL_SQL = f"""
WITH {_P}
SELECT 'passengers' AS "table", PassengerId, rand_age AS Age, Age IS NULL AS filled FROM {_random_age_sql('p')}
UNION ALL
SELECT 'passenger_queries', PassengerId, rand_age, Age IS NULL FROM {_random_age_sql('passenger_queries')}
"""


def _level(col: str, value: str) -> str:
    return (f"CASE WHEN {col} = {value} AND EXISTS (SELECT 1 FROM passengers WHERE {col} = {value}) "
            f"THEN 1 ELSE 0 END")


PASSENGER_ONE_HOT_SQL = f"""
WITH {_P}, {_BOTH}
SELECT PassengerId, CASE WHEN Cabin IS NULL THEN 1 ELSE 0 END AS Cabin_No,
       CASE WHEN Cabin IS NULL THEN 0 ELSE 1 END AS Cabin_Yes,
       {_level('Embarked', "'C'")} AS Embarked_C, {_level('Embarked', "'Q'")} AS Embarked_Q,
       {_level('Embarked', "'S'")} AS Embarked_S, {_level('Sex', "'female'")} AS Sex_female,
       {_level('Sex', "'male'")} AS Sex_male, {_level('Pclass', '1')} AS Pclass_1,
       {_level('Pclass', '2')} AS Pclass_2, {_level('Pclass', '3')} AS Pclass_3
FROM b
"""

PASSENGER_ONE_HOT_BASELINE_SQL = f"""
WITH {_P}, {_BOTH}
SELECT PassengerId, (coalesce(Embarked, 'S') = 'C')::INT AS C, (coalesce(Embarked, 'S') = 'Q')::INT AS Q,
       (Pclass = 1)::INT AS Class_1, (Pclass = 2)::INT AS Class_2
FROM b
"""

STANDARDIZE_AGE_FARE_SQL = f"""
WITH {_P}, m AS (SELECT avg(Age) AS ma, stddev_pop(Age) AS sa, avg(Fare) AS mf, stddev_pop(Fare) AS sf FROM p)
SELECT PassengerId,
       CASE WHEN Age IS NULL THEN NULL WHEN sa = 0 THEN 0.0 ELSE (Age - ma) / sa END AS Age_scaled,
       CASE WHEN Fare IS NULL THEN NULL WHEN sf = 0 THEN 0.0 ELSE (Fare - mf) / sf END AS Fare_scaled
FROM p, m
"""

PASSENGER_FLAGS_SQL = f"""
WITH {_P}, {_BOTH}
SELECT PassengerId, CASE WHEN SibSp + Parch > 0 THEN 1 ELSE 0 END AS family,
       CASE WHEN Cabin IS NOT NULL THEN 'Yes' ELSE 'No' END AS cabin,
       CASE WHEN Age IS NULL THEN NULL WHEN Age < 16 THEN 'child' ELSE Sex END AS person
FROM b
"""

PASSENGER_CSV_ROUNDTRIP_SQL = "SELECT * FROM passengers"


def _rule_sql(source: str, split: str) -> str:
    return f"""
SELECT PassengerId, '{split}' AS split, rand_age AS Age,
       trunc(coalesce(Fare, (SELECT median(Fare) FROM {source})))::INT AS Fare,
       (coalesce(Embarked, 'S') = 'C')::INT AS C, (coalesce(Embarked, 'S') = 'Q')::INT AS Q,
       CASE WHEN SibSp + Parch > 0 THEN 1 ELSE 0 END AS Family,
       (rand_age < 16)::INT AS Child, (rand_age >= 16 AND Sex = 'female')::INT AS Female,
       (Pclass = 1)::INT AS Class_1, (Pclass = 2)::INT AS Class_2
FROM {_random_age_sql(source)}"""


PASSENGER_RULE_FEATURES_SQL = f"""
WITH {_P}
{_rule_sql('p', 'train')}
UNION ALL
{_rule_sql('passenger_queries', 'test')}
"""

SURVIVAL_RATE_BY_AGE_SQL = f"""
WITH {_P}
SELECT rand_age AS Age, count(*) AS rows, count(*) FILTER (WHERE Survived = 1) AS survived,
       avg(Survived::DOUBLE) AS rate
FROM {_random_age_sql('p')} GROUP BY rand_age
"""

SURVIVAL_RATE_BY_PERSON_SQL = f"""
WITH {_P}, a AS {_random_age_sql('p')},
c AS (SELECT CASE WHEN rand_age < 16 THEN 'child' ELSE Sex END AS person, count(*) AS rows,
             count(*) FILTER (WHERE Survived = 1) AS survived FROM a GROUP BY 1),
l AS (SELECT * FROM (VALUES ('child', 1), ('female', 2), ('male', 3)) t(person, position))
SELECT l.person, l.position::INT AS position, coalesce(c.rows, 0) AS rows, coalesce(c.survived, 0) AS survived,
       CASE WHEN c.rows > 0 THEN c.survived / c.rows END AS rate
FROM l LEFT JOIN c ON c.person = l.person
"""
