"""Profiling: schema and null counts, numeric summaries, exact and approximate
quantiles, correlations, histograms, densities and bootstrap intervals.

Each summary is one or two aggregation passes whose result is bounded by the
number of columns (or bins), never by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_names(schema: T.StructType, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return numeric_names(df.schema, exclude)


def table_profile(df: DataFrame, count_alias: str = "non_null", count_nulls: bool = False) -> DataFrame:
    """Per column in table order: position, column, type, rows and non-null (or null) count.

    One aggregation pass computes every count.
    """
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(names)]
    summary = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
                 F.col("_rows").alias("rows"),
                 ((F.col("_rows") - F.col(f"_nn_{i}")) if count_nulls else F.col(f"_nn_{i}")).alias(count_alias))
        for i, c in enumerate(names)]))
    return summary.select(rows.alias("r")).select("r.*")


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int = 10_000) -> dict:
    """Linearly interpolated quantiles at rank q x (n - 1) of each column's non-null values.

    Every wanted rank is cornered between two values.  A sketch proposes closer ones, and a count
    of the values below them tells on which side the rank lies.  Each turn divides the values left
    by thousands, so a few scans do for any table, and no value is shuffled or sorted.  Returns
    ``{column: {q: value}}`` (None for a column without values).
    """
    if not cols:
        return {}
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sizes = values.agg(*[F.count(c).alias(c) for c in cols]).first().asDict()
    places = {(c, q): q * (sizes[c] - 1) for c in cols if sizes[c] for q in qs}
    ranks = {(c, r) for (c, _), place in places.items() for r in (math.floor(place), math.ceil(place))}
    found = _values_at_ranks(values, ranks, sizes, accuracy)

    def interpolated(c: str, place: float) -> float:
        low, high = found[c, math.floor(place)], found[c, math.ceil(place)]
        return low + (place - math.floor(place)) * (high - low)

    return {c: {q: interpolated(c, places[c, q]) if sizes[c] else None for q in qs} for c in cols}


def _values_at_ranks(values: DataFrame, ranks: set[tuple[str, int]], sizes: dict[str, int], accuracy: int) -> dict:
    """The value at each (column, rank), ranks counted from 0."""
    found = {}
    # (column, rank): the values it lies between, the number of values up to the lower one, and of those between
    cornered = {(c, r): (None, None, 0, sizes[c]) for c, r in ranks}
    while cornered:
        spans: dict[tuple, list[int]] = {}
        for (c, r), span in cornered.items():
            spans.setdefault((c, *span), []).append(r)
        sketches = []
        for i, ((c, low, high, before, size), wanted) in enumerate(spans.items()):
            inside = F.lit(True) if low is None else F.col(c) > low
            inside = inside if high is None else inside & (F.col(c) < high)
            slack = 2 * size / accuracy if 2 * size > accuracy else 0
            shares = [min(max((r - before + 0.5 + side) / size, 0.0), 1.0) for r in wanted for side in (-slack, slack)]
            sketches.append(F.percentile_approx(F.when(inside, F.col(c)), shares, accuracy).alias(str(i)))
        near = values.agg(*sketches).first()
        proposed = {(span[0], r): near[i][2 * k:2 * k + 2] for i, (span, wanted) in enumerate(spans.items()) for k, r in enumerate(wanted)}
        cuts = sorted({(c, v) for (c, _), pair in proposed.items() for v in pair})
        counts = values.agg(*[F.count(F.when(test, 1)) for c, v in cuts for test in (F.col(c) < v, F.col(c) <= v)]).first()
        below = {cut: (counts[2 * i], counts[2 * i + 1]) for i, cut in enumerate(cuts)}
        left = {}
        for (c, r), (low, high, before, size) in cornered.items():
            end = before + size
            for v in proposed[c, r]:
                under, up_to = below[c, v]
                if under <= r < up_to:
                    found[c, r] = v
                    break
                if r < under:
                    high, end = v, under
                    break
                low, before = v, up_to
            if (c, r) not in found:
                left[c, r] = (low, high, before, end - before)
        cornered = left
    return found


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("stddev", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()), T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, exact quartiles and max per numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    moments = df.agg(*[x for c in cols for x in (
        F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd"),
        F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"))]
    ).first()
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        n = moments[f"{c}__n"]
        sd = moments[f"{c}__sd"] if n >= 2 else None
        if sd is not None and math.isnan(sd):
            sd = None
        q = quartiles.get(c, {})
        rows.append((c, n, moments[f"{c}__mean"], sd, moments[f"{c}__min"],
                     q.get(0.25), q.get(0.5), q.get(0.75), moments[f"{c}__max"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], relative_error: float = 0.001) -> DataFrame:
    """Values whose rank is within ``relative_error x n`` of ``q x n``, from a mergeable sketch."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    known = df.where(F.col(col).isNotNull())
    summary = known.agg(F.count(F.lit(1)).alias("known"),
                        F.percentile_approx(F.col(col), list(qs), accuracy).alias("values"))
    wanted = F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("place", "q")
    return summary.select("known", "values", wanted).select(
        "q", "known", F.get("values", F.col("place")).cast("double").alias("value"))


def target_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of each column with ``target`` over pairwise-complete rows.

    Null when fewer than two pairs or either side is constant on them.
    """
    y = F.col(target).cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        aggs += [F.count(F.when(both, 1)).alias(f"{c}__n"), F.covar_pop(xm, ym).alias(f"{c}__cov"),
                 F.stddev_pop(xm).alias(f"{c}__sx"), F.stddev_pop(ym).alias(f"{c}__sy")]
    summary = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column"), F.col(f"{c}__n").alias("pairs"),
        F.when((F.col(f"{c}__n") >= 2) & (F.col(f"{c}__sx") > 0) & (F.col(f"{c}__sy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"{c}__cov") / (F.col(f"{c}__sx") * F.col(f"{c}__sy"))))
               ).alias("correlation")) for c in cols]))
    return summary.select(rows.alias("r")).select("r.*")


def equal_width_histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is closed.

    Empty bins are emitted; min = max gives one bin; no values gives no rows.
    The bounds are scalar subqueries, computed once and shipped to every task.
    """
    known = values.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = known.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo, hi = known.agg(F.min("x")).scalar(), known.agg(F.max("x")).scalar()
    nbins = F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins))
    # multiplied before it is divided, so that whole numbers on an edge fall into the bin that starts there
    bin_no = F.when(lo == hi, F.lit(1)).otherwise(F.least(F.floor((F.col("x") - lo) * nbins / (hi - lo)) + 1, nbins))
    counts = known.groupBy(bin_no.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.where(F.col("n") > 0).select(
        "lo", "hi",
        F.explode(F.sequence(F.lit(1), F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))))
        .alias("bin"))
    grid = grid.withColumn("w", (F.col("hi") - F.col("lo")) / F.when(F.col("lo") == F.col("hi"), 1).otherwise(bins))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(F.col("bin") == F.when(F.col("lo") == F.col("hi"), 1).otherwise(bins), F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def gaussian_density(df: DataFrame, group: str, col: str, points: int = 101, x_alias: str = "x") -> DataFrame:
    """Gaussian kernel density per group on a shared grid 0..max in ``points - 1`` steps.

    Bandwidth s x n^(-1/5) (s the sample deviation); groups with n < 2 or s = 0
    are left out.  Values are first counted per (group, value), so the kernel
    work grows with the distinct values, not the rows; each distinct value is
    expanded over the fixed grid and summed per (group, grid point).
    """
    known = df.select(group, F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = known.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s")) \
        .where((F.col("n") >= 2) & (F.col("s") > 0)) \
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    top = known.agg(F.max("x")).scalar()
    distinct = known.groupBy(group, "x").agg(F.count(F.lit(1)).alias("c"))
    # One row per group: the number of groups is the number of label values.
    expanded = distinct.join(F.broadcast(stats.select(group, "h", "n")), group) \
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    grid_x = F.col("k") * top / F.lit(points - 1)
    u = (grid_x - F.col("x")) / F.col("h")
    phi = F.exp(-0.5 * u * u) / F.lit(math.sqrt(2 * math.pi))
    sums = expanded.groupBy(group, "k", "n", "h").agg(F.sum(F.col("c") * phi).alias("ksum"))
    return sums.select(
        F.col(group), F.col("k").cast("int").alias("k"), (F.col("k") * top / F.lit(points - 1)).alias(x_alias),
        (F.col("ksum") / (F.col("n") * F.col("h"))).alias("density"))


def bootstrap_rate_interval(df: DataFrame, group: str, flag: str, replicates: int = 1000,
                            seed: int = 0, level: float = 0.95) -> DataFrame:
    """Rate of a 0/1 ``flag`` per group with a percentile bootstrap interval.

    A resample of n rows with replacement has Binomial(n, rate) positives, so
    each group needs only its (rows, positives) counts: Spark aggregates the
    table, and the replicates are drawn per group from those two numbers.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                   F.count(F.when(F.col(flag) == 1, 1)).alias("positives"))
    alpha = (1 - level) / 2
    key_type = df.schema[group].dataType.simpleString()

    def draw(pdf):
        import zlib

        import numpy as np
        import pandas as pd
        out = []
        for _, r in pdf.iterrows():
            n, k = int(r["rows"]), int(r["positives"])
            rate = k / n
            key_seed = zlib.crc32(str(r[group]).encode("utf-8"))
            rates = np.random.default_rng([seed, key_seed]).binomial(n, rate, replicates) / n
            low, high = np.percentile(rates, [100 * alpha, 100 * (1 - alpha)])
            out.append((r[group], n, rate, min(float(low), rate), max(float(high), rate)))
        return pd.DataFrame(out, columns=[group, "rows", "rate", "low", "high"])

    schema = f"{group} {key_type}, rows long, rate double, low double, high double"
    return counts.groupBy(group).applyInPandas(draw, schema)


def rate_by_values(df: DataFrame, flag: str, order: dict[str, Sequence]) -> DataFrame:
    """Rows, positives and rate per (column, value) in a fixed display order; absent values still appear.

    One pass: every row is unpivoted into (column, value) pairs, pairs outside
    the listed values are dropped by a semi join with the listed values (a
    table of at most ``sum(len(values))`` rows, broadcast), and the rest are
    counted.
    """
    listed = df.sparkSession.createDataFrame(
        [(col, str(v), i + 1) for col, values in order.items() for i, v in enumerate(values)],
        "column string, value string, position int")
    pairs = F.explode(F.array(*[F.struct(F.lit(col).alias("column"), F.col(col).cast("string").alias("value"))
                                for col in order]))
    long = df.select(F.col(flag).alias("_flag"), pairs.alias("p")).select("p.column", "p.value", "_flag")
    kept = long.join(F.broadcast(listed.select("column", "value")), ["column", "value"], "left_semi")
    counts = kept.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_flag") == 1, 1)).alias("survived"))
    # At most one count row per listed value remains.
    out = listed.join(F.broadcast(counts), ["column", "value"], "left")
    return out.select(
        "column", "value", "position", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("survived", F.lit(0)).cast("long").alias("survived"),
        F.when(F.col("rows") > 0, F.col("survived") / F.col("rows")).alias("rate"))


def crosstab_counts(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Counts per ``row`` value with one zero-filled column per listed ``col`` level."""
    return df.groupBy(row).agg(*[F.count(F.when(F.col(col) == lvl, 1)).alias(lvl) for lvl in levels])


_DUCK_TYPES = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
               "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END")


def profile_sql(table: str, schema: T.StructType, count_nulls: bool) -> str:
    """DuckDB statement computing :func:`table_profile` of a view with the given schema."""
    names = schema.fieldNames()
    agg = ", ".join(f'count("{c}") AS "{c}"' for c in names)
    alias = "nulls" if count_nulls else "non_null"
    value = "(SELECT count(*) FROM {t}) - n.v".format(t=table) if count_nulls else "n.v"
    return f"""
WITH n AS (UNPIVOT (SELECT {agg} FROM {table}) ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name AS "column", {_DUCK_TYPES} AS type,
       (SELECT count(*) FROM {table}) AS rows, {value} AS {alias}
FROM information_schema.columns c JOIN n ON n."column" = c.column_name
WHERE c.table_name = '{table}'
"""


def describe_sql(table: str, cols: Sequence[str]) -> str:
    """DuckDB statement computing :func:`describe_numeric` over a view."""
    parts = []
    for c in cols:
        x = f'CAST("{c}" AS DOUBLE)'
        parts.append(
            f"SELECT '{c}' AS \"column\", count({x}) AS count, avg({x}) AS mean, "
            f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS stddev, min({x}) AS min, "
            f"quantile_cont({x}, 0.25) AS p25, quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, "
            f"max({x}) AS max FROM {table}")
    return "\nUNION ALL\n".join(parts)
