"""Exploration operators behind the dashboards: top lists, time trends with an
'Other' group, weekday x hour counts, fixed-width histograms, five-number
summaries, column profiles and text widths.

All of them are single aggregation passes (partial aggregation before the
shuffle, so a hot category costs one combined row per task), except exact
quartiles, which come from the bucketed exact quantiles operator. Top-N lists are
global top-k (``TakeOrderedAndProject``) whose size is a bounded parameter, so
joining them back is a broadcast of at most ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.timeparts import iso_weekday, truncate_time, weekday_name
from scorelens.operators.quantiles import group_summary

# Largest top list a trend may pool into named groups.
MAX_TREND_TOP = 50

# Name of the pooled group of all categories outside the top list.
OTHER = "Other"

QUARTILES = [0.25, 0.5, 0.75]


def _measure(measure: str | None) -> Column:
    """Row count when ``measure`` is None, else the sum of that column."""
    return F.count(F.lit(1)) if measure is None else F.sum(measure)


def top_values(
    df: DataFrame, key: str, n: int, measure: str | None = None, out: str = "row_count"
) -> DataFrame:
    """The ``n`` values of ``key`` with the largest row count (or sum of ``measure``).

    Ties at the cut go to the smaller value by code point; null sorts after all
    values. Fewer than ``n`` values: all of them.
    """
    agg = df.groupBy(key).agg(_measure(measure).alias(out))
    return agg.orderBy(F.col(out).desc(), F.col(key).asc_nulls_last()).limit(n)


def ranked_top_values(df: DataFrame, key: str, n: int, out: str = "n") -> DataFrame:
    """Top ``n`` values by row count with their 1-based rank (same tie rule)."""
    top = top_values(df, key, n, out=out)
    return top.select(
        F.row_number()
        .over(_single_partition_order(F.col(out).desc(), F.col(key).asc_nulls_last()))
        .cast("int")
        .alias("rank"),
        key,
        out,
    )


def _single_partition_order(*cols: Column):
    # Only ever applied to an already limited list of at most a few dozen rows.
    return Window.orderBy(*cols)


def trend(
    df: DataFrame,
    unit: str = "month",
    key: str = "string_col_0",
    measure: str | None = None,
    n: int = 10,
    time_col: str = "EVENT_TIME",
) -> DataFrame:
    """Per time bucket and category group: row count (or sum of ``measure``).

    The top ``n`` categories by the same measure keep their name, every other
    value (including one literally named 'Other') pools into 'Other'. Rows with
    no time form a group with a null ``time_agg``.
    """
    if not 1 <= n <= MAX_TREND_TOP:
        raise ValueError(f"top size must lie in 1..{MAX_TREND_TOP}")
    # The input is read once: one partial figure per (bucket, value), a table bounded
    # by the time range times the number of values. The top list and the pooling
    # into 'Other' are both taken from it (counts and sums add up across buckets).
    cells = df.groupBy(truncate_time(time_col, unit).alias("time_agg"), F.col(key)).agg(
        _measure(measure).alias("_v")
    )
    totals = cells.groupBy(key).agg(F.sum("_v").alias("_m"))
    top = (
        totals.orderBy(F.col("_m").desc(), F.col(key).asc_nulls_last())
        .limit(n)
        .select(key, F.lit(True).alias("_in_top"))
    )
    # At most ``n`` rows: a bounded broadcast.
    tagged = cells.join(F.broadcast(top), on=key, how="left")
    group = F.when(F.col("_in_top"), F.col(key)).otherwise(F.lit(OTHER))
    return tagged.groupBy("time_agg", group.alias("category_group")).agg(F.sum("_v").alias("value_agg"))


def weekday_hour_counts(df: DataFrame, time_col: str = "EVENT_TIME") -> DataFrame:
    """Row counts per ISO weekday (1 = Monday) and hour of day, with weekday names."""
    t = F.col(time_col)
    counts = df.groupBy(
        iso_weekday(t).cast("bigint").alias("day_of_week"), F.hour(t).cast("bigint").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("record_count"))
    return counts.withColumn("day_of_week_str", weekday_name("day_of_week"))


def fraud_rate_top(df: DataFrame, key: str = "string_col_0", n: int = 10) -> DataFrame:
    """For the ``n`` most frequent values: total rows, fraud rows and their ratio."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
    )
    top = agg.orderBy(F.col("total_count").desc(), F.col(key).asc_nulls_last()).limit(n)
    return top.withColumn("fraud_rate", F.col("fraud_count") / F.col("total_count"))


def fixed_bins(
    spark: SparkSession,
    df: DataFrame,
    value: Column,
    bins: int = 100,
    flag: str = "is_fraud",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Equal-width histogram over the observed range, split by a boolean flag.

    A value x falls in bin ``(x - lo) * bins div (hi - lo)``, capped at the last
    bin (so hi lands there); with lo = hi every row is in the last bin. Always
    ``bins`` rows, empty bins zero. lo and hi are scalar subqueries, evaluated
    once; integer inputs use integer division so bin edges are exact.

    ``bounds_from`` is a cheaper plan holding the same values of ``value`` (for
    instance the rows before an order-dependent step that does not touch it); lo
    and hi are then taken from it, so ``df`` itself is computed only once.
    """
    x = df.select(value.alias("_x"), F.col(flag).alias("_flag")).where(F.col("_x").isNotNull())
    bx = x if bounds_from is None else bounds_from.select(value.alias("_x")).where(F.col("_x").isNotNull())
    # lo and hi enter the plan once, as one struct, and then travel as columns.
    bounds = bx.agg(F.struct(F.min("_x").alias("lo"), F.max("_x").alias("hi"))).scalar()
    integral = dict(x.dtypes)["_x"] in ("tinyint", "smallint", "int", "bigint")
    ratio = "(_x - _lo) * {b} div (_hi - _lo)" if integral else "floor((_x - _lo) * {b} / (_hi - _lo))"
    raw_bin = F.when(F.col("_hi") == F.col("_lo"), F.lit(bins - 1)).otherwise(
        F.least(F.expr(ratio.format(b=bins)), F.lit(bins - 1))
    )
    staged = x.withColumn("_b", bounds).select(
        "_x", "_flag", F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi")
    )
    counted = staged.groupBy(raw_bin.cast("int").alias("bin"), "_lo", "_hi").agg(
        F.count_if(~F.col("_flag")).alias("normal_count"),
        F.count_if(F.col("_flag")).alias("fraud_count"),
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"), F.lit(0).alias("_scope"))
    # At most ``bins`` counted rows: a bounded broadcast; empty bins take the
    # range from the other bins through a window over those ``bins`` rows.
    whole = Window.partitionBy("_scope")
    joined = all_bins.join(F.broadcast(counted), on="bin", how="left").select(
        "bin",
        F.max("_lo").over(whole).alias("_lo"),
        F.max("_hi").over(whole).alias("_hi"),
        "normal_count",
        "fraud_count",
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    centre = lo + (F.col("bin") + F.lit(0.5)) * (hi - lo) / F.lit(bins)
    return joined.select(
        "bin",
        centre.cast("double").alias("bin_center"),
        F.coalesce("normal_count", F.lit(0)).cast("bigint").alias("normal_count"),
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
    )


def five_numbers(
    df: DataFrame, value: str = "EVENT_VALUE", by: str = "is_fraud", accuracy: int | None = None
) -> DataFrame:
    """Per group: n, min, q1, median, q3, max of ``value``.

    Exact quartiles interpolate linearly at p*(n-1) and come from
    :func:`group_summary` (one read of the input; a large group is spread over
    many tasks) with n, min and max. With
    ``accuracy`` they come from ``percentile_approx`` instead (a mergeable sketch;
    rank error about n/accuracy), in the same single pass as the other figures.
    """
    v = F.col(value).cast("double")
    if accuracy is None:
        agg = group_summary(df, [by], value, QUARTILES, out="_q").select(by, "n", "min", "max", "_q")
    else:
        agg = df.groupBy(by).agg(
            F.count(F.lit(1)).alias("n"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.percentile_approx(v, QUARTILES, accuracy).alias("_q"),
        )
    return agg.select(
        by,
        "n",
        "min",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max",
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, in the given order: count, null_count, mean, std (n-1),
    min, quartiles, max.

    The columns' values are stacked into (column, value) pairs and summarised by
    :func:`group_summary`: one read of the input, exact quartiles, and no column's
    values held in one task.
    """
    values = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_v")) for c in columns])
        ).alias("_p")
    ).select("_p.*")
    summary = group_summary(values, ["column_name"], "_v", QUARTILES, out="q")
    # One row per requested column even when the input has no rows.
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "_pos int, column_name string")
    return (
        names.join(summary, on="column_name", how="left")
        .orderBy("_pos")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            "mean",
            "std",
            "min",
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            "max",
        )
    )


def text_widths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Longest value of each text column in Unicode code points."""
    wide = df.agg(*[F.max(F.char_length(c)).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("max_length")) for c in columns]
    )
    return wide.select(F.explode(pairs).alias("s")).select("s.*")


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the sum of its non-null values (null if none)."""
    wide = df.agg(*[F.sum(c).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("total")) for c in columns]
    )
    return wide.select(F.explode(pairs).alias("s")).select("s.*")


def score_bounds(df: DataFrame, score: str = "SCORE") -> DataFrame:
    return df.agg(F.min(score).alias("min_score"), F.max(score).alias("max_score"))
