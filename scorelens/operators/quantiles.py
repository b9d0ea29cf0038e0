"""Exact quantiles per group without holding a group in one task.

Spark's exact ``percentile`` keeps one counter per distinct value and merges a group's
counters in a single task, so a group that holds most of the rows (the non-fraud side, say)
puts all of its distinct values into one task's memory. Here rows are counted per (group,
value), combining map-side, and the counts are range-partitioned by group and value and written
once. The totals of each range give the rank at which it starts, and the ranks inside it
follow from a running sum over its own counts.

The result equals ``percentile``: linear interpolation between the values at
ranks floor(p*(n-1)) and ceil(p*(n-1)) of the n non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.workspace import materialize

_G = "_q_group"
_V = "_q_value"
_C = "_q_count"
_R = "_q_range"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    out: str = "q",
    buckets: int | None = None,
) -> DataFrame:
    """One row per group of ``by`` that has a non-null ``value``: the ``by``
    columns and ``out``, the array of exact quantiles of ``value`` (as double)
    at ``probs``, in that order."""
    return group_summary(df, by, value, probs, out, buckets).where(F.col("count") > 0).select(*by, out)


def group_summary(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    out: str = "q",
    buckets: int | None = None,
) -> DataFrame:
    """One row per group of ``by``: the ``by`` columns, ``n`` (rows), ``count`` and
    ``null_count`` (rows with a non-null / null ``value``), ``mean``, ``std``
    (sample), ``min`` and ``max`` of ``value`` as double, and ``out``, its exact
    quantiles at ``probs`` (null when the group has no non-null value).

    The input is read once; everything comes from the written per-value counts. ``buckets``
    is the number of value ranges (default: the session's shuffle partitions). The deviation
    is summed around the mean, which keeps it as accurate as a pass over the rows."""
    probs = [float(p) for p in probs]
    if not probs or any(p < 0.0 or p > 1.0 for p in probs):
        raise ValueError("probs must be a non-empty list of values in [0, 1]")
    counts = _value_counts(df, list(by), value, buckets)
    known = F.when(F.col(_V).isNotNull(), F.col(_C)).otherwise(0)

    ranges = counts.groupBy(_G, _R).agg(
        F.sum(_C).alias("n"), F.sum(known).alias("count"), F.sum(F.col(_V) * F.col(_C)).alias("total"), F.min(_V).alias("min"), F.max(_V).alias("max")
    )
    group = Window.partitionBy(_G)
    earlier = group.orderBy(_R).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        _G,
        _R,
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"),
        F.sum("n").over(group).alias("n"),
        F.sum("count").over(group).alias("count"),
        F.try_divide(F.sum("total").over(group), F.sum("count").over(group)).alias("mean"),
        F.min("min").over(group).alias("min"),
        F.max("max").over(group).alias("max"),
    )

    upto = Window.partitionBy(_G, _R).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(ranges, [_G, _R]).withColumn("_end", F.col("_before") + F.sum(known).over(upto)).withColumn("_start", F.col("_end") - known)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col(_V)))

    totals = ["n", "count", "mean", "min", "max"]
    places = [F.lit(p) * (F.col("count") - 1) for p in probs]
    squares = F.sum(F.col(_C) * (F.col(_V) - F.col("mean")) * (F.col(_V) - F.col("mean")))
    ends = [f(at).alias(f"_{side}{i}") for i, place in enumerate(places) for side, f, at in (("lo", value_at, F.floor(place)), ("hi", value_at, F.ceil(place)))]
    found = ranked.groupBy(_G, *totals).agg(squares.alias("_squares"), *ends)

    def between(i: int, place: Column) -> Column:
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        return F.when(F.floor(place) == F.ceil(place), low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    quantiles = F.when(F.col("count") > 0, F.array(*[between(i, p) for i, p in enumerate(places)]))
    return found.select(
        *[F.col(_G)[c].alias(c) for c in by],
        "n",
        "count",
        (F.col("n") - F.col("count")).alias("null_count"),
        "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("std"),
        "min",
        "max",
        quantiles.alias(out),
    )


def _value_counts(df: DataFrame, by: list[str], value: str, ranges: int | None) -> DataFrame:
    """Rows per (group, value as double), null values included, with the number of the range
    they lie in; written once, so the input (and whatever produced it) runs a single time."""
    # A struct key joins groups whose keys hold nulls as equal.
    group = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("_all"))
    counts = df.groupBy(group.alias(_G), F.col(value).cast("double").alias(_V)).agg(F.count(F.lit(1)).alias(_C))
    order = [_G, _V]
    spread = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    return materialize(df.sparkSession, spread.withColumn(_R, F.spark_partition_id()), "quantile-counts")
