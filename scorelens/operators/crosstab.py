"""Monthly cross-tab of the daily extract: month x fraud flag x score band.

The wide form is one aggregation pass with conditional aggregates per cell (no
pivot discovery job, no joins of three pivots); a cell with no rows is null in
all three of its measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.bands import LOAD_LABELS, LOAD_THRESHOLDS, load_band
from scorelens.functions.timeparts import month_start

# Fraud flag values in column order, with the name used in column names.
FLAG_CELLS = [(True, "true"), (False, "false"), (None, "null")]


def banded_months(df: DataFrame, date_col: str = "EVENT_DATE") -> DataFrame:
    """Add event_month (first day of the month) and the loader band of the raw score."""
    return df.withColumn("event_month", month_start(date_col)).withColumn(
        "score_level", load_band("SCORE", LOAD_THRESHOLDS)
    )


def monthly_long(df: DataFrame) -> DataFrame:
    """Per (event_month, is_fraud, score_level): rows, amount total (0 if none), mean score."""
    return (
        banded_months(df)
        .groupBy("event_month", "is_fraud", "score_level")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.coalesce(F.sum("EVENT_VALUE"), F.lit(0)).cast("bigint").alias("event_value_sum"),
            F.avg("SCORE").alias("score_mean"),
        )
    )


def _flag_is(value: bool | None) -> Column:
    f = F.col("is_fraud")
    return f.isNull() if value is None else f == F.lit(value)


def monthly_crosstab(df: DataFrame) -> DataFrame:
    """One row per month; for every flag x band cell its count, amount sum and mean score."""
    rows = banded_months(df).where(F.col("event_month").isNotNull())
    aggs = []
    for flag, flag_name in FLAG_CELLS:
        for band in LOAD_LABELS:
            cell = _flag_is(flag) & (F.col("score_level") == F.lit(band))
            name = f"{flag_name}_{band}"
            n = F.count_if(cell)
            aggs += [
                F.when(n > 0, n).alias(name),
                F.when(n > 0, F.coalesce(F.sum(F.when(cell, F.col("EVENT_VALUE"))), F.lit(0)))
                .cast("bigint")
                .alias(f"{name}_sum"),
                F.avg(F.when(cell, F.col("SCORE"))).alias(f"{name}_mean"),
            ]
    return rows.groupBy("event_month").agg(*aggs).orderBy("event_month")
