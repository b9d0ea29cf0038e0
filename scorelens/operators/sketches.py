"""Frequent values in bounded memory, from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values each sketch remembers: counts are then off by less than 0.05 % of the rows.
TRACKED_VALUES = 10_000


def approx_top(df: DataFrame, column: str, n: int = 5, tracked: int = TRACKED_VALUES) -> DataFrame:
    """Up to ``n`` values (null is one) ranked by estimated count, ties by smaller value, null last."""
    found = df.select(F.col(column).alias("value")).agg(F.expr(f"approx_top_k(value, {n}, {tracked})").alias("top"))
    # The window sees at most ``n`` rows.
    order = Window.orderBy(F.col("count").desc(), F.col("item").asc_nulls_last())
    return found.selectExpr("inline(top)").select(
        F.row_number().over(order).alias("rank"), F.col("item").alias(column), F.col("count").alias("n")
    )
