"""Running totals over streamed feed rows: rows seen, numeric sums, top categories.

The stream keeps one running row per raw category value (count and the two
numeric sums); a batch writes only the categories it has changed. The final figures sum
the latest rows, and the top five are read off the same table, so the state grows with the
number of categories, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.streaming.common import RunningTable, feed_stream, run_available
from scorelens.workspace import join

TOP = 5


def per_category(rows: DataFrame) -> DataFrame:
    return rows.groupBy("string_col_0").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("numeric_col_3").alias("s3"),
        F.sum("numeric_col_4").alias("s4"),
    )


def update_totals(spark: SparkSession, source: str, state_root: str) -> None:
    """Fold newly arrived feed files into the running per-category totals."""
    changed = per_category(feed_stream(spark, source))
    writer = changed.writeStream.outputMode("update").foreachBatch(_running_totals(spark, state_root).merge)
    run_available(writer, join(state_root, "checkpoint"), "stream_totals")


def _running_totals(spark: SparkSession, state_root: str) -> RunningTable:
    return RunningTable(spark, join(state_root, "categories"), ["string_col_0"])


def totals_from(categories: DataFrame) -> DataFrame:
    """One row: total_rows, sums of numeric_col_3 and numeric_col_4, top five categories.

    The top five are a global top-k (each task keeps its best five); only those
    five rows are gathered into the list, never the whole category table.
    """
    top = (
        categories.where(F.col("string_col_0").isNotNull())
        .orderBy(F.col("n").desc(), F.col("string_col_0").asc())
        .limit(TOP)
        .select("string_col_0", F.lit(True).alias("_top"))
    )
    # At most TOP rows: a bounded broadcast.
    marked = categories.join(F.broadcast(top), "string_col_0", "left")
    ranked = F.array_sort(
        F.collect_list(F.when(F.col("_top"), F.struct((-F.col("n")).alias("k"), "string_col_0", "n")))
    )
    return marked.agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum("s3").cast("bigint").alias("sum_numeric_col_3"),
        F.sum("s4").cast("bigint").alias("sum_numeric_col_4"),
        F.transform(ranked, lambda e: F.struct(e["string_col_0"].alias("string_col_0"), e["n"].alias("n"))).alias(
            "top_categories"
        ),
    )


def current_totals(spark: SparkSession, state_root: str) -> DataFrame:
    return totals_from(_running_totals(spark, state_root).read())
