"""Hourly rule hits and rates kept up to date while feed rows stream in.

One streaming aggregation keyed by (time_hour, rule) carries both the hourly
volume (under an empty rule marker) and the per-rule hits, so late rows simply
update their hour: no watermark drops them. The running aggregate has one row
per hour and fired rule; each micro-batch writes the rows it has changed, and the final
rates join the latest ones with the rule book exactly as the batch job does. Counts of all
hours stay in the stream's state; :mod:`scorelens.streaming.closed_hours` lets go of old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.rules import rule_tokens
from scorelens.operators.rules import rates_from, with_hour
from scorelens.streaming.common import RunningTable, feed_stream, run_available
from scorelens.workspace import join

# Rule value that marks the hourly volume row.
VOLUME = ""


def hourly_counts(rows: DataFrame) -> DataFrame:
    """(time_hour, rule, n): n rows per hour under VOLUME, hits per rule otherwise."""
    keys = F.concat(F.array(F.lit(VOLUME)), F.coalesce(rule_tokens("hit_rule"), F.array().cast("array<string>")))
    return (
        with_hour(rows)
        .select("time_hour", F.explode(keys).alias("rule"))
        .groupBy("time_hour", "rule")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rates_from_counts(counts: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    volume = counts.where(F.col("rule") == VOLUME).select("time_hour", F.col("n").alias("txn_count"))
    hits = counts.where(F.col("rule") != VOLUME).select("time_hour", "rule", F.col("n").alias("hit_count"))
    grid = volume.select(
        "time_hour", "txn_count", F.explode(F.array(*[F.lit(r) for r in rule_codes])).alias("rule")
    )
    return rates_from(grid, hits)


def update_rule_hourly(spark: SparkSession, source: str, state_root: str) -> None:
    """Fold every newly arrived feed file into the running hourly counts."""
    counts = hourly_counts(feed_stream(spark, source))
    writer = counts.writeStream.outputMode("update").foreachBatch(_running_counts(spark, state_root).merge)
    run_available(writer, join(state_root, "checkpoint"), "rule_hourly")


def _running_counts(spark: SparkSession, state_root: str) -> RunningTable:
    return RunningTable(spark, join(state_root, "counts"), ["time_hour", "rule"])


def current_rates(spark: SparkSession, state_root: str, rule_codes: Sequence[str]) -> DataFrame:
    """Hit count and rate of every known rule in every hour seen so far."""
    return rates_from_counts(_running_counts(spark, state_root).read(), rule_codes)
