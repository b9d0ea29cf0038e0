"""Detection rule statistics: which rules fired, hits and hit rates per hour.

Rules stay in long form (one row per row x token) until the end, so the
statistics cost one exploded aggregation instead of a 200-column intermediate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.functions.parsing import parse_event_time
from scorelens.functions.rules import rule_tokens
from scorelens.functions.timeparts import truncate_time


def rule_long(df: DataFrame, keys: Sequence[str] = ("feed_file", "line_no")) -> DataFrame:
    """One row per (input row, distinct token of hit_rule)."""
    return df.select(*keys, F.explode(rule_tokens("hit_rule")).alias("rule"))


def with_hour(df: DataFrame, time_col: str = "EVENT_TIME") -> DataFrame:
    """Add time_hour (start of the hour of the parsed time) and drop rows without one."""
    dtype = dict(df.dtypes)[time_col]
    t = parse_event_time(time_col) if dtype == "string" else F.col(time_col)
    return df.withColumn("time_hour", truncate_time(t, "hour")).where(F.col("time_hour").isNotNull())


def hourly_volume(df: DataFrame) -> DataFrame:
    """Rows per hour (rows with no parseable time left out)."""
    return with_hour(df).groupBy("time_hour").agg(F.count(F.lit(1)).alias("txn_count"))


def hourly_hits(df: DataFrame) -> DataFrame:
    """Per (time_hour, rule) with at least one hit: rows whose tokens include the rule."""
    hours = with_hour(df).select("time_hour", F.explode(rule_tokens("hit_rule")).alias("rule"))
    return hours.groupBy("time_hour", "rule").agg(F.count(F.lit(1)).alias("hit_count"))


def hourly_rates(df: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """Every hour with rows x every known rule: txn_count, hit_count (0 if none), hit_rate.

    ``rule_codes`` is the bounded rule vocabulary; each hour row is expanded by
    a generator over it (no join of hours with rules).
    """
    volume = hourly_volume(df)
    grid = volume.select(
        "time_hour", "txn_count", F.explode(F.array(*[F.lit(r) for r in rule_codes])).alias("rule")
    )
    return rates_from(grid, hourly_hits(df))


def rates_from(grid: DataFrame, hits: DataFrame) -> DataFrame:
    joined = grid.join(hits, on=["time_hour", "rule"], how="left")
    hit = F.coalesce(F.col("hit_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "time_hour",
        "rule",
        "txn_count",
        hit.alias("hit_count"),
        (hit / F.col("txn_count")).alias("hit_rate"),
    )


def rule_flags(df: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """The rows plus one 0/1 column per rule code (columns in the vocabulary's order)."""
    tokens = rule_tokens("hit_rule")
    return df.select(
        "*",
        *[F.coalesce(F.array_contains(tokens, r), F.lit(False)).cast("int").alias(r) for r in rule_codes],
    )


def report_wide(rates: DataFrame, rule_codes: Sequence[str]) -> DataFrame:
    """Hourly report, one row per hour: per rule its hit count and rate, then the volume.

    Columns are ``<rule>_ヒット数`` and ``<rule>_ヒット率`` ordered by (rule, measure),
    then ``取引量``; the pivot gets the vocabulary so it needs no discovery pass.
    """
    wide = rates.groupBy("time_hour", "txn_count").pivot("rule", list(rule_codes)).agg(
        F.first("hit_count").alias("hits"), F.first("hit_rate").alias("rate")
    )
    columns = [
        F.col(f"{rule}_{measure}").alias(f"{rule}_{title}")
        for rule in sorted(rule_codes)
        for measure, title in (("hits", "ヒット数"), ("rate", "ヒット率"))
    ]
    return wide.select("time_hour", *columns, F.col("txn_count").alias("取引量"))
