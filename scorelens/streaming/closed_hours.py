"""Publish each hour's volume and rule hits once, when no more rows can count for it.

An hour closes some days after its end. The clock is the time at which rows land, not the
times they carry, so a row dated in the future closes nothing. Open hours are kept as counts in
the stream's state and dropped from it when they close; rows that land later go to a table of
their own. Both outputs are append-only file sinks, so a stop loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.parsing import parse_event_time
from scorelens.functions.rules import rule_tokens
from scorelens.streaming.common import feed_stream, run_available
from scorelens.streaming.rule_hourly import VOLUME
from scorelens.tables import TXN_FEED_SCHEMA
from scorelens.workspace import join, path_exists

# Raw feed rows with the time at which they landed.
LANDED_FEED_SCHEMA = f"{TXN_FEED_SCHEMA}, landed_at timestamp_ntz"

OPEN_DAYS = 3
# How much later than others a row may arrive that landed before them.
DISORDER = "1 day"

# Seconds since 1970 of a time before all hours.
_BEFORE_ALL = -70_000_000_000

_COUNTS_SCHEMA = "hour_ends timestamp, rule string, n bigint"


def _utc(t: Column) -> Column:
    """A wall-clock time as an instant, as if the clock showed UTC; watermarks need instants."""
    # Names its argument once: Spark puts a whole expression, such as the parsing of a time, in
    # the place of every mention of it.
    return F.concat(t.cast("string"), F.lit("Z")).try_cast("timestamp")


def _hour_end(t: Column) -> Column:
    """The end of the hour that an instant lies in."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(t) / 3_600) + 1) * 3_600)


def _with_clock(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"clock": _utc(F.col("landed_at")), "hour_ends": _hour_end(_utc(parse_event_time("EVENT_TIME")))})


def _closes(open_days: int) -> Column:
    """When a row's hour closes; null for rows without an hour."""
    return F.timestamp_micros(F.unix_micros("hour_ends") + open_days * 86_400_000_000)


def open_counts(landed: DataFrame, open_days: int = OPEN_DAYS, disorder: str = DISORDER) -> DataFrame:
    """The stream's rows in time, counted per hour, and per hour and rule, until the hour closes."""
    # Rows without a landing time are never late.
    in_time = _with_clock(landed).where(F.coalesce("clock", F.timestamp_seconds(F.lit(_BEFORE_ALL))) <= _closes(open_days))
    keys = F.concat(F.array(F.lit(VOLUME)), F.coalesce(rule_tokens("hit_rule"), F.array().cast("array<string>")))
    # The hours' own times never close anything: their watermark lies far in the past.
    hours = in_time.select("hour_ends", F.explode(keys).alias("rule")).withWatermark("hour_ends", "36500 days")
    # All landing times move the clock; the filter behind it lets no row through.
    clock = landed.select(_utc(F.col("landed_at")).alias("clock")).withWatermark("clock", f"{open_days} days {disorder}")
    ticks = clock.where("clock < TIMESTAMP'0001-01-02'").select(F.col("clock").alias("hour_ends"), F.lit("").alias("rule"))
    return hours.union(ticks).groupBy("hour_ends", "rule").agg(F.count("*").alias("n"))


def publish_closed_hours(
    spark: SparkSession, source: str, output_root: str, state_root: str, open_days: int = OPEN_DAYS, disorder: str = DISORDER
) -> None:
    """Take in all newly landed files (``LANDED_FEED_SCHEMA``): publish the hours that close, and
    set late rows aside. Rows without a landing time are never late; they should come first."""
    # The later of the two watermarks is the clock's.
    policy = "spark.sql.streaming.multipleWatermarkPolicy"
    before = spark.conf.get(policy)
    spark.conf.set(policy, "max")
    try:
        counts = open_counts(feed_stream(spark, source, schema=LANDED_FEED_SCHEMA), open_days, disorder)
        hours = counts.writeStream.outputMode("append").format("parquet").option("path", join(output_root, "hours"))
        run_available(hours, join(state_root, "hours"), "closed_hours")
    finally:
        spark.conf.set(policy, before)
    landed = feed_stream(spark, source, schema=LANDED_FEED_SCHEMA)
    late = _with_clock(landed).where(F.col("clock") > _closes(open_days)).select(landed.columns)
    run_available(late.writeStream.format("parquet").option("path", join(output_root, "late")), join(state_root, "late"), "late_rows")


def end_stream(spark: SparkSession, source: str) -> None:
    """Add a row without data that lands after everything, so the next run closes all hours."""
    row = spark.createDataFrame([{}], TXN_FEED_SCHEMA).withColumn("landed_at", F.lit("9000-01-01").cast("timestamp_ntz"))
    row.write.mode("append").parquet(join(source, "end"))


def read_closed_hours(spark: SparkSession, output_root: str) -> DataFrame:
    """One row per closed hour: ``time_hour``, ``txn_count`` and the map ``rule_hits``."""
    path = join(output_root, "hours")
    counts = spark.read.schema(_COUNTS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _COUNTS_SCHEMA)
    start = F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(hour_ends) - 3600)")
    hits = F.collect_list(F.when(F.col("rule") != VOLUME, F.struct("rule", "n")))
    return counts.groupBy(start.alias("time_hour")).agg(
        F.sum(F.when(F.col("rule") == VOLUME, F.col("n"))).alias("txn_count"), F.map_from_entries(hits).alias("rule_hits")
    )


def read_late_rows(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows that landed after their hour had closed, as they came."""
    path = join(output_root, "late")
    return spark.read.schema(LANDED_FEED_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LANDED_FEED_SCHEMA)
