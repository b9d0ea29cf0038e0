"""Clean feed rows batch by batch as they stream in and append them to a Parquet
output partitioned by event_month then score_level.

Rows of a delivered file arrive in line order across batches. Each micro-batch
is cleaned like the batch job; the forward time fill then continues from the
last time seen for that file in earlier batches, read from a carry table (one row per
file: its last time). A batch writes the rows of its own files only. Both the output and
the carry are written under the batch id, so a batch replayed after a failure replaces its
own files: nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.bands import LOAD_THRESHOLDS
from scorelens.operators.clean import add_band_and_month, drop_all_null, fill_and_parse, fill_event_time
from scorelens.streaming.common import RunningTable, feed_stream, run_available
from scorelens.workspace import join

BATCH_KEY = "batch_id"


def _overwrite(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def clean_batch(batch: DataFrame, carry: DataFrame | None, thresholds=LOAD_THRESHOLDS) -> DataFrame:
    """Clean one batch; times still missing after the in-batch fill take the
    file's carried last time (``carry``: feed_file, last_time)."""
    parsed = fill_event_time(fill_and_parse(drop_all_null(batch)))
    if carry is not None:
        cols = parsed.columns
        parsed = parsed.join(carry.select("feed_file", "last_time"), "feed_file", "left").select(
            *[
                F.coalesce(F.col("EVENT_TIME"), F.col("last_time")).alias("EVENT_TIME") if c == "EVENT_TIME" else F.col(c)
                for c in cols
            ]
        )
    return add_band_and_month(parsed, thresholds)


def _batch_carry(batch: DataFrame) -> DataFrame:
    """Per file, the time of the latest line in this batch that has one of its own. Files
    without any keep what earlier batches have recorded."""
    timed = fill_and_parse(batch.select("feed_file", "line_no", "EVENT_TIME")).where(F.col("EVENT_TIME").isNotNull())
    return timed.groupBy("feed_file").agg(F.max_by("EVENT_TIME", "line_no").alias("last_time"))


def append_cleaned(
    spark: SparkSession,
    source: str,
    output_root: str,
    state_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
) -> None:
    """Clean every newly arrived feed file and append it to ``output_root``."""
    carried = RunningTable(spark, join(state_root, "carry"), ["feed_file"])

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_batch(batch, carried.read(before=batch_id), thresholds)
        _overwrite(cleaned.withColumn(BATCH_KEY, F.lit(batch_id)), output_root, ["event_month", "score_level", BATCH_KEY])
        carried.merge(_batch_carry(batch), batch_id)

    writer = feed_stream(spark, source).writeStream.foreachBatch(process)
    run_available(writer, join(state_root, "checkpoint"), "clean_append")


def read_appended(spark: SparkSession, output_root: str) -> DataFrame:
    """All cleaned rows appended so far, in the cleaned column order."""
    rows = spark.read.parquet(output_root)
    cols = [
        "feed_file", "line_no", "SCORE", "string_col_0", "EVENT_VALUE", "is_fraud", "EVENT_TIME",
        "string_col_2", "numeric_col_3", "string_col_3", "numeric_col_4", "string_col_4", "hit_rule",
        "is_correct_label", "score_level", "event_month",
    ]
    return rows.select(
        *[F.col(c).cast("timestamp_ntz").alias(c) if c == "EVENT_TIME" else F.col(c) for c in cols]
    )
