"""Nightly load: each day's newly landed files into one store, every line once.

A landing day is loaded by one run, which commits the day's rows and its log entry together
(see :mod:`scorelens.sources.committed`). A finished day is passed over; one that broke off left
nothing that readers see and is simply loaded again, with whatever thresholds hold then. The rows
of all days that are due are prepared by the same Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.bands import LOAD_THRESHOLDS
from scorelens.operators.clean import clean
from scorelens.plans.cleaning import KEPT_FEED_SQL, feed
from scorelens.sources.committed import ATTEMPT, CommittedTables
from scorelens.sources.inventory import first_landings
from scorelens.tables import FEED_FILES, TXN_FEED_SCHEMA, read_table
from scorelens.workspace import join, materialize, path_exists, run_folder, staged_copy

_LOG_SCHEMA = "landed_on date, files bigint, delivered_rows bigint, repeated_rows bigint, empty_rows bigint, loaded_rows bigint"
_ROWS_SCHEMA = TXN_FEED_SCHEMA.replace("is_fraud string", "is_fraud boolean").replace("EVENT_TIME string", "EVENT_TIME timestamp_ntz")


def load_days(spark: SparkSession, rows: DataFrame, files: DataFrame, days: Sequence[dt.date | None], store_root: str, thresholds: Sequence[int] = LOAD_THRESHOLDS) -> None:
    """Add the raw feed rows of some landing days to the store, in one run per day.

    ``files`` names the day (``landed_on``) of every ``feed_file``. The days are prepared together,
    so the number of Spark jobs doesn't grow with them; then their runs commit in the order of
    ``days``. Rows that agree in file and line number are copies of one line, which loads once.
    """
    tables = CommittedTables(spark, store_root)
    runs = [(day, tables.begin()) for day in days]
    ids = spark.createDataFrame([(day, run.id) for day, run in runs], f"day date, {ATTEMPT} string")
    run_files = materialize(spark, files.join(ids, F.col("landed_on").eqNullSafe(F.col("day"))).select("feed_file", "landed_on", ATTEMPT), "landed-files")
    wanted = rows.join(run_files, "feed_file", "left_semi").select(rows.columns)
    with staged_copy(spark, wanted.groupBy("feed_file", "line_no").agg(*[F.first(c).alias(c) for c in rows.columns[2:]], F.count("*").alias("copies")), "landed-lines") as lines:
        cleaned = clean(lines.drop("copies"), thresholds).join(run_files.drop("landed_on"), "feed_file")
        tables.write(cleaned.hint("rebalance", ATTEMPT, "event_month", "score_level"), "rows", ["event_month", "score_level"])
        stored = spark.read.schema(f"feed_file string, {ATTEMPT} string").option("basePath", join(store_root, "rows"))
        written = [run.folder("rows") for _, run in runs if path_exists(spark, run.folder("rows"))]
        loaded = stored.parquet(*written) if written else spark.createDataFrame([], f"feed_file string, {ATTEMPT} string")
        loaded = loaded.groupBy("feed_file").agg(F.count("*").alias("loaded"))
        counts = lines.groupBy("feed_file").agg(F.sum("copies").alias("delivered"), F.count("*").alias("lines"))
        of_files = run_files.join(counts, "feed_file").join(loaded, "feed_file", "left").withColumn("loaded", F.coalesce("loaded", F.lit(0)))
        figures = of_files.groupBy(ATTEMPT, "landed_on").agg(
            F.count("*").alias("files"), F.sum("delivered").alias("delivered_rows"), F.sum(F.col("delivered") - F.col("lines")).alias("repeated_rows"),
            F.sum(F.col("lines") - F.col("loaded")).alias("empty_rows"), F.sum("loaded").alias("loaded_rows"),
        )
        tables.write(figures, "log")
    for _, run in runs:
        run.commit()


def load_landed_days(spark: SparkSession, rows: DataFrame, listing: DataFrame, store_root: str, thresholds: Sequence[int] = LOAD_THRESHOLDS) -> DataFrame:
    """Load every landing day that the store lacks, oldest first, and return the log: one row per day.

    A file's day is that of its first landing in ``listing``; files that are not listed have
    none and load last.
    """
    tables = CommittedTables(spark, store_root)
    landed = first_landings(listing).select("feed_file", F.to_date("landed_at").alias("landed_on"))
    files = rows.select("feed_file").distinct().join(landed, "feed_file", "left")
    # One value per day; the days' files stay on the cluster.
    finished = {r[0] for r in tables.read("log", _LOG_SCHEMA).select("landed_on").collect()}
    days = [r[0] for r in files.select("landed_on").distinct().orderBy(F.asc_nulls_last("landed_on")).collect()]
    missing = [day for day in days if day not in finished]
    if missing:
        load_days(spark, rows, files, missing, store_root, thresholds)
    return tables.read("log", _LOG_SCHEMA).drop(ATTEMPT)


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """All rows of the finished days, cleaned, one per delivered line."""
    return CommittedTables(spark, store_root).read("rows", f"{_ROWS_SCHEMA}, score_level string, event_month date").drop(ATTEMPT)


def nightly_load(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the feed's landing days into a store (a fresh folder by default) and return its log."""
    store_root = store_root or run_folder(spark, "nightly")
    return load_landed_days(spark, feed(spark, folder), read_table(spark, folder, FEED_FILES), store_root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

NIGHTLY_LOAD_SQL = f"""
WITH landing AS (
  SELECT CASE WHEN member IS NULL THEN path ELSE path || '/' || member END AS feed_file, CAST(min(landed_at) AS DATE) AS landed_on
  FROM feed_files GROUP BY 1),
delivered AS (SELECT landed_on, feed_file, line_no FROM txn_feed LEFT JOIN landing USING (feed_file)),
loaded AS (SELECT DISTINCT landed_on, feed_file, line_no FROM ({KEPT_FEED_SQL}) LEFT JOIN landing USING (feed_file))
SELECT landed_on, count(DISTINCT feed_file) AS files, count(*) AS delivered_rows, count(*) - count(DISTINCT (feed_file, line_no)) AS repeated_rows,
       count(DISTINCT (feed_file, line_no)) - (SELECT count(*) FROM loaded l WHERE l.landed_on IS NOT DISTINCT FROM d.landed_on) AS empty_rows,
       (SELECT count(*) FROM loaded l WHERE l.landed_on IS NOT DISTINCT FROM d.landed_on) AS loaded_rows
FROM delivered d GROUP BY landed_on
"""
