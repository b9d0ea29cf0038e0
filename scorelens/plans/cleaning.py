"""Cleaning jobs over the raw transaction feed.

Each job takes a SparkSession and the folder holding the input tables. The SQL
constants state the same results for DuckDB over the tables registered as views
under their names; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.bands import LOAD_THRESHOLDS, load_band
from scorelens.functions.parsing import parse_event_time, parse_flag
from scorelens.operators import clean as cleaning
from scorelens.tables import TXN_FEED, read_table


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TXN_FEED)


def cleaned_feed(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = LOAD_THRESHOLDS
) -> DataFrame:
    """Raw feed cleaned with the time fill running per delivered file."""
    return cleaning.clean(feed(spark, folder), thresholds)


def cleaned_feed_unfilled(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = LOAD_THRESHOLDS
) -> DataFrame:
    """The cleaned rows before the time fill: same rows and same values in every
    column but EVENT_TIME, from one scan with no shuffle. Figures that do not look
    at the time (score and amount ranges, flag totals) are taken from it."""
    return cleaning.clean(feed(spark, folder), thresholds, fill="none")


def cleaned_feed_batches(
    spark: SparkSession, folder: str, batch_rows: int = cleaning.BATCH_ROWS
) -> DataFrame:
    """Raw feed cleaned with the time fill restarting every ``batch_rows`` rows of a file."""
    return cleaning.clean(feed(spark, folder), batch_rows=batch_rows)


def feed_without_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that carry at least one data field."""
    return cleaning.drop_all_null(feed(spark, folder))


def parsed_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fraud flag text next to its boolean reading."""
    return feed(spark, folder).select(
        "feed_file",
        "line_no",
        F.col("is_fraud").alias("is_fraud_raw"),
        parse_flag("is_fraud").alias("is_fraud"),
    )


def parsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event time text next to its timestamp reading."""
    return feed(spark, folder).select(
        "feed_file",
        "line_no",
        F.col("EVENT_TIME").alias("EVENT_TIME_raw"),
        parse_event_time("EVENT_TIME").alias("EVENT_TIME"),
    )


def _times(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    rows = feed(spark, folder).select(
        "feed_file", "line_no", parse_event_time("EVENT_TIME").alias("EVENT_TIME")
    )
    return cleaning.fill_event_time(rows, mode=mode)


def forward_filled_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event times forward-filled in file order (no rows dropped)."""
    return _times(spark, folder, "ffill")


def both_way_filled_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event times forward-filled, then leading gaps filled backward, per file."""
    return _times(spark, folder, "ffill_bfill")


def load_bands(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = LOAD_THRESHOLDS
) -> DataFrame:
    """Loader score bands (left-closed) of every raw row."""
    score = F.coalesce(F.col("SCORE"), F.lit(0).cast("bigint"))
    return feed(spark, folder).select(
        "feed_file", "line_no", score.alias("SCORE"), load_band(score, thresholds).alias("score_level")
    )


def dashboard_bands(spark: SparkSession, folder: str, low: int = 1000, mid: int = 1500) -> DataFrame:
    """Cleaned rows re-banded with the dashboards' right-closed Low/Mid/High."""
    return cleaning.rebanded(cleaned_feed(spark, folder), low, mid)


def shifted_scores(spark: SparkSession, folder: str, adj: int = 250) -> DataFrame:
    """Cleaned rows with ``adjusted_score = SCORE + adj``."""
    return cleaning.with_score_shift(cleaned_feed(spark, folder), adj)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned rows in (feed_file, line_no) order.

    All earlier rows of a file are among the first rows too, so only these are filled.
    """
    rows = cleaning.fill_and_parse(feed_without_empty_rows(spark, folder))
    first = rows.orderBy("feed_file", "line_no").limit(n)
    # The window runs over at most ``n`` rows.
    so_far = Window.partitionBy("feed_file").orderBy("line_no")
    filled = first.withColumn("EVENT_TIME", F.last("EVENT_TIME", ignorenulls=True).over(so_far))
    return cleaning.add_band_and_month(filled)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Shared pieces first, then one text per job.

# Event time text accepted by the feed, after trimming white space.
_TIME_TEXT = r"regexp_replace(EVENT_TIME, '^\s+|\s+$', '', 'g')"
PARSED_TIME_SQL = (
    f"CASE WHEN regexp_full_match({_TIME_TEXT}, "
    r"'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') "
    f"AND substr({_TIME_TEXT}, 12, 2) <= '23' "
    f"THEN try_cast({_TIME_TEXT} AS TIMESTAMP) END"
)

# Raw rows with at least one data field.
KEPT_FEED_SQL = """
SELECT * FROM txn_feed
WHERE COALESCE(CAST(SCORE AS VARCHAR), string_col_0, CAST(EVENT_VALUE AS VARCHAR), is_fraud,
               EVENT_TIME, string_col_2, CAST(numeric_col_3 AS VARCHAR), string_col_3,
               CAST(numeric_col_4 AS VARCHAR), string_col_4, hit_rule,
               CAST(is_correct_label AS VARCHAR)) IS NOT NULL
"""

# Cleaned feed as a CTE named ``cleaned``; PARTITION is the fill scope.
_CLEANED_TEMPLATE = """
WITH kept AS ({kept}),
parsed AS (
  SELECT feed_file, line_no{batch_col},
         COALESCE(SCORE, 0) AS SCORE,
         COALESCE(string_col_0, 'unknown') AS string_col_0,
         COALESCE(EVENT_VALUE, 0) AS EVENT_VALUE,
         COALESCE(is_fraud IN ('True', '1'), false) AS is_fraud,
         {time} AS EVENT_TIME,
         COALESCE(string_col_2, 'unknown') AS string_col_2,
         numeric_col_3,
         COALESCE(string_col_3, 'unknown') AS string_col_3,
         numeric_col_4,
         COALESCE(string_col_4, 'unknown') AS string_col_4,
         CASE WHEN hit_rule IS NULL OR hit_rule = '' THEN 'unknown' ELSE hit_rule END AS hit_rule,
         is_correct_label{keep_col}
  FROM kept
),
filled AS (
  SELECT * REPLACE (last_value(EVENT_TIME IGNORE NULLS) OVER (
           PARTITION BY {partition} ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS EVENT_TIME)
  FROM parsed
),
cleaned AS (
  SELECT feed_file, line_no, SCORE, string_col_0, EVENT_VALUE, is_fraud, EVENT_TIME,
         string_col_2, numeric_col_3, string_col_3, numeric_col_4, string_col_4, hit_rule,
         is_correct_label,
         CASE WHEN SCORE < 500 THEN 'low' WHEN SCORE < 1500 THEN 'mid' ELSE 'high' END AS score_level,
         CAST(date_trunc('month', EVENT_TIME) AS DATE) AS event_month
  FROM filled{keep_filter}
)
"""

CLEANED_FEED_CTE = _CLEANED_TEMPLATE.format(
    kept=KEPT_FEED_SQL,
    batch_col="",
    time=PARSED_TIME_SQL,
    partition="feed_file",
    keep_col="",
    keep_filter="",
)

CLEANED_FEED_SQL = CLEANED_FEED_CTE + "SELECT * FROM cleaned"

# Batches of 500,000 rows per file, cut before empty rows are dropped.
CLEANED_FEED_BATCHES_SQL = (
    _CLEANED_TEMPLATE.format(
        kept="""SELECT *, (row_number() OVER (PARTITION BY feed_file ORDER BY line_no) - 1) // 500000
                 AS batch_no FROM txn_feed""",
        batch_col=", batch_no",
        time=PARSED_TIME_SQL,
        partition="feed_file, batch_no",
        keep_col=""",
         COALESCE(CAST(SCORE AS VARCHAR), string_col_0, CAST(EVENT_VALUE AS VARCHAR), is_fraud,
               EVENT_TIME, string_col_2, CAST(numeric_col_3 AS VARCHAR), string_col_3,
               CAST(numeric_col_4 AS VARCHAR), string_col_4, hit_rule,
               CAST(is_correct_label AS VARCHAR)) IS NOT NULL AS keep""",
        keep_filter=" WHERE keep",
    )
    + "SELECT * FROM cleaned"
)

FEED_WITHOUT_EMPTY_ROWS_SQL = KEPT_FEED_SQL

PARSED_FLAGS_SQL = """
SELECT feed_file, line_no, is_fraud AS is_fraud_raw,
       COALESCE(is_fraud IN ('True', '1'), false) AS is_fraud
FROM txn_feed
"""

PARSED_TIMES_SQL = f"""
SELECT feed_file, line_no, EVENT_TIME AS EVENT_TIME_raw, {PARSED_TIME_SQL} AS EVENT_TIME
FROM txn_feed
"""

FORWARD_FILLED_TIMES_SQL = f"""
SELECT feed_file, line_no,
       last_value(t IGNORE NULLS) OVER (PARTITION BY feed_file ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS EVENT_TIME
FROM (SELECT feed_file, line_no, {PARSED_TIME_SQL} AS t FROM txn_feed)
"""

BOTH_WAY_FILLED_TIMES_SQL = f"""
SELECT feed_file, line_no,
       COALESCE(
         last_value(t IGNORE NULLS) OVER (PARTITION BY feed_file ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         first_value(t IGNORE NULLS) OVER (PARTITION BY feed_file ORDER BY line_no
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS EVENT_TIME
FROM (SELECT feed_file, line_no, {PARSED_TIME_SQL} AS t FROM txn_feed)
"""

LOAD_BANDS_SQL = """
SELECT feed_file, line_no, COALESCE(SCORE, 0) AS SCORE,
       CASE WHEN COALESCE(SCORE, 0) < 500 THEN 'low'
            WHEN COALESCE(SCORE, 0) < 1500 THEN 'mid' ELSE 'high' END AS score_level
FROM txn_feed
"""

DASHBOARD_BANDS_SQL = CLEANED_FEED_CTE + """
SELECT * REPLACE (CASE WHEN SCORE <= 1000 THEN 'Low' WHEN SCORE <= 1500 THEN 'Mid'
                       ELSE 'High' END AS score_level)
FROM cleaned
"""

SHIFTED_SCORES_SQL = CLEANED_FEED_CTE + "SELECT *, SCORE + 250 AS adjusted_score FROM cleaned"

PREVIEW_ROWS_SQL = CLEANED_FEED_CTE + "SELECT * FROM cleaned ORDER BY feed_file, line_no LIMIT 5"
