"""Exploration jobs over the cleaned feed: the questions the dashboards answer.

Each job takes a SparkSession and the folder of input tables; the SQL constants
state the same results for DuckDB over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import explore, filters, sketches
from scorelens.operators.clean import rebanded
from scorelens.operators.discovery import column_roles
from scorelens.plans.cleaning import CLEANED_FEED_CTE, cleaned_feed, cleaned_feed_unfilled, feed

# Columns profiled by describe_columns.
PROFILED_COLUMNS = ["SCORE", "EVENT_VALUE", "numeric_col_3", "numeric_col_4"]
# Text columns whose widths size a store.
TEXT_COLUMNS = ["string_col_0", "string_col_2", "string_col_3", "string_col_4", "hit_rule", "score_level"]
# Dashboard filter used by the row counts and the filter job: both flags, two upper bands.
DASHBOARD_FLAGS = [True, False]
DASHBOARD_LEVELS = ["Mid", "High"]
# Rows per top list and per trend.
TOP_LIST_SIZE = 100
TREND_TOP_SIZE = 10


def top_by_count(spark: SparkSession, folder: str, n: int = TOP_LIST_SIZE) -> DataFrame:
    """The ``n`` categories with the most rows."""
    return explore.top_values(cleaned_feed_unfilled(spark, folder), "string_col_0", n, out="row_count")


def top_by_value(spark: SparkSession, folder: str, n: int = TOP_LIST_SIZE) -> DataFrame:
    """The ``n`` categories with the largest amount total."""
    top = explore.top_values(
        cleaned_feed_unfilled(spark, folder), "string_col_0", n, "EVENT_VALUE", out="event_value_sum"
    )
    return top.select("string_col_0", F.col("event_value_sum").cast("bigint"))


def trend(spark: SparkSession, folder: str, unit: str, by_value: bool, n: int = TREND_TOP_SIZE) -> DataFrame:
    out = explore.trend(
        cleaned_feed(spark, folder), unit, measure="EVENT_VALUE" if by_value else None, n=n
    )
    return out.select("time_agg", "category_group", F.col("value_agg").cast("bigint"))


def trend_count_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month for the top 10 categories by count, the rest as 'Other'."""
    return trend(spark, folder, "month", False)


def trend_count_week(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per Monday-started week for the top 10 categories by count, the rest as 'Other'."""
    return trend(spark, folder, "week", False)


def trend_count_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day for the top 10 categories by count, the rest as 'Other'."""
    return trend(spark, folder, "day", False)


def trend_value_month(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per month for the top 10 categories by amount, the rest as 'Other'."""
    return trend(spark, folder, "month", True)


def trend_value_week(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per week for the top 10 categories by amount, the rest as 'Other'."""
    return trend(spark, folder, "week", True)


def trend_value_day(spark: SparkSession, folder: str) -> DataFrame:
    """Amount per day for the top 10 categories by amount, the rest as 'Other'."""
    return trend(spark, folder, "day", True)


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ISO weekday and hour of day."""
    return explore.weekday_hour_counts(cleaned_feed(spark, folder))


def fraud_rate_topn(spark: SparkSession, folder: str, n: int = TREND_TOP_SIZE) -> DataFrame:
    """Fraud count and rate of the ``n`` most frequent categories."""
    return explore.fraud_rate_top(cleaned_feed_unfilled(spark, folder), "string_col_0", n)


def amount_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Amounts in equal-width bins over their range, fraud and normal counted apart."""
    return explore.fixed_bins(
        spark, cleaned_feed_unfilled(spark, folder), F.col("EVENT_VALUE"), bins,
        bounds_from=cleaned_feed_unfilled(spark, folder),
    )


def amount_box(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five-number summary of amounts per fraud flag."""
    return explore.five_numbers(cleaned_feed_unfilled(spark, folder))


# Sketch accuracy for the approximate summary: rank error about n / 10,000.
APPROX_ACCURACY = 10_000


def approx_amount_box(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary of amounts per fraud flag with sketched quartiles."""
    return explore.five_numbers(cleaned_feed_unfilled(spark, folder), accuracy=APPROX_ACCURACY)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the numeric columns of the cleaned rows."""
    return explore.profile(cleaned_feed_unfilled(spark, folder), PROFILED_COLUMNS)


def string_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Longest value per text column of the cleaned rows."""
    return explore.text_widths(cleaned_feed_unfilled(spark, folder), TEXT_COLUMNS)


def score_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest cleaned score (slider bounds)."""
    return explore.score_bounds(cleaned_feed_unfilled(spark, folder))


def numeric_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of every ``numeric_*`` column over the raw rows."""
    raw = feed(spark, folder)
    return explore.column_totals(raw, [c for c in raw.columns if c.startswith("numeric_")])


def category_top5(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent raw category values (null is a value of its own)."""
    return explore.ranked_top_values(feed(spark, folder), "string_col_0", 5)


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rebanded(cleaned_feed(spark, folder))


def dashboard_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Re-banded rows kept by the chosen fraud flags and bands."""
    return filters.where_in(
        dashboard_rows(spark, folder), {"is_fraud": DASHBOARD_FLAGS, "score_level": DASHBOARD_LEVELS}
    )


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows and rows left after the dashboard filter, in one pass."""
    rows = rebanded(cleaned_feed_unfilled(spark, folder))
    kept = filters.member_of(F.col("is_fraud"), DASHBOARD_FLAGS) & filters.member_of(
        F.col("score_level"), DASHBOARD_LEVELS
    )
    return rows.agg(F.count(F.lit(1)).alias("source_count"), F.count_if(kept).alias("filtered_count"))


def dimension_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of the two most frequent categories in the high band, matched as text."""
    rows = cleaned_feed(spark, folder)
    picks = [r[0] for r in explore.top_values(cleaned_feed_unfilled(spark, folder), "string_col_0", 2).select("string_col_0").collect()]
    return filters.where_text_in(rows, {"string_col_0": picks, "score_level": ["high"]})


def where_columns_read(spark: SparkSession, folder: str) -> DataFrame:
    """Selected columns of fraud rows in the mid and high bands."""
    rows = cleaned_feed(spark, folder)
    kept = filters.where_in(rows, {"is_fraud": [True], "score_level": ["mid", "high"]})
    return kept.select("EVENT_TIME", "SCORE", "string_col_0", "EVENT_VALUE", "is_fraud", "score_level")


def distinct_values(spark: SparkSession, folder: str, column: str = "string_col_0") -> DataFrame:
    """Sorted distinct values of a column for a picker, at most 500."""
    return filters.distinct_values(cleaned_feed_unfilled(spark, folder), column)


def column_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Roles of the cleaned table's columns."""
    return column_roles(spark, cleaned_feed_unfilled(spark, folder))


def parquet_preview(spark: SparkSession, folder: str) -> DataFrame:
    """High-band rows with a few columns."""
    rows = cleaned_feed(spark, folder).where(F.col("score_level") == "high")
    return rows.select("feed_file", "line_no", "SCORE", "string_col_0", "EVENT_VALUE", "is_fraud", "EVENT_TIME")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _top_sql(measure: str, n: int) -> str:
    return (
        f"SELECT string_col_0 FROM cleaned GROUP BY string_col_0 "
        f"ORDER BY {measure} DESC, string_col_0 ASC NULLS LAST LIMIT {n}"
    )


TOP_BY_COUNT_SQL = CLEANED_FEED_CTE + """
SELECT string_col_0, count(*) AS row_count FROM cleaned GROUP BY string_col_0
ORDER BY row_count DESC, string_col_0 LIMIT 100
"""

TOP_BY_VALUE_SQL = CLEANED_FEED_CTE + """
SELECT string_col_0, CAST(sum(EVENT_VALUE) AS BIGINT) AS event_value_sum FROM cleaned
GROUP BY string_col_0 ORDER BY sum(EVENT_VALUE) DESC, string_col_0 LIMIT 100
"""


def _trend_sql(unit: str, by_value: bool) -> str:
    measure = "sum(EVENT_VALUE)" if by_value else "count(*)"
    return CLEANED_FEED_CTE + f"""
, top AS ({_top_sql(measure, 10)})
SELECT CAST(date_trunc('{unit}', EVENT_TIME) AS TIMESTAMP) AS time_agg,
       CASE WHEN string_col_0 IN (SELECT string_col_0 FROM top) THEN string_col_0 ELSE 'Other' END
         AS category_group,
       CAST({measure} AS BIGINT) AS value_agg
FROM cleaned GROUP BY ALL
"""


TREND_COUNT_MONTH_SQL = _trend_sql("month", False)
TREND_COUNT_WEEK_SQL = _trend_sql("week", False)
TREND_COUNT_DAY_SQL = _trend_sql("day", False)
TREND_VALUE_MONTH_SQL = _trend_sql("month", True)
TREND_VALUE_WEEK_SQL = _trend_sql("week", True)
TREND_VALUE_DAY_SQL = _trend_sql("day", True)

WEEKDAY_HOUR_HEATMAP_SQL = CLEANED_FEED_CTE + """
SELECT CAST(isodow(EVENT_TIME) AS BIGINT) AS day_of_week, CAST(hour(EVENT_TIME) AS BIGINT) AS hour_of_day,
       count(*) AS record_count,
       list_extract(['月', '火', '水', '木', '金', '土', '日'], isodow(EVENT_TIME)) AS day_of_week_str
FROM cleaned GROUP BY ALL
"""

FRAUD_RATE_TOPN_SQL = CLEANED_FEED_CTE + """
SELECT string_col_0, count(*) AS total_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate
FROM cleaned GROUP BY string_col_0 ORDER BY total_count DESC, string_col_0 LIMIT 10
"""


def histogram_sql(value: str, source: str = "cleaned") -> str:
    """Reference text of a 100-bin histogram of ``value`` split by is_fraud."""
    return f"""
, x AS (SELECT {value} AS x, is_fraud FROM {source} WHERE {value} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
binned AS (
  SELECT CASE WHEN hi = lo THEN 99 ELSE least((x - lo) * 100 // (hi - lo), 99) END AS bin, is_fraud
  FROM x, b)
SELECT CAST(r.bin AS INTEGER) AS bin, b.lo + (r.bin + 0.5) * (b.hi - b.lo) / 100 AS bin_center,
       count(binned.bin) FILTER (WHERE NOT binned.is_fraud) AS normal_count,
       count(binned.bin) FILTER (WHERE binned.is_fraud) AS fraud_count
FROM (SELECT range AS bin FROM range(100)) r CROSS JOIN b LEFT JOIN binned ON binned.bin = r.bin
GROUP BY r.bin, b.lo, b.hi
"""


AMOUNT_HISTOGRAM_SQL = CLEANED_FEED_CTE + histogram_sql("EVENT_VALUE")

AMOUNT_BOX_SQL = CLEANED_FEED_CTE + """
SELECT is_fraud, count(*) AS n, CAST(min(EVENT_VALUE) AS DOUBLE) AS min,
       quantile_cont(EVENT_VALUE, 0.25) AS q1, quantile_cont(EVENT_VALUE, 0.5) AS median,
       quantile_cont(EVENT_VALUE, 0.75) AS q3, CAST(max(EVENT_VALUE) AS DOUBLE) AS max
FROM cleaned GROUP BY is_fraud
"""

DESCRIBE_COLUMNS_SQL = CLEANED_FEED_CTE + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count,
       avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"""
    for c in PROFILED_COLUMNS
)

STRING_WIDTHS_SQL = CLEANED_FEED_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length FROM cleaned"
    for c in TEXT_COLUMNS
)

SCORE_BOUNDS_SQL = CLEANED_FEED_CTE + "SELECT min(SCORE) AS min_score, max(SCORE) AS max_score FROM cleaned"

NUMERIC_SUMS_SQL = """
SELECT 'numeric_col_3' AS column_name, CAST(sum(numeric_col_3) AS BIGINT) AS total FROM txn_feed
UNION ALL
SELECT 'numeric_col_4', CAST(sum(numeric_col_4) AS BIGINT) FROM txn_feed
"""

CATEGORY_TOP5_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, string_col_0 ASC NULLS LAST) AS INTEGER) AS rank,
       string_col_0, n
FROM (SELECT string_col_0, count(*) AS n FROM txn_feed GROUP BY string_col_0)
ORDER BY n DESC, string_col_0 ASC NULLS LAST LIMIT 5
"""

_DASHBOARD_ROWS = CLEANED_FEED_CTE + """
, dashboard AS (
  SELECT * REPLACE (CASE WHEN SCORE <= 1000 THEN 'Low' WHEN SCORE <= 1500 THEN 'Mid'
                         ELSE 'High' END AS score_level)
  FROM cleaned)
"""

DASHBOARD_FILTER_SQL = _DASHBOARD_ROWS + """
SELECT * FROM dashboard WHERE is_fraud IN (true, false) AND score_level IN ('Mid', 'High')
"""

ROW_COUNTS_SQL = _DASHBOARD_ROWS + """
SELECT count(*) AS source_count,
       count(*) FILTER (WHERE is_fraud IN (true, false) AND score_level IN ('Mid', 'High'))
         AS filtered_count
FROM dashboard
"""

DIMENSION_FILTER_SQL = CLEANED_FEED_CTE + f"""
, top AS ({_top_sql("count(*)", 2)})
SELECT * FROM cleaned WHERE string_col_0 IN (SELECT string_col_0 FROM top) AND score_level = 'high'
"""

WHERE_COLUMNS_READ_SQL = CLEANED_FEED_CTE + """
SELECT EVENT_TIME, SCORE, string_col_0, EVENT_VALUE, is_fraud, score_level FROM cleaned
WHERE is_fraud AND score_level IN ('mid', 'high')
"""

DISTINCT_VALUES_SQL = CLEANED_FEED_CTE + """
SELECT value, CAST(row_number() OVER (ORDER BY value ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT DISTINCT CAST(string_col_0 AS VARCHAR) AS value FROM cleaned)
ORDER BY value ASC NULLS LAST LIMIT 500
"""

PARQUET_PREVIEW_SQL = CLEANED_FEED_CTE + """
SELECT feed_file, line_no, SCORE, string_col_0, EVENT_VALUE, is_fraud, EVENT_TIME FROM cleaned
WHERE score_level = 'high'
"""


def approx_category_top(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated five most frequent raw categories (null is one), in bounded memory per task."""
    return sketches.approx_top(feed(spark, folder), "string_col_0", 5)
