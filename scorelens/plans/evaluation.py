"""Score evaluation jobs over the cleaned feed (threshold 1500 unless given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import evaluate, explore, score_review
from scorelens.plans.cleaning import CLEANED_FEED_CTE, cleaned_feed, cleaned_feed_unfilled
from scorelens.plans.exploration import histogram_sql


def confusion_matrix(spark: SparkSession, folder: str, threshold: int = 1500, adj: int = 0) -> DataFrame:
    """tp, fp, tn, fn of ``SCORE + adj >= threshold`` against the fraud flag."""
    return evaluate.confusion(cleaned_feed_unfilled(spark, folder), threshold, adj)


def score_metrics(spark: SparkSession, folder: str, threshold: int = 1500, adj: int = 0) -> DataFrame:
    """Precision, recall, F1 and false-positive rate at one threshold."""
    return evaluate.metrics(cleaned_feed_unfilled(spark, folder), threshold, adj)


def score_histogram(spark: SparkSession, folder: str, adj: int = 0, bins: int = 100) -> DataFrame:
    """Adjusted scores in equal-width bins over their range, by fraud flag."""
    return explore.fixed_bins(
        spark, cleaned_feed_unfilled(spark, folder), F.col("SCORE") + F.lit(adj), bins,
        bounds_from=cleaned_feed_unfilled(spark, folder),
    )


def misclassified_rows(spark: SparkSession, folder: str, threshold: int = 1500) -> DataFrame:
    """Missed fraud ('FN') and false alarms ('FP') with all cleaned columns."""
    return evaluate.misclassified(cleaned_feed(spark, folder), threshold)


def error_band_counts(spark: SparkSession, folder: str, threshold: int = 1500) -> DataFrame:
    """Misclassified rows per error kind and stored band."""
    return evaluate.error_bands(cleaned_feed_unfilled(spark, folder), threshold)


def summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows, fraud rows, rows with a label judged incorrect."""
    return evaluate.summary_counts(cleaned_feed_unfilled(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and metrics at every pickable threshold (steps of 50)."""
    return evaluate.threshold_sweep(spark, cleaned_feed_unfilled(spark, folder))


def score_to_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud probability of every score, never falling as the score rises."""
    return score_review.score_probability(cleaned_feed_unfilled(spark, folder))


def score_monitor_monthly(spark: SparkSession, folder: str, threshold: int = 1500) -> DataFrame:
    """How well the score separates fraud in each month, and how far its distribution moved."""
    return score_review.monthly_monitor(cleaned_feed(spark, folder), threshold)


def score_blind_spots(spark: SparkSession, folder: str, threshold: int = 1500) -> DataFrame:
    """Where the score misses fraud or raises false alarms."""
    return score_review.blind_spots(cleaned_feed(spark, folder), threshold)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_COUNTS = """
  count(*) FILTER (WHERE is_fraud AND SCORE + {adj} >= {t}) AS tp,
  count(*) FILTER (WHERE NOT is_fraud AND SCORE + {adj} >= {t}) AS fp,
  count(*) FILTER (WHERE NOT is_fraud AND SCORE + {adj} < {t}) AS tn,
  count(*) FILTER (WHERE is_fraud AND SCORE + {adj} < {t}) AS fn
"""

_METRICS = """
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN 0.0
       ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr
"""

CONFUSION_MATRIX_SQL = CLEANED_FEED_CTE + (
    "SELECT CAST(1500 AS BIGINT) AS threshold, CAST(0 AS BIGINT) AS adj,"
    + _COUNTS.format(adj=0, t=1500)
    + " FROM cleaned"
)

SCORE_METRICS_SQL = CLEANED_FEED_CTE + (
    ", c AS (SELECT " + _COUNTS.format(adj=0, t=1500) + " FROM cleaned)"
    " SELECT CAST(1500 AS BIGINT) AS threshold, CAST(0 AS BIGINT) AS adj," + _METRICS + " FROM c"
)

SCORE_HISTOGRAM_SQL = CLEANED_FEED_CTE + histogram_sql("SCORE + 0")

MISCLASSIFIED_ROWS_SQL = CLEANED_FEED_CTE + """
SELECT *, CASE WHEN is_fraud THEN 'FN' ELSE 'FP' END AS error_kind FROM cleaned
WHERE (is_fraud AND SCORE < 1500) OR (NOT is_fraud AND SCORE >= 1500)
"""

ERROR_BAND_COUNTS_SQL = CLEANED_FEED_CTE + """
SELECT CASE WHEN is_fraud THEN 'FN' ELSE 'FP' END AS error_kind, score_level, count(*) AS n FROM cleaned
WHERE (is_fraud AND SCORE < 1500) OR (NOT is_fraud AND SCORE >= 1500)
GROUP BY ALL
"""

SUMMARY_COUNTS_SQL = CLEANED_FEED_CTE + """
SELECT count(*) AS total_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(*) FILTER (WHERE is_correct_label = false) AS misclassified_count
FROM cleaned
"""

THRESHOLD_SWEEP_SQL = CLEANED_FEED_CTE + """
, b AS (SELECT min(SCORE) AS lo, max(SCORE) AS hi FROM cleaned),
ts AS (SELECT lo + 50 * k AS t FROM b, range(0, (hi - lo) // 50 + 1) r(k)),
c AS (
  SELECT t,
    count(*) FILTER (WHERE is_fraud AND SCORE >= t) AS tp,
    count(*) FILTER (WHERE NOT is_fraud AND SCORE >= t) AS fp,
    count(*) FILTER (WHERE NOT is_fraud AND SCORE < t) AS tn,
    count(*) FILTER (WHERE is_fraud AND SCORE < t) AS fn
  FROM ts CROSS JOIN cleaned GROUP BY t)
SELECT CAST(t AS BIGINT) AS threshold, tp, fp, tn, fn,""" + _METRICS + " FROM c"

SCORE_MONITOR_MONTHLY_SQL = CLEANED_FEED_CTE + """,
c AS (SELECT event_month, SCORE, count(*) FILTER (WHERE is_fraud) AS f, count(*) FILTER (WHERE NOT is_fraud) AS o
      FROM cleaned GROUP BY ALL),
u AS (SELECT *, sum(f) OVER w AS fu, sum(o) OVER w AS ou, sum(f) OVER m AS fa, sum(o) OVER m AS oa FROM c
      WINDOW m AS (PARTITION BY event_month), w AS (PARTITION BY event_month ORDER BY SCORE)),
months AS (SELECT event_month, lag(event_month) OVER (ORDER BY event_month) AS earlier
           FROM (SELECT DISTINCT event_month FROM c WHERE event_month IS NOT NULL)),
scores AS (SELECT DISTINCT SCORE FROM c),
shares AS (
  SELECT event_month, s.SCORE, sum(f + o) FILTER (WHERE c.SCORE <= s.SCORE) / sum(f + o) AS share
  FROM c, scores s WHERE event_month IS NOT NULL GROUP BY ALL),
moved AS (
  SELECT m.event_month, max(abs(COALESCE(a.share, 0) - COALESCE(b.share, 0))) AS drift
  FROM months m JOIN shares a ON a.event_month = m.event_month JOIN shares b ON b.event_month = m.earlier AND b.SCORE = a.SCORE
  GROUP BY ALL)
SELECT u.event_month, CAST(sum(f + o) AS BIGINT) AS row_count, CAST(sum(f) AS BIGINT) AS fraud_count,
       sum(f * (ou - o / 2)) / NULLIF(sum(f) * sum(o), 0) AS auc, max(abs(fu / NULLIF(fa, 0) - ou / NULLIF(oa, 0))) AS ks,
       COALESCE(sum(f) FILTER (WHERE SCORE >= 1500) / NULLIF(sum(f + o) FILTER (WHERE SCORE >= 1500), 0), 0) AS precision,
       COALESCE(sum(f) FILTER (WHERE SCORE >= 1500) / NULLIF(sum(f), 0), 0) AS recall, any_value(drift) AS drift
FROM u LEFT JOIN moved ON moved.event_month = u.event_month GROUP BY u.event_month
"""

SCORE_BLIND_SPOTS_SQL = CLEANED_FEED_CTE + """,
a AS (SELECT string_col_0, event_month, CAST(isodow(EVENT_TIME) AS INTEGER) AS day_of_week,
             CAST(hour(EVENT_TIME) AS INTEGER) AS hour_of_day, is_fraud, SCORE >= 1500 AS high FROM cleaned),
c AS (SELECT concat_ws('+', CASE WHEN GROUPING(string_col_0) = 0 THEN 'string_col_0' END, CASE WHEN GROUPING(event_month) = 0 THEN 'event_month' END,
                       CASE WHEN GROUPING(day_of_week) = 0 THEN 'day_of_week' END, CASE WHEN GROUPING(hour_of_day) = 0 THEN 'hour_of_day' END) AS segment_by,
             string_col_0, event_month, day_of_week, hour_of_day, count(*) AS row_count, count(*) FILTER (WHERE is_fraud) AS fraud_count,
             count(*) FILTER (WHERE is_fraud AND NOT high) AS missed_fraud, count(*) FILTER (WHERE NOT is_fraud AND high) AS false_alarms
      FROM a GROUP BY CUBE (string_col_0, event_month, day_of_week, hour_of_day))
SELECT *, COALESCE(missed_fraud / NULLIF(fraud_count, 0), 0) AS miss_rate,
       COALESCE(false_alarms / NULLIF(row_count - fraud_count, 0), 0) AS fpr
FROM c WHERE fraud_count >= 10 OR segment_by = ''
"""
