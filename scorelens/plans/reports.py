"""Whole analysis sessions as one job each: the score report, the fraud analysis
dashboard and the exploration dashboard.

A session asks many questions of the same cleaned rows, so the columns it reads
are cleaned once and written to the shared checkpoint folder; every section then
scans that narrow copy. Sections are returned together in
one long table ``(section, label, metric, value)``: one row per figure, where
``label`` names the row of the section (a bin, a category, a column) and
``metric`` the figure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import evaluate, explore, filters
from scorelens.operators.clean import clean, rebanded
from scorelens.plans.exploration import PROFILED_COLUMNS
from scorelens.tables import TXN_FEED, read_table
from scorelens.workspace import materialize

REPORT_COLUMNS = ["section", "label", "metric", "value"]


def long_form(section: str, df: DataFrame, label: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot a section's result into (section, label, metric, value) rows."""
    lab = F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in label]) if label else F.lit("")
    staged = df.select(lab.alias("label"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return staged.unpivot("label", list(metrics), "metric", "value").select(
        F.lit(section).alias("section"), "label", "metric", "value"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Cleaned columns each session reads; only these are written.
SCORE_REPORT_COLUMNS = list(
    dict.fromkeys(["feed_file", "line_no", "SCORE", "EVENT_VALUE", "is_fraud", "score_level", *PROFILED_COLUMNS])
)
ANALYSIS_COLUMNS = ["SCORE", "is_fraud", "is_correct_label", "score_level"]
EXPLORATION_COLUMNS = ["SCORE", "string_col_0", "EVENT_VALUE", "is_fraud", "EVENT_TIME"]


def cleaned_once(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned feed (or the named columns of it) written once to the shared
    checkpoint folder and read back, for sessions that ask many questions of it.
    Times are filled only for sessions that read them."""
    timed = columns is None or not {"EVENT_TIME", "event_month"}.isdisjoint(columns)
    rows = clean(read_table(spark, folder, TXN_FEED), fill="ffill" if timed else "none")
    if columns is not None:
        rows = rows.select(*columns)
    return materialize(spark, rows, "cleaned")


def score_report(spark: SparkSession, rows: DataFrame, threshold: int = 1500) -> DataFrame:
    """Confusion, metrics, score histogram, error drill-down counts, preview and profile."""
    counts = evaluate.confusion(rows, threshold)
    wrong = evaluate.misclassified(rows, threshold)
    preview = rows.orderBy("feed_file", "line_no").limit(5)
    return _union(
        [
            long_form("confusion", counts, [], ["tp", "fp", "tn", "fn"]),
            long_form("metrics", evaluate.with_metrics(counts), [], ["precision", "recall", "f1", "fpr"]),
            long_form(
                "score_histogram",
                explore.fixed_bins(spark, rows, F.col("SCORE")),
                ["bin"],
                ["bin_center", "normal_count", "fraud_count"],
            ),
            long_form("errors", wrong.groupBy("error_kind").agg(F.count(F.lit(1)).alias("rows")), ["error_kind"], ["rows"]),
            long_form("error_bands", evaluate.error_bands(rows, threshold), ["error_kind", "score_level"], ["n"]),
            long_form("preview", preview, ["feed_file", "line_no"], ["SCORE", "EVENT_VALUE"]),
            long_form(
                "profile",
                explore.profile(rows, PROFILED_COLUMNS),
                ["column_name"],
                ["count", "null_count", "mean", "std", "min", "q25", "q50", "q75", "max"],
            ),
        ]
    )


def fraud_score_report(spark: SparkSession, folder: str, threshold: int = 1500) -> DataFrame:
    """The whole score-evaluation job over the cleaned feed at one threshold."""
    return score_report(spark, cleaned_once(spark, folder, SCORE_REPORT_COLUMNS), threshold)


def analysis_session(
    spark: SparkSession,
    rows: DataFrame,
    choices: Mapping[str, Sequence[str | None]],
    threshold: int = 1500,
    adj: int = 250,
) -> DataFrame:
    """Filter by dimensions, then headline counts, confusion, recall and FPR, and the
    histogram of shifted scores."""
    picked = filters.where_text_in(rows, choices)
    counts = evaluate.confusion(picked, threshold, adj)
    return _union(
        [
            long_form(
                "summary",
                evaluate.summary_counts(picked),
                [],
                ["total_count", "fraud_count", "misclassified_count"],
            ),
            long_form("confusion", counts, [], ["tp", "fp", "tn", "fn"]),
            long_form("rates", evaluate.with_metrics(counts), [], ["recall", "fpr"]),
            long_form(
                "shifted_histogram",
                explore.fixed_bins(spark, picked, F.col("SCORE") + F.lit(adj)),
                ["bin"],
                ["bin_center", "normal_count", "fraud_count"],
            ),
        ]
    )


def fraud_analysis_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """A full fraud-analysis session: upper bands only, threshold 1500, shift +250."""
    return analysis_session(spark, cleaned_once(spark, folder, ANALYSIS_COLUMNS), {"score_level": ["mid", "high"]})


def exploration_session(
    spark: SparkSession,
    rows: DataFrame,
    flags: Sequence[bool] = (True, False),
    levels: Sequence[str] = ("Mid", "High"),
    unit: str = "month",
    top: int = 10,
) -> DataFrame:
    """Re-band, filter, then top lists, trends, heatmap, amount distribution and
    fraud rate per category."""
    picked = filters.where_in(rebanded(rows), {"is_fraud": list(flags), "score_level": list(levels)})
    return _union(
        [
            long_form(
                "row_counts",
                picked.agg(F.count(F.lit(1)).alias("filtered_count")),
                [],
                ["filtered_count"],
            ),
            long_form("top_by_count", explore.top_values(picked, "string_col_0", 100), ["string_col_0"], ["row_count"]),
            long_form(
                "top_by_value",
                explore.top_values(picked, "string_col_0", 100, "EVENT_VALUE", out="event_value_sum"),
                ["string_col_0"],
                ["event_value_sum"],
            ),
            long_form("trend_count", explore.trend(picked, unit, n=top), ["time_agg", "category_group"], ["value_agg"]),
            long_form(
                "trend_value",
                explore.trend(picked, unit, measure="EVENT_VALUE", n=top),
                ["time_agg", "category_group"],
                ["value_agg"],
            ),
            long_form("heatmap", explore.weekday_hour_counts(picked), ["day_of_week", "hour_of_day"], ["record_count"]),
            long_form(
                "amount_histogram",
                explore.fixed_bins(spark, picked, F.col("EVENT_VALUE")),
                ["bin"],
                ["bin_center", "normal_count", "fraud_count"],
            ),
            long_form("amount_box", explore.five_numbers(picked), ["is_fraud"], ["n", "min", "q1", "median", "q3", "max"]),
            long_form(
                "fraud_rate",
                explore.fraud_rate_top(picked, "string_col_0", top),
                ["string_col_0"],
                ["total_count", "fraud_count", "fraud_rate"],
            ),
        ]
    )


def explore_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """A full exploration session with the dashboards' default choices."""
    return exploration_session(spark, cleaned_once(spark, folder, EXPLORATION_COLUMNS))
