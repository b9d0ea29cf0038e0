"""Judging the fraud score over time, as a probability, and by where it fails.

All figures come from counts per distinct score (or per combination of attributes) that combine
map-side, so the rows themselves are read once and never sorted.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.operators.evaluate import DEFAULT_THRESHOLD, with_metrics
from scorelens.workspace import materialize

# A segment is reported if it holds so many fraud rows.
LEAST_FRAUD = 10

SEGMENT_COLUMNS = ["string_col_0", "event_month", "day_of_week", "hour_of_day"]


def score_probability(rows: DataFrame) -> DataFrame:
    """One row per SCORE: its rows, fraud rows and fraud rate, and ``probability``, the rates made
    to never fall with a rising score by pooling neighbours (weighted isotonic regression)."""
    counts = rows.groupBy("SCORE").agg(F.count("*").alias("row_count"), F.count_if("is_fraud").alias("fraud_count"))
    counts = materialize(rows.sparkSession, counts.withColumn("fraud_rate", F.col("fraud_count") / F.col("row_count")), "score-counts")
    if counts.isEmpty():
        return counts.withColumn("probability", F.col("fraud_rate"))
    points = counts.withColumn("at", array_to_vector(F.array(F.col("SCORE").cast("double"))))
    fit = IsotonicRegression(featuresCol="at", labelCol="fraud_rate", weightCol="row_count", predictionCol="pool").fit(points)
    # Scores with one fitted value are a pool; its rate is taken from the counts, free of rounding.
    fitted = fit.transform(points).select(*counts.columns, "pool")
    pools = fitted.groupBy("pool").agg((F.sum("fraud_count") / F.sum("row_count")).alias("probability"))
    return fitted.join(pools, "pool").select(*counts.columns, "probability")


def monthly_monitor(rows: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per event_month (null is one): how well SCORE ranks fraud above other rows (``auc``,
    ``ks``), precision and recall at ``threshold``, and ``drift``, the greatest gap between this
    month's and the latest earlier month's share of rows up to any score."""
    fraud = F.col("is_fraud")
    counts = rows.groupBy("event_month", "SCORE").agg(F.count_if(fraud).alias("fraud"), F.count_if(~fraud).alias("other"))
    counts = materialize(rows.sparkSession, counts, "monthly-score-counts")
    month = Window.partitionBy("event_month")
    upto = month.orderBy("SCORE").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "*",
        F.sum("fraud").over(upto).alias("fraud_upto"),
        F.sum("other").over(upto).alias("other_upto"),
        F.sum("fraud").over(month).alias("all_fraud"),
        F.sum("other").over(month).alias("all_other"),
    )
    high = F.col("SCORE") >= threshold
    both = F.col("all_fraud").cast("double") * F.col("all_other")
    won = F.sum(F.col("fraud") * (F.col("other_upto") - F.col("other") / 2))
    gap = F.max(F.abs(F.try_divide("fraud_upto", "all_fraud") - F.try_divide("other_upto", "all_other")))
    figures = ranked.groupBy("event_month", "all_fraud", "all_other").agg(
        won.alias("won"),
        gap.alias("ks"),
        F.sum(F.when(high, F.col("fraud")).otherwise(0)).alias("tp"),
        F.sum(F.when(high, F.col("other")).otherwise(0)).alias("fp"),
        F.sum(F.when(high, 0).otherwise(F.col("other"))).alias("tn"),
        F.sum(F.when(high, 0).otherwise(F.col("fraud"))).alias("fn"),
    )
    return with_metrics(figures).join(_monthly_drift(counts), F.col("event_month").eqNullSafe(F.col("_month")), "left").select(
        "event_month",
        (F.col("all_fraud") + F.col("all_other")).alias("row_count"),
        F.col("all_fraud").alias("fraud_count"),
        F.try_divide(F.col("won"), both).alias("auc"),
        "ks",
        "precision",
        "recall",
        "drift",
    )


def _monthly_drift(counts: DataFrame) -> DataFrame:
    """``_month`` and ``drift`` of every month that has an earlier one."""
    dated = counts.where(F.col("event_month").isNotNull()).select("event_month", "SCORE", (F.col("fraud") + F.col("other")).alias("n"))
    # One row per month.
    months = dated.groupBy("event_month").agg(F.sum("n").alias("n_month"))
    months = months.withColumn("next", F.lead("event_month").over(Window.orderBy("event_month")))
    dated = dated.join(months, "event_month")
    share = F.col("n") / F.col("n_month")
    own = dated.select(F.col("event_month").alias("_month"), "SCORE", share.alias("own"), F.lit(0.0).alias("earlier"))
    earlier = dated.where("next is not null").select(F.col("next").alias("_month"), "SCORE", F.lit(0.0).alias("own"), share.alias("earlier"))
    steps = own.unionByName(earlier).groupBy("_month", "SCORE").agg((F.sum("own") - F.sum("earlier")).alias("step"), F.max("earlier").alias("earlier"))
    upto = Window.partitionBy("_month").orderBy("SCORE").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = steps.withColumn("gap", F.abs(F.sum("step").over(upto)))
    return gaps.groupBy("_month").agg(F.max("gap").alias("drift"), F.max("earlier").alias("earlier")).where("earlier > 0").drop("earlier")


def blind_spots(rows: DataFrame, threshold: int = DEFAULT_THRESHOLD, least_fraud: int = LEAST_FRAUD) -> DataFrame:
    """Missed fraud and false alarms for every value, and combination of values, of category, month,
    weekday and hour that has ``least_fraud`` fraud rows, and for all rows together."""
    fraud, high = F.col("is_fraud"), F.col("SCORE") >= threshold
    attributes: dict[str, Column] = {
        "day_of_week": F.weekday("EVENT_TIME") + 1,
        "hour_of_day": F.hour("EVENT_TIME"),
    }
    counts = rows.withColumns(attributes).groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(fraud & ~high).alias("missed_fraud"),
        F.count_if(~fraud & high).alias("false_alarms"),
    )
    totals = ["row_count", "fraud_count", "missed_fraud", "false_alarms"]
    cube = counts.cube(*SEGMENT_COLUMNS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals], F.grouping_id().alias("left_out"))
    # In grouping_id, the first column has the highest bit, set where it is left out.
    chosen = [F.when(F.col("left_out").bitwiseAND(1 << (len(SEGMENT_COLUMNS) - 1 - i)) == 0, F.lit(c)) for i, c in enumerate(SEGMENT_COLUMNS)]
    none_chosen = F.col("left_out") == (1 << len(SEGMENT_COLUMNS)) - 1
    return cube.where((F.col("fraud_count") >= least_fraud) | none_chosen).select(
        F.concat_ws("+", *chosen).alias("segment_by"),
        *SEGMENT_COLUMNS,
        *totals,
        F.coalesce(F.try_divide("missed_fraud", "fraud_count"), F.lit(0.0)).alias("miss_rate"),
        F.coalesce(F.try_divide(F.col("false_alarms"), F.col("row_count") - F.col("fraud_count")), F.lit(0.0)).alias("fpr"),
    )
