"""Judging the fraud score against the fraud flag.

A row is predicted positive when ``SCORE + adj >= threshold``. Confusion counts
are four conditional counts in one aggregation; the threshold sweep counts rows
once per distinct score, bins those counts into steps of 50 and turns per-step
counts into suffix sums, so its cost does not grow with the number of thresholds
times the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Default decision threshold on the score.
DEFAULT_THRESHOLD = 1500

# Distance between thresholds a user can pick.
SWEEP_STEP = 50


def _positive(threshold: int, adj: int) -> Column:
    return (F.col("SCORE") + F.lit(adj)) >= F.lit(threshold)


def _check_adj(adj: int) -> None:
    if not -1000 <= adj <= 1000:
        raise ValueError("score adjustment must lie in -1000..1000")


def confusion(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, adj: int = 0) -> DataFrame:
    """One row: threshold, adj, tp, fp, tn, fn (zeros for no rows)."""
    _check_adj(adj)
    pos = _positive(threshold, adj)
    fraud = F.col("is_fraud")
    return df.agg(
        F.lit(threshold).cast("bigint").alias("threshold"),
        F.lit(adj).cast("bigint").alias("adj"),
        F.count_if(fraud & pos).alias("tp"),
        F.count_if(~fraud & pos).alias("fp"),
        F.count_if(~fraud & ~pos).alias("tn"),
        F.count_if(fraud & ~pos).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, f1 and fpr to rows holding tp, fp, tn, fn."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    staged = counts.withColumn("precision", precision).withColumn("recall", recall)
    p, r = F.col("precision"), F.col("recall")
    return staged.withColumn("f1", F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))).withColumn(
        "fpr", _ratio(fp, fp + tn)
    )


def metrics(df: DataFrame, threshold: int = DEFAULT_THRESHOLD, adj: int = 0) -> DataFrame:
    """One row: threshold, adj, precision, recall, f1, fpr."""
    return with_metrics(confusion(df, threshold, adj)).select(
        "threshold", "adj", "precision", "recall", "f1", "fpr"
    )


def threshold_sweep(spark: SparkSession, df: DataFrame, step: int = SWEEP_STEP) -> DataFrame:
    """Confusion counts and metrics at t = min + step*k for every t <= max score.

    The input is read once: rows are counted per distinct score (partial counts
    combine map-side). That table has at most ``step`` rows per threshold of the
    output, so the range, the steps and the suffix sums (counts at threshold k are
    the rows in steps >= k) run on it with windows over one small partition.
    Rows with no score count nowhere.
    """
    fraud = F.col("is_fraud")
    per_score = (
        df.where(F.col("SCORE").isNotNull())
        .groupBy("SCORE")
        .agg(F.count_if(fraud).alias("fraud"), F.count_if(~fraud).alias("normal"))
        .withColumn("_scope", F.lit(0))
    )
    whole = Window.partitionBy("_scope")
    ranged = per_score.select(
        "_scope",
        "SCORE",
        "fraud",
        "normal",
        F.min("SCORE").over(whole).alias("_lo"),
        F.max("SCORE").over(whole).alias("_hi"),
        F.sum("fraud").over(whole).alias("_all_fraud"),
        F.sum("normal").over(whole).alias("_all_normal"),
    )
    totals = ["_scope", "_lo", "_all_fraud", "_all_normal"]
    per_step = ranged.groupBy(*totals, F.expr(f"(SCORE - _lo) div {step}").alias("k")).agg(
        F.sum("fraud").alias("fraud"), F.sum("normal").alias("normal")
    )
    # Every step from 0 to the last, generated from the single lowest-score row.
    steps = ranged.where(F.col("SCORE") == F.col("_lo")).select(
        *totals, F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_hi - _lo) div {step}"))).alias("k")
    )
    filled = steps.join(per_step, on=[*totals, "k"], how="left").select(
        *totals,
        "k",
        F.coalesce("fraud", F.lit(0)).alias("fraud"),
        F.coalesce("normal", F.lit(0)).alias("normal"),
    )
    # The step table is the size of the output: one window computes both prefix sums.
    earlier = Window.partitionBy("_scope").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    below = filled.select(
        "*",
        F.coalesce(F.sum("fraud").over(earlier), F.lit(0)).alias("fraud_below"),
        F.coalesce(F.sum("normal").over(earlier), F.lit(0)).alias("normal_below"),
    )
    counts = below.select(
        (F.col("_lo") + F.col("k") * step).cast("bigint").alias("threshold"),
        (F.col("_all_fraud") - F.col("fraud_below")).alias("tp"),
        (F.col("_all_normal") - F.col("normal_below")).alias("fp"),
        F.col("normal_below").alias("tn"),
        F.col("fraud_below").alias("fn"),
    )
    return with_metrics(counts)


def misclassified(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows the score gets wrong: 'FN' missed fraud, 'FP' false alarm."""
    pos = _positive(threshold, 0)
    fraud = F.col("is_fraud")
    kind = F.when(fraud & ~pos, F.lit("FN")).when(~fraud & pos, F.lit("FP"))
    return df.withColumn("error_kind", kind).where(F.col("error_kind").isNotNull())


def error_bands(df: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Misclassified rows counted per error kind and stored score band."""
    return misclassified(df, threshold).groupBy("error_kind", "score_level").agg(
        F.count(F.lit(1)).alias("n")
    )


def summary_counts(df: DataFrame) -> DataFrame:
    """All rows, fraud rows, and rows whose label was judged incorrect (when labels exist)."""
    aggs = [F.count(F.lit(1)).alias("total_count"), F.count_if(F.col("is_fraud")).alias("fraud_count")]
    if "is_correct_label" in df.columns:
        aggs.append(F.count_if(F.col("is_correct_label") == F.lit(False)).alias("misclassified_count"))
    return df.agg(*aggs)
