"""Learning a fraud probability from score, rules and transaction, month by month.

The model adds up evidence. For every value of an attribute (a band of scores, a rule, a merchant
category ...) the fraud and other rows of earlier months give a weight: how far the value moves the
log-odds of fraud. The rows are read once for counts that combine map-side; a running sum over the
months of each value then gives every month's model, so the cost does not grow with the months.

Attributes that overlap would count twice. The last weight therefore corrects the sum: rows of
earlier months with about the same sum show how much fraud there was for each one expected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelens.functions.rules import rule_tokens
from scorelens.workspace import materialize

SCORE_BAND = 100
# Each value's counts are joined by so many rows with the overall share of fraud, so that
# rare values weigh little. The score is trusted soonest.
ADDED_ROWS = {"score": 2, "amount": 20, "hour": 20, "category": 300, "rule": 300}
# The correction starts from so many fraud rows that came as expected.
ADDED_FRAUD = 20

MODEL_COLUMNS = ["attribute", "value", "weight"]
MODEL_SCHEMA = "attribute string, value string, weight double"
_MONTH = "event_month"


def _attributes() -> dict[str, Column]:
    """The attributes that have one value a row, as text; 'all' is the same for every row."""
    score = F.col("SCORE")
    values = {
        "all": F.lit(""),
        # Cleaning gives rows without a score the score 0.
        "score": F.when(score == 0, "0").otherwise(F.concat(F.lit("from "), F.floor(score / SCORE_BAND) * SCORE_BAND)),
        "amount": F.floor(F.log2(F.col("EVENT_VALUE") + F.lit(1.0))),
        "hour": F.hour("EVENT_TIME"),
        "category": F.col("string_col_0"),
    }
    return {name: F.coalesce(value.cast("string"), F.lit("")) for name, value in values.items()}


def _rules() -> Column:
    return F.coalesce(rule_tokens("hit_rule"), F.array().cast("array<string>"))


def _earlier_and_all(counts: DataFrame, keys: Sequence[str], figures: Sequence[str]) -> DataFrame:
    """For each month and key, the figures summed over all earlier months (0 if none); under the
    null month, those of all months."""
    earlier = Window.partitionBy(*keys).orderBy(_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    by_month = counts.select(_MONTH, *keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in figures])
    return by_month.unionByName(counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in figures]).withColumn(_MONTH, F.lit(None).cast("date")))


def evidence(rows: DataFrame) -> DataFrame:
    """``event_month`` and the weight of every value, learned from the earlier months; the null
    month's weights are learned from all months. Rows without a month teach nothing."""
    pairs = [F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in _attributes().items()]
    rules = F.transform(_rules(), lambda rule: F.struct(F.lit("rule").alias("attribute"), rule.alias("value")))
    seen = rows.where(F.col(_MONTH).isNotNull()).select(_MONTH, "is_fraud", F.inline(F.concat(F.array(*pairs), rules)))
    counts = seen.groupBy(_MONTH, "attribute", "value").agg(F.count_if("is_fraud").alias("fraud"), F.count_if(~F.col("is_fraud")).alias("other"))
    counts = materialize(rows.sparkSession, counts, "evidence-counts")
    known = _earlier_and_all(counts, ["attribute", "value"], ["fraud", "other"])
    share = F.try_divide(F.col("fraud"), F.col("fraud") + F.col("other"))
    months = known.where("attribute = 'all'").select(F.col(_MONTH).alias("_month"), share.alias("share"))
    # ln gives null for a share of 0; a share of 1 has no odds either.
    overall = F.ln(F.try_divide("share", 1 - F.col("share")))
    added = F.create_map(*[F.lit(x) for pair in ADDED_ROWS.items() for x in pair])[F.col("attribute")]
    own = F.ln((F.col("fraud") + added * F.col("share")) / (F.col("other") + added * (1 - F.col("share")))) - overall
    weight = F.when(overall.isNotNull(), F.when(F.col("attribute") == "all", overall).otherwise(own))
    return known.join(months, F.col(_MONTH).eqNullSafe(F.col("_month"))).select(_MONTH, *MODEL_COLUMNS[:2], weight.alias("weight"))


def _with_log_odds(rows: DataFrame, weights: DataFrame, month: list[str]) -> DataFrame:
    """Add ``log_odds``, the summed weights of each row's values; null where no model is known.

    Of the rules that fired, the one that speaks most for fraud counts. ``month`` names the column
    that picks a row's weights, if they differ by month.
    """

    def weights_of(name: str) -> DataFrame:
        return weights.where(F.col("attribute") == name).select(*month, F.col("value").alias(f"_{name}"), F.col("weight").alias(f"_{name}_weight"))

    attributes = _attributes()
    found = rows.withColumns({f"_{name}": value for name, value in attributes.items()})
    for name in attributes:
        found = found.join(weights_of(name), [*month, f"_{name}"], "left")
    fired = rows.select(*month, "hit_rule").distinct().withColumn("_rule", F.explode(_rules()))
    strongest = fired.join(weights_of("rule"), [*month, "_rule"]).groupBy(*month, "hit_rule").agg(F.max("_rule_weight").alias("_rule_weight"))
    # Written first, so that Spark knows its size: small, it is broadcast and no row has to move.
    found = found.join(materialize(rows.sparkSession, strongest, "strongest-rules"), [*month, "hit_rule"], "left")
    parts = [F.coalesce(F.col(f"_{name}_weight"), F.lit(0.0)) for name in ADDED_ROWS]
    return found.select(*[F.col(c) for c in rows.columns], reduce(add, parts, F.col("_all_weight")).alias("log_odds"))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_probability(rows: DataFrame, weights: DataFrame, month: list[str]) -> DataFrame:
    """Replace ``log_odds`` by ``probability``, corrected by what the weights say for its level."""
    levels = weights.where("attribute = 'level'").select(*month, F.col("value").alias("_level"), F.col("weight").alias("_correction"))
    corrected = rows.withColumn("_level", _level()).join(levels, [*month, "_level"], "left")
    log_odds = F.col("log_odds") + F.coalesce("_correction", F.lit(0.0))
    return corrected.select(*[F.col(c) for c in rows.columns if c != "log_odds"], _probability(log_odds).alias("probability"))


def _level() -> Column:
    return F.floor("log_odds").cast("string")


def _corrections(scored: DataFrame) -> DataFrame:
    """Weights like those of ``evidence`` for each level of ``log_odds``."""
    # Decimals add up to the same sum in any order.
    expected = F.sum(_probability(F.col("log_odds")).cast("decimal(10,9)")).alias("expected")
    levels = scored.where("log_odds is not null").groupBy(_MONTH, _level().alias("value")).agg(F.count_if("is_fraud").alias("fraud"), expected)
    known = _earlier_and_all(levels, ["value"], ["fraud", "expected"])
    weight = F.ln((F.col("fraud") + ADDED_FRAUD) / (F.col("expected").cast("double") + ADDED_FRAUD))
    return known.select(_MONTH, F.lit("level").alias("attribute"), "value", weight.alias("weight"))


def monthly_probabilities(rows: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows with the fraud ``probability`` that a model of all earlier months gives them,
    and the model learned from all months, for :func:`fraud_probability`.

    The first result has the columns ``keep`` (``event_month`` and ``is_fraud`` among them), one row
    for each input row. ``probability`` is null for rows without a month and where the earlier months lack
    fraud rows or others.
    """
    spark = rows.sparkSession
    used = ["SCORE", "EVENT_VALUE", "EVENT_TIME", "string_col_0", "hit_rule", _MONTH, "is_fraud"]
    rows = materialize(spark, rows.select(*dict.fromkeys([*keep, *used])), "rows-to-learn-from")
    weights = materialize(spark, evidence(rows), "evidence")
    scored = materialize(spark, _with_log_odds(rows, weights, [_MONTH]).select(*keep, "log_odds"), "log-odds")
    corrections = materialize(spark, _corrections(scored), "corrections")
    model = weights.unionByName(corrections).where(F.col(_MONTH).isNull()).select(*MODEL_COLUMNS)
    return _with_probability(scored, corrections, [_MONTH]), model


def fraud_probability(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` that a saved model gives to new cleaned rows."""
    return _with_probability(_with_log_odds(rows, model, []), model, [])


def monthly_auc(rows: DataFrame, value: str) -> DataFrame:
    """Per event_month (null is one) that has fraud rows and others: ``auc``, the share of pairs of a
    fraud row and another row in which the fraud row has the higher ``value``, ties counting half.

    The counts per value are cut into ranges, so no month sits in one task.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(_MONTH, F.col(value).alias("_value"))
    counts = counts.agg(F.count_if("is_fraud").alias("fraud"), F.count_if(~F.col("is_fraud")).alias("other"))
    spread = counts.repartitionByRange(_MONTH, "_value").withColumn("_range", F.spark_partition_id())
    spread = materialize(rows.sparkSession, spread, "counts-by-value")
    lower = Window.partitionBy(_MONTH, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won = F.col("fraud") * (F.sum("other").over(lower) - F.col("other") / 2)
    ranges = spread.withColumn("won", won).groupBy(_MONTH, "_range").agg(*[F.sum(c).alias(c) for c in ("won", "fraud", "other")])
    earlier = Window.partitionBy(_MONTH).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("won", F.col("won") + F.col("fraud") * F.coalesce(F.sum("other").over(earlier), F.lit(0)))
    pairs = F.sum("fraud").cast("double") * F.sum("other")
    return ranges.groupBy(_MONTH).agg(F.try_divide(F.sum("won"), pairs).alias("auc")).where("auc is not null")
