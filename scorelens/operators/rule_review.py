"""Reviewing detection rules: what each one catches, which few catch most, which fire together.

Rows are first counted per set of rules that fired, combining map-side, so what follows works on
distinct sets, however often one of them occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from scorelens.functions.parsing import parse_event_time, parse_flag
from scorelens.functions.rules import rule_tokens
from scorelens.workspace import materialize

# Rules weighed against each other in one pass over the sets; 2**16 patterns of them at most.
RULES_A_PASS = 16

# A set of rules is reported if at least one in so many of the rows with a rule holds it.
ONE_IN = 1_000


def fired_rules(feed: DataFrame) -> DataFrame:
    """The feed with ``fraud`` (parsed flag) and ``rules`` (distinct codes that fired, none: empty)."""
    rules = F.coalesce(rule_tokens("hit_rule"), F.array().cast("array<string>"))
    return feed.withColumns({"fraud": parse_flag("is_fraud"), "rules": rules})


def _rule_sets(feed: DataFrame) -> DataFrame:
    """``rules`` (sorted), ``fraud`` and ``others``: rows of either kind for each set that fired."""
    fired = fired_rules(feed).where(F.size("rules") > 0)
    sets = fired.groupBy(F.array_sort("rules").alias("rules")).agg(F.count_if("fraud").alias("fraud"), F.count_if(~F.col("fraud")).alias("others"))
    return materialize(feed.sparkSession, sets, "rule-sets")


def _fraud_rows(feed: DataFrame) -> Column:
    """The number of fraud rows, as a column for any query."""
    return feed.agg(F.count_if(parse_flag("is_fraud"))).scalar()


def scorecard(feed: DataFrame, book: DataFrame) -> DataFrame:
    """One row per rule code in the rule book or among those that fired: its hits, the fraud it
    catches (rows, value, precision, recall, and as the only rule), and hits on days when no
    entry of the book had it live. Hits without a time have no such day."""
    day = parse_event_time("EVENT_TIME").cast("date")
    fired = fired_rules(feed).select(
        "fraud", F.when(F.col("fraud"), F.col("EVENT_VALUE")).alias("value"), day.alias("day"), (F.size("rules") == 1).alias("sole"), F.explode("rules").alias("rule")
    )
    per_day = fired.groupBy("rule", "day").agg(
        F.count("*").alias("hits"), F.count_if("fraud").alias("fraud"), F.sum("value").alias("value"), F.count_if(F.col("fraud") & F.col("sole")).alias("sole")
    )
    periods = book.groupBy(F.col("rule_code").alias("rule")).agg(F.collect_list(F.struct("added_on", "retired_on")).alias("periods"))
    live = F.exists("periods", lambda p: (F.col("day") >= p.added_on) & (p.retired_on.isNull() | (F.col("day") <= p.retired_on)))
    off_period = F.when(F.col("day").isNotNull() & ~F.coalesce(live, F.lit(False)), F.col("hits"))

    def total(c: Column | str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    figures = per_day.join(periods, "rule", "full_outer").groupBy("rule").agg(
        F.bool_or(F.col("periods").isNotNull()).alias("in_rule_book"),
        total("hits").alias("hit_count"),
        total("fraud").alias("fraud_hits"),
        total("value").alias("fraud_value"),
        total("sole").alias("sole_fraud_hits"),
        total(off_period).alias("off_period_hits"),
    )
    return figures.select(
        "rule",
        "in_rule_book",
        "hit_count",
        "fraud_hits",
        "fraud_value",
        F.coalesce(F.try_divide("fraud_hits", "hit_count"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.col("fraud_hits"), _fraud_rows(feed)), F.lit(0.0)).alias("recall"),
        "sole_fraud_hits",
        "off_period_hits",
    )


def _next_rules(uncaught: DataFrame, top: Sequence[Row]) -> list[str]:
    """The next rules to choose, out of the best candidates ``top`` (``rule``, ``gain``; best first).

    The sets are counted by which of the candidates they hold; from these counts every candidate's
    gain is known, whichever are chosen before it. Other rules gain what the last of ``top`` did
    at most, so choosing goes on while a candidate is ahead of that.
    """
    candidates, others = [r.rule for r in top[:RULES_A_PASS]], top[RULES_A_PASS:]
    held = sum((F.array_contains("rules", rule).cast("int") * (1 << i) for i, rule in enumerate(candidates)), F.lit(0))
    counts = {r.held: r.fraud for r in uncaught.groupBy(held.alias("held")).agg(F.sum("fraud").alias("fraud")).collect() if r.held}
    chosen: list[str] = []
    while counts:
        gains = [(-sum(n for h, n in counts.items() if h >> i & 1), rule, i) for i, rule in enumerate(candidates)]
        gain, rule, i = min(gains)
        if others and (gain, rule) > (-others[0].gain, others[0].rule):
            break
        chosen.append(rule)
        counts = {h: n for h, n in counts.items() if not h >> i & 1}
    return chosen


def coverage_order(feed: DataFrame) -> DataFrame:
    """Rules in the order in which each adds the most fraud rows that none before it hits (ties:
    smaller code first), until none adds any, with what all chosen so far catch and cost."""
    sets = _rule_sets(feed)
    chosen: list[str] = []
    while True:
        caught = F.arrays_overlap("rules", F.array(*map(F.lit, chosen)).cast("array<string>"))
        uncaught = sets.where((F.col("fraud") > 0) & ~caught)
        gains = uncaught.select(F.explode("rules").alias("rule"), "fraud").groupBy("rule").agg(F.sum("fraud").alias("gain"))
        top = gains.orderBy(F.desc("gain"), "rule").limit(RULES_A_PASS + 1).collect()
        if not top:
            break
        chosen += _next_rules(uncaught, top)

    # A set's rows count for the first chosen rule that it holds. One row per rule from here on.
    order = feed.sparkSession.createDataFrame(list(enumerate(chosen, 1)), "rank int, rule string")
    first = sets.select("*", F.explode("rules").alias("rule")).join(order, "rule").groupBy("rules", "fraud", "others").agg(F.min("rank").alias("rank"))
    added = first.groupBy("rank").agg(F.sum("fraud").alias("added_fraud"), F.sum("others").alias("added_others"))
    so_far = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    caught = order.join(added, "rank").withColumn("caught_fraud", F.sum("added_fraud").over(so_far))
    return caught.select(
        "rank",
        "rule",
        "added_fraud",
        "caught_fraud",
        (F.col("caught_fraud") / _fraud_rows(feed)).alias("recall"),
        F.sum("added_others").over(so_far).alias("false_alarms"),
    )


def combinations(feed: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Every set of two or more rules that at least one in ``one_in`` of the rows with a rule holds:
    its hits, fraud hits and precision, and the best precision with one of its rules left out.

    Sets grow by one rule at a time, and only from sets that are frequent themselves.
    """
    spark = feed.sparkSession
    sets = _rule_sets(feed)
    frequent = F.col("hits") * one_in >= sets.agg(F.sum(F.col("fraud") + F.col("others"))).scalar()
    # A set held by a row, with the place of its last rule in the row's sorted rules.
    held = sets.select("*", F.array().cast("array<string>").alias("set"), F.lit(0).alias("last"))
    levels: list[DataFrame] = []
    while True:
        longer = held.where(F.size("rules") > F.col("last")).withColumn("last", F.explode(F.sequence(F.col("last") + 1, F.size("rules"))))
        longer = longer.withColumn("set", F.concat("set", F.array(F.element_at("rules", F.col("last")))))
        counted = longer.groupBy("set").agg(F.sum(F.col("fraud") + F.col("others")).alias("hits"), F.sum("fraud").alias("fraud_hits"))
        found = materialize(spark, counted.where(frequent), "frequent-rule-sets")
        levels.append(found)
        if found.isEmpty():
            break
        held = materialize(spark, longer.join(found.select("set"), "set", "left_semi").select(held.columns), "held-rule-sets")
    known = levels[0]
    for level in levels[1:]:
        known = known.unionByName(level)
    known = known.withColumn("precision", F.col("fraud_hits") / F.col("hits"))

    several = known.where(F.size("set") > 1)
    parts = several.select("set", F.explode(F.transform("set", lambda r: F.array_remove("set", r))).alias("part"))
    best = parts.join(known.select(F.col("set").alias("part"), "precision"), "part").groupBy("set").agg(F.max("precision").alias("part_precision"))
    return several.join(best, "set").select(
        F.array_join("set", " ").alias("rules"), F.size("set").alias("rule_count"), F.col("hits").alias("hit_count"), "fraud_hits", "precision", "part_precision"
    )
