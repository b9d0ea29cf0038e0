"""Exploration, evaluation, cross-tab and rule operators on rows built here,
covering ties, nulls, constant inputs and other edge cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scorelens.functions.rules import rule_tokens
from scorelens.operators import crosstab, evaluate, explore, filters, rules, sketches
from scorelens.operators.discovery import column_roles
from scorelens.plans import rule_stats

CLEAN = "string_col_0 string, SCORE bigint, EVENT_VALUE bigint, is_fraud boolean, EVENT_TIME timestamp_ntz, score_level string"


def _clean_rows(spark, rows):
    return spark.createDataFrame(rows, CLEAN)


def test_top_values_ties_go_to_smaller_value(spark):
    df = _clean_rows(spark, [(c, 1, 1, False, None, "low") for c in ["b", "a", "c", "a", "b", "Z", "z "]])
    got = [tuple(r) for r in explore.top_values(df, "string_col_0", 3).collect()]
    assert got == [("a", 2), ("b", 2), ("Z", 1)]


def test_trend_pools_other_and_keeps_null_time(spark):
    t = dt.datetime(2025, 3, 5, 10, 30)
    rows = [("A", 1, 5, False, t, "low")] * 3 + [("Other", 1, 1, False, t, "low"), ("B", 1, 2, False, None, "low")]
    got = {(r.time_agg, r.category_group): r.value_agg for r in explore.trend(_clean_rows(spark, rows), "week", n=1).collect()}
    assert got == {(dt.datetime(2025, 3, 3), "A"): 3, (dt.datetime(2025, 3, 3), "Other"): 1, (None, "Other"): 1}
    with pytest.raises(ValueError):
        explore.trend(_clean_rows(spark, rows), "month", n=51)


def test_histogram_constant_values_land_in_last_bin(spark):
    df = _clean_rows(spark, [("A", 7, 3, f, None, "low") for f in [True, False, False]])
    bins = explore.fixed_bins(spark, df, F.col("EVENT_VALUE")).orderBy("bin").collect()
    assert len(bins) == 100
    assert [(b.normal_count, b.fraud_count) for b in bins if b.normal_count or b.fraud_count] == [(2, 1)]
    assert bins[99].bin == 99 and bins[99].bin_center == 3.0


def test_histogram_max_in_last_bin(spark):
    df = _clean_rows(spark, [("A", 1, v, False, None, "low") for v in [0, 50, 99, 100]])
    bins = {b.bin: b.normal_count for b in explore.fixed_bins(spark, df, F.col("EVENT_VALUE")).collect() if b.normal_count}
    assert bins == {0: 1, 50: 1, 99: 2}


def test_metrics_zero_denominators(spark):
    df = _clean_rows(spark, [("A", 10, 1, False, None, "low")])
    m = evaluate.metrics(df, 1500).first()
    assert (m.precision, m.recall, m.f1, m.fpr) == (0.0, 0.0, 0.0, 0.0)
    empty = evaluate.confusion(df.where("false"), 1500).first()
    assert (empty.tp, empty.fp, empty.tn, empty.fn) == (0, 0, 0, 0)
    with pytest.raises(ValueError):
        evaluate.confusion(df, 1500, 2000)


def test_threshold_sweep_matches_each_threshold(spark):
    rnd = random.Random(11)
    rows = [("A", rnd.randint(-300, 700), 1, rnd.random() < 0.3, None, "low") for _ in range(300)]
    df = _clean_rows(spark, rows)
    sweep = {r.threshold: r for r in evaluate.threshold_sweep(spark, df).collect()}
    lo, hi = min(r[1] for r in rows), max(r[1] for r in rows)
    assert sorted(sweep) == list(range(lo, hi + 1, 50))
    for t in [lo, lo + 100, lo + 550]:
        c = evaluate.confusion(df, t).first()
        s = sweep[t]
        assert (s.tp, s.fp, s.tn, s.fn) == (c.tp, c.fp, c.tn, c.fn)


def test_crosstab_cells(spark):
    rows = [
        (dt.date(2025, 1, 3), True, 100, 5),
        (dt.date(2025, 1, 9), None, None, None),
        (dt.date(2025, 1, 9), None, 600, 7),
        (None, False, 10, 1),
    ]
    df = spark.createDataFrame(rows, "EVENT_DATE date, is_fraud boolean, SCORE bigint, EVENT_VALUE bigint")
    wide = crosstab.monthly_crosstab(df).collect()
    assert len(wide) == 1
    w = wide[0]
    assert (w.true_low, w.true_low_sum, w.true_low_mean) == (1, 5, 100.0)
    assert (w.null_high, w.null_high_sum, w.null_high_mean) == (1, 0, None)
    assert (w.null_mid, w.null_mid_sum) == (1, 7)
    assert (w.false_low, w.false_low_sum, w.false_low_mean) == (None, None, None)
    long = {(r.event_month, r.is_fraud, r.score_level): r.record_count for r in crosstab.monthly_long(df).collect()}
    assert long[(None, False, "low")] == 1


def test_rule_tokens_edge_cases(spark):
    texts = ["ルール1 ルール1", " ルール2  ルール10 ", "ルール１２", "", None, "ルール3　ルール4"]
    df = spark.createDataFrame([(t,) for t in texts], "hit_rule string")
    got = [r.t for r in df.select(rule_tokens().alias("t")).collect()]
    assert got == [["ルール1"], ["ルール2", "ルール10"], ["ルール１２"], [], None, ["ルール3　ルール4"]]


def test_hourly_rates_zero_filled(spark):
    rows = [("2025-01-01 10:15:00", "ルール1"), ("2025-01-01 10:45:00", "ルール9"), ("bad", "ルール1")]
    df = spark.createDataFrame(rows, "EVENT_TIME string, hit_rule string")
    got = {r.rule: (r.txn_count, r.hit_count, r.hit_rate) for r in rules.hourly_rates(df, ["ルール1", "ルール2"]).collect()}
    assert got == {"ルール1": (2, 1, 0.5), "ルール2": (2, 0, 0.0)}


def test_distinct_values_cap_and_null_last(spark):
    df = _clean_rows(spark, [(c, 1, 1, False, None, "low") for c in ["b", None, "a", "a ", "b"]])
    got = [(r.value, r.rank) for r in filters.distinct_values(df, "string_col_0", cap=3).collect()]
    assert got == [("a", 1), ("a ", 2), ("b", 3)]
    full = [r.value for r in filters.distinct_values(df, "string_col_0").collect()]
    assert full[-1] is None


def test_text_filter_matches_literally(spark):
    df = _clean_rows(spark, [("O'Neil \"x\"", 1, 1, True, None, "high"), (None, 1, 1, False, None, "low"), ("b", 1, 1, False, None, "low")])
    got = filters.where_text_in(df, {"string_col_0": ["O'Neil \"x\"", None], "is_fraud": ["true", "false"]}).count()
    assert got == 2
    assert filters.where_text_in(df, {}).count() == 3
    assert filters.where_in(df, {"is_fraud": [], "score_level": ["low"]}).count() == 2


def test_frequent_values_bound_on_skewed_input(spark):
    # One value holds a third of the rows, a few are frequent, and more rare ones than the sketch remembers.
    rnd = random.Random(3)
    values = ["hot"] * 15_000 + [None] * 3_000 + [v for v, n in (("a", 2_000), ("b", 1_500), ("c", 1_200)) for _ in range(n)]
    values += [f"v{rnd.randint(0, 12_000)}" for _ in range(22_000)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(6)
    top = sketches.approx_top(df, "c", 5).collect()
    assert [(r.rank, r.c) for r in top] == [(1, "hot"), (2, None), (3, "a"), (4, "b"), (5, "c")]
    truth = Counter(values)
    assert all(abs(r.n - truth[r.c]) <= 0.001 * len(values) for r in top)
    assert sketches.approx_top(df.limit(0), "c").collect() == []


def test_rule_columns_have_the_expected_values(spark, tmp_path):
    # Rule codes and rows are made up for the test; ルール9 is not in the rule book.
    rows = [("2025-01-01 10:05:00", "ルール1 ルール1 ルール9"), ("2025-01-01 10:59:59", None), ("2025-01-01 11:00:00", "ルール2")]
    rows = [("day.tsv", line, *row) for line, row in enumerate(rows, start=1)]
    spark.createDataFrame(rows, "feed_file string, line_no long, EVENT_TIME string, hit_rule string").write.parquet(str(tmp_path / "txn_feed.parquet"))
    spark.createDataFrame([(1, "ルール1"), (2, "ルール2")], "rule_no int, rule_code string").write.parquet(str(tmp_path / "rule_book.parquet"))

    flags = rule_stats.rule_flag_columns(spark, str(tmp_path)).orderBy("EVENT_TIME")
    assert flags.columns == ["feed_file", "line_no", "EVENT_TIME", "hit_rule", "ルール1", "ルール2"]
    assert [tuple(r)[4:] for r in flags.collect()] == [(1, 0), (0, 0), (0, 1)]
    every = rule_stats.rule_flag_columns(spark, str(tmp_path), observed=True).orderBy("EVENT_TIME")
    assert every.columns[4:] == ["ルール1", "ルール2", "ルール9"]
    assert [r["ルール9"] for r in every.collect()] == [1, 0, 0]

    wide = rule_stats.rule_report_wide(spark, str(tmp_path)).orderBy("time_hour")
    assert wide.columns == ["time_hour", "ルール1_ヒット数", "ルール1_ヒット率", "ルール2_ヒット数", "ルール2_ヒット率", "取引量"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(1, 0.5, 0, 0.0, 2), (0, 0.0, 1, 1.0, 1)]


def test_column_roles(spark):
    df = spark.createDataFrame([], "SCORE long, string_col_0 string, numeric_col_3 long, score_level string, EVENT_TIME timestamp_ntz, `ルール1` int")
    assert [tuple(r) for r in column_roles(spark, df).collect()] == [
        ("SCORE", "bigint", False, False, False, False),
        ("string_col_0", "string", True, True, False, False),
        ("numeric_col_3", "bigint", False, True, True, False),
        ("score_level", "string", False, True, False, False),
        ("EVENT_TIME", "timestamp_ntz", False, False, False, False),
        ("ルール1", "int", False, True, False, True),
    ]


def test_five_numbers_interpolate(spark):
    df = _clean_rows(spark, [("A", 1, v, False, None, "low") for v in [1, 2, 3, 4]])
    r = explore.five_numbers(df).first()
    assert (r.n, r.min, r.q1, r.median, r.q3, r.max) == (4, 1.0, 1.75, 2.5, 3.25, 4.0)
    a = explore.five_numbers(df, accuracy=10_000).first()
    assert a.median in (2.0, 3.0)


def test_profile_single_value_has_no_std(spark):
    df = spark.createDataFrame([(5, None)], "a bigint, b bigint")
    got = {r.column_name: r for r in explore.profile(df, ["a", "b"]).collect()}
    assert (got["a"]["count"], got["a"].std, got["a"].q50) == (1, None, 5.0)
    assert (got["b"]["count"], got["b"].null_count, got["b"].mean) == (0, 1, None)


def test_crosstab_equals_three_pivots_joined(spark, sf001):
    """The one-pass wide table equals pivoting count, sum and mean separately and
    inner-joining the three pivots on the month."""
    from scorelens.tables import DAILY_EXTRACT, read_table

    df = read_table(spark, sf001, DAILY_EXTRACT)
    long = crosstab.monthly_long(df).where(F.col("event_month").isNotNull())
    flag_name = F.when(F.col("is_fraud").isNull(), "null").otherwise(F.lower(F.col("is_fraud").cast("string")))
    keyed = long.withColumn("cell", F.concat(flag_name, F.lit("_"), F.col("score_level")))
    cells = [f"{f}_{b}" for _, f in crosstab.FLAG_CELLS for b in crosstab.LOAD_LABELS]

    def pivot(measure, suffix):
        piv = keyed.groupBy("event_month").pivot("cell", cells).agg(F.first(measure))
        return piv.select("event_month", *[F.col(c).alias(c + suffix) for c in cells])

    joined = pivot("record_count", "").join(pivot("event_value_sum", "_sum"), "event_month").join(
        pivot("score_mean", "_mean"), "event_month"
    )
    wide = crosstab.monthly_crosstab(df)
    cols = wide.columns
    got = sorted(tuple(r) for r in wide.collect())
    want = sorted(tuple(r) for r in joined.select(*cols).collect())
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:1] == w[:1]
        for a, b in zip(g[1:], w[1:]):
            assert (a is None and b is None) or a == pytest.approx(b)
