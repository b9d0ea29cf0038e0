"""Exact distributed quantiles against Spark's percentile and a Python brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from scorelens.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _brute(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


@pytest.mark.parametrize("seed, buckets", [(1, 4), (2, 1), (3, 64)])
def test_exact_quantiles_match_brute_force(spark, seed, buckets):
    rnd = random.Random(seed)
    rows = []
    # Group "a" has a hot value holding a third of its rows; "b" has one row;
    # group None has a null key; "c" has only null values and is absent.
    for _ in range(400):
        rows.append(("a", 7.0 if rnd.random() < 0.33 else float(rnd.randint(-50, 500))))
    rows.append(("b", 3.0))
    rows += [(None, rnd.choice([1.5, 2.5, 2.5, 9.0])) for _ in range(20)]
    rows += [("c", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")

    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "x", PROBS, buckets=buckets).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [x for gg, x in rows if gg == g and x is not None]
        if vals:
            want[g] = [_brute(vals, p) for p in PROBS]
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g])

    spark_q = {
        r.g: r.q for r in df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()
    }
    for g in want:
        assert got[g] == pytest.approx(spark_q[g])


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 1, 9, None, 4]], "x bigint")
    (row,) = exact_quantiles(df, [], "x", [0.25, 0.5, 0.75], buckets=2).collect()
    assert row.q == pytest.approx([_brute([5, 1, 1, 9, 4], p) for p in [0.25, 0.5, 0.75]])


def test_group_summary_counts_null_values(spark):
    from scorelens.operators.quantiles import group_summary

    rows = [("a", 4.0), ("a", None), ("a", 1.0), ("a", 1.0), ("b", None), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.min, r.max, r.q) for r in group_summary(df, ["g"], "x", [0.5], buckets=2).collect()}
    assert got == {"a": (4, 1.0, 4.0, [1.0]), "b": (1, None, None, None), None: (1, 2.0, 2.0, [2.0])}


def test_group_summary_moments(spark):
    from scorelens.operators.quantiles import group_summary

    rows = [("a", 4.0), ("a", None), ("a", 1.0), ("a", 1.0), ("b", 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r["count"], r.null_count, r.mean, r.std) for r in group_summary(df, ["g"], "x", [0.5]).collect()}
    assert got["a"][:3] == (3, 1, 2.0) and got["a"][3] == pytest.approx(math.sqrt(3.0))
    assert got["b"] == (1, 0, 5.0, None)
    assert got["c"] == (0, 1, None, None)


def test_a_large_group_is_spread_over_ranges(spark):
    from scorelens.operators.quantiles import _value_counts

    rows = spark.range(20_000).selectExpr("'a' as g", "id % 5000 as x")
    ranges = _value_counts(rows, ["g"], "x", 8).groupBy("_q_range").agg(F.count("*"), F.min("_q_value"), F.max("_q_value")).sort("_q_range").collect()
    assert len(ranges) == 8 and max(r[1] for r in ranges) < 1_250
    assert all(one[3] < other[2] for one, other in zip(ranges, ranges[1:]))
