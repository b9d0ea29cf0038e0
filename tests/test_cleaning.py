"""Cleaning: the golden conversion case, parsers, bands and the order-dependent fills."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from scorelens.functions.bands import dashboard_band, load_band
from scorelens.functions.parsing import parse_event_time, parse_flag, parse_integer_text
from scorelens.operators.clean import clean, drop_all_null, fill_event_time

RAW = (
    "feed_file string, line_no bigint, SCORE bigint, string_col_0 string, EVENT_VALUE bigint, "
    "is_fraud string, EVENT_TIME string, hit_rule string, numeric_col_3 bigint"
)


def test_golden_case(spark):
    rows = [
        ("f.tsv", 1, 100, "A", 10, "True", "2023-01-15T12:00:00", "", None),
        ("f.tsv", 2, 600, "B", 20, "False", "2023-02-20T12:00:00", None, 5),
        ("f.tsv", 3, 1600, "C", 30, None, "2023-03-10T12:00:00", "r1", None),
        ("f.tsv", 4, None, "D", 40, "False", None, "r2", None),
    ]
    out = clean(spark.createDataFrame(rows, RAW)).orderBy("line_no").collect()
    assert [r.SCORE for r in out] == [100, 600, 1600, 0]
    assert [r.score_level for r in out] == ["low", "mid", "high", "low"]
    assert [r.is_fraud for r in out] == [True, False, False, False]
    assert out[3].EVENT_TIME == dt.datetime(2023, 3, 10, 12, 0)
    assert out[3].event_month == dt.date(2023, 3, 1)
    assert [r.hit_rule for r in out] == ["unknown", "unknown", "r1", "r2"]
    assert [r.numeric_col_3 for r in out] == [None, 5, None, None]


def test_clean_thresholds_are_sorted(spark):
    rows = [("f", 1, 499, "a", 1, "1", "2025-01-01 00:00:00", "x", 1), ("f", 2, 500, "a", 1, "0", None, "x", 1)]
    out = clean(spark.createDataFrame(rows, RAW), thresholds=(1500, 500)).orderBy("line_no").collect()
    assert [r.score_level for r in out] == ["low", "mid"]
    assert [r.is_fraud for r in out] == [True, False]


def test_drop_all_null_keeps_empty_text(spark):
    rows = [
        ("f", 1, None, None, None, None, None, None, None),
        ("f", 2, None, "", None, None, None, None, None),
        ("f", 2, None, "", None, None, None, None, None),
    ]
    out = drop_all_null(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.line_no, r.string_col_0) for r in out] == [(2, ""), (2, "")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-01-28 15:00:39", dt.datetime(2025, 1, 28, 15, 0, 39)),
        ("2025-01-28T15:00:39.123456", dt.datetime(2025, 1, 28, 15, 0, 39, 123456)),
        (" 2025-01-28 15:00:39.5 ", dt.datetime(2025, 1, 28, 15, 0, 39, 500000)),
        ("2025-02-30 10:00:00", None),
        ("2025-03-01 24:00:00", None),
        ("2025-03-01 23:59:59.1234567", None),
        ("2025-3-1 01:02:03", None),
        ("2025/03/14 10:15", None),
        ("14.03.2025 10:15:00", None),
        ("1741953600", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_event_time("s").alias("t")).first().t
    assert got == expected


def test_parse_flag_spellings(spark):
    # Flag spellings seen in deliveries; only two count as true.
    texts = ["True", "1", "true", " True", "False ", "FALSE", "yes", "T", "0", None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_flag("s").alias("b")).collect()
    assert [r.b for r in rows] == [True, True] + [False] * 8


def test_parse_integer_text(spark):
    texts = ["12", "-7", "007", "12a", "1,250", "NaN", "１２", " 12", "99999999999999999999", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_integer_text("s").alias("n")).collect()
    assert [r.n for r in rows] == [12, -7, 7, None, None, None, None, None, None, None]


def test_band_edges(spark):
    df = spark.createDataFrame([(s,) for s in [499, 500, 1000, 1001, 1499, 1500, None]], "s bigint")
    out = df.select(load_band("s").alias("a"), dashboard_band("s").alias("b")).collect()
    assert [r.a for r in out] == ["low", "mid", "mid", "mid", "mid", "high", "high"]
    assert [r.b for r in out] == ["Low", "Low", "Low", "Mid", "Mid", "Mid", "High"]
    with pytest.raises(ValueError):
        dashboard_band("s", 1500, 1500)


def _random_times(seed: int, files: int = 3, lines: int = 40, copies: bool = True):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        for line in range(1, lines + 1):
            t = None if rnd.random() < 0.4 else dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 10**5))
            for _ in range(rnd.choice([1, 1, 1, 2, 3]) if copies else 1):
                rows.append((f"f{f}", line, t))
    rnd.shuffle(rows)
    return rows


def _python_ffill(rows, batch_rows=None):
    out = []
    by_file = {}
    for f, line, t in rows:
        by_file.setdefault(f, []).append((line, t))
    for f, items in by_file.items():
        items.sort(key=lambda x: x[0])
        last = None
        for pos, (line, t) in enumerate(items):
            if batch_rows is not None and pos % batch_rows == 0:
                last = None
            if t is not None:
                last = t
            out.append((f, line, t if t is not None else last))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_fill_equals_plain_fill(spark, seed):
    rows = _random_times(seed)
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = fill_event_time(df, bucket_rows=4).collect()
    assert sorted([tuple(r) for r in got], key=str) == _python_ffill(rows)


@pytest.mark.parametrize("seed, batch", [(4, 7), (5, 3), (6, 1), (7, 500)])
def test_batched_fill_matches_brute_force(spark, seed, batch):
    rows = _random_times(seed)
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = fill_event_time(df, batch_rows=batch, bucket_rows=5).collect()
    assert sorted([tuple(r) for r in got], key=str) == _python_ffill(rows, batch)


def test_hot_copies_split_across_batches(spark):
    # One line repeated many times straddles several batches: only the copies in
    # the first batch see the earlier time.
    t0 = dt.datetime(2025, 5, 1, 8, 0)
    rows = [("f", 1, t0)] + [("f", 2, None)] * 10 + [("f", 3, None)]
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = fill_event_time(df, batch_rows=4, bucket_rows=2).collect()
    assert sorted([tuple(r) for r in got], key=str) == _python_ffill(rows, 4)


def test_ffill_bfill_fills_leading_gap(spark):
    t1, t2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    rows = [("a", 1, None), ("a", 2, None), ("a", 3, t1), ("a", 4, None), ("a", 5, t2), ("b", 1, None)]
    df = spark.createDataFrame(rows, "feed_file string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = {(r.feed_file, r.line_no): r.EVENT_TIME for r in fill_event_time(df, mode="ffill_bfill", bucket_rows=2).collect()}
    assert got == {("a", 1): t1, ("a", 2): t1, ("a", 3): t1, ("a", 4): t1, ("a", 5): t2, ("b", 1): None}


def test_archive_scope_orders_by_member_then_line(spark):
    t1 = dt.datetime(2025, 1, 2)
    rows = [("x.tar.gz", "b.tsv", 1, None), ("x.tar.gz", "a.tsv", 9, t1), ("x.tar.gz", "a.tsv", 1, None)]
    df = spark.createDataFrame(rows, "feed_file string, member string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = {(r.member, r.line_no): r.EVENT_TIME for r in fill_event_time(df, order=("member", "line_no")).collect()}
    assert got == {("a.tsv", 1): None, ("a.tsv", 9): t1, ("b.tsv", 1): t1}


@pytest.mark.parametrize("seed", [8, 9])
def test_ffill_bfill_across_members_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for archive in ["x.tar.gz", "y.tar.gz", "z.tar.gz"]:
        for member in ["a.tsv", "b.tsv", "c.txt"][: rnd.randint(1, 3)]:
            for line in range(1, rnd.randint(2, 12)):
                t = base + dt.timedelta(minutes=rnd.randint(0, 999)) if rnd.random() < 0.3 else None
                rows.append((archive, member, line, t))
    rows.append(("w.tar.gz", "a.tsv", 1, None))
    df = spark.createDataFrame(rows, "feed_file string, member string, line_no bigint, EVENT_TIME timestamp_ntz")
    got = {
        (r.feed_file, r.member, r.line_no): r.EVENT_TIME
        for r in fill_event_time(df, order=("member", "line_no"), mode="ffill_bfill", bucket_rows=3).collect()
    }
    want = {}
    for archive in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == archive), key=lambda r: (r[1], r[2]))
        first = next((r[3] for r in items if r[3] is not None), None)
        last = None
        for _, member, line, t in items:
            last = t if t is not None else last
            want[(archive, member, line)] = last if last is not None else first
    assert got == want
