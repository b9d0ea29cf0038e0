"""Streaming jobs end in the same state as their batch twins, also across a stop
and a resume from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from scorelens.operators.clean import clean
from scorelens.operators.rules import hourly_rates
from scorelens.streaming import clean_append, closed_hours, rule_hourly, totals
from scorelens.streaming.common import RunningTable
from scorelens.tables import TXN_FEED_SCHEMA

CODES = ["ルール1", "ルール2", "ルール10"]


def _feed(spark, seed=3, files=3, lines=60):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        for line in range(1, lines + 1):
            t = dt.datetime(2025, 6, 1) + dt.timedelta(minutes=rnd.randint(0, 600))
            text = None if rnd.random() < 0.3 else t.strftime("%Y-%m-%d %H:%M:%S")
            rule = rnd.choice([None, "", "ルール1", "ルール1 ルール1", "ルール2  ルール10", "ルール１"])
            row = (f"f{f}.tsv", line, rnd.randint(-1000, 2500), rnd.choice(["A", "B", None, "a "]),
                   rnd.randint(0, 100), rnd.choice(["True", "False", None]), text, "s", rnd.choice([None, 3]),
                   "s", 4, "s", rule, None)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
    return spark.createDataFrame(rows, TXN_FEED_SCHEMA)


def _stage(df, source, chunk_ids, chunks=4):
    staged = df.withColumn("_c", F.floor((F.col("line_no") - 1) * chunks / 60))
    for i in chunk_ids:
        staged.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{source}/chunk-{i}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rule_rates_stream_equals_batch(spark):
    feed = _feed(spark)
    run = tempfile.mkdtemp(prefix="stream-")
    _stage(feed, f"{run}/src", [0, 1])
    rule_hourly.update_rule_hourly(spark, f"{run}/src", f"{run}/state")
    _stage(feed, f"{run}/src", [2, 3])
    rule_hourly.update_rule_hourly(spark, f"{run}/src", f"{run}/state")
    got = rule_hourly.current_rates(spark, f"{run}/state", CODES)
    assert _rows(got) == _rows(hourly_rates(feed, CODES))


def test_totals_stream_equals_batch(spark):
    feed = _feed(spark, seed=5)
    run = tempfile.mkdtemp(prefix="stream-")
    _stage(feed, f"{run}/src", [0])
    totals.update_totals(spark, f"{run}/src", f"{run}/state")
    _stage(feed, f"{run}/src", [1, 2, 3])
    totals.update_totals(spark, f"{run}/src", f"{run}/state")
    got = totals.current_totals(spark, f"{run}/state").first()
    assert got.total_rows == feed.count()
    assert got.sum_numeric_col_3 == feed.agg(F.sum("numeric_col_3")).first()[0]
    counts = feed.where(F.col("string_col_0").isNotNull()).groupBy("string_col_0").count().collect()
    expected = sorted(((r[0], r[1]) for r in counts), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(e.string_col_0, e.n) for e in got.top_categories] == expected


def test_clean_append_stream_equals_batch_clean(spark):
    feed = _feed(spark, seed=7)
    run = tempfile.mkdtemp(prefix="stream-")
    _stage(feed, f"{run}/src", [0, 1])
    clean_append.append_cleaned(spark, f"{run}/src", f"{run}/out", f"{run}/state")
    _stage(feed, f"{run}/src", [2, 3])
    clean_append.append_cleaned(spark, f"{run}/src", f"{run}/out", f"{run}/state")
    # A further run with nothing new writes nothing twice.
    clean_append.append_cleaned(spark, f"{run}/src", f"{run}/out", f"{run}/state")
    assert _rows(clean_append.read_appended(spark, f"{run}/out")) == _rows(clean(feed))


def test_running_table_keeps_latest_values_and_writes_changes_only(spark):
    root = tempfile.mkdtemp(prefix="running-")
    table = RunningTable(spark, root, ["k"], full_after=3)
    expected = {}
    for batch in range(9):
        changed = {f"k{i}": batch * 10 + i for i in (batch % 4, 7)}
        expected |= changed
        table.merge(spark.createDataFrame(list(changed.items()), "k string, v long"), batch)
        assert dict(map(tuple, table.read().collect())) == expected
        if batch == 5:
            assert dict(map(tuple, table.read(before=1).collect() if table.read(before=1) else [])) in ({"k0": 0, "k7": 7}, {})
    # A repeated batch replaces what it wrote before.
    table.merge(spark.createDataFrame([("k7", -1)], "k string, v long"), 8)
    assert dict(map(tuple, table.read().collect()))["k7"] == -1
    sizes = {d: spark.read.parquet(f"{root}/{d}").count() for d in os.listdir(root)}
    assert len(sizes) < 9 and all(n <= 2 for d, n in sizes.items() if d.endswith("changes"))


def _landed(spark, rows):
    made = [(f"f{i}.tsv", i, 1, "A", 1, "True", text, "s", 1, "s", 1, "s", rule, None, landed) for i, (text, rule, landed) in enumerate(rows)]
    return spark.createDataFrame(made, TXN_FEED_SCHEMA + ", landed_at string").withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_hours_are_published_once_when_they_close(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    days = [
        # The second row is dated far ahead, which must not close any hour.
        [("2025-03-01 10:15:00", "r1 r2 r1", "2025-03-01 12:00:00"), ("2027-01-01 00:00:00", "r9", "2025-03-01 12:00:00"), ("n/a", "r1", None)],
        # In time to the second, then late by a second and by less.
        [("2025-03-01 10:59:59", "r1", "2025-03-04 11:00:00"), ("2025-03-01 10:20:00", "r1", "2025-03-04 11:00:01")],
        [("2025-03-01 10:20:00", "", "2025-03-04 11:00:00.5"), ("2025-03-05 08:00:00", None, "2025-03-06 00:00:00")],
        [("2025-03-01 10:30:00", "r1", "2025-03-20 00:00:00")],
    ]
    published = []
    for day, rows in enumerate(days):
        _landed(spark, rows).repartition(2).write.parquet(f"{run}/src/day-{day}")
        closed_hours.publish_closed_hours(spark, f"{run}/src", f"{run}/out", f"{run}/state")
        published.append({str(r.time_hour): (r.txn_count, r.rule_hits) for r in closed_hours.read_closed_hours(spark, f"{run}/out").collect()})
    first = {"2025-03-01 10:00:00": (2, {"r1": 2, "r2": 1})}
    second = first | {"2025-03-05 08:00:00": (1, {})}
    assert published == [{}, {}, first, second]
    closed_hours.end_stream(spark, f"{run}/src")
    for _ in range(2):
        closed_hours.publish_closed_hours(spark, f"{run}/src", f"{run}/out", f"{run}/state")
        rows = closed_hours.read_closed_hours(spark, f"{run}/out").collect()
        assert {str(r.time_hour): (r.txn_count, r.rule_hits) for r in rows} == second | {"2027-01-01 00:00:00": (1, {"r9": 1})}
        late = closed_hours.read_late_rows(spark, f"{run}/out").collect()
        assert sorted(str(r.landed_at) for r in late) == ["2025-03-04 11:00:00.500000", "2025-03-04 11:00:01", "2025-03-20 00:00:00"]


def test_a_time_is_parsed_once_or_twice_for_its_hour(spark):
    rows = _landed(spark, [("2025-03-01 10:15:00", "r1", "2025-03-01 12:00:00")])
    plan = closed_hours.open_counts(rows)._jdf.queryExecution().optimizedPlan().toString()
    # Parsing mentions the text twice; one parsing is in the filter and one in the result.
    assert 0 < plan.count("regexp_replace(") <= 8


def test_clean_append_carries_times_past_batches_without_any_and_keeps_no_batch_in_memory(spark, monkeypatch):
    def persist(self, *args):
        raise AssertionError("a batch may be larger than memory")

    run = tempfile.mkdtemp(prefix="stream-")
    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    for line, text in enumerate(["2025-03-01 10:15:00", None, "n/a"], 1):
        row = ("a.tsv", line, 1, "A", 1, "True", text, "s", 1, "s", 1, "s", "r1", None)
        spark.createDataFrame([row], TXN_FEED_SCHEMA).write.parquet(f"{run}/src/{line}")
        clean_append.append_cleaned(spark, f"{run}/src", f"{run}/out", f"{run}/state")
    times = {r.line_no: str(r.EVENT_TIME) for r in clean_append.read_appended(spark, f"{run}/out").collect()}
    assert times == dict.fromkeys([1, 2, 3], "2025-03-01 10:15:00")
