"""Load jobs over a landing folder the test writes: routing, idempotent re-runs,
unreadable inputs, partition pruning, batches and the typed store."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile
import tempfile

import pytest
from pyspark.sql import functions as F

from scorelens.operators.clean import clean
from scorelens.plans import loading, nightly
from scorelens.sources import delimited
from scorelens.sources.files import read_archive_lines, read_plain_lines, readable_lines
from scorelens.tables import TXN_FEED_SCHEMA

HEAD = "SCORE\tstring_col_0\tEVENT_VALUE\tis_fraud\tEVENT_TIME\thit_rule"


def _tar(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, lines in members:
            data = "".join(line + "\n" for line in lines).encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def _write(root, path, lines):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "in/2025/a.tsv", [HEAD, "100\tA\t5\tTrue\t2025-03-02 10:00:00\tr1", "1600\tB\t7\tFalse\t\t", "\t\t"])
    _write(root, "in/2025/b.txt", ["﻿string_col_0\tSCORE\tEVENT_TIME", "C\t700\tn/a", "D\t\t2025-04-01 01:00:00\r"])
    _write(root, "in/tests/skip.tsv", [HEAD, "1\tX\t1\tTrue\t2025-01-01 00:00:00\t"])
    _write(root, "in/old/skip.TSV", [HEAD])
    _tar(
        os.path.join(root, "in/2025/arc-1.tar.gz"),
        [
            ("p/b.tsv", [HEAD + "\tnumeric_col_5", "1600\tE\t1\tFalse\t\t\t9", "50\tF\t2\tTrue\t2025-03-09 00:00:00\t\t8"]),
            ("p/a.tsv", [HEAD, "900\tG\t3\t1\t2025-03-05 05:00:00\tr2 r3", "10\tH\t4\tFalse\t\t"]),
            ("p/README.md", ["notes"]),
        ],
    )
    _tar(os.path.join(root, "in/2025/prose.tar.gz"), [("notes.txt.md", ["no table here"])])
    _tar(os.path.join(root, "in/2025/broken.tar.gz"), [("x.tsv", [HEAD] + ["1\tA\t1\tTrue\t\t"] * 4000)])
    with open(os.path.join(root, "in/2025/broken.tar.gz"), "rb") as f:
        head = f.read(80)
    with open(os.path.join(root, "in/2025/broken.tar.gz"), "wb") as f:
        f.write(head)
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_files_load_once_and_rerun_adds_nothing(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    first = {r.path: r for r in loading.load_files_to_parquet(spark, landing, out).collect()}
    assert set(first) == {"in/2025/a.tsv", "in/2025/b.txt"}
    assert (first["in/2025/a.tsv"].rows_written, first["in/2025/a.tsv"].status) == (2, "loaded")
    loaded = loading.read_file_outputs(spark, out)
    lines = read_plain_lines(spark, landing, spark.createDataFrame([("in/2025/a.tsv",), ("in/2025/b.txt",)], "path string"))
    assert _rows(loaded) == _rows(clean(delimited.plain_file_rows(lines)).select(*loading.OUTPUT_COLUMNS))
    second = {r.path: r.status for r in loading.load_files_to_parquet(spark, landing, out).collect()}
    assert second == {"in/2025/a.tsv": "exists", "in/2025/b.txt": "exists"}
    assert loading.read_file_outputs(spark, out).count() == loaded.count()
    b = {r.line_no: r for r in loaded.where("feed_file = 'in/2025/b.txt'").collect()}
    assert (b[1].SCORE, b[1].EVENT_TIME, b[2].SCORE) == (700, None, 0)
    folders = loading.output_folders(spark, out, loading.FILE_KEY)
    assert len(folders) == 2
    assert loading.union_outputs(spark, folders).count() == loaded.count()
    assert loading.union_outputs(spark, []).count() == 0


def test_odd_names_empty_and_missing_inputs_stop_no_load(spark):
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    names = ["_late/a.tsv", "in/_b.tsv", "in/.d.tsv", "in/day[1].tsv", "in/x y.tsv", "in/50%20#.tsv"]
    for name in names:
        _write(root, name, [HEAD, "100\tA\t5\tTrue\t2025-03-02 10:00:00\tr1"])
    _write(root, "in/empty.tsv", [])
    _tar(os.path.join(root, "in/a b.tar.gz"), [("p.tsv", [HEAD, "100\tA\t5\tTrue\t2025-03-02 10:00:00\tr1"])])
    found = loading.discover(spark, "file:" + root)
    gone = spark.createDataFrame([("in/gone.tsv", "tsv"), ("in/gone.tar.gz", "tar.gz")], "path string, kind string")
    inputs = found.unionByName(gone)
    report = {r.path: (r.rows_written, r.status) for r in loading.load_files_to_parquet(spark, "file:" + root, out, inputs=inputs).collect()}
    assert report == {**dict.fromkeys(names, (1, "loaded")), "in/empty.tsv": (0, "loaded"), "in/gone.tsv": (0, "failed")}
    assert sorted(r.feed_file for r in loading.read_file_outputs(spark, out).collect()) == sorted(names)
    archives = loading.load_archives_partitioned(spark, "file:" + root, out + "/archives", inputs=inputs).collect()
    assert {r.path: r.status for r in archives} == {"in/a b.tar.gz": "loaded", "in/gone.tar.gz": "failed"}


def test_archives_partitioned_prunes_and_reports(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    report = {r.path: (r.rows_written, r.status) for r in loading.load_archives_partitioned(spark, landing, out).collect()}
    assert report == {
        "in/2025/arc-1.tar.gz": (4, "loaded"),
        "in/2025/prose.tar.gz": (0, "loaded"),
        "in/2025/broken.tar.gz": (0, "failed"),
    }
    rows = {(r.member, r.line_no): r for r in loading.read_partitioned_outputs(spark, out).collect()}
    # Fill runs over members in name order: p/a.tsv line 2 takes a's line 1, p/b.tsv line 1 takes a's last time.
    assert str(rows[("p/a.tsv", 2)].EVENT_TIME) == "2025-03-05 05:00:00"
    assert str(rows[("p/b.tsv", 1)].EVENT_TIME) == "2025-03-05 05:00:00"
    assert rows[("p/b.tsv", 1)].numeric_col_5 == 9
    part = loading.read_partition(spark, out, "2025-03-01", "high")
    assert sorted((r.member, r.line_no) for r in part.collect()) == [("p/b.tsv", 1)]
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "score_level" in plan
    # A file that is not Parquet in another partition would fail any read that opened it.
    other = next(
        os.path.join(d, "part-junk.parquet")
        for d, _, names in os.walk(out)
        if d.endswith("score_level=low") and any(n.endswith(".parquet") for n in names)
    )
    with open(other, "w") as f:
        f.write("not parquet")
    assert loading.read_partition(spark, out, "2025-03-01", "high").count() == 1
    with pytest.raises(Exception):
        loading.read_partitioned_outputs(spark, out).count()
    os.remove(other)
    again = {r.path: r.status for r in loading.load_archives_partitioned(spark, landing, out).collect()}
    assert again["in/2025/arc-1.tar.gz"] == "exists" and again["in/2025/broken.tar.gz"] == "failed"


def test_batches_keep_columns_that_come_later(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    loading.load_archives_batched(spark, landing, out, batch_rows=2)
    rows = {(r.member, r.line_no): r for r in loading.read_batched_outputs(spark, out).collect()}
    assert len(rows) == 4
    # The first batch covers only p/a.tsv, whose header has no numeric_col_5; the second one has it.
    assert {k: r.numeric_col_5 for k, r in rows.items()} == {("p/a.tsv", 1): None, ("p/a.tsv", 2): None, ("p/b.tsv", 1): 9, ("p/b.tsv", 2): 8}
    # The second batch starts at p/b.tsv line 1: its gap is not filled from the first batch.
    assert rows[("p/b.tsv", 1)].EVENT_TIME is None
    assert str(rows[("p/a.tsv", 2)].EVENT_TIME) == "2025-03-05 05:00:00"


def test_tables_rerun_gives_same_rows(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    loading.load_archives_to_table(spark, landing, out)
    first = _rows(loading.read_tables(spark, out))
    report = {r.path: r.status for r in loading.load_archives_to_table(spark, landing, out).collect()}
    assert report["in/2025/arc-1.tar.gz"] == "exists"
    assert _rows(loading.read_tables(spark, out)) == first
    assert {r[0] for r in first} == {"arc_1"}
    assert spark.table("arc_1").count() == 4
    # Fill restarts per member here: p/b.tsv line 1 has no earlier time in its member.
    got = {(r.member, r.line_no): r.EVENT_TIME for r in loading.read_tables(spark, out).collect()}
    assert got[("p/b.tsv", 1)] is None


def test_archives_of_one_name_keep_their_rows_over_two_loads(spark):
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    for day, category in enumerate("XYZ"):
        os.makedirs(os.path.join(root, f"gw{day}"))
        lines = [HEAD, f"100\t{category}\t5\tTrue\t2025-03-02 10:00:00\tr1"]
        _tar(os.path.join(root, f"gw{day}", "same-name.tar.gz"), [("part.tsv", lines)])
        report = {r.path: r.status for r in loading.load_archives_to_table(spark, root, out).collect()}
        assert report[f"gw{day}/same-name.tar.gz"] == "loaded"
        found = {(r.feed_file, r.string_col_0) for r in loading.read_tables(spark, out).collect()}
        assert found == {(f"gw{d}/same-name.tar.gz", "XYZ"[d]) for d in range(day + 1)}


def test_store_types_and_widths(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    loading.convert_archives_to_store(spark, landing, out)
    rows = {(r.member, r.line_no): r for r in loading.read_store(spark, out).collect()}
    assert rows[("p/b.tsv", 1)].SCORE == 1600.0 and rows[("p/b.tsv", 1)].numeric_col_5 == 9.0
    # Leading gap of p/b.tsv is filled backward from its line 2.
    assert str(rows[("p/b.tsv", 1)].EVENT_TIME) == "2025-03-09 00:00:00"
    widths = loading.read_store_widths(spark, out).where(F.col("source_archive") == "in/2025/arc-1.tar.gz").first()
    assert widths.hit_rule == len("unknown") and widths.string_col_0 == 1 and widths.score_level == 4
    report = {r.path: r.status for r in loading.convert_archives_to_store(spark, landing, out).collect()}
    assert report["in/2025/arc-1.tar.gz"] == "exists"


def _rows_read(df):
    """Rows that the scan gives to the filter above it, once ``df`` has run."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_store_filters_skip_row_groups(spark):
    root, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    lines = [f"{i * 7 % 2500}\tC{i % 50}\t{i}\t{i % 5 == 0}\t2025-03-02 10:00:00\tr{i % 300}" for i in range(20_000)]
    _tar(os.path.join(root, "a.tar.gz"), [("p.tsv", [HEAD, *lines])])
    loading.convert_archives_to_store(spark, root, out, row_group_bytes=32_768)
    assert _rows_read(loading.read_store(spark, out)) == 20_000
    high_fraud = loading.read_store(spark, out, {"score_level": ["high"], "is_fraud": [True]}, ["SCORE", "string_col_0"])
    assert high_fraud.columns == ["SCORE", "string_col_0"]
    n = high_fraud.count()
    assert n == sum(i * 7 % 2500 >= 1500 and i % 5 == 0 for i in range(20_000))
    assert n <= _rows_read(high_fraud) < 2 * n


def test_strict_load_accounts_for_every_line(spark, landing):
    _write(landing, "in/2025/bad.tsv", [HEAD, "1\tA\t1\tTrue\t2025-03-02 10:00:00\tr", "2\tB", "x\tC\t1\tTrue\t2025-03-03 00:00:00\t", "\t\t", "3\tD\t1\tTrue\t\t", "\t\t\t\t\t", ""])
    _write(landing, "in/2025/head.tsv", [HEAD])
    out = tempfile.mkdtemp(prefix="out-")
    report = {r.path: r.status for r in loading.load_with_quarantine(spark, landing, out).collect()}
    assert report["in/2025/broken.tar.gz"] == "failed" and report["in/2025/bad.tsv"] == "loaded"

    def tables():
        return [_rows(f(spark, out)) for f in (loading.read_output, loading.read_quarantine, loading.read_line_counts)]

    rows, quarantined, counts = tables()
    assert [q for q in quarantined if q[0] == "in/2025/bad.tsv"] == [
        ("in/2025/bad.tsv", None, 2, "field_count", "2\tB"),
        ("in/2025/bad.tsv", None, 3, "not_integer", "x\tC\t1\tTrue\t2025-03-03 00:00:00\t"),
    ]
    assert {c[:2]: c[2:] for c in counts} == {
        ("in/2025/a.tsv", None): (3, 1, 0, 2),
        ("in/2025/b.txt", None): (2, 0, 0, 2),
        ("in/2025/bad.tsv", None): (7, 3, 2, 2),
        ("in/2025/head.tsv", None): (0, 0, 0, 0),
        ("in/2025/arc-1.tar.gz", "p/a.tsv"): (2, 0, 0, 2),
        ("in/2025/arc-1.tar.gz", "p/b.tsv"): (2, 0, 0, 2),
    }
    # The gap is filled from the last line that was loaded, not from one that was set aside.
    filled = next(r for r in rows if r[0] == "in/2025/bad.tsv" and r[2] == 5)
    assert str(filled[loading.OUTPUT_COLUMNS.index("EVENT_TIME")]) == "2025-03-02 10:00:00"
    again = {r.path: r.status for r in loading.load_with_quarantine(spark, landing, out).collect()}
    assert again == {p: "exists" if s == "loaded" else s for p, s in report.items()}
    assert tables() == [rows, quarantined, counts]


def test_landing_tree_routes_by_mode(spark, landing):
    out = tempfile.mkdtemp(prefix="out-")
    single = {r.path: (r.action, r.status) for r in loading.load_landing_tree(spark, landing, out).collect()}
    assert single == {
        "in/2025/a.tsv": ("file", "loaded"),
        "in/2025/b.txt": ("file", "loaded"),
        "in/2025/arc-1.tar.gz": ("batched", "loaded"),
        "in/2025/prose.tar.gz": ("batched", "loaded"),
        "in/2025/broken.tar.gz": ("batched", "failed"),
    }
    again = {r.path: r.status for r in loading.load_landing_tree(spark, landing, out).collect()}
    assert {p for p, s in again.items() if s == "exists"} == {p for p, (_, s) in single.items() if s == "loaded"}
    table_out = tempfile.mkdtemp(prefix="out-")
    tables = {r.path: (r.action, r.status) for r in loading.load_landing_tree(spark, landing, table_out, mode="table").collect()}
    assert tables["in/2025/a.tsv"] == ("skipped", "skipped")
    assert tables["in/2025/arc-1.tar.gz"] == ("table", "loaded")
    with pytest.raises(ValueError):
        loading.load_landing_tree(spark, landing, table_out, mode="other")


def test_archive_rows_cleaned_in_member_order(spark, landing):
    lines = readable_lines(read_archive_lines(spark, landing, spark.createDataFrame([("in/2025/arc-1.tar.gz",)], "path string")))
    rows = clean(delimited.archive_rows(lines), order=("member", "line_no"))
    assert rows.count() == 4


def test_more_landing_days_need_no_more_jobs(spark):
    def jobs(days):
        rows = [(f"{d}.tsv", 1, 100, "A", 1, "True", "2025-03-02 10:00:00", "s", 1, "s", 1, "s", "r", None) for d in range(1, days + 1)]
        listing = spark.createDataFrame([(f"{d}.tsv", None, dt.datetime(2025, 3, d, 12)) for d in range(1, days + 1)], "path string, member string, landed_at timestamp")
        spark.sparkContext.setJobGroup(f"nightly-{days}", "")
        log = nightly.load_landed_days(spark, spark.createDataFrame(rows, TXN_FEED_SCHEMA), listing, tempfile.mkdtemp(prefix="nightly-"))
        ran = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"nightly-{days}"))
        assert sorted(r.landed_on.day for r in log.collect()) == list(range(1, days + 1))
        return ran

    try:
        few = jobs(2)
        assert few and jobs(9) <= few + 5
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
