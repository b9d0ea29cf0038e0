"""Delimited text scanning, the plain-file reader, the archive source and the inventory."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile

from scorelens.plans.feeds import archive_totals
from scorelens.sources import delimited
from scorelens.sources.files import failed_inputs, list_files, read_archive_lines, read_plain_lines, readable_lines
from scorelens.sources.inventory import inventory

LINES = "feed_file string, member string, line_no bigint, line string"

HEADER = "\ufeffSCORE\tstring_col_0\tEVENT_VALUE\tis_fraud\tEVENT_TIME\thit_rule\tis_correct_label\r"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_scan_by_header_name(spark):
    rows = [
        ("a.tsv", None, 0, HEADER),
        ("a.tsv", None, 1, '12\t"q"\\x\t-5\tTrue\t2025-01-01 00:00:00\tルール1 ルール1\tTrue\r'),
        ("a.tsv", None, 2, "\t\t\t"),
        ("a.tsv", None, 3, ""),
        ("a.tsv", None, 4, "12a\tB"),
        ("a.tsv", None, 5, "１２\tC\t1\tFalse\t\t\tFalse\textra\tmore"),
        ("b.txt", None, 0, "string_col_0\tSCORE"),
        ("b.txt", None, 1, "Z\t7"),
        ("c.md", None, 0, "SCORE"),
        ("c.md", None, 1, "1"),
    ]
    out = {(r.feed_file, r.line_no): r for r in delimited.scan(_lines(spark, rows)).collect()}
    assert set(out) == {("a.tsv", 1), ("a.tsv", 4), ("a.tsv", 5), ("b.txt", 1)}
    r1 = out[("a.tsv", 1)]
    assert (r1.SCORE, r1.string_col_0, r1.EVENT_VALUE, r1.is_fraud) == (12, '"q"\\x', -5, "True")
    assert (r1.hit_rule, r1.is_correct_label, r1.numeric_col_5) == ("ルール1 ルール1", True, None)
    r4 = out[("a.tsv", 4)]
    assert (r4.SCORE, r4.string_col_0, r4.EVENT_VALUE, r4.EVENT_TIME) == (None, "B", None, None)
    r5 = out[("a.tsv", 5)]
    assert (r5.SCORE, r5.EVENT_TIME, r5.hit_rule, r5.is_correct_label) == (None, None, None, False)
    assert (out[("b.txt", 1)].SCORE, out[("b.txt", 1)].string_col_0) == (7, "Z")


def test_bad_lines_reasons(spark):
    rows = [
        ("a.tsv", None, 0, "SCORE\tstring_col_0\tnumeric_col_3\r"),
        ("a.tsv", None, 1, "1\tA\t2\r"),
        ("a.tsv", None, 2, "1\tA"),
        ("a.tsv", None, 3, "x\tA\t2"),
        ("a.tsv", None, 4, "1\tA\t2.5"),
        ("a.tsv", None, 5, "\t\t"),
        ("a.tsv", None, 6, "1\tA\t2\t9"),
        ("a.tsv", None, 7, "\tA\t"),
    ]
    bad = {r.line_no: (r.reason, r.line) for r in delimited.bad_lines(_lines(spark, rows)).collect()}
    assert bad == {
        2: ("field_count", "1\tA"),
        3: ("not_integer", "x\tA\t2"),
        4: ("not_integer", "1\tA\t2.5"),
        6: ("field_count", "1\tA\t2\t9"),
    }


def test_header_schema_types(spark):
    rows = [("a.tsv", "m.tsv", 0, "\ufeffEVENT_TIME\tSCORE\tnumeric_col_9\tis_correct_label\tis_fraud\r")]
    got = [(r.column_name, r.position, r.spark_type) for r in delimited.header_schema(_lines(spark, rows)).orderBy("position").collect()]
    assert got == [
        ("EVENT_TIME", 0, "string"),
        ("SCORE", 1, "bigint"),
        ("numeric_col_9", 2, "bigint"),
        ("is_correct_label", 3, "boolean"),
        ("is_fraud", 4, "string"),
    ]


def paths(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "path string")


def test_plain_reader_numbers_lines_across_splits(spark):
    root = tempfile.mkdtemp(prefix="plain-")
    os.makedirs(os.path.join(root, "in"))
    texts = ["\ufeffSCORE\tstring_col_0\r"] + [f"{i}\tv{i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    with open(os.path.join(root, "in", "big.tsv"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(t + "\n" for t in texts))
    with open(os.path.join(root, "in", "small.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("a\n\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_plain_lines(spark, root, paths(spark, "in/big.tsv", "in/small.txt"))
        assert lines.rdd.getNumPartitions() > 3
        got = {(r.feed_file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    # A leading byte-order mark is dropped, as the header rule asks.
    expected = {("in/big.tsv", i): t.removeprefix("\ufeff") for i, t in enumerate(texts)}
    expected.update({("in/small.txt", 0): "a", ("in/small.txt", 1): "", ("in/small.txt", 2): "b"})
    assert got == expected


def _tar(path, members):
    with tarfile.open(path, "w:gz") as tar:
        for name, text in members:
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_archive_source_reads_members_and_reports_broken(spark):
    root = tempfile.mkdtemp(prefix="arch-")
    _tar(os.path.join(root, "good.tar.gz"), [("x/part_0.tsv", "SCORE\n1\n2\r\n"), ("x/README.md", "notes\n"), ("x/empty.tsv", "")])
    _tar(os.path.join(root, "prose.tar.gz"), [("notes.txt.md", "no table\n")])
    _tar(os.path.join(root, "broken.tar.gz"), [("p.tsv", "SCORE\n" + "1\n" * 5000)])
    with open(os.path.join(root, "broken.tar.gz"), "rb") as f:
        head = f.read(60)
    with open(os.path.join(root, "broken.tar.gz"), "wb") as f:
        f.write(head)
    lines = read_archive_lines(spark, root, paths(spark, "good.tar.gz", "prose.tar.gz", "broken.tar.gz"))
    assert {r.feed_file for r in failed_inputs(lines).collect()} == {"broken.tar.gz"}
    ok = readable_lines(lines)
    got = sorted((r.feed_file, r.member, r.line_no, r.line) for r in ok.collect())
    assert got == [
        ("good.tar.gz", "x/README.md", 0, "notes"),
        ("good.tar.gz", "x/empty.tsv", 0, ""),
        ("good.tar.gz", "x/part_0.tsv", 0, "SCORE"),
        ("good.tar.gz", "x/part_0.tsv", 1, "1"),
        ("good.tar.gz", "x/part_0.tsv", 2, "2\r"),
        ("prose.tar.gz", "notes.txt.md", 0, "no table"),
    ]
    assert [r.feed_file for r in delimited.archives_without_tables(ok).collect()] == ["prose.tar.gz"]
    assert [r.SCORE for r in delimited.archive_rows(ok).orderBy("line_no").collect()] == [1, 2]


def test_inventory_rules(spark):
    paths = [
        "in/a.tsv", "in/a.tsv", "in/b.txt", "in/c.tar.gz", "in/d.TSV", "in/e.tsv.bak", "in/f.parquet",
        ".venv/g.tsv", "x/tests/h.tsv", "__pycache__/i.txt", ".git/j.txt", "in/testsuite/k.tsv", "README.md",
    ]
    got = sorted(tuple(r) for r in inventory(spark.createDataFrame([(p,) for p in paths], "path string")).collect())
    assert got == [("in/a.tsv", "tsv"), ("in/b.txt", "txt"), ("in/c.tar.gz", "tar.gz"), ("in/testsuite/k.tsv", "tsv")]


def test_list_files_relative_paths(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for p in ["a/b.tsv", "c.txt", "tests/x.tsv"]:
        os.makedirs(os.path.dirname(os.path.join(root, p)) or root, exist_ok=True)
        with open(os.path.join(root, p), "w") as f:
            f.write("h\n")
    got = sorted(r.path for r in list_files(spark, root).collect())
    assert got == ["a/b.tsv", "c.txt", "tests/x.tsv"]


def test_line_outcomes_count_every_data_line_once(spark):
    rows = [
        ("a.tsv", None, 0, "SCORE\tstring_col_0\tnumeric_col_3\r"),
        ("a.tsv", None, 1, "1\tA\t2\r"),
        ("a.tsv", None, 2, "1\tA"),
        ("a.tsv", None, 3, "x\tA\t2"),
        ("a.tsv", None, 4, "1\tA\t2.5"),
        ("a.tsv", None, 5, "\t\t"),
        ("a.tsv", None, 6, "1\tA\t2\t9"),
        ("a.tsv", None, 7, "\tA\t"),
        # Two members of one archive with the same line numbers, and a header-only member.
        ("z.tar.gz", "m1.tsv", 0, "SCORE\tstring_col_0"),
        ("z.tar.gz", "m1.tsv", 1, "3\tB"),
        ("z.tar.gz", "m2.tsv", 0, "SCORE\tstring_col_0"),
        ("z.tar.gz", "m2.tsv", 1, "3"),
        ("z.tar.gz", "m3.tsv", 0, "SCORE"),
        ("z.tar.gz", "notes.md", 0, "SCORE"),
        ("z.tar.gz", "notes.md", 1, "x"),
    ]
    lines = _lines(spark, rows)
    got = {(r.feed_file, r.member): tuple(r)[2:] for r in delimited.line_outcomes(lines).collect()}
    bad = delimited.bad_lines(lines).collect()
    loaded = delimited.data_lines(lines).count() - len(bad)
    assert got == {
        ("a.tsv", None): (6, 2, 2, 2),
        ("z.tar.gz", "m1.tsv"): (1, 1, 0, 0),
        ("z.tar.gz", "m2.tsv"): (1, 0, 1, 0),
    }
    assert sum(v[1] for v in got.values()) == loaded
    assert sum(v[2] + v[3] for v in got.values()) == len(bad)


def test_archive_totals_hold_columns_of_members_without_lines(spark):
    rows = [
        ("a.tar.gz", "m1.tsv", 0, "SCORE\tnumeric_col_3"),
        ("b.tar.gz", "m1.tsv", 0, "numeric_x\tstring_col_0\tnumeric_col_3"),
        ("b.tar.gz", "m1.tsv", 1, "4\tA\t1.5"),
        ("b.tar.gz", "m2.tsv", 0, "numeric_x\tnumeric_y"),
    ]
    got = {r.feed_file: (r.total_rows, r.numeric_sums, len(r.top_categories)) for r in archive_totals(_lines(spark, rows)).collect()}
    assert got == {
        "a.tar.gz": (0, {"numeric_col_3": 0}, 0),
        "b.tar.gz": (1, {"numeric_x": 4, "numeric_col_3": 0, "numeric_y": 0}, 1),
    }
