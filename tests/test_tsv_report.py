"""Tab-separated report output reads back as the rows that were written."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from pyspark.sql import Row

from scorelens.sources.tsv_report import read_tsv, write_tsv

SCHEMA = "label string, n bigint, rate double, at timestamp_ntz, day date, flag boolean"


def _rows():
    # Made-up rows for the test: quotes, backslashes, leading quotes, Unicode,
    # empty text, nulls, microseconds, extreme doubles.
    return [
        Row(label='say "hi"', n=1, rate=0.1, at=dt.datetime(2025, 1, 2, 3, 4, 5, 123456), day=dt.date(2025, 1, 2), flag=True),
        Row(label='"starts quoted', n=-2, rate=1e-300, at=dt.datetime(2025, 12, 31, 23, 59, 59, 1), day=None, flag=False),
        Row(label="back\\slash \\\" mix", n=None, rate=float("nan"), at=None, day=dt.date(2025, 6, 1), flag=None),
        Row(label="ルール１２  全角", n=9223372036854775807, rate=float("inf"), at=dt.datetime(2025, 3, 1), day=None, flag=True),
        Row(label="", n=0, rate=None, at=dt.datetime(2025, 3, 1, 0, 0, 0, 999999), day=None, flag=False),
        Row(label=None, n=3, rate=2.0 / 3.0, at=None, day=None, flag=None),
        Row(label="x" * 5000, n=4, rate=-0.0, at=None, day=None, flag=True),
    ]


def _key(r):
    out = []
    for v in r:
        if isinstance(v, float) and math.isnan(v):
            v = "nan"
        out.append(v)
    return tuple(out)


def test_round_trip_is_exact_up_to_empty_text(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    path = tempfile.mkdtemp(prefix="tsv-report-") + "/report"
    write_tsv(df, path)
    back = read_tsv(spark, path, SCHEMA)
    assert back.schema == df.schema
    expected = [r if r.label != "" else Row(**{**r.asDict(), "label": None}) for r in _rows()]
    got = sorted((_key(r) for r in back.collect()), key=repr)
    want = sorted((_key(r) for r in expected), key=repr)
    assert got == want


def test_names_survive_from_schema(spark):
    schema = "time_hour timestamp_ntz, `ルール1_ヒット数` bigint, `取引量` bigint"
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 5), 2, 10)], schema)
    path = tempfile.mkdtemp(prefix="tsv-report-") + "/wide"
    write_tsv(df, path)
    back = read_tsv(spark, path, df.schema)
    assert back.columns == ["time_hour", "ルール1_ヒット数", "取引量"]
    assert back.collect() == df.collect()
