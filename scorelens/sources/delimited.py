"""Typed reading of delivered tab-separated text, one header per file.

Input is a DataFrame of raw lines ``(feed_file, member, line_no, line)`` where
line 0 is the header; it may come from the ``feed_lines`` table or from
:mod:`scorelens.sources.files`, which reads plain files and archives from a
landing folder into the same shape.

Each file's header is split once and joined to its data lines (one header row
per file, so the join broadcasts at runtime when the header table is small and
is a skew-safe shuffle join when it is not); every field is then looked up by
header name, so column order may differ between files. No quoting: quotes and
backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.functions.parsing import INTEGER_PATTERN, parse_integer_text, parse_label

# Member or file name endings that mark a table.
TABLE_SUFFIXES = (".tsv", ".txt")

# Typed columns of a scanned row, in output order, and how each is read.
SCAN_COLUMNS = [
    ("SCORE", "bigint"),
    ("string_col_0", "string"),
    ("EVENT_VALUE", "bigint"),
    ("is_fraud", "string"),
    ("EVENT_TIME", "string"),
    ("string_col_2", "string"),
    ("numeric_col_3", "bigint"),
    ("string_col_3", "string"),
    ("numeric_col_4", "bigint"),
    ("string_col_4", "string"),
    ("numeric_col_5", "bigint"),
    ("hit_rule", "string"),
    ("is_correct_label", "boolean"),
]

LINE_KEYS = ["feed_file", "member"]

BAD_LINES_SCHEMA = "feed_file string, member string, line_no bigint, reason string, line string"

_BOM = "\ufeff"


def header_type(name: Column) -> Column:
    """Spark type a header column is read as."""
    integral = name.isin("SCORE", "EVENT_VALUE") | name.startswith("numeric_col_")
    return (
        F.when(integral, F.lit("bigint"))
        .when(name == "is_correct_label", F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def file_name(lines: DataFrame) -> Column:
    return F.coalesce(F.col("member"), F.col("feed_file"))


def is_table(name: Column, suffixes=TABLE_SUFFIXES) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def without_cr(c: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def table_lines(lines: DataFrame, suffixes=TABLE_SUFFIXES) -> DataFrame:
    """Lines of table files only, with the carriage return dropped."""
    return lines.where(is_table(file_name(lines), suffixes)).withColumn("line", without_cr(F.col("line")))


def headers(lines: DataFrame) -> DataFrame:
    """One row per table file: its header as an array of names (BOM dropped)."""
    head = lines.where(F.col("line_no") == 0)
    text = F.regexp_replace(F.col("line"), f"^{_BOM}", "")
    return head.select(*LINE_KEYS, F.split(text, "\t", -1).alias("header"))


def header_schema(lines: DataFrame) -> DataFrame:
    """One row per (file, column): 0-based position and the Spark type it is read as."""
    h = headers(table_lines(lines))
    cols = h.select(*LINE_KEYS, F.posexplode("header").alias("position", "column_name"))
    return cols.select(
        *LINE_KEYS,
        "column_name",
        F.col("position").cast("int").alias("position"),
        header_type(F.col("column_name")).alias("spark_type"),
    )


def _blank(line: Column) -> Column:
    """Empty or tab-only line."""
    return line.rlike("^\t*$")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines joined to their file's header, with fields split."""
    t = table_lines(lines)
    body = t.where((F.col("line_no") > 0) & ~_blank(F.col("line")))
    h = headers(t)
    joined = body.join(
        h,
        on=(body["feed_file"] == h["feed_file"]) & body["member"].eqNullSafe(h["member"]),
        how="inner",
    ).select(body["feed_file"], body["member"], "line_no", "line", "header")
    return joined.withColumn("fields", F.split(F.col("line"), "\t", -1))


def _field(name: str) -> Column:
    idx = F.array_position(F.col("header"), name).cast("int")
    raw = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
    return F.nullif(raw, F.lit(""))


def scan(lines: DataFrame, columns=SCAN_COLUMNS) -> DataFrame:
    """Typed raw rows: fields by header name, empty -> null, integers strictly parsed."""
    return _typed(data_lines(lines), columns)


def fitting_rows(lines: DataFrame, columns=SCAN_COLUMNS) -> DataFrame:
    """Typed raw rows of the lines that fit their header."""
    return _typed(data_lines(lines).where(_misfit_reason().isNull()), columns)


def _typed(d: DataFrame, columns) -> DataFrame:
    out = [F.col("feed_file"), F.col("member"), F.col("line_no")]
    for name, kind in columns:
        v = _field(name)
        if kind == "bigint":
            v = parse_integer_text(v)
        elif kind == "boolean":
            v = parse_label(v)
        out.append(v.alias(name))
    return d.select(*out)


def plain_file_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of plain delivered files (no archive members)."""
    return scan(lines.where(F.col("member").isNull()))


def archive_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every table member of every archive."""
    return scan(lines.where(F.col("member").isNotNull()))


def archives_without_tables(lines: DataFrame) -> DataFrame:
    """Archives whose members include no table file."""
    members = lines.where(F.col("member").isNotNull())
    return members.groupBy("feed_file").agg(
        F.max(is_table(F.col("member")).cast("int")).alias("_tables")
    ).where(F.col("_tables") == 0).select("feed_file")


def _integer_field_flags() -> Column:
    """Per field: is it an integer column's field holding non-integer text."""
    return F.zip_with(
        F.col("header"),
        F.col("fields"),
        lambda h, f: (h.isin("SCORE", "EVENT_VALUE") | h.startswith("numeric_"))
        & (f != "")
        & ~f.rlike(INTEGER_PATTERN),
    )


def _misfit_reason() -> Column:
    """Why a data line does not fit its header (first reason found), null when it fits."""
    return F.when(F.size("fields") != F.size("header"), F.lit("field_count")).when(
        F.exists(_integer_field_flags(), lambda b: b), F.lit("not_integer")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit their header, with the first reason found."""
    d = data_lines(lines)
    return d.select("feed_file", "member", "line_no", _misfit_reason().alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Per delivered table file (and archive member, null for plain files): its
    non-blank data lines, how many of them fit their header, and how many do not
    for each reason.

    One grouped aggregation over the data lines; the counts combine map-side, so a
    file that holds most of the lines is still counted across many tasks.
    """
    reason = _misfit_reason()
    return (
        data_lines(lines)
        .select("feed_file", "member", reason.alias("_reason"))
        .groupBy("feed_file", "member")
        .agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("_reason").isNull()).alias("fitting_lines"),
            F.count_if(F.col("_reason") == "field_count").alias("field_count_lines"),
            F.count_if(F.col("_reason") == "not_integer").alias("not_integer_lines"),
        )
    )
