"""Jobs over delivered text: headers, typed scans, bad lines, inventory, archive totals.

Inputs are the raw line table (``feed_lines``) and the landing listing
(``feed_files``); the same operators run over lines read from real files by
:mod:`scorelens.sources.files`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.functions.parsing import INTEGER_PATTERN
from scorelens.operators.clean import clean
from scorelens.plans.cleaning import PARSED_TIME_SQL
from scorelens.sources import delimited, inventory
from scorelens.sources.committed import CommittedTables
from scorelens.tables import FEED_FILES, FEED_LINES, read_table
from scorelens.workspace import materialize, run_folder

log = logging.getLogger(__name__)

# Most frequent categories listed per archive.
TOP_CATEGORIES = 5


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES)


def header_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column names, positions and read types of every delivered table file."""
    return delimited.header_schema(lines(spark, folder))


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw rows of the plain delivered files."""
    return delimited.plain_file_rows(lines(spark, folder))


def report_archives_without_tables(raw_lines: DataFrame) -> list[str]:
    """Log and return the archives that hold no table member (a short list)."""
    names = [r[0] for r in delimited.archives_without_tables(raw_lines).collect()]
    for name in names:
        log.warning("archive %s holds no .tsv or .txt member", name)
    return names


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw rows of every table member of every archive."""
    raw = lines(spark, folder)
    report_archives_without_tables(raw)
    return delimited.archive_rows(raw)


def quarantine_bad_lines(spark: SparkSession, folder: str, quarantine_root: str | None = None) -> DataFrame:
    """Write the delivered data lines that do not fit their header to a quarantine table,
    with the reason, and return them.

    ``quarantine_root`` holds the table (a fresh folder by default); each run adds its lines.
    """
    tables = CommittedTables(spark, quarantine_root or run_folder(spark, "quarantine"))
    attempt = tables.begin()
    attempt.write(delimited.bad_lines(lines(spark, folder)), "quarantine")
    attempt.commit()
    return attempt.read("quarantine", delimited.BAD_LINES_SCHEMA)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered table file and member: data lines, lines that fit their header and
    lines that do not per reason, so a delivery can be checked at a glance."""
    return delimited.line_outcomes(lines(spark, folder))


def load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Input files a load would pick up from the landing listing."""
    return inventory.inventory(read_table(spark, folder, FEED_FILES))


def _is_kind(kind: str):
    return F.col("kind") == kind


def archive_totals(raw_lines: DataFrame) -> DataFrame:
    """Per archive, over its '.tsv' members: rows, numeric sums, top categories.

    The member lines are read once: each data line gives one row marker, one entry
    per numeric field and one for its category; headers give one per numeric column, so
    members without lines count too. A single grouped aggregation turns these into a small table of per-archive cells (rows, one sum per numeric column,
    one count per category), from which the three figures are read.
    """
    archives = raw_lines.where(F.col("member").isNotNull()).select("feed_file").distinct()
    members = raw_lines.where(F.col("member").isNotNull())
    tables = delimited.table_lines(members, suffixes=(".tsv",))
    d = delimited.data_lines(tables)

    def entry(kind, name, value):
        return F.struct(kind.alias("kind"), name.alias("name"), value.alias("value"))

    fields = F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f"))
    wanted = F.filter(fields, lambda p: p["h"].startswith("numeric_") | ((p["h"] == "string_col_0") & p["f"].isNotNull()))
    per_field = F.transform(
        wanted,
        lambda p: F.when(p["h"] == "string_col_0", entry(F.lit("cat"), p["f"], F.lit(None).cast("string"))).otherwise(
            entry(F.lit("num"), p["h"], p["f"])
        ),
    )
    marker = F.array(entry(F.lit("rows"), F.lit("").cast("string"), F.lit(None).cast("string")))
    entries = d.select("feed_file", F.explode(F.concat(marker, per_field)).alias("e")).select(
        "feed_file", "e.kind", "e.name", "e.value"
    )
    columns = delimited.headers(tables).select("feed_file", F.explode("header").alias("name")).where(F.col("name").startswith("numeric_"))
    entries = entries.unionByName(columns.select("feed_file", F.lit("num").alias("kind"), "name", F.lit(None).cast("string").alias("value")))
    valid = F.when(F.col("value").rlike(INTEGER_PATTERN), F.col("value").try_cast("bigint"))
    cells = entries.groupBy("feed_file", "kind", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valid).alias("total")
    )

    # Categories ranked within each archive (ties by smaller value); the other
    # cells pass through. One aggregation per archive then builds all three figures.
    rank = F.row_number().over(
        Window.partitionBy("feed_file", "kind").orderBy(F.col("n").desc(), F.col("name").asc())
    )
    kept = cells.withColumn("_rank", rank).where((F.col("kind") != "cat") | (F.col("_rank") <= TOP_CATEGORIES))
    figures = kept.groupBy("feed_file").agg(
        F.sum(F.when(_is_kind("rows"), F.col("n"))).alias("total_rows"),
        F.map_from_entries(
            F.collect_list(F.when(_is_kind("num"), F.struct("name", F.coalesce("total", F.lit(0)).cast("bigint"))))
        ).alias("numeric_sums"),
        F.transform(
            F.array_sort(F.collect_list(F.when(_is_kind("cat"), F.struct("_rank", "name", "n")))),
            lambda e: F.struct(e["name"].alias("string_col_0"), e["n"].alias("n")),
        ).alias("top_categories"),
    )
    return archives.join(figures, "feed_file", "left").select(
        "feed_file",
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("numeric_sums", F.create_map().cast("map<string,bigint>")).alias("numeric_sums"),
        F.coalesce("top_categories", F.array().cast("array<struct<string_col_0:string,n:bigint>>")).alias("top_categories"),
    )


def archive_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: rows read, numeric column sums and the five most frequent categories."""
    return archive_totals(lines(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TABLE_LINES = r"""
tl AS (
  SELECT feed_file, member, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
  FROM feed_lines
  WHERE suffix(COALESCE(member, feed_file), '.tsv') OR suffix(COALESCE(member, feed_file), '.txt')),
hd AS (
  SELECT feed_file, member,
         string_split(CASE WHEN prefix(line, chr(65279)) THEN line[2:] ELSE line END, chr(9)) AS header
  FROM tl WHERE line_no = 0),
dl AS (
  SELECT tl.feed_file, tl.member, tl.line_no, tl.line, hd.header, string_split(tl.line, chr(9)) AS fields
  FROM tl JOIN hd ON tl.feed_file = hd.feed_file AND tl.member IS NOT DISTINCT FROM hd.member
  WHERE tl.line_no > 0 AND NOT regexp_full_match(tl.line, '\t*'))
"""

HEADER_SCHEMA_SQL = "WITH " + _TABLE_LINES + """
SELECT feed_file, member, h.column_name, CAST(h.pos - 1 AS INTEGER) AS position,
       CASE WHEN h.column_name IN ('SCORE', 'EVENT_VALUE') OR prefix(h.column_name, 'numeric_col_') THEN 'bigint'
            WHEN h.column_name = 'is_correct_label' THEN 'boolean' ELSE 'string' END AS spark_type
FROM (SELECT feed_file, member, unnest(header) AS column_name, unnest(generate_series(1, len(header))) AS pos
      FROM hd) AS h(feed_file, member, column_name, pos)
"""


def _scan_select() -> str:
    cols = []
    for name, kind in delimited.SCAN_COLUMNS:
        raw = f"NULLIF(CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END, '')"
        if kind == "bigint":
            v = f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN try_cast({raw} AS BIGINT) END"
        elif kind == "boolean":
            v = f"CASE WHEN {raw} = 'True' THEN true WHEN {raw} = 'False' THEN false END"
        else:
            v = raw
        cols.append(f"{v} AS {name}")
    return "SELECT feed_file, member, line_no, " + ", ".join(cols) + " FROM dl"


SCANNED_LINES_SQL = "WITH " + _TABLE_LINES + ", scanned AS (" + _scan_select() + ")"

TSV_SCAN_SQL = SCANNED_LINES_SQL + " SELECT * FROM scanned WHERE member IS NULL"

ARCHIVE_SCAN_SQL = SCANNED_LINES_SQL + " SELECT * FROM scanned WHERE member IS NOT NULL"

QUARANTINE_BAD_LINES_SQL = "WITH " + _TABLE_LINES + """
SELECT feed_file, member, line_no,
       CASE WHEN len(fields) <> len(header) THEN 'field_count' ELSE 'not_integer' END AS reason, line
FROM dl
WHERE len(fields) <> len(header)
   OR len(list_filter(list_zip(header, fields), lambda p: (p[1] IN ('SCORE', 'EVENT_VALUE') OR prefix(p[1], 'numeric_'))
        AND p[2] <> '' AND NOT regexp_full_match(p[2], '-?[0-9]+'))) > 0
"""

QUARANTINE_SUMMARY_SQL = "WITH " + _TABLE_LINES + """,
judged AS (
  SELECT feed_file, member,
         CASE WHEN len(fields) <> len(header) THEN 'field_count'
              WHEN len(list_filter(list_zip(header, fields),
                       lambda p: (p[1] IN ('SCORE', 'EVENT_VALUE') OR prefix(p[1], 'numeric_'))
                                 AND p[2] <> '' AND NOT regexp_full_match(p[2], '-?[0-9]+'))) > 0
              THEN 'not_integer' END AS reason
  FROM dl)
SELECT feed_file, member, count(*) AS data_lines,
       count(*) FILTER (WHERE reason IS NULL) AS fitting_lines,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count_lines,
       count(*) FILTER (WHERE reason = 'not_integer') AS not_integer_lines
FROM judged
GROUP BY feed_file, member
"""

LOAD_INVENTORY_SQL = """
SELECT DISTINCT path,
       CASE WHEN suffix(path, '.tar.gz') THEN 'tar.gz' WHEN suffix(path, '.tsv') THEN 'tsv' ELSE 'txt' END AS kind
FROM feed_files
WHERE (suffix(path, '.tar.gz') OR suffix(path, '.tsv') OR suffix(path, '.txt'))
  AND NOT list_has_any(string_split(path, '/'), ['.venv', '__pycache__', '.git', 'tests'])
"""

ARCHIVE_TOTALS_REPORT_SQL = "WITH " + _TABLE_LINES.replace(
    "WHERE suffix(COALESCE(member, feed_file), '.tsv') OR suffix(COALESCE(member, feed_file), '.txt')",
    "WHERE member IS NOT NULL AND suffix(member, '.tsv')",
) + """,
arch AS (SELECT DISTINCT feed_file FROM feed_lines WHERE member IS NOT NULL),
nrows AS (SELECT feed_file, count(*) AS total_rows FROM dl GROUP BY feed_file),
pairs AS (SELECT feed_file, unnest(header) AS col, unnest(fields) AS val FROM dl
          UNION ALL SELECT feed_file, unnest(header), NULL FROM hd),
sums AS (
  SELECT feed_file, map_from_entries(list({'k': col, 'v': total})) AS numeric_sums
  FROM (SELECT feed_file, col,
               CAST(COALESCE(sum(CASE WHEN regexp_full_match(val, '-?[0-9]+') THEN try_cast(val AS BIGINT) END), 0)
                    AS BIGINT) AS total
        FROM pairs WHERE prefix(col, 'numeric_') GROUP BY feed_file, col)
  GROUP BY feed_file),
cats AS (
  SELECT feed_file, val, count(*) AS n,
         row_number() OVER (PARTITION BY feed_file ORDER BY count(*) DESC, val ASC) AS rnk
  FROM pairs WHERE col = 'string_col_0' AND val IS NOT NULL GROUP BY feed_file, val),
top AS (
  SELECT feed_file, list({'string_col_0': val, 'n': n} ORDER BY rnk) AS top_categories
  FROM cats WHERE rnk <= 5 GROUP BY feed_file)
SELECT a.feed_file, COALESCE(r.total_rows, 0) AS total_rows, COALESCE(s.numeric_sums, MAP {}) AS numeric_sums,
       COALESCE(t.top_categories, []) AS top_categories
FROM arch a LEFT JOIN nrows r USING (feed_file) LEFT JOIN sums s USING (feed_file) LEFT JOIN top t USING (feed_file)
"""


def cleaned_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive member rows cleaned with the time fill running across each archive's
    members (member name, then line order)."""
    # Cleaning reads its input several times; a copy keeps it from splitting and parsing lines each time.
    typed = materialize(spark, delimited.archive_rows(lines(spark, folder)), "typed-rows")
    return clean(typed, scope=("feed_file",), order=("member", "line_no"))


def cleaned_rows_sql(source: str, partition: str, order: str) -> str:
    """Reference text cleaning the scanned rows of ``source`` (a CTE or view name)."""
    return f"""
, c_kept AS (
  SELECT * FROM {source}
  WHERE COALESCE(CAST(SCORE AS VARCHAR), string_col_0, CAST(EVENT_VALUE AS VARCHAR), is_fraud, EVENT_TIME,
                 string_col_2, CAST(numeric_col_3 AS VARCHAR), string_col_3, CAST(numeric_col_4 AS VARCHAR),
                 string_col_4, CAST(numeric_col_5 AS VARCHAR), hit_rule, CAST(is_correct_label AS VARCHAR))
        IS NOT NULL),
c_parsed AS (
  SELECT feed_file, member, line_no, COALESCE(SCORE, 0) AS SCORE, COALESCE(string_col_0, 'unknown') AS string_col_0,
         COALESCE(EVENT_VALUE, 0) AS EVENT_VALUE, COALESCE(is_fraud IN ('True', '1'), false) AS is_fraud,
         {PARSED_TIME_SQL} AS EVENT_TIME, COALESCE(string_col_2, 'unknown') AS string_col_2, numeric_col_3,
         COALESCE(string_col_3, 'unknown') AS string_col_3, numeric_col_4,
         COALESCE(string_col_4, 'unknown') AS string_col_4, numeric_col_5,
         CASE WHEN hit_rule IS NULL OR hit_rule = '' THEN 'unknown' ELSE hit_rule END AS hit_rule, is_correct_label
  FROM c_kept),
c_filled AS (
  SELECT * REPLACE (last_value(EVENT_TIME IGNORE NULLS) OVER (PARTITION BY {partition} ORDER BY {order}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS EVENT_TIME)
  FROM c_parsed)
SELECT *, CASE WHEN SCORE < 500 THEN 'low' WHEN SCORE < 1500 THEN 'mid' ELSE 'high' END AS score_level,
       CAST(date_trunc('month', EVENT_TIME) AS DATE) AS event_month
FROM c_filled
"""


CLEANED_ARCHIVES_SQL = (
    SCANNED_LINES_SQL
    + ", archive_rows AS (SELECT * FROM scanned WHERE member IS NOT NULL)"
    + cleaned_rows_sql("archive_rows", "feed_file", "member, line_no")
)
