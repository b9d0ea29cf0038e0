"""Rule statistics jobs over the raw feed and the rule book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.operators import rule_review, rules
from scorelens.plans.cleaning import PARSED_TIME_SQL, feed
from scorelens.sources.tsv_report import read_tsv, write_tsv
from scorelens.tables import RULE_BOOK, read_table


def rule_codes(spark: SparkSession, folder: str) -> list[str]:
    """The rule book's codes, in rule number order (a fixed list of a few hundred)."""
    book = read_table(spark, folder, RULE_BOOK)
    return [r[0] for r in book.orderBy("rule_no").select("rule_code").collect()]


def rule_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (row, fired rule)."""
    return rules.rule_long(feed(spark, folder))


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per hour of the parsed event time."""
    return rules.hourly_volume(feed(spark, folder))


def rule_hits_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per rule per hour, long form."""
    return rules.hourly_hits(feed(spark, folder))


def rule_rates_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hit count and rate of every rule-book rule in every hour, zero-filled."""
    return rules.hourly_rates(feed(spark, folder), rule_codes(spark, folder))


def rule_report_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly report with one row per hour and two columns per rule."""
    codes = rule_codes(spark, folder)
    return rules.report_wide(rules.hourly_rates(feed(spark, folder), codes), codes)


def export_rule_report(spark: SparkSession, folder: str, output_path: str) -> None:
    """Write the wide hourly report as tab-separated text (header line, hours in order)."""
    write_tsv(rule_report_wide(spark, folder).orderBy("time_hour"), output_path)


def read_rule_report(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Read an exported wide report back with its typed columns (from the rule book)."""
    return read_tsv(spark, path, rule_report_wide(spark, folder).schema)


def rule_flag_columns(spark: SparkSession, folder: str, observed: bool = False) -> DataFrame:
    """Raw rows with one 0/1 column per rule-book rule; with ``observed`` also one for each
    code that fired but is not in the book."""
    codes = set(rule_codes(spark, folder))
    if observed:
        codes.update(r.rule for r in rule_long(spark, folder).select("rule").distinct().collect())
    return rules.rule_flags(feed(spark, folder), sorted(codes))


def rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """What every rule catches, alone or with others, and whether it fires outside its live period."""
    return rule_review.scorecard(feed(spark, folder), read_table(spark, folder, RULE_BOOK))


def rule_coverage_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rules ranked by the further fraud that each adds to those before it."""
    return rule_review.coverage_order(feed(spark, folder))


def rule_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of rules that often fire together, and whether they point to fraud better than their parts."""
    return rule_review.combinations(feed(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TOKENS = "list_distinct(list_filter(string_split(hit_rule, ' '), lambda x: x <> ''))"
_HOUR = f"CAST(date_trunc('hour', {PARSED_TIME_SQL}) AS TIMESTAMP)"

RULE_LONG_SQL = f"""
SELECT feed_file, line_no, unnest({_TOKENS}) AS rule FROM txn_feed WHERE hit_rule IS NOT NULL
"""

RULE_SCORECARD_SQL = f"""
WITH r AS (
  SELECT COALESCE(is_fraud IN ('True', '1'), false) AS fraud, EVENT_VALUE, CAST({PARSED_TIME_SQL} AS DATE) AS day,
         COALESCE({_TOKENS}, []) AS rules
  FROM txn_feed),
h AS (SELECT fraud, EVENT_VALUE, day, len(rules) = 1 AS sole, unnest(rules) AS rule FROM r),
judged AS (
  SELECT h.*, day IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM rule_book b WHERE b.rule_code = h.rule AND h.day >= b.added_on AND (b.retired_on IS NULL OR h.day <= b.retired_on)) AS off
  FROM h),
every AS (SELECT rule_code AS rule FROM rule_book UNION SELECT rule FROM h)
SELECT e.rule, e.rule IN (SELECT rule_code FROM rule_book) AS in_rule_book, count(j.rule) AS hit_count,
       count(*) FILTER (WHERE fraud) AS fraud_hits, CAST(COALESCE(sum(EVENT_VALUE) FILTER (WHERE fraud), 0) AS BIGINT) AS fraud_value,
       COALESCE(count(*) FILTER (WHERE fraud) / NULLIF(count(j.rule), 0), 0) AS precision,
       COALESCE(count(*) FILTER (WHERE fraud) / NULLIF((SELECT count(*) FROM r WHERE fraud), 0), 0) AS recall,
       count(*) FILTER (WHERE fraud AND sole) AS sole_fraud_hits, count(*) FILTER (WHERE off) AS off_period_hits
FROM every e LEFT JOIN judged j ON j.rule = e.rule GROUP BY e.rule
"""

HOURLY_VOLUME_SQL = f"""
SELECT time_hour, count(*) AS txn_count
FROM (SELECT {_HOUR} AS time_hour FROM txn_feed) WHERE time_hour IS NOT NULL GROUP BY time_hour
"""

_HITS = f"""
hits AS (
  SELECT time_hour, rule, count(*) AS hit_count
  FROM (SELECT {_HOUR} AS time_hour, unnest({_TOKENS}) AS rule FROM txn_feed WHERE hit_rule IS NOT NULL)
  WHERE time_hour IS NOT NULL GROUP BY ALL)
"""

RULE_HITS_HOURLY_SQL = "WITH " + _HITS + " SELECT * FROM hits"

RULE_RATES_HOURLY_SQL = f"""
WITH {_HITS},
volume AS ({HOURLY_VOLUME_SQL})
SELECT v.time_hour, r.rule_code AS rule, v.txn_count, COALESCE(h.hit_count, 0) AS hit_count,
       COALESCE(h.hit_count, 0) / v.txn_count AS hit_rate
FROM volume v CROSS JOIN rule_book r
LEFT JOIN hits h ON h.time_hour = v.time_hour AND h.rule = r.rule_code
"""
