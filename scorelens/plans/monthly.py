"""Monthly cross-tab jobs over the daily extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.operators import crosstab
from scorelens.tables import DAILY_EXTRACT, read_table


def monthly_long(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, amount total and mean score per month, fraud flag and band."""
    return crosstab.monthly_long(read_table(spark, folder, DAILY_EXTRACT))


def monthly_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Months as rows, fraud flag x band cells as columns."""
    return crosstab.monthly_crosstab(read_table(spark, folder, DAILY_EXTRACT))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_BANDED = """
WITH banded AS (
  SELECT CAST(date_trunc('month', EVENT_DATE) AS DATE) AS event_month, is_fraud, SCORE, EVENT_VALUE,
         CASE WHEN SCORE < 500 THEN 'low' WHEN SCORE < 1500 THEN 'mid' ELSE 'high' END AS score_level
  FROM daily_extract)
"""

MONTHLY_LONG_SQL = _BANDED + """
SELECT event_month, is_fraud, score_level, count(*) AS record_count,
       CAST(COALESCE(sum(EVENT_VALUE), 0) AS BIGINT) AS event_value_sum, avg(SCORE) AS score_mean
FROM banded GROUP BY ALL
"""


def _cells() -> str:
    parts = []
    for flag_sql, flag_name in (("is_fraud = true", "true"), ("is_fraud = false", "false"), ("is_fraud IS NULL", "null")):
        for band in ("low", "mid", "high"):
            cond = f"{flag_sql} AND score_level = '{band}'"
            name = f"{flag_name}_{band}"
            parts.append(
                f"CAST(NULLIF(count(*) FILTER (WHERE {cond}), 0) AS BIGINT) AS {name}, "
                f"CASE WHEN count(*) FILTER (WHERE {cond}) > 0 THEN "
                f"CAST(COALESCE(sum(EVENT_VALUE) FILTER (WHERE {cond}), 0) AS BIGINT) END AS {name}_sum, "
                f"avg(SCORE) FILTER (WHERE {cond}) AS {name}_mean"
            )
    return ",\n  ".join(parts)


MONTHLY_CROSSTAB_SQL = _BANDED + f"""
SELECT event_month,
  {_cells()}
FROM banded WHERE event_month IS NOT NULL GROUP BY event_month ORDER BY event_month
"""
