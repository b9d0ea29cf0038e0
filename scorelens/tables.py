"""Table names, column lists and readers shared by every job.

Input tables are Parquet files named ``<table>.parquet`` inside one folder. The
column lists below are the feed's fixed layout; jobs refer to them instead of
repeating names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw transaction rows, one per delivered data line (already split into fields).
TXN_FEED = "txn_feed"
# Raw text lines of delivered plain files and archive members.
FEED_LINES = "feed_lines"
# Listing of the landing folder.
FEED_FILES = "feed_files"
# Detection rule list.
RULE_BOOK = "rule_book"
# Compact daily export used by the monthly cross-tab.
DAILY_EXTRACT = "daily_extract"

# Lineage columns that name a delivered line; never part of the data fields.
LINEAGE_COLUMNS = ["feed_file", "line_no"]

# Data fields of txn_feed in table order.
FEED_DATA_COLUMNS = [
    "SCORE",
    "string_col_0",
    "EVENT_VALUE",
    "is_fraud",
    "EVENT_TIME",
    "string_col_2",
    "numeric_col_3",
    "string_col_3",
    "numeric_col_4",
    "string_col_4",
    "hit_rule",
    "is_correct_label",
]

# Columns added by cleaning.
DERIVED_COLUMNS = ["score_level", "event_month"]

# Numeric measure columns that take 0 when missing.
ZERO_FILLED_COLUMNS = ["SCORE", "EVENT_VALUE"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def numeric_attribute_columns(df: DataFrame) -> list[str]:
    """Columns whose name marks them as numeric attributes (``numeric_*``)."""
    return [c for c in df.columns if c.startswith("numeric_")]


def text_attribute_columns(df: DataFrame) -> list[str]:
    """Free-text attribute columns (``string_col_*``)."""
    return [c for c in df.columns if c.startswith("string_col_")]


# Schema of the raw feed, for reading it as a stream (streams need a fixed schema).
TXN_FEED_SCHEMA = (
    "feed_file string, line_no bigint, SCORE bigint, string_col_0 string, EVENT_VALUE bigint, "
    "is_fraud string, EVENT_TIME string, string_col_2 string, numeric_col_3 bigint, string_col_3 string, "
    "numeric_col_4 bigint, string_col_4 string, hit_rule string, is_correct_label boolean"
)
