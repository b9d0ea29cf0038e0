"""Row filters behind the dashboard pickers.

Filters are built from ``Column`` expressions, never from spliced SQL text, so
quotes and other characters in values match literally. An empty selection
means no restriction on that column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most values a picker offers.
PICKER_CAP = 500


def member_of(c: Column, values: Sequence) -> Column:
    """``c`` is one of ``values``; a None in ``values`` matches null."""
    present = [v for v in values if v is not None]
    cond = c.isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def where_in(df: DataFrame, choices: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows whose value is in the chosen list for every column; empty list = any."""
    conds = [member_of(F.col(c), vs) for c, vs in choices.items() if len(vs) > 0]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def where_text_in(df: DataFrame, choices: Mapping[str, Sequence[str | None]]) -> DataFrame:
    """Keep rows whose value rendered as text equals a listed value for every column.

    Booleans render 'true'/'false', dates 'yyyy-MM-dd'. An empty map keeps all rows.
    """
    conds = [member_of(F.col(c).cast("string"), vs) for c, vs in choices.items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def distinct_values(df: DataFrame, column: str = "string_col_0", cap: int = PICKER_CAP) -> DataFrame:
    """Distinct values as text, ascending by code point with null last, first ``cap`` kept."""
    values = df.select(F.col(column).cast("string").alias("value")).distinct()
    top = values.orderBy(F.col("value").asc_nulls_last()).limit(cap)
    # The window runs over at most ``cap`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("value").asc_nulls_last()))
    return top.select("value", rank.cast("int").alias("rank"))
