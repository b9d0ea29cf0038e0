"""Small column expressions that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the space and the ASCII blanks \t \n \v \f \r.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str = "text") -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """The number of words of a text, as a long; 0 for null."""
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def fresh_name(stem: str) -> str:
    """A column name that no input table has."""
    return f"_{stem}_{uuid.uuid4().hex[:8]}"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
