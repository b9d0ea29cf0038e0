"""Parsing of raw feed text into typed values.

All parsers are lenient in the sense that bad input becomes null instead of
failing the job (ANSI casts would raise), but strict about what counts as good
input: only the feed's documented layouts are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a true fraud flag in delivered files; every other text is false.
TRUE_FLAG_SPELLINGS = ["True", "1"]

# Event time layouts: date, a space or 'T', time, optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# An integer field: optional minus sign and ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_flag(c: Column | str) -> Column:
    """Fraud flag text to boolean: exactly 'True' or '1' is true, anything else false."""
    return F.coalesce(_col(c).isin(*TRUE_FLAG_SPELLINGS), F.lit(False))


def parse_event_time(c: Column | str) -> Column:
    """Event time text to ``timestamp_ntz`` (wall clock, microseconds); bad text is null.

    The layout is checked first so that sloppy forms the cast would accept
    (single-digit fields, seven fraction digits) are rejected; the cast then
    rejects impossible dates and hours above 23.
    """
    s = strip_white_space(c)
    return F.when(s.rlike(EVENT_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_integer_text(c: Column | str) -> Column:
    """Integer field text to bigint: optional '-' plus ASCII digits in range, else null."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_label(c: Column | str) -> Column:
    """Analyst label text: 'True' is true, 'False' is false, anything else null."""
    s = _col(c)
    return F.when(s == "True", F.lit(True)).when(s == "False", F.lit(False))
