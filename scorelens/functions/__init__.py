"""Column expressions used across jobs; each returns a ``Column`` that stays in the JVM."""

from scorelens.functions.bands import load_band, dashboard_band
from scorelens.functions.parsing import (
    parse_flag,
    parse_event_time,
    parse_integer_text,
    parse_label,
    strip_white_space,
)
from scorelens.functions.rules import rule_tokens
from scorelens.functions.timeparts import truncate_time, iso_weekday, weekday_name, month_start

__all__ = [
    "load_band",
    "dashboard_band",
    "parse_flag",
    "parse_event_time",
    "parse_integer_text",
    "parse_label",
    "strip_white_space",
    "rule_tokens",
    "truncate_time",
    "iso_weekday",
    "weekday_name",
    "month_start",
]
