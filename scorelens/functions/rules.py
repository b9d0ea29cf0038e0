"""Detection rule codes carried in ``hit_rule``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_tokens(c: Column | str = "hit_rule") -> Column:
    """Distinct non-empty pieces of the text split on the ASCII space only.

    Null gives null (no tokens); other white space stays inside a token and
    tokens compare exactly, so full-width digits make a different code.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.array_distinct(F.filter(F.split(s, " "), lambda t: t != ""))
