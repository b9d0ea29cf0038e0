"""Score bands.

The loader bands with left-closed edges (``< t1`` low, ``< t2`` mid, else high);
the dashboards re-band with right-closed edges (``<= low`` Low, ``<= mid`` Mid,
else High). A null score falls through to the top band in both, as the raw
cross-tab expects; cleaning fills null scores with 0 before banding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loader band labels, lowest first.
LOAD_LABELS = ("low", "mid", "high")
# Dashboard band labels, lowest first.
DASHBOARD_LABELS = ("Low", "Mid", "High")
# Loader thresholds t1, t2.
LOAD_THRESHOLDS = (500, 1500)
# Dashboard thresholds low, mid.
DASHBOARD_THRESHOLDS = (1000, 1500)


def load_band(
    score: Column | str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    labels: Sequence[str] = LOAD_LABELS,
) -> Column:
    """Left-closed band; the two thresholds are sorted before use."""
    s = F.col(score) if isinstance(score, str) else score
    t1, t2 = sorted(thresholds)
    return F.when(s < t1, labels[0]).when(s < t2, labels[1]).otherwise(labels[2])


def dashboard_band(
    score: Column | str,
    low: int = DASHBOARD_THRESHOLDS[0],
    mid: int = DASHBOARD_THRESHOLDS[1],
    labels: Sequence[str] = DASHBOARD_LABELS,
) -> Column:
    """Right-closed band; ``low >= mid`` is rejected."""
    if low >= mid:
        raise ValueError(f"low threshold {low} must be below mid threshold {mid}")
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s <= low, labels[0]).when(s <= mid, labels[1]).otherwise(labels[2])
