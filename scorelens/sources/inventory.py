"""Which files of a landing tree a load picks up.

A listing is any DataFrame with a relative ``path`` column: the landing store's
own listing table, or :func:`scorelens.sources.files.list_files` over a folder. Inputs are chosen by
exact, case-sensitive suffix, and tooling folders are skipped wherever they
occur in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Path segments of folders that never hold deliveries.
SKIPPED_FOLDERS = [".venv", "__pycache__", ".git", "tests"]

# Input suffixes and the kind each names, longest first.
INPUT_KINDS = [(".tar.gz", "tar.gz"), (".tsv", "tsv"), (".txt", "txt")]


def input_kind(path):
    kind = None
    for suffix, name in INPUT_KINDS:
        cond = path.endswith(suffix)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    return kind


def inventory(listing: DataFrame) -> DataFrame:
    """One row per distinct input path with its kind ('tsv', 'txt' or 'tar.gz')."""
    path = F.col("path")
    skipped = F.arrays_overlap(F.split(path, "/"), F.array(*[F.lit(s) for s in SKIPPED_FOLDERS]))
    chosen = listing.select(path, input_kind(path).alias("kind")).where(
        F.col("kind").isNotNull() & ~skipped
    )
    return chosen.distinct()


def first_landings(listing: DataFrame) -> DataFrame:
    """``feed_file`` (archive members as ``<archive>/<member>``) and the wall-clock time at which it landed first."""
    files = listing.select(F.concat_ws("/", "path", "member").alias("feed_file"), F.col("landed_at").cast("timestamp_ntz"))
    return files.groupBy("feed_file").agg(F.min("landed_at").alias("landed_at"))
