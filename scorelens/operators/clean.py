"""Cleaning of raw transaction rows.

``clean`` runs, in order: drop rows whose data fields are all null; fill SCORE
and EVENT_VALUE with 0 and free-text columns with 'unknown' (and an empty
``hit_rule`` too); parse the fraud flag and the event time; forward-fill missing
times in file order within a scope; band the score; add the month.

The time fill is the only order-dependent step. Rows that already carry a time
keep it and never move; only rows with a gap take part in a shuffle, joined to a
narrow table of filled times computed over distinct line positions. Identical
copies of a line are collapsed before the fill (map-side), so a file or a group
of copies that holds a large share of the rows does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from scorelens.functions.bands import LOAD_THRESHOLDS, dashboard_band, load_band
from scorelens.functions.parsing import parse_event_time, parse_flag
from scorelens.functions.timeparts import month_start
from scorelens.operators.fill import (
    DEFAULT_BUCKET_ROWS,
    earliest_non_null,
    latest_non_null,
    running_total,
)
from scorelens.workspace import materialize

# Columns that name a delivered line rather than carry data.
LINEAGE = ("feed_file", "member", "line_no")

# Text that stands for a missing category or attribute after cleaning.
UNKNOWN = "unknown"

FILL_MODES = ("ffill", "ffill_bfill", "none")

# Rows per batch of the batched loader.
BATCH_ROWS = 500_000

_FILLED = "_filled_time"
_SRC = "_time_src"


def lineage_columns(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE if c in df.columns]


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LINEAGE]


def drop_all_null(df: DataFrame) -> DataFrame:
    """Keep rows where at least one data field (not lineage) is non-null; '' counts as a value."""
    if not data_columns(df):
        return df
    return df.where(drop_all_null_flag(df))


def fill_and_parse(df: DataFrame) -> DataFrame:
    """Default fills and typed flag/time, column order unchanged (no time fill yet)."""
    out = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in df.columns:
        col = F.col(c)
        if c in ("SCORE", "EVENT_VALUE"):
            col = F.coalesce(col, F.lit(0).cast(types[c]))
        elif c.startswith("string_col_"):
            col = F.coalesce(col, F.lit(UNKNOWN))
        elif c == "hit_rule":
            col = F.when(col.isNull() | (col == ""), F.lit(UNKNOWN)).otherwise(col)
        elif c == "is_fraud":
            col = parse_flag(col) if isinstance(types[c], StringType) else F.coalesce(
                col.cast(BooleanType()), F.lit(False)
            )
        elif c == "EVENT_TIME":
            col = parse_event_time(col) if isinstance(types[c], StringType) else col.cast(
                "timestamp_ntz"
            )
        out.append(col.alias(c))
    return df.select(*out)


def fill_event_time(
    df: DataFrame,
    scope: Sequence[str] = ("feed_file",),
    order: Sequence[str] = ("line_no",),
    mode: str = "ffill",
    batch_rows: int | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Fill null ``EVENT_TIME`` from the latest earlier non-null time in the scope.

    ``mode``: 'ffill' (leading gaps stay null), 'ffill_bfill' (then leading gaps
    take the first later time of the scope) or 'none'. With ``batch_rows`` the fill
    restarts every ``batch_rows`` consecutive rows of a scope; positions count
    every row of ``df`` (copies included) in ``order``.
    """
    if mode not in FILL_MODES:
        raise ValueError(f"mode must be one of {FILL_MODES}, not {mode!r}")
    if mode == "none":
        return df
    if batch_rows is not None:
        if mode != "ffill":
            raise ValueError("batched fill supports mode 'ffill' only")
        return _fill_event_time_batched(df, list(scope), list(order), batch_rows, bucket_rows)
    scope, order = list(scope), list(order)
    key = scope + order
    cols = df.columns

    # One row per line position: copies of a line are identical.
    lines = df.groupBy(*key).agg(F.max("EVENT_TIME").alias("EVENT_TIME"))
    filled = latest_non_null(lines, "EVENT_TIME", scope, order, _SRC, bucket_rows=bucket_rows)
    gaps = filled.where(F.col("EVENT_TIME").isNull()).select(
        *key, F.col(_SRC)["EVENT_TIME"].alias(_FILLED)
    )
    if mode == "ffill_bfill":
        first = earliest_non_null(lines, "EVENT_TIME", scope, order, "_first_time")
        gaps = gaps.join(first, on=scope, how="left").select(
            *key, F.coalesce(F.col(_FILLED), F.col("_first_time")).alias(_FILLED)
        )

    timed = df.where(F.col("EVENT_TIME").isNotNull())
    untimed = (
        df.where(F.col("EVENT_TIME").isNull())
        .drop("EVENT_TIME")
        .join(gaps, on=key, how="left")
        .withColumnRenamed(_FILLED, "EVENT_TIME")
        .select(*cols)
    )
    return timed.unionByName(untimed)


def _fill_event_time_batched(
    df: DataFrame, scope: list[str], order: list[str], batch_rows: int, bucket_rows: int
) -> DataFrame:
    """Forward fill restarting every ``batch_rows`` rows of a scope.

    A line with ``n`` copies occupies positions [start, start + n). A gap line
    takes the latest earlier timed line if that line's last copy lies in the
    batch of the gap's first copy. Copies of a gap line that spill into a later
    batch have only gap rows before them in that batch, so they stay null; such
    lines are regenerated from one representative row in bounded chunks.
    """
    key = scope + order
    cols = df.columns
    lines = df.groupBy(*key).agg(
        F.max("EVENT_TIME").alias("EVENT_TIME"), F.count(F.lit(1)).alias("_copies")
    )
    lines = running_total(lines, "_copies", scope, order, "_start", bucket_rows=bucket_rows)
    lines = lines.withColumn("_end", F.col("_start") + F.col("_copies") - 1)
    filled = latest_non_null(
        lines, "EVENT_TIME", scope, order, _SRC, payload=["_end"], bucket_rows=bucket_rows
    )
    batch_start = F.floor(F.col("_start") / batch_rows) * batch_rows
    in_first_batch = F.least(F.col("_copies"), batch_start + batch_rows - F.col("_start"))
    carried = F.when(F.col(_SRC)["_end"] >= batch_start, F.col(_SRC)["EVENT_TIME"])
    gaps = filled.where(F.col("EVENT_TIME").isNull()).select(
        *key,
        carried.alias(_FILLED),
        F.col("_copies"),
        in_first_batch.alias("_in_first"),
    )
    # Both kinds of gap line below read this narrow table; writing it once keeps
    # the windows and shuffles that produce it from running twice.
    gaps = materialize(df.sparkSession, gaps, "batch-fill-gaps")

    timed = df.where(F.col("EVENT_TIME").isNotNull())
    untimed = df.where(F.col("EVENT_TIME").isNull()).drop("EVENT_TIME")

    # Gap lines whose copies all share one batch (or get no time anyway).
    uniform = gaps.where(
        (F.col("_in_first") == F.col("_copies")) | F.col(_FILLED).isNull()
    ).select(*key, _FILLED)
    plain = untimed.join(uniform, on=key, how="inner").withColumnRenamed(
        _FILLED, "EVENT_TIME"
    )

    # Gap lines split by a batch boundary: first part filled, the rest null.
    split = gaps.where(
        (F.col("_in_first") < F.col("_copies")) & F.col(_FILLED).isNotNull()
    )
    others = [c for c in untimed.columns if c not in key]
    chosen = untimed.join(split.select(*key), on=key, how="left_semi")
    # Copies are identical, so any one of them stands for the line.
    reps = chosen.groupBy(*key).agg(*[F.first(c).alias(c) for c in others]) if others else chosen.distinct()
    parts = split.select(
        *key,
        F.explode(
            F.array(
                F.struct(F.col("_in_first").alias("n"), F.col(_FILLED).alias("t")),
                F.struct(
                    (F.col("_copies") - F.col("_in_first")).alias("n"),
                    F.lit(None).cast("timestamp_ntz").alias("t"),
                ),
            )
        ).alias("_part"),
    )
    regenerated = (
        expand_counts(parts.select(*key, F.col("_part.n").alias("_n"), F.col("_part.t").alias("EVENT_TIME")), "_n")
        .join(reps, on=key, how="inner")
    )
    return timed.unionByName(plain.select(*cols)).unionByName(regenerated.select(*cols))


# Rows one task generates when a counted row is expanded into copies.
EXPAND_CHUNK_ROWS = 1 << 20


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """Turn each row into ``count_col`` identical rows, in chunks of at most
    ``chunk_rows`` spread over tasks so a huge count does not land in one task."""
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk_rows)))
    ).withColumn("_m", F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * chunk_rows))
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col][:1])
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int")))).drop(
        "_chunk", "_m", "_i", count_col
    )


def add_band_and_month(df: DataFrame, thresholds: Sequence[int] = LOAD_THRESHOLDS) -> DataFrame:
    return df.withColumn("score_level", load_band("SCORE", thresholds)).withColumn(
        "event_month", month_start("EVENT_TIME")
    )


def clean(
    raw: DataFrame,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    fill: str = "ffill",
    scope: Sequence[str] = ("feed_file",),
    order: Sequence[str] = ("line_no",),
    batch_rows: int | None = None,
) -> DataFrame:
    """Full cleaning of raw rows; output keeps the input columns and adds
    ``score_level`` and ``event_month``. One row per kept row, repeats kept.

    ``scope``/``order`` choose where the time fill runs: per file
    (``feed_file``/``line_no``), per archive across members
    (``feed_file``/``member, line_no``) or per member. ``batch_rows`` restarts
    the fill every that many rows of a scope (rows counted before the drop).
    """
    if batch_rows is not None:
        # Batches are cut over the delivered rows, so positions are counted first.
        staged = fill_and_parse(raw.withColumn("_keep", drop_all_null_flag(raw)))
        filled = fill_event_time(staged, scope, order, fill, batch_rows=batch_rows)
        out = filled.where("_keep").drop("_keep")
    else:
        out = fill_event_time(fill_and_parse(drop_all_null(raw)), scope, order, fill)
    return add_band_and_month(out, thresholds)


def drop_all_null_flag(df: DataFrame) -> Column:
    """True where at least one data field is non-null."""
    flags = [F.col(c).isNotNull() for c in data_columns(df)]
    return F.greatest(*flags) if len(flags) > 1 else flags[0]


def rebanded(clean_rows: DataFrame, low: int = 1000, mid: int = 1500) -> DataFrame:
    """Replace the stored band by the dashboards' right-closed band (Low/Mid/High)."""
    return clean_rows.withColumn("score_level", dashboard_band("SCORE", low, mid))


def with_score_shift(clean_rows: DataFrame, adj: int = 0) -> DataFrame:
    """Add ``adjusted_score = SCORE + adj`` for what-if threshold analysis."""
    if not -1000 <= adj <= 1000:
        raise ValueError("adj must lie in -1000..1000")
    return clean_rows.withColumn("adjusted_score", F.col("SCORE") + F.lit(adj))
