"""Order-dependent fills of a column (forward, backward) within a scope.

A plain ``last(ignorenulls).over(partitionBy(scope))`` window sends a whole scope
(one delivered file, possibly a third of all rows) to one task. Instead the
scope is cut into buckets of consecutive positions:

1. inside each (scope, bucket) a running ``last`` finds the latest non-null
   value at or before each row;
2. one summary row per bucket holds the bucket's latest non-null value, and a
   window over those summaries (one row per bucket, so tiny) carries it into
   the following buckets;
3. the carry is joined back on (scope, bucket) and used where step 1 found
   nothing.

The result equals the plain window exactly. The input must have at most one
row per (scope, order) position; callers collapse identical copies first so a
hot group of copies cannot swell one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Positions per bucket. Bounds the rows one window task sorts per bucket.
DEFAULT_BUCKET_ROWS = 1 << 20

_BUCKET = "_fill_bucket"
_SRC = "_fill_src"
_CARRY = "_fill_carry"


def latest_non_null(
    df: DataFrame,
    value: str,
    scope: Sequence[str],
    order: Sequence[str],
    out: str,
    payload: Sequence[str] = (),
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: struct(order..., value, payload...) of the latest row at or
    before this one (in ``order`` within ``scope``) whose ``value`` is non-null;
    null if none.

    The last ``order`` column must be an integer position (such as a line number);
    the others, if any, are major sort keys (such as an archive member name).
    """
    scope = list(scope)
    order = list(order)
    *major, minor = order
    bucket_key = scope + major + [_BUCKET]

    fields = [F.col(c) for c in [*order, value, *payload]]
    src = F.when(F.col(value).isNotNull(), F.struct(*fields))
    staged = df.withColumn(_BUCKET, F.floor(F.col(minor) / F.lit(bucket_rows))).withColumn(
        _SRC, src
    )

    in_bucket = Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn(_SRC, F.last(_SRC, ignorenulls=True).over(in_bucket))

    # One row per bucket: its latest non-null source. Aggregated map-side from the
    # rows before the window, so the window sort runs once and only one row per
    # bucket and task is shuffled. Within a bucket only the minor position varies,
    # so the latest source is found with max / max_by over that position, which
    # keep fixed-width buffers and run as a hash aggregate.
    pos = F.when(F.col(value).isNotNull(), F.col(minor))
    carried = [value, *payload]
    summary = staged.groupBy(*bucket_key).agg(
        F.max(pos).alias(minor), *[F.max_by(c, pos).alias(c) for c in carried]
    ).select(
        *bucket_key,
        F.when(F.col(minor).isNotNull(), F.struct(*[F.col(c) for c in [*order, *carried]])).alias(_SRC),
    )
    before = Window.partitionBy(*scope).orderBy(*major, _BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = summary.select(
        *bucket_key, F.last(_SRC, ignorenulls=True).over(before).alias(_CARRY)
    )

    joined = local.join(carry, on=bucket_key, how="left")
    return joined.withColumn(out, F.coalesce(F.col(_SRC), F.col(_CARRY))).drop(
        _BUCKET, _SRC, _CARRY
    )


def earliest_non_null(
    df: DataFrame, value: str, scope: Sequence[str], order: Sequence[str], out: str
) -> DataFrame:
    """One row per scope with ``out`` = the ``value`` at the first position where it is non-null.

    The first position is found per (scope, major keys) with min / min_by over the
    minor position (a hash aggregate); only those few rows are then compared by
    their major keys.
    """
    *major, minor = order
    pos = F.when(F.col(value).isNotNull(), F.col(minor))
    per_major = df.groupBy(*scope, *major).agg(
        F.min(pos).alias(minor), F.min_by(value, pos).alias(value)
    )
    if not major:
        return per_major.select(*scope, F.col(value).alias(out))
    first = F.min(
        F.when(F.col(minor).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(value)))
    )
    return per_major.groupBy(*scope).agg(first[value].alias(out))


def running_total(
    df: DataFrame,
    value: str,
    scope: Sequence[str],
    order: Sequence[str],
    out: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows strictly before this one in
    ``order`` within ``scope`` (an exclusive prefix sum), bucketed like
    :func:`latest_non_null`."""
    scope = list(scope)
    order = list(order)
    *major, minor = order
    bucket_key = scope + major + [_BUCKET]
    staged = df.withColumn(_BUCKET, F.floor(F.col(minor) / F.lit(bucket_rows)))
    in_bucket = Window.partitionBy(*bucket_key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = staged.withColumn(_SRC, F.coalesce(F.sum(value).over(in_bucket), F.lit(0)))
    summary = staged.groupBy(*bucket_key).agg(F.sum(value).alias(_SRC))
    before = Window.partitionBy(*scope).orderBy(*major, _BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = summary.select(
        *bucket_key, F.coalesce(F.sum(_SRC).over(before), F.lit(0)).alias(_CARRY)
    )
    joined = local.join(carry, on=bucket_key, how="left")
    return joined.withColumn(out, F.col(_SRC) + F.col(_CARRY)).drop(_BUCKET, _SRC, _CARRY)
