"""Loading delivered files from a landing folder into cleaned Parquet outputs or tables.

Each load is one Spark job over all of its new inputs (not a loop over files):

* plain ``.tsv``/``.txt`` files: cleaned with the time fill per file, one output
  per input -- :func:`load_files_to_parquet`;
* archives, cleaned across all members, partitioned by month and band below one
  directory per archive -- :func:`load_archives_partitioned`;
* archives cut into fixed batches with the fill restarting per batch --
  :func:`load_archives_batched`;
* archives into one named table per archive -- :func:`load_archives_to_table`;
* archives into an appendable typed store, sorted for filters, with widths recorded --
  :func:`convert_archives_to_store`;
* every input, with lines that do not fit their header set aside and every line
  accounted for -- :func:`load_with_quarantine`.

A load commits its rows together with its log (see :mod:`scorelens.sources.committed`), so
readers see each input whole or not at all. Inputs that the log calls loaded are passed over
before they are opened. A load that breaks off can simply be repeated, also with other
thresholds. Unreadable inputs are reported, and tried again by the next load. Two loads into one
output must not run at once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.functions.bands import LOAD_THRESHOLDS
from scorelens.operators.clean import BATCH_ROWS, clean
from scorelens.operators.filters import where_in
from scorelens.sources import delimited
from scorelens.sources.committed import ATTEMPT, Attempt, CommittedTables
from scorelens.sources.files import (
    failed_inputs,
    list_files,
    read_archive_lines,
    read_plain_lines,
    readable_lines,
)
from scorelens.sources.inventory import inventory
from scorelens.workspace import join, materialize, staged_copy

log = logging.getLogger(__name__)

PLAIN_KINDS, ARCHIVE_KINDS = ("tsv", "txt"), ("tar.gz",)

REPORT_COLUMNS = ["path", "kind", "action", "rows_written", "status"]
_LOG_SCHEMA = "path string, kind string, action string, rows_written bigint, status string, logged_at timestamp"

# Tables below an output folder.
ROWS, LOG, QUARANTINE, MEMBERS, WIDTHS = "rows", "log", "quarantine", "members", "widths"

# Cleaned output columns of a delivered file or archive member.
OUTPUT_COLUMNS = (
    ["feed_file", "member", "line_no"]
    + [name for name, _ in delimited.SCAN_COLUMNS]
    + ["score_level", "event_month"]
)

# Purpose of the copies of typed rows. Cleaning reads its input several times and tests every
# field; on a copy that doesn't split and parse the lines again each time.
TYPED = "typed-rows"

# Inputs named in warnings; the report has them all.
NAMED_INPUTS = 20


# ---------------------------------------------------------------------------
# Shared plumbing.


def discover(spark: SparkSession, landing_root: str) -> DataFrame:
    """Inputs of a landing folder, as in the inventory of a landing listing."""
    return inventory(list_files(spark, landing_root))


def _lines(spark: SparkSession, landing_root: str, inputs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Lines of the inputs; ``kinds`` says which readers they need."""
    is_archive = F.col("kind").isin(*ARCHIVE_KINDS)
    found = []
    if set(kinds) & set(PLAIN_KINDS):
        found.append(read_plain_lines(spark, landing_root, inputs.where(~is_archive)))
    if set(kinds) & set(ARCHIVE_KINDS):
        found.append(read_archive_lines(spark, landing_root, inputs.where(is_archive)))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def _warn(outcomes: DataFrame) -> None:
    """Name some inputs that could not be read, and archives that gave no rows."""
    failed, empty = F.col("status") == "failed", (F.col("kind") == "tar.gz") & (F.col("rows_written") == 0)
    for row in outcomes.where(failed | empty).limit(NAMED_INPUTS).collect():
        what = "could not read %s; skipped" if row.status == "failed" else "archive %s holds no rows of a .tsv or .txt member"
        log.warning(what, row.path)


def _load(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    inputs: DataFrame | None,
    kinds: Sequence[str],
    action: str,
    write: Callable[[DataFrame, Attempt], None],
) -> DataFrame:
    """Run one load: ``write`` the new inputs' lines, log what became of each, commit.

    Returns one report row per input: the rows it added and 'loaded', 'failed' if it could not
    be read, or 'exists' if an earlier run has loaded it.
    """
    found = discover(spark, landing_root) if inputs is None else inputs
    wanted = materialize(spark, found.where(F.col("kind").isin(*kinds)).select("path", "kind"), "load-inputs")
    tables = CommittedTables(spark, output_root)
    loaded = tables.read(LOG, _LOG_SCHEMA).where("status = 'loaded'").select("path").distinct()
    known = wanted.join(loaded, "path", "left_semi").select("path", "kind", F.lit(action).alias("action"))
    known = known.withColumns({"rows_written": F.lit(0).cast("bigint"), "status": F.lit("exists")})
    new = wanted.join(loaded, "path", "left_anti")
    if new.isEmpty():
        return known
    attempt = tables.begin()
    # Lines are read once and kept: checks, headers and the cleaning plan all read the copy.
    with staged_copy(spark, _lines(spark, landing_root, new, kinds), "delivered-lines") as lines:
        write(readable_lines(lines), attempt)
        counts = attempt.read(ROWS, "feed_file string").groupBy(F.col("feed_file").alias("path")).agg(F.count("*").alias("n"))
        failed = failed_inputs(lines).select(F.col("feed_file").alias("path"), F.lit("failed").alias("failed"))
        outcomes = new.join(counts, "path", "left").join(failed, "path", "left").select(
            "path",
            "kind",
            F.lit(action).alias("action"),
            F.coalesce("n", F.lit(0)).alias("rows_written"),
            F.coalesce("failed", F.lit("loaded")).alias("status"),
            F.current_timestamp().alias("logged_at"),
        )
        attempt.write(outcomes, LOG)
    attempt.commit()
    outcomes = attempt.read(LOG, _LOG_SCHEMA)
    _warn(outcomes)
    return outcomes.select(REPORT_COLUMNS).unionByName(known)


def _write_rows(rows: DataFrame, attempt: Attempt, partitions: Sequence[str], sort: Sequence[str] = (), **options: str) -> None:
    """Write cleaned rows in files of even size: large partitions are split, small ones share a task."""
    out = rows.select(
        *[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in OUTPUT_COLUMNS],
        *[F.col(c) for c in partitions if c not in OUTPUT_COLUMNS],
    ).hint("rebalance", *partitions)
    if sort:
        out = out.sortWithinPartitions(*partitions, *sort)
    attempt.write(out, ROWS, partitions, **options)


def _output_schema(doubles: Sequence[str] = ()) -> str:
    types = {"is_fraud": "boolean", "EVENT_TIME": "timestamp_ntz"} | dict.fromkeys(doubles, "double")
    columns = [f"{name} {types.get(name, kind)}" for name, kind in delimited.SCAN_COLUMNS]
    return ", ".join(["feed_file string, member string, line_no bigint", *columns, "score_level string, event_month date"])


def read_output(spark: SparkSession, output_root: str, *keys: str) -> DataFrame:
    """All committed rows of a load, in the canonical column order, after the columns ``keys``."""
    schema = ", ".join([_output_schema(), *(f"{k} string" for k in (FILE_KEY, ARCHIVE_KEY, TABLE_KEY))])
    return CommittedTables(spark, output_root).read(ROWS, schema).select(*keys, *OUTPUT_COLUMNS)


# ---------------------------------------------------------------------------
# Plain files.

FILE_KEY = "source_file"


def load_files_to_parquet(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Clean every plain delivered file (fill per file) into one output per file."""

    def write(lines: DataFrame, attempt: Attempt) -> None:
        with staged_copy(spark, delimited.plain_file_rows(lines), TYPED) as typed:
            rows = clean(typed, thresholds)
            _write_rows(rows.withColumn(FILE_KEY, F.col("feed_file")), attempt, [FILE_KEY])

    return _load(spark, landing_root, output_root, inputs, PLAIN_KINDS, "file", write)


def read_file_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    return read_output(spark, output_root)


# ---------------------------------------------------------------------------
# Archives.

ARCHIVE_KEY = "source_archive"


def load_archives_partitioned(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Clean each archive's table members as one sequence (member name, then line)
    and write them partitioned by event_month then score_level, below one
    directory per archive."""

    def write(lines: DataFrame, attempt: Attempt) -> None:
        with staged_copy(spark, delimited.archive_rows(lines), TYPED) as typed:
            rows = clean(typed, thresholds, order=("member", "line_no"))
            _write_rows(rows.withColumn(ARCHIVE_KEY, F.col("feed_file")), attempt, [ARCHIVE_KEY, "event_month", "score_level"])

    return _load(spark, landing_root, output_root, inputs, ARCHIVE_KINDS, "partitioned", write)


def read_partitioned_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    return read_output(spark, output_root)


def read_partition(spark: SparkSession, output_root: str, event_month: str, score_level: str) -> DataFrame:
    """Rows of one month and band of a partitioned load; only those directories are read."""
    return read_output(spark, output_root).where(
        (F.col("event_month") == F.lit(event_month).cast("date")) & (F.col("score_level") == score_level)
    )


def load_archives_batched(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    batch_rows: int = BATCH_ROWS,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Cut each archive's data rows (member name, then line) into batches of
    ``batch_rows``; the time fill restarts per batch; all batches go to one output
    per archive, whose columns are the same for every batch."""

    def write(lines: DataFrame, attempt: Attempt) -> None:
        with staged_copy(spark, delimited.archive_rows(lines), TYPED) as typed:
            rows = clean(typed, thresholds, order=("member", "line_no"), batch_rows=batch_rows)
            _write_rows(rows.withColumn(ARCHIVE_KEY, F.col("feed_file")), attempt, [ARCHIVE_KEY])

    return _load(spark, landing_root, output_root, inputs, ARCHIVE_KINDS, "batched", write)


def read_batched_outputs(spark: SparkSession, output_root: str) -> DataFrame:
    return read_output(spark, output_root)


# ---------------------------------------------------------------------------
# Tables.

TABLE_KEY = "table_name"


def _table_name(path: str):
    """Archive file name without '.tar.gz', '-' replaced by '_'."""
    base = F.regexp_replace(F.substring_index(F.col(path), "/", -1), r"\.tar\.gz$", "")
    return F.replace(base, F.lit("-"), F.lit("_"))


def load_archives_to_table(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Load each archive's table members into the table named after the archive.

    Members are cleaned one by one (fill per member). Archives of one name in different
    folders share a table.
    """

    def write(lines: DataFrame, attempt: Attempt) -> None:
        with staged_copy(spark, delimited.archive_rows(lines), TYPED) as typed:
            rows = clean(typed, thresholds, scope=("feed_file", "member"))
            _write_rows(rows.withColumn(TABLE_KEY, _table_name("feed_file")), attempt, [TABLE_KEY])

    report = _load(spark, landing_root, output_root, inputs, ARCHIVE_KINDS, "table", write)
    _register_tables(spark, output_root)
    return report


def _register_tables(spark: SparkSession, output_root: str) -> None:
    """Make the catalog's tables hold the committed rows, also those of a load that broke off
    just after it committed. Every load is one partition of a table."""
    tables = CommittedTables(spark, output_root)
    rows = tables.read(ROWS, f"{_output_schema()}, {TABLE_KEY} string")
    for name, attempts in rows.groupBy(TABLE_KEY).agg(F.sort_array(F.collect_set(ATTEMPT))).collect():
        location = join(output_root, ROWS)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` ({_output_schema()}, {ATTEMPT} string) "
            f"USING parquet PARTITIONED BY ({ATTEMPT}) LOCATION '{location}'"
        )
        parts = [f"PARTITION ({ATTEMPT} = '{a}') LOCATION '{location}/{ATTEMPT}={a}/{TABLE_KEY}={name}'" for a in attempts]
        spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS {' '.join(parts)}")


def read_tables(spark: SparkSession, output_root: str) -> DataFrame:
    """All rows of all archive tables, with their table name."""
    return read_output(spark, output_root, TABLE_KEY)


# ---------------------------------------------------------------------------
# Typed store.

# Columns read as double in the store.
STORE_DOUBLES = [c for c, _ in delimited.SCAN_COLUMNS if c in ("SCORE", "EVENT_VALUE") or c.startswith("numeric_col_")]

# Rows lie in this order inside files, so filters on these columns skip row groups.
STORE_ORDER = ("score_level", "is_fraud", "string_col_0", "EVENT_TIME")
# Row groups small enough to be worth skipping.
STORE_ROW_GROUP_BYTES = 16 << 20


def store_rows(scanned: DataFrame, thresholds: Sequence[int] = LOAD_THRESHOLDS) -> DataFrame:
    """Store form of scanned member rows: numbers as double, fill forward then
    backward within each member, text gaps 'unknown', numeric attributes left null."""
    typed = scanned.withColumns({c: F.col(c).cast("double") for c in STORE_DOUBLES if c in scanned.columns})
    return clean(typed, thresholds, fill="ffill_bfill", scope=("feed_file", "member"))


def convert_archives_to_store(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    inputs: DataFrame | None = None,
    row_group_bytes: int = STORE_ROW_GROUP_BYTES,
) -> DataFrame:
    """Append each archive's members to a typed store (one per archive) and record
    the widest value of every text column.

    Files are sorted by ``STORE_ORDER``; the other text columns carry Bloom filters, so an
    equality filter on any of them also skips row groups that lack the value.
    """
    text = [n for n, k in delimited.SCAN_COLUMNS if k == "string" and n not in ("is_fraud", "EVENT_TIME")]
    blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in text if c not in STORE_ORDER}

    def write(lines: DataFrame, attempt: Attempt) -> None:
        with staged_copy(spark, delimited.archive_rows(lines), TYPED) as typed:
            rows = store_rows(typed, thresholds).withColumn(ARCHIVE_KEY, F.col("feed_file"))
            _write_rows(rows, attempt, [ARCHIVE_KEY], STORE_ORDER, **{"parquet.block.size": str(row_group_bytes)}, **blooms)
        stored = attempt.read(ROWS, f"{_output_schema(STORE_DOUBLES)}, {ARCHIVE_KEY} string")
        widest = [F.max(F.char_length(c)).alias(c) for c in [*text, "score_level"]]
        attempt.write(stored.groupBy(ARCHIVE_KEY).agg(*widest), WIDTHS)

    return _load(spark, landing_root, output_root, inputs, ARCHIVE_KINDS, "store", write)


def read_store(
    spark: SparkSession, output_root: str, choices: Mapping[str, Sequence] | None = None, columns: Sequence[str] = OUTPUT_COLUMNS
) -> DataFrame:
    """Rows of the store whose values are among the ``choices`` for each column, and their ``columns``."""
    rows = CommittedTables(spark, output_root).read(ROWS, f"{_output_schema(STORE_DOUBLES)}, {ARCHIVE_KEY} string")
    return where_in(rows, choices or {}).select(*columns)


def read_store_widths(spark: SparkSession, output_root: str) -> DataFrame:
    text = [n for n, k in delimited.SCAN_COLUMNS if k == "string" and n not in ("is_fraud", "EVENT_TIME")]
    schema = ", ".join([f"{ARCHIVE_KEY} string", *(f"{c} int" for c in [*text, "score_level"])])
    return CommittedTables(spark, output_root).read(WIDTHS, schema).drop(ATTEMPT)


# ---------------------------------------------------------------------------
# Strict load.

_MEMBERS_SCHEMA = "feed_file string, member string, delivered_lines bigint, dropped_lines bigint, quarantined_lines bigint, loaded_rows bigint"


def load_with_quarantine(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
    inputs: DataFrame | None = None,
) -> DataFrame:
    """Load the lines that fit their header, set the others aside with the reason, and count both.

    Rows are cleaned per table file (fill per file or member, past lines that are set aside).
    Rows, quarantine and the counts per file are committed together; read them with
    :func:`read_output`, :func:`read_quarantine` and :func:`read_line_counts`.
    """

    def write(lines: DataFrame, attempt: Attempt) -> None:
        attempt.write(delimited.bad_lines(lines).hint("rebalance"), QUARANTINE)
        # Plain files have no member; the fill joins on it, so it is '' meanwhile.
        fitting = delimited.fitting_rows(lines).withColumn("member", F.coalesce("member", F.lit("")))
        with staged_copy(spark, fitting, TYPED) as typed:
            rows = clean(typed, thresholds, scope=("feed_file", "member")).withColumn("member", F.nullif("member", F.lit("")))
            _write_rows(rows.withColumn(FILE_KEY, F.col("feed_file")), attempt, [FILE_KEY])

        def count(found: DataFrame, name: str) -> DataFrame:
            counted = found.groupBy("feed_file", "member").agg(F.count("*").alias("n"))
            return counted.select("feed_file", "member", F.lit(name).alias("what"), "n")

        each = delimited.table_lines(lines).groupBy("feed_file", "member").agg(F.count_if(F.col("line_no") > 0).alias("n"))
        counts = each.select("feed_file", "member", F.lit("delivered").alias("what"), "n")
        counts = counts.unionByName(count(attempt.read(QUARANTINE, delimited.BAD_LINES_SCHEMA), "quarantined"))
        counts = counts.unionByName(count(attempt.read(ROWS, "feed_file string, member string"), "loaded"))
        delivered, quarantined, loaded = (
            F.coalesce(F.sum(F.when(F.col("what") == w, F.col("n"))), F.lit(0)) for w in ("delivered", "quarantined", "loaded")
        )
        attempt.write(
            counts.groupBy("feed_file", "member").agg(
                delivered.alias("delivered_lines"),
                (delivered - quarantined - loaded).alias("dropped_lines"),
                quarantined.alias("quarantined_lines"),
                loaded.alias("loaded_rows"),
            ),
            MEMBERS,
        )

    return _load(spark, landing_root, output_root, inputs, [*PLAIN_KINDS, *ARCHIVE_KINDS], "strict", write)


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """Lines that strict loads have set aside: input, line number, first reason, and the line."""
    return CommittedTables(spark, output_root).read(QUARANTINE, delimited.BAD_LINES_SCHEMA).drop(ATTEMPT)


def read_line_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Per table file: delivered lines, and how many were dropped as empty, set aside and loaded."""
    return CommittedTables(spark, output_root).read(MEMBERS, _MEMBERS_SCHEMA).drop(ATTEMPT)


# ---------------------------------------------------------------------------
# Reading several outputs as one table.


def output_folders(spark: SparkSession, output_root: str, key: str) -> list[str]:
    """The per-input output folders (``<key>=...``) of the committed loads below a root."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f).select("path") for f in CommittedTables(spark, output_root).folders(ROWS)]
    found: set[str] = set()
    for each in files:
        folder = F.regexp_extract("path", rf"^(.*/{key}=[^/]+)/", 1)
        found |= {r[0] for r in each.select(folder).distinct().collect()}
    return sorted(found - {""})


def union_outputs(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Rows of several Parquet outputs as one table, columns matched by name (a
    column one output lacks is null there). No outputs: a warning and no rows."""
    if not folders:
        log.warning("no outputs selected; returning no rows")
        return spark.createDataFrame([], _output_schema())
    rows = spark.read.option("mergeSchema", "true").parquet(*folders)
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).alias(c) for c in OUTPUT_COLUMNS])


# ---------------------------------------------------------------------------
# Whole load entry point.

MODES = ("single", "partitioned", "table")


def load_landing_tree(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    mode: str = "single",
    thresholds: Sequence[int] = LOAD_THRESHOLDS,
) -> DataFrame:
    """Find every input below ``landing_root``, route it by kind and mode, and
    return one outcome row per input (path, kind, action, rows_written, status).

    'table' mode loads only archives (one table each) and skips plain files;
    otherwise plain files load per file and archives load partitioned
    ('partitioned') or in batches ('single').
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    found = materialize(spark, discover(spark, landing_root), "landing-tree")
    if mode == "table":
        skipped = found.where(F.col("kind").isin(*PLAIN_KINDS)).select(
            "path", "kind", F.lit("skipped").alias("action"), F.lit(0).cast("bigint").alias("rows_written"), F.lit("skipped").alias("status")
        )
        return skipped.unionByName(load_archives_to_table(spark, landing_root, join(output_root, "tables"), thresholds, found))
    files = load_files_to_parquet(spark, landing_root, join(output_root, "files"), thresholds, found)
    loader = load_archives_partitioned if mode == "partitioned" else load_archives_batched
    return files.unionByName(loader(spark, landing_root, join(output_root, "archives"), thresholds, inputs=found))
