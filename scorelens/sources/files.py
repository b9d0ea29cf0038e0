"""Raw lines of delivered files in a landing folder.

Both readers return the shape of the ``feed_lines`` table,
``(feed_file, member, line_no, line)``, with ``feed_file`` relative to the landing
root and line 0 the header, so every downstream operator is shared.

Plain files are read in byte ranges, so large ones are split across tasks. Spark's text
source is not used: it passes over names that start with ``_`` or ``.`` and takes brackets
in a name for a pattern. Line numbers come from the position inside each file split plus the line
count of earlier splits of the same file; the per-split counts form a small
table, so no task ever sees a whole file.

Archives are gzip streams and cannot be split; each is read by one task, which passes its
members' lines on in batches as it unpacks them.

Folders are listed and files looked up in tasks, so the driver holds no list of inputs.
"""

from __future__ import annotations

import sys
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelens.workspace import materialize

# Executors get this module's code with the task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_SCHEMA = "feed_file string, member string, line_no bigint, line string"

# Lines and bytes after which a reader passes a batch on.
BATCH_LINES, BATCH_BYTES = 50_000, 16 << 20

# Up to so many inputs (or byte ranges) get a task each; beyond, tasks share small ones.
MOST_SINGLE_TASKS = 1_000

# Folders to find on the driver before tasks list what lies below them.
LISTED_FOLDERS = 256


def _store(root: str):
    """File system of a landing root and the root's path in it; ``file:``, ``hdfs:``, ``s3a:``
    and plain local roots."""
    from pyarrow import fs

    if "://" not in root or root.startswith("file:"):
        local = root.removeprefix("file:")
        return fs.LocalFileSystem(), "/" + local.lstrip("/") if local != root else root
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def _range_lines(file, start: int, end: int) -> list[bytes]:
    """The lines that begin in a byte range of an open file."""
    before = max(start - 1, 0)
    file.seek(before)
    data = file.read(end - before)
    first = data.find(b"\n") + 1 if start else 0
    if first == len(data) or (start and not first):
        return []
    parts = [data[first:]]
    while not parts[-1].endswith(b"\n"):
        more = file.read(1 << 20)
        if not more:
            break
        parts.append(more[: more.find(b"\n") + 1] or more)
    text = b"".join(parts)
    return (text if start else text.removeprefix(b"\xef\xbb\xbf")).removesuffix(b"\n").split(b"\n")


def _text(lines: list[bytes | None]) -> pa.Array:
    """Lines as text; bytes that are not UTF-8 become replacement characters."""
    found = pa.array(lines, pa.binary())
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if x is None else x.decode("utf-8", "replace") for x in lines], pa.string())


def _full_path(base: str, path: str) -> str:
    return f"{base.rstrip('/')}/{path}"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` (relative to ``root``) and ``size_bytes`` of every file below a folder, whatever its name."""
    from pyarrow import fs

    store, base = _store(root)
    start = len(base.rstrip("/")) + 1
    done, open_folders = [], [""]
    while open_folders and len(done) + len(open_folders) < LISTED_FOLDERS:
        inside = [store.get_file_info(fs.FileSelector(_full_path(base, f))) for f in open_folders]
        done += open_folders
        open_folders = [x.path[start:] for found in inside for x in found if x.type == fs.FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for batch in batches:
            for folder, below in zip(batch["folder"].to_pylist(), batch["below"].to_pylist(), strict=True):
                found = store.get_file_info(fs.FileSelector(_full_path(base, folder), recursive=below))
                files = [x for x in found if x.type == fs.FileType.File]
                columns = [pa.array([x.path[start:] for x in files], pa.string()), pa.array([x.size for x in files], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "size_bytes"])

    tasks = [(f, False) for f in done] + [(f, True) for f in open_folders]
    folders = spark.createDataFrame(tasks, "folder string, below boolean").repartition(min(len(tasks), MOST_SINGLE_TASKS))
    return folders.mapInArrow(listed, "path string, size_bytes long")


def _range_reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["feed_file", "_start", "_place", "line", "error"]
        store, base = _store(root)
        for batch in batches:
            for row in batch.to_pylist():
                lines, error = [], None
                try:
                    with store.open_input_file(_full_path(base, row["path"])) as file:
                        lines = _range_lines(file, row["start"], row["end"])
                except Exception as exc:  # an unreadable file is reported, not fatal
                    lines, error = [None], f"{type(exc).__name__}: {exc}"
                for at in range(0, len(lines), BATCH_LINES):
                    part = lines[at : at + BATCH_LINES]
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["path"]] * n, pa.string()),
                            pa.array([row["start"]] * n, pa.int64()),
                            pa.array(range(at, at + n), pa.int64()),
                            _text(part),
                            pa.array([error] * n, pa.string()),
                        ],
                        names,
                    )

    return read


def _sized(root: str):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for batch in batches:
            found = store.get_file_info([_full_path(base, p) for p in batch["path"].to_pylist()])
            # A missing file counts as empty here; reading it reports the error.
            sizes = pa.array([x.size or 0 for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["path"], sizes], ["path", "size"])

    return look_up


def _to_tasks(spark: SparkSession, inputs: DataFrame, weight: str) -> DataFrame:
    """Inputs, or ranges of them, spread over tasks that read about a partition's bytes each."""
    inputs = materialize(spark, inputs, "inputs")
    n, total = inputs.agg(F.count("*"), F.coalesce(F.sum(weight), F.lit(0))).first()
    return inputs.repartition(max(1, min(n, max(MOST_SINGLE_TASKS, total // _range_size(spark)))))


def _range_size(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_plain_lines(spark: SparkSession, root: str, inputs: DataFrame) -> DataFrame:
    """Lines of plain text files (``path`` relative to ``root``), split on '\\n' only,
    so a carriage return stays at the end of its line. A leading UTF-8 byte-order mark is
    dropped; an empty file has one empty line, its header.

    Adds ``error``: a file that cannot be read has a row with the error, and callers skip
    all of that file.
    """
    size = _range_size(spark)
    sized = inputs.select("path").mapInArrow(_sized(root), "path string, size long")
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(size))
    ranges = sized.select("path", "size", F.explode(starts).alias("start")).withColumn("end", F.col("start") + size)
    staged = _to_tasks(spark, ranges.withColumn("length", F.least("size", F.lit(size))), "length").mapInArrow(
        _range_reader(root), "feed_file string, _start long, _place long, line string, error string"
    )
    # One row per byte range: how many lines begin in the earlier ranges of its file.
    earlier = Window.partitionBy("feed_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged.groupBy("feed_file", "_start").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select("feed_file", "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return staged.join(counts, ["feed_file", "_start"]).select(
        "feed_file",
        F.lit(None).cast("string").alias("member"),
        (F.col("_before") + F.col("_place")).alias("line_no"),
        "line",
        "error",
    )


def _member_batches(path: str, member: str, file) -> Iterator[pa.RecordBatch]:
    """A member's lines; an empty member has one empty line, its header."""
    first, lines, size = 0, [], 0

    def batch() -> pa.RecordBatch:
        n = len(lines)
        columns = [pa.array([path] * n), pa.array([member] * n), pa.array(range(first, first + n), pa.int64()), _text(lines)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.string())], ARCHIVE_COLUMNS)

    for line in file:
        lines.append(line.removesuffix(b"\n"))
        size += len(line)
        if len(lines) >= BATCH_LINES or size >= BATCH_BYTES:
            yield batch()
            first, lines, size = first + len(lines), [], 0
    if lines or not first:
        lines = lines or [b""]
        yield batch()


ARCHIVE_COLUMNS = ["feed_file", "member", "line_no", "line", "error"]


def _archive_reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(root)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            # Lines are passed on as they are read; if the archive turns out to be broken, the
            # row with the error makes callers drop all of it.
            try:
                opened = store.open_input_stream(_full_path(base, path), compression=None)
                with opened as raw, tarfile.open(fileobj=raw, mode="r|gz") as tar:
                    for info in tar:
                        if info.isfile():
                            yield from _member_batches(path, info.name, tar.extractfile(info))
            except Exception as exc:  # an unreadable archive is reported, not fatal
                row = {"feed_file": path, "member": None, "line_no": None, "line": None, "error": f"{type(exc).__name__}: {exc}"}
                kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_pylist([row], pa.schema(list(zip(ARCHIVE_COLUMNS, kinds, strict=True))))

    return read


def read_archive_lines(spark: SparkSession, root: str, inputs: DataFrame) -> DataFrame:
    """Lines of every member of ``.tar.gz`` archives (``path`` relative to ``root``).

    Adds ``error``: for an archive that cannot be read, a row with the error; callers report it
    and skip that archive.
    """
    sized = inputs.select("path").mapInArrow(_sized(root), "path string, size long")
    return _to_tasks(spark, sized, "size").mapInArrow(_archive_reader(root), LINE_SCHEMA + ", error string")


def readable_lines(lines: DataFrame) -> DataFrame:
    """Lines of the inputs that were read without error."""
    failed = lines.where(F.col("error").isNotNull()).select("feed_file").distinct()
    return lines.join(failed, "feed_file", "left_anti").drop("error")


def failed_inputs(lines: DataFrame) -> DataFrame:
    """``feed_file`` and ``error`` of the inputs that could not be read."""
    return lines.where(F.col("error").isNotNull()).groupBy("feed_file").agg(F.min("error").alias("error"))
