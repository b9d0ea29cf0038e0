"""Where jobs keep intermediate tables and streaming progress.

Long lineages are cut by writing to (or checkpointing into) the shared folder the
cluster names in ``spark.checkpoint.dir``; a machine-local temporary folder would
be lost with its executor. Each run takes a fresh sub-folder so concurrent runs
never share state.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir adds a per-application sub-folder.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return join(checkpoint_root(spark), "scorelens", f"{purpose}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs (``file:``, ``s3a:``, ``hdfs:``) alike."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(spark: SparkSession, df, purpose: str):
    """Write ``df`` once as Parquet under a fresh run folder and read it back.

    Cuts the lineage of an expensive intermediate that several results read,
    without holding it in executor memory; the copy lives on shared storage, so
    a lost executor costs a re-read, not a recomputation. The result is read lazily,
    so the copy stays until the application ends and is deleted then. Shuffle files go as
    soon as the copy is written.
    """
    folder = run_folder(spark, purpose)
    path = join(folder, "data")
    with _shuffles_dropped(spark):
        df.write.parquet(path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return spark.read.parquet(path)


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that ends within the block, where it can."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    if before is None:
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def staged_copy(spark: SparkSession, df, purpose: str) -> Iterator:
    """Write ``df`` once as Parquet under a fresh run folder, yield the copy, and
    remove that folder (made here, in this run) when the block ends.

    For inputs that are costly to produce and that a job reads several times
    within one block, such as decompressed archives: each reader then scans the
    copy instead of producing the input again. Everything that reads the copy
    must finish inside the block.
    """
    folder = run_folder(spark, purpose)
    path = join(folder, "data")
    with _shuffles_dropped(spark):
        df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made itself in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
