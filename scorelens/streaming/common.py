"""Shared pieces of the streaming jobs: the feed as a stream, running a query to completion
with progress kept in a checkpoint, and tables that batches merge their changes into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorelens.tables import TXN_FEED_SCHEMA
from scorelens.workspace import join, remove_folder


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None, schema: str = TXN_FEED_SCHEMA) -> DataFrame:
    """Raw feed rows arriving as Parquet files in ``source`` (fixed schema, oldest first).

    Files that have arrived together are taken together, unless ``files_per_batch`` limits them.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything that has arrived, then stop; a later call with the same
    checkpoint resumes after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class RunningTable:
    """The latest values of each key, kept as the changes of every batch.

    A batch writes the keys it has changed to a folder of its own, so its writes don't grow with
    the table; every ``full_after`` batches one writes all keys instead, and reading starts there.
    A batch that is repeated after a failure replaces its own folder. Folders that no reader needs
    any more are removed if this object made them; those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], full_after: int = 100) -> None:
        self.spark, self.root, self.keys, self.full_after = spark, root, list(keys), full_after
        self._made: set[str] = set()

    def _needed(self, before: int | None) -> list[str]:
        """Names of the finished folders of earlier batches, from the last full one on."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        store = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not store.exists(path):
            return []
        names = sorted(s.getPath().getName() for s in store.listStatus(path))
        names = [n for n in names if before is None or int(n.split("-")[0]) < before]
        names = [n for n in names if store.exists(jvm.org.apache.hadoop.fs.Path(join(self.root, n, "_SUCCESS")))]
        return names[max([i for i, n in enumerate(names) if n.endswith("full")], default=0) :]

    def _latest(self, found: list[DataFrame]) -> DataFrame:
        """The values of each key in the last of the tables that has it."""
        values = [c for c in found[0].columns if c not in self.keys]
        each = [x.select(*self.keys, F.struct(*values).alias("_v"), F.lit(i).alias("_at")) for i, x in enumerate(found)]
        rows = each[0]
        for x in each[1:]:
            rows = rows.unionByName(x)
        return rows.groupBy(*self.keys).agg(F.max_by("_v", "_at").alias("_v")).select(*self.keys, "_v.*")

    def read(self, before: int | None = None) -> DataFrame | None:
        """All keys with their latest values, of batches ``before`` one if given; None without any."""
        found = [self.spark.read.parquet(join(self.root, n)) for n in self._needed(before)]
        return self._latest(found) if found else None

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        """Record the new values of the keys that a batch has changed."""
        needed = self._needed(batch_id)
        for name in self._made - set(needed):
            remove_folder(self.spark, join(self.root, name))
        self._made &= set(needed)
        full = len(needed) >= self.full_after
        if full:
            changed = self._latest([*(self.spark.read.parquet(join(self.root, n)) for n in needed), changed])
        name = f"{batch_id:012d}-{'full' if full else 'changes'}"
        changed.write.mode("overwrite").parquet(join(self.root, name))
        self._made.add(name)
