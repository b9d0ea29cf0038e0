"""Tab-separated text output of result tables, and reading such output back.

Reports leave the cluster as tab-separated text with a header line, one part file
per task (no funnel through a single task). The options are chosen so that reading
a report back with its schema gives the rows that were written:

* no quoting at all, so quotes and backslashes in text are written as they are
  (fields never hold tabs or line breaks: they came from tab-separated lines);
* timestamps keep their microseconds, doubles keep every digit;
* a null and an empty text are both written as an empty field and both read back
  as null, as tab-separated text cannot tell them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Wall-clock times with microseconds; zoned times also carry their offset.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_NO_QUOTE = "\u0000"


def _options() -> dict[str, str]:
    return {
        "sep": "\t",
        "header": "true",
        "quote": _NO_QUOTE,
        "escape": _NO_QUOTE,
        "nullValue": "",
        "emptyValue": "",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as tab-separated text files with a header under folder ``path``."""
    df.write.mode(mode).options(**_options()).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`write_tsv` with the schema it was written with.

    Column names come from ``schema`` in its order (each part file's header line is
    skipped), so names that text headers would mangle survive.
    """
    return (
        spark.read.schema(schema)
        .options(**_options())
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
