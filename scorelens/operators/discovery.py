"""Column roles the dashboards derive from a table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

# Columns never offered as a filter dimension.
NON_DIMENSIONS = ("EVENT_TIME", "SCORE", "is_fraud", "is_correct_label")

ROLE_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("is_categorical", BooleanType(), False),
        StructField("is_dimension", BooleanType(), False),
        StructField("is_numeric", BooleanType(), False),
        StructField("is_rule", BooleanType(), False),
    ]
)


def column_roles(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: Spark type name and its dashboard roles (from the schema only)."""
    rows = []
    for f in df.schema.fields:
        rows.append(
            (
                f.name,
                f.dataType.simpleString(),
                isinstance(f.dataType, StringType) and f.name != "score_level",
                f.name not in NON_DIMENSIONS and not f.name.startswith("__"),
                f.name.startswith("numeric_"),
                f.name.startswith("ルール"),
            )
        )
    return spark.createDataFrame(rows, ROLE_SCHEMA)
