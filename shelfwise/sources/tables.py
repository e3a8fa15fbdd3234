"""Readers for the input tables.

Each table is one Parquet dataset (a file or a folder of files) named after
the table under a base folder.  Reads always use the declared schema and
never skip corrupt or missing files: a report must fail rather than return
a partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .parquet(table_path(base_dir, name))
    )


def _with_extras(declared: T.DataType, found: T.DataType) -> T.DataType:
    """``declared`` with the fields that only ``found`` has, at every level of nesting."""
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        known = {f.name for f in declared}
        kinds = {f.name: f.dataType for f in found}
        fields = [T.StructField(f.name, _with_extras(f.dataType, kinds.get(f.name, f.dataType)), f.nullable) for f in declared]
        return T.StructType(fields + [f for f in found if f.name not in known])
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(_with_extras(declared.elementType, found.elementType), declared.containsNull)
    return declared


def read_whole_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared columns and any others that its files hold."""
    found = spark.read.parquet(table_path(base_dir, name)).schema
    return read_table(spark, base_dir, name, _with_extras(SCHEMAS[name], found))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).variants``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
