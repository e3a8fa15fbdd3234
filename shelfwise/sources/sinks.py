"""Writers: JSON Lines exports, partitioned tables, and versioned tables with atomic replacement.

A versioned table lives under one root folder::

    root/_versions/<version>/   the data of each run (Parquet)
    root/_commits/<version>/    a one-line marker written after the data

A run first writes its data, then its commit marker; readers take the
newest committed version.  A run that fails half-way leaves an uncommitted
folder that readers never see, so a rerun after a failure always yields one
complete table, and a replacement is atomic for readers.  Nothing is
deleted: removing superseded versions is left to the table's owner.
Everything is written through Spark, so the root may be on any file system
Spark can write (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def new_version() -> str:
    """A sortable, unique version name: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def json_column(df: DataFrame, name: str = "json") -> DataFrame:
    """One JSON object per row, keyed by column name, NULLs written as ``null``.

    Nested structs keep their field names and arrays stay arrays; instants
    are written in UTC with microseconds.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias(name))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines files (one object per row, NULLs kept) to a new folder ``path``."""
    writer = df.write.mode("errorifexists")
    for k, v in JSON_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(path)


def write_versioned(
    df: DataFrame, root: str, partition_by: list[str] | None = None, version: str | None = None
) -> str:
    """Write ``df`` as a new committed version of the table at ``root``; return the version."""
    version = version or new_version()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/_versions/{version}")
    _commit(df.sparkSession, root, version)
    return version


def _commit(spark: SparkSession, root: str, version: str) -> None:
    marker = spark.createDataFrame([(version,)], "version string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{root}/_commits/{version}")


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of the table at ``root`` in order (empty if none)."""
    try:
        markers = spark.read.option("recursiveFileLookup", "true").text(f"{root}/_commits")
        return sorted(r.value for r in markers.select("value").distinct().collect())
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at ``root``, or ``None`` if it has none."""
    version = current_version(spark, root)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/_versions/{version}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into the partitioned table at ``path``, replacing just the partitions it has rows for.

    A batch or date that is written again takes the place of its earlier
    attempt.  Rows are dealt by partition, and large partitions are split.
    """
    rows = df.hint("rebalance", *[F.col(c) for c in partition_by])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The partitioned table at ``path``, made empty if there is none; ``schema`` includes the partition columns."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
