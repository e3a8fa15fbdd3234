"""Intermediate tables of the operators, under the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.workspace import job_dir


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output; no other run writes to it."""
    return job_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The files cut the lineage, survive the loss of an executor, and carry no
    partitioning, so a later join on a hot key is shuffled on both sides and
    adaptive execution may split it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
