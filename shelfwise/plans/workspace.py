"""Where jobs keep their tables, checkpoints and exports.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``: it is reachable from every executor and survives
the loss of any of them.  The setting is read from the session and never
invented here; a job that needs it fails with a clear message when it is
missing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster (``spark.checkpoint.dir``)."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs that store tables or checkpoints need a shared folder"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "shelfwise", *parts])


def source_key(base_dir: str) -> str:
    """A short stable key of an input folder, so tables built from different inputs never mix."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_dir(spark: SparkSession, kind: str, name: str, base_dir: str) -> str:
    """Default location of a job's stored table: per kind, job and input folder."""
    return job_dir(spark, kind, name, source_key(base_dir))
