"""Maintained tables updated by merging batches.

The current-orders table holds one row per purchase order id: the version
with the greatest ``updated_at``.  Merging a batch keeps, per id, the newest
of the stored row and the batch's rows.  That rule is associative,
commutative and idempotent, so batches may arrive split in any way, in any
order, and be replayed after a restart without changing the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.operators.purchase_orders import purchase_orders_latest
from shelfwise.sources import sinks


def merge_latest_orders(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-orders rows after applying ``batch`` to ``current``."""
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    return purchase_orders_latest(merged)


def upsert_latest_orders(batch: DataFrame, root: str, version: str | None = None) -> str:
    """Merge ``batch`` into the versioned current-orders table at ``root``; return the new version.

    The new version is written beside the one it was computed from and
    committed only when complete, so readers never see a partial merge.
    """
    spark = batch.sparkSession
    current = sinks.read_current(spark, root, schema=batch.schema)
    return sinks.write_versioned(merge_latest_orders(current, batch), root, version=version)
