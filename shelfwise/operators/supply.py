"""Inbound supply from supplier-confirmed purchase order lines.

A line counts as inbound once its supplier has confirmed a delivery date on
or after the as-of date.  The confirmation is text; only a real calendar
date written ``YYYY-MM-DD`` counts.  NULL means unconfirmed, and empty or
malformed text (``0000-00-00``) is quarantined by the audit below instead
of failing the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, iso_date, week_start

_VALID_ISO_DUCKDB = (
    "regexp_full_match(confirmed_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(confirmed_delivery_date, '%Y-%m-%d') IS NOT NULL"
)

INBOUND_UNITS_SQL = f"""
SELECT base_sku AS sku, size, CAST(sum(quantity) AS BIGINT) AS purchased_count
FROM purchase_order_details
WHERE {_VALID_ISO_DUCKDB}
  AND CAST(try_strptime(confirmed_delivery_date, '%Y-%m-%d') AS DATE) >= DATE '$as_of'
GROUP BY base_sku, size
"""

INBOUND_CALENDAR_WEEKLY_SQL = f"""
WITH l AS (
  SELECT base_sku, quantity, CAST(try_strptime(confirmed_delivery_date, '%Y-%m-%d') AS DATE) AS d
  FROM purchase_order_details
  WHERE {_VALID_ISO_DUCKDB}
)
SELECT base_sku, CAST(date_trunc('week', d) AS DATE) AS week_start,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM l WHERE d >= DATE '$as_of'
GROUP BY ALL
"""

CONFIRMED_DATE_AUDIT_SQL = f"""
SELECT DISTINCT id, purchase_order_id, confirmed_delivery_date,
       CASE WHEN regexp_full_match(confirmed_delivery_date, '\\s*') THEN 'empty' ELSE 'malformed' END AS reason
FROM purchase_order_details
WHERE confirmed_delivery_date IS NOT NULL AND NOT ({_VALID_ISO_DUCKDB})
"""


def confirmed_lines(details: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines with a valid confirmed delivery date on or after ``as_of``, with ``delivery`` (date).

    The text comparison reaches the Parquet scan as a pushed filter (valid
    ISO dates order like text); the exact calendar check follows.
    """
    day = as_date(as_of)
    text = F.col("confirmed_delivery_date")
    return (
        details.where(text >= F.lit(day.isoformat()))
        .withColumn("delivery", iso_date(text))
        .where(F.col("delivery") >= F.lit(day))
    )


def inbound_units(details: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Supplier units still to arrive per (base SKU, stored size); repeated lines count each time."""
    return (
        confirmed_lines(details, as_of)
        .groupBy(F.col("base_sku").alias("sku"), F.col("size"))
        .agg(F.sum("quantity").alias("purchased_count"))
    )


def inbound_calendar_weekly(details: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Confirmed inbound units and lines per (base SKU, delivery week starting Monday)."""
    return (
        confirmed_lines(details, as_of)
        .groupBy("base_sku", week_start(F.col("delivery")).alias("week_start"))
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
    )


def confirmed_date_audit(details: DataFrame) -> DataFrame:
    """Supplier lines whose confirmed date is set but unreadable, with reason ``empty`` or ``malformed``.

    Rows sharing an id are copies of one line, so each id is reported once.
    """
    text = F.col("confirmed_delivery_date")
    bad = details.where(text.isNotNull() & iso_date(text).isNull())
    return (
        bad.select(
            "id",
            "purchase_order_id",
            "confirmed_delivery_date",
            F.when(text.rlike(r"(?U)^\s*$"), F.lit("empty")).otherwise(F.lit("malformed")).alias("reason"),
        )
        .dropDuplicates(["id"])
    )
