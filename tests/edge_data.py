"""A small hand-made data set covering the report rules.

All rows are made up for the tests; SKUs, ids and dates are invented.
Parameters: as_of 2025-06-15, 24 months, open orders since 2024-09-01.
"""

import datetime as dt

from pyspark.sql import SparkSession

AS_OF = dt.date(2025, 6, 15)
OPEN_SINCE = dt.date(2024, 9, 1)

PURCHASE_ORDERS_DDL = (
    "id BIGINT, delivery_date STRING, "
    "items ARRAY<STRUCT<product_id: BIGINT, sku: STRING, size: STRING, quantity: BIGINT>>, status STRING"
)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc) if s else None


def purchase_orders(spark: SparkSession):
    rows = [
        (1, "2025-06-15", [(102, "SHOE00001", "385", 4), (0, "FREIGHT", None, 1), (101, "SHOE00001", "38", 10)], "open"),
        (2, "2025-06-14", [(101, "SHOE00001", "38", 20)], "done"),
        (3, "2025-07-01", [(0, "FREIGHT", None, 1), (None, "SAMPLE", None, 2)], "open"),
        (4, "2025-07-01", [], "open"),
        (5, "2025-07-01", None, "open"),
        (6, None, [(106, "BOOT00002", "42", 3)], "draft"),
        (7, "TBD", [(106, "BOOT00002", "42", 5)], "draft"),
    ]
    return spark.createDataFrame(rows, PURCHASE_ORDERS_DDL)


def tables(spark: SparkSession) -> dict:
    variants = spark.createDataFrame(
        [
            (1, "SHOE0000138", "SHOE00001", "38"),
            (2, "SHOE00001385", "SHOE00001", "385"),
            (3, "SHOE00001395", "SHOE00001", "39.5"),
            (4, "SHOE00001405", "SHOE00001", "405"),
            (5, "SHOE00001", "SHOE00001", None),
            (6, "BOOT0000242", "BOOT00002", "42"),
        ],
        "id BIGINT, sku STRING, base_sku STRING, size STRING",
    )
    products = spark.createDataFrame(
        [(101, "SHOE0000138"), (102, "SHOE00001385"), (102, "SHOE00001385"), (103, "SHOE00001395"),
         (105, "SHOE00001"), (106, "BOOT0000242"), (107, "BOOT0000242")],
        "id BIGINT, sku STRING",
    )
    inv = [
        (101, "A", "2025-06-14", 5), (101, "B", "2025-06-14", 2), (101, "A", "2025-06-13", 99),
        (101, None, "2025-06-15", 50), (101, None, "2025-06-14", 40), (102, "A", "2025-06-13", 9),
        (103, "A", "2025-06-14", 4), (105, "A", "2025-06-14", 8), (106, "A", "2025-06-14", 1),
        (107, "A", "2025-06-14", 2),
    ]
    inventory = spark.createDataFrame(
        [(p, w, _d(d), q) for p, w, d, q in inv], "product_id BIGINT, warehouse STRING, date DATE, quantity BIGINT"
    )
    details = spark.createDataFrame(
        [("SHOE00001", "38", 10, "2025-06-15"), ("SHOE00001", "38", 20, "2025-06-14"),
         ("SHOE00001", "38", 30, None), ("SHOE00001", "41", 6, "2025-08-01"),
         ("SHOE00001", None, 7, "2025-08-01"), ("SHOE00001", "435", None, "2025-08-01")],
        "base_sku STRING, size STRING, quantity BIGINT, confirmed_delivery_date STRING",
    )
    items = [
        (1, 3, "2024-01-10 12:00:00"), (1, 2, "2024-01-20 12:00:00"), (1, 4, "2025-01-05 12:00:00"),
        (1, 1, "2023-06-15 00:00:00"), (1, 70, "2023-06-14 23:59:59"),
        (2, -2, "2025-02-01 12:00:00"), (2, 6, "2025-03-31 23:59:59"), (3, 1, "2025-04-01 00:00:00"),
        (4, -1, "2025-05-01 12:00:00"), (5, 2, "2025-07-01 12:00:00"),
        (None, 9, "2025-01-01 12:00:00"), (99, 9, "2025-01-01 12:00:00"),
    ]
    order_items = spark.createDataFrame(
        [(v, q, _ts(t)) for v, q, t in items], "variant_id BIGINT, item_quantity BIGINT, created_at TIMESTAMP"
    )
    open_orders = spark.createDataFrame(
        [("SHOE0000138", _d("2024-09-01")), ("SHOE0000138", _d("2024-09-01")), ("SHOE0000138", _d("2024-08-31")),
         ("SHOE00001425", _d("2025-01-01")), (None, _d("2025-01-01"))],
        "product_sku STRING, order_date DATE",
    )
    return {
        "inventory": inventory,
        "products": products,
        "variants": variants,
        "purchase_order_details": details,
        "order_items": order_items,
        "open_orders": open_orders,
    }


def metric_args(t: dict) -> tuple:
    return (t["inventory"], t["products"], t["variants"], t["purchase_order_details"], t["order_items"],
            t["open_orders"])


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def metric_row(sku, product_id, size, available, purchased, sold, open_orders, **months):
    return (sku, product_id, size, available, purchased, sold,
            *[months.get(m, 0) for m in MONTHS], open_orders)


# Expected per-size metrics of the edge data, worked out by hand from the report rules.
EXPECTED_METRICS = [
    metric_row("SHOE00001", 101, "38", 7, 10, 10, 2, january=5, june=1),
    metric_row("SHOE00001", 102, "38.5", 0, 0, 4, 0, march=6),
    metric_row("SHOE00001", 103, "39.5", 0, 0, 1, 0, april=1),
    metric_row("SHOE00001", None, "39.5", 4, 0, 0, 0),
    metric_row("SHOE00001", None, "405", 0, 0, -1, 0, may=-1),
    metric_row("SHOE00001", None, "41", 0, 6, 0, 0),
    metric_row("SHOE00001", None, "42.5", 0, 0, 0, 1),
    metric_row("SHOE00001", None, "43.5", 0, 0, 0, 0),
    metric_row("SHOE00001", 105, "", 0, 0, 2, 0, july=2),
    metric_row("BOOT00002", 106, "42", 3, 0, 0, 0),
    metric_row("BOOT00002", 107, "42", 3, 0, 0, 0),
]
