"""Column expressions: SKU layout, labels, ISO dates and UTC calendar fields."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions import sku as K


def test_sku_split_and_rebuild(spark):
    # Made-up SKUs: a full SKU, a half size, a gift card without layout, empty, NULL, lower case.
    df = spark.createDataFrame(
        [("SNK10001138",), ("SNK100011385",), ("GIFTCARD",), ("",), (None,), ("snk10001 42",)], "s string"
    )
    rows = df.select(
        K.sku_base("s").alias("b"), K.sku_size_code("s").alias("c"), K.sku_full(K.sku_base("s"), K.sku_size_code("s")).alias("r")
    ).collect()
    assert [(r.b, r.c) for r in rows] == [
        ("SNK100011", "38"), ("SNK100011", "385"), ("GIFTCARD", ""), ("", ""), (None, None), ("snk10001 ", "42")
    ]
    assert [r.r for r in rows] == ["SNK10001138", "SNK100011385", "GIFTCARD", "", None, "snk10001 42"]


@settings(max_examples=25, deadline=None)
@given(st.text(min_size=0, max_size=20))
def test_base_and_code_rebuild_any_text(spark, text):
    row = spark.range(1).select(
        K.sku_full(K.sku_base(F.lit(text)), K.sku_size_code(F.lit(text))).alias("r")
    ).first()
    assert row.r == text


def test_size_labels(spark):
    df = spark.createDataFrame([("385",), ("395",), ("425",), ("435",), ("405",), ("38.5",), (None,)], "s string")
    fixed = [r[0] for r in df.select(K.size_label("s")).collect()]
    rule = [r[0] for r in df.select(K.half_size_label("s")).collect()]
    assert fixed == ["38.5", "39.5", "42.5", "43.5", "405", "38.5", None]
    assert rule == ["38.5", "39.5", "42.5", "43.5", "40.5", "38.5", None]


def test_sku_has_base_is_exact(spark):
    df = spark.createDataFrame([("SNK10001138",), ("SNK1000113",), ("snk10001138",), (None,)], "s string")
    assert [r[0] for r in df.select(K.sku_has_base("s", "SNK100011")).collect()] == [True, True, False, None]


def test_iso_dates(spark):
    texts = ["2025-06-15", "2024-02-29", "2025-02-30", "0000-00-00", "", "  ", "TBD", "15.06.2025",
             "2025-06-15 10:00", "2025-6-15", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    valid = [r[0] for r in df.select(D.is_iso_date("t")).collect()]
    assert valid == [True, True, False, False, False, False, False, False, False, False, False]
    parsed = [r[0] for r in df.select(D.iso_date("t")).collect()]
    assert parsed[:2] == [dt.date(2025, 6, 15), dt.date(2024, 2, 29)] and all(p is None for p in parsed[2:])


def test_add_months_clamps_month_end():
    assert D.add_months(dt.date(2025, 6, 15), -24) == dt.date(2023, 6, 15)
    assert D.add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert D.add_months(dt.date(2026, 2, 28), -24) == dt.date(2024, 2, 28)
    assert D.add_months(dt.date(2024, 2, 29), -12) == dt.date(2023, 2, 28)


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 31, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(D.utc_date(df, "ts").alias("d"), D.utc_hour_start(df, "ts").alias("h")).first()
        assert row.d == dt.date(2025, 1, 31)
        bound = df.where(D.since_utc_day(df, "ts", dt.date(2025, 1, 31))).count()
        assert bound == 1
        assert df.where(D.since_utc_day(df, "ts", dt.date(2025, 2, 1))).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_utc_date_of_wall_clock_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 30),)], "ts timestamp_ntz")
    assert df.select(D.utc_date(df, "ts")).first()[0] == dt.date(2025, 1, 31)
    assert df.where(D.since_utc_day(df, "ts", dt.date(2025, 1, 31))).count() == 1


def test_month_name_and_year_month(spark):
    row = spark.range(1).select(
        D.month_name(F.lit(9)).alias("m"), D.year_month_text(F.lit(2024), F.lit(3)).alias("ym")
    ).first()
    assert (row.m, row.ym) == ("September", "202403")
