"""Date helpers: ISO text dates, UTC calendar fields and window bounds.

Sales and order times are instants.  The reports bucket them by their UTC
calendar date whatever the session time zone, so the expressions below work
from the instant (``unix_micros``) instead of the session-local wall clock.
Window starts are turned into literal instants so that filters stay simple
comparisons that Spark pushes down to the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def today_utc() -> dt.date:
    """Today's date in UTC, the default as-of date of every report."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value: dt.date | str | None) -> dt.date:
    """Normalise an as-of parameter: ``None`` means today in UTC."""
    if value is None:
        return today_utc()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with end-of-month clamping (2024-03-31 - 1 month = 2024-02-29)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(text: Column | str) -> Column:
    """True for a real calendar date written exactly ``YYYY-MM-DD``; NULL input gives False."""
    c = _col(text)
    return F.coalesce(c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def iso_date(text: Column | str) -> Column:
    """The date of a valid ``YYYY-MM-DD`` text, NULL for anything else (never fails)."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def _is_ntz(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.TimestampNTZType)


def utc_date(df: DataFrame, name: str) -> Column:
    """UTC calendar date of timestamp column ``name`` of ``df``.

    Instants (``TIMESTAMP``) are converted from their epoch value, so the
    session time zone does not matter; wall-clock timestamps
    (``TIMESTAMP_NTZ``) are taken to be UTC already.
    """
    c = F.col(name)
    if _is_ntz(df, name):
        return F.to_date(c)
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(df: DataFrame, name: str) -> Column:
    """The instant ``name`` truncated to its UTC hour, as a ``TIMESTAMP``."""
    c = F.col(name)
    if _is_ntz(df, name):
        c = F.to_utc_timestamp(c, "UTC")
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_instant(df: DataFrame, name: str, day: dt.date) -> Column:
    """A literal for 00:00 UTC of ``day`` typed like column ``name`` (for pushed-down comparisons)."""
    text = day.isoformat()
    if _is_ntz(df, name):
        return F.lit(f"{text} 00:00:00").cast("timestamp_ntz")
    return F.lit(f"{text}T00:00:00Z").cast("timestamp")


def since_utc_day(df: DataFrame, name: str, day: dt.date) -> Column:
    """``utc_date(name) >= day`` written as a timestamp bound that reaches the scan."""
    return F.col(name) >= utc_instant(df, name, day)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def year_month_text(year: Column, month: Column) -> Column:
    """``YYYYMM`` text of a (year, month) pair."""
    return F.format_string("%04d%02d", year, month)


def month_name(month: Column) -> Column:
    """English month name (``January``) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")
