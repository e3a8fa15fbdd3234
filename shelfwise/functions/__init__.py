"""Column expressions shared by the operators."""

from shelfwise.functions.dates import (
    add_months,
    as_date,
    iso_date,
    is_iso_date,
    month_name,
    since_utc_day,
    today_utc,
    utc_date,
    utc_hour_start,
    utc_instant,
    year_month_text,
)
from shelfwise.functions.sku import (
    BASE_SKU_LENGTH,
    HALF_SIZE_LABELS,
    half_size_label,
    size_label,
    sku_base,
    sku_full,
    sku_has_base,
    sku_size_code,
)

__all__ = [
    "BASE_SKU_LENGTH",
    "HALF_SIZE_LABELS",
    "add_months",
    "as_date",
    "half_size_label",
    "iso_date",
    "is_iso_date",
    "month_name",
    "since_utc_day",
    "size_label",
    "sku_base",
    "sku_full",
    "sku_has_base",
    "sku_size_code",
    "today_utc",
    "utc_date",
    "utc_hour_start",
    "utc_instant",
    "year_month_text",
]
