"""Column expressions for the SKU layout.

A full SKU is a 9-character base SKU followed by a size code
(``SNK10001138`` = base ``SNK100011`` + code ``38``).  Every expression here
is a built-in Spark expression, so it runs inside whole-stage code
generation; nothing is trimmed or case-folded, and characters are Unicode
code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_SKU_LENGTH = 9

# Size codes the per-size report shows as half sizes: raw code -> label.
HALF_SIZE_LABELS = {"385": "38.5", "395": "39.5", "425": "42.5", "435": "43.5"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sku_base(sku: Column | str, length: int = BASE_SKU_LENGTH) -> Column:
    """The first ``length`` characters of a full SKU (NULL stays NULL)."""
    return F.substring(_col(sku), 1, length)


def sku_size_code(sku: Column | str, length: int = BASE_SKU_LENGTH) -> Column:
    """Characters after the base SKU; ``''`` when there are none, NULL for NULL."""
    return _col(sku).substr(F.lit(length + 1), F.lit(1 << 30))


def sku_full(base: Column | str, size: Column | str) -> Column:
    """Base SKU followed by size code; NULL when either part is NULL."""
    return F.concat(_col(base), _col(size))


def sku_has_base(sku: Column | str, base: str) -> Column:
    """True when the first nine characters of ``sku`` equal ``base``.

    ``startswith`` reaches the Parquet reader as a pushed filter; the exact
    substring test keeps the meaning when ``base`` is not nine characters long.
    """
    c = _col(sku)
    return c.startswith(base) & (sku_base(c) == F.lit(base))


def size_label(size: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Display label of a raw size code using a fixed mapping (the report's four half sizes)."""
    c = _col(size)
    out = None
    for raw, label in (labels or HALF_SIZE_LABELS).items():
        out = (F.when(c == raw, F.lit(label))) if out is None else out.when(c == raw, F.lit(label))
    return out.otherwise(c)


def half_size_label(size: Column | str) -> Column:
    """Rule-based label: exactly three digits ending in 5 become ``NN.5`` (``405`` -> ``40.5``)."""
    c = _col(size)
    return F.when(c.rlike("^[0-9]{2}5$"), F.concat(F.substring(c, 1, 2), F.lit(".5"))).otherwise(c)
