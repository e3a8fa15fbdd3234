"""Report parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

from shelfwise.functions.dates import as_date, today_utc


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """An explicit as-of date, else today in UTC."""
    return as_date(as_of) if as_of is not None else today_utc()
