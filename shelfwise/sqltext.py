"""Reference SQL text.

Several operators carry an equivalent DuckDB SQL statement, written directly
from the report's definition, as an independent statement of what the
operator returns.  The tests run both and compare.  Parameters appear as
``$name`` placeholders.
"""

from __future__ import annotations

import datetime as dt
from string import Template


def render(template: str, **params: object) -> str:
    """Substitute ``$name`` placeholders; dates become ISO text."""
    clean = {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in params.items()}
    return Template(template).substitute(clean)
