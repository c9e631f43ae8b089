"""Keys shared between the relational tables and the documents and broker records.

Documents name events and users as prefixed strings (``evt_42``, ``usr_7``). A prefixed key
matches an integer id only when it is exactly the prefix followed by the id's decimal digits;
any other form (case, spaces, leading zeros, junk) names no row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_PREFIX = "evt_"
USER_PREFIX = "usr_"


def prefixed_id(col: Column | str, prefix: str) -> Column:
    """The integer id a prefixed key names exactly, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.substring(c, len(prefix) + 1, 1 << 30)
    parsed = digits.try_cast("bigint")
    exact = c.startswith(prefix) & (F.concat(F.lit(prefix), parsed.cast("string")) == c)
    return F.when(exact, parsed)


def event_key(col: Column | str) -> Column:
    return prefixed_id(col, EVENT_PREFIX)


def user_key(col: Column | str) -> Column:
    return prefixed_id(col, USER_PREFIX)
