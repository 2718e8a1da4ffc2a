"""Sale days given as text.

Sale days arrive as text that is meant to be ``yyyy-MM-dd``. Only that exact
form naming a real calendar day is accepted; anything else (other separators,
trailing text, impossible days such as 2023-02-30) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


EXACT_DAY_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sale_day(date: Column | str = "date") -> Column:
    """The day named by exact ``yyyy-MM-dd`` text, else null.

    The shape check (ten characters, digits and dashes in place) comes first;
    the cast then rejects impossible days such as 2023-02-30.
    """
    d = F.col(date) if isinstance(date, str) else date
    return F.when((F.length(d) == 10) & d.rlike(EXACT_DAY_TEXT), d.try_cast("date"))


SQL_SALE_DAY = (
    "(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d')::DATE END)"
)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
