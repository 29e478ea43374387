"""Epoch-time helpers shared by every job.

Event logs carry plain integer times (epoch seconds, or milliseconds for
marketing events).  All window arithmetic is done on those integers so that
it is exact, independent of the session time zone, and safe for dirty values
far outside the timestamp range (a millisecond value stored as seconds lands
tens of thousands of years in the future).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAY_S = 24 * 60 * 60

# Plausible event times, in epoch seconds: [2000-01-01, 2100-01-01) UTC.
VALID_FROM_S = 946684800
VALID_UNTIL_S = 4102444800

# Times whose day number fits in 32 bits.  Beyond, a time has no day and no window.
LAST_DAY = 2**31 - 1000
LIMIT_S = LAST_DAY * DAY_S
LIMIT_MS = LAST_DAY * DAY_MS

_UNITS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": SECOND_MS, "second": SECOND_MS, "seconds": SECOND_MS,
    "min": MINUTE_MS, "minute": MINUTE_MS, "minutes": MINUTE_MS,
    "h": HOUR_MS, "hour": HOUR_MS, "hours": HOUR_MS,
    "d": DAY_MS, "day": DAY_MS, "days": DAY_MS,
}


def duration_ms(value: str | int) -> int:
    """Parse '5 seconds', '1 hour', '2 s' or a plain integer of milliseconds."""
    if isinstance(value, int):
        return value
    parts = value.strip().split()
    if len(parts) == 1:
        return int(parts[0])
    amount, unit = parts
    return int(amount) * _UNITS[unit.lower()]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _within(c: str | Column, limit: int) -> Column:
    c = col_of(c)
    return F.when(c.between(-limit, limit), c)


def seconds_to_ms(c: str | Column) -> Column:
    """Epoch milliseconds, null for times beyond `LIMIT_S`."""
    return _within(c, LIMIT_S) * F.lit(SECOND_MS)


def floor_to(c: str | Column, step: int) -> Column:
    """Largest multiple of `step` that is <= c (exact integer arithmetic)."""
    c = col_of(c)
    return c - F.pmod(c, F.lit(step).cast("long"))


def day_from_seconds(c: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of session zone.

    Null for times beyond `LIMIT_S`.
    """
    days = (floor_to(_within(c, LIMIT_S), DAY_S) / F.lit(DAY_S)).cast("int")
    return F.date_from_unix_date(days)


def dated_ms(c: str | Column) -> Column:
    """True for epoch milliseconds that have a day, which times beyond `LIMIT_MS` have not."""
    return _within(c, LIMIT_MS).isNotNull()


def day_from_ms(c: str | Column) -> Column:
    days = (floor_to(_within(c, LIMIT_MS), DAY_MS) / F.lit(DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def plausible_seconds(c: str | Column) -> Column:
    """True when an epoch-seconds value lies in [2000-01-01, 2100-01-01) UTC."""
    c = col_of(c)
    return c.isNotNull() & (c >= F.lit(VALID_FROM_S)) & (c < F.lit(VALID_UNTIL_S))


def plausible_ms(c: str | Column) -> Column:
    c = col_of(c)
    return (c.isNotNull() & (c >= F.lit(VALID_FROM_S * SECOND_MS))
            & (c < F.lit(VALID_UNTIL_S * SECOND_MS)))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def timestamp_text(ms: str | Column) -> Column:
    """Epoch milliseconds as UTC text 'yyyy-MM-dd HH:mm:ss.S'.

    Matches the classic JDBC timestamp rendering: the fraction keeps its
    significant digits with at least one ('.0' on whole seconds), and a year
    beyond 9999 is written in full without a sign.  Built from integer parts
    with plain concatenation, so the session time zone plays no part and no
    per-row format parsing is needed.
    """
    ms = col_of(ms)
    day_start = floor_to(ms, DAY_MS)
    date_text = F.date_from_unix_date((day_start / F.lit(DAY_MS)).cast("int")).cast("string")
    date_text = F.when(date_text.startswith("+"), F.substring(date_text, 2, 64)).otherwise(date_text)
    in_day = ms - day_start
    hh = (in_day / F.lit(HOUR_MS)).cast("int")
    mi = (F.pmod(in_day, F.lit(HOUR_MS)) / F.lit(MINUTE_MS)).cast("int")
    ss = (F.pmod(in_day, F.lit(MINUTE_MS)) / F.lit(SECOND_MS)).cast("int")
    frac = F.pmod(in_day, F.lit(SECOND_MS)).cast("int")
    frac_text = F.when(frac == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(date_text, F.lit(" "), _two(hh), F.lit(":"), _two(mi), F.lit(":"), _two(ss),
                    F.lit("."), frac_text)
