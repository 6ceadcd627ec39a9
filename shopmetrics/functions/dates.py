"""Date and time expressions.

Elapsed days are *floored* on the exact time difference: an order delivered 12 hours before
its estimate is -1 day early, one delivered 3 hours late is 0 days late. ``datediff`` counts
calendar-date changes and ``timestamp_diff(DAY)`` truncates toward zero, so neither fits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# English day names, Monday first (index = weekday number with Monday = 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Day names for a day-of-week code that starts at Sunday = 0 (grocery order_dow).
SUNDAY_FIRST_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """floor((end - start) in microseconds / one day), as int; null if either side is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def month_key(ts) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_key(ts) -> Column:
    """'YYYY-MM-DD' of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def weekday_index(ts) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(_col(ts))


def weekday_name(ts) -> Column:
    """English day name (Monday ... Sunday)."""
    return F.date_format(_col(ts), "EEEE")


def name_of_index(index, names: list[str]) -> Column:
    """Look a small integer code up in a fixed list of names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), _col(index) + 1)
