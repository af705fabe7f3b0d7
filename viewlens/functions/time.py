"""Zone-free arithmetic on ``TIMESTAMP_NTZ`` wall-clock times.

Log and event times carry no zone. Spark's ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone, which
shifts times that fall in a daylight-saving gap, so these helpers use only
field extraction and NTZ subtraction, whose results do not depend on the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour, as ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    day = F.to_date(ts)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dow + 5) % 7.
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    # The interval itself is converted: adding it to an instant would pass through the session zone.
    return ((end - start).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")
