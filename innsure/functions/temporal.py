"""Dates and timestamps: day ranges, whole-second cuts and text parsing.

All timestamps are ``timestamp_ntz`` (wall time, no zone), so none of these
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by the parsers below (regular expressions).
EXACT_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
SPACE_WITH_FRACTION = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def wall_time(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal of a wall time (a date means its midnight).

    Built from text, so it does not depend on the session or process time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def before_day(ts: str | Column, day: dt.date | str) -> Column:
    """True when a timestamp falls before the calendar day ``day``."""
    return _c(ts) < wall_time(as_date(day))


def on_days(ts: str | Column, start: dt.date | str, end: dt.date | str) -> Column:
    """True when the calendar date of a timestamp lies in [start, end].

    Written as a half-open timestamp range so the Parquet scan and JDBC
    sources receive it as pushed ``>=``/``<`` filters. NULL stays NULL (false
    in a ``where``).
    """
    c = _c(ts)
    return (c >= wall_time(as_date(start))) & (c < wall_time(as_date(end) + dt.timedelta(days=1)))


def on_day(ts: str | Column, day: dt.date | str) -> Column:
    return on_days(ts, day, day)


def truncate_to_second(ts: str | Column) -> Column:
    """Cut a timestamp to the whole second at or before it; NULL stays NULL."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.second(c))


def parse_exact_seconds(text: str | Column) -> Column:
    """Timestamp of text written exactly as ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    c = _c(text)
    return F.when(c.rlike(EXACT_SECONDS), c.try_cast("timestamp_ntz"))


def parse_wall_time(text: str | Column) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss[.f]`` or ``yyyy-MM-ddTHH:mm:ssZ`` (read as that
    wall time); any other text, including placeholders such as ``None`` or ``NaT``, gives NULL."""
    c = _c(text)
    iso = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    return (F.when(c.rlike(SPACE_WITH_FRACTION), c.try_cast("timestamp_ntz"))
            .when(c.rlike(ISO_UTC), iso.try_cast("timestamp_ntz")))
