"""Clock, date and time-zone expressions.

Local clock times are built as *wall-clock seconds*: the local date and time counted as if it
were UTC. ``to_utc_timestamp`` then reads those seconds as a time in a named zone. Both steps
are independent of the session time zone, so results do not change with the cluster's
settings. A local time skipped by a clock change moves forward by the gap, and a repeated one
takes the earlier instant (``java.time`` rules).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_text(text: Column | str) -> Column:
    """Date from the first 10 characters (``yyyy-MM-dd``) of a text; NULL when unreadable."""
    day = F.substring(_col(text), 1, 10)  # casting is many times faster than parsing by a pattern, but reads "2021-1" too
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def to_day(col: Column | str | None = None, *, year=None, month=None, day=None, shift: int = 0) -> Column:
    """Date from text, a timestamp, or year, month and day parts; ``shift`` adds days."""
    if col is None:
        d = F.make_date(_col(year), _col(month), _col(day))
    else:
        d = F.to_date(_col(col))
    return F.date_add(d, shift) if shift else d


def clock_hour(hhmm: Column | str) -> Column:
    """Hour of an unpadded ``hhmm`` clock (``5`` is 00:05, ``2400`` is hour 24)."""
    return F.floor(_col(hhmm) / 100).cast("int")


def clock_minute(hhmm: Column | str) -> Column:
    return (_col(hhmm) % 100).cast("int")


def wall_seconds(day: Column, hours: Column | int = 0, minutes: Column | int = 0, days: Column | int = 0) -> Column:
    """Local date and time as wall-clock seconds (the local time counted as if it were UTC)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    d = days if isinstance(days, Column) else F.lit(days)
    return (
        (F.unix_date(day).cast("long") + d.cast("long")) * SECONDS_PER_DAY
        + h.cast("long") * 3600
        + m.cast("long") * 60
    )


def local_ntz(seconds: Column) -> Column:
    """Wall-clock seconds as a ``timestamp_ntz`` (a local time without zone)."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def local_to_utc(seconds: Column, zone: Column | str) -> Column:
    """UTC instant of wall-clock seconds in the named zone; a NULL zone gives NULL."""
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), _col(zone))


def clock_to_timestamp(day: Column, hhmm: Column | str, zone: Column | str | None = None, grain: str = "hour") -> Column:
    """Local date plus ``hhmm`` clock, minutes dropped for ``grain="hour"``; ``2400`` rolls to the
    next day. Returns UTC when a zone is given, else a ``timestamp_ntz``."""
    minutes = clock_minute(hhmm) if grain == "minute" else 0
    secs = wall_seconds(day, clock_hour(hhmm), minutes)
    return local_to_utc(secs, zone) if zone is not None else local_ntz(secs)


def valid_zone(zone: Column | str) -> Column:
    """True when the text names a time zone the JVM can use (region id or offset)."""
    z = _col(zone)
    probe = F.try_to_timestamp(F.concat(F.lit("2000-01-01 00:00:00 "), z), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    return F.coalesce(probe.isNotNull(), F.lit(False))


def next_hour_bucket(ts: Column | str) -> Column:
    """Floor to the hour plus one hour: 10:00:00 and 10:59:00 both give 11:00."""
    return F.date_trunc("hour", _col(ts)) + F.expr("INTERVAL 1 HOUR")


def decision_cutoff(ts: Column | str, hours: int = 2) -> Column:
    """The instant a prediction is made: ``hours`` before the scheduled departure (UTC)."""
    return shift_seconds(ts, -3600 * hours)


def shift_seconds(ts: Column | str, seconds: int | Column) -> Column:
    """The instant ``seconds`` later (negative: earlier), exact in UTC."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_seconds(F.unix_seconds(_col(ts)) + s)


def minutes_between(a: Column | str, b: Column | str) -> Column:
    """Whole minutes from ``a`` to ``b`` (epoch-second difference divided by 60)."""
    return ((F.unix_seconds(_col(b)) - F.unix_seconds(_col(a))) / 60).cast("long")


def pair_key(a: Column | str, b: Column | str, sep: str = "_") -> Column:
    """Route key ``a<sep>b``; NULL when either side is NULL."""
    return F.concat(_col(a), F.lit(sep), _col(b))
