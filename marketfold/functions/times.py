"""Time expressions.

Timestamps are instants (``TimestampType``) and the session renders in UTC.
The storage day is the local calendar date in ``LOCAL_TZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the storage day and of stored wall-clock text (UTC+8, no daylight saving).
LOCAL_TZ = "+08:00"

# Bar interval names and their lengths in seconds.
INTERVAL_SECONDS = {"1m": 60, "15m": 900, "1h": 3600, "1d": 86400}

MICROS = 1_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_seconds(interval) -> Column:
    """Length in seconds of a bar interval name column (null when unknown)."""
    pairs = []
    for name, secs in INTERVAL_SECONDS.items():
        pairs += [F.lit(name), F.lit(secs)]
    return F.element_at(F.create_map(*pairs), col_(interval))


def plus_micros(ts, micros) -> Column:
    """``ts`` shifted by a number of microseconds (a column or a number)."""
    m = micros if isinstance(micros, Column) else F.lit(int(micros))
    return F.timestamp_micros(F.unix_micros(col_(ts)) + m)


def plus_seconds(ts, seconds) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    return plus_micros(ts, s.cast("bigint") * MICROS)


def floor_to(ts, seconds) -> Column:
    """Start of the UTC-aligned period of ``seconds`` that holds ``ts``."""
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    step = s.cast("bigint") * MICROS
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, step))


def cut_to_millis(ts) -> Column:
    """Drop sub-millisecond digits (floor toward the past)."""
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(1000)))


def cut_to_seconds(ts) -> Column:
    us = F.unix_micros(col_(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS)))


def local_wall(ts, tz: str = LOCAL_TZ) -> Column:
    """The local wall-clock reading of an instant, as a UTC-rendered timestamp."""
    return F.from_utc_timestamp(col_(ts), tz)


def local_date(ts, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of an instant: the storage day."""
    return F.to_date(local_wall(ts, tz))


def local_text(ts, fmt: str, tz: str = LOCAL_TZ) -> Column:
    """Local wall-clock text; fractions are truncated, never rounded."""
    return F.date_format(local_wall(ts, tz), fmt)


def local_day_start(d, tz: str = LOCAL_TZ) -> Column:
    """Instant at which local date ``d`` begins."""
    return F.to_utc_timestamp(col_(d).cast("timestamp"), tz)


WALL_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def parse_local_text(text, tz: str = LOCAL_TZ) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six
    digits as local wall time; anything else gives null."""
    wall = F.try_to_timestamp(F.trim(col_(text)), F.lit(WALL_TEXT_FORMAT))
    return F.to_utc_timestamp(wall, tz)


# Epoch milliseconds of 0001-01-01 and of the end of 9999-12-31 (UTC): the
# range a timestamp column can carry; values beyond it read as null.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def epoch_millis(ms) -> Column:
    """Instant of an epoch-millisecond number; null when missing or outside
    the timestamp range (junk numbers never fail the job)."""
    v = col_(ms).cast("bigint")
    return F.when(v.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(v))


def epoch_any_unit(num) -> Column:
    """Epoch number whose unit is decided per value: above 1e15 microseconds,
    above 1e12 milliseconds, otherwise seconds. Values outside [0, 1e16) give
    null. The result is cut to whole milliseconds."""
    n = col_(num)
    us = (
        F.when(n > F.lit(1e15), n)
        .when(n > F.lit(1e12), n * 1000)
        .otherwise(n * MICROS)
    )
    ok = (n >= 0) & (n < F.lit(10**16))
    return F.when(ok, cut_to_millis(F.timestamp_micros(F.floor(us).cast("bigint"))))


def epoch_ms_or_us(num) -> Column:
    """Archive time: above 1e15 is microseconds, otherwise milliseconds; cut
    to whole milliseconds; null outside the timestamp range."""
    n = col_(num)
    us = F.when(n > F.lit(1e15), n).otherwise(n * 1000)
    ok = us.between(MIN_EPOCH_MS * 1000, MAX_EPOCH_MS * 1000)
    return F.when(ok, cut_to_millis(F.timestamp_micros(F.floor(us).cast("bigint"))))
