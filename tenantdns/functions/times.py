"""Event times: TAI64N labels in, UTC text out, independent of the session zone.

Spark renders TIMESTAMP values in the session time zone. Output text here is
built from the value's microseconds since the epoch instead, so the same data
prints the same lines whatever zone the session runs in.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_SECOND = 1_000_000

# Eight hex digits below 2**31, or one to seven hex digits (a short label).
_TAI64N_SECONDS = r"^([0-7][0-9a-fA-F]{7}|[0-9a-fA-F]{1,7})\z"


def epoch_micros(ts: Column, dtype=None) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z; a TIMESTAMP_NTZ is read as UTC."""
    if isinstance(dtype, TimestampNTZType):
        day = F.unix_date(F.to_date(ts)).cast("bigint")
        seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
        frac = F.floor(F.extract(F.lit("SECOND"), ts) * _US_PER_SECOND).cast("bigint")
        return day * _US_PER_DAY + seconds.cast("bigint") * _US_PER_SECOND + frac
    return F.unix_micros(ts)


def event_time_text(ts: Column, dtype=None, clock: str = "12h") -> Column:
    """Render an event time in UTC as ``y-MM-dd'T'hh:mm:ss``.

    ``clock="12h"`` (the default) prints the hour on a 12-hour clock with no AM/PM
    marker, so 00:21 and 12:21 both print ``12:21``; this keeps lines identical to
    the established output format. ``clock="24h"`` prints 00 to 23. Fractions
    of a second are truncated; the year is not padded.
    """
    if clock not in ("12h", "24h"):
        raise ValueError("clock must be '12h' or '24h'")
    us = epoch_micros(ts, dtype)
    day = F.floor(us / _US_PER_DAY).cast("bigint")
    second_of_day = F.floor((us - day * _US_PER_DAY) / _US_PER_SECOND).cast("int")
    hour = F.floor(second_of_day / 3600).cast("int")
    if clock == "12h":
        hour = (hour + 11) % 12 + 1
    minute = F.floor(second_of_day / 60).cast("int") % 60
    second = second_of_day % 60
    date = F.date_from_unix_date(day.cast("int"))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    text = F.concat(
        F.year(date).cast("string"), F.lit("-"), two(F.month(date)), F.lit("-"), two(F.dayofmonth(date)),
        F.lit("T"), two(hour), F.lit(":"), two(minute), F.lit(":"), two(second),
    )
    return F.when(ts.isNotNull(), text)


def hour_start(ts: Column, dtype=None) -> Column:
    """The event time truncated to its UTC hour, as a TIMESTAMP."""
    us = epoch_micros(ts, dtype)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def decode_tai64n(label: Column) -> Column:
    """Event time of a TAI64N label, read the way the output format defines it.

    Only characters 10 to 17 (1-based) are read, as hex Unix seconds; the prefix is
    not checked and nanoseconds and leap offsets are ignored. A label with fewer
    characters parses the digits it has. Non-hex text or values of 2**31 seconds
    and more (from January 2038) give NULL.
    """
    digits = F.substring(label, 10, 8)
    seconds = F.conv(digits, 16, 10).cast("bigint")
    return F.when(digits.rlike(_TAI64N_SECONDS), F.timestamp_seconds(seconds))


def tai64n_label(ts: Column, dtype=None) -> Column:
    """A TAI64N label for an event time: ``@40000000``, 8 hex seconds, zero nanoseconds."""
    seconds = F.floor(epoch_micros(ts, dtype) / _US_PER_SECOND).cast("bigint")
    return F.concat(F.lit("@40000000"), F.lpad(F.lower(F.hex(seconds)), 8, "0"), F.lit("00000000"))
