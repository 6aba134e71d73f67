"""Time expressions that give the same answer whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def utc_text(ts, fmt: str = MINUTE_FORMAT) -> Column:
    """Format an instant in UTC, e.g. ``2024-01-01T10:00`` for the default pattern."""
    return F.date_format(utc_wall(ts), fmt)


def parse_utc(text, fmt: str) -> Column:
    """Parse zone-less text written in UTC with an exact pattern; mismatches give NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


# Exact shapes of the two accepted feed time formats.
MINUTE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
SECOND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_feed_time(text) -> Column:
    """Feed record time: exactly ``yyyy-MM-ddTHH:mm`` or ``yyyy-MM-dd HH:mm:ss``, in UTC; else NULL."""
    t = _col(text)
    return (F.when(t.rlike(MINUTE_SHAPE), parse_utc(t, MINUTE_FORMAT))
            .when(t.rlike(SECOND_SHAPE), parse_utc(t, SECOND_FORMAT)))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("bigint")
