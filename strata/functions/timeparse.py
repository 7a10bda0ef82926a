"""Reading times sent as text.

Only ISO-8601 ``yyyy-MM-ddTHH:mm:ss`` with an optional decimal fraction and a
zone ``Z`` or ``+HH:MM``/``-HH:MM`` counts as a time; any other shape (a space
for ``T``, day-first dates, epoch numbers, ``n/a``) gives null, as do impossible
dates.  Results are absolute instants, shown in UTC by the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_ZONED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Start of the x axis of fitted trends.
TREND_EPOCH = "2025-03-01T00:00:00Z"


def is_iso_zoned(ts: Column) -> Column:
    """True when the text has the accepted ISO-8601 shape."""
    return ts.rlike(ISO_ZONED_PATTERN)


def parse_reading_time(ts: Column) -> Column:
    """The reading time as a timestamp, or null for any other shape."""
    return F.when(is_iso_zoned(ts), ts.try_cast("timestamp"))


def text_shape(ts: Column) -> Column:
    """The text with every ASCII digit replaced by 9, to group odd formats."""
    return F.translate(ts, "0123456789", "9999999999")


def epoch_seconds(t: Column) -> Column:
    """Seconds since the Unix epoch, with microseconds, as a double."""
    return F.unix_micros(t).cast("double") / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def days_since_trend_epoch(t: Column) -> Column:
    """Days since 2025-03-01T00:00:00Z, as a double."""
    return seconds_between(t, F.lit(TREND_EPOCH).cast("timestamp")) / F.lit(86400.0)
