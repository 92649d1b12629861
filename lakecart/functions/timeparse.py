"""Parsing of the timestamp texts written by the extractor and the producer.

Only the documented forms are accepted; anything else becomes NULL instead of
being guessed at, so a malformed value can never shift a row to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extractor text: 'yyyy-MM-dd HH:mm:ss[.fraction]+00:00' (Python's str of an
# aware UTC datetime).
EXTRACT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\+00:00$"

# Producer text: ISO 'yyyy-MM-ddTHH:mm:ss[.fraction]' ending in 'Z' or '+00:00'.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_extract_ts(c) -> Column:
    """UTC instant of an extractor timestamp text; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(EXTRACT_TS_PATTERN), c.try_cast("timestamp"))


def parse_event_ts(c) -> Column:
    """UTC instant of a producer timestamp text; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TS_PATTERN), c.try_cast("timestamp"))


def in_day(ts: Column, day) -> Column:
    """Half-open ``[day 00:00, day+1 00:00)`` test on a UTC timestamp."""
    start = F.to_timestamp(F.lit(str(day)))
    return (ts >= start) & (ts < start + F.expr("INTERVAL 1 DAY"))


def ts_text(c) -> Column:
    """Render a timestamp as 'yyyy-MM-dd HH:mm:ss', plus '.ffffff' only when
    the fraction is not zero (the extractor's own text form, without zone)."""
    c = _col(c)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(c) % 1_000_000
    return F.when(c.isNull(), F.lit(None)).when(
        micros == 0, whole).otherwise(F.concat(whole, F.lit("."), F.date_format(c, "SSSSSS")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, microseconds kept, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
