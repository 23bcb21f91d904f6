"""Time helpers. Times are absolute; literals carry their zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_ts(text: Column | str) -> Column:
    """ISO 8601 text with Z or a numeric offset as a timestamp; NULL when unparsable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal; text must be ISO 8601 with its zone, such as '2026-06-29T00:00:00Z'."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


def rfc3339(ts: Column | str) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SSZ' in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_millis(ts: Column | str) -> Column:
    """Whole milliseconds since the Unix epoch, rounded down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / 1000).cast("bigint")


def ns_text_to_ts(ns: Column | str) -> Column:
    """Nanoseconds since the epoch, given as text, as a timestamp truncated to microseconds."""
    c = F.col(ns) if isinstance(ns, str) else ns
    micros = F.floor(c.try_cast("decimal(38,0)") / 1000).cast("bigint")
    return F.timestamp_micros(micros)
