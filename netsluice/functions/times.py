"""Date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO 8601 formats accepted from producers, limited to the years 1900 to 2299.
_FLOW_TIME_PATTERN = r"""(?x)\A (?:19|2[0-2])\d\d (?:
      -\d\d-\d\d (?: [T\x20]\d\d:\d\d (?::\d\d(?:\.\d+)?)? (?:Z|[+-]\d\d:\d\d)? )?
    | \d{4}T\d{6}Z?
) \z"""


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert `dt` to UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def time_cutoff(now: datetime | None, lookback: timedelta) -> datetime:
    """Return the start of the lookback window, with `now` truncated to whole seconds."""
    return as_utc(now).replace(microsecond=0) - lookback


def day_start(dt: datetime | None = None) -> datetime:
    """Truncate `dt` to midnight UTC."""
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def day_number(dt: datetime) -> int:
    """Return the `day_key` value for a Python datetime."""
    return int(as_utc(dt).strftime("%Y%m%d"))


def floor_time(ts: Column | str, width: timedelta) -> Column:
    """Floor `ts` to the start of its bucket of the given width, aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def shift_time(ts: Column | str, duration: timedelta) -> Column:
    """Shift `ts` by an exact duration. Adding an interval would be subject to DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def bucket_number(ts: Column | str, width: timedelta) -> Column:
    """Return the bucket index of `ts`, counted from the Unix epoch. `width` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(ts) / (width // SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def minute_bucket(ts: Column | str) -> Column:
    """Truncate `ts` to the minute."""
    return floor_time(ts, MINUTE)


def hour_bucket(ts: Column | str) -> Column:
    """Truncate `ts` to the hour."""
    return floor_time(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(bucket_number(ts, DAY).cast("int"))


def day_key(ts: Column | str) -> Column:
    """Return the UTC date of `ts` as a yyyyMMdd integer, the partition key of stored tables."""
    date = utc_date(ts)
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def parse_flow_ts(text: Column) -> Column:
    """Parse a record's timestamp and truncate it to milliseconds; return null if it is invalid.

    Spark's cast accepts special values such as `now` and rejects some ISO 8601 formats, so the string is
    validated with a regex and normalized to include seconds and a time zone. The cast then rejects
    invalid calendar values.
    """
    from_compact = F.regexp_replace(
        text, r"(....)(..)(..)T(..)(..)(..)Z?", "$1-$2-$3T$4:$5:$6Z"
    )
    has_seconds = F.substring(text, 17, 1) == ":"
    with_seconds = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    has_timezone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    normalized = (
        F.when(text.endswith("Z") & has_seconds, text)
        .when(
            F.octet_length(text) == len("YYYY-MM-DD"),
            F.concat(text, F.lit("T00:00:00Z")),
        )
        .when(F.substring(text, 5, 1) != "-", from_compact)
        .otherwise(F.concat(with_seconds, F.when(has_timezone, "").otherwise("Z")))
    )
    parsed = F.when(
        text.rlike(_FLOW_TIME_PATTERN), normalized.try_cast("timestamp_ltz")
    )
    return F.timestamp_millis(F.unix_millis(parsed))


def format_flow_ts(ts: Column | str, fraction: bool = True) -> Column:
    """Format `ts` as an ISO 8601 UTC string ending in `Z`, with six fractional digits if `fraction` is true."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    text = F.overlay(utc_ntz.cast("string"), F.lit("T"), 11)
    whole_seconds = F.substring(text, 1, 19)
    if not fraction:
        return F.concat(whole_seconds, F.lit("Z"))
    return F.concat(
        whole_seconds, F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"), F.lit("Z")
    )
