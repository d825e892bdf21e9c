"""UTC date and time arithmetic.

These functions use epoch offsets, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000

_UTC_OFFSET = "+00:00"
_DIGITS = "0123456789"
_ISO_BASIC_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_ISO_BASIC_SECONDS_PATTERN = r"(?<=T\d\d:\d\d)(?=\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_MISSING_SECONDS_PATTERN = r"\A.{16}(?!:)"
_MISSING_OFFSET_PATTERN = r"\A.{19}[.\d]*\z"


def to_seconds(duration: timedelta) -> int:
    """Convert a duration to seconds, requiring a positive whole number."""
    seconds, remainder = divmod(duration, SECOND)
    if seconds < 1 or remainder:
        raise ValueError(f"Expected a positive number of whole seconds, got {duration}")
    return seconds


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / to_seconds(bucket_size))


def slot_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the time bucket at `bucket_index`."""
    return F.timestamp_seconds(bucket_index.cast("long") * to_seconds(bucket_size))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned time bucket."""
    return slot_start(time_bucket_index(timestamp, bucket_size), bucket_size)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `timestamp` as elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds; negative if `end` precedes `start`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, including the fractional part; negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24))


def day_start(timestamp: datetime) -> datetime:
    """Truncate a timestamp to midnight UTC."""
    return timestamp.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)


def week_start(timestamp: datetime) -> datetime:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    midnight = day_start(timestamp)
    return midnight - midnight.weekday() * DAY


def format_minute_of_day(minute_of_day: Column) -> Column:
    """Format a minute of the day as 24-hour `HH:MM`."""
    parts = (F.floor(minute_of_day / 60), minute_of_day % 60)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    The producers' canonical format is cast directly. Only other formats take the slower regex
    path, which also rejects values a plain cast would accept, such as a year or time on its own.
    """
    without_offset = F.left(text, F.length(text) - len(_UTC_OFFSET))
    whole_seconds = F.substring(without_offset, 1, len("YYYY-MM-DDThh:mm:ss"))
    fraction = F.substr(without_offset, F.lit(len("YYYY-MM-DDThh:mm:ss") + 1))
    is_canonical = (
        text.endswith(_UTC_OFFSET)
        & (F.instr(text, "-") == len("YYYY-"))
        & (F.instr(text, "T") == len("YYYY-MM-DDT"))
        & (
            F.substring(
                F.rtrim(whole_seconds, F.lit(_DIGITS)), len("YYYY-MM-DDThh:mm:"), 3
            )
            == ":"
        )
        & F.rtrim(fraction, F.lit(_DIGITS)).isin("", ".")
    )
    # Resolving the offset dominates the cost of the cast, so omit it in a UTC session.
    fast_path = F.when(
        F.current_timezone().isin("UTC", "Etc/UTC"), without_offset
    ).otherwise(text)
    extended = F.regexp_replace(
        F.translate(text, ",", "."), _ISO_BASIC_PATTERN, "$1-$2-$3T$4:$5"
    )
    validated = F.regexp_extract(
        F.regexp_replace(extended, _ISO_BASIC_SECONDS_PATTERN, ":"),
        _ISO_TIMESTAMP_PATTERN,
        0,
    )
    with_seconds = F.regexp_replace(validated, _MISSING_SECONDS_PATTERN, "$0:00")
    with_offset = F.regexp_replace(with_seconds, _MISSING_OFFSET_PATTERN, "$0Z")
    return F.when(is_canonical, fast_path).otherwise(with_offset).try_cast("timestamp")
