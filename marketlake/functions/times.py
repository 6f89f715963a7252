"""Date and time expressions. They use epoch offsets, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import null_if_empty

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Range of the years 1 to 9999 in epoch seconds. The upper bound is exclusive.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_UTC_PATTERN = _ISO_DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?Z\z"
# Capture groups: hour, minute, second, fraction, offset sign, offset hours, offset minutes.
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN
    + r"(?:[T ]([01]\d|2[0-3])(?::?([0-5]\d)(?::?([0-5]\d)(?:[.,](\d+))?)?)?"
    + r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?)?\z"
)


def instant(timestamp: datetime | None) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC, and ``None`` means now."""
    if timestamp is None:
        return F.current_timestamp()
    aware_timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return F.timestamp_micros(
        F.lit((aware_timestamp - _EPOCH) // timedelta(microseconds=1))
    )


def add_hours(timestamp: Column, hours: int) -> Column:
    """Add elapsed hours to ``timestamp``, regardless of daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def from_epoch_hour(hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def partition_start(date_text: Column, hour: Column) -> Column:
    """Return the start timestamp of the lake partition for a ``yyyy-MM-dd`` date and an hour."""
    return from_epoch_hour(
        F.unix_date(date_text.try_cast("date")).cast("long") * 24 + hour
    )


def to_iso_text(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO-8601, such as ``2026-03-01T05:07:00.120000Z``. Omit fractional seconds if zero."""

    def zero_pad(number: Column, width: int = 2) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_HOUR))
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    time_text = F.concat_ws(
        ":",
        zero_pad(utc_hour(timestamp)),
        zero_pad(F.floor(seconds / 60)),
        zero_pad(seconds % 60),
    )
    fraction = F.when(micros > 0, F.concat(F.lit("."), zero_pad(micros, 6))).otherwise(
        ""
    )
    return F.concat(
        utc_date(timestamp).cast("string"), F.lit("T"), time_text, fraction, F.lit("Z")
    )


def from_iso_text(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null if it is invalid.

    Accepts a valid ``yyyy-MM-dd`` date, optionally followed by ``T`` or a space and a time. Times without
    a zone are treated as UTC, and fractional seconds are truncated to microseconds.
    """

    def get_group(index: int) -> Column:
        return F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, index)

    def get_number(index: int) -> Column:
        return F.coalesce(null_if_empty(get_group(index)).cast("long"), F.lit(0))

    # Spark's cast accepts partial dates and falls back to the session time zone, so use it only for complete
    # UTC timestamps. The other formats are rare and are computed from their components.
    days = F.unix_date(F.left(text, F.lit(10)).try_cast("date")).cast("long")
    offset = F.when(get_group(5) == "-", -1).otherwise(1) * (
        get_number(6) * SECONDS_PER_HOUR + get_number(7) * 60
    )
    seconds = (
        days * SECONDS_PER_DAY
        + get_number(1) * SECONDS_PER_HOUR
        + get_number(2) * 60
        + get_number(3)
        - offset
    )
    micros = seconds * MICROS_PER_SECOND + F.rpad(get_group(4), 6, "0").cast("long")
    return F.when(text.rlike(_ISO_UTC_PATTERN), text.try_cast("timestamp_ltz")).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.timestamp_micros(micros)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond.

    Returns null for zero, which means "not set" in market feeds, and for values outside the years 1 to 9999.
    """
    whole_seconds = seconds.cast("long")
    micros = whole_seconds * MICROS_PER_SECOND + F.rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("long")
    is_valid = (
        (seconds != 0) & (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND)
    )
    return F.when(is_valid, F.timestamp_micros(micros))


_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Capture groups: day, month, year, time, offset (empty for GMT).
_RSS_DATE_PATTERN = rf"\A[A-Za-z]{{3}}, (\d\d?) ({'|'.join(_MONTHS)}) (\d{{4}}) (\d\d:\d\d:\d\d) (?:GMT|([+-]\d{{4}}))\z"


def rss_date_to_iso(text: Column) -> Column:
    """An RSS date such as ``Sat, 14 Mar 2026 22:20:00 +0200`` respelled as ISO-8601 text, or null."""
    day, month_name, year, time, offset = (
        F.regexp_extract(text, _RSS_DATE_PATTERN, index) for index in range(1, 6)
    )
    month = F.array_position(F.lit(list(_MONTHS)), month_name).cast("string")
    date = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(
        text.rlike(_RSS_DATE_PATTERN), F.concat(date, F.lit("T"), time, offset)
    )
