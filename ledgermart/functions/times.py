"""UTC date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Regex components of the timestamp format used in the exports.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_CLOCK = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE = r"(?: UTC|Z|[+-]\d\d:\d\d)"


def parse_time(text: Column) -> Column:
    """Parse an exported timestamp, assuming UTC if it has no zone. Invalid input returns null."""
    text_with_zone = (
        F.when(text.rlike(rf"^{_DATE}{_CLOCK}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}{_CLOCK}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")


def epoch_date(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_month(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to the first day of the UTC month."""
    return F.trunc(epoch_date(seconds), "month")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(F.unix_seconds(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return epoch_month(F.unix_seconds(timestamp))


def in_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return a timestamp literal for `dt`, defaulting to the time of this call."""
    return F.lit(in_utc(dt or datetime.now(UTC)))


def epoch_seconds(dt: datetime) -> int:
    """Convert `dt` to whole seconds since the Unix epoch."""
    return int(in_utc(dt).timestamp())


def days_before(as_of: datetime, date_col: Column | str) -> Column:
    """Count the days from `date_col` to the UTC date of `as_of`; negative for later dates."""
    return F.datediff(F.lit(in_utc(as_of).date()), date_col)
