"""Date parsing and arithmetic, independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

ISO_DATE_FORMAT = "yyyy-MM-dd"
DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86400

_HOUR_AND_MINUTE = r"[ T](?:[01]\d|2[0-3]):[0-5]\d"
TRAILING_TIME = rf"{_HOUR_AND_MINUTE}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"

_FORMAT_FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "dd": r"(?<day>\d\d)",
}


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid.

    Surrounding spaces and a trailing time are ignored. A plain cast is too lenient: it parses
    ``'2021'`` as January 1.
    """
    pattern = rf"^ *+(?!0000)\d{{4}}-\d\d-\d\d(?:{TRAILING_TIME})? *+\z"
    return F.when(text.rlike(pattern), text.try_cast("date"))


def parse_date_with_format(text: Column, fmt: str) -> Column:
    """Strictly parse a date in ``fmt``, ignoring surrounding spaces; return null if invalid.

    The format must contain ``yyyy``, ``MM`` and ``dd`` exactly once; other characters match
    literally. The ISO format may be followed by a valid ``HH:mm:ss``, which is dropped.
    """
    if any(fmt.count(field) != 1 for field in _FORMAT_FIELD_PATTERNS):
        raise ValueError(f"A date layout needs yyyy, MM and dd once each: {fmt!r}")
    date_pattern = re.sub(
        "|".join(_FORMAT_FIELD_PATTERNS),
        lambda match: _FORMAT_FIELD_PATTERNS[match[0]],
        re.escape(fmt),
    )
    time_pattern = rf"(?:{_HOUR_AND_MINUTE}:[0-5]\d)?" if fmt == ISO_DATE_FORMAT else ""
    pattern = rf"^ *+{date_pattern}{time_pattern} *+\z"
    iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_date(value: Column, data_type: DataType) -> Column:
    """Convert a column of any type to dates, returning null for invalid values."""
    if isinstance(data_type, TimestampType):
        return to_utc_date(value)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return value.cast("date")
    return parse_date(value.cast("string"))


def days_since(start: Column, as_of: date | None = None) -> Column:
    """Return the number of days from ``start`` to ``as_of`` (default: today)."""
    return F.datediff(F.lit(as_of or date.today()), start)


def years_since(start: Column, as_of: date | None = None) -> Column:
    """Return the number of 365.25-day years from ``start`` to ``as_of``, to two decimals."""
    hundredths = F.rint(days_since(start, as_of) / DAYS_PER_YEAR * 100)
    # Add 0.0 to normalize the -0.0 produced when ``start`` is just after ``as_of``.
    return hundredths / 100 + 0.0
