"""Date and timestamp expressions.

Every timestamp is a ``timestamp_ntz`` in UTC, so no result depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, lit, timestamp_add, trunc

from cartlake.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_YEAR = r"^\s*(?!0000)\d{4}"
_TIMESTAMP_WITHOUT_TZ = _YEAR + r"(-\d\d(-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?)?)?\s*\z"
_TIMESTAMP_WITH_TZ = (
    _YEAR + r"-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\s*\z"
)


def utc_literal(text: str) -> Column:
    """Create a UTC timestamp literal, such as ``utc_literal("2024-10-01")``."""
    return lit(text).cast("timestamp_ntz")


def parse_time(column: str) -> Column:
    """Parse a column of ISO 8601 strings, returning null for invalid values instead of failing.

    A bare year, month or date resolves to midnight on its first day, and offsets are converted to UTC. The format is
    validated before casting because the cast alone would also accept strings such as ``202301`` as a year. A regex
    costs several times as much as the cast, so a fast path detects the two common formats by their length.
    """
    is_common_format = f"octet_length({column}) IN (10, 19) AND substr({column}, 5, 1) = '-' AND {column} >= '0001'"
    return expr(f"""CASE
            WHEN {is_common_format} OR {column} RLIKE r'{_TIMESTAMP_WITHOUT_TZ}' THEN try_cast({column} AS timestamp_ntz)
            WHEN {column} RLIKE r'{_TIMESTAMP_WITH_TZ}'
            THEN timestampadd(MICROSECOND, unix_micros(try_cast({column} AS timestamp)), TIMESTAMP_NTZ '1970-01-01')
        END""")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate to the start of the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), truncate_to_day(timestamp).cast("timestamp_ntz")
    )


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the timestamp's fixed-width bucket index. Timestamps in one bucket are less than ``seconds`` apart."""
    return floor(seconds_between(utc_literal("1970-01-01"), timestamp) / seconds).cast(
        "long"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
