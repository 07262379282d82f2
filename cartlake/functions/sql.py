"""DuckDB SQL equivalents of the column expressions, for the reference queries that tests compare each job against."""


def parse_timestamp(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}(-\d\d)?') THEN try_cast(left({trimmed} || '-01-01', 10) AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '{date_pattern}({time_pattern}(:[0-5]\d(\.\d+)?)?)?') THEN try_cast({trimmed} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '{date_pattern}{time_pattern}:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast({trimmed} AS TIMESTAMPTZ)))
    END"""


def truncate_to_month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


def days_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def finite_or_null(amount: str) -> str:
    return f"(CASE WHEN isfinite({amount}) THEN {amount} END)"


def total(amount: str) -> str:
    return f"coalesce(sum({finite_or_null(amount)}), 0)"


def to_cents(amount: str) -> str:
    return f"coalesce(round({finite_or_null(amount)} * 100)::BIGINT, 0)"


def haversine_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two relations with latitude and longitude columns."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
            * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)
    )))"""
