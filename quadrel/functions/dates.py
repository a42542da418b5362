"""Strict date parsing. Results have no time zone, and malformed input becomes null."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quadrel.functions.sql_text import literal, quoted

_ISO_DATE_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
_DMY_DATE_PATTERN = literal(r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z")


def moment(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply a local time zone conversion."""
    return expr(literal(timestamp))


def parse_iso_date(column: str) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format to a midnight timestamp."""
    text = quoted(column)
    return _to_midnight_timestamp(
        f"CASE WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN {text} END"
    )


def parse_dmy_date(column: str) -> Column:
    """Parse a valid ``d/M/yy`` date to a midnight timestamp. As in POSIX, years 69 to 99 map to the 1900s."""
    text = quoted(column)
    century = f"if(right({text}, 2) >= '69', '19', '20')"
    reordered = f"regexp_replace({text}, {_DMY_DATE_PATTERN}, '$3-$2-$1')"
    return _to_midnight_timestamp(
        f"CASE WHEN {text} RLIKE {_DMY_DATE_PATTERN} THEN {century} || {reordered} END"
    )


def month_bucket(column: str) -> Column:
    """Truncate to the first day of the month, as a date."""
    return expr(f"trunc(date({quoted(column)}), 'month')")


def week_bucket(column: str) -> Column:
    """Truncate to the first day of the week (Monday), as a date."""
    return expr(f"trunc(date({quoted(column)}), 'week')")


def _to_midnight_timestamp(iso_date_sql: str) -> Column:
    return expr(f"CAST(try_cast({iso_date_sql} AS date) AS timestamp_ntz)")
