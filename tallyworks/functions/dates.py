"""Calendar attributes and UTC arithmetic."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    extract,
    format_string,
    lit,
    month,
    pmod,
    quarter,
    regexp_replace,
    replace,
    rpad,
    sequence,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATETIME_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"

# The first second of year 1 and the last second of year 9999, in UTC.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day`` as a naive datetime."""
    return datetime.combine(day, time.min)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, the type used for all audit timestamps."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def is_in_dates(day: Column, dates: Iterable[date]) -> Column:
    """Check whether ``day`` is in ``dates``, cast from strings because PySpark has no literals before year 1000."""
    return day.isin([lit(value.isoformat()).cast("date") for value in dates])


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    micros = unix_micros(instant)
    width = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour."""
    return timestamp_seconds(time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return signed integer microseconds from ``start`` to ``end``; unlike fractional seconds, these sum exactly."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_instant(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC, with microseconds and offset."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(datetime(1970, 1, 1))
    )
    return concat(
        replace(substring(utc_timestamp.cast("string"), 1, 19), lit(" "), lit("T")),
        format_string(
            ".%06d+00:00", pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
        ),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 datetime, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept a date-only string, and would parse ``12:00`` as noon today. An offset
    can push a sentinel date such as 9999-12-31 out of the supported range, which also returns null.
    """
    with_seconds = regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    with_offset = regexp_replace(
        with_seconds, rf"^(.{{16}}{_SECONDS_PATTERN})\z", "$1Z"
    )
    instant = (
        when(
            text.rlike(
                rf"^{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(
                rf"^{_DATETIME_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?{_UTC_OFFSET_PATTERN}?\z"
            ),
            with_offset,
        )
        .try_cast("timestamp")
    )
    return when(unix_seconds(instant).between(*_EPOCH_SECONDS_RANGE), instant)


def weekday_from_sunday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the time dimension columns, using the calendar year, ISO week number and Sunday-to-Saturday weeks."""
    week_start = date_sub(day, weekday_from_sunday(day))
    return {
        "ano": year(day).cast("smallint"),
        "trimestre": quarter(day).cast("smallint"),
        "mes": month(day).cast("smallint"),
        "mes_nome": rpad(date_format(day, "MMMM"), 9, " "),
        "semana_numero": weekofyear(day).cast("smallint"),
        "dia_inicio_semana": week_start,
        "dia_fim_semana": date_add(week_start, 6),
    }


def iso_year_week(day: Column | str) -> dict[str, Column]:
    """Return the ISO week-year and week number columns used in the ledger."""
    return {"ano": extract(lit("YEAROFWEEK"), day), "semana_numero": weekofyear(day)}


def seasonal_features(day: Column | str) -> dict[str, Column]:
    """Return the demand model's calendar features: weekday, month, quarter and year."""
    return {
        "dia_semana": weekday_from_sunday(day),
        "mes": month(day),
        "trimestre": quarter(day),
        "ano": year(day),
    }


def weeks_after(day: Column, through: Column) -> Column:
    """Return the dates 7, 14, ... days after ``day`` up to and including ``through``, or null if there are none."""
    first_date = date_add(day, 7)
    return when(
        first_date <= through, sequence(first_date, through, expr("INTERVAL 7 DAYS"))
    )
