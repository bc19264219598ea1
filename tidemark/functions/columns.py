"""Scalar column helpers: integer checks, epoch conversions, JSON records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer as text: optional sign, then digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def is_long_text(text: Column) -> Column:
    """True when ``text`` is a base-10 integer that fits in 64 bits.

    ``''``, ``'abc'``, ``'12e3'``, ``'1.0'`` and values with surrounding spaces
    are rejected; null gives false.
    """
    return F.coalesce(text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))


def long_from_text(text: Column) -> Column:
    """``text`` as BIGINT when it is a base-10 integer, else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def decimal_text(scale: int) -> str:
    """A pattern for plain decimal numbers that ``scale`` digits after the point hold exactly."""
    return rf"^[+-]?[0-9]+(\.[0-9]{{1,{scale}}}0*)?\z" if scale else r"^[+-]?[0-9]+(\.0+)?\z"


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP; null stays null."""
    return F.timestamp_millis(ms)


def processing_time() -> Column:
    """The time the rows are processed (one value per query or micro-batch)."""
    return F.current_timestamp()


def json_record(*fields: Column | str) -> Column:
    """A JSON object of the given columns with null fields written out."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of ``size_ms`` (from the epoch)."""
    return ms - F.pmod(ms, F.lit(size_ms))


def utc_hour_of_ms(ms: Column) -> Column:
    """The UTC hour of epoch milliseconds, as a TIMESTAMP, whatever the session zone."""
    return F.timestamp_millis(floor_ms(ms, MS_PER_HOUR))


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC date of a TIMESTAMP, whatever the session zone."""
    return utc_date_of_ms(F.unix_millis(ts))


def epoch_ms(value) -> int:
    """A ``datetime`` (naive means UTC) or ``date`` as epoch milliseconds."""
    import calendar
    import datetime as dt
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return calendar.timegm(value.timetuple()) * 1000 + value.microsecond // 1000
    return calendar.timegm(value.timetuple()) * 1000
