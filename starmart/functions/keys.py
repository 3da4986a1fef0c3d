"""Surrogate keys, date keys and time arithmetic that never depend on the session.

Keys hash text, so the text of a date or timestamp must be the same in any
session time zone.  These helpers therefore work from ``unix_micros`` (an
absolute count) rather than from ``date_format``, which renders in the session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a surrogate key (the convention of the
# dbt_utils generate_surrogate_key macro, kept so keys match published marts).
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case MD5 hex of the values as text joined by '-', NULL as a marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _floor_div(a: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = _floor_div(F.unix_micros(_col(ts)), _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date_key(ts: Column | str) -> Column:
    return date_key(utc_date(ts))


def utc_text(ts: Column | str) -> Column:
    """An instant as 'YYYY-MM-DD HH:MM:SS[.ffffff]+00' in UTC.

    This is how PostgreSQL prints a ``timestamptz`` in UTC: the fraction is
    shown only when non-zero and without trailing zeros.
    """
    micros = F.unix_micros(_col(ts))
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = _floor_div(in_day, 1_000_000)
    fraction = F.pmod(in_day, F.lit(1_000_000))
    fraction_text = F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", "")
    clock = F.format_string(
        "%02d:%02d:%02d",
        _floor_div(seconds, 3600).cast("int"),
        F.pmod(_floor_div(seconds, 60), F.lit(60)).cast("int"),
        F.pmod(seconds, F.lit(60)).cast("int"),
    )
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        clock,
        F.when(fraction > 0, F.concat(F.lit("."), fraction_text)).otherwise(F.lit("")),
        F.lit("+00"),
    )


def scd_id(key: Column | str, updated_at: Column | str) -> Column:
    """Version id of a history row: MD5 of key, '|', and the UTC update time.

    A NULL part is written as the empty string.
    """
    return F.md5(
        F.concat(
            F.coalesce(_col(key).cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(utc_text(updated_at), F.lit("")),
        )
    )


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole elapsed days between two instants, truncated toward zero.

    23:00 to 01:00 the next day is 0 days, unlike a calendar-day difference.
    """
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    days = _floor_div(F.abs(micros), _MICROS_PER_DAY)
    return F.when(micros >= 0, days).otherwise(-days).cast("int")


def elapsed_hours(later: Column | str, earlier: Column | str) -> Column:
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))
