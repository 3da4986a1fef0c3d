"""Typed readings of the all-text raw columns.

The ERP feed sends every business value as text.  Staging turns text into
types with these column expressions.  Each conversion comes in two forms:

* ``try_*`` returns NULL for text it cannot read, for validation and for
  lenient cursor handling;
* the strict form raises at run time on the first unreadable value, so a bad
  value stops the load instead of silently becoming NULL.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with an explicit offset: date, 'T' or space, time with
# optional seconds and fraction, then 'Z' or +hh[:mm] / -hh[:mm].
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"
)
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"

# Boolean spellings the feed uses, compared after trimming and lower-casing.
TRUE_WORDS = ["t", "true", "y", "yes", "on", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "off", "0"]

MONEY = "decimal(12,2)"
PERCENT = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, or a run-time error when non-NULL text did not convert.

    ``parsed`` stands here once, as every mention would read the text again.
    """
    message = F.concat(F.lit(f"cannot convert to {what}: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))


def try_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset as a UTC instant; NULL when it is not one.

    A time without seconds ('2024-03-01T00:30Z') is read as whole minutes.
    """
    text = _col(c)
    # Character 17 is ':' exactly when seconds are present, so the rewrite
    # runs only for the rare minute-only values.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})([Zz+-])", "$1:00$2")
    )
    return F.when(text.rlike(ISO_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))


def to_instant(c: Column | str) -> Column:
    """Strict :func:`try_instant`: unreadable text fails the query."""
    return _strict(_col(c), try_instant(c), "timestamp")


def try_date(c: Column | str) -> Column:
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_date(c: Column | str) -> Column:
    return _strict(_col(c), try_date(c), "date")


def try_integer(c: Column | str) -> Column:
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def to_integer(c: Column | str) -> Column:
    return _strict(_col(c), try_integer(c), "integer")


def try_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal text rounded half away from zero to ``dtype``'s scale."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast(dtype))


def to_decimal(c: Column | str, dtype: str = MONEY) -> Column:
    return _strict(_col(c), try_decimal(c, dtype), dtype)


def try_money(c: Column | str) -> Column:
    return try_decimal(c, MONEY)


def to_money(c: Column | str) -> Column:
    return to_decimal(c, MONEY)


def try_boolean(c: Column | str) -> Column:
    word = F.lower(F.trim(_col(c)))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def to_boolean(c: Column | str) -> Column:
    return _strict(_col(c), try_boolean(c), "boolean")
