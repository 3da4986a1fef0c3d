"""Masking of customer personal data.

The masking is partial by design: last names stay readable and the email hash
is unsalted, so equal emails give equal hashes across rows and runs (which is
what lets analysts count distinct emails).  It is pseudonymisation, not
anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "REDACTED"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def masked_name(first_name: Column | str, last_name: Column | str) -> Column:
    """First initial, '. ', last name; NULL if either part is NULL."""
    return F.concat(F.substring(_col(first_name), 1, 1), F.lit(". "), _col(last_name))


def _trim_spaces(c: Column) -> Column:
    # Only the space character is stripped; tabs and other blanks are kept.
    return F.regexp_replace(c, r"^ +| +$", "")


def email_hash(email: Column | str) -> Column:
    """MD5 hex of the email with surrounding spaces removed, lower-cased."""
    return F.md5(F.lower(_trim_spaces(_col(email))))


def email_domain(email: Column | str) -> Column:
    """Text after the first '@' up to any next '@'; '' when there is no '@'."""
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


def redacted(c: Column | str) -> Column:
    """The constant 'REDACTED' whatever the source holds, NULL included."""
    return F.lit(REDACTED)
