"""Column expressions: conversions, keys, time arithmetic and masking."""

from starmart.functions.conversions import (
    FALSE_WORDS,
    MONEY,
    PERCENT,
    TRUE_WORDS,
    to_boolean,
    to_date,
    to_decimal,
    to_instant,
    to_integer,
    to_money,
    try_boolean,
    try_date,
    try_decimal,
    try_instant,
    try_integer,
    try_money,
)
from starmart.functions.keys import (
    NULL_KEY_TEXT,
    date_key,
    elapsed_hours,
    scd_id,
    surrogate_key,
    utc_date,
    utc_date_key,
    utc_text,
    week_start,
    whole_days,
)
from starmart.functions.masking import REDACTED, email_domain, email_hash, masked_name

__all__ = [
    "FALSE_WORDS",
    "MONEY",
    "NULL_KEY_TEXT",
    "PERCENT",
    "REDACTED",
    "TRUE_WORDS",
    "date_key",
    "elapsed_hours",
    "email_domain",
    "email_hash",
    "masked_name",
    "scd_id",
    "surrogate_key",
    "to_boolean",
    "to_date",
    "to_decimal",
    "to_instant",
    "to_integer",
    "to_money",
    "try_boolean",
    "try_date",
    "try_decimal",
    "try_instant",
    "try_integer",
    "try_money",
    "utc_date",
    "utc_date_key",
    "utc_text",
    "week_start",
    "whole_days",
]
