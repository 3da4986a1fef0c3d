"""Words of a text: the runs of characters between ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
_BREAK = r"[ \t\n\x0B\f\r]+"


def word_list(text: Column) -> Column:
    """Words of ``text`` in order, repeats included; an empty list for NULL or blank text."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner != "", F.split(inner, _BREAK)).otherwise(F.array().cast("array<string>"))
