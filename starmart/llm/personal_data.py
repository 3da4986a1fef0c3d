"""Finding personal data: patterns propose, checksums confirm, context words decide.

Patterns propose spans of several kinds.  A validator then looks at the digits
of each: card numbers must pass the Luhn check, bank account numbers the
mod-97 check, parts of network addresses must fit a byte.  The score of a span
starts at what its kind is worth once confirmed and rises when words such as
"call" or "account" stand next to it, which is what lets numbers without any
checksum through.

Everything is built-in expressions over one row at a time, so there is no
shuffle, and a text is never cut.  Matches are found by marking them in the
text and splitting at the marks; the lengths of the pieces give the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spans below this score are dropped.
MIN_SCORE = 0.5
# What context words next to a span add to its score.
CONTEXT_BONUS = 0.3
# Characters before and after a span in which context words count.
NEARBY = 40

# Marks put around matches, and what a text's own marks are read as.
_MARK, _OTHER = "\u0001", "\u0002"
_RUN = 1_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the check digit of the Luhn formula."""
    from_right = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    counted = F.transform(
        from_right, lambda d, i: F.ascii(F.when(i % 2 == 1, F.translate(d, "123456789", "246813579")).otherwise(d)) - 48
    )
    total = F.aggregate(counted, F.lit(0), lambda total, d: total + d)
    return total % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether an international bank account number, without spaces, has valid check digits."""
    moved = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def shifted(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), shifted) == 1


def _n_digits(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One way in which personal data is written."""

    name: str
    hint: str  # what a text must hold for the pattern to be tried, as a pattern
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""  # words that raise the score
    added: bool = False  # only where no span of the first kinds is


_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_NAME = "A-Za-z0-9._%+-"
# Possessive repeats keep the time linear and the stack flat in very long
# texts.  Where a search must not begin inside a run that has failed, it may
# begin at the end of the last match only.
KINDS = (
    Kind(
        "email", "@",
        rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda v: F.lit(True),
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    ),
    Kind(
        "card", "[0-9][ -]?[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        lambda v: _n_digits(v, 13, 19) & passes_luhn(_digits(v)),
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: _n_digits(v, 9, 15)),
    # Card numbers that stand next to other numbers.
    Kind(
        "card", "[0-9]{4}",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        lambda v: passes_luhn(_digits(v)),
        added=True,
    ),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda v: passes_mod_97(F.replace(v, F.lit(" "), F.lit(""))),
        score=0.9, context="iban|account|bank|konto|compte|cuenta", added=True,
    ),
    # Numbers without a country code count only next to a word that says what they are.
    Kind(
        "phone", "[0-9]{3}",
        r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ /.-][0-9]{3,4}(?:[ .-][0-9]{2,4}){0,3}(?![0-9])",
        lambda v: _n_digits(v, 7, 12),
        score=0.3, context=r"phone|tel|call|mobile|telefon|t[ée]l[ée]phone|tel[ée]fono|anruf", added=True,
    ),
)
ORDER = ("email", "ip", "card", "phone", "iban")


def _running(lengths: Column) -> Column:
    """``total`` of the lengths and, for each, the sum ``before`` it."""
    nothing = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(
        lengths,
        nothing,
        lambda seen, n: F.struct(
            (seen["total"] + n).alias("total"), F.concat(seen["before"], F.array(seen["total"])).alias("before")
        ),
    )


def _with_starts(docs: DataFrame) -> DataFrame:
    """Add ``_starts``, where each of ``_pieces`` begins; NULL for texts without matches.

    Lengths are summed over runs of pieces and then over the runs, so the time
    grows with the number of pieces and not with its square.
    """
    firsts = F.sequence(F.lit(1), F.size("_pieces"), F.lit(_RUN))
    runs = F.transform(firsts, lambda first: _running(F.transform(F.slice("_pieces", first, _RUN), F.length)))
    return (
        docs.withColumn("_runs", F.when(F.size("_pieces") > 1, runs))
        .withColumn("_offsets", _running(F.transform("_runs", lambda run: run["total"]))["before"])
        .withColumn(
            "_starts",
            F.flatten(
                F.transform(
                    F.arrays_zip("_runs", "_offsets"),
                    lambda run: F.transform(run["_runs"]["before"], lambda n: n + run["_offsets"]),
                )
            ),
        )
        .drop("_runs", "_offsets")
    )


_SPANS = "array<struct<kind:string,start:int,end:int,score:double,added:boolean>>"


def _with_spans(docs: DataFrame, kind: Kind, into: str) -> DataFrame:
    """Add the confirmed spans of one kind as column ``into``."""
    marked = F.regexp_replace("_text", kind.pattern, f"{_MARK}$0{_MARK}")
    docs = docs.withColumn("_pieces", F.when(F.col("_text").rlike(kind.hint), F.split(marked, _MARK)))
    docs = _with_starts(docs)

    def judged(start: Column, i: Column) -> Column:
        value = F.get("_pieces", i)
        score = F.lit(kind.score)
        if kind.context:
            around = F.concat_ws(" ", F.right(F.get("_pieces", i - 1), F.lit(NEARBY)), F.left(F.get("_pieces", i + 1), F.lit(NEARBY)))
            score = score + F.when(F.lower(around).rlike(rf"(?:^|[^\p{{L}}])(?:{kind.context})(?:[^\p{{L}}]|$)"), CONTEXT_BONUS).otherwise(0.0)
        return F.when(
            (i % 2 == 1) & F.coalesce(kind.confirmed(value), F.lit(False)) & (score >= MIN_SCORE),
            F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                F.least(score, F.lit(1.0)).alias("score"), F.lit(kind.added).alias("added"),
            ),
        )

    found = F.filter(F.transform("_starts", judged), lambda span: span.isNotNull())
    return docs.withColumn(into, F.coalesce(found, F.array()).cast(_SPANS)).drop("_pieces", "_starts")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to ``docs``: kind, start, end (exclusive, in characters), score and ``added`` of each.

    Spans come by kind in the order of :data:`ORDER`, then by start.  Those of
    one pattern never overlap; spans that need a closer look are marked
    ``added`` and are kept only where no other span is.

    NULL and empty texts have no spans.  Texts are searched whole, however
    long.  Repeated rows get the same spans, an empty table stays empty, and a
    column named ``spans`` is replaced.
    """
    found = docs.withColumn("_text", F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_MARK), F.lit(_OTHER)))
    names = [f"_spans{n}" for n in range(len(KINDS))]
    for name, kind in zip(names, KINDS):
        found = _with_spans(found, kind, name)
    found = found.withColumn("_all", F.concat(*[F.col(n) for n, kind in zip(names, KINDS) if not kind.added]))
    for name, kind in zip(names, KINDS):
        if kind.added:
            free = F.filter(name, lambda new: ~F.exists("_all", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
            found = found.withColumn("_all", F.when(F.size(name) > 0, F.concat("_all", free)).otherwise(F.col("_all")))
    place = F.array(*map(F.lit, ORDER))
    ordered = F.array_sort(
        F.transform("_all", lambda s: F.struct(F.array_position(place, s["kind"]), s["start"].alias("start"), s.alias("span")))
    )
    return found.withColumn("spans", F.transform(ordered, lambda s: s["span"])).drop("_text", "_all", *names)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
