"""Find and mask personal data.

Regular expressions propose spans, checksums confirm them (Luhn for card
numbers, mod 97 for bank accounts), and words close before a span adjust its
score. All of it is column expressions, so texts never leave the JVM.

Patterns use possessive quantifiers and look-behinds where these match the
same spans as plain ones: long runs of digits or letters then take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_PART = "[A-Za-z0-9._%+-]"
SPAN = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, F.lit("[^0-9]"), F.lit(""))


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    number = F.reverse(digits(text))
    twice = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.sequence(F.lit(0), F.length(number) - 1),
                         lambda i: twice(F.ascii(F.substr(number, i + 1, F.lit(1))) - 48, i))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an international bank account number has a remainder of 1."""
    packed = F.regexp_replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(F.substr(turned, i, F.lit(1))))
    rest = F.aggregate(codes, F.lit(0), lambda r, c: F.when(c < 65, (r * 10 + c - 48) % 97).otherwise((r * 100 + c - 55) % 97))
    return rest == 1


def digit_count(least: int, most: int):
    return lambda text: F.length(digits(text)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern that every text with a match also matches.
    ``score`` holds without context; a word of ``context`` close before the span adds 0.3.
    """

    name: str
    pattern: str
    hint: str
    confirm: object
    score: float
    context: str


KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda text: F.lit(True), 0.7, "mail|contact|write|reply"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda text: text.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
         0.6, "address|host|server|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]",
         lambda text: F.when(digit_count(13, 19)(text), luhn(text)).otherwise(False), 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", digit_count(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", mod97, 0.7, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", lambda text: F.lit(True), 0.3,
         "social security|ssn|tax"),
)


def matches(text: Column, kind: Kind, reach: int = 40) -> Column:
    """The confirmed spans of one kind, with their scores."""
    pattern = F.lit(kind.pattern)
    pieces = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    nothing = F.lit(0), F.array().cast("array<struct<start:int,end:int,text:string>>")

    def step(done, piece):
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        new = F.array(F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("text")))
        return F.when(piece["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], new).alias("spans")))

    found = F.aggregate(pieces, F.struct(nothing[0].alias("at"), nothing[1].alias("spans")), step, lambda done: done["spans"])
    found = F.filter(found, lambda s: kind.confirm(s["text"]))

    def scored(s):
        first = F.greatest(s["start"] - reach, F.lit(0))
        near = F.lower(F.substr(text, first + 1, s["start"] - first)).rlike(rf"\b(?:{kind.context})")
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        s["text"].alias("text"), (kind.score + F.when(near, 0.3).otherwise(0.0)).alias("score"))

    return F.when(text.rlike(kind.hint), F.transform(found, scored)).otherwise(F.array().cast(SPAN))


def find_pii(text: Column, kinds: tuple[Kind, ...] = KINDS, least_score: float = 0.5) -> Column:
    """Personal data in a text, by kind as listed, then by start.

    An array of structs ``kind, start, end, text, score``; positions count code
    points from 0 and ``end`` is exclusive. Null and empty texts give an empty
    array. Spans of different kinds may overlap.
    """
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return F.filter(F.concat(*(matches(whole, k) for k in kinds)), lambda s: s["score"] >= least_score)


def mask_pii(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<email>``.

    Of overlapping spans the first names the gap and all are covered. A null text stays null.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done, s):
        fresh = s["start"] >= done["at"]
        more = F.concat(done["out"], F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, more).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
