"""Column expressions that turn text lines into words.

Every expression here is a built-in Spark SQL function, so tokenizing stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_control``: every code point from U+0000 to U+0020,
# the set a JVM ``String.trim`` strips. Tabs and CRs are included; U+00A0 is not.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove exactly one CR at the end of a line, as a CRLF line reader does.

    Other CRs stay; a null line stays null.
    """
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def lower_text(line: Column | str) -> Column:
    """Lower-case by the Unicode default full mapping (İ becomes i plus U+0307,
    a word-final Σ becomes ς). Spark delegates to the JVM's case mapping, which
    is locale independent as long as executors run with a non-Turkic default
    locale; ``tallykit.plans.session`` pins the locale for that reason."""
    return F.lower(_col(line))


def split_literal(line: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields.

    ``F.split`` takes a regular expression, so the delimiter is quoted; for a
    single plain character the JVM takes its fast non-regex path.
    """
    return F.split(_col(line), re.escape(delimiter) if delimiter not in (" ", ",") else delimiter, -1)


def trim_control(token: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends of a token (``F.trim`` leaves tabs)."""
    return F.regexp_replace(_col(token), _CONTROL_EDGES, "")


def token_array(line: Column | str, delimiter: str = " ", *, strip_cr: bool = True) -> Column:
    """Array of kept tokens of a line: lower-case the whole line, split on the
    literal delimiter and drop tokens of length 0. A null line gives a null
    array, which explodes to no rows. Trimming, where wanted, is applied after
    exploding (see ``trim_control``) so it stays in generated code."""
    line = _col(line)
    if strip_cr:
        line = strip_trailing_cr(line)
    return F.array_remove(split_literal(lower_text(line), delimiter), "")


def space_tokens(line: Column | str) -> Column:
    """Tokens of a batch text line: one trailing CR removed, split on U+0020."""
    return token_array(line, " ", strip_cr=True)


def comma_tokens(line: Column | str) -> Column:
    """Tokens of a stream line: split on ',' only, with no CR handling."""
    return token_array(line, ",", strip_cr=False)
