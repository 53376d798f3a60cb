"""Number parsing with the semantics of the log format's producer.

Raw log fields are text. An integer field holds an optionally signed run of
decimal digits (any Unicode decimal digit counts, as in Java's integer parser);
anything else, surrounding spaces included, or a value outside the 32-bit range
reads as 0. A floating-point field follows Java's decimal and hexadecimal float
syntax, tolerates surrounding control characters and spaces, accepts an optional
type suffix (f, F, d, D) and the exact words NaN and Infinity; anything else reads
as 0. Both are plain Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"

DOUBLE_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)[\x00-\x20]*\z"
)


@lru_cache(maxsize=1)
def non_ascii_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and the ASCII digit it stands for.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Rewrite any Unicode decimal digit in ``text`` as its ASCII digit.

    Pure-ASCII text (as many characters as bytes) skips the translation.
    """
    src, dst = non_ascii_digits()
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(F.translate(text, src, dst))


def parse_int(text: Column) -> Column:
    """32-bit integer from text, 0 when the text is not a plain signed integer in range."""
    digits = ascii_digits(text)
    value = F.when(digits.rlike(INT_PATTERN), digits.try_cast("int"))
    return F.coalesce(value, F.lit(0))


def parse_double(text: Column) -> Column:
    """Double from text with Java float syntax, 0.0 when the text is not a number.

    The pattern admits only control characters and spaces around the number, and
    Spark's own cast trims exactly those, so the text is cast as it is.
    """
    value = F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))
