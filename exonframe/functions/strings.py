"""Column expressions on sequence text.

Everything here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code U+0000 to U+0020: the set removed from both ends of a record.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# ASCII letters, for an upper-casing that leaves every other character alone.
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

EXON_SYMBOL = "+"
INTRON_SYMBOL = "-"
FLANK_SYMBOL = "X"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters with code at most U+0020."""
    return F.btrim(col_(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when nothing but characters up to U+0020 is left."""
    return trim_control(c) == F.lit("")


def ascii_upper(c: Column | str) -> Column:
    """Upper-case ASCII a-z only; other characters keep their value and length."""
    return F.translate(col_(c), ASCII_LOWER, ASCII_UPPER)


def count_chars(c: Column | str, chars: str) -> Column:
    """Characters of ``c`` that are any of ``chars``."""
    text = col_(c)
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def hash_unit(prefix: str, key: Column | str) -> Column:
    """Integer value of the first 8 hex digits of md5(prefix || key), in [0, 2^32).

    A pure function of the key, so draws are independent of partitioning and
    reproducible anywhere md5 is available.
    """
    digest = F.md5(F.concat(F.lit(prefix), col_(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def regex_literal(c: Column | str) -> Column:
    """Escape a column's text so that it matches literally inside a Java regex."""
    return F.regexp_replace(col_(c), r"([\\\[\]{}()*+?.^$|])", r"\\$1")
