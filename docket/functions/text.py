"""String predicates and renderers as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the blank test: ASCII space and controls, the Unicode space,
# line and paragraph separators, the information separators and next-line.
WHITESPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"
BLANK_PATTERN = WHITESPACE_CLASS + "*"
DIGITS_PATTERN = "[0-9]+"
SIGNED_DIGITS_PATTERN = "[+-]?[0-9]+"


def whole_match(col: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (null stays null).

    ``rlike`` searches, and ``$`` would accept a trailing newline, so the
    pattern is wrapped in ``\\A(?:...)\\z``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A(?:" + pattern + r")\z")


def is_blank(col: Column | str) -> Column:
    """Null, empty or only white space; never null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(whole_match(c, BLANK_PATTERN), F.lit(True))


def is_digits(col: Column | str) -> Column:
    """Wholly ASCII digits, at least one; null is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(whole_match(c, DIGITS_PATTERN), F.lit(False))


def parse_long(col: Column | str) -> Column:
    """An optionally signed decimal integer that fits 64 bits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(whole_match(c, SIGNED_DIGITS_PATTERN), c.try_cast("long"))


def join_cells(*cells: Column) -> Column:
    """Cells joined by commas, unquoted, with null cells printed ``null``."""
    return F.array_join(F.array(*[c.cast("string") for c in cells]), ",", "null")
