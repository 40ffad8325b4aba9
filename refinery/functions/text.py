"""Whitespace-aware text helpers expressed as JVM-side Column expressions.

Whitespace is Unicode White_Space plus the information separators U+001C to
U+001F, which is exactly what Python's ``str.split()`` and ``str.strip()`` treat
as whitespace. U+200B (zero width space) is not whitespace. The same pattern text
is valid in Java regular expressions and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points plus U+001C-U+001F, as one character class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUN = rf"{WHITESPACE_CLASS}+"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_replace(col, _EDGES, "")


def rstrip_ws(col: Column) -> Column:
    """Remove trailing whitespace only."""
    return F.regexp_replace(col, rf"{WHITESPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only whitespace (NULL stays NULL)."""
    return F.length(strip_ws(col)) == 0


def split_words(stripped: Column) -> Column:
    """Maximal runs of non-whitespace of an already stripped text.

    An empty text gives an empty array rather than one empty word.
    """
    return F.when(F.length(stripped) == 0, F.array().cast("array<string>")).otherwise(
        F.split(stripped, _RUN, -1)
    )
