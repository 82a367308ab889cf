"""Text Column functions: trimming, case, whitespace and regex helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.util import as_col

# The whitespace characters of Python's str.split()/str.strip(): U+0009..U+000D,
# U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000, as a Java regex character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
WHITESPACE = WHITESPACE_CLASS + "+"


def clean_text(c, upper: bool = False) -> Column:
    """Trim spaces at both ends; optionally upper-case. NULL stays NULL."""
    out = F.trim(as_col(c))
    return F.upper(out) if upper else out


def strip_whitespace(c) -> Column:
    """Remove every whitespace character (Python's definition) from both ends."""
    return F.regexp_replace(as_col(c), f"^{WHITESPACE}|{WHITESPACE}$", "")


def squeeze(c, chars: str = "[ \\t]+") -> Column:
    """Turn each run of spaces or tabs into one space, then trim."""
    return F.trim(F.regexp_replace(as_col(c), chars, " "))


def unify_separators(c) -> Column:
    """Turn the date separators ``.`` and ``/`` into ``-``."""
    return F.regexp_replace(as_col(c), "[./]", "-")


def extract(c, regex: str, group: int = 0) -> Column:
    """The regex match (or group); empty text when there is none, NULL for NULL."""
    return F.regexp_extract(as_col(c), regex, group)


def is_blank(c) -> Column:
    """TRUE for NULL, empty or space-only text; never NULL."""
    c = as_col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))
