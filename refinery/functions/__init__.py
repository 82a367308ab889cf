"""Column functions: every function returns a built-in Spark Column expression."""

from refinery.functions.dates import (
    date_parts,
    format_date,
    iso_date_strict,
    mixed_date,
    to_dates,
)
from refinery.functions.numeric import cast_columns, money
from refinery.functions.recode import band, flag, recode, tier
from refinery.functions.text import (
    WHITESPACE,
    clean_text,
    extract,
    is_blank,
    squeeze,
    strip_whitespace,
    unify_separators,
)

__all__ = [
    "WHITESPACE",
    "band",
    "cast_columns",
    "clean_text",
    "date_parts",
    "extract",
    "flag",
    "format_date",
    "is_blank",
    "iso_date_strict",
    "mixed_date",
    "money",
    "recode",
    "squeeze",
    "strip_whitespace",
    "tier",
    "to_dates",
    "unify_separators",
]
