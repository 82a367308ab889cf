"""Date Column functions: strict parsing, mixed-format reading, formatting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import unify_separators
from refinery.functions.util import as_col

ISO_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YEAR_FIRST = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YEAR_LAST = "^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
YEAR_LAST_SHORT = "^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _parse(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


def iso_date_strict(c) -> Column:
    """DATE when the text is exactly a valid ``yyyy-MM-dd`` date, else NULL.

    Padded text, other layouts and impossible days (``2023-02-30``) give NULL,
    with ANSI mode on or off.
    """
    c = as_col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), _parse(c, "yyyy-MM-dd"))


def mixed_date(c, pad: bool = False) -> Column:
    """Read dates written in several layouts.

    ``.`` and ``/`` count as ``-``. Year-first text (``yyyy-M-d``) is read year
    first. Year-last text ``dd-dd-yyyy`` is read month first when its first two
    characters are at most 12, else day first. With ``pad=True`` one-digit
    year-last parts are accepted too. Anything else, and impossible dates, give NULL.
    """
    s = unify_separators(as_col(c))
    year_last = YEAR_LAST_SHORT if pad else YEAR_LAST
    first = F.regexp_extract(s, "^([0-9]{1,2})-", 1).try_cast("int")
    month_first = _parse(s, "M-d-yyyy" if pad else "MM-dd-yyyy")
    day_first = _parse(s, "d-M-yyyy" if pad else "dd-MM-yyyy")
    return (
        F.when(s.rlike(YEAR_FIRST), _parse(s, "yyyy-M-d"))
        .when(s.rlike(year_last) & (first <= 12), month_first)
        .when(s.rlike(year_last), day_first)
    )


def format_date(c, fmt: str) -> Column:
    """Render a date as text, e.g. ``dd-MM-yyyy`` or ``MM`` for a padded month."""
    return F.date_format(as_col(c), fmt)


def to_dates(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Parse text columns to DATE with one format each; absent columns are skipped."""
    present = {k: v for k, v in formats.items() if k in df.columns}
    if not present:
        return df
    return df.withColumns({k: _parse(F.col(k), fmt) for k, fmt in present.items()})


def date_parts(df: DataFrame, col: str, names=("Year", "Month", "Day")) -> DataFrame:
    """Add integer year, month and day columns of a date column."""
    c = F.col(col)
    y, m, d = names
    return df.withColumns({y: F.year(c), m: F.month(c), d: F.dayofmonth(c)})
