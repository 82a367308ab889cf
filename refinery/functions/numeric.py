"""Numeric Column functions: money cleaning and lenient casts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.util import as_col


def money(c, signed: bool = False, precision: int = 10, scale: int = 2) -> Column:
    """Read money text as DECIMAL(precision, scale), rounding half-up.

    Every character other than a digit or ``.`` is removed (so by default the
    sign is lost); ``signed=True`` keeps a leading minus. Empty text, text that
    is not a number (``1.2.3``) and values that do not fit give NULL.
    """
    c = as_col(c)
    keep = "[^0-9.-]" if signed else "[^0-9.]"
    digits = F.regexp_replace(c, keep, "")
    if signed:
        digits = F.concat(
            F.when(digits.startswith("-"), F.lit("-")).otherwise(F.lit("")),
            F.regexp_replace(digits, "-", ""),
        )
    return F.nullif(digits, F.lit("")).try_cast(f"decimal({precision},{scale})")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns leniently: input that does not fit the type becomes NULL."""
    present = {k: v for k, v in types.items() if k in df.columns}
    return df.withColumns({k: F.col(k).try_cast(t) for k, t in present.items()})


def digits_int(c, default=None) -> Column:
    """INT from text that is digits only after trimming; otherwise ``default``."""
    t = F.trim(as_col(c))
    parsed = F.when(t.rlike("^[0-9]+\\z"), (t).try_cast("int"))
    return parsed if default is None else F.coalesce(parsed, F.lit(default))
