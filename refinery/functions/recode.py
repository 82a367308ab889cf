"""Recoding Column functions: value maps, bands, tiers and flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.util import as_col


def recode(c, mapping: Mapping, keep_unmatched: bool = False) -> Column:
    """Map values; unmatched values become NULL or pass through unchanged."""
    c = as_col(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(src), F.lit(dst))
    if out is None:
        return c if keep_unmatched else F.lit(None)
    return out.otherwise(c) if keep_unmatched else out


def band(c, bounds: Sequence[tuple], default: str) -> Column:
    """First matching band.

    ``bounds`` is a list of ``(upper, label, closed)``: a value matches when it
    is below ``upper`` (or at most ``upper`` when ``closed``). Values matching
    no band, and NULL, get ``default``.
    """
    c = as_col(c)
    out = None
    for upper, label, closed in bounds:
        cond = (c <= F.lit(upper)) if closed else (c < F.lit(upper))
        out = (F.when if out is None else out.when)(cond, F.lit(label))
    return out.otherwise(F.lit(default))


# Age bands of the retail summary: <20, 20..40 inclusive, <60, then Senior.
AGE_BANDS = [(20, "Teenage", False), (40, "Younger_Adult", True), (60, "Middle_Aged", False)]
AGE_DEFAULT = "Senior"


def age_group(c) -> Column:
    """Retail age band; NULL age falls into the default band."""
    return band(c, AGE_BANDS, AGE_DEFAULT)


def tier(c, floors: Sequence[tuple], default: str) -> Column:
    """Highest tier whose floor the value reaches; ``floors`` = [(floor, label)] descending."""
    c = as_col(c)
    out = None
    for floor, label in floors:
        out = (F.when if out is None else out.when)(c >= F.lit(floor), F.lit(label))
    return out.otherwise(F.lit(default))


def flag(predicate: Column, yes, no) -> Column:
    """``yes`` where the predicate is TRUE; ``no`` where FALSE or NULL."""
    return F.when(predicate, F.lit(yes)).otherwise(F.lit(no))
