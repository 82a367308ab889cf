"""Rules: a name plus a predicate that is TRUE when a row breaks the rule.

One rule list drives tagging bad rows, splitting good from bad, gating and
counting violations. Every predicate is resolved to TRUE or FALSE (never
NULL), so good and bad rows always partition the input, whatever NULLs the
data holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.util import true_or_false


def qcol(name: str) -> Column:
    """Column by exact name, safe for names with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _c(c) -> Column:
    return qcol(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Rule:
    name: str
    broken: Column  # TRUE when the row breaks the rule; never NULL

    @staticmethod
    def of(name: str, broken: Column) -> "Rule":
        return Rule(name, true_or_false(broken))


def required(col: str, name: str | None = None) -> Rule:
    """NULL breaks it."""
    return Rule.of(name or f"{col}_required", _c(col).isNull())


def not_blank(col: str, name: str | None = None) -> Rule:
    """NULL, empty or space-only text breaks it."""
    c = _c(col)
    return Rule.of(name or f"{col}_blank", c.isNull() | (F.trim(c) == ""))


def one_of(col: str, values: Iterable, name: str | None = None, flag_null: bool = False) -> Rule:
    """A value outside the allowed set breaks it; NULL only when ``flag_null``."""
    c = _c(col)
    outside = c.isNotNull() & ~c.isin(list(values))
    if flag_null:
        outside = outside | c.isNull()
    return Rule.of(name or f"{col}_domain", outside)


def in_range(
    col: str,
    lo=None,
    hi=None,
    closed: bool = True,
    flag_null: bool = False,
    name: str | None = None,
) -> Rule:
    """A value below ``lo`` or above ``hi`` breaks it (open bounds when not ``closed``)."""
    c = _c(col)
    out = F.lit(False)
    if lo is not None:
        out = out | ((c < F.lit(lo)) if closed else (c <= F.lit(lo)))
    if hi is not None:
        out = out | ((c > F.lit(hi)) if closed else (c >= F.lit(hi)))
    if flag_null:
        out = out | c.isNull()
    return Rule.of(name or f"{col}_range", out)


def matches(col: str, regex: str, name: str | None = None, flag_null: bool = False) -> Rule:
    """Text that does not match the regex breaks it; NULL only when ``flag_null``."""
    c = _c(col)
    bad = c.isNotNull() & ~c.rlike(regex)
    if flag_null:
        bad = bad | c.isNull()
    return Rule.of(name or f"{col}_pattern", bad)


def is_date(col: str, fmt: str = "yyyy-MM-dd", name: str | None = None) -> Rule:
    """Text that does not parse as a date breaks it; NULL breaks it too."""
    c = _c(col)
    return Rule.of(name or f"{col}_date", F.try_to_date(c.cast("string"), fmt).isNull())


def canonical(col: str, forms: Sequence[str] = ("upper", "trim"), name: str | None = None) -> Rule:
    """Non-NULL text that differs from its upper-case or its trimmed form breaks it."""
    c = _c(col)
    bad = F.lit(False)
    if "upper" in forms:
        bad = bad | (c != F.upper(c))
    if "trim" in forms:
        bad = bad | (c != F.trim(c))
    return Rule.of(name or f"{col}_canonical", c.isNotNull() & bad)


def integer(col: str, name: str | None = None) -> Rule:
    """A non-NULL value that is not a whole number breaks it."""
    c = _c(col)
    return Rule.of(name or f"{col}_integer", c.isNotNull() & c.cast("string").try_cast("bigint").isNull())


def custom(name: str, broken: Column) -> Rule:
    return Rule.of(name, broken)
