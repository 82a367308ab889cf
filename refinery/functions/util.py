"""Small helpers shared by the Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def true_or_false(predicate: Column) -> Column:
    """Resolve SQL three-valued logic: NULL becomes FALSE."""
    return F.coalesce(predicate, F.lit(False))
