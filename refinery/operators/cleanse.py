"""Cleansing and repair: NULL and blank filling, rule-based repairs, dedup."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refinery.functions.util import as_col
from refinery.operators.rules import qcol


def fill_strings(df: DataFrame, value: str) -> DataFrame:
    """Fill NULL in every string column; other types stay NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.coalesce(qcol(c), F.lit(value)) for c in cols}) if cols else df


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for NULL, cast to each column's type; absent columns are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = {c: v for c, v in defaults.items() if c in types}
    return df.withColumns({c: F.coalesce(qcol(c), F.lit(v).cast(types[c])) for c, v in present.items()})


def fill_blanks(df: DataFrame, defaults: Mapping[str, object], sentinels: Iterable[str] = ()) -> DataFrame:
    """Replace NULL, empty/space-only text and sentinel values (such as ``None``)."""
    sentinels = list(sentinels)
    out = {}
    for c, v in defaults.items():
        col = qcol(c)
        blank = col.isNull() | (F.trim(col.cast("string")) == "")
        if sentinels:
            blank = blank | col.cast("string").isin(sentinels)
        out[c] = F.when(blank, F.lit(v)).otherwise(col)
    return df.withColumns(out)


def repair_pattern(c, regex: str, default) -> Column:
    """Values failing the regex become ``default``; NULL stays NULL."""
    c = as_col(c)
    return F.when(c.isNotNull() & ~c.rlike(regex), F.lit(default)).otherwise(c)


def repair_range(c, lo, hi, default) -> Column:
    """Values outside [lo, hi] become ``default`` (no clamping); NULL stays NULL."""
    c = as_col(c)
    return F.when((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(default)).otherwise(c)


def repair_int(c, default: int, positive: bool = True) -> Column:
    """Digits-only text becoming INT (> 0 when ``positive``); anything else ``default``."""
    c = as_col(c)
    parsed = F.when(c.rlike("^[0-9]+\\z"), (c).try_cast("int"))
    if positive:
        parsed = F.when(parsed > 0, parsed)
    return F.coalesce(parsed, F.lit(default))


def repair_domain(c, allowed: Sequence, default) -> Column:
    """Values outside the allowed set, and NULL, become ``default``."""
    c = as_col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))


def repair_date(c, fmt: str, default: str) -> Column:
    """Missing or unparseable dates become the ``default`` date (``yyyy-MM-dd``)."""
    c = as_col(c)
    return F.coalesce(F.try_to_date(c, fmt), F.lit(default).cast("date"))


def dedup(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Drop repeated rows (all columns, NULL equal to NULL) or keep one row per key.

    Runs as a hash aggregate with map-side combine, so a hot key is collapsed
    before the shuffle. Without ``order_by`` which row of a key survives is not
    specified; with it, the row with the smallest (or, ``descending``, largest)
    ``order_by`` values survives (NULL sorts first; remaining ties are broken
    by the other columns, so the choice is deterministic).
    """
    if not keys:
        return df.dropDuplicates()
    if not order_by:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[qcol(c) for c in order_by], *[qcol(c) for c in rest if c not in order_by])
    pick = (F.max_by if descending else F.min_by)(F.struct(*[qcol(c) for c in rest]), rank)
    kept = df.groupBy(*[qcol(k) for k in keys]).agg(pick.alias("__row"))
    return kept.select(*[qcol(k) for k in keys], "__row.*").select(*[qcol(c) for c in df.columns])


def dedup_keep_nulls(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``; rows whose key is NULL all stay.

    One aggregate over one scan: a NULL-key row gets a group of its own (its
    row id), every other row the group of its key.
    """
    k = qcol(key)
    group = F.when(k.isNotNull(), F.concat(F.lit("k:"), k.cast("string"))).otherwise(
        F.concat(F.lit("r:"), F.monotonically_increasing_id().cast("string"))
    )
    return df.withColumn("__group", group).dropDuplicates(["__group"]).drop("__group")
