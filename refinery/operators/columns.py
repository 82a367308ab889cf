"""Column-level DataFrame operators: projection, renaming, headers, stamps,
derived columns, scaling and repeatable NULL injection."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.rules import qcol


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the named columns (in that order) and/or drop others; absent drops are ignored."""
    out = df.select(*[qcol(c) for c in keep]) if keep else df
    return out.drop(*[c for c in drop if c in out.columns])


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def normalized_name(name: str, snake: bool = False) -> str:
    out = name.strip().lower()
    return out.replace(" ", "_") if snake else out


def normalize_headers(df: DataFrame, snake: bool = False) -> DataFrame:
    """Trim and lower-case every column name (spaces -> underscores with ``snake``).

    Names that collide after normalising are rejected.
    """
    names = [normalized_name(c, snake) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def stamp(df: DataFrame, as_of: dt.datetime | None = None, date_col: str = "current_date", ts_col: str = "timestamp") -> DataFrame:
    """Stamp every row with the run's date and time.

    The instant is taken once (or given) and written as literals, so every row
    and every re-computation of the plan carries the same stamp.
    """
    moment = F.lit(as_of or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    # the date is taken from the same instant in the session time zone, so both agree
    return df.withColumns({date_col: F.to_date(moment), ts_col: moment})


def derive(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns with expressions, in one projection."""
    return df.withColumns(dict(expressions))


def unit_hash(*parts: Column) -> Column:
    """A repeatable value in [0, 1) from the given columns (xxhash64 based)."""
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(1_000_000)).cast("double") / 1_000_000.0


def inject_nulls(df: DataFrame, rates: Mapping[str, float], key: str, seed: int) -> DataFrame:
    """Set a share of each column's values to NULL, chosen by a hash of (key, column, seed).

    The same seed always blanks the same rows; columns are chosen independently.
    """
    return df.withColumns(
        {
            col: F.when(unit_hash(qcol(key), F.lit(col), F.lit(seed)) < F.lit(rate), F.lit(None)).otherwise(qcol(col))
            for col, rate in rates.items()
        }
    )


def minmax_scale(df: DataFrame, col: str, out: str, places: int = 2) -> DataFrame:
    """(x - min) / (max - min) over the whole table, rounded to ``places``; NULL when max = min.

    The extremes are scalar subqueries: one aggregate, evaluated once and
    inlined, with no join and no single-partition window.
    """
    x = qcol(col).cast("double")
    lo = df.select(F.min(x)).scalar()
    hi = df.select(F.max(x)).scalar()
    return df.withColumn(out, F.round(F.try_divide(x - lo, F.nullif(hi - lo, F.lit(0.0))), places))
