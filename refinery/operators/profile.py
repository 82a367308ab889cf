"""Table profiling as distributed aggregates (no pandas, no driver loops).

Every per-column measure of a profile comes from one aggregate over one scan;
results are returned one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from refinery.operators.quantiles import exact_quantiles
from refinery.operators.rules import qcol

PROFILE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = (0.25, 0.5, 0.75)
_PROFILE_SCHEMA = (
    "column_name STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, "
    "q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, max DOUBLE"
)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _stack(agg: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``{field}_{i}`` columns into one row per column."""
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(rows.alias("s")).select("s.*")


def _moments(df: DataFrame, cols: Sequence[str], extra=None) -> DataFrame:
    exprs = []
    for i, c in enumerate(cols):
        v = qcol(c).cast("double")
        exprs += [
            F.count(qcol(c)).alias(f"count_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"std_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
        ]
        if extra:
            exprs += extra(i, v)
    return df.agg(*exprs)


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact count, mean, sample deviation, min, quartiles and max per numeric column.

    Quartiles use linear interpolation at p x (count - 1) and come from a
    distributed sort, so high-cardinality columns do not overload one task.
    """
    cols = list(cols or numeric_columns(df))
    if not cols:
        return df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    moments = _stack(_moments(df, cols), cols, ["count", "mean", "std", "min", "max"])
    q = exact_quantiles(df, cols, QUARTILES)
    quart = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    return moments.join(quart, "column_name", "left").select(*PROFILE_COLUMNS)


def describe_approx(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As ``describe`` with approximate quartiles (rank error <= count / accuracy), one scan."""
    cols = list(cols or numeric_columns(df))
    if not cols:
        return df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)

    def quartiles(i, v):
        return [F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"qs_{i}")]

    stacked = _stack(_moments(df, cols, quartiles), cols, ["count", "mean", "std", "min", "max", "qs"])
    return stacked.select(
        "column_name", "count", "mean", "std", "min",
        F.col("qs")[0].alias("q25"), F.col("qs")[1].alias("q50"), F.col("qs")[2].alias("q75"),
        "max",
    )


def column_info(df: DataFrame) -> DataFrame:
    """Name, 1-based position, upper-case SQL type and non-NULL count of every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(qcol(f.name)).alias(f"nn_{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.dataType.simpleString().upper()).alias("data_type"),
                    F.col(f"nn_{i}").alias("non_null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return agg.select(rows.alias("s")).select("s.*")


def max_widths(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Longest text form (in characters) of each column's non-NULL values."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.max(F.length(qcol(c).cast("string"))).alias(f"w_{i}") for i, c in enumerate(cols)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"w_{i}").cast("int").alias("max_width")) for i, c in enumerate(cols)])
    )
    return agg.select(rows.alias("s")).select("s.*")


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty input partition."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def extent(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-table minimum and maximum of each column, ignoring NULL (one scan)."""
    cols = list(cols or numeric_columns(df))
    agg = df.agg(
        *[e for i, c in enumerate(cols) for e in (F.min(qcol(c)).cast("double").alias(f"min_{i}"), F.max(qcol(c)).cast("double").alias(f"max_{i}"))]
    )
    return _stack(agg, cols, ["min", "max"])


def wide_profile(df: DataFrame) -> DataFrame:
    """One row holding every per-column measure the profile reports need, from one scan:
    row count, non-NULL count and longest text form of each column, and the moments of
    each numeric column. Write it once and derive the reports with ``reports_from_wide``."""
    numeric = set(numeric_columns(df))
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        exprs += [F.count(c).alias(f"nn_{i}"), F.max(F.length(c.cast("string"))).cast("int").alias(f"w_{i}")]
        if f.name in numeric:
            v = c.cast("double")
            exprs += [F.avg(v).alias(f"mean_{i}"), F.stddev_samp(v).alias(f"std_{i}"),
                      F.min(v).alias(f"min_{i}"), F.max(v).alias(f"max_{i}")]
    return df.agg(*exprs)


def reports_from_wide(wide: DataFrame, schema) -> dict[str, DataFrame]:
    """Column info, widths, NULL columns and numeric moments from a ``wide_profile`` row."""
    fields = list(schema.fields)
    numeric = [(i, f.name) for i, f in enumerate(fields) if isinstance(f.dataType, NumericType)]

    def rows_of(structs):
        return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")

    info = rows_of([
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString().upper()).alias("data_type"), F.col(f"nn_{i}").alias("non_null_count"))
        for i, f in enumerate(fields)
    ])
    widths = rows_of([F.struct(F.lit(f.name).alias("column_name"), F.col(f"w_{i}").alias("max_width")) for i, f in enumerate(fields)])
    nulls = rows_of([
        F.struct(F.lit(f.name).alias("column_name"), (F.col("rows") - F.col(f"nn_{i}")).alias("null_count"))
        for i, f in enumerate(fields)
    ])
    moments = rows_of([
        F.struct(F.lit(name).alias("column_name"), F.col(f"nn_{i}").alias("count"), F.col(f"mean_{i}").alias("mean"),
                 F.col(f"std_{i}").alias("std"), F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"))
        for i, name in numeric
    ]) if numeric else None
    return {
        "columns": info,
        "widths": widths,
        "null_columns": nulls.where(F.col("null_count") > 0).select("column_name"),
        "moments": moments,
    }


def with_quartiles(moments: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join exact quartiles of ``df``'s columns to a moments table (one row per column)."""
    q = exact_quantiles(df, cols, QUARTILES)
    quart = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(name) for p, name in zip(QUARTILES, ["q25", "q50", "q75"])]
    )
    return moments.join(quart, "column_name", "left").select(*PROFILE_COLUMNS)
