"""Data-quality checks that return DataFrames instead of printing.

Row rules are evaluated together: all counts of a rule list come from one
aggregate over one scan. Uniqueness checks (duplicate rows, duplicate keys,
distinct counts) need a shuffle of their own and are separate aggregates whose
partial (map-side) aggregation collapses hot keys before the exchange.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.rules import Rule, qcol


def any_broken(rules: Sequence[Rule]) -> Column:
    out = F.lit(False)
    for r in rules:
        out = out | r.broken
    return out


def violation_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes all)."""
    return F.array_compact(F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]))


def violations(df: DataFrame, *rules: Rule, names_col: str | None = None) -> DataFrame:
    """Rows breaking any rule; optionally with the names of the broken rules."""
    out = df.where(any_broken(rules))
    return out.withColumn(names_col, violation_names(rules)) if names_col else out


def tag_violations(df: DataFrame, rules: Sequence[Rule], tag_col: str = "bad_record", tag: str = "Corrupt") -> DataFrame:
    """Rows that break any rule, tagged with a constant marker column."""
    return df.where(any_broken(rules)).withColumn(tag_col, F.lit(tag))


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that break no rule. With ``tag_violations`` this partitions the input."""
    return df.where(~any_broken(rules))


def named_counts(df: DataFrame, counts: Mapping[str, Column], name_col: str = "check", value_col: str = "violations") -> DataFrame:
    """Evaluate aggregate expressions in one pass and return one row per name."""
    agg = df.agg(*[F.coalesce(expr, F.lit(0)).cast("bigint").alias(name) for name, expr in counts.items()])
    return agg.unpivot([], list(counts), name_col, value_col)


def rule_counts(df: DataFrame, rules: Sequence[Rule], name_col: str = "rule", value_col: str = "violations") -> DataFrame:
    """Number of rows breaking each rule, 0 included, from a single scan."""
    return named_counts(df, {r.name: F.count_if(r.broken) for r in rules}, name_col, value_col)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count and whether there is any. Blank text is not NULL."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(qcol(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("s")
    ).select("s.column_name", "s.null_count")
    return stacked.withColumn("has_nulls", F.col("null_count") > 0)


def null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Names of the columns that contain any NULL."""
    return null_counts(df, cols).where("has_nulls").select("column_name")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows (NULL equals NULL) and their difference."""
    cols = [qcol(c) for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (
        df.groupBy(*[qcol(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def cardinality(df: DataFrame, col: str, distinct_name: str = "distinct_values", total_name: str = "total_rows") -> DataFrame:
    """Distinct non-NULL values of a column against the total row count.

    Computed as a two-level aggregate (per value, then overall) so a hot value
    is collapsed map-side instead of being counted in a single task.
    """
    c = qcol(col)
    per_value = df.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count("v").alias(distinct_name),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(total_name),
    )


def distinct_count(df: DataFrame, cols: Sequence[str], name: str = "distinct_count") -> DataFrame:
    """Number of distinct value combinations; a NULL counts as one value."""
    return df.select(*[qcol(c) for c in cols]).distinct().agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of the columns, NULL included."""
    return df.select(*[qcol(c) for c in cols]).distinct()


def gate(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Keep rows that break no rule; also return the counts before and after.

    The counts come from one aggregate over the input, evaluated lazily.
    """
    bad = any_broken(rules)
    kept = df.where(~bad)
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~bad).alias("rows_after"),
    )
    return kept, counts


def shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)).cast("bigint"))


def union_reports(*reports: DataFrame) -> DataFrame:
    """Stack one-row-per-check reports that share the same two columns."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
