"""Types of landed CSV columns, inferred over all files in one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict
from refinery.operators.landed_csv import fields, named_records

INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def fits(text: Column, kind: str) -> Column:
    """Whether a text, not NULL, is a value of a type; blanks around it make it text."""
    if kind in ("INT", "BIGINT"):
        return text.rlike(INTEGER) & text.try_cast(kind).isNotNull()
    if kind == "DOUBLE":
        return text.rlike(DECIMAL)
    return iso_date_strict(text).isNotNull() if kind == "DATE" else F.lit(True)


#: From the narrowest type to the widest; STRING fits everything.
KINDS = ["INT", "BIGINT", "DOUBLE", "DATE"]


def infer_types(files: DataFrame) -> DataFrame:
    """(column_name, files, non_empty, inferred_type) for each column name in any header.

    The type is the first of INT, BIGINT, DOUBLE, DATE and STRING that fits
    every non-empty field of the column; a column without any is STRING. Every
    task keeps one flag for each column and type, so the order of files and
    records doesn't matter and hardly anything is shuffled. Fields beyond the
    header have no column.
    """
    cell = lambda name, value, header: F.struct(name.alias("name"), value.cast("string").alias("value"), F.lit(header).alias("header"))
    names = F.transform(F.array_distinct("header"), lambda h: cell(h, F.lit(None), True))
    values = F.zip_with("header", fields(F.col("record")), lambda h, v: cell(h, v, False))
    cells = named_records(files).select(F.explode(F.when(F.col("pos") == 0, names).otherwise(values)).alias("c")).select("c.*").where("name IS NOT NULL")
    filled = F.nullif(F.col("value"), F.lit(""))
    found = cells.withColumn("value", filled).groupBy(F.col("name").alias("column_name")).agg(
        F.count_if("header").alias("files"), F.count("value").alias("non_empty"),
        *[F.every(F.when(F.col("value").isNotNull(), fits(F.col("value"), k))).alias(k) for k in KINDS])
    kind = F.coalesce(*[F.when(F.col(k), k) for k in KINDS], F.lit("STRING"))
    return found.select("column_name", "files", "non_empty", kind.alias("inferred_type"))


def declared(types: DataFrame, columns: Sequence[str]) -> str:
    """The columns of a CREATE TABLE statement, in the given order, from ``infer_types``."""
    kinds = {r["column_name"]: r["inferred_type"] for r in types.where(F.col("column_name").isin(list(columns))).collect()}
    return ", ".join(f"`{c.replace('`', '``')}` {kinds.get(c, 'STRING')}" for c in columns)
