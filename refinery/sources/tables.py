"""Catalog tables and temp views.

Tables are created ``USING parquet`` or ``USING csv`` so they work with the
plain session catalog (no Hive support needed). Tables over landed files are
external: dropping one never deletes its data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.rules import qcol
from refinery.sources.files import ZONE_CSV_READ, from_lines, read_zone_csv, to_lines

TEXT_FORM = "refinery.texts_in_lines"  # property of tables over CSV zones
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"bad table name: {name!r}")
    return name


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def query(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temp views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(_check_name(name))
    return spark.sql(sql)


def _in_lines(spark: SparkSession, name: str) -> bool:
    """Whether ``create_text_table`` made the table, whose texts are stored without line breaks."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_check_name(name)}").where(F.col("key") == TEXT_FORM)
    return not found.isEmpty()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    table = spark.table(_check_name(name))
    return from_lines(table) if _in_lines(spark, name) else table


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_check_name(name)}")


def create_parquet_table(spark: SparkSession, name: str, location: str, schema: str | None = None, replace: bool = True) -> DataFrame:
    """Register an external Parquet table over ``location``.

    ``replace=False`` keeps an existing definition (``IF NOT EXISTS``).
    """
    _check_name(name)
    if replace:
        drop_table(spark, name)
    cols = f"({schema}) " if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols}USING parquet LOCATION {_sql_text(location)}")
    return spark.table(name)


def create_text_table(
    spark: SparkSession,
    name: str,
    schema: str,
    location: str,
    header: bool = True,
    replace: bool = True,
) -> DataFrame:
    """Typed table over comma-delimited text; with ``header`` the first line of each file is skipped.

    The table reads the zone CSV dialect (padding kept, NULL written as ``\\N``,
    one line for each record); ``read_table`` gives its texts as they were.
    """
    _check_name(name)
    if replace:
        drop_table(spark, name)
    opts = {**ZONE_CSV_READ, "header": "true" if header else "false"}
    opt_sql = ", ".join(f"{k} {_sql_text(v)}" for k, v in opts.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING csv OPTIONS ({opt_sql}) LOCATION {_sql_text(location)}"
        f" TBLPROPERTIES ('{TEXT_FORM}' = 'true')"
    )
    return read_table(spark, name)


def _aligned(df: DataFrame, target: DataFrame) -> DataFrame:
    """Select ``df``'s columns by position, cast to the target table's types."""
    if len(df.columns) != len(target.columns):
        raise ValueError(f"{len(df.columns)} columns cannot fill a table of {len(target.columns)}")
    return df.select(
        *[qcol(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, target.schema.fields)]
    )


def _insert(df: DataFrame, name: str, overwrite: bool) -> None:
    rows = _aligned(df, df.sparkSession.table(_check_name(name)))
    (to_lines(rows) if _in_lines(df.sparkSession, name) else rows).write.insertInto(name, overwrite=overwrite)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace a table's rows, keeping its definition; columns bind by position."""
    _insert(df, name, True)


def replace_rows(df: DataFrame, name: str, staging: str) -> DataFrame:
    """Replace a table's rows with ``df``, which may read the same table; the definition stays.

    The new rows are first written whole to ``staging``. If the replacement breaks
    off, they are still there and ``overwrite_table`` can be run again from them.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(staging)
    overwrite_table(spark.read.schema(df.schema).parquet(staging), name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table; columns bind by position."""
    _insert(df, name, False)


def load_files(spark: SparkSession, path: str, name: str) -> None:
    """Append the files under ``path`` to a table of the same format (the files are read, not moved)."""
    target = spark.table(_check_name(name))
    fmt = (spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Provider").select("data_type").first() or [None])[0]
    if fmt == "csv":
        src = read_zone_csv(spark, path, target.schema)
    else:
        src = spark.read.schema(target.schema).format(fmt or "parquet").load(path)
    append_table(src, name)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace both rows and definition of a table (external when ``path`` is given)."""
    w = df.write.format(fmt).mode("overwrite")
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(_check_name(name))
    return df.sparkSession.table(name)


def append_or_create(df: DataFrame, name: str, location: str) -> None:
    """Append to table ``name``; when it does not exist yet, create it as an
    external Parquet table at ``location`` holding these rows."""
    spark = df.sparkSession
    if spark.catalog.tableExists(_check_name(name)):
        append_table(df, name)
    else:
        df.write.format("parquet").option("path", location).saveAsTable(name)
