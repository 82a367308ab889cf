"""JDBC sources and sinks: parallel range reads, table listing, overwrite and append.

Credentials are supplied by the caller (never stored here) and errors
propagate. A read is split into ``partitions`` key ranges when a numeric
partition column is given; the bounds only decide the split, every row is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    properties: dict = field(default_factory=dict)  # user, password, driver, ...


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    partitions: int = 1,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table; with ``partition_column`` it is read as ``partitions`` parallel key ranges.

    Range bounds come from a MIN/MAX query pushed to the database, so no table
    statistics are needed and no row is left out.
    """
    def reader():
        # a fresh reader each time: DataFrameReader options accumulate
        return spark.read.format("jdbc").options(url=url, fetchsize=str(fetch_size), **(properties or {}))

    if partition_column and partitions > 1:
        bounds = (
            reader()
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is not None and bounds[0] is not None:
            return (
                reader()
                .option("dbtable", table)
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", str(partitions))
                .load()
            )
    return reader().option("dbtable", table).load()


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict | None = None, catalog_table: str = "information_schema.tables") -> DataFrame:
    """Table names of one schema, read from the database's catalog table."""
    cat = spark.read.format("jdbc").options(url=url, dbtable=catalog_table, **(properties or {})).load()
    cols = {c.lower(): c for c in cat.columns}
    return cat.where(F.col(cols["table_schema"]) == schema).select(F.col(cols["table_name"]).alias("table_name"))


def write_jdbc(
    df: DataFrame, target: JdbcTarget, mode: str = "append", batch_size: int = 10000, max_connections: int = 32
) -> None:
    """Write to a database table; ``overwrite`` replaces it, ``append`` adds rows (a rerun adds them again).

    At most ``max_connections`` tasks write at once (Spark coalesces to that many
    partitions), so a wide cluster does not flood the database with connections.
    """
    w = (
        df.write.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
    )
    for k, v in target.properties.items():
        w = w.option(k, v)
    w.mode(mode).save()
