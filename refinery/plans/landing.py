"""Landed sales CSV files: per-file shape, and profile-and-load of their records.

The landing folder is given as a table with one row per file (``file_path``,
``content``). Records are parsed in place with built-in expressions, typed,
profiled with distributed aggregates and appended to a target table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from refinery.functions.dates import iso_date_strict
from refinery.operators.csv_types import infer_types
from refinery.operators.landed_csv import csv_shape, header_names, parse_records, snake_columns
from refinery.operators.profile import reports_from_wide, wide_profile, with_quartiles
from refinery.session import Workspace
from refinery.sources.files import write_parquet
from refinery.sources.jdbc import JdbcTarget, write_jdbc
from refinery.sources.tables import append_or_create

# Header of the landed sales files, as sent.
SALES_HEADER = ["Transaction_Id", "Date", "Customer_Id", "Product Category", "Quantity", "Price per Unit", "Total Amount"]
TYPES = {
    "transaction_id": "bigint", "date": "date", "customer_id": "string", "product_category": "string",
    "quantity": "int", "price_per_unit": "int", "total_amount": "int",
}


def landed_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/landed_files.parquet"


def typed_records(files: DataFrame) -> DataFrame:
    """Data records of all files with normalised names and types (bad values NULL)."""
    names = snake_columns(SALES_HEADER)
    text = parse_records(files, names)
    return text.select(
        *[
            (iso_date_strict(c) if t == "date" else F.col(c) if t == "string" else F.col(c).try_cast(t)).alias(c)
            for c, t in TYPES.items()
        ]
    )


@dataclass
class LoadRun:
    loaded: DataFrame
    profile: DataFrame
    columns: DataFrame
    widths: DataFrame
    null_columns: DataFrame
    header_mismatch: DataFrame


def profile_and_load(files: DataFrame, ws: Workspace, target: str = "landed_sales", jdbc: JdbcTarget | None = None) -> LoadRun:
    """Parse and type the records, write profile reports (and the files whose header
    is not the expected layout, since fields bind by position), append the records."""
    spark = ws.spark
    batch_zone = ws.zone("staging/landed_sales")
    write_parquet(typed_records(files), batch_zone)
    batch = spark.read.parquet(batch_zone)

    # every per-column measure in one scan of the batch, written once
    wide_zone = ws.zone("reports/wide_profile")
    write_parquet(wide_profile(batch), wide_zone)
    derived = reports_from_wide(spark.read.parquet(wide_zone), batch.schema)
    numeric = [f.name for f in batch.schema.fields if isinstance(f.dataType, NumericType)]

    expected = F.array(*[F.lit(c) for c in snake_columns(SALES_HEADER)])
    reports = {
        "header_mismatch": header_names(files).where(F.col("header") != expected),
        "profile": with_quartiles(derived["moments"], batch, numeric),
        "columns": derived["columns"],
        "widths": derived["widths"],
        "null_columns": derived["null_columns"],
    }
    zones = {}
    for name, df in reports.items():
        zones[name] = ws.zone(f"reports/{name}")
        write_parquet(df, zones[name])

    if jdbc is not None:
        write_jdbc(batch, jdbc, "append")
    else:
        append_or_create(batch, target, ws.published(f"{target}"))
    return LoadRun(
        batch, *(spark.read.parquet(zones[n]) for n in ["profile", "columns", "widths", "null_columns", "header_mismatch"])
    )


def csv_file_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_shape(spark.read.parquet(landed_path(data_dir)))


def csv_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type for each column of the landed files, to declare a table before loading them."""
    return infer_types(spark.read.parquet(landed_path(data_dir)))


def profile_and_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="landed")
    return profile_and_load(spark.read.parquet(landed_path(data_dir)), ws, ws.table("landed_sales")).loaded


# RE2 forms of the record and quoted-field patterns, for DuckDB.
_RECORD_RE2 = '(?:[^"\\r\\n]|"[^"]*(?:""[^"]*)*")+'
_QUOTED_RE2 = '"[^"]*(?:""[^"]*)*"'

_RECORDS_SQL = f"""
SELECT file_path,
       list_filter(regexp_extract_all(content, '{_RECORD_RE2}'), lambda r: NOT regexp_full_match(r, '[ \\t]*')) AS recs
FROM landed_files
"""

# DuckDB form of the per-file shape.
CSV_FILE_PROFILE_SQL = f"""
SELECT file_path, CAST(greatest(len(recs) - 1, 0) AS BIGINT) AS records,
       CAST(CASE WHEN len(recs) > 0 THEN len(string_split(regexp_replace(recs[1], '{_QUOTED_RE2}', '', 'g'), ',')) ELSE 0 END
            AS INTEGER) AS header_columns,
       len(recs) = 0 AS is_empty
FROM ({_RECORDS_SQL}) r
"""

_FIELD = (
    "CASE WHEN f[{i}] LIKE '\"%\"' AND len(f[{i}]) >= 2 THEN replace(substr(f[{i}], 2, len(f[{i}]) - 2), '\"\"', '\"') "
    "ELSE f[{i}] END"
)

# DuckDB form of the typed records of all files.
PROFILE_AND_LOAD_SQL = f"""
WITH r AS (SELECT unnest(recs[2:]) AS rec FROM ({_RECORDS_SQL}) x),
f AS (SELECT regexp_extract_all(rec || ',', '("[^"]*(?:""[^"]*)*"|[^",]*),', 1) AS f FROM r),
t AS (SELECT {", ".join(f"NULLIF({_FIELD.format(i=i + 1)}, '') AS c{i + 1}" for i in range(7))} FROM f)
SELECT TRY_CAST(c1 AS BIGINT) AS transaction_id,
       CASE WHEN regexp_full_match(c2, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(c2, '%Y-%m-%d') AS DATE) END AS date,
       c3 AS customer_id, c4 AS product_category,
       TRY_CAST(c5 AS INTEGER) AS quantity, TRY_CAST(c6 AS INTEGER) AS price_per_unit, TRY_CAST(c7 AS INTEGER) AS total_amount
FROM t
"""

_CELLS_SQL = f"""
SELECT file_path, i, list_transform(regexp_extract_all(recs[i] || ',', '((?:[^",]|"[^"]*(?:""[^"]*)*")*),', 1),
         lambda f: CASE WHEN f LIKE '"%"' THEN replace(substr(f, 2, len(f) - 2), '""', '"') ELSE f END) AS f
FROM (SELECT file_path, recs, unnest(range(1, len(recs) + 1)) AS i FROM ({_RECORDS_SQL}) r) x
"""

# DuckDB form of the inferred types.
LANDED_CSV_SCHEMA_SQL = f"""
WITH cells AS ({_CELLS_SQL}),
heads AS (SELECT file_path, list_transform(f, lambda h: replace(lower(trim(h, ' ')), ' ', '_')) AS names FROM cells WHERE i = 1),
known AS (SELECT name, COUNT(DISTINCT file_path) AS files FROM (SELECT file_path, unnest(names) AS name FROM heads) n GROUP BY name),
vals AS (SELECT unnest(names) AS name, unnest(f[1:len(names)]) AS v FROM cells JOIN heads USING (file_path) WHERE i > 1)
SELECT k.name AS column_name, k.files, COUNT(v) AS non_empty,
       CASE WHEN COUNT(v) = 0 THEN 'STRING'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'INT'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'BIGINT'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) THEN 'DOUBLE'
            WHEN bool_and(regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL) THEN 'DATE'
            ELSE 'STRING' END AS inferred_type
FROM known k LEFT JOIN (SELECT name, v FROM vals WHERE v <> '') f ON f.name = k.name
GROUP BY k.name, k.files
"""
