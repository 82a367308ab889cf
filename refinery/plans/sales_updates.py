"""Landed files of new and corrected sales, merged into the sales table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict
from refinery.operators.csv_types import fits
from refinery.operators.landed_csv import field, fields, named_records
from refinery.operators.upsert import upsert
from refinery.plans.landing import landed_path
from refinery.plans.retail import SALES_COLUMNS, sales_path
from refinery.session import Workspace
from refinery.sources.files import write_parquet
from refinery.sources.tables import replace_rows, save_table

#: Column of the landed files: column of the sales table and its type.
FIELDS = {
    "transaction_id": ("Transaction_Id", "BIGINT"), "date": ("Date", "DATE"), "customer_id": ("Customer_Id", "STRING"),
    "product_category": ("Product_Category", "STRING"), "quantity": ("Quantity", "INT"),
    "price_per_unit": ("Price_Per_unit", "INT"), "total_amount": ("Total_Amount", "INT"),
}


def _typed(text: Column, kind: str) -> Column:
    return iso_date_strict(text) if kind == "DATE" else text.try_cast(kind)


def read_changes(files: DataFrame) -> DataFrame:
    """Every landed record in the sales table's columns, with file_path, pos, record and ``faults``.

    Fields are found by their file's header; empty ones are NULL. A record has
    faults if its number of fields isn't that of the header, its transaction_id
    is empty, or a field doesn't fit its type.
    """
    texts = named_records(files).where("pos > 0").select(
        "file_path", "pos", "record", (F.size(fields(F.col("record"))) != F.size("header")).alias("uneven"),
        *[F.nullif(field(name), F.lit("")).alias(name) for name in FIELDS])
    faults = [F.when(F.col("uneven"), "field_count"), F.when(F.col("transaction_id").isNull(), "transaction_id_missing")]
    faults += [F.when(F.col(name).isNotNull() & ~fits(F.col(name), kind), f"{name}_type") for name, (_, kind) in FIELDS.items()]
    return texts.select("file_path", "pos", "record", *[_typed(F.col(name), kind).alias(to) for name, (to, kind) in FIELDS.items()], F.array_compact(F.array(*faults)).alias("faults"))


@dataclass
class UpdateRun:
    table: DataFrame
    rejected: DataFrame


def merge_landed_sales(landing: str, table: str, ws: Workspace) -> UpdateRun:
    """Merge the files of a landing zone of this run into ``table`` and consume the zone.

    The files (file_path, content) are parsed once; rejected records are kept in a
    quarantine with their file and faults. Of the records of one sale the last
    wins, by file path and place in the file. The zone is removed only after the table's rows are
    replaced, so a run that breaks off can start again; merging the same files
    again changes nothing.
    """
    spark = ws.spark
    parsed = ws.zone("staging/sales_changes")
    changes = read_changes(spark.read.parquet(landing)).withColumn("rejected", F.size("faults") > 0)
    write_parquet(changes, parsed, partition_by=["rejected"])
    read = spark.read.schema(changes.schema).parquet(parsed)

    quarantine = ws.published("quarantine/sales_changes")
    write_parquet(read.where("rejected").select("file_path", "pos", "record", "faults"), quarantine)

    sets = [to for to, _ in FIELDS.values() if to != "Transaction_Id"]
    merged = upsert(spark.table(table), read.where("NOT rejected"), "Transaction_Id", [F.col("file_path"), F.col("pos")], sets)
    replaced = replace_rows(merged, table, ws.zone("staging/sales"))
    ws.remove(landing)
    return UpdateRun(replaced, spark.read.parquet(quarantine))


def landed_sales_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="sales-updates")
    table = ws.table("sales")
    save_table(spark.read.parquet(sales_path(data_dir)).select(*SALES_COLUMNS), table, path=ws.published("sales"))
    landing = ws.zone("landing/sales_files")
    write_parquet(spark.read.parquet(landed_path(data_dir)).select("file_path", "content"), landing)
    return merge_landed_sales(landing, table, ws).table


# DuckDB form of the merged table; fields as in the landed records' SQL.
LANDED_SALES_UPSERT_SQL = r"""
WITH files AS (
  SELECT file_path, list_filter(regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*(?:""[^"]*)*")+'), lambda r: NOT regexp_full_match(r, '[ \t]*')) AS recs
  FROM landed_files
), lines AS (
  SELECT file_path, unnest(recs[2:]) AS rec, unnest(range(2, len(recs) + 1)) AS pos FROM files
), cut AS (
  SELECT file_path, pos, list_transform(regexp_extract_all(rec || ',', '((?:[^",]|"[^"]*(?:""[^"]*)*")*),', 1),
    lambda f: CASE WHEN f LIKE '"%"' THEN replace(substr(f, 2, len(f) - 2), '""', '"') ELSE f END) AS f FROM lines
), typed AS (
  SELECT file_path, pos, f, TRY_CAST(f[1] AS BIGINT) AS id, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS day,
         TRY_CAST(f[5] AS INTEGER) AS q, TRY_CAST(f[6] AS INTEGER) AS p, TRY_CAST(f[7] AS INTEGER) AS t FROM cut
), accepted AS (
  SELECT id, day, NULLIF(f[3], '') AS customer, NULLIF(f[4], '') AS category, q, p, t,
         row_number() OVER (PARTITION BY id ORDER BY file_path DESC, pos DESC) AS place
  FROM typed
  WHERE len(f) = 7 AND regexp_full_match(f[1], '-?[0-9]+') AND id IS NOT NULL
    AND (f[2] = '' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day IS NOT NULL))
    AND (f[5] = '' OR (regexp_full_match(f[5], '-?[0-9]+') AND q IS NOT NULL))
    AND (f[6] = '' OR (regexp_full_match(f[6], '-?[0-9]+') AND p IS NOT NULL))
    AND (f[7] = '' OR (regexp_full_match(f[7], '-?[0-9]+') AND t IS NOT NULL))
), last AS (SELECT * FROM accepted WHERE place = 1), sales AS (SELECT DISTINCT * FROM retail_sales)
SELECT COALESCE(s.Transaction_Id, l.id) AS Transaction_Id, CASE WHEN l.id IS NULL THEN s.Date ELSE l.day END AS Date,
       CASE WHEN l.id IS NULL THEN s.Customer_Id ELSE l.customer END AS Customer_Id, s.Gender, s.Age,
       CASE WHEN l.id IS NULL THEN s.Product_Category ELSE l.category END AS Product_Category,
       CASE WHEN l.id IS NULL THEN s.Quantity ELSE l.q END AS Quantity,
       CASE WHEN l.id IS NULL THEN s.Price_Per_unit ELSE l.p END AS Price_Per_unit,
       CASE WHEN l.id IS NULL THEN s.Total_Amount ELSE l.t END AS Total_Amount
FROM sales s FULL JOIN last l ON s.Transaction_Id = l.id
"""
