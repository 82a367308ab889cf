"""Staff CSV drops: batch cleansing of a folder, and the streaming ingestion
and deduplication of files as they arrive.

Records carry the header ``Name, GENDER, Salary, Hire_Date`` in whatever case
it was sent; names are trimmed and lower-cased first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict
from refinery.operators.cleanse import dedup, fill_nulls
from refinery.operators.columns import normalize_headers
from refinery.operators.quality import shape
from refinery.session import Workspace
from refinery.sources.files import write_csv, write_parquet
from refinery.streaming.files import ARRIVING_CSV, dedup_stream, ingest_files, stream_parquet

RECORD_COLUMNS = ["name", "gender", "salary", "hire_date"]
RECORD_SCHEMA = "Name STRING, GENDER STRING, Salary STRING, Hire_Date STRING"
# Defaults for missing record fields.
DEFAULTS = {"name": "no_name", "gender": "unknown", "salary": "0"}


def csv_files_only(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rows of files whose name ends with ``.csv`` (case-sensitive)."""
    return df.where(F.col(file_col).endswith(".csv"))


def records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four record fields under normalised names (file facts dropped unless kept)."""
    fields = [c for c in df.columns if c.strip().lower() in RECORD_COLUMNS]
    return normalize_headers(df.select(*keep, *fields)).select(*keep, *RECORD_COLUMNS)


def fill_and_parse(df: DataFrame) -> DataFrame:
    """NULL defaults, and hire_date as DATE when exactly a valid yyyy-MM-dd date."""
    return fill_nulls(df, DEFAULTS).withColumn("hire_date", iso_date_strict("hire_date"))


def cleanse_staff(drops: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Identical records kept once (before filling), then defaults and date parsing."""
    return fill_and_parse(dedup(records(csv_files_only(drops, file_col))))


def read_staff_folder(spark: SparkSession, src: str) -> DataFrame:
    """Batch read of the ``*.csv`` staff files of a folder, with their paths."""
    return (
        spark.read.schema(RECORD_SCHEMA).options(**ARRIVING_CSV).option("pathGlobFilter", "*.csv")
        .csv(src).withColumn("file_name", F.col("_metadata.file_path"))
    )


@dataclass
class StaffRun:
    cleansed: DataFrame
    shapes: DataFrame


def staff_csv_job(drops: DataFrame, ws: Workspace, dst: str | None = None) -> StaffRun:
    """Cleanse, report shape before and after, write header CSV replacing earlier output."""
    spark = ws.spark
    out = dst or ws.zone("output/staff_clean")
    before = records(csv_files_only(drops))
    cleansed = fill_and_parse(dedup(before))
    write_csv(cleansed, out, mode="overwrite")
    shapes_zone = ws.zone("reports/staff_shape")
    write_parquet(
        shape(before).withColumn("stage", F.lit("before")).unionByName(shape(cleansed).withColumn("stage", F.lit("after"))),
        shapes_zone,
    )
    written = spark.read.schema("name STRING, gender STRING, salary STRING, hire_date DATE").options(**ARRIVING_CSV).csv(out)
    return StaffRun(cleansed=written, shapes=spark.read.parquet(shapes_zone))


def staff_csv_cleanse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="staff")
    return staff_csv_job(spark.read.parquet(f"{data_dir.rstrip('/')}/staff_drops.parquet"), ws).cleansed


def staff_file_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving staff records, each taken once with its file, cleansed and appended to a sink."""
    ws = Workspace.create(spark, prefix="staff-ingest")
    arriving = csv_files_only(stream_parquet(spark, f"{data_dir.rstrip('/')}/staff_drops.parquet"))
    sink = ws.published("staff_records")
    ingest_files(records(arriving, keep=("file_name",)), sink, ws.zone("checkpoints/staff_ingest"), fill_and_parse).awaitTermination()
    return spark.read.parquet(sink)


def staff_stream_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staff record of all arriving files once."""
    ws = Workspace.create(spark, prefix="staff-dedup")
    arriving = records(csv_files_only(stream_parquet(spark, f"{data_dir.rstrip('/')}/staff_drops.parquet")))
    sink = ws.published("staff_distinct")
    dedup_stream(arriving, RECORD_COLUMNS, sink, ws.zone("checkpoints/staff_dedup"), state_partitions=spark.sparkContext.defaultParallelism).awaitTermination()
    return spark.read.parquet(sink)


# DuckDB form of the ingested staff rows (every .csv record, repeats kept).
STAFF_FILE_INGEST_SQL = """
SELECT file_name, COALESCE(Name, 'no_name') AS name, COALESCE(GENDER, 'unknown') AS gender,
       COALESCE(Salary, '0') AS salary,
       CASE WHEN regexp_full_match(Hire_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(Hire_Date, '%Y-%m-%d') AS DATE) END AS hire_date
FROM staff_drops WHERE file_name LIKE '%.csv'
"""

# DuckDB form of the distinct staff records.
STAFF_STREAM_DEDUP_SQL = """
SELECT DISTINCT Name AS name, GENDER AS gender, Salary AS salary, Hire_Date AS hire_date
FROM staff_drops WHERE file_name LIKE '%.csv'
"""

# DuckDB form of the batch cleanse over a view named staff_drops.
STAFF_CSV_CLEANSE_SQL = """
SELECT COALESCE(Name, 'no_name') AS name, COALESCE(GENDER, 'unknown') AS gender, COALESCE(Salary, '0') AS salary,
       CASE WHEN regexp_full_match(Hire_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(Hire_Date, '%Y-%m-%d') AS DATE) END AS hire_date
FROM (SELECT DISTINCT Name, GENDER, Salary, Hire_Date FROM staff_drops WHERE file_name LIKE '%.csv') d
"""
