"""Hand-kept employee sheet: split good from bad rows, repair with fixed
defaults, reunite, check, deduplicate by ID and publish.

Input columns (all text except ID and Experience): ID, Name, Age, Email,
Salary, Joining_Date, Status, Department, Experience, LOCATION.

Good and bad rows are complements: a row is bad exactly when it is not good,
so every input row lands on one side, whatever NULLs it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict
from refinery.functions.numeric import digits_int
from refinery.operators import rules as R
from refinery.operators.cleanse import dedup_keep_nulls, fill_blanks, fill_nulls, repair_domain, repair_pattern
from refinery.operators.quality import any_broken, named_counts, tag_violations, valid_rows
from refinery.operators.relational import left_join
from refinery.session import Workspace
from refinery.sources.files import read_zone_csv, write_csv, write_parquet
from refinery.sources.tables import create_text_table, save_table

# E-mail pattern of the employee sheet.
EMAIL_EMPLOYEE = "^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9-.]+$"
POSITIVE_DIGITS = "^[0-9]*[1-9][0-9]*\\z"  # $ would also match before a final line break

SHEET_COLUMNS = ["ID", "Name", "Age", "Email", "Salary", "Joining_Date", "Status", "Department", "Experience", "LOCATION"]
REPAIRED_SCHEMA = (
    "ID BIGINT, Name STRING, Age INT, Email STRING, Salary INT, Joining_Date DATE, "
    "Status STRING, Department STRING, Experience INT, LOCATION STRING"
)

# Defaults given to NULL fields of bad rows before the general repairs.
BAD_ROW_DEFAULTS = {
    "ID": 102, "Age": "25", "Salary": "30000", "Status": "Active",
    "Experience": 1, "Joining_Date": "2021-05-10", "LOCATION": "India",
}
# Replacement values of the general repairs.
DEFAULT_JOINING_DATE = "2024-07-08"
DEFAULT_SALARY = 30000
DEFAULT_NAME = "Unknown"
DEFAULT_AGE = 25
DEFAULT_STATUS = "Active"
DEFAULT_DEPARTMENT = "Engineering"
DEFAULT_EMAIL = "unknown@email.com"
DEFAULT_EXPERIENCE = 1
STATUS_DOMAIN = ["Active", "Inactive"]
SOURCE_ID = "source_id"
# Rows per ID beyond which the review join spreads that ID over several tasks
# (bad rows without an ID all receive the same default ID).
HOT_ID_ROWS = 100_000


def sheet_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/employees_dirty.parquet"


def entry_rules() -> list[R.Rule]:
    """A row breaking any of these is bad (NULL Email and NULL Salary included)."""
    return [
        R.required("Age", "age_missing"),
        R.matches("Email", EMAIL_EMPLOYEE, "email_invalid", flag_null=True),
        R.matches("Salary", POSITIVE_DIGITS, "salary_invalid", flag_null=True),
        R.custom("joining_date_missing", F.col("Joining_Date").isNull() | (F.col("Joining_Date") == "")),
    ]


def bad_records(sheet: DataFrame) -> DataFrame:
    return tag_violations(sheet.select(*SHEET_COLUMNS), entry_rules(), "bad_record", "Corrupt")


def good_records(sheet: DataFrame) -> DataFrame:
    return valid_rows(sheet.select(*SHEET_COLUMNS), entry_rules())


def repair(rows: DataFrame) -> DataFrame:
    """General repairs applied to every row; output has the repaired types.

    Columns beyond the sheet's ten are carried through unchanged.
    """
    c = F.col
    extra = [x for x in rows.columns if x not in SHEET_COLUMNS]
    rows = fill_blanks(rows, {"Name": DEFAULT_NAME, "Department": DEFAULT_DEPARTMENT})
    salary = F.when(c("Salary").rlike(POSITIVE_DIGITS), (c("Salary")).try_cast("int"))
    return rows.select(
        c("ID").cast("bigint").alias("ID"),
        "Name",
        digits_int("Age", DEFAULT_AGE).alias("Age"),
        F.coalesce(repair_pattern("Email", EMAIL_EMPLOYEE, DEFAULT_EMAIL), F.lit(DEFAULT_EMAIL)).alias("Email"),
        F.when(c("Salary").rlike(POSITIVE_DIGITS), salary).otherwise(F.lit(DEFAULT_SALARY)).alias("Salary"),
        F.coalesce(iso_date_strict("Joining_Date"), F.lit(DEFAULT_JOINING_DATE).cast("date")).alias("Joining_Date"),
        repair_domain("Status", STATUS_DOMAIN, DEFAULT_STATUS).alias("Status"),
        "Department",
        F.when(c("Experience") < 0, F.lit(DEFAULT_EXPERIENCE)).otherwise(c("Experience")).cast("int").alias("Experience"),
        c("LOCATION"),
        *extra,
    )


def repaired_bad_rows(sheet: DataFrame) -> DataFrame:
    """Bad rows with NULL defaults, then the general repairs."""
    return repair(fill_nulls(bad_records(sheet).drop("bad_record"), BAD_ROW_DEFAULTS))


def repaired_rows(sheet: DataFrame) -> DataFrame:
    """Every row repaired, before deduplication, with the original ID in ``source_id``.

    One pass: bad rows get their NULL defaults through a per-row condition
    instead of a split and a union, so the sheet is scanned once.
    """
    rows = sheet.select(*SHEET_COLUMNS)
    bad = any_broken(entry_rules())
    types = {f.name: f.dataType for f in rows.schema.fields}
    filled = rows.withColumn(SOURCE_ID, F.col("ID")).withColumns(
        {
            c: F.when(bad, F.coalesce(F.col(c), F.lit(v).cast(types[c]))).otherwise(F.col(c))
            for c, v in BAD_ROW_DEFAULTS.items()
        }
    )
    return repair(filled)


def repair_report(repaired: DataFrame) -> DataFrame:
    """Rows failing each check of the repaired data, 0 included (one scan)."""
    c = F.col
    checks = {f"null_{k}": F.count_if(c(k).isNull()) for k in ["ID", "Name", "Age", "Email", "Salary", "Joining_Date"]}
    checks.update(
        {
            "email_pattern": F.count_if(c("Email").isNotNull() & ~c("Email").rlike(EMAIL_EMPLOYEE)),
            "salary_not_positive": F.count_if(c("Salary") <= 0),
            "age_outside_18_100": F.count_if((c("Age") < 18) | (c("Age") > 100)),
            "date_unparsed": F.count_if(c("Joining_Date").isNull()),
            "status_outside_domain": F.count_if(c("Status").isNull() | ~c("Status").isin(STATUS_DOMAIN)),
        }
    )
    return named_counts(repaired, checks)


@dataclass
class RepairRun:
    published: DataFrame
    good: DataFrame
    bad: DataFrame
    report: DataFrame


def repair_employees(
    sheet: DataFrame,
    ws: Workspace,
    staging_table: str = "employees_repaired",
    final_table: str = "employees_clean",
) -> RepairRun:
    """Write good and tagged bad rows as CSV, stage repaired rows in a header-aware
    CSV table, report the checks, keep one row per source ID (rows without one
    all stay) and publish to a table location of its own."""
    spark = ws.spark
    good_zone, bad_zone = ws.zone("output/good_records"), ws.zone("output/bad_records")
    write_csv(good_records(sheet), good_zone, zone=True)
    write_csv(bad_records(sheet), bad_zone, zone=True)

    staging = ws.zone("staging/employees_repaired")
    write_csv(repaired_rows(sheet), staging, zone=True)
    staged = create_text_table(spark, ws.table(staging_table), f"{REPAIRED_SCHEMA}, {SOURCE_ID} BIGINT", staging, header=True)

    report_zone = ws.zone("reports/employee_repair")
    write_parquet(repair_report(staged.drop(SOURCE_ID)), report_zone)

    final = dedup_keep_nulls(staged, SOURCE_ID).drop(SOURCE_ID)
    published = save_table(final, final_table, "parquet", path=ws.published("employees_clean"))
    return RepairRun(
        published=published,
        good=read_zone_csv(spark, good_zone, GOOD_SCHEMA),
        bad=read_zone_csv(spark, bad_zone, f"{GOOD_SCHEMA}, bad_record STRING"),
        report=spark.read.parquet(report_zone),
    )


GOOD_SCHEMA = (
    "ID BIGINT, Name STRING, Age STRING, Email STRING, Salary STRING, Joining_Date STRING, "
    "Status STRING, Department STRING, Experience INT, LOCATION STRING"
)


# ---------------------------------------------------------------- queries


def bad_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_records(spark.read.parquet(sheet_path(data_dir)))


def good_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_records(spark.read.parquet(sheet_path(data_dir)))


def repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="employee-repair")
    return repair_employees(spark.read.parquet(sheet_path(data_dir)), ws, final_table=ws.table("employees_clean")).published


def repair_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_report(repaired_rows(spark.read.parquet(sheet_path(data_dir))).drop(SOURCE_ID))


def good_repaired_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = spark.read.parquet(sheet_path(data_dir))
    return left_join(good_records(sheet), repaired_bad_rows(sheet), ["ID"], "_repaired", task_rows=HOT_ID_ROWS)


def unparsed_dates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joining dates as written that are no valid yyyy-MM-dd date, with their rows, before any repair."""
    sheet = spark.read.parquet(sheet_path(data_dir))
    return sheet.where(iso_date_strict("Joining_Date").isNull()).groupBy("Joining_Date").agg(F.count("*").alias("employees"))


UNPARSED_DATES_SQL = """
SELECT Joining_Date, count(*) AS employees FROM employees_dirty
WHERE Joining_Date IS NULL OR NOT regexp_full_match(Joining_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(Joining_Date, '%Y-%m-%d') IS NULL
GROUP BY Joining_Date
"""


# DuckDB forms, over a view named employees_dirty.
_GOOD_SQL_PREDICATE = """(Age IS NOT NULL
  AND Email IS NOT NULL AND regexp_matches(Email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9.-]+$')
  AND Salary IS NOT NULL AND regexp_matches(Salary, '^[0-9]*[1-9][0-9]*$')
  AND Joining_Date IS NOT NULL AND Joining_Date <> '')"""

EMPLOYEE_GOOD_RECORDS_SQL = f"SELECT * FROM employees_dirty WHERE {_GOOD_SQL_PREDICATE}"

EMPLOYEE_BAD_RECORDS_SQL = (
    f"SELECT *, 'Corrupt' AS bad_record FROM employees_dirty WHERE NOT COALESCE({_GOOD_SQL_PREDICATE}, FALSE)"
)

_REPAIRED_BAD_SQL = f"""
SELECT COALESCE(ID, 102) AS ID, Name, COALESCE(Age, '25') AS Age, Email, COALESCE(Salary, '30000') AS Salary,
       COALESCE(Joining_Date, '2021-05-10') AS Joining_Date, COALESCE(Status, 'Active') AS Status, Department,
       COALESCE(Experience, 1) AS Experience, COALESCE(LOCATION, 'India') AS LOCATION, ID AS source_id
FROM employees_dirty WHERE NOT COALESCE({_GOOD_SQL_PREDICATE}, FALSE)
"""

_REPAIR_SQL = """
SELECT CAST(ID AS BIGINT) AS ID,
       CASE WHEN Name IS NULL OR trim(Name) = '' THEN 'Unknown' ELSE Name END AS Name,
       CASE WHEN regexp_full_match(trim(Age), '[0-9]+') THEN COALESCE(TRY_CAST(trim(Age) AS INTEGER), 25)
            ELSE 25 END AS Age,
       CASE WHEN Email IS NOT NULL AND regexp_matches(Email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9.-]+$')
            THEN Email ELSE 'unknown@email.com' END AS Email,
       CASE WHEN regexp_full_match(Salary, '[0-9]*[1-9][0-9]*') THEN TRY_CAST(Salary AS INTEGER)
            ELSE 30000 END AS Salary,
       COALESCE(CASE WHEN regexp_full_match(Joining_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(Joining_Date, '%Y-%m-%d') AS DATE) END, DATE '2024-07-08') AS Joining_Date,
       CASE WHEN Status IN ('Active', 'Inactive') THEN Status ELSE 'Active' END AS Status,
       CASE WHEN Department IS NULL OR trim(Department) = '' THEN 'Engineering' ELSE Department END AS Department,
       CAST(CASE WHEN Experience < 0 THEN 1 ELSE Experience END AS INTEGER) AS Experience,
       LOCATION, source_id
FROM ({rows}) u
"""

REPAIRED_BAD_ROWS_SQL = _REPAIR_SQL.replace("{rows}", _REPAIRED_BAD_SQL)

REPAIRED_ROWS_SQL = _REPAIR_SQL.replace(
    "{rows}", f"SELECT *, ID AS source_id FROM employees_dirty WHERE {_GOOD_SQL_PREDICATE} UNION ALL {_REPAIRED_BAD_SQL}"
)

_REPORT_CHECKS = [
    ("null_ID", "ID IS NULL"), ("null_Name", "Name IS NULL"), ("null_Age", "Age IS NULL"),
    ("null_Email", "Email IS NULL"), ("null_Salary", "Salary IS NULL"), ("null_Joining_Date", "Joining_Date IS NULL"),
    ("email_pattern", "Email IS NOT NULL AND NOT regexp_matches(Email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\\.[a-zA-Z0-9.-]+$')"),
    ("salary_not_positive", "Salary <= 0"), ("age_outside_18_100", "Age < 18 OR Age > 100"),
    ("date_unparsed", "Joining_Date IS NULL"), ("status_outside_domain", "Status IS NULL OR Status NOT IN ('Active', 'Inactive')"),
]

EMPLOYEE_REPAIR_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM ({REPAIRED_ROWS_SQL}) r"
    for name, cond in _REPORT_CHECKS
)

_SHEET = ["ID", "Name", "Age", "Email", "Salary", "Joining_Date", "Status", "Department", "Experience", "LOCATION"]

EMPLOYEE_GOOD_REPAIRED_JOIN_SQL = (
    "SELECT "
    + ", ".join(f"g.{c}" for c in _SHEET)
    + ", "
    + ", ".join(f"b.{c} AS {c}_repaired" for c in _SHEET)
    + f" FROM ({EMPLOYEE_GOOD_RECORDS_SQL}) g LEFT JOIN ({REPAIRED_BAD_ROWS_SQL}) b ON g.ID = b.ID"
)
