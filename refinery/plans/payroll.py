"""Employee payroll jobs: department totals with a run stamp, and the employee
warehouse (typed raw table, short gender codes, repeatable NULL injection,
quality report, publication).

Input columns (the employee export): id, employee_id, department_id, name,
age, gender, salary, hire_date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict
from refinery.functions.recode import recode
from refinery.operators.columns import inject_nulls, stamp
from refinery.operators.quality import cardinality, duplicate_rows, named_counts, null_columns, union_reports
from refinery.session import Workspace
from refinery.sources.files import write_csv, write_parquet
from refinery.sources.tables import create_text_table, save_table

EXPORT_SCHEMA = (
    "id BIGINT, employee_id BIGINT, department_id INT, name STRING, age INT, "
    "gender STRING, salary DECIMAL(10,2), hire_date STRING"
)
STAGED_COLUMNS = ["sn_id", "emp_id", "dept_id", "emp_name", "emp_age", "emp_gender", "emp_salary", "emp_hireData"]
# Share of values blanked per staged column, and the default seed.
NULL_RATES = {"emp_salary": 0.2, "emp_gender": 0.1}
DEFAULT_SEED = 42


def employees_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/employees.parquet"


def department_totals(employees: DataFrame) -> DataFrame:
    """Per department_id (NULL is a group): headcount of non-NULL employee ids,
    total and mean salary and 20% tax, summed exactly as decimals then shown as DOUBLE."""
    salary = F.col("salary").cast("decimal(12,2)")
    return employees.groupBy(F.col("department_id").cast("int").alias("dept_id")).agg(
        F.count("employee_id").alias("no_of_emp_each_dept"),
        F.sum(salary).cast("double").alias("total_dept_salary"),
        F.avg(salary).cast("double").alias("avg_dept_salary"),
        F.sum(salary * F.lit(0.2).cast("decimal(2,1)")).cast("double").alias("total_dept_tax"),
    )


def department_payroll(employees: DataFrame, dst: str | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Department totals stamped with the run date and time; written as header CSV to ``dst``."""
    out = stamp(department_totals(employees), as_of)
    if dst:
        write_csv(out, dst, mode="overwrite")
    return out


def stage_employees(raw: DataFrame) -> DataFrame:
    """Rename to the staging layout, map gender to M/F (anything else NULL), salary to
    DOUBLE, and keep hire_date only when it is exactly a valid yyyy-MM-dd date."""
    return raw.select(
        F.col("id").alias("sn_id"),
        F.col("employee_id").alias("emp_id"),
        F.col("department_id").alias("dept_id"),
        F.col("name").alias("emp_name"),
        F.col("age").alias("emp_age"),
        recode("gender", {"Male": "M", "Female": "F"}).alias("emp_gender"),
        F.col("salary").cast("double").alias("emp_salary"),
        F.when(iso_date_strict("hire_date").isNotNull(), F.col("hire_date")).alias("emp_hireData"),
    )


def staged_quality_report(staged: DataFrame) -> DataFrame:
    """Row, NULL, duplicate, distinct-id, gender, salary and age checks, one row per check."""
    row_checks = {"rows": F.count(F.lit(1))}
    row_checks.update({f"null_{c}": F.count_if(F.col(c).isNull()) for c in STAGED_COLUMNS})
    row_checks.update(
        {
            "gender_outside_MF": F.count_if(F.col("emp_gender").isNotNull() & ~F.col("emp_gender").isin("M", "F")),
            "salary_negative": F.count_if(F.col("emp_salary") < 0),
            "age_outside_18_65": F.count_if((F.col("emp_age") < 18) | (F.col("emp_age") > 65)),
        }
    )
    rows = named_counts(staged, row_checks)
    dups = duplicate_rows(staged).select(F.lit("duplicate_rows").alias("check"), F.col("duplicate_rows").alias("violations"))
    ids = cardinality(staged, "sn_id", "d", "t").select(F.lit("distinct_sn_id").alias("check"), F.col("d").alias("violations"))
    return union_reports(rows, dups, ids)


@dataclass
class EmployeeWarehouseRun:
    staged: DataFrame
    report: DataFrame
    department_totals: DataFrame


def employee_warehouse(
    export: DataFrame,
    ws: Workspace,
    seed: int = DEFAULT_SEED,
    rates: dict[str, float] | None = None,
    raw_table: str = "employees_raw",
    final_table: str = "employees_staged",
) -> EmployeeWarehouseRun:
    """Land the export as header CSV, read it through a typed text table (header
    skipped), stage it, keep department totals, inject repeatable NULLs, write the
    quality report and publish the staged rows whatever the report says."""
    spark = ws.spark
    landing = ws.zone("raw/employees")
    write_csv(export.select(*[c.split()[0] for c in EXPORT_SCHEMA.split(", ")]), landing, zone=True)
    raw = create_text_table(spark, ws.table(raw_table), EXPORT_SCHEMA, landing, header=True)

    totals_zone = ws.zone("staging/department_totals")
    write_parquet(department_totals(raw), totals_zone)

    staged = inject_nulls(stage_employees(raw), rates or NULL_RATES, key="sn_id", seed=seed)
    published = save_table(staged, final_table, "parquet", path=ws.published("employees"))

    report_zone = ws.zone("reports/employee_quality")
    write_parquet(staged_quality_report(published), report_zone)
    return EmployeeWarehouseRun(
        staged=published,
        report=spark.read.parquet(report_zone),
        department_totals=spark.read.parquet(totals_zone),
    )


# ---------------------------------------------------------------- queries


def payroll_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="payroll")
    return department_payroll(spark.read.parquet(employees_path(data_dir)), ws.zone("output/department_payroll"))


def warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="employee-warehouse")
    return employee_warehouse(spark.read.parquet(employees_path(data_dir)), ws, final_table=ws.table("employees_staged")).staged


def quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's quality report over the staged rows it publishes (same seed and
    rates), computed straight from the export: the job's typed CSV zone round-trips exactly."""
    staged = inject_nulls(stage_employees(spark.read.parquet(employees_path(data_dir))), NULL_RATES, "sn_id", DEFAULT_SEED)
    return staged_quality_report(staged)


def department_cardinality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality(
        spark.read.parquet(employees_path(data_dir)), "department_id", "distinct_department_ids", "total_rows"
    )


def null_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the employee export that hold any NULL."""
    return null_columns(spark.read.parquet(employees_path(data_dir)))


# DuckDB form of the department totals (without the run stamp).
DEPARTMENT_TOTALS_SQL = """
SELECT department_id AS dept_id,
       COUNT(employee_id) AS no_of_emp_each_dept,
       CAST(SUM(salary) AS DOUBLE) AS total_dept_salary,
       CAST(AVG(salary) AS DOUBLE) AS avg_dept_salary,
       CAST(SUM(salary * 0.2) AS DOUBLE) AS total_dept_tax
FROM employees GROUP BY department_id
"""

# DuckDB form of the staged rows before NULL injection.
STAGED_EMPLOYEES_SQL = """
SELECT id AS sn_id, employee_id AS emp_id, department_id AS dept_id, name AS emp_name, age AS emp_age,
       CASE gender WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' END AS emp_gender,
       CAST(salary AS DOUBLE) AS emp_salary,
       CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(hire_date, '%Y-%m-%d') IS NOT NULL THEN hire_date END AS emp_hireData
FROM employees
"""

# DuckDB form of the distinct department count.
DEPARTMENT_CARDINALITY_SQL = """
SELECT COUNT(DISTINCT department_id) AS distinct_department_ids, COUNT(*) AS total_rows FROM employees
"""

EXPORT_COLUMNS = ["id", "employee_id", "department_id", "name", "age", "gender", "salary", "hire_date"]

# DuckDB form of the columns holding NULLs.
EMPLOYEE_NULL_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name FROM employees HAVING COUNT(*) > COUNT({c})" for c in EXPORT_COLUMNS
)
