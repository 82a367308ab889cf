"""Retail sales jobs: revenue summary by category and age band, the staged
warehouse (land, stage, gate, publish, archive), per-sale enrichment and
sales reports.

Input columns: Transaction_Id, Date, Customer_Id, Gender, Age,
Product_Category, Quantity, Price_Per_unit, Total_Amount.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.dates import date_parts
from refinery.functions.recode import age_group
from refinery.operators import rules as R
from refinery.operators.profile import column_info, describe, describe_approx, extent, max_widths, partition_sizes
from refinery.operators.quality import distinct_count, duplicate_rows, gate, null_counts
from refinery.operators.relational import slice_table, top_k
from refinery.operators.windows import moving_avg, range_avg, rank_within, split_heavy
from refinery.session import Workspace
from refinery.sources.archive import archive
from refinery.sources.files import write_parquet
from refinery.sources.tables import create_parquet_table, save_table

log = logging.getLogger(__name__)

SALES_COLUMNS = [
    "Transaction_Id", "Date", "Customer_Id", "Gender", "Age",
    "Product_Category", "Quantity", "Price_Per_unit", "Total_Amount",
]
SUMMARY_KEYS = ["Product_Category", "Age_Group"]
SUMMARY_MEASURES = ["Total_Revenue", "Avg_Price", "Unique_Customers", "Transaction_Count"]


def sales_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/retail_sales.parquet"


def line_total() -> Column:
    """Quantity x Price_Per_unit as BIGINT (no INT overflow); NULL if either is NULL."""
    return F.col("Quantity").cast("bigint") * F.col("Price_Per_unit").cast("bigint")


def half_up_mean(total: str, n: str, places: int = 2) -> Column:
    """Exact mean ``total / n`` of integer sums, rounded half-up (away from zero).

    Integer arithmetic on the two aggregated columns avoids binary-double
    rounding: sign(t) * ((2*10^p*|t| + n) div 2n) / 10^p.
    """
    scale = 10 ** places
    return F.expr(
        f"CASE WHEN {n} > 0 THEN CAST(sign({total}) * ((2 * {scale} * abs({total}) + {n}) div (2 * {n})) "
        f"/ {scale}.0 AS DOUBLE) END"
    )


def with_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("Age_Group", age_group("Age"))


def category_age_summary(sales: DataFrame) -> DataFrame:
    """Revenue, mean price, distinct customers and transactions per (category, age band).

    The distinct count runs as a two-level aggregate: rows are first collapsed
    per (category, band, customer) map-side, so a customer holding a large
    share of the rows does not land in one task.
    """
    base = with_age_group(sales).select(
        "Product_Category", "Age_Group", "Customer_Id", "Transaction_Id", "Price_Per_unit",
        line_total().alias("line_total"),
    )
    price = F.col("Price_Per_unit").cast("bigint")
    return base.groupBy(*SUMMARY_KEYS).agg(
        F.sum("line_total").cast("double").alias("Total_Revenue"),
        F.sum(price).alias("_price_sum"),
        F.count(price).alias("_price_n"),
        F.countDistinct("Customer_Id").alias("Unique_Customers"),
        F.count("Transaction_Id").alias("Transaction_Count"),
    ).select(*SUMMARY_KEYS, "Total_Revenue", half_up_mean("_price_sum", "_price_n").alias("Avg_Price"),
             "Unique_Customers", "Transaction_Count")


def category_age_summary_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``category_age_summary`` with HyperLogLog++ distinct customers (one aggregate, no distinct shuffle)."""
    base = with_age_group(sales).select(
        "Product_Category", "Age_Group", "Customer_Id", "Transaction_Id", "Price_Per_unit",
        line_total().alias("line_total"),
    )
    price = F.col("Price_Per_unit").cast("bigint")
    return base.groupBy(*SUMMARY_KEYS).agg(
        F.sum("line_total").cast("double").alias("Total_Revenue"),
        F.sum(price).alias("_price_sum"),
        F.count(price).alias("_price_n"),
        F.approx_count_distinct("Customer_Id", rsd).alias("Unique_Customers"),
        F.count("Transaction_Id").alias("Transaction_Count"),
    ).select(*SUMMARY_KEYS, "Total_Revenue", half_up_mean("_price_sum", "_price_n").alias("Avg_Price"),
             "Unique_Customers", "Transaction_Count")


def summary_gate_rules() -> list[R.Rule]:
    """Both keys present and all four measures > 0 (a NULL measure fails)."""
    rules = [R.required(k) for k in SUMMARY_KEYS]
    rules += [R.custom(f"{m}_positive", ~F.coalesce(F.col(m) > 0, F.lit(False))) for m in SUMMARY_MEASURES]
    return rules


@dataclass
class WarehouseRun:
    final: DataFrame
    rows_before_gate: int
    rows_after_gate: int
    archive_path: str
    archived: DataFrame


@dataclass
class WarehouseTables:
    raw: str = "retail_raw"
    staging: str = "retail_staging"
    final: str = "retail_final"


def retail_warehouse(sales: DataFrame, ws: Workspace, tables: WarehouseTables = WarehouseTables()) -> WarehouseRun:
    """Land -> raw table -> summary -> staging -> gate -> final -> archive.

    Each zone is a Parquet folder of the run's workspace; raw and staging are
    purged after the archive copy of the raw zone is verified. Any failed step
    raises.
    """
    spark = ws.spark
    landing = ws.zone("raw/retail_sales")
    staging = ws.zone("staging/retail_summary")
    final = ws.published("retail_summary")
    archive_zone = ws.published("archive/retail_sales")

    write_parquet(sales.select(*SALES_COLUMNS), landing)
    raw_table, staging_table = ws.table(tables.raw), ws.table(tables.staging)  # dropped at the end
    raw = create_parquet_table(spark, raw_table, landing)

    write_parquet(category_age_summary(raw), staging)
    staged = create_parquet_table(spark, staging_table, staging)

    kept, counts = gate(staged, summary_gate_rules())
    gate_zone = ws.zone("reports/gate_counts")
    write_parquet(counts, gate_zone)
    before, after = spark.read.parquet(gate_zone).first()
    log.info("retail gate: %d summary rows before, %d after", before, after)

    save_table(kept, tables.final, "parquet", path=final)
    archived = archive(ws, landing, archive_zone, purge=[landing, staging])
    for t in (raw_table, staging_table):
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    return WarehouseRun(
        final=spark.read.parquet(final),
        rows_before_gate=before,
        rows_after_gate=after,
        archive_path=archive_zone,
        archived=archived,
    )


def ratio_half_up(num: str, den: str, places: int = 2) -> Column:
    """``num / den`` of non-negative integers rounded half-up, exactly; NULL when den is 0."""
    scale = 10 ** places
    return F.expr(
        f"CASE WHEN {den} > 0 THEN CAST(((2 * {scale} * {num} + {den}) div (2 * {den})) / {scale}.0 AS DOUBLE) END"
    )


ENRICHED_COLUMNS = SALES_COLUMNS + [
    "Year", "Month", "Day", "Age_Group", "Price_Normalized",
    "Moving_Avg_Sales", "Range_Avg_Sales", "Transaction_Rank",
]


def _customer_figures(df: DataFrame, whole_keys: bool) -> DataFrame:
    """The sales with their moving and range averages and their rank within the customer."""
    df = moving_avg(
        df, "Total_Amount", ["Customer_Id"],
        [F.col("Date").asc_nulls_first(), F.col("Transaction_Id").asc_nulls_first()],
        "Moving_Avg_Sales", rows=3, whole_keys=whole_keys,
    )
    df = range_avg(df, "Total_Amount", ["Customer_Id"], "Quantity", 30, "Range_Avg_Sales", whole_keys)
    by_total = F.col("Total_Amount").desc_nulls_last()
    return rank_within(df, ["Customer_Id"], by_total, "Total_Amount", "Transaction_Rank", whole_keys)


def enrich_sales(sales: DataFrame, task_rows: int = 100_000) -> DataFrame:
    """Add date parts, age band, min-max scaled price, recomputed total,
    moving and range averages and the dense rank of each sale within its customer.

    * Total_Amount is replaced by Quantity x Price_Per_unit.
    * Price_Normalized = (price - min) / (max - min) over the whole table; the
      extremes are one scalar subquery (a single aggregate, evaluated once).
    * Moving_Avg_Sales: the customer's current and two previous sales by
      (Date NULL first, Transaction_Id). Range_Avg_Sales: the customer's sales
      with Quantity in [Quantity - 30, Quantity]. Transaction_Rank: dense rank by
      total, highest first, NULL last.

    A customer with at most ``task_rows`` sales is handled in one task, so that one
    shuffle serves all three figures; larger ones are spread over several tasks.
    """
    df = sales.select(*SALES_COLUMNS).withColumn("Total_Amount", line_total().try_cast("int"))
    usual, heavy = split_heavy(df, ["Customer_Id"], task_rows)
    df = _customer_figures(usual, whole_keys=True).unionByName(_customer_figures(heavy, whole_keys=False))
    # what a row gives by itself comes last, so that no shuffle carries it
    df = date_parts(df, "Date")
    df = df.withColumn("Age_Group", age_group("Age"))
    lo = sales.select(F.min("Price_Per_unit").cast("bigint")).scalar()
    hi = sales.select(F.max("Price_Per_unit").cast("bigint")).scalar()
    df = df.withColumns({"__num": F.col("Price_Per_unit").cast("bigint") - lo, "__den": hi - lo})
    df = df.withColumn("Price_Normalized", ratio_half_up("__num", "__den")).drop("__num", "__den")
    return df.select(*ENRICHED_COLUMNS)


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest recomputed revenue (ties by id, code-point order)."""
    revenue = (
        sales.where(F.col("Customer_Id").isNotNull())
        .select("Customer_Id", line_total().alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("Customer_Id")
        .agg(F.sum("t").alias("revenue"))
    )
    return top_k(revenue, k, [F.col("revenue").desc(), F.col("Customer_Id").asc()]).select(
        F.col("rank").cast("int"), "Customer_Id", F.col("revenue").cast("bigint")
    )


# ---------------------------------------------------------------- queries


def summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ungated summary written to a staging zone, sorted by revenue (NULL last)."""
    ws = Workspace.create(spark, prefix="retail-summary")
    staging = ws.zone("staging/retail_summary")
    write_parquet(category_age_summary(spark.read.parquet(sales_path(data_dir))), staging)
    return spark.read.parquet(staging).orderBy(F.col("Total_Revenue").desc_nulls_last())


def enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(spark.read.parquet(sales_path(data_dir)))


def top_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers(spark.read.parquet(sales_path(data_dir)))


def page_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 101..200 by Transaction_Id, columns 2..5."""
    sales = spark.read.parquet(sales_path(data_dir))
    return slice_table(sales, [F.col("Transaction_Id").asc()], 101, 100, 2, 5)


def null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(spark.read.parquet(sales_path(data_dir)))


def duplicate_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(spark.read.parquet(sales_path(data_dir)))


def numeric_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(spark.read.parquet(sales_path(data_dir)))


def numeric_profile_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_approx(spark.read.parquet(sales_path(data_dir)))


def column_info_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_info(spark.read.parquet(sales_path(data_dir)))


def text_widths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_widths(spark.read.parquet(sales_path(data_dir)))


def distinct_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_count(spark.read.parquet(sales_path(data_dir)), ["Customer_Id"], "distinct_customers")


def price_extent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table minimum and maximum of each numeric sales column."""
    return extent(spark.read.parquet(sales_path(data_dir)))


def partition_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each non-empty partition in which the sales table is read, for sizing reads."""
    return partition_sizes(spark.read.parquet(sales_path(data_dir))).toDF("partition_id", "row_count")


def summary_approx_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_age_summary_approx(spark.read.parquet(sales_path(data_dir)))


def warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="retail-warehouse")
    return retail_warehouse(spark.read.parquet(sales_path(data_dir)), ws, WarehouseTables(final=ws.table("retail_final"))).final


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw sales zone and a staging zone, archive raw, purge both."""
    ws = Workspace.create(spark, prefix="retail-archive")
    landing = ws.zone("raw/retail_sales")
    staging = ws.zone("staging/retail_summary")
    sales = spark.read.parquet(sales_path(data_dir))
    write_parquet(sales.select(*SALES_COLUMNS), landing)
    write_parquet(category_age_summary(spark.read.parquet(landing)), staging)
    return archive(ws, landing, ws.published("archive/retail_sales"), purge=[landing, staging])


# DuckDB form of the summary, over a view named retail_sales.
CATEGORY_AGE_SUMMARY_SQL = """
WITH s AS (
  SELECT *,
         CASE WHEN Age < 20 THEN 'Teenage'
              WHEN Age BETWEEN 20 AND 40 THEN 'Younger_Adult'
              WHEN Age < 60 THEN 'Middle_Aged'
              ELSE 'Senior' END AS Age_Group,
         CAST(Quantity AS BIGINT) * CAST(Price_Per_unit AS BIGINT) AS line_total
  FROM retail_sales
), g AS (
  SELECT Product_Category, Age_Group,
         CAST(SUM(line_total) AS DOUBLE) AS Total_Revenue,
         SUM(CAST(Price_Per_unit AS BIGINT)) AS p_sum,
         COUNT(Price_Per_unit) AS p_n,
         COUNT(DISTINCT Customer_Id) AS Unique_Customers,
         COUNT(Transaction_Id) AS Transaction_Count
  FROM s GROUP BY Product_Category, Age_Group
)
SELECT Product_Category, Age_Group, Total_Revenue,
       CASE WHEN p_n > 0 THEN
         SIGN(p_sum) * ((200 * ABS(p_sum) + p_n) // (2 * p_n)) / 100.0 END AS Avg_Price,
       Unique_Customers, Transaction_Count
FROM g
"""

RETAIL_WAREHOUSE_SQL = f"""
SELECT * FROM ({CATEGORY_AGE_SUMMARY_SQL}) t
WHERE Product_Category IS NOT NULL AND Age_Group IS NOT NULL
  AND Total_Revenue > 0 AND Avg_Price > 0 AND Unique_Customers > 0 AND Transaction_Count > 0
"""

# DuckDB form of the enrichment, over a view named retail_sales.
RETAIL_ENRICHMENT_SQL = """
WITH s AS (
  SELECT Transaction_Id, Date, Customer_Id, Gender, Age, Product_Category, Quantity, Price_Per_unit,
         CAST(CAST(Quantity AS BIGINT) * Price_Per_unit AS INTEGER) AS Total_Amount
  FROM retail_sales
), m AS (
  SELECT MIN(Price_Per_unit) AS mn, MAX(Price_Per_unit) AS mx FROM retail_sales
)
SELECT s.*,
       CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
       CAST(day(Date) AS INTEGER) AS Day,
       CASE WHEN Age < 20 THEN 'Teenage' WHEN Age BETWEEN 20 AND 40 THEN 'Younger_Adult'
            WHEN Age < 60 THEN 'Middle_Aged' ELSE 'Senior' END AS Age_Group,
       CASE WHEN mx > mn THEN
         ((200 * (CAST(Price_Per_unit AS BIGINT) - mn) + (mx - mn)) // (2 * (mx - mn))) / 100.0 END
         AS Price_Normalized,
       AVG(Total_Amount) OVER (PARTITION BY Customer_Id ORDER BY Date NULLS FIRST, Transaction_Id
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS Moving_Avg_Sales,
       AVG(Total_Amount) OVER (PARTITION BY Customer_Id ORDER BY Quantity NULLS FIRST
                               RANGE BETWEEN 30 PRECEDING AND CURRENT ROW) AS Range_Avg_Sales,
       CAST(DENSE_RANK() OVER (PARTITION BY Customer_Id ORDER BY Total_Amount DESC NULLS LAST) AS INTEGER)
         AS Transaction_Rank
FROM s, m
"""

# DuckDB form of the top-ten customers by recomputed revenue.
TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, Customer_Id) AS INTEGER) AS rank,
       Customer_Id, CAST(revenue AS BIGINT) AS revenue
FROM (SELECT Customer_Id, SUM(CAST(Quantity AS BIGINT) * Price_Per_unit) AS revenue
      FROM retail_sales
      WHERE Customer_Id IS NOT NULL AND Quantity IS NOT NULL AND Price_Per_unit IS NOT NULL
      GROUP BY Customer_Id) t
ORDER BY revenue DESC, Customer_Id
LIMIT 10
"""

# DuckDB form of the page of rows 101..200 by Transaction_Id, columns 2..5.
RETAIL_PAGE_SQL = """
SELECT row_pos, Date, Customer_Id, Gender, Age
FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY Transaction_Id) AS BIGINT) AS row_pos, * FROM retail_sales) t
WHERE row_pos BETWEEN 101 AND 200
"""

# DuckDB form of the per-column NULL counts.
RETAIL_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count, "
    f"COUNT(*) - COUNT({c}) > 0 AS has_nulls FROM retail_sales"
    for c in SALES_COLUMNS
)

# DuckDB form of the exact-duplicate row count.
RETAIL_DUPLICATE_ROWS_SQL = """
SELECT CAST(t AS BIGINT) AS total_rows, CAST(d AS BIGINT) AS distinct_rows, CAST(t - d AS BIGINT) AS duplicate_rows
FROM (SELECT COUNT(*) AS t FROM retail_sales) a,
     (SELECT COUNT(*) AS d FROM (SELECT DISTINCT * FROM retail_sales) x) b
"""

NUMERIC_COLUMNS = ["Transaction_Id", "Age", "Quantity", "Price_Per_unit", "Total_Amount"]

# DuckDB form of the exact numeric profile (linear quartiles at p x (n - 1)).
RETAIL_NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean, "
    f"STDDEV_SAMP({c}) AS std, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS q50, QUANTILE_CONT({c}, 0.75) AS q75, "
    f"CAST(MAX({c}) AS DOUBLE) AS max FROM retail_sales"
    for c in NUMERIC_COLUMNS
)

# Types of the raw sales columns in table order, as upper-case SQL names.
SALES_TYPES = ["BIGINT", "DATE", "STRING", "STRING", "INT", "STRING", "INT", "INT", "INT"]

# DuckDB form of the column listing with non-NULL counts.
RETAIL_COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"CAST(COUNT({c}) AS BIGINT) AS non_null_count FROM retail_sales"
    for i, (c, t) in enumerate(zip(SALES_COLUMNS, SALES_TYPES))
)

# DuckDB form of the longest text width per column.
RETAIL_TEXT_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(MAX(LENGTH(CAST({c} AS VARCHAR))) AS INTEGER) AS max_width FROM retail_sales"
    for c in SALES_COLUMNS
)

# DuckDB form of the distinct customer count, NULL counted once.
RETAIL_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS distinct_customers FROM (SELECT DISTINCT Customer_Id FROM retail_sales) t
"""

# DuckDB form of the archived rows: exactly the source rows.
RETAIL_ARCHIVE_SQL = "SELECT * FROM retail_sales"

# DuckDB form of the whole-table extremes of the numeric columns.
RETAIL_PRICE_EXTENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM retail_sales"
    for c in NUMERIC_COLUMNS
)
