"""Cleansed sales with a quarantine, and growth figures over them by SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.functions.text import clean_text
from refinery.operators import rules as R
from refinery.operators.columns import rename_all
from refinery.operators.quality import violation_names
from refinery.plans.retail import SALES_COLUMNS, line_total, sales_path
from refinery.session import Workspace
from refinery.sources.files import write_parquet
from refinery.sources.tables import query

GENDERS = {"M": ["MALE", "M"], "F": ["FEMALE", "F"]}


def revenue_rules() -> list[R.Rule]:
    """What a cleansed sale needs to count as revenue."""
    positive = lambda c: R.custom(f"{c}_positive", ~F.coalesce(F.col(c) > 0, F.lit(False)))
    return [R.required("Product_Category"), R.required("Customer_Id"), positive("Price_Per_unit"), positive("Total_Amount")]


def cleansed(sales: DataFrame) -> DataFrame:
    """Distinct sales with unified texts and recomputed totals; ``copies`` counts the repeats, ``failed`` names the broken rules."""
    text = lambda c: F.nullif(clean_text(c, upper=True), F.lit(""))
    rows = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumns({c: text(c) for c in ("Customer_Id", "Product_Category", "Gender")})
    gender = F.coalesce(*[F.when(F.col("Gender").isin(names), short) for short, names in GENDERS.items()])
    unified = rows.withColumns({"Gender": gender, "Total_Amount": line_total()})
    return unified.withColumn("failed", violation_names(revenue_rules()))


@dataclass
class CleanseRun:
    kept: DataFrame
    quarantined: DataFrame
    report: DataFrame


def cleanse_sales(sales: DataFrame, ws: Workspace) -> CleanseRun:
    """Write kept and quarantined sales in one pass, which also counts them and the repeated rows."""
    spark = ws.spark
    zone, report = ws.published("sales_cleansed"), ws.zone("reports/sales_cleanse")
    counts = Observation("sales cleanse")
    rows = cleansed(sales).withColumn("kept", F.size("failed") == 0)
    counted = rows.observe(counts, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in {
        "kept": F.count_if("kept"), "quarantined": F.count_if(~F.col("kept")), "repeated": F.sum(F.col("copies") - 1)}.items()])
    write_parquet(counted.drop("copies"), zone, partition_by=["kept"])
    write_parquet(spark.createDataFrame([counts.get], "kept long, quarantined long, repeated long"), report)
    written = spark.read.schema(rows.drop("copies").schema).parquet(zone)
    return CleanseRun(written.where("kept").select(*SALES_COLUMNS), written.where("NOT kept").select(*SALES_COLUMNS, "failed"), spark.read.parquet(report))


def retail_sales_cleanse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_sales(spark.read.parquet(sales_path(data_dir)), Workspace.create(spark, prefix="sales-cleanse")).kept


#: The analyst's names for the sales columns, by position.
ANALYST_NAMES = ["sale", "day", "customer", "gender", "age", "category", "units", "unit_price", "amount"]

#: Revenue of each category and year beside that of the calendar year before.
CATEGORY_GROWTH = """
WITH yearly AS (
  SELECT category, CAST(year(day) AS INT) AS year, CAST(SUM(amount) AS DOUBLE) AS revenue
  FROM shop_sales WHERE day IS NOT NULL GROUP BY category, year(day)
), compared AS (
  SELECT *, MAX(revenue) OVER (PARTITION BY category ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_revenue
  FROM yearly
)
SELECT category, year, revenue, previous_revenue, (revenue - previous_revenue) / previous_revenue AS growth
FROM compared
"""


def ask(sales: DataFrame, question: str = CATEGORY_GROWTH, names: list[str] = ANALYST_NAMES, table: str = "shop_sales") -> DataFrame:
    """The answer to a question in SQL about the kept sales, under the asker's own table and column names."""
    kept = cleansed(sales).where(F.size("failed") == 0).select(*SALES_COLUMNS)
    return query(sales.sparkSession, question, **{table: rename_all(kept, names)})


def category_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ask(spark.read.parquet(sales_path(data_dir)))


# DuckDB form of the kept sales.
RETAIL_SALES_CLEANSE_SQL = """
WITH d AS (SELECT DISTINCT * FROM retail_sales), c AS (
  SELECT Transaction_Id, Date, NULLIF(upper(trim(Customer_Id, ' ')), '') AS Customer_Id,
         CASE WHEN upper(trim(Gender, ' ')) IN ('MALE', 'M') THEN 'M' WHEN upper(trim(Gender, ' ')) IN ('FEMALE', 'F') THEN 'F' END AS Gender,
         Age, NULLIF(upper(trim(Product_Category, ' ')), '') AS Product_Category, Quantity, Price_Per_unit,
         CAST(Quantity AS BIGINT) * CAST(Price_Per_unit AS BIGINT) AS Total_Amount
  FROM d)
SELECT * FROM c WHERE Product_Category IS NOT NULL AND Customer_Id IS NOT NULL AND Price_Per_unit > 0 AND Total_Amount > 0
"""

# DuckDB form of the growth report.
CATEGORY_GROWTH_SQL = f"""
WITH y AS (SELECT Product_Category AS category, CAST(year(Date) AS INTEGER) AS year, CAST(SUM(Total_Amount) AS DOUBLE) AS revenue
           FROM ({RETAIL_SALES_CLEANSE_SQL}) k WHERE Date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.revenue, b.revenue AS previous_revenue, (a.revenue - b.revenue) / b.revenue AS growth
FROM y a LEFT JOIN y b ON a.category = b.category AND b.year = a.year - 1
"""
