"""The customer base as a whole: one record for each customer, and how many come back.

Inputs: customer_profiles (customer_id, name), customer_transactions (txn_id,
customer_id, txn_date, amount), customer_locations (customer_id, city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.plans.customers import FILL_TEXT


def each_once(transactions: DataFrame) -> DataFrame:
    """One row for each txn_id; rows equal in it are copies, and a copy that lacks a value doesn't hide it."""
    return transactions.groupBy("txn_id").agg(*[F.max(c).alias(c) for c in ("customer_id", "txn_date", "amount")]).where("customer_id IS NOT NULL")


def overview(profiles: DataFrame, transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Every customer of any of the tables once, with name, transactions, exact total, dates and cities.

    The tables are put below each other and aggregated together: no customer
    is lost or multiplied, and a customer's many rows are combined before the shuffle.
    """
    rows = [
        profiles.select("customer_id", F.lit(True).alias("has_profile"), "name"),
        each_once(transactions).select("customer_id", F.lit(1).alias("one"), "amount", "txn_date"),
        locations.select("customer_id", "city").distinct(),
    ]
    together = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    return together.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.coalesce(F.max("has_profile"), F.lit(False)).alias("has_profile"),
        F.coalesce(F.min("name"), F.lit(FILL_TEXT)).alias("name"),
        F.count("one").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.sort_array(F.collect_set("city")).alias("cities"),
    )


def retention(transactions: DataFrame) -> DataFrame:
    """How many customers of each starting month buy in later months, and for how much.

    Sales are first reduced to one row for each customer and month, so the
    windows hold no more rows than there are months.
    """
    month = F.trunc("txn_date", "month").alias("month")
    active = each_once(transactions.where("customer_id IS NOT NULL AND txn_date IS NOT NULL")).groupBy("customer_id", month).agg(F.sum("amount").alias("amount"))
    started = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = started.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "customers", (F.col("customers") / F.col("cohort_customers")).alias("retention"), "amount")


def overview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview(*[spark.read.parquet(f"{data_dir}/customer_{t}.parquet") for t in ("profiles", "transactions", "locations")])


def retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention(spark.read.parquet(f"{data_dir}/customer_transactions.parquet"))


# ---------------------------------------------------------------- DuckDB forms

_ONCE = "SELECT txn_id, max(customer_id) AS customer_id, max(txn_date) AS txn_date, max(amount) AS amount FROM customer_transactions {} GROUP BY txn_id"

# One record for each customer, by looking each id up in all tables.
CUSTOMER_OVERVIEW_SQL = f"""
WITH t AS ({_ONCE.format('')}),
ids AS (SELECT customer_id FROM customer_profiles UNION SELECT customer_id FROM t UNION SELECT customer_id FROM customer_locations),
s AS (SELECT customer_id, count(*) AS n, sum(amount) AS amount, min(txn_date) AS first_date, max(txn_date) AS last_date FROM t GROUP BY customer_id),
l AS (SELECT customer_id, list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities FROM customer_locations GROUP BY customer_id),
p AS (SELECT customer_id, min(name) AS name FROM customer_profiles GROUP BY customer_id)
SELECT ids.customer_id, p.customer_id IS NOT NULL AS has_profile, COALESCE(p.name, 'unknown') AS name, COALESCE(s.n, 0) AS transactions,
       CAST(COALESCE(s.amount, 0) AS DECIMAL(20,2)) AS total_amount, s.first_date, s.last_date, COALESCE(l.cities, []) AS cities
FROM ids LEFT JOIN p USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN l USING (customer_id)
WHERE ids.customer_id IS NOT NULL
"""

# Returning customers by starting month.
CUSTOMER_RETENTION_SQL = f"""
WITH t AS (SELECT *, date_trunc('month', txn_date) AS month FROM ({_ONCE.format('WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL')}) x),
c AS (SELECT customer_id, min(month) AS cohort FROM t GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, any_value(n.n) AS cohort_customers,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(n.n) AS retention,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(20,2)) AS amount
FROM t JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month
"""
