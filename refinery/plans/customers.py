"""Customer merge: join profiles, transactions and locations on customer_id,
fill missing text, rename the date, check amounts and overwrite a target table.

Inputs: customer_profiles (customer_id, name), customer_transactions (txn_id,
customer_id, txn_date, amount), customer_locations (customer_id, city).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.cleanse import fill_strings
from refinery.operators.quality import named_counts
from refinery.operators.relational import merge, spread_join
from refinery.session import Workspace
from refinery.sources.files import write_parquet
from refinery.sources.jdbc import JdbcTarget, write_jdbc
from refinery.sources.tables import save_table

MERGED_COLUMNS = ["customer_id", "name", "txn_id", "transaction_date", "amount", "city"]
FILL_TEXT = "unknown"
# Transactions per customer beyond which that customer's rows are spread over several tasks.
HOT_CUSTOMER_ROWS = 1_000_000


def merge_customers(
    profiles: DataFrame,
    transactions: DataFrame,
    locations: DataFrame,
    task_rows: int | None = HOT_CUSTOMER_ROWS,
) -> DataFrame:
    """Inner join on customer_id; NULL or unmatched ids drop, repeated keys multiply.

    The two per-customer tables are joined first, so the large transaction
    table is shuffled once. Customers with more than ``task_rows``
    transactions are joined apart, their transactions spread over several
    tasks (the joined profile-and-location rows of those few customers are
    copied to each), since that join's other side is itself a join result and
    AQE's skew-join split does not apply there.
    """
    dims = merge([profiles.select("customer_id", "name"), locations.select("customer_id", "city")], "customer_id")
    facts = transactions.select("customer_id", "txn_id", F.col("txn_date").alias("transaction_date"), "amount")
    dims_r = dims.withColumnRenamed("customer_id", "__customer_id")
    joined = spread_join(facts, dims_r, ["customer_id"], ["__customer_id"], "inner", "left", task_rows)
    return fill_strings(joined.select(*MERGED_COLUMNS), FILL_TEXT)


def merge_report(merged: DataFrame) -> DataFrame:
    """Shape, NULL counts and non-positive amounts, one row per check (one scan)."""
    c = F.col
    checks = {"rows": F.count(F.lit(1)), "columns": F.lit(len(merged.columns))}
    checks.update({f"null_{k}": F.count_if(c(k).isNull()) for k in merged.columns})
    checks["amount_not_positive"] = F.count_if(c("amount").isNull() | (c("amount") <= 0))
    return named_counts(merged, checks, "check", "value")


def reconcile(profiles: DataFrame, transactions: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers whose number of merged rows differs from their number of transactions, with amounts.

    A key with t transactions, p profiles and l locations merges to t x p x l
    rows, so counts for each key tell the merge's result without making its
    rows. One aggregate over the three tables' ids gives them all, NULL ids
    included, which never merge.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    tagged = lambda df, at, amount: df.select("customer_id", *[(one if i == at else none).alias(c) for i, c in enumerate(["t", "p", "l"])], amount.cast("decimal(10,2)").alias("amount"))
    rows = tagged(transactions, 0, F.col("amount")).union(tagged(profiles, 1, F.lit(None))).union(tagged(locations, 2, F.lit(None)))
    counts = rows.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in ("t", "p", "l")], F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("amount"))
    times = F.when(F.col("customer_id").isNull(), 0).otherwise(F.col("p") * F.col("l"))
    return counts.where("t > 0").withColumn("times", times).where("times <> 1").select(
        "customer_id", F.col("t").alias("transaction_rows"), F.col("p").alias("profile_rows"), F.col("l").alias("location_rows"),
        (F.col("t") * F.col("times")).alias("merged_rows"), "amount",
        (F.col("amount") * F.col("times").cast("decimal(18,0)")).cast("decimal(20,2)").alias("merged_amount"))


@dataclass
class MergeRun:
    loaded: DataFrame
    report: DataFrame
    null_counts: DataFrame
    bad_amounts: DataFrame
    shape: DataFrame


def customer_merge_job(
    profiles: DataFrame,
    transactions: DataFrame,
    locations: DataFrame,
    ws: Workspace,
    target: str = "customer_merged",
    jdbc: JdbcTarget | None = None,
) -> MergeRun:
    """Merge, report, then overwrite the target (a catalog table, or a database table via JDBC)."""
    spark = ws.spark
    merged_zone = ws.zone("staging/customer_merged")
    write_parquet(merge_customers(profiles, transactions, locations), merged_zone)
    merged = spark.read.parquet(merged_zone)

    zones = {name: ws.zone(f"reports/{name}") for name in ["checks", "nulls", "bad_amounts", "shape"]}
    write_parquet(merge_report(merged), zones["checks"])  # one scan for all counts
    checks = spark.read.parquet(zones["checks"])
    nulls = checks.where(F.col("check").startswith("null_")).select(
        F.regexp_replace("check", "^null_", "").alias("column_name"), F.col("value").alias("null_count")
    ).withColumn("has_nulls", F.col("null_count") > 0)
    write_parquet(nulls, zones["nulls"])
    shape_row = checks.groupBy().agg(
        F.max(F.when(F.col("check") == "rows", F.col("value"))).alias("rows"),
        F.max(F.when(F.col("check") == "columns", F.col("value"))).alias("columns"),
    )
    write_parquet(shape_row, zones["shape"])
    write_parquet(merged.where(F.col("amount").isNull() | (F.col("amount") <= 0)), zones["bad_amounts"])

    if jdbc is not None:
        write_jdbc(merged, jdbc, "overwrite")
        loaded = merged
    else:
        loaded = save_table(merged, target, "parquet", path=ws.published(f"{target}"))
    return MergeRun(loaded, *(spark.read.parquet(zones[n]) for n in ["checks", "nulls", "bad_amounts", "shape"]))


def read_inputs(spark: SparkSession, data_dir: str):
    d = data_dir.rstrip("/")
    return (
        spark.read.parquet(f"{d}/customer_profiles.parquet"),
        spark.read.parquet(f"{d}/customer_transactions.parquet"),
        spark.read.parquet(f"{d}/customer_locations.parquet"),
    )


def merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="customer-merge")
    return customer_merge_job(*read_inputs(spark, data_dir), ws, ws.table("customer_merged")).loaded


def merge_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_report(merge_customers(*read_inputs(spark, data_dir)))


def reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(*read_inputs(spark, data_dir))


# DuckDB form of the merged rows.
CUSTOMER_MERGE_SQL = """
SELECT p.customer_id, COALESCE(p.name, 'unknown') AS name, t.txn_id, t.txn_date AS transaction_date, t.amount,
       COALESCE(l.city, 'unknown') AS city
FROM customer_profiles p
JOIN customer_transactions t ON p.customer_id = t.customer_id
JOIN customer_locations l ON p.customer_id = l.customer_id
"""

_MERGE_CHECKS = [("rows", "TRUE")] + [(f"null_{c}", f"{c} IS NULL") for c in MERGED_COLUMNS] + [
    ("amount_not_positive", "amount IS NULL OR amount <= 0")
]

# DuckDB form of the merge report.
CUSTOMER_MERGE_QUALITY_REPORT_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS value FROM ({CUSTOMER_MERGE_SQL}) m"
        for n, cond in _MERGE_CHECKS
    )
    + "\nUNION ALL\nSELECT 'columns', CAST(6 AS BIGINT)"
)

# DuckDB form of the reconciliation, by counting the merged rows themselves.
CUSTOMER_MERGE_RECONCILIATION_SQL = f"""
WITH m AS (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(amount), 0) AS amount FROM ({CUSTOMER_MERGE_SQL}) x GROUP BY customer_id),
t AS (SELECT customer_id, COUNT(*) AS n, COALESCE(SUM(amount), 0) AS amount FROM customer_transactions GROUP BY customer_id)
SELECT t.customer_id, t.n AS transaction_rows,
       (SELECT COUNT(*) FROM customer_profiles p WHERE p.customer_id IS NOT DISTINCT FROM t.customer_id) AS profile_rows,
       (SELECT COUNT(*) FROM customer_locations l WHERE l.customer_id IS NOT DISTINCT FROM t.customer_id) AS location_rows,
       COALESCE(m.n, 0) AS merged_rows, CAST(t.amount AS DECIMAL(20,2)) AS amount, CAST(COALESCE(m.amount, 0) AS DECIMAL(20,2)) AS merged_amount
FROM t LEFT JOIN m ON m.customer_id = t.customer_id
WHERE COALESCE(m.n, 0) <> t.n
"""
