"""Marketing figures from landed transactions: addresses, accounts, places,
segments and baskets of customers, and revenue at risk.

All take the landed rows that ``refinery.plans.transactions`` cleanses. Rows
without a customer tell nothing about one and are left out before defaults are
filled in, so customer 9999 is a customer like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.text import clean_text
from refinery.operators.graph import components
from refinery.operators.relational import spread_join
from refinery.plans.transactions import (
    TIER_DEFAULT, TIERS, TRANSACTION_STAGING_SQL, TRANSACTION_STANDARDIZE_SQL, raw_path, staged_rows, standardize,
)

ADDRESS = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
#: Rows of one customer, address or group beyond which they are spread over several tasks.
HOT_ROWS = 1_000_000


def address(email: str = "Email") -> Column:
    """A usable e-mail address in lower case; NULL for any other text."""
    text = clean_text(email)
    return F.when(text.rlike(rf"\A{ADDRESS}\z"), F.lower(text))


def of_customers(raw: DataFrame) -> DataFrame:
    return raw.where("CustomerID IS NOT NULL")


def mailing_list(raw: DataFrame) -> DataFrame:
    """Each customer's latest address, its provider and when it was used last.

    Undated rows count as the earliest; of several addresses on the latest day
    the first in order is taken. Customers without an address are left out.
    """
    used = standardize(of_customers(raw)).select("CustomerID", address().alias("email"), F.col("TransactionDate").alias("day")).where("email IS NOT NULL")
    newest_first = F.struct(F.col("day").isNull(), -F.unix_date("day"), "email")
    latest = used.groupBy("CustomerID").agg(F.min_by(F.struct("email", "day"), newest_first).alias("latest"))
    return latest.select("CustomerID", "latest.email", F.substring_index("latest.email", "@", -1).alias("provider"), F.col("latest.day").alias("last_used"))


def duplicate_accounts(raw: DataFrame, task_rows: int | None = HOT_ROWS) -> DataFrame:
    """Customers that share addresses, directly or through others, with their group's smallest id and size.

    Each account of an address is linked with the address's smallest account
    only, so an address of n accounts makes n links.
    """
    used = of_customers(raw).select("CustomerID", address().alias("email")).where("email IS NOT NULL").distinct()
    shared = used.groupBy("email").agg(F.min("CustomerID").alias("b"), F.max("CustomerID").alias("last")).where("b < last")
    links = spread_join(used, shared.select(F.col("email").alias("shared"), "b"), ["email"], ["shared"], "inner", "left", task_rows)
    found = components(links.select(F.col("CustomerID").alias("a"), "b"), task_rows)
    sizes = found.groupBy("component").agg((F.count("*") + 1).alias("accounts"))  # the smallest account has no row of its own
    members = spread_join(found, sizes.withColumnRenamed("component", "group_id"), ["component"], ["group_id"], "inner", "left", task_rows)
    first = sizes.select(F.col("component").alias("CustomerID"), F.col("component").alias("group_id"), "accounts")
    return members.select(F.col("node").alias("CustomerID"), "group_id", "accounts").union(first)


def location_history(raw: DataFrame) -> DataFrame:
    """Where each customer was from when to when: one row for each run of days with the same location.

    A customer has one location a day (the first in order), so a window never
    holds more rows than there are days.
    """
    seen = standardize(of_customers(raw)).select("CustomerID", F.col("TransactionDate").alias("valid_from"), F.upper("Location").alias("Location"))
    days = seen.where("valid_from IS NOT NULL AND Location <> ''").groupBy("CustomerID", "valid_from").agg(F.min("Location").alias("Location"))
    in_time = Window.partitionBy("CustomerID").orderBy("valid_from")
    moves = days.withColumn("before", F.lag("Location").over(in_time)).where("before IS NULL OR before <> Location")
    until = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return moves.select("CustomerID", "Location", "valid_from", until.alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def segments(raw: DataFrame) -> DataFrame:
    """Spend, high-value purchases, delivery rate and the tier of the mean purchase for each customer, repeated rows counted once."""
    totals = staged_rows(of_customers(raw)).distinct().groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(F.col("HighValueTransaction") == "Yes").alias("high_value_transactions"),
        (F.count_if(F.col("IsDelivered") == 1) / F.count(F.lit(1))).alias("delivered_rate"),
    )
    reached = [F.when(F.col("total_amount") >= F.lit(floor) * F.col("transactions"), F.lit(name)) for floor, name in TIERS]  # exact, unlike a mean
    return totals.withColumn("segment", F.coalesce(*reached, F.lit(TIER_DEFAULT)))


def bought_together(raw: DataFrame) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance (lift).

    Purchases are reduced to distinct (customer, product) rows before they are
    paired, and pairs are counted before they are shuffled. A customer makes no
    more pairs than the result has rows.
    """
    bought = of_customers(raw).select("CustomerID", clean_text("ProductID", upper=True).alias("product")).where("product <> ''").distinct()
    other = bought.select(F.col("CustomerID").alias("buyer"), F.col("product").alias("product_b"))
    pairs = bought.join(other, F.expr("CustomerID = buyer AND product < product_b")).groupBy(F.col("product").alias("product_a"), "product_b").agg(
        F.count(F.lit(1)).alias("customers_both"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    everyone = bought.agg(F.count_distinct("CustomerID").alias("everyone"))
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return pairs.join(F.broadcast(everyone)).select(  # one row
        "product_a", "product_b", "customers_both", "customers_a", "customers_b", (F.col("customers_both").cast("double") * F.col("everyone") / by_chance).alias("lift"))


def revenue_risk(raw: DataFrame) -> DataFrame:
    """Transactions and amounts for each order outcome and amount tier, and their share of all revenue."""
    cells = staged_rows(raw).distinct().groupBy("Remarks", "CustomerTier").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("Amount").cast("decimal(20,2)").alias("total_amount"))
    amount = F.col("total_amount").cast("double")
    total = F.sum("total_amount").over(Window.partitionBy(F.lit(0)))  # over as many rows as there are outcomes and tiers
    return cells.withColumn("amount_share", F.try_divide(amount, total.cast("double")))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir))


def mailing_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing_list(_raw(spark, data_dir))


def duplicate_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_accounts(_raw(spark, data_dir))


def location_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_history(_raw(spark, data_dir))


def segmentation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(_raw(spark, data_dir))


def bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bought_together(_raw(spark, data_dir))


def revenue_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_risk(_raw(spark, data_dir))


# ---------------------------------------------------------------- DuckDB forms

_IS_ADDRESS = f"CustomerID IS NOT NULL AND regexp_full_match(trim(Email), '{ADDRESS}')"

# The latest address of each customer.
CUSTOMER_MAILING_LIST_SQL = f"""
SELECT CustomerID, lower(Email) AS email, split_part(lower(Email), '@', 2) AS provider, TransactionDate AS last_used
FROM ({TRANSACTION_STANDARDIZE_SQL}) s WHERE {_IS_ADDRESS}
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY TransactionDate DESC NULLS LAST, lower(Email)) = 1
"""

# Accounts that addresses connect, by following all links.
CUSTOMER_DUPLICATE_ACCOUNTS_SQL = f"""
WITH RECURSIVE used AS (SELECT DISTINCT CustomerID AS c, lower(trim(Email)) AS email FROM transactions_raw WHERE {_IS_ADDRESS}),
linked AS (SELECT DISTINCT x.c AS a, y.c AS b FROM used x JOIN used y ON x.email = y.email AND x.c <> y.c),
reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
grouped AS (SELECT a AS CustomerID, min(b) AS group_id FROM reached GROUP BY a)
SELECT CustomerID, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM grouped
"""

# Runs of days with the same location.
CUSTOMER_LOCATION_HISTORY_SQL = f"""
WITH days AS (SELECT CustomerID, TransactionDate AS day, min(upper(Location)) AS Location FROM ({TRANSACTION_STANDARDIZE_SQL}) s
              WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL AND Location <> '' GROUP BY ALL),
moves AS (SELECT * FROM days QUALIFY Location IS DISTINCT FROM lag(Location) OVER (PARTITION BY CustomerID ORDER BY day)),
ends AS (SELECT *, lead(day) OVER (PARTITION BY CustomerID ORDER BY day) AS next FROM moves)
SELECT CustomerID, Location, day AS valid_from, CAST(next - 1 AS DATE) AS valid_to, next IS NULL AS is_current FROM ends
"""

# Totals and the tier of the mean purchase.
CUSTOMER_SEGMENTATION_SQL = f"""
WITH kept AS (SELECT DISTINCT * FROM ({TRANSACTION_STAGING_SQL.replace("FROM transactions_raw)", "FROM transactions_raw WHERE CustomerID IS NOT NULL)")}) s),
t AS (SELECT CustomerID, count(*) AS transactions, CAST(sum(Amount) AS DECIMAL(20,2)) AS total_amount,
             count(*) FILTER (WHERE HighValueTransaction = 'Yes') AS high_value_transactions, avg(IsDelivered) AS delivered_rate
      FROM kept GROUP BY CustomerID)
SELECT *, CASE WHEN total_amount >= 500 * transactions THEN 'Platinum' WHEN total_amount >= 200 * transactions THEN 'Gold'
               WHEN total_amount >= 100 * transactions THEN 'Silver' ELSE 'Bronze' END AS segment
FROM t
"""

# Pairs of products with the customers who bought both.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT CustomerID AS c, upper(trim(ProductID)) AS p FROM transactions_raw
                WHERE CustomerID IS NOT NULL AND upper(trim(ProductID)) <> ''),
n AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM bought x JOIN bought y ON x.c = y.c AND x.p < y.p GROUP BY ALL)
SELECT a, b, pairs.n, na.n, nb.n, pairs.n * (SELECT count(DISTINCT c) FROM bought) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM pairs JOIN n na ON a = na.p JOIN n nb ON b = nb.p
"""

# Revenue by outcome and tier.
TRANSACTION_REVENUE_RISK_SQL = f"""
SELECT Remarks, CustomerTier, count(*) AS transactions, CAST(sum(Amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(sum(Amount) AS DOUBLE) / NULLIF(CAST(sum(sum(Amount)) OVER () AS DOUBLE), 0) AS amount_share
FROM (SELECT DISTINCT * FROM ({TRANSACTION_STAGING_SQL}) s) d GROUP BY Remarks, CustomerTier
"""
