"""Customer transaction cleansing: format contract, standardisation, defaults,
derived tiers and flags, checks, per-day deduplication and append to a target,
plus monthly reporting.

Input columns (landed text, except CustomerID BIGINT): CustomerID, Name, Email,
TransactionDate, Amount, Currency, Location, Address, ProductID, Remarks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.dates import format_date, mixed_date
from refinery.functions.numeric import money
from refinery.functions.recode import flag, tier
from refinery.functions.text import clean_text, squeeze
from refinery.operators import rules as R
from refinery.operators.cleanse import dedup, fill_nulls
from refinery.operators.quality import duplicate_keys, named_counts, rule_counts, union_reports
from refinery.session import Workspace
from refinery.sources.files import write_parquet
from refinery.sources.tables import append_or_create, create_parquet_table
from refinery.streaming.files import read_batches, run_continuously, stream_parquet

RAW_COLUMNS = [
    "CustomerID", "Name", "Email", "TransactionDate", "Amount",
    "Currency", "Location", "Address", "ProductID", "Remarks",
]
STAGED_COLUMNS = RAW_COLUMNS + ["TransactionYear", "TransactionMonth", "HighValueTransaction", "CustomerTier", "IsDelivered"]
DAY_KEY = ["CustomerID", "TransactionDate", "ProductID"]
YEAR_KEY = ["CustomerID", "TransactionYear", "ProductID"]

# Format contract of the landed rows (ASCII letters only).
EMAIL_RAW = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$"
DATE_US = "^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}$"
MONEY = "^\\$?[0-9]+\\.[0-9]{2}$"
TITLE_CASE = "^([A-Z][a-z]+)( [A-Z][a-z]+)*$"
PRODUCT_ID = "^P[0-9]{3,}$"
# E-mail pattern checked on staged rows (rejects "+").
EMAIL_STAGED = "^[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\\.[A-Za-z0-9_]+$"

REMARK_DOMAIN = ["REFUNDED", "RETURNED", "DELIVERED", "COMPLETED", "PENDING"]
REMARK_MISSPELT = "ITEM RETURED"
# Defaults for NULL fields after standardising.
NULL_DEFAULTS = {
    "CustomerID": 9999, "Name": "1001", "Email": "unknown@example.com", "TransactionDate": "2023-01-01",
    "Amount": "0.00", "Currency": "USD", "Location": "New York", "Address": "Not Provided",
    "ProductID": "P000", "Remarks": "PENDING",
}
# Tier floors on Amount, highest first.
TIERS = [(500, "Platinum"), (200, "Gold"), (100, "Silver")]
TIER_DEFAULT = "Bronze"
HIGH_VALUE_OVER = 500
AMOUNT_RANGE = (0, 10000)


def raw_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/transactions_raw.parquet"


def contract_rules(prefix: str = "") -> list[R.Rule]:
    """The ten-column format contract; ``prefix`` names where the landed text columns are."""
    p = prefix
    rules = [R.required(p + c, f"{c}_required") for c in RAW_COLUMNS]
    rules.append(R.integer(p + "CustomerID", "CustomerID_integer"))
    rules += [R.canonical(p + c, ("upper", "trim"), f"{c}_upper") for c in ["Name", "Currency", "Remarks"]]
    rules += [
        R.matches(p + "Email", EMAIL_RAW, "Email_pattern"),
        R.matches(p + "TransactionDate", DATE_US, "TransactionDate_pattern"),
        R.matches(p + "Amount", MONEY, "Amount_pattern"),
        R.matches(p + "Location", TITLE_CASE, "Location_pattern"),
        R.matches(p + "ProductID", PRODUCT_ID, "ProductID_pattern"),
    ]
    return rules


def contract_report(raw: DataFrame) -> DataFrame:
    """Rows breaking each format rule (0 included); nothing is removed. One scan."""
    return rule_counts(raw, contract_rules(), "rule", "violations")


def standardize(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim/upper-case codes, trim e-mail, squeeze locations, clean money, read mixed dates.

    Columns named in ``keep`` are carried along unchanged.
    """
    return raw.select(*RAW_COLUMNS, *keep).withColumns(
        {
            "Name": clean_text("Name", upper=True),
            "Currency": clean_text("Currency", upper=True),
            "Remarks": clean_text("Remarks", upper=True),
            "Email": clean_text("Email"),
            "Location": squeeze("Location"),
            "Amount": money("Amount"),
            "TransactionDate": mixed_date("TransactionDate"),
        }
    )


def stage(standardized: DataFrame) -> DataFrame:
    """NULL defaults, fixed remark domain, and derived year, month, flags and tier."""
    df = fill_nulls(standardized, NULL_DEFAULTS)
    remarks = F.col("Remarks")
    df = df.withColumn(
        "Remarks",
        F.when(remarks == REMARK_MISSPELT, F.lit("PENDING"))
        .when(remarks.isin(REMARK_DOMAIN), remarks)
        .otherwise(F.lit("COMPLETED")),
    )
    amount = F.col("Amount")
    return df.withColumns(
        {
            "TransactionYear": F.year("TransactionDate"),
            "TransactionMonth": format_date("TransactionDate", "MM"),
            "HighValueTransaction": flag(amount > HIGH_VALUE_OVER, "Yes", "No"),
            "CustomerTier": tier(amount, TIERS, TIER_DEFAULT),
            "IsDelivered": flag(F.col("Remarks") == "DELIVERED", 1, 0).cast("int"),
        }
    )


def staged_rows(raw: DataFrame) -> DataFrame:
    return stage(standardize(raw))


def staged_checks() -> dict:
    """Row checks of staged rows, as named aggregate expressions."""
    c = F.col
    checks = {f"{k}_nulls": F.count_if(c(k).isNull()) for k in ["CustomerID", "Email", "TransactionDate", "Amount", "ProductID", "Remarks"]}
    checks.update(
        {
            "email_invalid": F.count_if(c("Email").isNull() | ~c("Email").rlike(EMAIL_STAGED)),
            "remark_outside_domain": F.count_if(c("Remarks").isNull() | ~c("Remarks").isin(REMARK_DOMAIN)),
            "amount_outside_0_10000": F.count_if((c("Amount") < AMOUNT_RANGE[0]) | (c("Amount") > AMOUNT_RANGE[1])),
        }
    )
    return checks


def quality_report(staged: DataFrame) -> DataFrame:
    """Checks on staged rows: NULLs, e-mail pattern, remark domain, amount range
    (one scan) and the number of duplicated (customer, date, product) keys."""
    dup = duplicate_keys(staged, DAY_KEY).agg(F.count(F.lit(1)).alias("violations"))
    return union_reports(named_counts(staged, staged_checks()), dup.select(F.lit("duplicate_keys").alias("check"), "violations"))


def dedup_transactions(staged: DataFrame, grain: str = "day") -> DataFrame:
    """One row per (customer, date, product), or per (customer, year, product) with ``grain="year"``."""
    return dedup(staged, DAY_KEY if grain == "day" else YEAR_KEY)


def monthly_summary(staged: DataFrame) -> DataFrame:
    """Per (year, month) over distinct staged rows: count, exact amount, deliveries,
    delivery rate and whether the month has the year's largest amount."""
    months = staged.dropDuplicates().groupBy("TransactionYear", "TransactionMonth").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(F.col("IsDelivered") == 1).alias("delivered"),
    )
    per_year = Window.partitionBy("TransactionYear")
    return months.withColumns(
        {
            "delivery_rate": F.col("delivered") / F.col("transactions"),
            "is_peak": F.coalesce(F.col("total_amount") == F.max("total_amount").over(per_year), F.lit(False)),
        }
    )


@dataclass
class CleanseRun:
    appended: DataFrame
    contract: DataFrame
    quality: DataFrame
    amount_check: DataFrame


def cleanse_transactions(raw: DataFrame, ws: Workspace, target: str, grain: str = "day", raw_table: str = "transactions_landed") -> CleanseRun:
    """Land -> raw table -> contract report -> standardise/fill/derive -> checks ->
    dedup -> amount check -> append to ``target`` (created on first use; a rerun appends again).

    The landed rows are read twice in all: once for every row-level count of
    both reports (contract rules on the landed text, checks on the staged
    values, one aggregate), and once for the per-key dedup, which also yields
    each key's row count for the duplicate-key check.
    """
    spark = ws.spark
    landing = ws.zone("raw/transactions")
    write_parquet(raw.select(*RAW_COLUMNS), landing)
    landed = create_parquet_table(spark, ws.table(raw_table), landing)

    # one pass: contract rules read the landed text kept beside the staged values
    text = tuple(f"landed__{c}" for c in RAW_COLUMNS)
    both = stage(standardize(landed.select(*RAW_COLUMNS, *[F.col(c).alias(t) for c, t in zip(RAW_COLUMNS, text)]), keep=text))
    rules = contract_rules(prefix="landed__")
    checks = staged_checks()
    counts_zone = ws.zone("reports/row_counts")
    write_parquet(
        both.agg(
            *[F.count_if(r.broken).alias(f"rule__{r.name}") for r in rules],
            *[expr.alias(f"check__{name}") for name, expr in checks.items()],
        ),
        counts_zone,
    )
    counts = spark.read.parquet(counts_zone)
    contract = counts.unpivot([], [f"rule__{r.name}" for r in rules], "rule", "violations").withColumn(
        "rule", F.regexp_replace("rule", "^rule__", "")
    )

    staged = both.drop(*text)
    key = DAY_KEY if grain == "day" else YEAR_KEY
    others = [c for c in staged.columns if c not in key]
    batch_zone = ws.zone("staging/transactions_batch")
    write_parquet(
        staged.groupBy(*key)
        .agg(F.first(F.struct(*others)).alias("__row"), F.count(F.lit(1)).alias("key_rows"))
        .select(*key, "__row.*", "key_rows")
        .select(*staged.columns, "key_rows"),
        batch_zone,
    )
    written = spark.read.parquet(batch_zone)
    batch = written.drop("key_rows")
    if grain == "day":
        dup = written.where(F.col("key_rows") > 1).agg(F.count(F.lit(1)).alias("violations"))
    else:
        dup = duplicate_keys(staged, DAY_KEY).agg(F.count(F.lit(1)).alias("violations"))
    quality = union_reports(
        counts.unpivot([], [f"check__{n}" for n in checks], "check", "violations").withColumn(
            "check", F.regexp_replace("check", "^check__", "")
        ),
        dup.select(F.lit("duplicate_keys").alias("check"), F.col("violations").cast("bigint")),
    )
    quality_zone = ws.zone("reports/quality")
    write_parquet(quality, quality_zone)

    amount_zone = ws.zone("reports/amount_range")
    write_parquet(
        rule_counts(batch, [R.in_range("Amount", *AMOUNT_RANGE, name="amount_outside_0_10000")], "check", "violations"),
        amount_zone,
    )

    append_or_create(batch, target, ws.published(f"{target}"))
    return CleanseRun(
        appended=batch,
        contract=contract,
        quality=spark.read.parquet(quality_zone),
        amount_check=spark.read.parquet(amount_zone),
    )


# ---------------------------------------------------------------- queries


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir))


def cleanse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="transactions")
    return cleanse_transactions(_raw(spark, data_dir), ws, target=ws.table("transactions_clean")).appended


def contract_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_report(_raw(spark, data_dir))


def standardize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(_raw(spark, data_dir))


def continuous_etl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving raw transactions, staged and loaded once, batch by batch."""
    ws = Workspace.create(spark, prefix="continuous-etl")
    arriving = stream_parquet(spark, f"{data_dir.rstrip('/')}/transactions_raw.parquet").select(*RAW_COLUMNS)
    sink = ws.published("transactions")
    run_continuously(arriving, staged_rows, sink, ws.zone("checkpoints/continuous_etl")).awaitTermination()
    return read_batches(spark, sink)


def staging_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(_raw(spark, data_dir))


def quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(staged_rows(_raw(spark, data_dir)))


def dedup_by_year_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_transactions(staged_rows(_raw(spark, data_dir)), "year")


def duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(staged_rows(_raw(spark, data_dir)), DAY_KEY)


def remark_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(_raw(spark, data_dir)).select("Remarks").distinct()


def monthly_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary(staged_rows(_raw(spark, data_dir)))


# ---------------------------------------------------------------- DuckDB forms

# Standardised rows, over a view named transactions_raw.
TRANSACTION_STANDARDIZE_SQL = """
SELECT CustomerID,
       upper(trim(Name)) AS Name,
       trim(Email) AS Email,
       CAST(CASE
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d')
         WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND CAST(substr(d, 1, 2) AS INTEGER) <= 12
           THEN try_strptime(d, '%m-%d-%Y')
         WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(d, '%d-%m-%Y')
       END AS DATE) AS TransactionDate,
       TRY_CAST(NULLIF(regexp_replace(Amount, '[^0-9.]', '', 'g'), '') AS DECIMAL(10,2)) AS Amount,
       upper(trim(Currency)) AS Currency,
       regexp_replace(trim(Location), '[ \\t]+', ' ', 'g') AS Location,
       Address, ProductID,
       upper(trim(Remarks)) AS Remarks
FROM (SELECT *, regexp_replace(TransactionDate, '[./]', '-', 'g') AS d FROM transactions_raw) r
"""

TRANSACTION_STAGING_SQL = f"""
WITH f AS (
  SELECT COALESCE(CustomerID, 9999) AS CustomerID, COALESCE(Name, '1001') AS Name,
         COALESCE(Email, 'unknown@example.com') AS Email,
         COALESCE(TransactionDate, DATE '2023-01-01') AS TransactionDate,
         COALESCE(Amount, 0.00) AS Amount, COALESCE(Currency, 'USD') AS Currency,
         COALESCE(Location, 'New York') AS Location, COALESCE(Address, 'Not Provided') AS Address,
         COALESCE(ProductID, 'P000') AS ProductID,
         CASE WHEN Remarks IS NULL OR Remarks = 'ITEM RETURED' THEN 'PENDING'
              WHEN Remarks IN ('REFUNDED', 'RETURNED', 'DELIVERED', 'COMPLETED', 'PENDING') THEN Remarks
              ELSE 'COMPLETED' END AS Remarks
  FROM ({TRANSACTION_STANDARDIZE_SQL}) s
)
SELECT *, CAST(year(TransactionDate) AS INTEGER) AS TransactionYear,
       strftime(TransactionDate, '%m') AS TransactionMonth,
       CASE WHEN Amount > 500 THEN 'Yes' ELSE 'No' END AS HighValueTransaction,
       CASE WHEN Amount >= 500 THEN 'Platinum' WHEN Amount >= 200 THEN 'Gold'
            WHEN Amount >= 100 THEN 'Silver' ELSE 'Bronze' END AS CustomerTier,
       CASE WHEN Remarks = 'DELIVERED' THEN 1 ELSE 0 END AS IsDelivered
FROM f
"""

_CONTRACT_CHECKS = [(f"{c}_required", f"{c} IS NULL") for c in RAW_COLUMNS] + [
    ("CustomerID_integer", "CustomerID IS NOT NULL AND TRY_CAST(CAST(CustomerID AS VARCHAR) AS BIGINT) IS NULL"),
    ("Name_upper", "Name IS NOT NULL AND (Name <> upper(Name) OR Name <> trim(Name))"),
    ("Currency_upper", "Currency IS NOT NULL AND (Currency <> upper(Currency) OR Currency <> trim(Currency))"),
    ("Remarks_upper", "Remarks IS NOT NULL AND (Remarks <> upper(Remarks) OR Remarks <> trim(Remarks))"),
    ("Email_pattern", "Email IS NOT NULL AND NOT regexp_full_match(Email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')"),
    ("TransactionDate_pattern", "TransactionDate IS NOT NULL AND NOT regexp_full_match(TransactionDate, "
     "'(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])-[0-9]{4}')"),
    ("Amount_pattern", "Amount IS NOT NULL AND NOT regexp_full_match(Amount, '\\$?[0-9]+\\.[0-9]{2}')"),
    ("Location_pattern", "Location IS NOT NULL AND NOT regexp_full_match(Location, '([A-Z][a-z]+)( [A-Z][a-z]+)*')"),
    ("ProductID_pattern", "ProductID IS NOT NULL AND NOT regexp_full_match(ProductID, 'P[0-9]{3,}')"),
]

# Violations per format rule of the landed rows.
TRANSACTION_CONTRACT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM transactions_raw"
    for name, cond in _CONTRACT_CHECKS
)

_QUALITY_CHECKS = [(f"{c}_nulls", f"{c} IS NULL") for c in ["CustomerID", "Email", "TransactionDate", "Amount", "ProductID", "Remarks"]] + [
    ("email_invalid", "Email IS NULL OR NOT regexp_full_match(Email, '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\\.[A-Za-z0-9_]+')"),
    ("remark_outside_domain", "Remarks IS NULL OR Remarks NOT IN ('REFUNDED', 'RETURNED', 'DELIVERED', 'COMPLETED', 'PENDING')"),
    ("amount_outside_0_10000", "Amount < 0 OR Amount > 10000"),
]

TRANSACTION_QUALITY_REPORT_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS violations "
        f"FROM ({TRANSACTION_STAGING_SQL}) s"
        for name, cond in _QUALITY_CHECKS
    )
    + f"""
UNION ALL
SELECT 'duplicate_keys', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT CustomerID, TransactionDate, ProductID FROM ({TRANSACTION_STAGING_SQL}) s
  GROUP BY CustomerID, TransactionDate, ProductID HAVING COUNT(*) > 1) k
"""
)

TRANSACTION_DUPLICATE_KEYS_SQL = f"""
SELECT CustomerID, TransactionDate, ProductID, COUNT(*) AS count FROM ({TRANSACTION_STAGING_SQL}) s
GROUP BY CustomerID, TransactionDate, ProductID HAVING COUNT(*) > 1
"""

TRANSACTION_REMARK_VALUES_SQL = f"SELECT DISTINCT Remarks FROM ({TRANSACTION_STANDARDIZE_SQL}) s"

MONTHLY_TRANSACTION_SUMMARY_SQL = f"""
WITH m AS (
  SELECT TransactionYear, TransactionMonth, COUNT(*) AS transactions,
         CAST(SUM(Amount) AS DECIMAL(20,2)) AS total_amount,
         COUNT(*) FILTER (WHERE IsDelivered = 1) AS delivered
  FROM (SELECT DISTINCT * FROM ({TRANSACTION_STAGING_SQL}) s) d
  GROUP BY TransactionYear, TransactionMonth
)
SELECT *, delivered / transactions AS delivery_rate,
       total_amount = MAX(total_amount) OVER (PARTITION BY TransactionYear) AS is_peak
FROM m
"""
