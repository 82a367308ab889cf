"""Daily revenue by product category, kept up to date while sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.retail import line_total, sales_path
from refinery.session import Workspace
from refinery.streaming.files import read_totals, running_totals, stream_parquet

DAY = ["Date", "Product_Category"]


def follow_sales(sales: DataFrame, sink: str, checkpoint: str, state_partitions: int | None = None, **trigger):
    """Start or resume the totals over a stream of sales: a sale counts once and for its own day."""
    rows = sales.select("Transaction_Id", *DAY, line_total().alias("total"))
    measures = {"sales": F.count(F.lit(1)), "revenue": F.sum("total")}
    return running_totals(rows, ["Transaction_Id"], DAY, measures, sink, checkpoint, state_partitions=state_partitions, **trigger)


def daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    return read_totals(spark, sink, DAY)


def live_daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="live-sales")
    sink = ws.published("daily_sales")
    sales = stream_parquet(spark, sales_path(data_dir))
    follow_sales(sales, sink, ws.zone("checkpoints/daily_sales"), spark.sparkContext.defaultParallelism).awaitTermination()
    return daily_sales(spark, sink)


# DuckDB form of the totals after all sales have arrived.
LIVE_DAILY_SALES_SQL = """
SELECT Date, Product_Category, COUNT(*) AS sales, CAST(SUM(CAST(Quantity AS BIGINT) * CAST(Price_Per_unit AS BIGINT)) AS BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM retail_sales) s GROUP BY Date, Product_Category
"""
