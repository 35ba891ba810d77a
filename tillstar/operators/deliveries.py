"""What became of each delivered file, and how months grew as files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_sale_date
from tillstar.functions.text import null_if_missing
from tillstar.operators.star import can_enter_fact
from tillstar.sources.landing import sales_files
from tillstar.sources.staging import STAGED_LINES_CTES, distinct_lines, utc_date


def reconcile_load(records: DataFrame, landing: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines and revenue of every sales file on their way into the fact.

    ``staged`` are the staging rows with their source_file, so rows are counted for the file
    they came from even where ids of two files meet.
    """
    read = records.groupBy("source_file").agg(F.count("*").alias("lines_read"))
    loads = can_enter_fact()
    steps = staged.groupBy("source_file").agg(
        F.count("*").alias("rows_staged"), F.count_if(~loads).alias("rows_rejected"), F.count_if(loads).alias("rows_loaded"),
        F.sum("sale_total_price").alias("revenue_staged"), F.sum(F.when(loads, F.col("sale_total_price"))).alias("revenue_loaded"))
    files = sales_files(landing).select(F.col("file_name").alias("source_file"))
    found = files.join(read, "source_file", "left").join(steps, "source_file", "left")
    return found.select(F.col("source_file").alias("file_name"), *(
        F.coalesce(c, F.lit(0)).cast("decimal(22,2)" if c.startswith("revenue") else "long").alias(c)
        for c in found.columns[1:]))


def revenue_restatements(records: DataFrame, landing: DataFrame) -> DataFrame:
    """Revenue of each sale month by the number of months after which its file arrived.

    revenue_known is what was known of the month by then, share_known its share of all that
    ever came (NULL if that is 0).
    """
    arrivals = sales_files(landing).select(F.col("file_name").alias("source_file"), utc_date(F.col("modified_at")).alias("arrived"))
    lines = distinct_lines(records.select("source_file", "id", "sale_date", "sale_total_price").join(arrivals, "source_file"))
    dated = lines.withColumn("sale_month", F.trunc(parse_sale_date(null_if_missing(F.col("sale_date"))), "month")).where("sale_month IS NOT NULL")
    months = (F.year("arrived") - F.year("sale_month")) * 12 + F.month("arrived") - F.month("sale_month")
    added = dated.groupBy("sale_month", months.cast("int").alias("months_after")).agg(
        F.count("*").alias("sales_added"), F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("decimal(22,2)").alias("revenue_added"))
    month = Window.partitionBy("sale_month")
    known = F.sum("revenue_added").over(month.orderBy("months_after"))
    return added.select("*", known.cast("decimal(32,2)").alias("revenue_known"), F.try_divide(
        known.cast("double"), F.sum("revenue_added").over(month).cast("double")).alias("share_known"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

# Whether a row of staged_lines enters the fact.
_LOADS = " AND ".join(f"{c} IS NOT NULL" for c in (
    "sale_customer_id", "sale_seller_id", "sale_product_id", "store_name", "store_city", "store_country",
    "supplier_name", "sale_date_parsed", "sale_quantity", "sale_total_price", "product_price"))

RECONCILE_LOAD_SQL = STAGED_LINES_CTES + f""",
lines_read AS (SELECT source_file, count(*) AS n FROM sale_records GROUP BY source_file),
steps AS (
  SELECT source_file, count(*) AS staged, count(*) FILTER (WHERE {_LOADS}) AS loaded, sum(sale_total_price) AS revenue,
         sum(sale_total_price) FILTER (WHERE {_LOADS}) AS revenue_loaded
  FROM staged_lines GROUP BY source_file
)
SELECT file_name, coalesce(n, 0) AS lines_read, coalesce(staged, 0) AS rows_staged,
       coalesce(staged - loaded, 0) AS rows_rejected, coalesce(loaded, 0) AS rows_loaded,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue_staged,
       CAST(coalesce(revenue_loaded, 0) AS DECIMAL(22,2)) AS revenue_loaded
FROM sales_files LEFT JOIN lines_read r ON r.source_file = file_name LEFT JOIN steps s ON s.source_file = file_name
"""

REVENUE_RESTATEMENTS_SQL = STAGED_LINES_CTES + """,
added AS (
  SELECT CAST(date_trunc('month', sale_date_parsed) AS DATE) AS sale_month,
         CAST(date_diff('month', sale_date_parsed, CAST(timezone('UTC', modified_at) AS DATE)) AS INTEGER) AS months_after,
         count(*) AS sales_added, CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue_added
  FROM staged_lines JOIN landing_files ON file_name = source_file
  WHERE sale_date_parsed IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY sale_month ORDER BY months_after) AS DECIMAL(32,2)) AS revenue_known,
       CAST(sum(revenue_added) OVER (PARTITION BY sale_month ORDER BY months_after) AS DOUBLE)
       / nullif(CAST(sum(revenue_added) OVER (PARTITION BY sale_month) AS DOUBLE), 0) AS share_known
FROM added
"""
