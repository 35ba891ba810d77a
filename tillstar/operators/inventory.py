"""Stock of products, as each sale line tells it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_sale_date
from tillstar.operators.star import can_enter_fact
from tillstar.sources.staging import STAGING_CTES


def stock_cover(staging: DataFrame, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at the pace of the last ``days`` days.

    The stock is the lowest quantity told on the last day that tells one. The days end with the
    latest sale of any product; products without a sale in them stay, with days_left NULL.
    """
    sales = staging.where(can_enter_fact()).select(
        F.col("sale_product_id").alias("product_id"), parse_sale_date(F.col("sale_date")).alias("day"),
        "sale_quantity", F.col("product_quantity").cast("long").alias("stock"))
    last = sales.agg(F.max("day").alias("last_day"))
    recent = F.col("day") > F.date_sub("last_day", days)
    told = F.max(F.when(F.col("stock").isNotNull(), F.struct("day", (-F.col("stock")).alias("less")))).alias("told")
    products = sales.crossJoin(F.broadcast(last)).groupBy("product_id").agg(
        told, F.coalesce(F.sum(F.when(recent, F.col("sale_quantity"))), F.lit(0)).cast("long").alias("units"))
    stock = (-F.col("told.less")).cast("int")
    return products.select("product_id", F.col("told.day").alias("stock_date"), stock.alias("stock"),
                           F.col("units").alias(f"units_{days}d"),
                           F.when(F.col("units") > 0, stock * F.lit(float(days)) / F.col("units")).alias("days_left"))


def product_months(staging: DataFrame) -> DataFrame:
    """Units, revenue and closing stock of every product in every month from its first sale on.

    The months end with the latest sale of any product. The closing stock is the lowest quantity
    told on the last day that tells one, in that month or before. idle_months counts the months
    since the last one with a sale. A month with sales also yields the empty months that follow
    it, so the full calendar is never joined.
    """
    day, month = F.col("day"), F.col("month")
    sales = staging.where(can_enter_fact()).select(
        F.col("sale_product_id").alias("product_id"), parse_sale_date(F.col("sale_date")).alias("day"),
        "sale_quantity", "sale_total_price", F.col("product_quantity").cast("long").alias("stock"))
    last = sales.agg(F.trunc(F.max("day"), "month").alias("last_month"))
    sold = sales.groupBy("product_id", F.trunc(day, "month").alias("month")).agg(
        F.sum("sale_quantity").cast("long").alias("units_sold"), F.sum("sale_total_price").alias("revenue"),
        F.max(F.when(F.col("stock").isNotNull(), F.struct("day", (-F.col("stock")).alias("less")))).alias("told"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    spans = sold.crossJoin(F.broadcast(last)).select(
        "product_id", month.alias("sold_month"), "units_sold", "revenue",
        (-F.last("told", ignorenulls=True).over(by_month)["less"]).cast("int").alias("closing_stock"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "last_month").alias("until"))
    months = spans.select("*", F.posexplode(F.sequence("sold_month", "until", F.expr("interval 1 month"))).alias("idle_months", "month"))
    with_sales = F.col("idle_months") == 0
    return months.select(
        "product_id", "month", F.when(with_sales, F.col("units_sold")).otherwise(F.lit(0)).cast("long").alias("units_sold"),
        F.when(with_sales, F.col("revenue")).otherwise(F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        "closing_stock", "idle_months")


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

_SALES_CTE = STAGING_CTES + """,
f AS (
  SELECT s.sale_product_id AS product_id, s.sale_date_parsed AS day, s.sale_quantity, s.sale_total_price, s.product_quantity,
         max(s.sale_date_parsed) OVER () AS last_day
  FROM staged s WHERE s.sale_customer_id IS NOT NULL AND s.sale_seller_id IS NOT NULL AND s.sale_product_id IS NOT NULL
    AND s.store_name IS NOT NULL AND s.store_city IS NOT NULL AND s.store_country IS NOT NULL AND s.supplier_name IS NOT NULL
    AND s.sale_date_parsed IS NOT NULL AND s.sale_quantity IS NOT NULL AND s.sale_total_price IS NOT NULL
    AND s.product_price IS NOT NULL
)"""

STOCK_COVER_SQL = _SALES_CTE + """,
told AS (
  SELECT product_id, day AS stock_date, min(product_quantity) AS stock FROM f WHERE product_quantity IS NOT NULL
  GROUP BY product_id, day QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY day DESC) = 1
),
paces AS (
  SELECT product_id, CAST(coalesce(sum(sale_quantity) FILTER (WHERE day > last_day - 90), 0) AS BIGINT) AS units_90d
  FROM f GROUP BY product_id
)
SELECT product_id, stock_date, stock, units_90d, CASE WHEN units_90d > 0 THEN stock * 90.0 / units_90d END AS days_left
FROM paces LEFT JOIN told USING (product_id)
"""

PRODUCT_MONTHS_SQL = _SALES_CTE + """,
calendar AS (
  SELECT product_id, CAST(unnest(generate_series(CAST(date_trunc('month', min(day)) AS TIMESTAMP),
                                                 CAST(max(last_day) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM f GROUP BY product_id
),
sold AS (
  SELECT product_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(sale_quantity) AS units, sum(sale_total_price) AS revenue
  FROM f GROUP BY ALL
),
told AS (
  SELECT product_id, day, min(product_quantity) AS stock FROM f WHERE product_quantity IS NOT NULL GROUP BY product_id, day
)
SELECT c.product_id, c.month, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, coalesce(s.revenue, 0) AS revenue,
       (SELECT arg_max(t.stock, t.day) FROM told t
        WHERE t.product_id = c.product_id AND t.day < c.month + INTERVAL 1 MONTH) AS closing_stock,
       date_diff('month', (SELECT max(p.month) FROM sold p WHERE p.product_id = c.product_id AND p.month <= c.month),
                 c.month) AS idle_months
FROM calendar c LEFT JOIN sold s USING (product_id, month)
"""
