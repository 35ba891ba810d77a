"""Time mart: monthly and yearly trends with growth, period comparison, average order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.reporting import double_sum, sales_count, union_sections, with_growth
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_TIME_SALES


def _period_totals(star: DataFrame, grain: list[str]) -> DataFrame:
    return star.groupBy(*grain).agg(
        double_sum("sale_total_price").alias("total_revenue"),
        sales_count(star).alias("orders_count"),
    ).withColumn("avg_order_size", F.col("total_revenue") / F.col("orders_count"))


def month_label(year, month):
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def monthly_trends(star: DataFrame) -> DataFrame:
    """Per (year, month) present: revenue, orders, average order and growth against
    the latest earlier month present (across year ends, gaps not filled)."""
    months = _period_totals(star, ["year", "month"]).withColumn(
        "period_label", month_label(F.col("year"), F.col("month")))
    return with_growth(months, ["year", "month"], "total_revenue",
                       "revenue_prev_period", "revenue_change_pct").select(
        "year", "month", "period_label", "total_revenue", "orders_count", "avg_order_size",
        "revenue_prev_period", "revenue_change_pct")


def yearly_trends(star: DataFrame) -> DataFrame:
    years = _period_totals(star, ["year"]).withColumn(
        "period_label", F.col("year").cast("string")).withColumn("month", F.lit(None).cast("int"))
    return with_growth(years, ["year"], "total_revenue",
                       "revenue_prev_period", "revenue_change_pct").select(
        "year", "month", "period_label", "total_revenue", "orders_count", "avg_order_size",
        "revenue_prev_period", "revenue_change_pct")


def period_comparison(star: DataFrame) -> DataFrame:
    """Months that have a previous month in the data (a previous revenue of 0 stays)."""
    return monthly_trends(star).where(F.col("revenue_prev_period").isNotNull()).select(
        "year", "month", "period_label", "total_revenue", "orders_count",
        "revenue_prev_period", "revenue_change_pct")


def avg_order_by_month(star: DataFrame) -> DataFrame:
    return _period_totals(star, ["year", "month"]).select(
        "year", "month", month_label(F.col("year"), F.col("month")).alias("period_label"),
        "orders_count", "avg_order_size")


TIME_SECTIONS = {
    "monthly_trends": monthly_trends,
    "yearly_trends": yearly_trends,
    "period_comparison": period_comparison,
    "avg_order_by_month": avg_order_by_month,
}


def mart_time_sales(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in TIME_SECTIONS.items()}, MART_TIME_SALES)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

_MONTHS = """
SELECT year, month, CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS period_label,
       total_revenue, orders_count, total_revenue / orders_count AS avg_order_size,
       lag(total_revenue) OVER (ORDER BY year, month) AS revenue_prev_period
FROM (SELECT year, month, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS orders_count
      FROM star_sales GROUP BY year, month)
"""

_GROWTH = """CASE WHEN revenue_prev_period IS NOT NULL AND revenue_prev_period <> 0
     THEN (total_revenue - revenue_prev_period) / revenue_prev_period * 100 END AS revenue_change_pct"""

MONTHLY_TRENDS_SQL = WAREHOUSE_CTES + f"""
SELECT year, month, period_label, total_revenue, orders_count, avg_order_size, revenue_prev_period,
       {_GROWTH}
FROM ({_MONTHS})
"""

YEARLY_TRENDS_SQL = WAREHOUSE_CTES + f"""
SELECT year, CAST(NULL AS INTEGER) AS month, CAST(year AS VARCHAR) AS period_label, total_revenue,
       orders_count, total_revenue / orders_count AS avg_order_size, revenue_prev_period, {_GROWTH}
FROM (SELECT year, total_revenue, orders_count,
             lag(total_revenue) OVER (ORDER BY year) AS revenue_prev_period
      FROM (SELECT year, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS orders_count
            FROM star_sales GROUP BY year))
"""

PERIOD_COMPARISON_SQL = WAREHOUSE_CTES + f"""
SELECT year, month, period_label, total_revenue, orders_count, revenue_prev_period, {_GROWTH}
FROM ({_MONTHS}) WHERE revenue_prev_period IS NOT NULL
"""

AVG_ORDER_BY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT year, month, period_label, orders_count, avg_order_size FROM ({_MONTHS})
"""
