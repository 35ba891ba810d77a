"""What drives revenue from one year to the next: volume, prices and range."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.star import WAREHOUSE_CTES


def _cents_at_old_price(units: Column, old_units: Column, old_revenue: Column) -> Column:
    """``units * old_revenue / old_units`` rounded to cents, halves away from zero.

    Decimal division rounds at a fixed number of digits first, which could turn a value just
    below half a cent into a half. So the remainder is taken off before dividing.
    """
    exact = units.cast("decimal(13,0)") * (old_revenue * 100).cast("decimal(24,0)")
    twice = (F.abs(exact) * 2 + old_units).cast("decimal(38,0)")
    by = (old_units * 2).cast("decimal(14,0)")
    cents = F.try_divide(twice - twice % by, by).cast("decimal(30,0)")
    return (F.when(exact < 0, -cents).otherwise(cents) * F.lit(Decimal("0.01"))).cast("decimal(32,2)")


def revenue_change_drivers(star: DataFrame) -> DataFrame:
    """Revenue change of each category against the previous year with sales, in three parts.

    For a product sold in both years, the volume effect is the change in units at the old average
    price, and the price effect is the rest. The change of all other products, new or gone, is
    the range effect. The three add up to the whole change.
    """
    sold = star.groupBy("year", "product_category", "product_id").agg(
        F.sum("sale_quantity").cast("decimal(13,0)").alias("units"), F.sum("sale_total_price").alias("revenue"))
    years = star.select("year").distinct().select(
        "year", F.lead("year").over(Window.orderBy("year")).alias("next_year"),
        (F.row_number().over(Window.orderBy("year")) == 1).alias("first"))
    none = F.lit(0)
    # each year's sales stand on both sides: as the new ones of their year and the old ones of the next
    sides = sold.join(F.broadcast(years), "year").select("product_category", "product_id", F.inline(F.array(
        F.struct(F.when(~F.col("first"), F.col("year")).alias("year"), F.col("units").alias("q1"), F.col("revenue").alias("r1"),
                 none.cast("decimal(13,0)").alias("q0"), none.cast("decimal(22,2)").alias("r0")),
        F.struct(F.col("next_year").alias("year"), none.cast("decimal(13,0)").alias("q1"), none.cast("decimal(22,2)").alias("r1"),
                 F.col("units").alias("q0"), F.col("revenue").alias("r0"))))).where("year IS NOT NULL")
    products = sides.groupBy("year", "product_category", "product_id").agg(
        *(F.sum(c).cast(t).alias(c) for c, t in [("q1", "decimal(13,0)"), ("r1", "decimal(22,2)"),
                                                 ("q0", "decimal(13,0)"), ("r0", "decimal(22,2)")]))
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    change = F.col("r1") - F.col("r0")
    effects = products.withColumn("volume", F.when(both, _cents_at_old_price(
        F.col("q1") - F.col("q0"), F.col("q0"), F.col("r0"))))

    def total(value: Column | str, name: str, kind: str = "decimal(32,2)") -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)

    return effects.groupBy("year", "product_category").agg(
        total("r0", "revenue_prev", "decimal(22,2)"), total("r1", "revenue", "decimal(22,2)"), total("volume", "volume_effect"),
        total(F.when(both, change - F.col("volume")), "price_effect"), total(F.when(~both, change), "range_effect"))


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

REVENUE_CHANGE_DRIVERS_SQL = WAREHOUSE_CTES + """,
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS before FROM (SELECT DISTINCT year FROM star_sales)),
sold AS (
  SELECT year, product_category, product_id, CAST(sum(sale_quantity) AS HUGEINT) AS q,
         CAST(sum(sale_total_price) * 100 AS HUGEINT) AS r
  FROM star_sales GROUP BY ALL
),
pairs AS (
  SELECT y.year, product_category, product_id, coalesce(sum(q) FILTER (WHERE s.year = y.year), 0) AS q1,
         coalesce(sum(r) FILTER (WHERE s.year = y.year), 0) AS r1, coalesce(sum(q) FILTER (WHERE s.year = before), 0) AS q0,
         coalesce(sum(r) FILTER (WHERE s.year = before), 0) AS r0
  FROM years y JOIN sold s ON s.year IN (y.year, y.before) WHERE before IS NOT NULL GROUP BY ALL
),
effects AS (
  SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN
    sign((q1 - q0) * r0) * ((2 * abs(CAST((q1 - q0) * r0 AS HUGEINT)) + CAST(q0 AS HUGEINT)) // (2 * CAST(q0 AS HUGEINT))) END AS v
  FROM pairs
)
SELECT year, product_category, CAST(sum(r0) AS DECIMAL(38,2)) / 100 AS revenue_prev, CAST(sum(r1) AS DECIMAL(38,2)) / 100 AS revenue,
       coalesce(sum(v), 0) / 100 AS volume_effect, coalesce(sum(r1 - r0 - v), 0) / 100 AS price_effect,
       coalesce(sum(r1 - r0) FILTER (WHERE v IS NULL), 0) / 100 AS range_effect
FROM effects GROUP BY year, product_category
"""
