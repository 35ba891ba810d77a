"""Product mart: top products by units, revenue per category, sales-weighted ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.reporting import double_sum, sales_count, top_k, union_sections
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_PRODUCT_SALES

GRAIN = ["product_name", "product_category"]


def top10_products(star: DataFrame, k: int = 10) -> DataFrame:
    """Top products by units sold per (name, category), with revenue."""
    per = star.groupBy(*GRAIN).agg(
        F.sum("sale_quantity").cast("long").alias("total_quantity"),
        double_sum("sale_total_price").alias("total_revenue"),
    )
    order = [F.col("total_quantity").desc_nulls_last(),
             F.col("product_name").asc_nulls_first(), F.col("product_category").asc_nulls_first()]
    return top_k(per, k, order).select(*GRAIN, "total_quantity", "total_revenue", "rank")


def category_revenue(star: DataFrame) -> DataFrame:
    """Revenue per product category (NULL is a group)."""
    return star.groupBy("product_category").agg(double_sum("sale_total_price").alias("total_revenue"))


def product_ratings(star: DataFrame) -> DataFrame:
    """Sales-weighted mean rating and most reviews per (name, category)."""
    rating = F.col("product_rating") * (F.col("sale_rows") if "sale_rows" in star.columns else 1)
    return star.groupBy(*GRAIN).agg(
        F.try_divide(F.sum(rating).cast("double"), sales_count(star, "product_rating")).alias("avg_rating"),
        F.max("product_reviews").cast("long").alias("review_count"),
    )


PRODUCT_SECTIONS = {
    "top10_products": top10_products,
    "category_revenue": category_revenue,
    "product_ratings": product_ratings,
}


def mart_product_sales(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in PRODUCT_SECTIONS.items()}, MART_PRODUCT_SALES)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

TOP10_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT product_name, product_category, total_quantity, total_revenue,
       CAST(row_number() OVER (ORDER BY total_quantity DESC, product_name ASC NULLS FIRST,
                                        product_category ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT product_name, product_category, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
             CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue
      FROM star_sales GROUP BY product_name, product_category)
ORDER BY rank LIMIT 10
"""

CATEGORY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT product_category, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue
FROM star_sales GROUP BY product_category
"""

PRODUCT_RATINGS_SQL = WAREHOUSE_CTES + """
SELECT product_name, product_category,
       CAST(sum(product_rating) AS DOUBLE) / nullif(count(product_rating), 0) AS avg_rating,
       CAST(max(product_reviews) AS BIGINT) AS review_count
FROM star_sales GROUP BY product_name, product_category
"""
