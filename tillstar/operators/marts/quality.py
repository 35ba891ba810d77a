"""Quality mart: best and worst rated product names, rating-sales correlation,
most reviewed product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.stats import corr_of_groups
from tillstar.operators.reporting import top_k, union_sections
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_PRODUCT_QUALITY

COLUMNS = ["product_name", "product_rating", "total_quantity_sold", "review_count", "rank"]


def per_product_name(star: DataFrame) -> DataFrame:
    """Per product name (categories merge): highest rating, units, most reviews."""
    return star.groupBy("product_name").agg(
        F.max("product_rating").cast("double").alias("product_rating"),
        F.sum("sale_quantity").cast("long").alias("total_quantity_sold"),
        F.max("product_reviews").cast("long").alias("review_count"),
    )


def highest_rating(star: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("product_rating").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    return top_k(per_product_name(star), k, order).select(*COLUMNS)


def lowest_rating(star: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("product_rating").asc_nulls_first(), F.col("product_name").asc_nulls_first()]
    return top_k(per_product_name(star), k, order).select(*COLUMNS)


def most_reviews(star: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("review_count").desc_nulls_last(), F.col("product_name").asc_nulls_first()]
    return top_k(per_product_name(star), k, order).select(*COLUMNS)


def rating_sales_correlation(star: DataFrame) -> DataFrame:
    """Exactly one row: Pearson correlation of rating and quantity over sale rows."""
    if "sale_rows" not in star.columns:
        star = star.select("product_rating", "sale_quantity", F.lit(1).alias("sale_rows"), (
            F.col("sale_quantity").cast("decimal(20,0)") * F.col("sale_quantity")).alias("sale_quantity_squared"))
    return star.agg(corr_of_groups(F.col("product_rating"), F.col("sale_rows"), F.col("sale_quantity"),
                                   F.col("sale_quantity_squared")).alias("rating_sales_correlation"))


QUALITY_SECTIONS = {
    "highest_rating": highest_rating,
    "lowest_rating": lowest_rating,
    "rating_sales_correlation": rating_sales_correlation,
    "most_reviews": most_reviews,
}


def mart_product_quality(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in QUALITY_SECTIONS.items()}, MART_PRODUCT_QUALITY)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

_PER_NAME = """
SELECT product_name, CAST(max(product_rating) AS DOUBLE) AS product_rating,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(max(product_reviews) AS BIGINT) AS review_count
FROM star_sales GROUP BY product_name
"""


def _ranked(order: str) -> str:
    return WAREHOUSE_CTES + f"""
SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank
FROM ({_PER_NAME}) ORDER BY rank LIMIT 10
"""


HIGHEST_RATING_SQL = _ranked("product_rating DESC NULLS LAST, product_name ASC NULLS FIRST")
LOWEST_RATING_SQL = _ranked("product_rating ASC NULLS FIRST, product_name ASC NULLS FIRST")
MOST_REVIEWS_SQL = _ranked("review_count DESC NULLS LAST, product_name ASC NULLS FIRST")

RATING_SALES_CORRELATION_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) <> 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS rating_sales_correlation
FROM (SELECT CAST(product_rating AS DOUBLE) AS x, CAST(sale_quantity AS DOUBLE) AS y
      FROM star_sales WHERE product_rating IS NOT NULL AND sale_quantity IS NOT NULL)
"""
