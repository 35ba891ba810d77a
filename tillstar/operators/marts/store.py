"""Store mart: top stores, revenue by location, average check per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.reporting import double_sum, sales_count, top_k, union_sections
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_STORE_SALES

STORE = ["store_name", "store_city", "store_country"]


def avg_check_per_store(star: DataFrame) -> DataFrame:
    return star.groupBy(*STORE).agg(
        double_sum("sale_total_price").alias("total_revenue"),
        sales_count(star).alias("orders_count"),
    ).withColumn("avg_check", F.col("total_revenue") / F.col("orders_count"))


def top5_stores(star: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in STORE]
    return top_k(avg_check_per_store(star), k, order)


def sales_by_location(star: DataFrame) -> DataFrame:
    return star.groupBy("store_city", "store_country").agg(
        double_sum("sale_total_price").alias("total_revenue"),
        sales_count(star).alias("orders_count"),
    )


STORE_SECTIONS = {
    "top5_stores": top5_stores,
    "sales_by_location": sales_by_location,
    "avg_check_per_store": avg_check_per_store,
}


def mart_store_sales(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in STORE_SECTIONS.items()}, MART_STORE_SALES)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

_PER_STORE = """
SELECT store_name, store_city, store_country, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS orders_count
FROM star_sales GROUP BY store_name, store_city, store_country
"""

AVG_CHECK_PER_STORE_SQL = WAREHOUSE_CTES + f"""
SELECT *, total_revenue / orders_count AS avg_check FROM ({_PER_STORE})
"""

TOP5_STORES_SQL = WAREHOUSE_CTES + f"""
SELECT *, total_revenue / orders_count AS avg_check,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, store_name ASC NULLS FIRST,
            store_city ASC NULLS FIRST, store_country ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({_PER_STORE}) ORDER BY rank LIMIT 5
"""

SALES_BY_LOCATION_SQL = WAREHOUSE_CTES + """
SELECT store_city, store_country, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS orders_count
FROM star_sales GROUP BY store_city, store_country
"""
