"""Customer mart: top spenders, buying customers per country, average check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import person_name
from tillstar.operators.reporting import double_sum, sales_count, top_k, union_sections
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_CUSTOMER_SALES


def per_customer(star: DataFrame) -> DataFrame:
    """Spend and sale rows per customer id; name and country come from the dimension,
    one per id, so they are carried through the aggregate with ``first``."""
    return star.groupBy("customer_id").agg(
        F.first(person_name(F.col("customer_first_name"), F.col("customer_last_name")))
        .alias("customer_name"),
        F.first("customer_country").alias("customer_country"),
        double_sum("sale_total_price").alias("total_spent"),
        sales_count(star).alias("sale_rows"),
    )


def top10_customers(star: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]
    return top_k(per_customer(star), k, order).select(
        "customer_id", "customer_name", "customer_country", "total_spent", "rank")


def customers_by_country(star: DataFrame) -> DataFrame:
    """Exact number of distinct buying customers per customer country."""
    return star.groupBy("customer_country").agg(
        F.countDistinct("customer_id").alias("customers_count"))


def avg_check_per_customer(star: DataFrame) -> DataFrame:
    return per_customer(star).select(
        "customer_id", "customer_name", "customer_country", "total_spent",
        (F.col("total_spent") / F.col("sale_rows")).alias("avg_check"),
    )


CUSTOMER_SECTIONS = {
    "top10_customers": top10_customers,
    "customers_by_country": customers_by_country,
    "avg_check_per_customer": avg_check_per_customer,
}


def mart_customer_sales(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in CUSTOMER_SECTIONS.items()}, MART_CUSTOMER_SALES)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

_PER_CUSTOMER = """
SELECT customer_id, any_value(concat_ws(' ', customer_first_name, customer_last_name)) AS customer_name,
       any_value(customer_country) AS customer_country,
       CAST(sum(sale_total_price) AS DOUBLE) AS total_spent, count(*) AS sale_rows
FROM star_sales GROUP BY customer_id
"""

TOP10_CUSTOMERS_SQL = WAREHOUSE_CTES + f"""
SELECT customer_id, customer_name, customer_country, total_spent,
       CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank
FROM ({_PER_CUSTOMER}) ORDER BY rank LIMIT 10
"""

CUSTOMERS_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT customer_country, count(DISTINCT customer_id) AS customers_count
FROM star_sales GROUP BY customer_country
"""

AVG_CHECK_PER_CUSTOMER_SQL = WAREHOUSE_CTES + f"""
SELECT customer_id, customer_name, customer_country, total_spent, total_spent / sale_rows AS avg_check
FROM ({_PER_CUSTOMER})
"""
