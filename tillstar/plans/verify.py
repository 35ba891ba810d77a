"""Quick load checks: row counts, a revenue cross-check and mart section counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.marts import (
    MART_CUSTOMER_SALES_SQL, MART_PRODUCT_QUALITY_SQL, MART_PRODUCT_SALES_SQL, MART_STORE_SALES_SQL,
    MART_SUPPLIER_SALES_SQL, MART_TIME_SALES_SQL,
)
from tillstar.operators.reporting import double_sum, top_k
from tillstar.operators.star import WAREHOUSE_CTES

MART_SQL = {
    "mart_product_sales": MART_PRODUCT_SALES_SQL,
    "mart_customer_sales": MART_CUSTOMER_SALES_SQL,
    "mart_time_sales": MART_TIME_SALES_SQL,
    "mart_store_sales": MART_STORE_SALES_SQL,
    "mart_supplier_sales": MART_SUPPLIER_SALES_SQL,
    "mart_product_quality": MART_PRODUCT_QUALITY_SQL,
}


def row_counts(tables: dict[str, DataFrame],
               names=("staging", "fact_sales", "dim_customer", "dim_product")) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


def revenue_by_country(fact: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customer countries with the highest fact revenue, highest first."""
    per = fact.join(dim_customer, "customer_key").groupBy("customer_country").agg(
        double_sum("sale_total_price").alias("total_revenue"))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_country").asc_nulls_first()]
    return top_k(per, k, order, "_rank").orderBy("_rank").drop("_rank")


def mart_sections(marts: dict[str, DataFrame]) -> DataFrame:
    parts = [m.groupBy("section").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("mart"), "section", "rows") for name, m in marts.items()]
    return reduce(DataFrame.unionByName, parts)


def top10_listing(mart_product_sales: DataFrame) -> DataFrame:
    return (
        mart_product_sales.where(F.col("section") == "top10_products")
        .select("product_name", "total_quantity", "total_revenue", "rank")
        .orderBy("rank")
    )


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

VERIFY_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'staging' AS table_name, count(*) AS row_count FROM staging
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
"""

VERIFY_REVENUE_BY_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT c.customer_country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key)
GROUP BY c.customer_country
ORDER BY total_revenue DESC, c.customer_country ASC NULLS FIRST LIMIT 5
"""

VERIFY_MART_SECTIONS_SQL = WAREHOUSE_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, section, count(*) AS rows FROM ({sql[len(WAREHOUSE_CTES):]}) GROUP BY section"
    for name, sql in MART_SQL.items()
)

VERIFY_TOP10_PRODUCTS_SQL = WAREHOUSE_CTES + f"""
SELECT product_name, total_quantity, total_revenue, rank
FROM ({MART_SQL["mart_product_sales"][len(WAREHOUSE_CTES):]})
WHERE section = 'top10_products' ORDER BY rank
"""
