"""Supplier mart: top suppliers, average sale-time price, revenue by supplier country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.reporting import double_mean, double_sum, top_k, union_sections
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_SUPPLIER_SALES

SUPPLIER = ["supplier_name", "supplier_country"]


def per_supplier(star: DataFrame) -> DataFrame:
    return star.groupBy(*SUPPLIER).agg(
        double_sum("sale_total_price").alias("total_revenue"),
        double_mean("product_price", star).alias("avg_product_price"),
        F.sum("sale_quantity").cast("long").alias("products_sold"),
    )


def top5_suppliers(star: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SUPPLIER]
    return top_k(per_supplier(star), k, order)


def avg_price_per_supplier(star: DataFrame) -> DataFrame:
    return per_supplier(star).select(*SUPPLIER, "avg_product_price")


def sales_by_supplier_country(star: DataFrame) -> DataFrame:
    return star.groupBy("supplier_country").agg(
        double_sum("sale_total_price").alias("total_revenue"),
        F.sum("sale_quantity").cast("long").alias("products_sold"),
    )


SUPPLIER_SECTIONS = {
    "top5_suppliers": top5_suppliers,
    "avg_price_per_supplier": avg_price_per_supplier,
    "sales_by_supplier_country": sales_by_supplier_country,
}


def mart_supplier_sales(star: DataFrame) -> DataFrame:
    return union_sections({n: f(star) for n, f in SUPPLIER_SECTIONS.items()}, MART_SUPPLIER_SALES)


# ---- reference SQL (DuckDB dialect) over the star ---------------------------------

_PER_SUPPLIER = """
SELECT supplier_name, supplier_country, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(product_price) AS DOUBLE) / count(product_price) AS avg_product_price,
       CAST(sum(sale_quantity) AS BIGINT) AS products_sold
FROM star_sales GROUP BY supplier_name, supplier_country
"""

TOP5_SUPPLIERS_SQL = WAREHOUSE_CTES + f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, supplier_name ASC NULLS FIRST,
                                         supplier_country ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({_PER_SUPPLIER}) ORDER BY rank LIMIT 5
"""

AVG_PRICE_PER_SUPPLIER_SQL = WAREHOUSE_CTES + f"""
SELECT supplier_name, supplier_country, avg_product_price FROM ({_PER_SUPPLIER})
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT supplier_country, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS products_sold
FROM star_sales GROUP BY supplier_country
"""
