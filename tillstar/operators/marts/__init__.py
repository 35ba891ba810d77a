"""The six report marts. Each section is a function of the denormalised sales
relation (``star_sales``); a mart is the union of its sections, tagged by section."""

from tillstar.operators.marts import customer as _customer
from tillstar.operators.marts import product as _product
from tillstar.operators.marts import quality as _quality
from tillstar.operators.marts import store as _store
from tillstar.operators.marts import supplier as _supplier
from tillstar.operators.marts import time as _time
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.schemas import MART_LAYOUTS

from tillstar.operators.marts.customer import CUSTOMER_SECTIONS, mart_customer_sales
from tillstar.operators.marts.product import PRODUCT_SECTIONS, mart_product_sales
from tillstar.operators.marts.quality import QUALITY_SECTIONS, mart_product_quality
from tillstar.operators.marts.store import STORE_SECTIONS, mart_store_sales
from tillstar.operators.marts.supplier import SUPPLIER_SECTIONS, mart_supplier_sales
from tillstar.operators.marts.time import TIME_SECTIONS, mart_time_sales

MARTS = {
    "mart_product_sales": mart_product_sales,
    "mart_customer_sales": mart_customer_sales,
    "mart_time_sales": mart_time_sales,
    "mart_store_sales": mart_store_sales,
    "mart_supplier_sales": mart_supplier_sales,
    "mart_product_quality": mart_product_quality,
}

SECTIONS = {
    **PRODUCT_SECTIONS, **CUSTOMER_SECTIONS, **TIME_SECTIONS, **STORE_SECTIONS,
    **SUPPLIER_SECTIONS, **QUALITY_SECTIONS,
}


# ---- reference SQL (DuckDB dialect): each mart as the union of its section queries --

_SQL_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _mart_sql(mart: str, sections: dict[str, str]) -> str:
    bodies = [f"SELECT '{name}' AS section, * FROM ({sql[len(WAREHOUSE_CTES):]})"
              for name, sql in sections.items()]
    cols = ", ".join(f"CAST({n} AS {_SQL_TYPES[t.simpleString()]}) AS {n}"
                     for n, t in MART_LAYOUTS[mart])
    return WAREHOUSE_CTES + f"\nSELECT {cols} FROM (\n" + "\nUNION ALL BY NAME\n".join(bodies) + "\n)"


MART_PRODUCT_SALES_SQL = _mart_sql("mart_product_sales", {
    "top10_products": _product.TOP10_PRODUCTS_SQL,
    "category_revenue": _product.CATEGORY_REVENUE_SQL,
    "product_ratings": _product.PRODUCT_RATINGS_SQL,
})
MART_CUSTOMER_SALES_SQL = _mart_sql("mart_customer_sales", {
    "top10_customers": _customer.TOP10_CUSTOMERS_SQL,
    "customers_by_country": _customer.CUSTOMERS_BY_COUNTRY_SQL,
    "avg_check_per_customer": _customer.AVG_CHECK_PER_CUSTOMER_SQL,
})
MART_TIME_SALES_SQL = _mart_sql("mart_time_sales", {
    "monthly_trends": _time.MONTHLY_TRENDS_SQL,
    "yearly_trends": _time.YEARLY_TRENDS_SQL,
    "period_comparison": _time.PERIOD_COMPARISON_SQL,
    "avg_order_by_month": _time.AVG_ORDER_BY_MONTH_SQL,
})
MART_STORE_SALES_SQL = _mart_sql("mart_store_sales", {
    "top5_stores": _store.TOP5_STORES_SQL,
    "sales_by_location": _store.SALES_BY_LOCATION_SQL,
    "avg_check_per_store": _store.AVG_CHECK_PER_STORE_SQL,
})
MART_SUPPLIER_SALES_SQL = _mart_sql("mart_supplier_sales", {
    "top5_suppliers": _supplier.TOP5_SUPPLIERS_SQL,
    "avg_price_per_supplier": _supplier.AVG_PRICE_PER_SUPPLIER_SQL,
    "sales_by_supplier_country": _supplier.SALES_BY_SUPPLIER_COUNTRY_SQL,
})
MART_PRODUCT_QUALITY_SQL = _mart_sql("mart_product_quality", {
    "highest_rating": _quality.HIGHEST_RATING_SQL,
    "lowest_rating": _quality.LOWEST_RATING_SQL,
    "rating_sales_correlation": _quality.RATING_SALES_CORRELATION_SQL,
    "most_reviews": _quality.MOST_REVIEWS_SQL,
})
