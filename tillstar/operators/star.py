"""Star schema building blocks: the six dimensions, the sales fact and the
denormalised sales relation that feeds the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key, parse_sale_date
from tillstar.operators.keys import dense_key, sent_if_small, survivor
from tillstar.sources.staging import STAGING_CTES
from tillstar.schemas import (
    DIM_CUSTOMER_COLUMNS, DIM_DATE_COLUMNS, DIM_PRODUCT_COLUMNS, DIM_SELLER_COLUMNS,
    DIM_STORE_COLUMNS, DIM_SUPPLIER_COLUMNS, FACT_SALES_COLUMNS, STAR_SALES_COLUMNS,
)

CUSTOMER_ATTRS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
]
SELLER_ATTRS = [
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
]
PRODUCT_ATTRS = [
    "product_name", "product_category", "product_price", "product_brand", "product_material",
    "product_color", "product_size", "product_weight", "product_rating", "product_reviews",
    "pet_category",
]
STORE_KEY = ["store_name", "store_city", "store_country"]
STORE_ATTRS = ["store_location", "store_state", "store_phone", "store_email"]
SUPPLIER_ATTRS = [
    "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
]

# (dimension, natural key columns, staging columns they come from, attributes, key column)
ENTITIES = {
    "customer": (["customer_id"], ["sale_customer_id"], CUSTOMER_ATTRS, "customer_key"),
    "seller": (["seller_id"], ["sale_seller_id"], SELLER_ATTRS, "seller_key"),
    "product": (["product_id"], ["sale_product_id"], PRODUCT_ATTRS, "product_key"),
    "store": (STORE_KEY, STORE_KEY, STORE_ATTRS, "store_key"),
    "supplier": (["supplier_name"], ["supplier_name"], SUPPLIER_ATTRS, "supplier_key"),
}

LAYOUTS = {
    "customer": DIM_CUSTOMER_COLUMNS, "seller": DIM_SELLER_COLUMNS,
    "product": DIM_PRODUCT_COLUMNS, "store": DIM_STORE_COLUMNS,
    "supplier": DIM_SUPPLIER_COLUMNS,
}


def _layout(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


def entity_rows(staging: DataFrame, entity: str) -> DataFrame:
    """Staging rows of one entity with its natural key renamed, NULL keys dropped.

    Only the first natural-key column must be non-NULL (a store's city or country
    may be NULL and is then a value of its own).
    """
    keys, sources, attrs, _ = ENTITIES[entity]
    renamed = [F.col(s).alias(k) for k, s in zip(keys, sources)]
    return staging.where(F.col(sources[0]).isNotNull()).select(*renamed, "id", *attrs)


def build_dimension(staging: DataFrame, entity: str,
                    cached: list[DataFrame] | None = None) -> DataFrame:
    """One row per natural key with surviving attributes and a dense surrogate key."""
    keys, _, attrs, key_col = ENTITIES[entity]
    rows = survivor(entity_rows(staging, entity), keys, attrs)
    return _layout(dense_key(rows, keys, key_col, cached=cached), LAYOUTS[entity])


def build_dim_date(staging: DataFrame) -> DataFrame:
    """One row per distinct valid sale date; day_of_week 1 = Sunday."""
    d = F.col("sale_date")
    dates = (
        staging.select(parse_sale_date(F.col("sale_date")).alias("sale_date"))
        .where(d.isNotNull()).distinct()
    )
    return _layout(
        dates.select(
            date_key(d).alias("date_key"), d, F.year(d).alias("year"), F.month(d).alias("month"),
            F.quarter(d).alias("quarter"), F.dayofmonth(d).alias("day_of_month"),
            F.dayofweek(d).alias("day_of_week"),
        ),
        DIM_DATE_COLUMNS,
    )


MEASURES = ["sale_quantity", "sale_total_price", "product_price"]


def can_enter_fact() -> Column:
    """Whether a staging row has every key, a readable date and the measures."""
    required = ["sale_customer_id", "sale_seller_id", "sale_product_id", *STORE_KEY,
                "supplier_name", *MEASURES]
    cond = parse_sale_date(F.col("sale_date")).isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_sales(staging: DataFrame) -> DataFrame:
    """Staging rows that can enter the fact, with the names the warehouse gives them."""
    parsed = parse_sale_date(F.col("sale_date"))
    return staging.where(can_enter_fact()).select(
        F.col("id").alias("sale_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        *STORE_KEY, "supplier_name", parsed.alias("sale_date"), "sale_quantity",
        "sale_total_price", F.col("product_price").alias("sale_product_price"),
    )


def join_dimensions(sales: DataFrame, dims: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """``sales`` joined to each dimension by its key columns (inner equi-joins).

    The sales are shuffled for large dimensions alone, with skew splitting for hot keys such
    as one best-selling product. ``dims`` are stored or checkpointed, so counting them is cheap.
    """
    for dim, keys in dims:
        sales = sales.join(sent_if_small(dim), keys)
    return sales


def keyed_sales(staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Valid sales joined to their dimension rows by natural key."""
    # the dimension's list price is not carried: the fact keeps the sale-time price
    out = join_dimensions(valid_sales(staging), [
        (dims[entity].drop("product_price"), ENTITIES[entity][0])
        for entity in ("supplier", "store", "seller", "product", "customer")])  # large ones last, on narrow rows
    return (
        out.withColumnRenamed("sale_product_price", "product_price")
        .withColumn("date_key", date_key(F.col("sale_date")))
    )


def fact_from_keyed(keyed: DataFrame) -> DataFrame:
    return _layout(keyed, FACT_SALES_COLUMNS)


def star_from_keyed(keyed: DataFrame) -> DataFrame:
    d = F.col("sale_date")
    return _layout(
        keyed.withColumn("year", F.year(d)).withColumn("month", F.month(d))
        .withColumn("quarter", F.quarter(d)),
        STAR_SALES_COLUMNS,
    )


# ---- reference SQL (DuckDB dialect) ---------------------------------------------

def _sql_dimension(entity: str) -> str:
    keys, sources, attrs, key_col = ENTITIES[entity]
    picked = ", ".join(f"{s} AS {k}" for k, s in zip(keys, sources))
    ties = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    part = ", ".join(sources)
    layout = ", ".join(n for n, _ in LAYOUTS[entity] if n != key_col)
    return f"""dim_{entity} AS (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {key_col}, {layout}
  FROM (
    SELECT {picked}, {", ".join(attrs)},
           row_number() OVER (PARTITION BY {part} ORDER BY id ASC, {ties}) AS pick
    FROM staging WHERE {sources[0]} IS NOT NULL
  ) WHERE pick = 1
)"""


_SQL_DATE_KEY = "CAST(year({0}) * 10000 + month({0}) * 100 + day({0}) AS INTEGER)"

# The six dimensions, the fact and the star over the staging CTEs.
WAREHOUSE_CTES = STAGING_CTES + ",\n" + ",\n".join(
    _sql_dimension(e) for e in ("customer", "seller", "product", "store", "supplier")
) + f""",
dim_date AS (
  SELECT {_SQL_DATE_KEY.format("d")} AS date_key, d AS sale_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
  FROM (SELECT DISTINCT sale_date_parsed AS d FROM staged WHERE sale_date_parsed IS NOT NULL)
),
fact_sales AS (
  SELECT s.id AS sale_id, c.customer_key, se.seller_key, p.product_key, st.store_key,
         su.supplier_key, {_SQL_DATE_KEY.format("s.sale_date_parsed")} AS date_key,
         s.sale_quantity, s.sale_total_price, s.product_price
  FROM staged s
  JOIN dim_customer c ON c.customer_id = s.sale_customer_id
  JOIN dim_seller se ON se.seller_id = s.sale_seller_id
  JOIN dim_product p ON p.product_id = s.sale_product_id
  JOIN dim_store st ON st.store_name = s.store_name AND st.store_city = s.store_city
                   AND st.store_country = s.store_country
  JOIN dim_supplier su ON su.supplier_name = s.supplier_name
  WHERE s.sale_date_parsed IS NOT NULL AND s.sale_quantity IS NOT NULL
    AND s.sale_total_price IS NOT NULL AND s.product_price IS NOT NULL
),
star_sales AS (
  SELECT f.sale_id, f.sale_quantity, f.sale_total_price, f.product_price,
         c.customer_id, c.customer_first_name, c.customer_last_name, c.customer_country,
         p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews,
         st.store_name, st.store_city, st.store_country, su.supplier_name, su.supplier_country,
         dd.sale_date, dd.year, dd.month, dd.quarter
  FROM fact_sales f
  JOIN dim_customer c USING (customer_key)
  JOIN dim_product p USING (product_key)
  JOIN dim_store st USING (store_key)
  JOIN dim_supplier su USING (supplier_key)
  JOIN dim_date dd USING (date_key)
)"""

DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_customer"
DIM_SELLER_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_seller"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_product"
DIM_STORE_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_store"
DIM_SUPPLIER_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_supplier"
DIM_DATE_SQL = WAREHOUSE_CTES + "\nSELECT * FROM dim_date"
FACT_SALES_SQL = WAREHOUSE_CTES + "\nSELECT * FROM fact_sales"
STAR_SALES_SQL = WAREHOUSE_CTES + "\nSELECT * FROM star_sales"
