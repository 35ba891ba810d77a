"""Table layouts: the staging table, the warehouse tables and the six marts.

Every layout is a list of ``(column, spark type)`` pairs in declared order, so the
same list drives casts, NULL-filled section columns and read-back column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC12 = T.DecimalType(12, 2)
DEC4 = T.DecimalType(4, 2)

# The 50 staging columns in declared order.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", DEC12),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", DEC12),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", DEC12),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", DEC4),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

STAGING_NAMES = [name for name, _ in STAGING_COLUMNS]
STAGING_TEXT_COLUMNS = [n for n, t in STAGING_COLUMNS if isinstance(t, T.StringType)]

# Text values that mean "no value" in delivered files (the default missing-value
# spellings of common CSV readers). Matching is exact: ' NA' is not a token.
MISSING_VALUE_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
]

# Sales files are named MOCK_DATA*.csv or mock_data*.csv (case-sensitive, * is any text).
SALES_FILE_PATTERN = r"(?s)^(MOCK_DATA|mock_data).*\.csv$"

# Offset between the id ranges of consecutive delivered files.
FILE_ID_STRIDE = 1000


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


# ---- warehouse -------------------------------------------------------------

DIM_CUSTOMER_COLUMNS = [
    ("customer_key", T.IntegerType()), ("customer_id", T.LongType()),
    ("customer_first_name", T.StringType()), ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()), ("customer_email", T.StringType()),
    ("customer_country", T.StringType()), ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()), ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
]
DIM_SELLER_COLUMNS = [
    ("seller_key", T.IntegerType()), ("seller_id", T.LongType()),
    ("seller_first_name", T.StringType()), ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()), ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
]
DIM_PRODUCT_COLUMNS = [
    ("product_key", T.IntegerType()), ("product_id", T.LongType()),
    ("product_name", T.StringType()), ("product_category", T.StringType()),
    ("product_price", DEC12), ("product_brand", T.StringType()),
    ("product_material", T.StringType()), ("product_color", T.StringType()),
    ("product_size", T.StringType()), ("product_weight", DEC12),
    ("product_rating", DEC4), ("product_reviews", T.IntegerType()),
    ("pet_category", T.StringType()),
]
DIM_STORE_COLUMNS = [
    ("store_key", T.IntegerType()), ("store_name", T.StringType()),
    ("store_location", T.StringType()), ("store_city", T.StringType()),
    ("store_state", T.StringType()), ("store_country", T.StringType()),
    ("store_phone", T.StringType()), ("store_email", T.StringType()),
]
DIM_SUPPLIER_COLUMNS = [
    ("supplier_key", T.IntegerType()), ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()), ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()), ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()), ("supplier_country", T.StringType()),
]
DIM_DATE_COLUMNS = [
    ("date_key", T.IntegerType()), ("sale_date", T.DateType()), ("year", T.IntegerType()),
    ("month", T.IntegerType()), ("quarter", T.IntegerType()),
    ("day_of_month", T.IntegerType()), ("day_of_week", T.IntegerType()),
]
FACT_SALES_COLUMNS = [
    ("sale_id", T.IntegerType()), ("customer_key", T.IntegerType()),
    ("seller_key", T.IntegerType()), ("product_key", T.IntegerType()),
    ("store_key", T.IntegerType()), ("supplier_key", T.IntegerType()),
    ("date_key", T.IntegerType()), ("sale_quantity", T.IntegerType()),
    ("sale_total_price", DEC12), ("product_price", DEC12),
]
STAR_SALES_COLUMNS = [
    ("sale_id", T.IntegerType()), ("sale_quantity", T.IntegerType()),
    ("sale_total_price", DEC12), ("product_price", DEC12),
    ("customer_id", T.LongType()), ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()), ("customer_country", T.StringType()),
    ("product_id", T.LongType()), ("product_name", T.StringType()),
    ("product_category", T.StringType()), ("product_rating", DEC4),
    ("product_reviews", T.IntegerType()), ("store_name", T.StringType()),
    ("store_city", T.StringType()), ("store_country", T.StringType()),
    ("supplier_name", T.StringType()), ("supplier_country", T.StringType()),
    ("sale_date", T.DateType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("quarter", T.IntegerType()),
]

# ---- marts -------------------------------------------------------------------

MART_PRODUCT_SALES = [
    ("section", T.StringType()), ("product_name", T.StringType()),
    ("product_category", T.StringType()), ("total_quantity", T.LongType()),
    ("total_revenue", T.DoubleType()), ("avg_rating", T.DoubleType()),
    ("review_count", T.LongType()), ("rank", T.IntegerType()),
]
MART_CUSTOMER_SALES = [
    ("section", T.StringType()), ("customer_id", T.LongType()),
    ("customer_name", T.StringType()), ("customer_country", T.StringType()),
    ("customers_count", T.LongType()), ("total_spent", T.DoubleType()),
    ("avg_check", T.DoubleType()), ("rank", T.IntegerType()),
]
MART_TIME_SALES = [
    ("section", T.StringType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
    ("period_label", T.StringType()), ("total_revenue", T.DoubleType()),
    ("orders_count", T.LongType()), ("avg_order_size", T.DoubleType()),
    ("revenue_prev_period", T.DoubleType()), ("revenue_change_pct", T.DoubleType()),
]
MART_STORE_SALES = [
    ("section", T.StringType()), ("store_name", T.StringType()),
    ("store_city", T.StringType()), ("store_country", T.StringType()),
    ("total_revenue", T.DoubleType()), ("orders_count", T.LongType()),
    ("avg_check", T.DoubleType()), ("rank", T.IntegerType()),
]
MART_SUPPLIER_SALES = [
    ("section", T.StringType()), ("supplier_name", T.StringType()),
    ("supplier_country", T.StringType()), ("total_revenue", T.DoubleType()),
    ("avg_product_price", T.DoubleType()), ("products_sold", T.LongType()),
    ("rank", T.IntegerType()),
]
MART_PRODUCT_QUALITY = [
    ("section", T.StringType()), ("product_name", T.StringType()),
    ("product_rating", T.DoubleType()), ("total_quantity_sold", T.LongType()),
    ("review_count", T.LongType()), ("rating_sales_correlation", T.DoubleType()),
    ("rank", T.IntegerType()),
]

MART_LAYOUTS = {
    "mart_product_sales": MART_PRODUCT_SALES,
    "mart_customer_sales": MART_CUSTOMER_SALES,
    "mart_time_sales": MART_TIME_SALES,
    "mart_store_sales": MART_STORE_SALES,
    "mart_supplier_sales": MART_SUPPLIER_SALES,
    "mart_product_quality": MART_PRODUCT_QUALITY,
}

# What the rows of a mart are looked up by: stored rows lie in this order within a section.
MART_SORT_KEYS = {
    "mart_product_sales": ["product_name", "product_category"],
    "mart_customer_sales": ["customer_id", "customer_country"],
    "mart_time_sales": ["year", "month"],
    "mart_store_sales": ["store_name", "store_city"],
    "mart_supplier_sales": ["supplier_name", "supplier_country"],
    "mart_product_quality": ["product_name", "product_rating"],
}
