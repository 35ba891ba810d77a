"""Key and constraint checks as Spark jobs (parquet enforces none of them), and
row-level data-quality reports on staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_sale_date
from tillstar.functions.text import key_text
from tillstar.operators.star import ENTITIES, STORE_KEY, WAREHOUSE_CTES
from tillstar.schemas import DIM_DATE_COLUMNS, FACT_SALES_COLUMNS
from tillstar.sources.staging import STAGING_CTES

# table -> list of unique keys (each a list of columns)
UNIQUE_KEYS = {
    "staging": [["id"]],
    "dim_customer": [["customer_key"], ["customer_id"]],
    "dim_seller": [["seller_key"], ["seller_id"]],
    "dim_product": [["product_key"], ["product_id"]],
    "dim_store": [["store_key"], STORE_KEY],
    "dim_supplier": [["supplier_key"], ["supplier_name"]],
    "dim_date": [["date_key"], ["sale_date"]],
    "fact_sales": [["sale_id"]],
}

# fact column -> (dimension table, its key column)
FOREIGN_KEYS = {
    "customer_key": "dim_customer",
    "seller_key": "dim_seller",
    "product_key": "dim_product",
    "store_key": "dim_store",
    "supplier_key": "dim_supplier",
    "date_key": "dim_date",
}

NOT_NULL = {
    "dim_customer": ["customer_key", "customer_id"],
    "dim_seller": ["seller_key", "seller_id"],
    "dim_product": ["product_key", "product_id"],
    "dim_store": ["store_key", "store_name"],
    "dim_supplier": ["supplier_key", "supplier_name"],
    "dim_date": None,   # every column
    "fact_sales": None,  # every column
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, key columns, key value) occurring more than once."""
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            parts.append(
                tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                        key_text(*[F.col(c) for c in key]).alias("key_value"), "occurrences")
            )
    return _union(parts)


def orphan_counts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Six rows: fact rows per foreign key whose value has no dimension row (NULL counts)."""
    parts = []
    for column, table in FOREIGN_KEYS.items():
        keys = dims[table].select(F.col(column))
        parts.append(
            fact.select(column).join(keys, column, "left_anti")
            .agg(F.count(F.lit(1)).alias("orphans"))
            .select(F.lit(column).alias("fk_column"), "orphans")
        )
    return _union(parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per NOT NULL column: one aggregate pass per table, unpivoted to rows."""
    parts = []
    for table, cols in NOT_NULL.items():
        df = tables[table]
        cols = cols or df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.withColumn("table_name", F.lit(table))
            .unpivot(["table_name"], cols, "column_name", "null_count")
        )
    return _union(parts)


def failed_rules() -> Column:
    """Names of the rules that keep a staging row out of the fact; empty if it can enter."""
    rules = [
        (F.col("sale_customer_id").isNull(), "no_customer_id"),
        (F.col("sale_seller_id").isNull(), "no_seller_id"),
        (F.col("sale_product_id").isNull(), "no_product_id"),
        (F.col("store_name").isNull() | F.col("store_city").isNull()
         | F.col("store_country").isNull(), "no_store_key"),
        (F.col("supplier_name").isNull(), "no_supplier_name"),
        (parse_sale_date(F.col("sale_date")).isNull(), "bad_sale_date"),
        (F.col("sale_quantity").isNull() | F.col("sale_total_price").isNull()
         | F.col("product_price").isNull(), "no_measure"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in rules]),
                    lambda r: r.isNotNull())


def quarantine_reasons(staging: DataFrame) -> DataFrame:
    """One row per (staging row, failed rule) for rows that cannot enter the fact."""
    return staging.select("id", F.explode(failed_rules()).alias("reason"))


def attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Natural keys whose staging rows carry more than one distinct attribute tuple."""
    parts = []
    for entity, (keys, sources, attrs, _) in ENTITIES.items():
        rows = staging.where(F.col(sources[0]).isNotNull())
        parts.append(
            rows.groupBy(*[F.col(s) for s in sources]).agg(
                F.count_distinct(F.struct(*[F.col(a) for a in attrs])).alias("variants"),
                F.count(F.lit(1)).alias("sale_rows"),
            ).where(F.col("variants") > 1).select(
                F.lit(entity).alias("entity"),
                key_text(*[F.col(s) for s in sources]).alias("key_value"),
                "variants", "sale_rows",
            )
        )
    return _union(parts)


def price_anomalies(staging: DataFrame) -> DataFrame:
    """Rows whose total differs from unit price times quantity (exact decimals)."""
    expected = F.col("product_price") * F.col("sale_quantity")
    return (
        staging.where(F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull()
                      & F.col("sale_total_price").isNotNull() & (F.col("sale_total_price") != expected))
        .select("id", expected.alias("expected_total"), "sale_total_price",
                (F.col("sale_total_price") - expected).alias("difference"))
    )


# ---- reference SQL (DuckDB dialect) ------------------------------------------------

def _sql_key_text(cols: list[str]) -> str:
    return "concat_ws('|', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in cols) + ")"


INTEGRITY_UNIQUE_SQL = WAREHOUSE_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
    f"{_sql_key_text(key)} AS key_value, count(*) AS occurrences "
    f"FROM {table} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for table, keys in UNIQUE_KEYS.items() for key in keys
)

INTEGRITY_FK_SQL = WAREHOUSE_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS fk_column, count(*) AS orphans FROM fact_sales f "
    f"WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{col} = f.{col})"
    for col, table in FOREIGN_KEYS.items()
)

_NOT_NULL_SQL_COLUMNS = {
    **{t: c for t, c in NOT_NULL.items() if c},
    "dim_date": [n for n, _ in DIM_DATE_COLUMNS],
    "fact_sales": [n for n, _ in FACT_SALES_COLUMNS],
}

INTEGRITY_NOT_NULL_SQL = WAREHOUSE_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count FROM {table}"
    for table, cols in _NOT_NULL_SQL_COLUMNS.items() for c in cols
)

QUARANTINE_INVALID_ROWS_SQL = STAGING_CTES + """
SELECT id, reason FROM (
  SELECT id, unnest([
    CASE WHEN sale_customer_id IS NULL THEN 'no_customer_id' END,
    CASE WHEN sale_seller_id IS NULL THEN 'no_seller_id' END,
    CASE WHEN sale_product_id IS NULL THEN 'no_product_id' END,
    CASE WHEN store_name IS NULL OR store_city IS NULL OR store_country IS NULL THEN 'no_store_key' END,
    CASE WHEN supplier_name IS NULL THEN 'no_supplier_name' END,
    CASE WHEN sale_date_parsed IS NULL THEN 'bad_sale_date' END,
    CASE WHEN sale_quantity IS NULL OR sale_total_price IS NULL OR product_price IS NULL
         THEN 'no_measure' END
  ]) AS reason FROM staged
) WHERE reason IS NOT NULL
"""

ATTRIBUTE_CONFLICTS_BY_KEY_SQL = STAGING_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, {_sql_key_text(sources)} AS key_value, "
    f"count(DISTINCT row({', '.join(attrs)})) AS variants, count(*) AS sale_rows "
    f"FROM staging WHERE {sources[0]} IS NOT NULL GROUP BY {', '.join(sources)} "
    f"HAVING count(DISTINCT row({', '.join(attrs)})) > 1"
    for entity, (keys, sources, attrs, _) in ENTITIES.items()
)

PRICE_ANOMALY_ROWS_SQL = STAGING_CTES + """
SELECT id, CAST(product_price * sale_quantity AS DECIMAL(23, 2)) AS expected_total, sale_total_price,
       CAST(sale_total_price - product_price * sale_quantity AS DECIMAL(24, 2)) AS difference
FROM staging
WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
  AND sale_total_price <> product_price * sale_quantity
"""
