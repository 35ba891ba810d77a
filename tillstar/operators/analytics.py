"""Customer, product and period analytics over the sales relation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import person_name
from tillstar.operators.keys import dense_key
from tillstar.operators.reporting import double_sum
from tillstar.operators.star import WAREHOUSE_CTES
from tillstar.sources.staging import STAGING_CTES

STORE = ["store_name", "store_city", "store_country"]


def _with_global(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (an equi-join on a constant: one row,
    so broadcasting it is bounded)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


def customer_rfm(star: DataFrame) -> DataFrame:
    """Recency (days before the latest sale of all), frequency and monetary value."""
    per = star.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        double_sum("sale_total_price").alias("monetary"),
    )
    latest = per.agg(F.max("_last").alias("_latest"))
    return _with_global(per, latest).select(
        "customer_id", F.datediff("_latest", "_last").cast("int").alias("recency_days"),
        "frequency", "monetary")


def cohort_retention_monthly(star: DataFrame) -> DataFrame:
    """Active customers per (first-purchase month, months since), with cohort sizes."""
    active = star.select("customer_id", F.trunc("sale_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (F.floor(F.months_between("month", "cohort_month"))).cast("int")
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "active_customers", "cohort_size")
    )


def revenue_rollup(star: DataFrame) -> DataFrame:
    """Revenue over (category, store country, year) with subtotals and a grand total;
    level = number of rolled-up columns."""
    return star.rollup("product_category", "store_country", "year").agg(
        double_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
    ).select("product_category", "store_country", "year", "level", "total_revenue", "orders_count")


def rolling_3_month_store_revenue(star: DataFrame) -> DataFrame:
    """Per store and month sold: that month's revenue and the three calendar months to it.

    The window runs over one row per store and month (already aggregated), keyed by
    a month number so gaps count as zero and year ends are crossed.
    """
    monthly = star.groupBy(*STORE, "year", "month").agg(
        F.sum("sale_total_price").alias("_rev"))
    idx = F.col("year") * 12 + F.col("month") - 1
    w = Window.partitionBy(*STORE).orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        *STORE, "year", "month", F.col("_rev").cast("double").alias("revenue_month"),
        F.sum("_rev").over(w).cast("double").alias("revenue_3m"))


def product_copurchase_pairs(star: DataFrame, min_customers: int = 2,
                             chunk_size: int = 256) -> DataFrame:
    """Product pairs (a < b) bought by at least ``min_customers`` common customers.

    Pairs come from (customer, product) rows joined on the customer. A customer's
    products are split into chunks of about ``chunk_size`` (by hash), and pairs are
    produced per (customer, chunk, chunk) join key, so a customer with a huge basket
    is spread over many tasks instead of one. Pair counts are combined map-side.
    """
    bought = star.select("customer_id", "product_id").distinct()
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    chunks = F.greatest(F.ceil(F.col("_n") / chunk_size), F.lit(1)).cast("int")
    rows = bought.join(sizes, "customer_id").select(
        "customer_id", "product_id", chunks.alias("_chunks"),
        F.pmod(F.xxhash64("product_id"), chunks).cast("int").alias("_chunk"))
    # left rows go to every chunk at or after theirs, right rows to every chunk at or before
    left = rows.select(
        "customer_id", F.col("product_id").alias("pa"), F.col("_chunk").alias("ca"),
        F.explode(F.sequence(F.col("_chunk"), F.col("_chunks") - 1)).alias("cb"))
    right = rows.select(
        "customer_id", F.col("product_id").alias("pb"), F.col("_chunk").alias("cb"),
        F.explode(F.sequence(F.lit(0), F.col("_chunk"))).alias("ca"))
    pairs = left.join(right, ["customer_id", "ca", "cb"]).where(
        (F.col("ca") < F.col("cb")) | (F.col("pa") < F.col("pb")))
    return (
        pairs.select(F.least("pa", "pb").alias("product_a"), F.greatest("pa", "pb").alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_count"))
        .where(F.col("customers_count") >= min_customers)
    )


def pet_type_category_crosstab(staging: DataFrame) -> DataFrame:
    """Sale rows, units and revenue by customer pet type against product category."""
    return staging.groupBy("customer_pet_type", "product_category").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("long").alias("units"),
        double_sum("sale_total_price").alias("revenue"),
    )


def revenue_pareto_products(star: DataFrame) -> DataFrame:
    """Products by revenue (descending, ties by id) with cumulative revenue share.

    Rank and running revenue come from the range-partitioned ``dense_key`` pass, so
    no step orders all products in one task; the total is a one-row aggregate.
    """
    per = star.groupBy("product_id").agg(F.sum("sale_total_price").alias("_rev"))
    ranked = dense_key(per, [F.col("_rev").desc_nulls_last(), F.col("product_id").asc_nulls_first()],
                       "rank", running_sums={"_cum": "_rev"})
    total = per.agg(F.sum("_rev").alias("_total"))
    return _with_global(ranked, total).select(
        "product_id", F.col("_rev").cast("double").alias("revenue"), "rank",
        F.try_divide(F.col("_cum").cast("double"), F.col("_total").cast("double")).alias("cumulative_share"))


def year_over_year_monthly(star: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier (months present only)."""
    monthly = star.groupBy("year", "month").agg(double_sum("sale_total_price").alias("total_revenue"))
    last = monthly.select((F.col("year") + 1).alias("year"), "month",
                          F.col("total_revenue").alias("revenue_last_year"))
    prev = F.col("revenue_last_year")
    return monthly.join(last, ["year", "month"], "left").select(
        "year", "month", "total_revenue", "revenue_last_year",
        F.when(prev.isNotNull() & (prev != 0),
               (F.col("total_revenue") - prev) / prev * 100).alias("yoy_pct"))


def customer_lifetime_summary(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("orders"),
        double_sum("sale_total_price").alias("total_spent"),
        F.countDistinct("product_id").alias("distinct_products"),
    ).select("customer_id", "first_sale_date", "last_sale_date",
             F.datediff("last_sale_date", "first_sale_date").cast("int").alias("active_days"),
             "orders", "total_spent", "distinct_products")


def seller_revenue(fact: DataFrame, dim_seller: DataFrame) -> DataFrame:
    per = fact.groupBy("seller_key").agg(
        double_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").cast("long").alias("units"),
    )
    name: Column = person_name(F.col("seller_first_name"), F.col("seller_last_name"))
    return per.join(dim_seller, "seller_key").select(
        "seller_id", name.alias("seller_name"), "seller_country", "total_revenue",
        "orders_count", "units")


def supplier_category_mix(star: DataFrame) -> DataFrame:
    """Revenue of each product category at each supplier and its share of that
    supplier's revenue, to see which suppliers carry which lines.

    The share is taken over the aggregated (supplier, category) rows, so the window
    holds one row per category of a supplier however many sales the supplier has.
    """
    per = star.groupBy("supplier_name", "product_category").agg(
        double_sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    supplier_total = F.sum("revenue").over(Window.partitionBy("supplier_name"))
    return per.select(
        "supplier_name", "product_category", "revenue", "orders_count",
        F.try_divide(F.col("revenue"), supplier_total).alias("revenue_share"),
    )


def seller_store_revenue(fact: DataFrame, dim_seller: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue, orders and units of every seller at every store they sold in.

    The fact is aggregated on its two keys before the dimension attributes are
    joined on, so the joins see one row per (seller, store) pair.
    """
    per = fact.groupBy("seller_key", "store_key").agg(
        double_sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").cast("long").alias("units"),
    )
    name: Column = person_name(F.col("seller_first_name"), F.col("seller_last_name"))
    return per.join(dim_seller, "seller_key").join(dim_store, "store_key").select(
        "seller_id", name.alias("seller_name"), *STORE,
        "total_revenue", "orders_count", "units")


def repeat_purchase_gaps(star: DataFrame) -> DataFrame:
    """Per customer with two or more purchases: the number of purchases and the
    median and longest gap in days between consecutive purchases (purchases on the
    same day are 0 days apart).

    Purchases are first counted per (customer, day), so the ordered window runs
    over a customer's distinct purchase days, not over all their sales. Each day
    contributes its gap to the previous day once and a 0-day gap for every further
    purchase that day; the exact median is a percentile weighted by those counts,
    which Spark pre-aggregates map-side as (gap, count) pairs.
    """
    days = star.groupBy("customer_id", "sale_date").agg(F.count(F.lit(1)).alias("n"))
    prev = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    gaps = days.withColumn("prev_date", prev).select(
        "customer_id",
        F.inline(F.array(
            F.struct(F.datediff(F.col("sale_date"), F.col("prev_date")).alias("gap"),
                     F.lit(1).alias("freq")),
            F.struct(F.lit(0).alias("gap"), (F.col("n") - 1).cast("int").alias("freq")),
        )),
    ).where(F.col("gap").isNotNull() & (F.col("freq") > 0))
    return gaps.groupBy("customer_id").agg(
        (F.sum("freq") + 1).cast("long").alias("purchases"),
        F.percentile(F.col("gap"), F.lit(0.5), F.col("freq")).alias("median_gap_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


def product_price_drift(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product and month: the unit prices actually paid (total price / quantity)
    against the product's list price, to find discount and mark-up periods.

    The month comes from the yyyyMMdd date key, so the fact needs no join to the
    date dimension; it is aggregated on (product, month) before the product
    attributes are joined on. Lines with a zero quantity have no unit price but
    still count as sales.
    """
    unit = F.try_divide(F.col("sale_total_price").cast("double"), F.col("sale_quantity"))
    per = fact.select(
        "product_key", "sale_quantity", "sale_total_price", unit.alias("unit_price"),
        (F.col("date_key") / 10000).cast("int").alias("year"),
        (F.col("date_key") / 100 % 100).cast("int").alias("month"),
    ).groupBy("product_key", "year", "month").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("sale_quantity").cast("long").alias("units"),
        double_sum("sale_total_price").alias("revenue"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )
    avg_unit = F.try_divide(F.col("revenue"), F.col("units"))
    return per.join(dim_product, "product_key").select(
        "product_id", "product_name", "year", "month", "sales_count", "units",
        F.col("product_price").cast("double").alias("list_price"),
        avg_unit.alias("avg_unit_price"), "min_unit_price", "max_unit_price",
        F.try_divide(avg_unit, F.col("product_price").cast("double")).alias("price_to_list_ratio"),
    )


# ---- reference SQL (DuckDB dialect) over the warehouse -------------------------------

CUSTOMER_RFM_SQL = WAREHOUSE_CTES + """
SELECT customer_id,
       CAST(date_diff('day', max(sale_date), (SELECT max(sale_date) FROM star_sales)) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(sale_total_price) AS DOUBLE) AS monetary
FROM star_sales GROUP BY customer_id
"""

COHORT_RETENTION_MONTHLY_SQL = WAREHOUSE_CTES + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM star_sales),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since
"""

REVENUE_ROLLUP_CATEGORY_COUNTRY_YEAR_SQL = WAREHOUSE_CTES + """
SELECT product_category, store_country, year,
       CAST(bit_count(grouping(product_category, store_country, year)) AS INTEGER) AS level,
       CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS orders_count
FROM star_sales GROUP BY ROLLUP (product_category, store_country, year)
"""

ROLLING_3_MONTH_STORE_REVENUE_SQL = WAREHOUSE_CTES + """
, monthly AS (
  SELECT store_name, store_city, store_country, year, month, sum(sale_total_price) AS rev
  FROM star_sales GROUP BY store_name, store_city, store_country, year, month
)
SELECT a.store_name, a.store_city, a.store_country, a.year, a.month,
       CAST(a.rev AS DOUBLE) AS revenue_month, CAST(sum(b.rev) AS DOUBLE) AS revenue_3m
FROM monthly a JOIN monthly b
  ON a.store_name = b.store_name AND a.store_city = b.store_city AND a.store_country = b.store_country
 AND (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 0 AND 2
GROUP BY a.store_name, a.store_city, a.store_country, a.year, a.month, a.rev
"""

PRODUCT_COPURCHASE_PAIRS_SQL = WAREHOUSE_CTES + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM star_sales)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_count
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
"""

PET_TYPE_CATEGORY_CROSSTAB_SQL = STAGING_CTES + """
SELECT customer_pet_type, product_category, count(*) AS sale_rows,
       CAST(coalesce(sum(sale_quantity), 0) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DOUBLE) AS revenue
FROM staging GROUP BY customer_pet_type, product_category
"""

REVENUE_PARETO_PRODUCTS_SQL = WAREHOUSE_CTES + """
, per AS (SELECT product_id, sum(sale_total_price) AS rev FROM star_sales GROUP BY product_id)
SELECT product_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS rank,
       CAST(sum(rev) OVER (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST((SELECT sum(rev) FROM per) AS DOUBLE) AS cumulative_share
FROM per
"""

YEAR_OVER_YEAR_MONTHLY_SQL = WAREHOUSE_CTES + """
, monthly AS (SELECT year, month, CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue
              FROM star_sales GROUP BY year, month)
SELECT m.year, m.month, m.total_revenue, p.total_revenue AS revenue_last_year,
       CASE WHEN p.total_revenue IS NOT NULL AND p.total_revenue <> 0
            THEN (m.total_revenue - p.total_revenue) / p.total_revenue * 100 END AS yoy_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT customer_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       CAST(date_diff('day', min(sale_date), max(sale_date)) AS INTEGER) AS active_days,
       count(*) AS orders, CAST(sum(sale_total_price) AS DOUBLE) AS total_spent,
       count(DISTINCT product_id) AS distinct_products
FROM star_sales GROUP BY customer_id
"""

SELLER_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT s.seller_id, concat_ws(' ', s.seller_first_name, s.seller_last_name) AS seller_name,
       s.seller_country, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_seller s USING (seller_key)
GROUP BY s.seller_id, s.seller_first_name, s.seller_last_name, s.seller_country
"""

SUPPLIER_CATEGORY_MIX_SQL = WAREHOUSE_CTES + """
, per AS (
  SELECT supplier_name, product_category, CAST(sum(sale_total_price) AS DOUBLE) AS revenue,
         count(*) AS orders_count
  FROM star_sales GROUP BY supplier_name, product_category
)
SELECT supplier_name, product_category, revenue, orders_count,
       CASE WHEN sum(revenue) OVER (PARTITION BY supplier_name) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY supplier_name) END AS revenue_share
FROM per
"""

SELLER_STORE_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT s.seller_id, concat_ws(' ', s.seller_first_name, s.seller_last_name) AS seller_name,
       st.store_name, st.store_city, st.store_country,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       count(*) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_seller s USING (seller_key) JOIN dim_store st USING (store_key)
GROUP BY f.seller_key, f.store_key, s.seller_id, s.seller_first_name, s.seller_last_name,
         st.store_name, st.store_city, st.store_country
"""

# Every sale against the customer's previous sale in date order: the plain
# statement of the gaps, without the per-day pre-aggregation.
REPEAT_PURCHASE_GAPS_SQL = WAREHOUSE_CTES + """
, gaps AS (
  SELECT customer_id,
         date_diff('day', lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id),
                   sale_date) AS gap
  FROM star_sales
)
SELECT customer_id, CAST(count(*) + 1 AS BIGINT) AS purchases,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS INTEGER) AS longest_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id
"""

PRODUCT_PRICE_DRIFT_SQL = WAREHOUSE_CTES + """
, per AS (
  SELECT f.product_key, d.year, d.month, count(*) AS sales_count,
         CAST(sum(f.sale_quantity) AS BIGINT) AS units,
         CAST(sum(f.sale_total_price) AS DOUBLE) AS revenue,
         min(CASE WHEN f.sale_quantity = 0 THEN NULL
                  ELSE CAST(f.sale_total_price AS DOUBLE) / f.sale_quantity END) AS min_unit_price,
         max(CASE WHEN f.sale_quantity = 0 THEN NULL
                  ELSE CAST(f.sale_total_price AS DOUBLE) / f.sale_quantity END) AS max_unit_price
  FROM fact_sales f JOIN dim_date d USING (date_key)
  GROUP BY f.product_key, d.year, d.month
),
priced AS (
  SELECT p.product_id, p.product_name, per.year, per.month, per.sales_count, per.units,
         CAST(p.product_price AS DOUBLE) AS list_price,
         CASE WHEN per.units = 0 THEN NULL ELSE per.revenue / per.units END AS avg_unit_price,
         per.min_unit_price, per.max_unit_price
  FROM per JOIN dim_product p USING (product_key)
)
SELECT *, CASE WHEN list_price = 0 THEN NULL ELSE avg_unit_price / list_price END AS price_to_list_ratio
FROM priced
"""
