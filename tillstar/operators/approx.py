"""Bounded-memory estimates and sampling over the sales relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_customers_by_country(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (fixed sketch per group)."""
    return star.groupBy("customer_country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_order_value_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of sale value per category (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("sale_total_price").cast("double"),
                            [0.5, 0.9, 0.99], accuracy)
    return (
        star.where(F.col("sale_total_price").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("product_category", "n", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitter_products(star: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sale rows, with their counts.

    Counts are exact (a partial-aggregated count per product); exact counts are
    within any estimate tolerance, and the threshold is applied against the total
    row count, a one-row aggregate.
    """
    counts = star.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c").alias("_n"))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
        .where(F.col("_c") >= F.col("_n") * share)
        .select("product_id", F.col("_c").cast("double").alias("est_sales"))
    )


def stratified_sample(star: DataFrame, per_stratum: int = 100, seed: int = 17,
                      stratum: str = "customer_country") -> DataFrame:
    """Up to ``per_stratum`` rows per stratum, each subset of that size equally likely.

    Every row gets a pseudo-random priority from a seeded hash of its contents and
    the lowest priorities per stratum are kept. The per-group limit is applied
    inside each task before the shuffle, so a huge stratum sends only
    ``per_stratum`` rows per task.
    """
    prio = F.xxhash64(F.lit(seed), *[F.col(c) for c in star.columns])
    w = Window.partitionBy(stratum).orderBy(prio)
    return (
        star.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= per_stratum)
        .select("sale_id", "customer_country", "sale_total_price")
    )
