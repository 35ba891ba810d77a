"""Results that must hold on a second read, after a restart, or when nothing is there."""

import os

from pyspark.sql import functions as F

from tests.frames import staging_frame
from tillstar.functions.dates import parse_sale_date
from tillstar.operators.identity import customer_identity_clusters
from tillstar.operators.keys import dense_key
from tillstar.plans.publish import publish_marts, read_published
from tillstar.schemas import MART_LAYOUTS, struct_of


def test_dense_keys_stay_after_release(spark):
    cached = []
    keyed = dense_key(spark.range(300_000).select((F.xxhash64("id")).alias("v")), ["v"], "key", cached=cached)
    first = keyed.agg(F.sum(F.xxhash64("v", "key") % 1000)).first()
    for frame in cached:
        frame.unpersist()
    spark.catalog.clearCache()
    assert tuple(keyed.agg(F.countDistinct("key"), F.min("key"), F.max("key")).first()) == (300_000, 1, 300_000)
    assert keyed.agg(F.sum(F.xxhash64("v", "key") % 1000)).first() == first


def test_long_identity_chain_is_one_cluster(spark):
    # made-up emails: each id shares one with the next
    rows = [{"sale_customer_id": i, "customer_email": f"{k}@x.example"} for i in range(1, 301) for k in (i, i + 1)]
    clusters = customer_identity_clusters(staging_frame(spark, rows))
    assert {tuple(r) for r in clusters.select("cluster_id", "cluster_size").collect()} == {(1, 300)}


def test_date_with_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("5/9/2021\n",), ("2021-05-09\n",)], "d string").select(parse_sale_date(F.col("d")))
    assert [r[0] for r in rows.collect()] == [None, None]


def test_empty_mart_reads_back_as_empty(spark, tmp_path):
    name = "mart_product_sales"
    empty = spark.createDataFrame([], struct_of(MART_LAYOUTS[name]))
    publish_marts(spark, {name: empty}, str(tmp_path), {name: ["top10_products"]})
    back = read_published(spark, str(tmp_path), name)
    assert back.columns == empty.columns and back.count() == 0
