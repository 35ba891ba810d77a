"""Steps that must not move whole tables, or gather most rows in one task."""

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import staging_frame
from tillstar import catalog
from tillstar.operators.recommend import first_products, ranked_products
from tillstar.operators.recovery import rejected_sales
from tillstar.operators.star import build_dim_date
from tillstar.plans.build import StarBuild
from tillstar.schemas import STAGING_NAMES
from tillstar.sources.landing import detect_copied_files
from tillstar.sources.staging import staged_lines


def _lines(spark, rows: list[tuple[str, int | None]]):
    """Made-up lines of (source_file, id)."""
    frame = staging_frame(spark, [{"id": i, "product_name": name} for name, i in rows])
    return frame.withColumn("source_file", F.col("product_name"))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_lines_are_shuffled_whole(spark):
    rows = [("MOCK_DATA.csv", i) for i in (1, 2, 2, 3, None, None)] + [("MOCK_DATA (1).csv", 2)]
    files = spark.createDataFrame([("MOCK_DATA (1).csv", 0), ("MOCK_DATA.csv", 1)], "file_name string, file_index int")
    staged = staged_lines(_lines(spark, rows), files)
    assert "LeftAnti" in _plan(staged) and "LeftSemi" in _plan(staged)
    found = sorted((r["source_file"], r["line_id"] or 0, r["id"]) for r in staged.collect())
    assert found == [("MOCK_DATA (1).csv", 2, 2), ("MOCK_DATA.csv", 0, None), ("MOCK_DATA.csv", 1, 1001),
                     ("MOCK_DATA.csv", 2, 1002), ("MOCK_DATA.csv", 3, 1003)]


def test_only_lines_of_paired_files_are_compared(spark):
    lines = _lines(spark, [(name, i) for name, n in (("MOCK_DATA.csv", 3), ("mock_data1.csv", 3), ("mock_data2.csv", 2))
                           for i in range(n)]).withColumn("product_name", F.lit("N"))
    names = ["MOCK_DATA.csv", "mock_data1.csv", "mock_data2.csv"]
    landing = spark.createDataFrame([(n, dt.datetime(2021, 1, 1)) for n in names], "file_name string, modified_at timestamp")
    copies = detect_copied_files(landing, lines, STAGING_NAMES)
    assert "explode" in _plan(copies)
    assert [tuple(r) for r in copies.collect()] == [("mock_data1.csv", "MOCK_DATA.csv")]


def test_sales_are_not_shuffled_for_small_dimensions(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if Spark took every dimension for a large one
    try:
        staging = staging_frame(spark, [{"sale_customer_id": c} for c in (1, 2, 2)])
        fact = StarBuild(staging=staging).fact
        plan = fact._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("BroadcastHashJoin") == 5 and "SortMergeJoin" not in plan
        assert sorted(r["customer_key"] for r in fact.collect()) == [1, 2, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_checks_of_the_fact_read_it_as_stored(spark, sf0001):
    assert all("/fact_sales/" in f for f in catalog.fact_sales(spark, sf0001).inputFiles())


def test_segments_are_fitted_on_stored_features(spark, sf0001):
    assert "Join" not in _plan(catalog.customer_segments(spark, sf0001))


def test_only_products_in_reach_are_candidates(spark):
    bought = spark.createDataFrame([(c, p, "x") for p in range(50) for c in range(p, 50, 49)],
                                   "customer_id long, product_id long, product_category string")
    products = ranked_products(bought)
    customers = spark.createDataFrame([(1, 2), (2, 3)], "customer_id long, all_times long")
    # 5 places of the one category, and 5 of all products
    assert first_products(products, customers, 2).count() == 10 < products.count()


def test_sales_that_lack_no_key_are_spread(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rejected = rejected_sales(staging_frame(spark, [{"sale_date": "none"}] * 800))
        sizes = [r["count"] for r in rejected.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 800 and max(sizes) < 400


def test_dates_are_read_without_taking_each_part_out(spark):
    staging = staging_frame(spark, [{"sale_date": t} for t in ("3/4/2021", "2021-03-04", "2021-3", "2/30/2021", "3/4/21", None)])
    dates = build_dim_date(staging)
    assert "regexp_extract" not in _plan(dates)  # a search of the text for each part
    assert sorted(r["date_key"] for r in dates.collect()) == [20210301, 20210304]
