"""Jobs that write: publication by runs, refresh, integrity gate, export."""

import datetime as dt
import json
import tempfile

import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import catalog
from tillstar.operators.marts import MARTS
from tillstar.plans import publish, refresh
from tillstar.schemas import MART_LAYOUTS, MART_SORT_KEYS, STAGING_COLUMNS, struct_of


def test_publish_replaces_sections_and_keeps_column_order(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillstar-test-publish-")
    star = catalog.star_sales(spark, sf0001)
    full = MARTS["mart_product_sales"](star)
    _, sections, totals = publish.publish_marts(
        spark, {"mart_product_sales": full}, root, {"mart_product_sales": refresh.MART_SECTIONS["mart_product_sales"]})
    assert totals["mart_product_sales"] == full.count()
    assert {r.section for r in sections.collect()} == {"top10_products", "category_revenue", "product_ratings"}
    fewer = full.where("section = 'category_revenue'")
    publish.publish_marts(spark, {"mart_product_sales": fewer}, root,
                          {"mart_product_sales": refresh.MART_SECTIONS["mart_product_sales"]})
    back = publish.read_published(spark, root, "mart_product_sales")
    assert [(f.name, f.dataType) for f in back.schema.fields] == MART_LAYOUTS["mart_product_sales"]
    assert {r.section for r in back.select("section").distinct().collect()} == {"category_revenue"}
    assert back.count() == fewer.count()


def test_unfinished_run_is_never_read(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillstar-test-resume-")
    records = spark.read.parquet(f"{sf0001}/sale_records.parquet")
    landing = spark.read.parquet(f"{sf0001}/landing_files.parquet")
    refresh.refresh(spark, records, landing, root, until="warehouse")
    assert publish.current_run(spark, root) is None
    first = {r.table_name: r.row_count for r in refresh.resume(spark, records, landing, root).collect()}
    run1 = publish.current_run(spark, root)
    second = {r.table_name: r.row_count for r in refresh.refresh(spark, records, landing, root).collect()}
    run2 = publish.current_run(spark, root)
    assert first == second and run2 > run1
    for name in ["staging", *refresh.WAREHOUSE_TABLES, *MART_LAYOUTS]:
        a = spark.read.parquet(publish.table_path(root, run1, name))
        b = spark.read.parquet(publish.table_path(root, run2, name))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    assert set(first) == {"staging", *refresh.WAREHOUSE_TABLES, *MART_LAYOUTS}


def test_long_file_fails_integrity_and_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="tillstar-test-integrity-")
    schema = T.StructType([T.StructField("source_file", T.StringType())] + struct_of(STAGING_COLUMNS).fields)
    base = {"sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, "store_name": "S",
            "store_city": "C", "store_country": "K", "supplier_name": "P", "sale_date": "1/2/2020",
            "sale_quantity": 1}
    def line(f, i):
        vals = {**base, "source_file": f, "id": i}
        return tuple(vals.get(fld.name) for fld in schema.fields)
    rows = [line("MOCK_DATA (1).csv", i) for i in range(1, 1002)] + [line("MOCK_DATA.csv", 1)]
    records = spark.createDataFrame(rows, schema)
    landing = spark.createDataFrame(
        [(n, 1, dt.datetime(2020, 1, 1), None) for n in ("MOCK_DATA (1).csv", "MOCK_DATA.csv")],
        "file_name string, size_bytes long, modified_at timestamp, declared_rows int")
    with pytest.raises(refresh.IntegrityError, match="integrity_unique"):
        refresh.refresh(spark, records, landing, root)
    assert publish.current_run(spark, root) is None


def test_empty_staging_fails(spark):
    root = tempfile.mkdtemp(prefix="tillstar-test-empty-")
    schema = T.StructType([T.StructField("source_file", T.StringType())] + struct_of(STAGING_COLUMNS).fields)
    records = spark.createDataFrame([], schema)
    landing = spark.createDataFrame([("MOCK_DATA.csv", 0, dt.datetime(2020, 1, 1), 0)],
                                    "file_name string, size_bytes long, modified_at timestamp, declared_rows int")
    with pytest.raises(refresh.EmptyStagingError):
        refresh.refresh(spark, records, landing, root)


def test_export_json_round_trip(spark, sf0001):
    out = catalog.export_marts_json(spark, sf0001)
    star = catalog.star_sales(spark, sf0001)
    mart = MARTS["mart_store_sales"](star)
    lines = [json.loads(r.json) for r in out.where("mart = 'mart_store_sales'").collect()]
    expected = [{k: v for k, v in r.asDict().items() if v is not None} for r in mart.collect()]
    def key(d):
        return json.dumps(d, sort_keys=True)
    assert sorted(map(key, lines)) == sorted(map(key, expected))
    assert out.groupBy("mart").count().count() == 6


def test_marts_rebuilt_from_the_warehouse_lie_in_key_order(spark, sf0001, tmp_path):
    root = str(tmp_path)
    star = catalog.star_sales(spark, sf0001)
    refresh.build_star_schema(spark, catalog.ingest_sales_files(spark, sf0001), root)
    report = {r.mart: (r.sales_read, r.rows_loaded) for r in refresh.rebuild_marts(spark, root, root).collect()}
    for mart, build in MARTS.items():
        rows = publish.read_published(spark, root, mart)
        assert report[mart] == (star.count(), rows.count())
        assert rows.exceptAll(build(star)).isEmpty()
        stored = publish.published_tables(spark, root)[mart]["stored_in"]
        for path in (tmp_path / "runs" / stored / mart).rglob("*.parquet"):
            part = pq.ParquetFile(path).read(MART_SORT_KEYS[mart]).to_pylist()
            types = dict(MART_LAYOUTS[mart])
            keys = [tuple(v if v is not None else "" if isinstance(types[k], T.StringType) else 0 for k, v in row.items())
                    for row in part]
            assert keys == sorted(keys), path
    assert {"fact_sales", "dim_date"} < set(publish.published_tables(spark, root))  # still published


def test_empty_star_stops_before_any_mart_is_replaced(spark, sf0001, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    staging = catalog.ingest_sales_files(spark, sf0001)
    refresh.build_star_schema(spark, staging, good)
    refresh.rebuild_marts(spark, good, good)
    before = publish.current_run(spark, good)
    refresh.build_star_schema(spark, staging.withColumn("sale_date", F.lit("never")), bad)
    with pytest.raises(refresh.EmptyStarError):
        refresh.rebuild_marts(spark, bad, good)
    assert publish.current_run(spark, good) == before
    assert publish.read_published(spark, good, "mart_time_sales").count() > 0
