import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.frames import staging_frame
from tillstar.functions.dates import parse_sale_date
from tillstar.operators.keys import dense_key, survivor
from tillstar.operators.star import build_dim_date, build_dimension, keyed_sales, fact_from_keyed
from tillstar.sources.landing import NoSalesFilesError, collect_source_files
from tillstar.sources.staging import ingest_sales


def test_sale_date_spellings(spark):
    good = ["5/9/2021", "05/09/2021", "2021-05-09", "5/9/2021 10:00", " 5/9/2021",
            "2021-05-09T10:00:00", "2021-5-9"]
    bad = ["5/9/21", "13/45/2021", "2/30/2021", "20210509", "junk", "", None, "n/a", "TBD"]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    got = [r[0] for r in df.select(parse_sale_date(F.col("s"))).collect()]
    assert got[: len(good)] == [dt.date(2021, 5, 9)] * len(good)
    assert got[len(good):] == [None] * len(bad)
    partial = spark.createDataFrame([("2021",), ("2021-05",)], "s string")
    assert [r[0] for r in partial.select(parse_sale_date(F.col("s"))).collect()] == [
        dt.date(2021, 1, 1), dt.date(2021, 5, 1)]


def test_dim_date_attributes(spark):
    st = staging_frame(spark, [{"sale_date": "5/9/2021"}, {"sale_date": "2021-05-09"},
                               {"sale_date": "junk"}])
    rows = build_dim_date(st).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_key, r.year, r.month, r.quarter, r.day_of_month, r.day_of_week) == (
        20210509, 2021, 5, 2, 9, 1)


def test_survivor_lowest_id_then_attributes_nulls_first(spark):
    rows = [
        {"id": 7, "sale_customer_id": 5, "customer_first_name": "Zed"},
        {"id": 3, "sale_customer_id": 5, "customer_first_name": "Bea"},
        {"id": 3, "sale_customer_id": 5, "customer_first_name": None},
        {"id": 9, "sale_customer_id": 5, "customer_first_name": "Al"},
    ]
    random.Random(1).shuffle(rows)
    st = staging_frame(spark, rows).repartition(3)
    dim = build_dimension(st, "customer").collect()
    assert len(dim) == 1 and dim[0].customer_first_name is None and dim[0].customer_key == 1


def test_dense_key_matches_row_number(spark):
    rnd = random.Random(7)
    data = list({(rnd.choice([None, "a", "b", "c", "é", "Z"]), rnd.randint(-50, 50))
                 for _ in range(400)})
    df = spark.createDataFrame(data, "s string, n int")
    expected = {(r.s, r.n): r.k for r in df.withColumn(
        "k", F.row_number().over(Window.orderBy(F.col("s").asc_nulls_first(), "n"))).collect()}
    for parts in (1, 16):
        got = {(r.s, r.n): r.k for r in dense_key(df, ["s", "n"], "k", num_partitions=parts).collect()}
        assert got == expected


def test_dense_key_running_sum(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id int, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = dense_key(df, order, "k", num_partitions=5, running_sums={"cum": "v"})
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(*order))).withColumn(
        "cum", F.sum("v").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(map(tuple, got.select("id", "k", "cum").collect())) == sorted(
        map(tuple, ref.select("id", "k", "cum").collect()))


def test_store_same_name_city_two_countries(spark):
    st = staging_frame(spark, [
        {"id": 1, "store_name": "Paws", "store_city": "Springfield", "store_country": "US"},
        {"id": 2, "store_name": "Paws", "store_city": "Springfield", "store_country": "CA"},
        {"id": 3, "store_name": "Paws", "store_city": None, "store_country": "CA"},
    ])
    dim = build_dimension(st, "store")
    keys = {(r.store_country, r.store_city): r.store_key for r in dim.collect()}
    assert keys == {("CA", None): 1, ("CA", "Springfield"): 2, ("US", "Springfield"): 3}
    dims = {e: build_dimension(st, e) for e in ("customer", "seller", "product", "store", "supplier")}
    fact = fact_from_keyed(keyed_sales(st, dims))
    # the NULL-city sale cannot enter the fact; the others point at their own country
    assert {(r.sale_id, r.store_key) for r in fact.collect()} == {(1, 3), (2, 2)}


def test_null_keys_add_no_dimension_rows(spark):
    st = staging_frame(spark, [{"id": 1, "sale_customer_id": None, "supplier_name": None},
                               {"id": 2, "sale_customer_id": 4}])
    assert [r.customer_id for r in build_dimension(st, "customer").collect()] == [4]
    assert [r.supplier_name for r in build_dimension(st, "supplier").collect()] == ["P"]
    dims = {e: build_dimension(st, e) for e in ("customer", "seller", "product", "store", "supplier")}
    assert [r.sale_id for r in fact_from_keyed(keyed_sales(st, dims)).collect()] == [2]


def _landing(spark, names):
    return spark.createDataFrame(
        [(n, 10, dt.datetime(2020, 1, 1), None) for n in names],
        "file_name string, size_bytes long, modified_at timestamp, declared_rows int")


def test_collect_source_files_order_and_gate(spark):
    names = ["mock_data2.csv", "MOCK_DATA.csv", "MOCK_DATA (10).csv", "MOCK_DATA (2).csv",
             "MOCK_DATA (3).csv.part", "Mock_Data_x.csv", "README.txt", "MOCK_DATA (1).CSV"]
    got = [tuple(r) for r in collect_source_files(_landing(spark, names)).orderBy("file_index").collect()]
    assert got == [("MOCK_DATA (10).csv", 0), ("MOCK_DATA (2).csv", 1), ("MOCK_DATA.csv", 2),
                   ("mock_data2.csv", 3)]
    with pytest.raises(NoSalesFilesError):
        collect_source_files(_landing(spark, ["README.txt"]))


def test_ingest_renumbers_dedups_and_nulls_tokens(spark):
    from tillstar.schemas import STAGING_COLUMNS, struct_of
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("source_file", T.StringType())] + struct_of(STAGING_COLUMNS).fields)
    def line(f, i, name):
        vals = {"source_file": f, "id": i, "customer_first_name": name, "customer_postal_code": "00123"}
        return tuple(vals.get(fld.name) for fld in schema.fields)
    records = spark.createDataFrame([
        line("MOCK_DATA.csv", 1, "NA"), line("MOCK_DATA.csv", 1, "NA"),
        line("MOCK_DATA.csv", 2, " NA"), line("mock_data1.csv", 1, "null"),
        line("MOCK_DATA (1).csv", 1, "Ann"), line("other.csv", 1, "x"),
    ], schema)
    landing = _landing(spark, ["MOCK_DATA.csv", "mock_data1.csv", "MOCK_DATA (1).csv", "other.csv"])
    st = ingest_sales(records, collect_source_files(landing))
    got = sorted((r.id, r.customer_first_name, r.customer_postal_code) for r in st.collect())
    assert got == [(1, "Ann", "00123"), (1001, None, "00123"), (1002, " NA", "00123"),
                   (2001, None, "00123")]
