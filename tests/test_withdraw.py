"""Withdrawn files against a build that never saw them."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.test_totals import delivery, random_line
from tillstar.plans import publish
from tillstar.plans.refresh import EmptyStagingError, refresh
from tillstar.plans.withdraw import TABLES, withdraw_files
from tillstar.schemas import STAGING_NAMES


def tables(spark, root):
    return {n: [tuple(r) for r in df.collect()] for n, df in zip(TABLES, publish.read_published(spark, root, *TABLES))}


def test_tables_without_files_equal_a_build_of_the_rest(spark, tmp_path):
    rng = random.Random(4)
    # the last file goes, so that the others keep their ids; ids beyond 1,000 meet those of the next file
    files = {n: [random_line(rng, i) for i in (1, 2, 3, 1001, 1002)] for n in ("MOCK_DATA (1).csv", "MOCK_DATA (2).csv", "mock_data3.csv")}
    files["mock_data3.csv"] += [random_line(rng, 7) | {"sale_customer_id": -5, "store_city": None, "sale_date": "2/2/2002"},
                                random_line(rng, 8) | {"sale_customer_id": -6, "sale_date": "3/2/2002"}]
    files["mock_data4.csv"] = files["MOCK_DATA (1).csv"]
    all_root, rest_root = str(tmp_path / "all"), str(tmp_path / "rest")
    refresh(spark, *delivery(spark, files), all_root, checked=False)
    for names in (["mock_data4.csv"], ["mock_data3.csv", "never.csv"]):
        before = tables(spark, all_root)
        gone = spark.createDataFrame([(n,) for n in names], "file_name string")
        report = {r.table_name: tuple(r)[1:] for r in withdraw_files(spark, all_root, gone).collect()}
        files = {n: lines for n, lines in files.items() if n not in names}
        refresh(spark, *delivery(spark, files), rest_root, checked=False)
        after, want = tables(spark, all_root), tables(spark, rest_root)
        for name in TABLES:
            assert_same_rows(after[name], want[name])
            assert report[name] == (len(before[name]), len(after[name]), sum(r not in after[name] for r in before[name]),
                                    sum(r not in before[name] for r in after[name])), name
        run = publish.current_run(spark, all_root)
        again = withdraw_files(spark, all_root, gone).collect()
        assert {(r.rows_removed, r.rows_added) for r in again} == {(0, 0)} and run == publish.current_run(spark, all_root)
    with pytest.raises(EmptyStagingError):
        withdraw_files(spark, all_root, delivery(spark, files)[1])
    assert len(tables(spark, all_root)["staging"]) == 10 and len(STAGING_NAMES) == 50


def test_names_of_files_are_found_once(spark, tmp_path):
    rng = random.Random(5)
    refresh(spark, *delivery(spark, {n: [random_line(rng, 1)] for n in ("mock_data1.csv", "mock_data2.csv")}), str(tmp_path))
    found = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(text):
        found.add(1)
        return text

    files = spark.createDataFrame([("mock_data2.csv",)], "text string").select(name("text").alias("file_name"))
    assert {r.table_name: r.rows_removed for r in withdraw_files(spark, str(tmp_path), files).collect()}["staging"] == 1
    assert found.value == 1
