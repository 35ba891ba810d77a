"""Marts from merged totals against marts of all sales, as files arrive in any order."""

import random
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.frames import VALID
from tillstar.operators.marts import MARTS
from tillstar.plans import publish
from tillstar.plans.build import StarBuild
from tillstar.plans.incremental import rows_without_equal, update_marts
from tillstar.schemas import STAGING_COLUMNS, STAGING_NAMES, struct_of
from tillstar.sources.landing import collect_source_files
from tillstar.sources.staging import ingest_sales


def delivery(spark, files: dict[str, list[dict]]):
    """(records, listing) of made-up deliveries."""
    schema = struct_of([("source_file", struct_of(STAGING_COLUMNS)["store_name"].dataType), *STAGING_COLUMNS])
    rows = [(name, *({**VALID, **line}.get(c) for c in STAGING_NAMES)) for name, lines in files.items() for line in lines]
    return spark.createDataFrame(rows, schema), spark.createDataFrame([(f,) for f in files], "file_name string")


def random_line(rng, number: int) -> dict:
    return {"id": number, "sale_customer_id": rng.randrange(4), "sale_product_id": rng.choice([1, 2, 3, None]),
            "customer_country": rng.choice(["A", "B", None]), "customer_first_name": f"N{rng.randrange(9)}",
            "product_name": rng.choice("PQR"), "product_rating": rng.choice([None, Decimal("1.50"), Decimal("4.25")]),
            "product_reviews": rng.randrange(50), "sale_quantity": rng.randrange(1, 9), "supplier_name": rng.choice("XY"),
            "supplier_country": rng.choice(["A", None]), "sale_date": f"{rng.randrange(1, 13)}/1/20{rng.randrange(20, 22)}",
            "sale_total_price": Decimal(rng.randrange(100, 9999)) / 100}


@pytest.mark.parametrize("seed", [1, 2])
def test_updates_equal_a_full_build(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = ["MOCK_DATA (1).csv", "MOCK_DATA (2).csv", "MOCK_DATA.csv", "mock_data9.csv"]
    # some ids lie beyond a file's range and meet those of later files
    files = {n: [random_line(rng, i) for i in rng.sample([*range(1, 6), *range(999, 1004), *range(2000, 2004)], 8)] for n in names}
    arrived = {}
    for batch in ([names[3]], [names[0], names[2]], [names[1]]):
        new = {n: files[n] for n in batch}
        arrived |= new
        old_rows = publish.published_tables(spark, str(tmp_path))
        changes = update_marts(spark, delivery(spark, new)[0], delivery(spark, arrived)[1], str(tmp_path)).collect()
        assert sum(c.rows_before for c in changes) == sum(r["row_count"] for n, r in old_rows.items() if n in MARTS)
    records, listing = delivery(spark, files)
    star = StarBuild(staging=ingest_sales(records, collect_source_files(listing))).star
    for mart, build in MARTS.items():
        got = publish.read_published(spark, str(tmp_path), mart)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in build(star).collect()])
    again = update_marts(spark, records, listing, str(tmp_path)).collect()  # nothing new
    assert {c.rows_changed for c in again} == {0}


def test_rows_without_equal(spark):
    a = spark.createDataFrame([("x", 1.0), (None, None), ("y", 2.0), ("z", None)], "k string, v double")
    b = spark.createDataFrame([("x", 1.0 + 1e-12), (None, None), ("y", 2.1), ("z", 0.0)], "k string, v double")
    assert sorted(r.k for r in rows_without_equal(a, b).collect()) == ["y", "z"]
