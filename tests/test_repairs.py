"""Recovered sales, sales with new ids, and master records of customers."""

import random
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.frames import staging_frame
from tests.test_totals import delivery, random_line
from tillstar import catalog
from tillstar.operators.identity import customer_identity_clusters, merge_customer_records
from tillstar.operators.star import CUSTOMER_ATTRS
from tillstar.plans import publish
from tillstar.plans.recover import recover_sales
from tillstar.plans.refresh import IntegrityError, build_star_schema, refresh


def test_recovered_sales_join_the_fact_once(spark, tmp_path):
    partner = {"customer_email": "ann@x.example", "store_email": "s@x.example", "product_description": "A bed"}
    staging = staging_frame(spark, [
        partner,
        partner | {"sale_customer_id": None, "customer_email": " ANN@x.example", "store_city": None},  # filled
        partner | {"store_city": None, "store_name": "Other"},  # another store's name
        partner | {"sale_product_id": None, "product_description": "a bed"},  # another description
        partner | {"sale_customer_id": None, "sale_date": "soon"},  # a bad date stays bad
        {"sale_seller_id": None, "seller_email": "two@x.example"},  # two sellers share the email
        {"sale_seller_id": 8, "seller_email": "two@x.example"}, {"sale_seller_id": 9, "seller_email": "two@x.example"},
        {"supplier_name": None, "supplier_email": None},
    ])
    root = str(tmp_path)
    build_star_schema(spark, staging, root)
    for _ in range(2):
        got = recover_sales(spark, staging, root).collect()
        assert [tuple(r) for r in got] == [(2, 1, 1, 1, "S", "C", "K", "P", Decimal("10.00"))]
        fact, quarantine = publish.read_published(spark, root, "fact_sales", "quarantine")
        assert sorted(r.sale_id for r in fact.collect()) == [1, 2, 7, 8]
        assert sorted(map(tuple, quarantine.collect())) == [
            (3, "no_store_key"), (4, "no_product_id"), (5, "bad_sale_date"), (5, "no_customer_id"), (6, "no_seller_id"),
            (9, "no_supplier_name")]
    build_star_schema(spark, staging, root)  # a new fact lacks them again
    assert recover_sales(spark, staging, root).count() == 1
    assert publish.read_published(spark, root, "fact_sales").count() == 4


def test_sales_of_long_files_get_ids_of_their_own(spark, tmp_path):
    rng = random.Random(5)
    files = {"MOCK_DATA (1).csv": [random_line(rng, i) for i in (1, 2, 1001, 1002, 2001)],
             "MOCK_DATA (2).csv": [random_line(rng, i) for i in (1, 2, 1001)],
             "mock_data3.csv": [random_line(rng, i) for i in (1, 5)]}
    records, landing = delivery(spark, files)
    with pytest.raises(IntegrityError):
        refresh(spark, records, landing, str(tmp_path / "plain"))
    for k, rows in enumerate([records, records.orderBy("sale_date", "id")]):
        root = str(tmp_path / str(k))
        refresh(spark, rows, landing, root, own_ids=True)
        staging, moved = publish.read_published(spark, root, "staging", "renumbered_sales")
        assert sorted(map(tuple, moved.collect()), key=lambda r: r[3]) == clashes(files)
        assert staging.count() == 10 == staging.select("id").distinct().count()
        assert not list((tmp_path / str(k)).glob("runs/*/loaded_lines"))  # the sales are written once, with their last ids


def clashes(files):
    """(file, line, old id, new id) of each line whose id an earlier file has too."""
    seen, found = set(), []
    rows = sorted((line["id"] + 1000 * k, k, name, line["id"]) for k, (name, lines) in enumerate(sorted(files.items())) for line in lines)
    for old, _, name, line in rows:
        if old in seen:
            found.append((name, line, old))
        seen.add(old)
    return [(*c, max(seen) + k) for k, c in enumerate(found, 1)]


def master_records(rows, person):
    """The same records, row by row."""
    held = {}
    for row in rows:
        if row.sale_customer_id is not None:
            held.setdefault(person[row.sale_customer_id], []).append(row)
    out = []
    for key, own in held.items():
        record = [key, sorted({r.sale_customer_id for r in own}), len(own)]
        for c in CUSTOMER_ATTRS:
            values = [r[c] for r in own if r[c] is not None]
            if c != "customer_age":
                values = [v for v in (unicodedata.normalize("NFC", v.strip(" ")) for v in values) if v]
            fold = (lambda v: v) if c == "customer_age" else str.lower
            folded = Counter(map(fold, values))
            best = min(folded, key=lambda v: (-folded[v], v), default=None)
            spellings = Counter(v for v in values if fold(v) == best)
            record.append(min(spellings, key=lambda v: (-spellings[v], v), default=None))
        out.append(tuple(record))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_master_records_of_whole_table(spark, folder, request):
    staging = catalog.ingest_sales_files(spark, request.getfixturevalue(folder))
    person = {r.customer_id: r.cluster_id for r in customer_identity_clusters(staging).collect()}
    assert_same_rows([tuple(r) for r in merge_customer_records(staging).collect()], master_records(staging.collect(), person))


def test_master_record_of_spellings_and_ties(spark):
    # made-up customers: one person under two ids, told apart by spelling, ties and gaps
    rows = [{"sale_customer_id": 4, "customer_email": "a@x.example", "customer_first_name": "Zoé", "customer_age": 9},
            {"sale_customer_id": 3, "customer_email": " A@X.example", "customer_first_name": "ZOÉ ", "customer_age": 10},
            {"sale_customer_id": 3, "customer_first_name": "Ann", "customer_last_name": "  "},
            {"sale_customer_id": 5}, {"sale_customer_id": None, "customer_first_name": "Nobody"}]
    got = {r.person_id: r for r in merge_customer_records(staging_frame(spark, rows)).collect()}
    assert got.keys() == {3, 5} and got[3].customer_ids == [3, 4] and got[3].sale_rows == 3
    assert (got[3].customer_first_name, got[3].customer_last_name, got[3].customer_age) == ("ZOÉ", None, 9)
    assert got[5].sale_rows == 1 and got[5].customer_first_name is None
    assert merge_customer_records(staging_frame(spark, rows).limit(0)).count() == 0
