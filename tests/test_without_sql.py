"""Queries whose result no SQL statement states exactly: checked against
brute-force Python versions, round trips and tolerance laws."""

import csv
import io
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillstar import catalog
from tillstar.operators.analytics import product_copurchase_pairs
from tillstar.schemas import MISSING_VALUE_TOKENS, STAGING_NAMES
from tillstar.sources.csv_text import parse_csv_texts


def _py_parse(content):
    recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header = recs[0]
    return header, recs[1:]


def test_parse_csv_files_matches_python_csv(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/csv_texts.parquet")
    got = parse_csv_texts(texts)
    assert got.columns == ["file_name", *STAGING_NAMES]
    rows = got.collect()
    expected = []
    for t in texts.collect():
        header, recs = _py_parse(t.content)
        for rec in recs:
            d = dict(zip(header, rec))
            expected.append((t.file_name, d["id"], d["product_description"], d["customer_first_name"]))
    assert len(rows) == len(expected)
    def txt(v):
        return None if v in MISSING_VALUE_TOKENS else v
    got_keys = sorted((r.file_name, r.id, r.product_description, r.customer_first_name) for r in rows)
    exp_keys = sorted((f, int(i), txt(desc), txt(name)) for f, i, desc, name in expected)
    assert got_keys == exp_keys


def test_parse_csv_quoting_laws(spark):
    header = ",".join(STAGING_NAMES)
    base = {n: "" for n in STAGING_NAMES}
    # made-up rows for the test
    rows = [
        {**base, "id": "1", "product_description": 'said "hi",\r\nthen left', "sale_quantity": "3",
         "product_price": "1.5", "customer_first_name": "NA"},
        {**base, "id": "2", "sale_quantity": "2.5", "product_price": "1.234",
         "customer_first_name": " Zoë "},
    ]
    def render(quote_all):
        out = io.StringIO()
        w = csv.writer(out, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
                       lineterminator="\r\n")
        w.writerow(STAGING_NAMES)
        for r in rows:
            w.writerow([r[n] for n in STAGING_NAMES])
        return out.getvalue() + "\n\n"
    df = spark.createDataFrame([("a.csv", render(False)), ("b.csv", render(True))],
                               "file_name string, content string")
    got = {(r.file_name, r.id): r for r in parse_csv_texts(df).collect()}
    for f in ("a.csv", "b.csv"):
        one, two = got[(f, 1)], got[(f, 2)]
        assert one.product_description == 'said "hi",\r\nthen left'
        assert one.sale_quantity == 3 and str(one.product_price) == "1.50"
        assert one.customer_first_name is None
        assert two.sale_quantity is None and two.product_price is None
        assert two.customer_first_name == " Zoë "
    assert header


def test_detect_copied_files_brute_force(spark, sf001):
    got = {tuple(r) for r in catalog.detect_copied_files(spark, sf001).collect()}
    files = {r.file_name for r in catalog.collect_source_files(spark, sf001).collect()}
    lines = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/sale_records.parquet").collect():
        if r.source_file in files:
            lines[r.source_file].add(tuple(r[c] for c in STAGING_NAMES))
    expected = set()
    for f, s in lines.items():
        same = sorted(g for g, t in lines.items() if t == s)
        if same[0] < f:
            expected.add((f, same[0]))
    assert got == expected and expected


def test_identity_clusters_brute_force(spark, sf0001):
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in catalog.customer_identity_clusters(spark, sf0001).collect()}
    staging = catalog.ingest_sales_files(spark, sf0001).where("sale_customer_id IS NOT NULL")
    parent = {}
    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_email = defaultdict(list)
    for r in staging.select("sale_customer_id", "customer_email").collect():
        parent.setdefault(r[0], r[0])
        if r[1] is not None:
            e = unicodedata.normalize("NFC", r[1].strip(" ")).lower()
            if e:
                by_email[e].append(r[0])
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for c in parent:
        comps[find(c)].append(c)
    expected = {c: (min(m), len(m)) for m in comps.values() for c in m}
    assert got == expected


def test_identity_clusters_chain(spark):
    from tests.frames import staging_frame
    from tillstar.operators.identity import customer_identity_clusters

    # made-up emails: 1-2 share one, 2-3 share another (case and spaces differ), 4 alone
    rows = [
        {"id": 1, "sale_customer_id": 1, "customer_email": "a@x.example"},
        {"id": 2, "sale_customer_id": 2, "customer_email": " A@X.example"},
        {"id": 3, "sale_customer_id": 2, "customer_email": "b@x.example"},
        {"id": 4, "sale_customer_id": 3, "customer_email": "B@x.example "},
        {"id": 5, "sale_customer_id": 4, "customer_email": ""},
        {"id": 6, "sale_customer_id": 5, "customer_email": None},
        {"id": 7, "sale_customer_id": 6, "customer_email": "Cafe\u0301@x.example"},
        {"id": 8, "sale_customer_id": 7, "customer_email": "caf\u00e9@x.example"},
    ]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in customer_identity_clusters(staging_frame(spark, rows)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_copurchase_chunking_matches_brute_force(spark, sf0001):
    star = catalog.star_sales(spark, sf0001)
    baskets = defaultdict(set)
    for r in star.select("customer_id", "product_id").collect():
        baskets[r[0]].add(r[1])
    counts = Counter()
    for prods in baskets.values():
        ps = sorted(prods)
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                counts[(a, b)] += 1
    expected = {(a, b, n) for (a, b), n in counts.items() if n >= 2}
    for chunk in (2, 256):
        got = {tuple(r) for r in product_copurchase_pairs(star, chunk_size=chunk).collect()}
        assert got == expected


def test_approximations_within_tolerance(spark, sf001):
    exact = {r[0]: r[1] for r in catalog.customers_by_country(spark, sf001).collect()}
    est = {r[0]: r[1] for r in catalog.approx_distinct_customers_by_country(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    star = catalog.star_sales(spark, sf001)
    values = defaultdict(list)
    for r in star.select("product_category", "sale_total_price").collect():
        if r[1] is not None:
            values[r[0]].append(float(r[1]))
    for r in catalog.approx_order_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r.product_category])
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * len(vs)) for k in ranks) <= 0.01 * len(vs) + 1

    n = star.count()
    counts = Counter(r[0] for r in star.select("product_id").collect())
    got = {r.product_id: r.est_sales for r in catalog.approx_top_products_heavy_hitters(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(e - counts[p]) <= 0.001 * n for p, e in got.items())


def test_stratified_sample_laws(spark, sf001):
    star = catalog.star_sales(spark, sf001)
    sizes = Counter(r[0] for r in star.select("customer_country").collect())
    a = catalog.sample_sales_by_country(spark, sf001).collect()
    b = catalog.sample_sales_by_country(spark, sf001).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    got = Counter(r.customer_country for r in a)
    assert got == Counter({k: min(100, v) for k, v in sizes.items()})
    existing = {(r.sale_id, r.customer_country, r.sale_total_price)
                for r in star.select("sale_id", "customer_country", "sale_total_price").collect()}
    assert all(tuple(r) in existing for r in a)


@pytest.mark.parametrize("name", ["forecast_monthly_revenue", "predict_missing_ratings",
                                  "customer_segments"])
def test_models_run(spark, sf0001, name):
    fn = getattr(catalog, name, None)
    if fn is None:
        pytest.skip(f"{name} not built")
    assert fn(spark, sf0001).count() > 0
