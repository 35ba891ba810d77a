"""The column profile against plain Python, and recommendations against scoring every pair."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillstar import catalog
from tillstar.operators.profile import profile_columns
from tillstar.operators.recommend import MOST_COMMON, recommend_products, recommendation_hits


def test_profile_of_odd_values(spark):
    table = spark.createDataFrame([("é", 7, None), ("Z", 10, None), (None, -3, None), ("a b", None, None), ("é", 7, None)],
                                  "t string, n int, none string").withColumn("price", F.col("n").cast("decimal(12,2)"))
    assert [tuple(r) for r in profile_columns(table).orderBy("position").collect()] == [
        ("t", 1, 4, 3, "Z", "é", 3), ("n", 2, 4, 3, "-3", "10", None), ("none", 3, 0, 0, None, None, None),
        ("price", 4, 4, 3, "-3.00", "10.00", None)]
    assert [r.filled for r in profile_columns(table.limit(0)).collect()] == [0] * 4


def test_profile_of_staging(spark, sf0001):
    staging = catalog.ingest_sales_files(spark, sf0001)
    rows = staging.collect()
    for r in catalog.profile_staging_columns(spark, sf0001).collect():
        values = [v for v in (row[r.column_name] for row in rows) if v is not None]
        exact = len(set(values))
        assert abs(r.distinct_values - exact) <= max(5, exact * 0.05), r.column_name
        assert (r.filled, r.min_value, r.max_value) == (len(values), str(min(values)), str(max(values))), r.column_name
        assert r.max_length == (max(map(len, values)) if isinstance(values[0], str) else None)


def best_by_all_pairs(rows, k):
    bought, category, buyers = defaultdict(set), {}, Counter()
    for c, p, kind in set(rows):
        bought[c].add(p)
        category[p] = kind
        buyers[p] += 1
    in_kind = Counter()
    for p, n in buyers.items():
        in_kind[category[p]] += n
    total = sum(in_kind.values())
    same = sum(n * (n - 1) for own in bought.values() for n in Counter(category[p] for p in own).values())
    pairs = sum(len(own) * (len(own) - 1) for own in bought.values())
    chance = sum((n / total) ** 2 for n in in_kind.values())
    common = min((1 - same / pairs) / (same / pairs - chance), MOST_COMMON) if pairs and same / pairs > chance else MOST_COMMON
    place = {p: i for i, p in enumerate(sorted(buyers, key=lambda p: (-buyers[p], p)))}
    for c, own in bought.items():
        taste = Counter(category[p] for p in own)
        scores = {p: (taste[category[p]] + common * in_kind[category[p]] / total) / (len(own) + common)
                  * buyers[p] / in_kind[category[p]] for p in buyers if p not in own}
        yield c, [(p, scores[p]) for p in sorted(scores, key=lambda p: (-round(scores[p], 12), place[p]))[:k]]


def test_recommendations_equal_scoring_all_pairs(spark):
    rows = [(c, p, None if p % 5 == 0 else "xyz"[p % 3]) for c in range(40) for p in range(60)
            if (c * 7 + p * p * 3) % 11 < (5 if p % 3 == c % 3 else 1) or p == 42]
    rows += [(99, p, None if p % 5 == 0 else "xyz"[p % 3]) for p in range(58)]  # two products are left
    star = spark.createDataFrame(rows + rows[:50], "customer_id long, product_id long, product_category string")
    got = defaultdict(list)
    for r in recommend_products(star, 5).orderBy("customer_id", "rank").collect():
        assert r["rank"] == len(got[r.customer_id]) + 1
        got[r.customer_id].append((r.product_id, round(r.score, 9)))
    want = {c: [(p, round(s, 9)) for p, s in best] for c, best in best_by_all_pairs(rows, 5) if best}
    assert {c: sorted(s for _, s in v) for c, v in got.items()} == {c: sorted(s for _, s in v) for c, v in want.items()}
    assert len(got[99]) == len({p for _, p, _ in rows}) - 58 and all(p not in range(58) for p, _ in got[99])


def test_hidden_purchases_are_found_more_often_than_by_chance(spark, sf001):
    share = {r.method: r.share for r in recommendation_hits(catalog.star_sales(spark, sf001)).collect()}
    assert share["recommended"] > 2 * share["random"] > 0
    assert share["recommended"] >= 0.9 * share["best_sellers"]
