from decimal import Decimal

from pyspark.sql import functions as F

from tests.frames import staging_frame
from tillstar.operators.marts import quality, time
from tillstar.operators.marts.customer import top10_customers
from tillstar.operators.marts.product import product_ratings, top10_products
from tillstar.operators.reporting import top_k
from tillstar.plans.build import StarBuild


def star_of(spark, rows):
    return StarBuild(staging=staging_frame(spark, rows)).star


def test_top_k_ties_are_deterministic(spark):
    rows = [{"id": i, "sale_product_id": i, "product_name": f"p{i:02d}", "sale_quantity": 3}
            for i in range(12)]
    for parts in (1, 16):
        star = star_of(spark, rows).repartition(parts)
        got = [(r.product_name, r.rank) for r in top10_products(star).orderBy("rank").collect()]
        assert got == [(f"p{i:02d}", i + 1) for i in range(10)]


def test_top_k_plan_keeps_k_rows_per_task(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    plan = top_k(df, 5, [F.col("v").desc(), F.col("id")])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_growth_zero_previous_and_year_crossing(spark):
    rows = [
        {"id": 1, "sale_date": "12/5/2020", "sale_total_price": Decimal("0.00")},
        {"id": 2, "sale_date": "1/5/2021", "sale_total_price": Decimal("50.00")},
        {"id": 3, "sale_date": "4/5/2021", "sale_total_price": Decimal("100.00")},
    ]
    star = star_of(spark, rows)
    m = {r.period_label: r for r in time.monthly_trends(star).collect()}
    assert list(sorted(m)) == ["2020-12", "2021-01", "2021-04"]
    assert m["2020-12"].revenue_prev_period is None
    assert m["2021-01"].revenue_prev_period == 0.0 and m["2021-01"].revenue_change_pct is None
    assert m["2021-04"].revenue_prev_period == 50.0 and m["2021-04"].revenue_change_pct == 100.0
    pc = {r.period_label for r in time.period_comparison(star).collect()}
    assert pc == {"2021-01", "2021-04"}


def test_correlation_degenerate_inputs(spark):
    const = star_of(spark, [{"id": i, "product_rating": Decimal("4.00"), "sale_quantity": i}
                            for i in range(1, 5)])
    assert quality.rating_sales_correlation(const).collect()[0][0] is None
    one = star_of(spark, [{"id": 1, "product_rating": Decimal("4.00")}])
    assert quality.rating_sales_correlation(one).collect()[0][0] is None
    none = star_of(spark, [{"id": 1, "sale_date": "junk"}])
    assert [tuple(r) for r in quality.rating_sales_correlation(none).collect()] == [(None,)]
    rows = [{"id": i, "sale_product_id": i, "product_rating": Decimal(r) if r else None,
             "sale_quantity": q} for i, (r, q) in enumerate([("1.00", 1), ("2.00", 2), ("3.00", 3),
                                                             (None, 100)])]
    assert abs(quality.rating_sales_correlation(star_of(spark, rows)).collect()[0][0] - 1.0) < 1e-12


def test_names_categories_and_unrated(spark):
    rows = [
        {"id": 1, "sale_product_id": 1, "product_name": "Ball", "product_category": "Toys",
         "product_rating": Decimal("4.00")},
        {"id": 2, "sale_product_id": 2, "product_name": "Ball", "product_category": "Sport",
         "product_rating": Decimal("2.00")},
        {"id": 3, "sale_product_id": 3, "product_name": "Bone", "product_rating": None},
        {"id": 4, "sale_customer_id": 9, "customer_first_name": None, "customer_last_name": "Lee"},
    ]
    star = star_of(spark, rows)
    assert product_ratings(star).where("product_name = 'Ball'").count() == 2
    hi = [(r.product_name, r.product_rating) for r in quality.highest_rating(star).orderBy("rank").collect()]
    assert hi[0] == ("Ball", 4.0) and hi[-1] == ("Bone", None)
    lo = [r.product_name for r in quality.lowest_rating(star).orderBy("rank").collect()]
    assert lo[0] == "Bone"
    names = {r.customer_id: r.customer_name for r in top10_customers(star).collect()}
    assert names[9] == "Lee"


def test_mart_sections_tagged_and_typed(spark, sf0001):
    from tillstar import catalog
    from tillstar.schemas import MART_LAYOUTS

    for name in MART_LAYOUTS:
        df = getattr(catalog, name)(spark, sf0001)
        assert [(f.name, f.dataType) for f in df.schema.fields] == MART_LAYOUTS[name]


def test_revenue_laws(spark, sf0001):
    from tillstar import catalog

    total = catalog.fact_sales(spark, sf0001).agg(F.sum("sale_total_price").cast("double")).first()[0]
    for q, col in [("category_revenue", "total_revenue"), ("sales_by_location", "total_revenue"),
                   ("sales_by_supplier_country", "total_revenue"), ("yearly_trends", "total_revenue")]:
        got = getattr(catalog, q)(spark, sf0001).agg(F.sum(col)).first()[0]
        assert abs(got - total) < 1e-6 * total
    n = catalog.star_sales(spark, sf0001).select("customer_id").distinct().count()
    assert catalog.customers_by_country(spark, sf0001).agg(F.sum("customers_count")).first()[0] == n
    last = catalog.revenue_pareto_products(spark, sf0001).orderBy(F.col("rank").desc()).first()
    assert abs(last.cumulative_share - 1.0) < 1e-12


def test_repeat_purchase_gaps_against_brute_force(spark):
    import datetime as dt
    import random
    import statistics

    from tillstar.operators.analytics import repeat_purchase_gaps

    rnd = random.Random(7)
    day0 = dt.date(2021, 1, 1)
    rows = []
    # customer 1 buys far more often than anyone (a hot key), with many same-day repeats
    rows += [(1, day0 + dt.timedelta(days=rnd.randint(0, 40))) for _ in range(400)]
    # customers 2-30: a few purchases each; customer 31 buys once and has no gap
    for c in range(2, 31):
        rows += [(c, day0 + dt.timedelta(days=rnd.randint(0, 700))) for _ in range(rnd.randint(2, 6))]
    rows.append((31, day0))
    # customer 32: two purchases on one day (gap 0), customer 33: an even number of gaps
    rows += [(32, day0), (32, day0)]
    rows += [(33, day0), (33, day0 + dt.timedelta(days=1)), (33, day0 + dt.timedelta(days=11))]
    star = spark.createDataFrame(rows, "customer_id long, sale_date date").repartition(5)

    got = {r.customer_id: (r.purchases, r.median_gap_days, r.longest_gap_days)
           for r in repeat_purchase_gaps(star).collect()}

    by_customer = {}
    for c, d in rows:
        by_customer.setdefault(c, []).append(d)
    expected = {}
    for c, dates in by_customer.items():
        dates.sort()
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        if gaps:
            expected[c] = (len(dates), float(statistics.median(gaps)), max(gaps))
    assert got == expected
    assert 31 not in got and got[32] == (2, 0.0, 0) and got[33] == (3, 5.5, 10)
