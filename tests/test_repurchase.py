"""Probabilities of further purchases on made-up customers of known habits."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillstar.operators.repurchase import predict_next_purchases, purchase_prediction_quality


def purchases():
    """Customers below 100 buy about every 40 days, the others once or twice in the first two years."""
    rng = random.Random(3)
    start, rows = dt.date(2020, 1, 1), []
    for c in range(300):
        times = rng.sample(range(1100), 27) if c < 100 else rng.sample(range(730), rng.choice([1, 2]))
        rows += [(c, start + dt.timedelta(days=t)) for t in times]
    return rows


def test_regular_customers_rank_first(spark):
    rows = purchases()
    star = spark.createDataFrame(rows, "customer_id long, sale_date date")
    got = {r.customer_id: r.purchase_probability for r in predict_next_purchases(star).collect()}
    assert got.keys() == {c for c, _ in rows} and all(0 <= p <= 1 for p in got.values())
    assert min(got[c] for c in range(100)) > sum(got[c] for c in range(100, 300)) / 200
    quality = {r.method: r for r in purchase_prediction_quality(star).collect()}
    assert quality["learned"].ordered_share > 0.85
    assert quality["learned"].buyers == quality["number_of_purchases"].buyers > 80
    random.Random(1).shuffle(rows)
    again = predict_next_purchases(spark.createDataFrame(rows, star.schema).repartition(5)).collect()
    assert {r.customer_id: r.purchase_probability for r in again} == got


def test_few_purchases_give_probabilities(spark):
    star = spark.createDataFrame([(1, dt.date(2021, 5, 9))], "customer_id long, sale_date date")
    assert 0 <= predict_next_purchases(star).first().purchase_probability <= 1
    assert predict_next_purchases(star.limit(0)).count() == 0
    assert purchase_prediction_quality(star).count() == 0


def test_the_fit_reads_the_purchases_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(customer):
        read.add(1)
        return customer

    star = spark.createDataFrame(purchases(), "customer long, sale_date date").select(seen("customer").alias("customer_id"), "sale_date")
    predict_next_purchases(star).collect()
    assert read.value == 2 * len(purchases())  # once to learn, once to predict
