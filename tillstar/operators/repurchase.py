"""How likely customers are to buy again soon.

A logistic regression learns from earlier days whose next 90 days are known. Each customer
is described by a few rounded figures, and customers with equal figures are counted together
before the fit. So the fit sees a table whose size doesn't grow with the customers, in a fixed
order, and gives the same probabilities for the same purchases.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

FIGURES = ["purchases", "recent", "pause", "known_for"]
#: Days to learn from lie one horizon apart, the latest one horizon before the end.
LEARNING_DAYS = 4


def _scale(amount: Column) -> Column:
    """Twice the binary logarithm, rounded: amounts within a fifth of each other are equal."""
    return F.round(2 * F.log2(1 + amount)).cast("double")


def _figures(star: DataFrame, horizon: int, ends: range) -> DataFrame:
    """(customer_id, end, purchases, the FIGURES, again) of all customers with a purchase up to
    the day ``end`` horizons before the last sale; again is 1 if they bought in the horizon after it."""
    last = star.agg(F.max("sale_date").alias("last_day"))
    days = star.groupBy("customer_id", "sale_date").agg(F.count("*").alias("n")).crossJoin(F.broadcast(last))
    age = F.datediff("last_day", "sale_date") - F.col("end") * horizon  # negative after the day
    seen = days.withColumn("end", F.explode(F.array(*map(F.lit, ends)))).withColumn("age", age).where(F.col("age") >= -horizon)
    past = F.col("age") >= 0
    return seen.groupBy("customer_id", "end").agg(
        F.sum(F.when(past, F.col("n"))).alias("sales"), F.sum(F.when(past & (F.col("age") < 2 * horizon), F.col("n"))).alias("new"),
        F.min(F.when(past, F.col("age"))).alias("pause"), F.max("age").alias("known_for"),
        F.max(F.when(past, 0).otherwise(1)).alias("again")).where("sales > 0").select(
        "customer_id", "end", "sales", "again", _scale(F.col("sales")).alias("purchases"),
        _scale(F.coalesce("new", F.lit(0))).alias("recent"), _scale(F.col("pause")).alias("pause"),
        _scale(F.col("known_for")).alias("known_for"))


def _learn(known: DataFrame) -> Column:
    """The learned probability as an expression over the figures.

    Two made-up customers, a buyer and a non-buyer, keep the fit defined on any input.
    """
    made_up = known.sparkSession.createDataFrame([(*[0.0] * len(FIGURES), again, 1) for again in (0, 1)],
                                                 ", ".join(f"{c} double" for c in FIGURES) + ", again int, weight long")
    cells = known.groupBy(*FIGURES, "again").agg(F.count("*").alias("weight")).unionByName(made_up)
    ensure_checkpoint_dir(known.sparkSession)
    # every pass of the fit reads these few rows, not the sales
    rows = cells.coalesce(1).sortWithinPartitions(*FIGURES, "again", "weight").checkpoint()
    model = LogisticRegression(labelCol="again", weightCol="weight", regParam=1e-4).fit(
        VectorAssembler(inputCols=FIGURES, outputCol="features").transform(rows))
    odds = F.lit(float(model.intercept))
    for figure, weight in zip(FIGURES, model.coefficients.toArray()):
        odds += F.col(figure) * float(weight)
    return 1 / (1 + F.exp(-odds))


def predict_next_purchases(star: DataFrame, horizon: int = 90) -> DataFrame:
    """(customer_id, purchase_probability): how likely each customer buys within ``horizon`` days
    after the last sale. ``star`` has customer_id and sale_date, one row per sale."""
    probability = _learn(_figures(star, horizon, range(1, 1 + LEARNING_DAYS)))
    return _figures(star, horizon, range(1)).select("customer_id", probability.alias("purchase_probability"))


def purchase_prediction_quality(star: DataFrame, horizon: int = 90) -> DataFrame:
    """(method, buyers, others, ordered_share): in which share of all pairs of a buyer and a
    non-buyer of the last ``horizon`` days the buyer ranks higher, ties counting half.

    The model learns without those days. Ranking by number of purchases stands beside it.
    """
    probability = _learn(_figures(star, horizon, range(2, 2 + LEARNING_DAYS)))
    ranked = _figures(star, horizon, range(1, 2)).select("again", F.inline(F.array(
        F.struct(F.lit("learned").alias("method"), probability.alias("score")),
        F.struct(F.lit("number_of_purchases").alias("method"), F.col("sales").cast("double").alias("score")))))
    # pairs are counted by score, never listed
    scores = ranked.groupBy("method", "score").agg(F.sum("again").alias("buyers"), F.sum(1 - F.col("again")).alias("others"))
    lower = F.coalesce(F.sum("others").over(Window.partitionBy("method").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    won = scores.withColumn("won", F.col("buyers") * (lower + F.col("others") / 2))
    return won.groupBy("method").agg(F.sum("buyers").alias("buyers"), F.sum("others").alias("others"), F.sum("won").alias("won")).select(
        "method", "buyers", "others", F.try_divide("won", F.col("buyers") * F.col("others")).alias("ordered_share"))
