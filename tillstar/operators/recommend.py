"""Product recommendations from what all customers bought.

A customer's interest in a category is the share of their products in it, pulled towards the
share among all customers. How far is learned: if the products of one customer lie in the same
category no more often than chance has it, tastes don't differ and all follow the common one. Within a category, products count by their number of buyers. The
score is the product of both. So the best unbought products of a customer are among the first
unbought ones of each category they know and the first unbought ones of all: a few candidates
for each customer hold the exact result, and pairs of customers and products are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import dense_key, sent_if_small

#: The common taste counts for at most so many products of a customer.
MOST_COMMON = 1e6
#: Stands for the list of all products; names of categories begin with another sign.
ALL = "*"


def ranked_products(star: DataFrame) -> DataFrame:
    """(product_id, category, buyers, place, category_place, category_buyers), first the most bought.
    The category is marked by a sign before its name, so that a missing one is a value too."""
    category = F.first(F.concat_ws("", F.when(F.col("product_category").isNotNull(), "="), "product_category"))
    buyers = star.groupBy("product_id").agg(category.alias("category"),
                                            F.countDistinct("customer_id").alias("buyers"))
    order = [F.desc("buyers"), F.asc("product_id")]
    own = Window.partitionBy("category")
    return dense_key(buyers, order, "place").withColumns({
        "category_place": F.row_number().over(own.orderBy("place")), "category_buyers": F.sum("buyers").over(own)})


def _first_missing(places: Column | str, k: int) -> Column:
    """The first ``k`` whole numbers from 1 that are not in ``places``."""
    return F.slice(F.array_except(F.sequence(F.lit(1), F.size(places) + k), places), 1, k)


def _asked(name: Column, places: Column, k: int) -> Column:
    """The first ``k`` unbought places of the list ``name``, as structs (list, at)."""
    return F.transform(_first_missing(places, k), lambda at: F.struct(name.alias("list"), at.alias("at")))


def first_products(products: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """The products that can be among the first ``k`` unbought ones, by (list, at): their category
    and place in it, and ALL and their place among all products. No customer asks for a place
    further down than the number of products they bought and ``k``."""
    furthest = customers.agg((F.max("all_times") + k).alias("furthest"))
    lists = F.array(F.struct(F.col("category").alias("list"), F.col("category_place").alias("at")),
                    F.struct(F.lit(ALL).alias("list"), F.col("place").alias("at")))
    return sent_if_small(products.crossJoin(F.broadcast(furthest)).select(
        "product_id", "category", "place", "buyers", "category_buyers", "furthest", F.inline(lists)).where("at <= furthest").drop("furthest"))


def common_taste(known: DataFrame, products: DataFrame) -> DataFrame:
    """One row with ``common``, the number of products that the common taste counts for.

    Two products of a customer share their category with a chance of (common * B + 1) / (common + 1),
    where B is the chance for products of any two customers.
    """
    pairs = known.groupBy("customer_id").agg(F.sum(F.col("times") * (F.col("times") - 1)).alias("same"), F.sum("times").alias("n")).agg(
        F.try_divide(F.sum("same"), F.sum(F.col("n") * (F.col("n") - 1))).alias("p"))
    shares = products.groupBy("category").agg(F.sum("buyers").cast("double").alias("n")).agg(
        F.try_divide(F.sum(F.col("n") * F.col("n")), F.sum("n") * F.sum("n")).alias("b"), F.sum("n").alias("all_buyers"))
    common = F.when(F.col("p") > F.col("b"), F.least((1 - F.col("p")) / (F.col("p") - F.col("b")), F.lit(MOST_COMMON)))
    return pairs.crossJoin(shares).select("all_buyers", F.coalesce(common, F.lit(MOST_COMMON)).alias("common"))


def recommend_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that each customer most likely buys next, of those never bought:
    (customer_id, rank, product_id, score). Fewer where fewer are left.

    ``star`` has customer_id, product_id and product_category; its rows are the purchases.
    """
    products = ranked_products(star)
    # dealt out by customer once: all later steps need the rows of a customer together
    bought = star.select("customer_id", "product_id").distinct().join(products, "product_id").select(
        "customer_id", "category", "category_place", "place").repartition("customer_id")
    known = bought.groupBy("customer_id", "category").agg(
        F.count("*").alias("times"), F.collect_list("category_place").alias("in_category"), F.collect_list("place").alias("places"))
    customers = known.groupBy("customer_id").agg(
        F.sum("times").alias("all_times"), F.map_from_entries(F.collect_list(F.struct("category", "times"))).alias("times"),
        F.flatten(F.collect_list("places")).alias("places"),
        F.flatten(F.collect_list(_asked(F.col("category"), F.col("in_category"), k))).alias("asked"))
    asked = customers.select("customer_id", "all_times", "times", F.inline(F.concat("asked", _asked(F.lit(ALL), F.col("places"), k))))
    found = asked.join(first_products(products, customers, k), ["list", "at"]).dropDuplicates(["customer_id", "product_id"])
    scored = found.crossJoin(F.broadcast(common_taste(known, products)))
    times = F.coalesce(F.try_element_at("times", "category"), F.lit(0))
    interest = (times + F.col("common") * F.col("category_buyers") / F.col("all_buyers")) / (F.col("all_times") + F.col("common"))
    score = scored.select("customer_id", "product_id", "place", (interest * F.col("buyers") / F.col("category_buyers")).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return score.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", "score")


def recommendation_hits(star: DataFrame, k: int = 10) -> DataFrame:
    """How many customers find a product of their last day among ``k`` recommended ones, learned
    without that day: (method, customers, hits, share), also for ``k`` products drawn at random
    and for the best sellers, both of those the customer had not bought.

    ``star`` also has sale_date. Only customers with purchases on several days count.
    """
    days = star.groupBy("customer_id").agg(F.max("sale_date").alias("last"), F.min("sale_date").alias("first")).where("first < last")
    dated = star.join(days, "customer_id", "left")
    hidden = dated.where("sale_date = last").select("customer_id", "product_id").distinct()
    seen = dated.where("last IS NULL OR sale_date < last").select("customer_id", "product_id", "product_category")
    asked = hidden.select("customer_id").distinct()
    products = ranked_products(seen)
    bought = seen.select("customer_id", "product_id").distinct().join(products, "product_id").groupBy("customer_id").agg(
        F.collect_list("place").alias("places"))
    # a shuffled order of all products, turned to another start for each customer, is a random draw
    shuffled = dense_key(products.select("product_id", F.xxhash64("product_id").alias("h")), ["h", "product_id"], "spot")
    count = products.agg(F.count("*").alias("n"))
    had = seen.select("customer_id", "product_id").distinct().join(shuffled, "product_id").groupBy("customer_id").agg(
        F.collect_list("spot").alias("spots")).crossJoin(F.broadcast(count))
    start = F.pmod(F.xxhash64("customer_id"), F.col("n"))
    turned = F.transform("spots", lambda s: (F.pmod(s - 1 - start, F.col("n")) + 1).cast("int"))
    drawn = had.select("customer_id", "n", start.alias("start"), F.explode(_first_missing(turned, k)).alias("at")).where("at <= n")
    methods = {
        "recommended": recommend_products(seen, k).select("customer_id", "product_id"),
        "best_sellers": bought.select("customer_id", F.explode(_first_missing("places", k)).alias("place")).join(products, "place"),
        "random": drawn.withColumn("spot", (F.pmod(F.col("at") - 1 + F.col("start"), F.col("n")) + 1).cast("int")).join(shuffled, "spot"),
    }
    parts = [hidden.join(df.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_semi").select(
        "customer_id").distinct().select(F.lit(name).alias("method"), F.lit(1).alias("hit")) for name, df in methods.items()]
    hits = parts[0].union(parts[1]).union(parts[2]).groupBy("method").agg(F.sum("hit").alias("hits"))
    names = star.sparkSession.createDataFrame([(name,) for name in methods], "method string")
    return names.join(hits, "method", "left").crossJoin(F.broadcast(asked.agg(F.count("*").alias("customers")))).select(
        "method", "customers", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.try_divide(F.coalesce("hits", F.lit(0)), "customers").alias("share"))
