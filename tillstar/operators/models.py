"""Models over the warehouse with Spark ML: a revenue forecast, rating prediction
for unrated products and customer segments. Features are computed with DataFrame
aggregates; fitting runs as distributed Spark ML jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.analytics import customer_rfm
from tillstar.session import ensure_checkpoint_dir


def _month_index(year, month):
    return (year * 12 + month - 1).cast("int")


def forecast_monthly_revenue(star: DataFrame, horizon: int = 6) -> DataFrame:
    """Revenue of the ``horizon`` months after the last month with sales.

    A linear trend over the month number plus a month-of-year effect (seasonality),
    fitted by least squares on the monthly totals.
    """
    monthly = star.groupBy("year", "month").agg(
        F.sum("sale_total_price").cast("double").alias("revenue"))
    monthly = monthly.withColumn("t", _month_index(F.col("year"), F.col("month")).cast("double"))
    last = monthly.agg(F.max("t").alias("t_last"))
    future = last.select(F.explode(F.sequence(F.col("t_last").cast("int") + 1,
                                              F.col("t_last").cast("int") + horizon)).alias("ti"))
    future = future.select(
        F.col("ti").cast("double").alias("t"),
        F.floor(F.col("ti") / 12).cast("int").alias("year"),
        (F.col("ti") % 12 + 1).cast("int").alias("month"))
    month_str = F.col("month").cast("string")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="moy", outputCol="moy_idx", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["moy_idx"], outputCols=["moy_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["t", "moy_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.01,
                         predictionCol="forecast_revenue"),
    ])
    model = pipeline.fit(monthly.withColumn("moy", month_str))
    return model.transform(future.withColumn("moy", month_str)).select(
        "year", "month", F.greatest(F.col("forecast_revenue"), F.lit(0.0)).alias("forecast_revenue"))


CATEGORICAL = ["product_category", "product_brand", "product_material", "product_size",
               "pet_category"]
NUMERIC = ["price", "weight", "reviews", "units", "sale_rows"]


def product_features(dim_product: DataFrame, star: DataFrame) -> DataFrame:
    """One row per product: attributes from the dimension and its sales totals."""
    sales = star.groupBy("product_id").agg(
        F.sum("sale_quantity").cast("double").alias("units"),
        F.count(F.lit(1)).cast("double").alias("sale_rows"))
    return dim_product.join(sales, "product_id", "left").select(
        "product_id", "product_name", *CATEGORICAL,
        F.coalesce(F.col("product_price").cast("double"), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("product_weight").cast("double"), F.lit(0.0)).alias("weight"),
        F.coalesce(F.col("product_reviews").cast("double"), F.lit(0.0)).alias("reviews"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("sale_rows", F.lit(0.0)).alias("sale_rows"),
        F.col("product_rating").cast("double").alias("rating"),
    ).fillna("unknown", subset=CATEGORICAL)


def rating_pipeline(seed: int = 11) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[c + "_idx" for c in CATEGORICAL],
                        outputCols=[c + "_vec" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [c + "_vec" for c in CATEGORICAL], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="rating", predictionCol="prediction",
                       maxIter=30, maxDepth=3, seed=seed)
    return Pipeline(stages=[*idx, enc, vec, gbt])


def predict_missing_ratings(dim_product: DataFrame, star: DataFrame) -> DataFrame:
    """Predicted rating (clamped to 1-5) of every unrated product, learned from the
    rated ones (gradient-boosted trees over attributes and sales)."""
    feats = product_features(dim_product, star)
    rated = feats.where(F.col("rating").isNotNull())
    unrated = feats.where(F.col("rating").isNull())
    model = rating_pipeline().fit(rated)
    clamp = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
    return model.transform(unrated).select("product_id", "product_name",
                                           clamp.alias("predicted_rating"))


def customer_segments(star: DataFrame, dim_customer: DataFrame, k: int = 4,
                      seed: int = 7) -> DataFrame:
    """K-means segments of customers over standardised recency, frequency, spend
    and pet type."""
    rfm = customer_rfm(star)
    pets = dim_customer.select("customer_id", F.coalesce("customer_pet_type", F.lit("unknown"))
                               .alias("pet_type"))
    data = rfm.join(pets, "customer_id", "left").fillna("unknown", subset=["pet_type"])
    data = data.withColumn("recency", F.col("recency_days").cast("double")).withColumn(
        "freq", F.col("frequency").cast("double")).withColumn(
        "spend", F.coalesce(F.col("monetary"), F.lit(0.0)))
    ensure_checkpoint_dir(star.sparkSession)
    data = data.checkpoint()  # every step of the fit reads it, k-means many times
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency", "freq", "spend"], outputCol="rfm"),
        StandardScaler(inputCol="rfm", outputCol="rfm_scaled", withMean=True, withStd=True),
        StringIndexer(inputCol="pet_type", outputCol="pet_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pet_idx"], outputCols=["pet_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["rfm_scaled", "pet_vec"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days",
        "frequency", "monetary", "pet_type")
