"""Customer identity resolution: ids linked by a shared normalised email, grouped
into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.unicode import nfc
from tillstar.operators.components import connected_components
from tillstar.operators.star import CUSTOMER_ATTRS
from tillstar.session import ensure_checkpoint_dir


def email_links(staging: DataFrame) -> DataFrame:
    """Distinct (customer_id, normalised email): trimmed, NFC, lower-cased; NULL or
    empty emails link nothing."""
    trimmed = F.trim(F.col("customer_email"))
    rows = staging.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id"), trimmed.alias("_email")).distinct()
    return rows.select("customer_id", F.lower(nfc(F.col("_email"))).alias("email")).where(
        F.col("email").isNotNull() & (F.col("email") != "")).distinct()


def customer_identity_clusters(staging: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) of all ids; cluster_id is the smallest id
    that shared emails reach, over chains of any length."""
    ensure_checkpoint_dir(staging.sparkSession)
    links = email_links(staging).checkpoint()
    first = links.groupBy("email").agg(F.min("customer_id").alias("first"))
    linked = connected_components(links.join(first, "email").select("customer_id", "first"))
    ids = staging.where(F.col("sale_customer_id").isNotNull()).select(
        F.col("sale_customer_id").alias("customer_id")).distinct()
    labels = ids.join(linked, ids.customer_id == linked.id, "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def merge_customer_records(staging: DataFrame) -> DataFrame:
    """One master record per person: ids, number of sales rows, and for each attribute the value
    that most of the person's rows hold.

    Texts are trimmed and in NFC; those that differ in case only are one value, shown in its most
    frequent spelling. Ties go to the smallest. An attribute is NULL if no row has it. Rows are
    counted per customer id and value before they are shuffled, so one busy customer is no hot key.
    """
    rows = staging.where(F.col("sale_customer_id").isNotNull()).withColumnRenamed("sale_customer_id", "customer_id")
    person = customer_identity_clusters(staging).select("customer_id", F.col("cluster_id").alias("person_id")).checkpoint()
    given = F.explode(F.array(*(F.struct(
        F.lit(c).alias("attribute"), F.trim(F.col(c).cast("string")).alias("spelling")) for c in CUSTOMER_ATTRS)))
    counted = rows.select("customer_id", given.alias("given")).select("customer_id", "given.*").where(
        "spelling IS NOT NULL").groupBy("customer_id", "attribute", "spelling").count()
    spellings = counted.join(person, "customer_id").groupBy("person_id", "attribute", nfc(F.col("spelling")).alias("spelling")).agg(
        F.sum("count").alias("n")).where("spelling != ''")
    # ages are compared as numbers, texts by their characters
    number = F.when(F.col("attribute") == "customer_age", F.col("spelling").try_cast("int"))
    values = spellings.groupBy("person_id", "attribute", F.lower("spelling").alias("value"), number.alias("number")).agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"))
    best = values.groupBy("person_id", "attribute").agg(
        F.min(F.struct(-F.col("n"), "number", "value", "spelling"))["spelling"].alias("spelling"))
    records = best.groupBy("person_id").agg(*(F.max(F.when(F.col("attribute") == c, F.col("spelling"))).cast(
        staging.schema[c].dataType).alias(c) for c in CUSTOMER_ATTRS))
    ids = rows.groupBy("customer_id").count().join(person, "customer_id").groupBy("person_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"), F.sum("count").alias("sale_rows"))
    return ids.join(records, "person_id", "left").select("person_id", "customer_ids", "sale_rows", *CUSTOMER_ATTRS)
