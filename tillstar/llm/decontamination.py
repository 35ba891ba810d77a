"""Benchmark items inside documents, by a size-partitioned MinHash containment search.

An item lies in a document if most of its word shingles do, however long the document
is. Comparing sketches of both would miss short items in long documents, as the two
sets are hardly similar. So only the items are sketched: the shingles of the smallest
hashes stand for an item, and each of them lies in a document with a probability of
the containment itself. How many are needed depends on the item's size. All shingles of
every document probe these sketches, and an exact count decides on each pair found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.sql_words import broadcast_if_small, shingles, words
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.tables import read_table

#: Tokens that stand for a large item. All of them miss a document that holds 80 % of
#: the item in 0.2 ** 12 (four in a billion) of all cases.
SKETCH = 12


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, item_id, n_shared, n_item) of each document and each item of
    which it holds at least ``percent`` of the distinct ``size``-word shingles.

    ``benchmark`` has item_id and text. Words are separated by ASCII white space and
    compared in lower case. Items of fewer than ``size`` words have no shingle and are
    found nowhere, like NULL and empty texts on either side. Rows that share a doc_id
    are told apart by text_key, a hash of the text; equal rows give one match. Further
    columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", _shingle_set("text", size).alias("item")).where(
        F.size("item") > 0).distinct()
    # Partitions by size: of up to 5 * SKETCH shingles so many are taken that one must lie in a match.
    tokens = F.least(F.floor(F.size("item") * (100 - percent) / 100) + 1, F.lit(SKETCH)).cast("int")
    sketches = items.select(
        "item_id", F.ceil(F.size("item") * percent / 100).alias("least"),
        F.explode(F.slice(F.sort_array("item"), F.lit(1), tokens)).alias("shingle"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    probes = texts.select("doc_id", _text_key(), shingles(words(F.lower("text")), size).alias("runs")).select(
        "doc_id", "text_key", F.size("runs").alias("n_runs"), F.explode("runs").alias("shingle"))
    pairs = probes.join(broadcast_if_small(sketches), "shingle").where("n_runs >= least").select(
        "doc_id", "text_key", "item_id").distinct()
    found = pairs.groupBy("doc_id", "text_key").agg(F.collect_list("item_id").alias("item_ids")).checkpoint()
    suspects = texts.select("doc_id", _text_key(), "text").join(
        broadcast_if_small(found.withColumnsRenamed({"doc_id": "id", "text_key": "key"}), "item_ids"),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    held = suspects.select("doc_id", "text_key", "item_ids", _shingle_set("text", size).alias("held")).select(
        "doc_id", "text_key", "held", F.explode("item_ids").alias("item_id"))
    return held.join(broadcast_if_small(items, "item"), "item_id").select(
        "doc_id", "text_key", "item_id", F.size(F.array_intersect("item", "held")).alias("n_shared"),
        F.size("item").alias("n_item")).where(100 * F.col("n_shared") >= percent * F.col("n_item")).distinct()


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``; see benchmark_matches."""
    leaks = benchmark_matches(docs, benchmark, size, percent).select(
        F.struct("doc_id", "text_key").alias("leak")).distinct()
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_key())
    return docs.join(leaks, own == F.col("leak"), "left_anti")


def _shingle_set(text: str, size: int) -> Column:
    return F.array_distinct(shingles(words(F.lower(text)), size))


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share it holds."""
    found = benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", (F.col("n_shared") / F.col("n_item")).alias("containment"))
