"""Quality of documents: plain rules, then a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams are counted, one over all documents and one over
those that people have marked as good. A document's score is the mean logarithm of the
ratio of both over its n-grams: above the threshold, its text is more like the trusted
documents than like the corpus as a whole. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.sql_words import broadcast_if_small, let, words
from tillstar.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]+"
WORD = r"[^\x20\x09-\x0D]"
BUCKETS = 1 << 15


def text_counts(text: Column) -> dict[str, Column]:
    """n_symbols (of the kinds in SYMBOLS) and n_dup_lines (lines with a word that equal
    an earlier one) of one text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return {"n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))}


def repeated_words(hashed: Column) -> Column:
    """How many words lie in runs of three that the text has twice or more, the first
    run included. ``hashed`` holds a hash of each word."""
    def runs(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(run: Column) -> Column:
        return F.aggregate(
            F.sort_array(let(F.ceil(F.log2(F.size(run) + F.lit(1))).cast("int"), lambda bits: _repeated_at(run, bits))),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, x: F.struct((a.n + 3 - F.greatest(a.end - x, F.lit(0))).alias("n"), (x + 3).alias("end")),
            lambda a: a.n)

    return F.when(F.size(hashed) < 4, 0).otherwise(let(F.when(F.size(hashed) >= 4, runs(hashed)), lambda run: F.when(
        F.size(F.array_distinct(run)) == F.size(run), 0).otherwise(covered(run))))


def _repeated_at(run: Column, bits: Column) -> Column:
    """Positions of runs that occur again. Sorted by hash, with the position in the
    lowest ``bits``, equal runs are neighbours."""
    keyed = F.transform(run, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return let(F.transform(F.sort_array(keyed), lambda x: x.bitwiseAND(mask).cast("int")), lambda at: F.filter(
        at, lambda x, k: F.get(run, x).eqNullSafe(F.get(run, F.get(at, k + 1)))
        | F.get(run, x).eqNullSafe(F.get(run, F.get(at, k - 1)))))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def ngram_buckets(hashed: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of all words and of all pairs of neighbouring words."""
    return F.concat(F.transform(hashed, lambda x: F.pmod(x, F.lit(buckets)).cast("int")),
                    F.transform(hashed, lambda x, i: F.pmod(F.xxhash64(x, F.get(hashed, i + 1)), F.lit(buckets)).cast("int")))


def _mean_ratio(hashed: Column, ratios: Column) -> Column:
    return let(F.struct(ngram_buckets(hashed).alias("at"), ratios.alias("ratios")), lambda x: F.try_divide(
        F.aggregate(x["at"], F.lit(0.0), lambda a, b: a + F.get(x["ratios"], b)), F.size(x["at"])))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: for each bucket the logarithm of its share among the
    n-grams of trusted documents over its share among those of all ``docs``.

    ``trusted`` holds the doc_id of trusted documents. Every bucket counts once more
    than found, in both. All ratios are 0 without trusted documents.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted")).where("trusted is not null").distinct()
    marked = docs.select("doc_id", "text").join(broadcast_if_small(ids), F.col("doc_id") == F.col("trusted"), "left")
    found = marked.select(F.col("trusted").isNotNull().cast("long").alias("good"),
                          F.explode(let(_hashed(words(F.col("text"))), lambda h: ngram_buckets(h, buckets))).alias("bucket"))
    once = docs.sparkSession.range(buckets).select(F.lit(1).cast("long").alias("good"), F.col("id").cast("int").alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good")).unionByName(
        once.withColumn("n", F.lit(1).cast("long"))).groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    rows = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "good"))).alias("rows"),
                      F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    return rows.select(F.transform("rows", lambda x: F.when(F.col("all_good") > buckets, F.log(
        x.good / F.col("all_good")) - F.log(x.n / F.col("all_n"))).otherwise(0.0)).alias("ratios"))


def judge_quality(docs: DataFrame, trusted: DataFrame, least: float = -0.05, min_words: int = 50,
                  max_repeated: int = 50) -> DataFrame:
    """doc_id, n_words, the counts of text_counts, n_repeat_words, base_failed, kept and score for every row.

    base_failed: fewer than ``min_words`` words, or over ``max_repeated`` percent of
    them in repeated runs. score: mean log ratio of the text's n-grams, 0 for a NULL
    or empty text. kept: not base_failed and a score of at least ``least``, which is a
    little below 0, the score of a text like the corpus as a whole. Rows are
    judged each by its own text, whatever doc_id they have; further columns of
    ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    found = let(words(text), lambda w: let(_hashed(w), lambda h: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(h).alias("n_repeat_words"), _mean_ratio(h, F.col("ratios")).alias("score"))))
    judged = docs.select("doc_id", "text").crossJoin(F.broadcast(log_ratios(docs, trusted))).select(  # of one row
        "doc_id", found.alias("found"), *(c.alias(k) for k, c in text_counts(text).items())).select(
        "doc_id", *(F.col(k).cast("long").alias(k.split(".")[-1]) for k in (
            "found.n_words", "found.word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words")),
        F.coalesce("found.score", F.lit(0.0)).alias("score"))
    return judged.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of every document, trusting those labelled as good."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), good)
