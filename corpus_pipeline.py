"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last one returns pieces of training sequences. Stages are written
as Parquet before the next one reads them, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import without_benchmark
from tillstar.llm.line_dedup import drop_repeated_lines
from tillstar.llm.near_dup import near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.tokens import tokenizer_json
from tillstar.llm.toxicity import judge_toxicity
from tillstar.session import default_output_root
from tillstar.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifiers don't take as toxic."""
    judged = judge_toxicity(docs, docs.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    return judged.where(~F.col("toxic")).select("doc.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has. Texts that lose nothing stay as
    they are, NULL included; a document of which only white space is left goes."""
    judged = drop_repeated_lines(docs)
    changed = F.col("n_dropped") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("doc.text"))
    return judged.where(~changed | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(F.col(f"doc.`{c}`") if c not in ("text", "n_chars") else text.alias(c) if c == "text" else F.when(
            changed, F.length("kept_text")).otherwise(F.col("doc.n_chars")).cast(docs.schema[c].dataType).alias(c)
          for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates(docs, words=5)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1,024."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents of ``sf_dir``; each result stays below the
    session's warehouse folder, in a new folder for each run."""
    folder = f"{default_output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs
