"""Passages that several documents share stay only in the first of them.

A window is ``size`` consecutive words of one document. Every window is hashed with a
rolling (Rabin-Karp) hash. Sending all of them through a shuffle would take several
times the size of the corpus, so a first pass finds the windows that can repeat at
all: of the half-length word runs inside a window the one with the smallest hash is
its anchor. Equal windows have equal anchors, so a window whose anchor no other
document has cannot repeat. Neighbouring windows mostly share their anchor, which
makes anchors about fourteen times fewer than windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillstar.llm.claims import SCHEMA, claim_batch, lost_claims, lost_in_batch, text_key
from tillstar.llm.texts import Words, bound_batches, mix, slices, windows, words_of
from tillstar.sources.tables import read_table


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, text_key, starts, stops): the maximal spans of words of each document
    that windows cover whose words also occur, as a window, in a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared as they are.
    NULL, empty and short texts have no window. Rows without doc_id have no spans and
    cause none; rows that share a doc_id count as one document. Only documents with
    a span have a row.
    """
    return _repeated_spans(_keyed(docs), size).select("doc_id", F.explode("spans").alias("text_key", "found")).select(
        "doc_id", "text_key", "found.*")


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with ``kept_text`` (the kept words joined
    by single spaces), ``n_words`` and ``n_removed``. See repeated_spans for the rule."""
    keyed = _keyed(docs)
    spans = _repeated_spans(keyed, size)
    # The texts are shuffled once: this join and the one that hashes windows have the same left
    # side, with the same key and columns and no filter, so that the second reads its exchange.
    own = F.try_element_at("spans", "text_key")
    kept = keyed.join(spans, "doc_id", "left").select(
        "doc", F.expr("doc.text").alias("text"), own["starts"].alias("starts"), own["stops"].alias("stops"))
    return kept.withColumn("kept", _without_spans("text", "starts", "stops")).select(
        "doc", "kept.kept_text", "kept.n_words", "kept.n_removed")


def _keyed(docs: DataFrame) -> DataFrame:
    return bound_batches(docs).select(F.struct("*").alias("doc")).select(
        F.col("doc.doc_id").cast("long").alias("doc_id"), text_key("doc.text").alias("text_key"), "doc")


def _repeated_spans(keyed: DataFrame, size: int) -> DataFrame:
    """(doc_id, spans): for each doc_id its repeated spans by text_key."""
    texts = keyed.where("doc_id is not null").select("doc_id", F.col("doc.text").alias("text"))
    anchors = texts.mapInArrow(partial(_anchors, size=size), "anchor long, key long, doc_id long, shared boolean")
    shared = anchors.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).where(
        "shared or holders > 1").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    claims = keyed.join(shared, "doc_id", "left").select("doc_id", "text_key", "doc", "anchors").mapInArrow(
        partial(_window_claims, size=size), SCHEMA)
    spans = lost_claims(claims).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return spans.select("doc_id", F.struct("text_key", _merged("spans")).alias("span")).groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list("span")).alias("spans"))


def _window_anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and anchor of every window."""
    part = (size + 1) // 2
    at, runs = windows(words, part)
    least = np.full(len(words.keys) + size, np.iinfo(np.uint64).max, np.uint64)
    least[at] = runs
    span, want = 1, size - part + 1
    while span < want:  # smallest of the next ``span`` runs, for a doubled span each time
        step = min(span, want - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.flatnonzero(np.arange(len(words.keys)) + size <= np.repeat(words.rows[1:], np.diff(words.rows)))
    return starts, least[starts].astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Distinct anchors of each document. One that several documents at hand share
    needs no counting: a single row with its key tells the other tasks, and the rest
    get a key of their own, so that no anchor gathers more than one row a slice."""
    for batch in batches:
        for part in slices(batch):
            words = words_of(part.column("text"))
            starts, anchor = _window_anchors(words, size)
            row = words.row_of()[starts]
            turn = np.ones(len(row), bool)
            turn[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            anchor, row = anchor[turn], row[turn]
            order = np.lexsort((row, anchor))
            anchor, row = anchor[order], row[order]
            new = np.ones(len(row), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            anchor, row = anchor[new], row[new]
            first = np.ones(len(row), bool)
            first[1:] = anchor[1:] != anchor[:-1]
            shared = ~first
            shared[:-1] |= ~first[1:]
            doc = part.column("doc_id").to_numpy()[row]
            own = mix(anchor.astype(np.uint64) + mix(doc.astype(np.uint64))).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.where(first, anchor, own)), pa.array(doc), pa.array(shared)],
                ["anchor", "key", "doc_id", "shared"])


def _window_claims(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.struct_field(batch.column("doc"), "text")
        batch = batch.drop_columns("doc").append_column("text", texts).filter(batch.column("anchors").is_valid())
        for part in slices(batch):
            words = words_of(part.column("text"))
            starts, anchor = _window_anchors(words, size)
            row = words.row_of()[starts]
            anchors = part.column("anchors")
            pairs = mix(anchors.flatten().to_numpy().astype(np.uint64)) + np.repeat(
                np.arange(part.num_rows, dtype=np.uint64), anchors.value_lengths().to_numpy())
            may = np.isin(mix(anchor.astype(np.uint64)) + row.astype(np.uint64), pairs)
            starts, row = starts[may], row[may]
            h1, h2 = (np.zeros(len(words.keys) + 1, np.int64) for _ in range(2))
            for seed, h in ((0, h1), (7, h2)):
                at, keys = windows(words, size, seed)
                h[at] = keys.astype(np.int64)
            h1, h2 = h1[starts], h2[starts]
            doc, key = (part.column(c).to_numpy()[row] for c in ("doc_id", "text_key"))
            place = (starts - words.rows[row]).astype(np.int32)
            lost = lost_in_batch(h1, h2, doc)
            yield _one_claim_a_run(h1[~lost], h2[~lost], doc[~lost], key[~lost], place[~lost], row[~lost], size)
            # neighbouring windows that are lost already travel as one span
            doc, key, place = doc[lost], key[lost], place[lost]
            new = np.ones(len(doc), bool)
            new[1:] = (row[lost][1:] != row[lost][:-1]) | (place[1:] != place[:-1] + 1)
            last = np.roll(new, -1)
            yield claim_batch(place[new], place[new], doc[new], key[new], place[new], place[last] + size,
                              np.ones(int(new.sum()), bool))


def _one_claim_a_run(h1: np.ndarray, h2: np.ndarray, doc: np.ndarray, key: np.ndarray, place: np.ndarray,
                     row: np.ndarray, size: int) -> pa.RecordBatch:
    """Claims of windows, those of equal ones that overlap in a text as one: a short phrase said
    over and over makes the same window at every turn, and all are lost or kept together."""
    order = np.lexsort((place, row, h2, h1))
    h1, h2, doc, key, place, row = (x[order] for x in (h1, h2, doc, key, place, row))
    new = np.ones(len(h1), bool)
    new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]) | (row[1:] != row[:-1]) | (place[1:] > place[:-1] + size)
    return claim_batch(h1[new], h2[new], doc[new], key[new], place[new], place[np.roll(new, -1)] + size,
                       np.zeros(int(new.sum()), bool))


@F.pandas_udf(StructType().add("starts", ArrayType(IntegerType())).add("stops", ArrayType(IntegerType())))
def _merged(spans: pd.Series) -> pd.DataFrame:
    starts, stops = [], []
    for of in spans:
        a, b = (np.array([x[c] for x in of], np.int32) for c in ("start", "stop"))
        reach = np.maximum.accumulate(b)
        new = np.ones(len(a), bool)
        new[1:] = a[1:] > reach[:-1]
        starts.append(a[new])
        stops.append(reach[np.roll(new, -1)])
    return pd.DataFrame({"starts": starts, "stops": stops})


@F.pandas_udf(StructType().add("kept_text", "string").add("n_words", "long").add("n_removed", "long"))
def _without_spans(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    rows = []
    for t, a, b in zip(text, starts, stops):
        words = (t or "").encode().split()  # of bytes: splits at ASCII white space only
        kept = words
        if a is not None:
            kept = [w for i, j in zip([0, *b], [*a, len(words)]) for w in words[i:j]]
        rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    return pd.DataFrame(rows, columns=["kept_text", "n_words", "n_removed"])


def substring_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before and removed, and a digest of what stays, for every document."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
