"""Near-duplicate documents by a chosen-path similarity join.

Every text becomes a set of word shingles and a sketch: one byte for each of the set's
minwise tokens under 128 hash functions. A tree of documents branches by those tokens,
each tree in an order of its own. Similar sets agree in most tokens and so follow the
same path. A node is small enough once it holds at most ``LEAF`` documents, which are
then all compared by their sketches. Independent trees repeat this until hardly any
similar pair has been parted in all of them. The groups found this way bring their
whole texts together, where the exact similarity of the full sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.texts import bound_batches, mix, shingle_sets, slices, whole_groups
from tillstar.operators.components import connected_components
from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.tables import read_table

TOKENS = 128
#: A pair of similarity 0.8 misses the same first branch in 0.2 ** TREES of all cases.
TREES = 8
LEAF = 128
#: Sketches estimate a similarity of 0.8 with a standard deviation of 0.035. Pairs that
#: look less similar by up to this much are still compared exactly.
SLACK = 0.14
#: Groups of up to so many shingles are compared in one piece.
CELL_SHINGLES = 4_000_000

SETS = "doc_id long, n_shingles long, set1 long, set2 long, nodes array<long>, sketch binary"


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked if their sets of distinct ``words``-word shingles (A-Z
    lower-cased) share at least ``percent`` of their union. component_id is the
    smallest doc_id that links reach, and only that document is kept. A text of fewer
    words is one shingle. NULL and empty texts have an empty set and link to nothing.
    Rows without doc_id have no component, link to nothing and are kept. Rows that
    share a doc_id are judged each by its own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = bound_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = texts.mapInArrow(partial(_sketches, words=words), SETS).checkpoint()
    # Copies of one set are linked as they are: its first document stands for all.
    firsts = sets.where("doc_id is not null and n_shingles > 0").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"),
        F.first("nodes").alias("nodes"), F.first("sketch").alias("sketch")).checkpoint()
    places = _similar_places(firsts, percent / 100 - SLACK).checkpoint()
    members = _members(firsts, places).checkpoint()
    large = members.where("parts > 1")

    def compared(cells: DataFrame) -> DataFrame:
        return texts.join(cells, "doc_id").repartition("cell").sortWithinPartitions("cell").mapInArrow(
            partial(_exact_links, words=words, percent=percent), "doc_id long, root long")

    if large.isEmpty():
        component = connected_components(compared(_cells(members)))
    else:
        links = compared(_cells(members).unionByName(_divided_cells(large, places))).checkpoint()
        component = connected_components(links.unionByName(
            compared(_root_cells(large, places, connected_components(links)))))
    first = firsts.select("set1", "set2", "first").join(
        component, F.col("first") == component.id, "left").select(
        "set1", "set2", F.coalesce("component", "first").alias("component"))
    return sets.join(first, ["set1", "set2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component")))
        .otherwise(F.col("doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in slices(batch):
            keys, offsets = shingle_sets(part.column("text"), words)
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            at = offsets[:-1][full]
            set1, set2 = (np.zeros(len(n), np.int64) for _ in range(2))
            tokens = np.zeros((len(n), TOKENS), np.uint8)
            nodes = np.zeros((len(n), TREES), np.int64)
            if len(full):
                set1[full] = np.add.reduceat(mix(keys + np.uint64(1)), at).astype(np.int64)
                set2[full] = np.add.reduceat(mix(keys + np.uint64(1 << 50)), at).astype(np.int64)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(keys * factor, at)
                    tokens[full, k] = least & np.uint64(255)
                    if k % (TOKENS // TREES) == 0:
                        nodes[full, k * TREES // TOKENS] = mix(least + np.uint64(k)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(n), pa.array(set1), pa.array(set2),
                pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * TREES, nodes.ravel()),
                pa.array([x.tobytes() for x in tokens], pa.binary())],
                ["doc_id", "n_shingles", "set1", "set2", "nodes", "sketch"])


def _similar_places(firsts: DataFrame, least: float) -> DataFrame:
    """(doc_id, root, leaf): documents that look similar to another one of their node.
    leaf is 0 for a node that was divided further; root is then its most typical document.

    A node's documents are neighbours when rows are sorted by its first token and then
    by the further tokens in the order of its tree. Ranges of that order are spread
    over all tasks, which also divides a node that a large part of all documents share.
    """
    turn = F.col("tree") * (TOKENS // TREES)
    rows = firsts.select(F.col("first").alias("doc_id"), "sketch", F.posexplode("nodes").alias("tree", "node")).select(
        "doc_id", "node", F.concat(F.substring("sketch", turn + 1, F.lit(TOKENS)),
                                   F.substring("sketch", F.lit(1), turn)).alias("path"))
    n = int(firsts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, "node", "path").sortWithinPartitions("node", "path", "doc_id").mapInArrow(
        partial(_leaves, least=least), "doc_id long, root long, leaf long")


def _leaves(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "node", divide=8 * LEAF):
        yield from _compare(table, least)


def _compare(table: pa.Table, least: float) -> Iterator[pa.RecordBatch]:
    node, doc = (table.column(c).to_numpy() for c in ("node", "doc_id"))
    edges = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1), len(node)]
    todo = [(i, j, 0) for i, j in zip(edges[:-1], edges[1:]) if j - i > 1]
    if not todo:
        return
    tokens = np.frombuffer(b"".join(table.column("path").to_pylist()), np.uint8).reshape(-1, TOKENS)
    found: list[tuple] = []
    while todo:
        i, j, depth = todo.pop()
        own = tokens[i:j]
        if j - i > LEAF:
            # Who is like the node as a whole belongs together, however the node divides.
            usual = np.array([np.bincount(own[:, k], minlength=256).argmax() for k in range(TOKENS)], np.uint8)
            like = (own == usual).mean(axis=1)
            near = np.flatnonzero(like >= least)
            if len(near) > 1:
                found.append((doc[i + near], np.full(len(near), doc[i + like.argmax()]), np.zeros(len(near), int)))
            if depth < TOKENS:
                cuts = np.flatnonzero(own[1:, depth] != own[:-1, depth]) + 1
                cuts = [i, *(i + cuts), j]
            else:
                cuts = [*range(i, j, LEAF), j]
            todo += [(a, b, depth + 1) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            continue
        alike = (own[:, None, :] == own[None, :, :]).mean(axis=2) >= least
        label = _labels(alike)
        near = np.flatnonzero(alike.sum(axis=1) > 1)
        if len(near):
            # A document is in one leaf of a node, so its first one names the leaf.
            leaf = int(mix(mix(node[i:i + 1].astype(np.uint64)) + doc[i:i + 1].astype(np.uint64)).astype(np.int64)[0])
            found.append((doc[i + near], doc[i + label[near]], np.full(len(near), leaf)))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["doc_id", "root", "leaf"])


def _labels(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric link matrix reaches."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label, len(linked)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _members(firsts: DataFrame, places: DataFrame) -> DataFrame:
    """(doc_id, component, n_shingles, sketch, parts) of all documents that look similar to
    another one, directly or through others; parts is 1 if their group can be compared whole."""
    group = connected_components(places.select("doc_id", "root"))
    members = places.select("doc_id").distinct().join(group, F.col("doc_id") == group.id, "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component")).join(
        firsts.select(F.col("first").alias("doc_id"), "n_shingles", "sketch"), "doc_id")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("parts"))
    return members.join(sizes, "component")


def _cells(members: DataFrame) -> DataFrame:
    """(cell, doc_id): groups that are compared whole."""
    return members.where("parts = 1").select(F.col("component").alias("cell"), "doc_id")


def _divided_cells(large: DataFrame, places: DataFrame) -> DataFrame:
    """(cell, doc_id) of larger groups: their leaves, which hold the most similar documents,
    and even parts that each also get the document most like the group as a whole."""
    part = F.xxhash64("component", F.pmod(F.xxhash64("doc_id"), "parts"))
    spread = large.select(part.alias("cell"), "doc_id", "component")
    pivots = spread.select("cell", "component").distinct().join(_most_typical(large), "component")
    leaves = places.where("leaf != 0").join(large.select("doc_id"), "doc_id")
    return (spread.select("cell", "doc_id").unionByName(pivots.select("cell", "doc_id"))
            .unionByName(leaves.select(F.col("leaf").alias("cell"), "doc_id"))).distinct()


def _root_cells(large: DataFrame, places: DataFrame, component: DataFrame) -> DataFrame:
    """(cell, doc_id) that bring each document of a larger group together with the root of
    every divided node it was in, unless links join the two already.

    Edited copies are often similar to their original only. A group may hold several
    originals, each of them the root of some nodes. The followers of a root are dealt
    into cells of about ``LEAF`` documents, and each cell has the root too.
    """
    own, other = (component.select(F.col("id").alias(c), F.col("component").alias(f"{c}_in")) for c in ("doc_id", "root"))
    pairs = places.where("leaf = 0 and doc_id != root").select("doc_id", "root").distinct().join(
        large.select("doc_id", "n_shingles"), "doc_id").join(own, "doc_id", "left").join(other, "root", "left").where(
        F.coalesce("doc_id_in", "doc_id") != F.coalesce("root_in", "root"))
    sizes = pairs.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / LEAF, F.sum("n_shingles") / CELL_SHINGLES)).alias("parts"))
    dealt = pairs.join(sizes, "root").select(
        F.xxhash64("root", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell"), "doc_id", "root")
    return dealt.select("cell", "doc_id").unionByName(dealt.select("cell", F.col("root").alias("doc_id"))).distinct()


def _most_typical(members: DataFrame) -> DataFrame:
    """(component, doc_id): whose sketch agrees best with the most frequent tokens."""
    tokens = members.select("component", "doc_id", F.posexplode(F.expr(
        f"transform(sequence(1, {TOKENS}), k -> substring(sketch, k, 1))")).alias("k", "token"))
    usual = tokens.groupBy("component", "k", "token").count().groupBy("component", "k").agg(
        F.max(F.struct("count", "token")).alias("top")).select("component", "k", "top.token")
    like = tokens.join(usual, ["component", "k", "token"]).groupBy("component", "doc_id").count()
    return like.groupBy("component").agg(F.max_by("doc_id", F.struct("count", -F.col("doc_id"))).alias("doc_id"))


def _exact_links(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "cell"):
        cell, doc = (table.column(c).to_numpy() for c in ("cell", "doc_id"))
        parts = [shingle_sets(part.column("text"), words)
                 for batch in table.to_batches() for part in slices(batch)]
        keys = np.concatenate([k for k, _ in parts])
        ends = np.cumsum(np.concatenate([[0], *(np.diff(o) for _, o in parts)]))
        found = [(np.zeros(0, np.int64),) * 2]
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        for i, j in zip(edges[:-1], edges[1:]):
            if j - i > 1:
                label = _linked_sets(keys[ends[i]:ends[j]], ends[i:j + 1] - ends[i], percent)
                moved = np.flatnonzero(label != np.arange(j - i))
                found.append((doc[i + moved], doc[i + label[moved]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["doc_id", "root"])


def _linked_sets(keys: np.ndarray, at: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of one that stands for all it is linked with. Pairs that
    links join already are not compared again."""
    size = np.diff(at)
    label = np.arange(len(size))
    ids = np.unique(keys, return_inverse=True)[1]
    marked = np.zeros(len(keys), np.int32)
    for k in range(len(size) - 1):
        other = k + 1 + np.flatnonzero(label[k + 1:] != label[k])
        if not len(other):
            continue
        own = ids[at[k]:at[k + 1]]
        marked[own] = 1
        both = np.add.reduceat(marked[ids], at[:-1])[other]
        marked[own] = 0
        near = other[100 * both >= percent * (size[k] + size[other] - both)]
        label[np.isin(label, label[near])] = label[k]
    return label


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, by shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
