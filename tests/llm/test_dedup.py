"""Line, passage and near-duplicate removal against plain versions of their rules."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute
from tillstar.llm import line_dedup, near_dup, substring_dedup
from tillstar.sources.tables import read_table

PASSAGE = " ".join(f"word{i}" for i in range(60))
# made up for the test: ties, repeats, odd white space, empty and missing texts
TEXTS = {
    1: "A shared line here\nown line one\nshort\n\n", 2: "  a SHARED line here \t\nshort\nother text\x0b",
    3: "a shared line here\na shared line here\n" + PASSAGE, 4: PASSAGE + " tail", 5: "head\n" + PASSAGE.replace(" ", "\n"),
    6: None, 7: "", 8: "   ", 9: "É shared line here\né shared line here", 10: "é shared line here",
    11: PASSAGE.replace("word30", "word_x"), 12: ("lorem ipsum " * 400).strip(), 13: ("lorem ipsum " * 300).strip(),
    14: "x" * 300_000, 17: "ab cd " * 300, 18: "ab cd " * 90 + PASSAGE + " ab cd" * 80, 19: "cd ab " * 40,
    20: " ".join(["ab cd " * 30 + "ef"] * 4), 15: PASSAGE + " nbsp", 16: PASSAGE,
}
DIGESTS = {
    "lines": (line_dedup.drop_repeated_lines, brute.line_dedup, ["n_lines", "n_dropped"]),
    "passages": (substring_dedup.drop_repeated_passages, brute.substring_dedup, ["n_words", "n_removed"]),
}


def digests(operator, docs, columns):
    rows = operator(docs).select("doc.doc_id", *columns, F.sha2("kept_text", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("kind", DIGESTS)
def test_small_odd_texts(spark, kind):
    operator, plain, columns = DIGESTS[kind]
    docs = spark.createDataFrame([*TEXTS.items()], "doc_id long, text string").repartition(5)
    # columns of the same names as those the operators add
    docs = docs.withColumns({c: F.lit("mine") for c in ("keep", "start", "text_key", "kept_text", "spans", *columns)})
    assert digests(operator, docs, columns) == plain(TEXTS)


@pytest.mark.parametrize("kind", DIGESTS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_table(spark, kind, folder, request):
    operator, plain, columns = DIGESTS[kind]
    docs = read_table(spark, request.getfixturevalue(folder), "documents").where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert digests(operator, rows, columns) == plain(texts)


@pytest.mark.parametrize("kind", DIGESTS)
def test_missing_and_repeated_ids(spark, kind):
    operator, _, columns = DIGESTS[kind]
    line = "one line that all rows share"
    docs = spark.createDataFrame([(None, line), (None, PASSAGE), (1, line), (1, line + "\n" + PASSAGE), (2, line + "\nx\n" + PASSAGE)],
                                 "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.kept_text) for r in operator(docs).select("doc.doc_id", "kept_text").collect())
    assert [i for i, _ in kept] == [0, 0, 1, 1, 2]
    assert kept[-1][1] == {"lines": "x", "passages": line + " x"}[kind]
    assert any(PASSAGE in t for i, t in kept if i == 1)
    assert operator(docs.limit(0)).count() == 0


def test_copies_with_blank_lines_go(spark):
    text = "the first paragraph\n\nthe second paragraph\n \t\nthe third paragraph"
    docs = spark.createDataFrame([(1, text), (2, text), (3, text + "\nx"), (4, None), (5, "\n\n")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert left.keys() == {1, 3, 4, 5} and left[1] == text and left[3].strip() == "x"


def components(docs):
    return {r[0]: tuple(r[1:]) for r in near_dup.near_duplicates(docs).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_near_duplicates_of_whole_table(spark, folder, request):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert components(docs) == brute.near_duplicates(texts)


def test_near_duplicates_of_odd_texts(spark):
    docs = spark.createDataFrame([*TEXTS.items()], "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("component", "sketch", "first", "leaf", "n_shingles")})
    assert components(docs) == brute.near_duplicates(TEXTS)
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, PASSAGE), (None, None), (3, PASSAGE), (3, None), (5, PASSAGE)], "doc_id long, text string")
    assert sorted(map(str, near_dup.near_duplicates(twice).select("doc_id", "component_id", "kept").collect())) == sorted(
        f"Row(doc_id={i}, component_id={c}, kept={k})" for i, c, k in
        [(None, None, True), (None, None, True), (3, 3, True), (3, 3, True), (5, 3, False)])


@pytest.mark.parametrize("cell", [near_dup.CELL_SHINGLES, 20_000])
def test_large_group_around_one_text(spark, monkeypatch, cell):
    """Copies with edits of their own are similar to the original, hardly to each other."""
    monkeypatch.setattr(near_dup, "CELL_SHINGLES", cell)
    base = [f"w{i}" for i in range(200)]
    texts = {i: " ".join(w if (k * 7 + i * 13) % 211 > 4 or i == 700 else f"x{i}" for k, w in enumerate(base)) for i in range(1500)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert components(docs) == brute.near_duplicates(texts)


def test_large_group_around_two_texts(spark, monkeypatch):
    """Two similar originals share a divided group; each is linked with all of its own copies."""
    monkeypatch.setattr(near_dup, "CELL_SHINGLES", 20_000)
    first = [f"w{i}" for i in range(200)]
    second = [*first[:165], *(f"v{i}" for i in range(35))]
    texts = {1500: " ".join(first), 1501: " ".join(second)}
    for i in range(1500):
        edited = {(i * 13 + k * 41) % 200 for k in range(5)}
        texts[i] = " ".join(f"x{i}" if k in edited else w for k, w in enumerate((first, second)[i % 2]))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert components(docs) == brute.near_duplicates(texts)


def test_leaves_of_one_node_have_own_names():
    """A node of many edited copies is divided into leaves of bounded size."""
    rng = np.random.default_rng(1)
    usual = rng.integers(0, 256, near_dup.TOKENS)
    paths = np.where(rng.random((4000, near_dup.TOKENS)) < 0.1, rng.integers(0, 256, (4000, near_dup.TOKENS)), usual)
    paths = sorted(x.astype(np.uint8).tobytes() for x in paths)
    table = pa.table({"doc_id": np.arange(4000), "node": np.full(4000, 7), "path": pa.array(paths, pa.binary())})
    found = pa.Table.from_batches(near_dup._compare(table, 0.66))
    sizes = Counter(x for x in found.column("leaf").to_pylist() if x)
    assert len(sizes) > 1 and max(sizes.values()) <= near_dup.LEAF


def test_texts_are_shuffled_once_for_passages(spark, tmp_path):
    spark.range(40).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(id % 7, 90), x -> string(x))) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = substring_dedup.substring_dedup_digests(spark, str(tmp_path))
        assert out.count() == 40
        out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum("ReusedExchange" in line and "doc#" in line for line in plan.split("\n")) == 1
