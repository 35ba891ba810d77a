"""Token counts and packing against the tokenizers library on whole texts."""

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillstar.llm import packing, token_counts, tokens
from tillstar.llm.tokens import PieceEncoder, tokenizer_json
from tillstar.sources.tables import read_table

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# made up for the test: odd white space, special strings, combining marks, other scripts
ODD = ["", " ", "\n\n a  b\t\tc \n", "don't  stop 12 345", "x<|endoftext|> y <|endoftext|>z <|startoftext|>", "e ́ à  x   y",
       "日本語 テスト 　 あ", "🙂 🙂🙂 \x00 \x1c \x85 a", "  É é  ÑÑ ' 's 've", "a" * 5000, "the of " * 200, "x   y  z ​ w"]


def plain(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_as_whole_texts(name):
    encoder, whole = PieceEncoder(tokenizer_json(name)), plain(name)

    def same(texts):
        ids, rows = encoder.encode(pa.array(texts, pa.string()))
        for text, i, j in zip(texts, rows[:-1], rows[1:]):
            assert ids[i:j].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)

    same(ODD)
    same([None, "a", None])
    same([])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from(" \n\t  abcÉ'1ś.,-<|>漢\x1c\r")), max_size=5))
    def check(texts):
        same(texts)

    check()


@pytest.mark.parametrize("letters", ["абвгд", "αβγδε", "天地人口"])
def test_words_of_any_script_are_remembered_once(letters, monkeypatch):
    encoder, whole = PieceEncoder(tokenizer_json(FILES[1])), plain(FILES[1])
    words = ["".join(w) for w in itertools.product(letters, repeat=4)]
    texts = [" ".join(words[i:] + words[:i]) for i in range(0, 200, 2)]  # made up: the same words in each
    ids, rows = encoder.encode(pa.array(texts))
    assert ids[rows[7]:rows[8]].tolist() == whole.encode(texts[7], add_special_tokens=False).ids
    assert len(encoder.ids) < 2 * (rows[1] + 400)
    monkeypatch.setattr(tokens, "IDS", 100)
    encoder.encode(pa.array(texts[:1]))
    assert len(encoder.ids) <= rows[1]  # forgot the rest


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_counts_of_whole_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, path, "documents").select("doc_id", "text").collect()}
    whole = plain(FILES[0])
    for r in token_counts.token_counts(spark, path).collect():
        n = len(whole.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_budget_questions(spark):
    docs = spark.createDataFrame([*enumerate([*ODD, None])], "doc_id long, text string")
    whole = plain(FILES[0])
    rows = token_counts.prefix_counts(docs, tokenizer_json(FILES[0])).withColumns(
        {"fits": token_counts.chars_within(5), "cut": token_counts.tokens_within(9)}).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        text = [*ODD, ""][r.doc_id]
        exact = [len(whole.encode(text[:k], add_special_tokens=False).ids) for k in r.ends]
        assert r.tokens == exact and r.ends[-1:] == [len(text)] * bool(text)
        assert r.fits == max([k for k, n in zip(r.ends, exact) if n <= 5], default=0)
        assert r.cut == max([n for k, n in zip(r.ends, exact) if k <= 9], default=0)


@given(st.lists(st.integers(1, 70), min_size=1, max_size=60), st.sampled_from([16, 20]))
@settings(max_examples=300, deadline=None)
def test_packed_lengths_cover_everything(lengths, size):
    pieces = packing.pack_lengths(lengths, size)
    for doc, n in enumerate(lengths):
        assert [k for _, s, m, _, _ in sorted(p for p in pieces if p[0] == doc) for k in range(s, s + m)] == [*range(n)]
    filled = {}
    for _, _, n, window, offset in sorted(pieces, key=lambda p: p[3:]):
        assert offset == filled.get(window, 0)
        filled[window] = offset + n
    assert all(n == size or n < size and n & (n - 1) == 0 for n in filled.values())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_packing_holds_every_id_once(spark, folder, request):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, path, "documents").select("doc_id", "text").collect()}
    whole, pieces, filled = plain(FILES[1]), {}, {}
    for r in packing.packing_digests(spark, path).orderBy("sequence_id", "offset").collect():
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, []).append(r)
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    assert all(n == 1024 or n < 1024 and n & (n - 1) == 0 for n in filled.values())
