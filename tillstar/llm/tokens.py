"""Token ids of many texts at once with a ``tokenizers`` file.

Both byte-level and word-level BPE split a text before white space that precedes a
letter or sign, so the pieces in between can be encoded on their own. Words repeat, in
a corpus as a whole even more than in one text: each distinct piece is encoded once
and its ids are copied to every place where it occurs.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstar.llm.texts import IS_SPACE, byte_values, span_hashes, text_bytes

#: Distinct pieces and token ids that a Python worker remembers, about 100 MB together; it
#: starts anew beyond either.
PIECES, IDS = 2_000_000, 10_000_000
#: Bytes that can only begin a character other than white space or a combining mark: those of
#: ASCII, accented Latin, Greek, Cyrillic, Chinese and Korean words.
BEGINS_WORD = np.isin(np.arange(256), [*range(0x21, 0x7F), 0xC3, 0xCE, 0xCF, 0xD0, 0xD1, *range(0xE4, 0xEA), 0xEB, 0xEC])


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file's content, which jobs send to their tasks (a few MB)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


class PieceEncoder:
    """Encodes texts by their pieces. No special tokens are added; their strings in a
    text are treated as the tokenizer does by default."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)  # where the ids of each known piece begin
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of each piece among the known ones, its end in the bytes, the offset of
        each text's first piece, and the bytes."""
        data, offsets = text_bytes(texts)
        first = np.zeros(len(data) + 1, bool)
        first[:-2] = IS_SPACE[data[:-1]] & BEGINS_WORD[data[1:]]
        first[offsets[offsets > 0] - 1] = False  # what follows belongs to another text
        first[offsets[:-1]] = True
        first[len(data)] = False
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends, byte_values(seed=3))
        distinct, where, piece = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.known) > PIECES or len(self.ids) > IDS:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i]:ends[i]].decode() for i in where[new]])
        return np.searchsorted(self.known, distinct)[piece], ends, np.searchsorted(starts, offsets), data

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids = [x.ids for i in range(0, len(texts), 5_000)
               for x in self.tokenizer.encode_batch_fast(texts[i:i + 5_000], add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])
        place = np.searchsorted(self.known, keys)  # both are sorted
        self.known = np.insert(self.known, place, keys)
        self.at = np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offset of each text's first id."""
        piece, _, rows, _ = self.pieces(texts)
        size = self.size[piece]
        ends = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(ends[-1]) + np.repeat(self.at[piece] - ends[:-1], size)
        return self.ids[take], ends[rows]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder that all tasks of one Python worker use in turn, so that a later task
    finds the pieces that earlier ones have encoded."""
    return PieceEncoder(tokenizer)
