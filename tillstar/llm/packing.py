"""Packing of tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.texts import bound_batches, slices
from tillstar.llm.tokens import shared_encoder, tokenizer_json
from tillstar.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Windows:
    """Open windows by remaining capacity. A segment tree over the capacities finds the
    tightest window that still takes a piece."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)  # windows below each tree node
        self.by_capacity: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.by_capacity[capacity].append(window)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window of the least capacity from ``length`` on, and that capacity."""
        node = length + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.by_capacity[capacity].pop(), capacity

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def pack_lengths(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, window, offset) of pieces that cover all documents.

    Documents longer than a window are cut into full windows first, and their rest is
    packed with the other documents, the longest first, each into the tightest window
    that takes it whole. The windows that end up neither full nor of a length that
    needs no padding (a power of two) are then emptied and filled anew in a row,
    with cuts where a window is full; the last one is divided into powers of two.
    """
    pieces, rests, n = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((doc, start, size, n, 0))
            n += 1
        if length % size:
            rests.append((length % size, doc))
    windows, packed = Windows(size), {}
    for length, doc in sorted(rests, key=lambda x: (-x[0], x[1])):
        window, capacity = windows.take(length) or (n, size)
        n += window == n
        packed.setdefault(window, []).append((doc, lengths[doc] - length, length, window, size - capacity))
        if capacity > length:
            windows.add(capacity - length, window)
    loose = []
    for own in packed.values():
        filled = own[-1][2] + own[-1][4]
        if filled == size or filled & (filled - 1) == 0:
            pieces += own
        else:
            loose += own
    left = sum(x[2] for x in loose)
    room, offset, window = 0, 0, n - 1
    for doc, start, length, _, _ in loose:
        while length:
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                window, offset = window + 1, 0
            part = min(length, room)
            pieces.append((doc, start, part, window, offset))
            start, length, room, offset, left = start + part, length - part, room - part, offset + part, left - part
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with the sequence and offset at which each one lies.

    A document's ids are those of its text, with ``end_id`` after them; a NULL or empty
    text has that id alone. ``ids`` holds a piece's ids as little-endian 32-bit
    numbers, ``start`` how many ids of its document come before, ``doc_tokens`` how
    many the document has. Every id lies in exactly one piece. Sequences have at most
    ``size`` ids. ``tokenizer`` is the content of a ``tokenizers`` file.

    Documents are packed with those of the same task, some thousands at a time, so
    that no text moves and memory stays bounded; a repeated task packs alike.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                ids, rows = encoder.encode(part.column("text"))
                ids = np.insert(ids, rows[1:], end_id).astype("<u4")
                rows = rows + np.arange(len(rows))
                length = np.diff(rows)
                found = np.array(pack_lengths(length.tolist(), size), np.int64)
                doc, start, n, window, offset = found[np.lexsort((found[:, 4], found[:, 3]))].T
                window = np.cumsum(np.diff(window, prepend=window[0]) != 0)
                at, raw = (rows[doc] + start) * 4, ids.tobytes()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(n),
                    pa.array([raw[i:i + 4 * k] for i, k in zip(at.tolist(), n.tolist())], pa.binary()),
                    pa.array(length[doc]), pa.array(sequence + window), pa.array(offset)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                sequence += int(window[-1]) + 1

    return bound_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PIECES)


def packing_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum in place of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
