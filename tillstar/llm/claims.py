"""First come, first served for pieces of text: the smallest document that holds a
piece keeps it, all others lose it.

A claim is one place in one document: the 128-bit hash of the piece (``h1``, ``h2``),
the document (``doc_id`` with ``text_key``, as two rows may share an id), and the
place as a half-open span (``start``, ``stop``) of lines or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import mix

SCHEMA = "h1 long, h2 long, doc_id long, text_key long, start int, stop int, lost boolean"
ARROW = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()),
                   ("start", pa.int32()), ("stop", pa.int32()), ("lost", pa.bool_())])
LOST = "doc_id long, text_key long, start int, stop int"


def text_key(text: str | Column = "text") -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def lost_in_batch(h1: np.ndarray, h2: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Which claims lose to a smaller document among those at hand."""
    order = np.lexsort((doc_id, h2, h1))
    a, b, doc = h1[order], h2[order], doc_id[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    lost = np.empty(len(a), bool)
    lost[order] = doc > doc[new][np.cumsum(new) - 1] if len(a) else False
    return lost


def claim_batch(h1, h2, doc_id, text_key, start, stop, lost) -> pa.RecordBatch:
    """Claims as rows. Those already lost get a key of their own: they need no
    comparison, so a piece that very many documents share sends one row a batch to
    the task that compares it, and the rest spread over all tasks."""
    own = mix(doc_id.astype(np.uint64) * np.uint64(31) + start.astype(np.uint64)).astype(np.int64)
    columns = (np.where(lost, own, h1), np.where(lost, ~own, h2), doc_id, text_key, start, stop, lost)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, ARROW)], schema=ARROW)


def lost_claims(claims: DataFrame) -> DataFrame:
    """The places (LOST) whose piece a document with a smaller id also holds.

    Hashes are dealt out in ranges of equal width, which are even as hashes are, and
    sorted with documents and places in ascending order. One pass over each range
    then keeps only the first document of the current hash in memory.
    """
    n = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.shiftrightunsigned("h1", 33) * n / (1 << 31)
    return (claims.repartitionById(n, bucket.cast("int"))
            .sortWithinPartitions("h1", "h2", "doc_id", "start")
            .mapInArrow(_stream_lost, LOST))


def _stream_lost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # hash and first document of the run in which the last batch ended
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc_id"))
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new[0] = held is None or held[:2] != (h1[0], h2[0])
        firsts = np.concatenate([[held[2] if held else 0], doc[new]])
        first = firsts[np.cumsum(new)]
        held = h1[-1], h2[-1], first[-1]
        lost = (doc > first) | batch.column("lost").to_numpy(False)
        yield batch.select(["doc_id", "text_key", "start", "stop"]).filter(pa.array(lost))
