"""Words, word windows and shingle sets of many texts at once.

A task gets its texts as Arrow arrays. The functions here hash all words of such an
array in a few numpy passes over its byte buffer, without a Python object per word.
Words are runs of bytes other than ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
#: Bytes of text handled at once, so that a task's memory doesn't grow with its batches.
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15


#: Settings that bound what a task exchanges with Python at once. The usual 10,000 rows
#: can be hundreds of MB of text.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def bound_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after its session got the settings in BATCHES that it had left open."""
    conf = docs.sparkSession.conf
    for key, value in BATCHES.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return docs


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool = False, seed: int = 1) -> np.ndarray:
    """A 64-bit value for each byte; A-Z share those of a-z if ``fold_case``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least n powers of BASE modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            row = np.full(max(n, 2 * len(_powers[k])), base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray) -> np.ndarray:
    """Polynomial hash of data[start:end] for spans in ascending order."""
    keys = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        size = int(ends[i:j].max() - low)
        power, inverse = powers(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low:low + size]] * power[:size], out=total[1:])
        first = starts[i:j] - low
        keys[i:j] = (total[ends[i:j] - low] - total[first]) * inverse[first]
        i = j
    return mix(keys)


@dataclass
class Words:
    """Hashes of the words of some texts; those of text i are keys[rows[i]:rows[i + 1]]."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each, with one more for the end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    word = ~IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # words end where a text ends
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    keys = span_hashes(data, starts, ends, byte_values(fold_case))
    return Words(keys, np.searchsorted(starts, offsets), starts, ends, data)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about SLICE_BYTES of text; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
    at, done = 0, 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at, done = to, ends[to - 1]


def whole_groups(batches: Iterator[pa.RecordBatch], column: str,
                 divide: int | None = None) -> Iterator[pa.Table]:
    """Sorted rows dealt anew so that rows with one value of ``column`` come together.

    With ``divide``, a value of more rows than that may be cut where a batch ends.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch])
        values = table.column(column).to_numpy()
        last = int(np.flatnonzero(values[1:] != values[:-1])[-1]) + 1 if values[0] != values[-1] else 0
        if divide and len(values) - last > divide:
            last = len(values)
        rest = table.slice(last).to_batches()
        if last:
            yield table.slice(0, last)
    if rest:
        yield pa.Table.from_batches(rest)


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Start and Rabin-Karp hash of every run of ``size`` words inside one text."""
    n = len(words.keys)
    starts = np.flatnonzero(np.arange(n) + size <= np.repeat(words.rows[1:], np.diff(words.rows)))
    keys = mix(words.keys + np.uint64(seed)) if seed else words.keys
    power, inverse = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(keys * power[:n], out=total[1:])
    return starts, mix((total[starts + size] - total[starts]) * inverse[starts])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes (48 bits) of the ``size``-word shingles of every text.

    Letters A-Z are lower-cased. A text of fewer words has its whole sequence as
    its one shingle; a text without words has none. Returns the hashes of all texts
    and where those of each begin, with one more for the end.
    """
    words = words_of(texts, fold_case=True)
    counts = np.diff(words.rows)
    starts, keys = windows(words, size)
    row = words.row_of()[starts]
    for n in np.unique(counts[(counts > 0) & (counts < size)]):
        at, whole = windows(words, int(n))
        own = (counts == n)[words.row_of()[at]]
        row = np.concatenate([row, words.row_of()[at[own]]])
        keys = np.concatenate([keys, mix(whole[own] + np.uint64(n))])
    return distinct_by_row(row, keys, len(texts))


def distinct_by_row(row: np.ndarray, keys: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, upper 48 bits of key) in order, as keys and the offset of each row."""
    parts, sizes = [], []
    order = np.argsort(row, kind="stable") if np.any(row[1:] < row[:-1]) else slice(None)
    row, keys = row[order], keys[order] >> np.uint64(16)
    for low in range(0, n_rows, 1 << 16):  # 16 bits of row and 48 of the key sort as one number
        i, j = np.searchsorted(row, [low, low + (1 << 16)])
        both = np.sort(((row[i:j] - low).astype(np.uint64) << np.uint64(48)) | keys[i:j])
        both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
        parts.append(both & np.uint64((1 << 48) - 1))
        sizes.append(np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=min(1 << 16, n_rows - low)))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
