"""Lines that several documents share stay only in the first of them."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tillstar.llm.claims import SCHEMA, claim_batch, lost_claims, lost_in_batch, text_key
from tillstar.llm.texts import WHITE_SPACE, bound_batches
from tillstar.sources.tables import read_table


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_key, n_dropped, keep) of every document that loses a line.

    Lines compare without white space at their ends and with A-Z lower-cased. A line
    of at least ``min_chars`` characters that occurs in two or more documents is
    dropped wherever it occurs but in the smallest doc_id. ``keep`` has one bit a
    line, up to the last dropped one, packed and compressed.

    NULL and empty texts have one empty line and lose nothing. Rows without doc_id
    keep all lines and take none from others. Rows that share a doc_id count as one
    document. Columns other than doc_id and text are not read.
    """
    lines = bound_batches(docs).where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    lost = lost_claims(lines.mapInArrow(partial(_line_claims, min_chars=min_chars), SCHEMA))
    return lost.groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("lines")).select(
        "doc_id", "text_key", F.size("lines").cast("long").alias("n_dropped"),
        _bitmap("lines").alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its ``kept_text`` (a NULL text
    becomes empty), ``n_lines`` and ``n_dropped``. See line_keep_bitmaps for the rule."""
    keep = line_keep_bitmaps(docs, min_chars)
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.coalesce("doc.text", F.lit(""))
    rows = rows.join(keep, (F.col("doc.doc_id") == keep.doc_id) & (text_key("doc.text") == keep.text_key), "left")
    return rows.select(
        "doc", F.when(F.col("keep").isNull(), text).otherwise(
            _kept_lines(F.when(F.col("keep").isNotNull(), text), "keep")).alias("kept_text"),
        (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def _line_claims(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, row, place = [], [], []
        for i, text in enumerate(batch.column("text")):
            for k, line in enumerate(text.as_py().split("\n")):
                line = line.strip(WHITE_SPACE)
                if len(line) >= min_chars:
                    keys.append(hashlib.blake2b(line.encode().lower(), digest_size=16).digest())
                    row.append(i)
                    place.append(k)
        h = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        row, place = np.array(row, np.int64), np.array(place, np.int32)
        doc, text_key = (batch.column(c).to_numpy()[row] for c in ("doc_id", "text_key"))
        yield claim_batch(h[:, 0], h[:, 1], doc, text_key, place, place + 1,
                          lost_in_batch(h[:, 0], h[:, 1], doc))


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes, as padding would read as dropped
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def apply(text: str | None, keep: bytes | None) -> str | None:
        if keep is None:
            return None
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        lines = text.split("\n")
        return "\n".join([x for x, kept in zip(lines, bits) if kept] + lines[len(bits):])

    return pd.Series([apply(*x) for x in zip(text, keep)], dtype=object)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, for every document."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
