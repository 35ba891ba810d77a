"""Token counts of every prefix of a text, from one encoding.

The count up to a word is the count up to the word before plus the word's own tokens.
With these running counts at hand, questions such as "how many tokens", "what fits
in a budget" and "how many tokens does a cut text have" need no tokenizer any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.texts import bound_batches, slices
from tillstar.llm.tokens import shared_encoder, tokenizer_json
from tillstar.sources.tables import read_table

PREFIXES = "doc_id long, n_bytes long, ends array<int>, tokens array<int>"


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, ends, tokens) of every row of ``docs``.

    ``ends`` are the positions, in characters, at which the prefixes end: before each
    white space that a word follows, and at the end of the text. ``tokens`` are the
    exact token counts of those prefixes. ``tokenizer`` is the content of a
    ``tokenizers`` file. NULL and empty texts have no bytes and no prefixes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                piece, ends, rows, data = encoder.pieces(part.column("text"))
                total = np.concatenate([[0], np.cumsum(encoder.size[piece])])
                chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[np.concatenate([[0], ends])]
                per_row = np.diff(rows)
                size = np.diff(np.concatenate([[0], ends])[rows])
                offsets = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(size, pa.int64()),
                    *(pa.ListArray.from_arrays(offsets, pa.array(x[1:] - np.repeat(x[rows[:-1]], per_row), pa.int32()))
                      for x in (chars, total))], ["doc_id", "n_bytes", "ends", "tokens"])

    return bound_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, PREFIXES)


def n_tokens(tokens: str | Column = "tokens") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(tokens, F.lit(-1)), F.lit(0)).cast("long")


def chars_within(budget: int, ends: str = "ends", tokens: str = "tokens") -> Column:
    """Length of the longest stored prefix of at most ``budget`` tokens."""
    fits = F.size(F.filter(tokens, lambda n: n <= budget))
    return F.when(fits == 0, 0).otherwise(F.try_element_at(ends, fits))


def tokens_within(chars: int, ends: str = "ends", tokens: str = "tokens") -> Column:
    """Tokens of the longest stored prefix of at most ``chars`` characters."""
    return chars_within(chars, ends=tokens, tokens=ends)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2,048."""
    counts = prefix_counts(read_table(spark, data_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", n_tokens().alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > 2048)
