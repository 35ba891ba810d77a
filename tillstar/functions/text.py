"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MISSING_VALUE_TOKENS


def null_if_missing(c: Column) -> Column:
    """NULL when the text is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def person_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped, '' if both are."""
    return F.concat_ws(" ", first, last)


def key_text(*cols: Column) -> Column:
    """Key values as text joined by '|', NULL written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("NULL")) for c in cols])
