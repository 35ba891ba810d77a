"""Words and word shingles of texts as column expressions, without Python in the tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Tables of up to so many rows of a few numbers (some tens of MB) are sent to all tasks.
SMALL_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where lambdas of it repeat."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words, in order."""
    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) >= size, F.sequence(F.lit(0), F.size(w) - size)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def broadcast_if_small(table: DataFrame, array: str | None = None) -> DataFrame:
    """``table`` with a broadcast hint if counting shows that it is small; the planner
    picks a shuffle join for a larger one. The entries of an ``array`` column count as rows."""
    if array:
        entries = table.agg(F.sum(F.size(array) + 1)).first()[0] or 0
    else:
        entries = table.limit(SMALL_ROWS + 1).count()
    return F.broadcast(table) if entries <= SMALL_ROWS else table
