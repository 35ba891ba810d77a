"""Statistics that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def corr_of_groups(x: Column, rows: Column, y_sum: Column, y_squares: Column) -> Column:
    """Pearson correlation of x and y over all rows of groups, as an aggregate.

    In each group x is constant, and y is given by the number of rows and the sums of its
    values and squares; single rows are groups of one. Groups with a NULL don't count. Sums are exact
    decimals, so nothing is lost by taking one product from another. NULL (never a
    divide-by-zero error under ANSI mode) with fewer than two rows or a constant side.
    """
    both = x.isNotNull() & y_sum.isNotNull()

    def total(value: Column) -> Column:
        return F.sum(F.when(both, value).cast("decimal(38,4)"))

    n, sx, sy = total(rows), total(x * rows), total(y_sum)

    def spread(ab: Column, a: Column, b: Column) -> Column:  # n squared times a covariance
        return (n * ab - a * b).cast("double")

    across = F.sqrt(spread(total(x * x * rows), sx, sx)) * F.sqrt(spread(total(y_squares), sy, sy))
    return F.when((n >= 2) & (across > 0), spread(total(x * y_sum), sx, sy) / across)
