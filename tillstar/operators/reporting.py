"""Report-shaping operators: top-k with ranks, period-over-period growth and
conforming report sections to a mart layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank_col`` = 1..k.

    ``order`` must end with the full grain so ties resolve the same way on every
    run. ``orderBy().limit()`` plans as a take-ordered step (each task keeps its own
    top k, then k rows per task are merged), so only k rows per task ever move; the
    rank window then runs over those k rows alone.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_growth(df: DataFrame, order_cols: list[str], value_col: str,
                prev_col: str, pct_col: str) -> DataFrame:
    """Add the value of the previous row in ``order_cols`` order and the change in percent.

    Meant for already aggregated periods (one row per month or year), so the
    single ordered window is small. pct = (value - prev) / prev * 100, NULL when
    prev is NULL or 0.
    """
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    prev = F.col(prev_col)
    value = F.col(value_col)
    return (
        df.withColumn(prev_col, F.lag(value_col, 1).over(w))
        .withColumn(pct_col, F.when(prev.isNotNull() & (prev != 0), (value - prev) / prev * 100))
    )


def conform(df: DataFrame, layout: list[tuple[str, T.DataType]], **constants) -> DataFrame:
    """Columns of ``layout`` in order and type; missing ones are typed NULLs and
    ``constants`` (such as ``section='top10_products'``) become literal columns.
    Columns of ``df`` outside the layout are an error."""
    names = {n for n, _ in layout}
    extra = [c for c in df.columns if c not in names]
    if extra:
        raise ValueError(f"columns outside the layout: {extra}")
    cols = []
    for name, dtype in layout:
        if name in constants:
            cols.append(F.lit(constants[name]).cast(dtype).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def union_sections(sections: dict[str, DataFrame], layout) -> DataFrame:
    """One mart table: every section conformed to ``layout`` and tagged by name."""
    parts = [conform(df, layout, section=name) for name, df in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_count(sales: DataFrame, having: str | None = None) -> Column:
    """Number of sales, or of those with a value in ``having``, as an aggregate.

    A row stands for one sale or, if there is a column ``sale_rows``, for so many, with the
    sums of their measures in the measures' columns.
    """
    rows = F.col("sale_rows") if "sale_rows" in sales.columns else F.lit(1)
    return F.coalesce(F.sum(F.when(F.col(having).isNotNull(), rows) if having else rows), F.lit(0)).cast("long")


def double_sum(c: str) -> Column:
    """Exact decimal sum converted to double."""
    return F.sum(F.col(c)).cast("double")


def double_mean(c: str, sales: DataFrame) -> Column:
    """Mean of a measure over the sales that have it: exact decimal sum / count, in double; NULL if none."""
    return F.try_divide(F.sum(F.col(c)).cast("double"), sales_count(sales, c))
