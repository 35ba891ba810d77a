"""Dense surrogate keys and deterministic survivor rows, without a single-partition step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir

#: Tables of at most so many rows are sent to every task of a join.
MOST_SENT_ROWS = 500_000


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to every task of a join if its rows, counted now, are few enough.

    Spark's own estimate of a derived table is often that of the large one it came from, and
    then both sides of the join would be shuffled.
    """
    return F.broadcast(df) if df.count() <= MOST_SENT_ROWS else df


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_key(df: DataFrame, order: list[str | Column], key_col: str,
              num_partitions: int | None = None,
              running_sums: dict[str, str] | None = None,
              cached: list[DataFrame] | None = None) -> DataFrame:
    """Add ``key_col`` = 1-based position of each row in ``order`` (plain column names
    sort ascending, NULLs first); ``order`` must make rows unique.

    Equivalent to ``row_number() OVER (ORDER BY order)`` but spread over range
    partitions instead of one task: rows are range-partitioned and sorted, each row
    gets its index inside its partition, and the frame is checkpointed, so that the
    sampled range bounds stay fixed for every later pass and lost executors. The per-partition row
    counts (one number per partition, a table bounded by the partition count) give
    each partition its offset.

    ``running_sums`` maps output columns to value columns: the cumulative sum of the
    value over all rows up to and including this one in ``order``, computed the same
    way (partition totals, then a running sum inside the partition).

    The checkpointed frame is appended to ``cached`` when given, so the caller can
    release it once the result is no longer needed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    running_sums = running_sums or {}
    ranged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    if cached is not None:
        cached.append(ranged)
    totals = {
        r["_part"]: r for r in ranged.groupBy("_part").agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.sum(v).alias("_sum_" + out) for out, v in running_sums.items()],
        ).collect()
    }
    parts = range(max(totals) + 1) if totals else range(0)
    offset_rows, offset_sums = [], {out: [] for out in running_sums}
    acc_rows, acc_sums = 0, {out: 0 for out in running_sums}
    for p in parts:
        offset_rows.append(acc_rows)
        for out in running_sums:
            offset_sums[out].append(acc_sums[out])
        if p in totals:
            acc_rows += totals[p]["_rows"]
            for out in running_sums:
                acc_sums[out] += totals[p]["_sum_" + out] or 0
    idx = F.col("_part") + 1
    out_df = ranged.withColumn(
        key_col,
        (F.element_at(F.array(*[F.lit(v) for v in offset_rows] or [F.lit(0)]), idx)
         + F.col("_local") + 1).cast("int"),
    )
    if running_sums:
        inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        for out, v in running_sums.items():
            dtype = df.schema[v].dataType
            base = F.element_at(
                F.array(*[F.lit(x).cast(dtype) for x in offset_sums[out]] or [F.lit(0)]), idx)
            out_df = out_df.withColumn(out, base + F.sum(v).over(inside))
    return out_df.drop("_part", "_local")


def survivor(df: DataFrame, key_cols: list[str], attr_cols: list[str],
             order_col: str = "id") -> DataFrame:
    """One row per key: the attributes of the row with the lowest ``order_col``;
    rows sharing that value are ordered by their attribute values in column order,
    NULLs first, and the first wins.

    ``min`` over a struct compares field by field with NULLs first, so this is a
    plain aggregate with map-side partial aggregation: a hot key is reduced to one
    candidate per task before the shuffle instead of being sorted in one task.
    """
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in attr_cols])).alias("_best")
    return df.groupBy(*key_cols).agg(best).select(
        *key_cols, *[F.col("_best." + c).alias(c) for c in attr_cols]
    )
