"""A profile of every column of a table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Each sketch has 2 ** this many registers: a standard error of about 1.2 %.
SKETCH_BITS = 13
#: Sketches are merged in so many groups before they meet in one task.
GROUPS = 64


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: column_name, position from 1, filled values, estimated number of
    distinct values, smallest and largest value as text and, for text, the greatest length.

    Text is compared by code points, numbers by value. A column without values has NULL in
    the last three.
    """
    first, second = [F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("_group")], []
    entries = []
    for i, field in enumerate(table.schema):
        c, text = F.col(field.name), isinstance(field.dataType, T.StringType)
        first += [F.count(c).alias(f"filled{i}"), F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
                  F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), SKETCH_BITS).alias(f"sketch{i}"),
                  F.max(F.char_length(c) if text else F.lit(None).cast("int")).alias(f"length{i}")]
        second += [F.sum(f"filled{i}").alias(f"filled{i}"), F.min(f"min{i}").alias(f"min{i}"), F.max(f"max{i}").alias(f"max{i}"),
                   F.hll_union_agg(f"sketch{i}").alias(f"sketch{i}"), F.max(f"length{i}").alias(f"length{i}")]
        entries.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.coalesce(f"filled{i}", F.lit(0)).cast("long").alias("filled"),
            F.coalesce(F.hll_sketch_estimate(f"sketch{i}"), F.lit(0)).cast("long").alias("distinct_values"),
            F.col(f"min{i}").cast("string").alias("min_value"), F.col(f"max{i}").cast("string").alias("max_value"),
            F.col(f"length{i}").alias("max_length")))
    partial = table.groupBy(first[0]).agg(*first[1:])
    return partial.agg(*second).select(F.inline(F.array(*entries)))
