"""Incremental warehouse loads: merge newly arrived staging rows into existing
dimensions and fact without rebuilding, keeping every surrogate key stable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import dense_key, survivor
from tillstar.operators.star import (
    ENTITIES, LAYOUTS, _layout, build_dim_date, entity_rows, fact_from_keyed, keyed_sales,
)


def upsert_dimension(existing: DataFrame, new_staging: DataFrame, entity: str) -> DataFrame:
    """Existing rows unchanged; natural keys seen for the first time are appended
    with keys after the current maximum, in natural-key order."""
    keys, _, attrs, key_col = ENTITIES[entity]
    candidates = survivor(entity_rows(new_staging, entity), keys, attrs)
    # null-safe anti-join: a store's NULL city or country is a value of its own
    cond = [candidates[k].eqNullSafe(existing[k]) for k in keys]
    fresh = candidates.join(existing.select(*keys), cond, "left_anti")
    top = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_top"))
    numbered = dense_key(fresh, keys, "_pos")
    added = (numbered.withColumn("_one", F.lit(1))
             .join(F.broadcast(top.withColumn("_one", F.lit(1))), "_one")
             .withColumn(key_col, (F.col("_top") + F.col("_pos")).cast("int")))
    return existing.unionByName(_layout(added, LAYOUTS[entity]))


def upsert_warehouse(existing: dict[str, DataFrame], new_staging: DataFrame) -> dict[str, DataFrame]:
    """Merged dimensions and fact: old fact rows kept, new sales keyed against the
    merged dimensions (``existing`` maps customer ... supplier, date, fact)."""
    dims = {e: upsert_dimension(existing[e], new_staging, e) for e in ENTITIES}
    new_dates = build_dim_date(new_staging)
    dims["date"] = existing["date"].unionByName(
        new_dates.join(existing["date"].select("date_key"), "date_key", "left_anti"))
    fact = existing["fact"].unionByName(fact_from_keyed(keyed_sales(new_staging, dims)))
    return {**dims, "fact": fact}
