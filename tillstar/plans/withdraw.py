"""Taking delivered files back out of staging, warehouse and marts.

The files' own rows tell which customers, products and so on they touch. Only these are built
anew from the rows that stay; the other dimension rows and facts are kept as they are, and a
table without any change isn't written again. Readers switch to all new tables at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.keys import dense_key, survivor
from tillstar.operators.star import (
    ENTITIES, LAYOUTS, _layout, build_dim_date, entity_rows, fact_from_keyed, keyed_sales,
)
from tillstar.plans import publish
from tillstar.plans.incremental import rows_without_equal
from tillstar.plans.refresh import MART_SECTIONS, WAREHOUSE_TABLES, EmptyStagingError, build_marts
from tillstar.schemas import FACT_SALES_COLUMNS, STAGING_NAMES

TABLES = ["staging", *WAREHOUSE_TABLES, *MART_SECTIONS]


def _matched(a: DataFrame, b: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows of ``a`` with (left_semi) or without (left_anti) their keys in ``b``; NULLs match."""
    equal: list[Column] = [a[k].eqNullSafe(b[k]) for k in keys]
    return a.join(b, equal, how)


def changed_entities(dim: DataFrame, gone: DataFrame, left: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """(rows as they are, rows as they will be) of the dimension rows that ``gone`` touches.

    A row that no line of ``left`` has any more is missing from the second.
    """
    keys, _, attributes, key = ENTITIES[entity]
    touched = entity_rows(gone, entity).select(*keys).distinct()
    rows = _matched(dim, touched, keys, "left_semi")
    names = survivor(_matched(entity_rows(left, entity), touched, keys, "left_semi"), keys, attributes)
    old = rows.select(key, *(F.col(k).alias("old_" + k) for k in keys))
    now = old.join(names, [old["old_" + k].eqNullSafe(names[k]) for k in keys])
    return rows, _layout(now, LAYOUTS[entity])


def withdraw_files(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Take the files named in ``files`` (file_name) out of everything published under ``root``.

    Afterwards all tables are as if built from the other files, with staging ids unchanged.
    Returns for each table its rows before and after, and how many rows were removed and added,
    a changed row counting as both. Files without staging rows change nothing. Fails, and leaves
    all tables as they are, if no row or no valid sale would stay.
    """
    before = publish.published_tables(spark, root)

    def old(name: str) -> DataFrame:
        return publish.read_table(spark, publish.table_path(root, before[name]["stored_in"], name), name)

    lines = spark.read.parquet(publish.table_path(root, before["staging"]["stored_in"], "staging"))
    changes = {name: (before[name]["row_count"], before[name]["row_count"], 0, 0) for name in TABLES}
    with publish.new_run(spark, root) as run_id:
        counts: dict[str, int] = {}

        def write(name: str, df: DataFrame) -> DataFrame:
            counts[name] = publish.write_table(df, root, run_id, name)["rows"]
            return spark.read.parquet(publish.table_path(root, run_id, name))

        # found once, and known to be small: else all lines would be shuffled to meet a few names
        named = write("withdrawn_files", files.select(F.col("file_name").alias("source_file")).distinct())
        counts.pop("withdrawn_files")
        gone = write("withdrawn_lines", lines.join(named, "source_file", "left_semi"))
        if counts.pop("withdrawn_lines") == 0:
            return _report(spark, changes)
        left = write("staging", lines.join(named, "source_file", "left_anti"))
        if counts["staging"] == 0:
            raise EmptyStagingError("no staging row would stay")
        ids = gone.select("id").distinct()
        same_ids = left.join(ids, "id", "left_semi").select(*STAGING_NAMES)
        changes["staging"] = (before["staging"]["row_count"], counts["staging"],
                              rows_without_equal(gone.select(*STAGING_NAMES), same_ids).count(), 0)

        # sales whose id no withdrawn line has stay; of the others the withdrawn ones are taken off
        fact, sale_ids = old("fact_sales"), ids.withColumnRenamed("id", "sale_id")
        at_stake = fact.join(sale_ids, "sale_id", "left_semi")
        taken = fact_from_keyed(keyed_sales(gone, {e: old("dim_" + e) for e in ENTITIES}))
        new_fact = fact.join(sale_ids, "sale_id", "left_anti").unionByName(at_stake.exceptAll(taken))
        renumbered = False
        for entity, (keys, _, _, key) in ENTITIES.items():
            name = "dim_" + entity
            dim = old(name)
            rows, now = changed_entities(dim, gone, left, entity)
            removed = rows_without_equal(rows, now)
            if removed.isEmpty():
                continue
            new = _matched(dim, rows, keys, "left_anti").unionByName(now)
            if _matched(rows, now, keys, "left_anti").isEmpty():
                new = write(name, new)
            else:  # keys stay dense, so the later ones move up
                moved = dense_key(new.withColumnRenamed(key, "old_key"), keys, key)
                places = write(name + "_keys", moved.select("old_key", F.col(key).alias("new_key"), *new.drop(key).columns))
                counts.pop(name + "_keys")
                new = write(name, _layout(places.withColumnRenamed("new_key", key), LAYOUTS[entity]))
                new_fact = new_fact.join(places.select(F.col("old_key").alias(key), "new_key"), key).drop(key).withColumnRenamed("new_key", key)
                renumbered = True
            changes[name] = _compared(dim, new, before[name]["row_count"], counts[name])
        dates = old("dim_date")
        idle = build_dim_date(gone).join(build_dim_date(left), "date_key", "left_anti").select("date_key")
        if not idle.isEmpty():
            new = write("dim_date", dates.join(idle, "date_key", "left_anti"))
            changes["dim_date"] = _compared(dates, new, before["dim_date"]["row_count"], counts["dim_date"])
        new_fact = write("fact_sales", _layout(new_fact, FACT_SALES_COLUMNS))
        pair = (fact, new_fact) if renumbered else (at_stake, new_fact.join(sale_ids, "sale_id", "left_semi"))
        changes["fact_sales"] = _compared(*pair, before["fact_sales"]["row_count"], counts["fact_sales"])

        warehouse = {n: spark.read.parquet(publish.table_path(root, run_id, n)) if n in counts else old(n) for n in WAREHOUSE_TABLES}
        rows, sales = build_marts(spark, warehouse, root, run_id)
        for mart, n in rows.items():
            new = publish.read_table(spark, publish.table_path(root, run_id, mart), mart)
            changes[mart] = _compared(old(mart), new, before[mart]["row_count"], n)
        publish.commit_run(spark, root, run_id, counts | rows, dict.fromkeys(rows, sales))
    return _report(spark, changes)


def _compared(old: DataFrame, new: DataFrame, rows_before: int, rows_after: int) -> tuple[int, int, int, int]:
    return rows_before, rows_after, rows_without_equal(old, new).count(), rows_without_equal(new, old).count()


def _report(spark: SparkSession, changes: dict[str, tuple[int, int, int, int]]) -> DataFrame:
    return spark.createDataFrame([(name, *c) for name, c in changes.items()],
                                 "table_name string, rows_before long, rows_after long, rows_removed long, rows_added long")
