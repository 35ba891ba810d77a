"""The full refresh: staging, warehouse, integrity checks, marts, publication.

Every step writes into a new run; only a run whose steps all succeeded is committed
and becomes visible. Later steps read what earlier steps wrote, so the fact points
at the dimension rows actually written and each mart is computed from the written
star, never from a recomputation that could differ.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import checks
from tillstar.operators import star as star_ops
from tillstar.operators.marts import MARTS, SECTIONS
from tillstar.operators.marts import customer, product, quality, store, supplier, time
from tillstar.plans import publish
from tillstar.plans.build import DIMENSIONS, StarBuild
from tillstar.sources.csv_text import read_csv_folder
from tillstar.sources.landing import collect_source_files
from tillstar.sources.staging import clashing_ids, staged_lines, with_own_ids

WAREHOUSE_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier",
                    "dim_date", "fact_sales"]

MART_SECTIONS = {
    "mart_product_sales": list(product.PRODUCT_SECTIONS),
    "mart_customer_sales": list(customer.CUSTOMER_SECTIONS),
    "mart_time_sales": list(time.TIME_SECTIONS),
    "mart_store_sales": list(store.STORE_SECTIONS),
    "mart_supplier_sales": list(supplier.SUPPLIER_SECTIONS),
    "mart_product_quality": list(quality.QUALITY_SECTIONS),
}
assert set(SECTIONS) == {s for v in MART_SECTIONS.values() for s in v}


class EmptyStagingError(RuntimeError):
    """No staging row remains after ingestion."""


class IntegrityError(RuntimeError):
    """A key or constraint check found violations; the run is not published."""


class EmptyStarError(RuntimeError):
    """No sale joins all of its dimensions, so there is nothing to report."""


def _read(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    return publish.read_table(spark, publish.table_path(root, run_id, name), name)


def load_staging(spark: SparkSession, records: DataFrame, landing: DataFrame, root: str,
                 run_id: str, by_value: bool = False,
                 renumbered: DataFrame | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Write staging as a full reload into the run; report rows read and written.

    Fails when no sales file exists (before any work) or no staging row remains
    (the count is observed during the write, not by a second pass). The stored table also
    tells the file and line of each row, for jobs that follow or withdraw files. Sales listed
    in ``renumbered`` get their new ids.
    """
    files = collect_source_files(landing)  # raises when there is no sales file
    read_metric = Observation(f"lines-read-{run_id}")
    lines = staged_lines(records, files, by_value=by_value, rows_read=read_metric)
    if renumbered is not None:
        lines = with_own_ids(lines, renumbered)
    written = publish.write_table(lines, root, run_id, "staging")
    if written["rows"] == 0:
        raise EmptyStagingError("no staging row remains after ingestion")
    report = {"rows_read": int(read_metric.get.get("rows_read", 0)), "rows_written": written["rows"]}
    return _read(spark, root, run_id, "staging"), report


def publish_staging(spark: SparkSession, records: DataFrame, landing: DataFrame, root: str,
                    by_value: bool = False) -> DataFrame:
    """Replace the published staging table by the delivered lines, and return it."""
    with publish.new_run(spark, root) as run_id:
        staging, report = load_staging(spark, records, landing, root, run_id, by_value)
        publish.commit_run(spark, root, run_id, {"staging": report["rows_written"]}, {"staging": report["rows_read"]})
    return staging


def load_csv_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Replace the published staging table by the sales files of a landing folder."""
    return publish_staging(spark, *read_csv_folder(spark, folder), root, by_value=True)


class StoredBuild(StarBuild):
    """A build from delivered lines whose staging table, fact and star are published under ``root``
    when first needed, so that every later step scans stored columns and no work is repeated."""

    def __init__(self, records: DataFrame, landing: DataFrame, root: str):
        super().__init__()
        self._records, self._landing, self._root = records, landing, root

    @cached_property
    def files(self) -> DataFrame:
        return collect_source_files(self._landing)

    @cached_property
    def staging(self) -> DataFrame:
        return publish_staging(self._records.sparkSession, self._records, self._landing, self._root)

    @property
    def lines(self) -> DataFrame:
        """The staging rows with the file and line that each came from."""
        spark = self._records.sparkSession
        self.staging  # written by now
        stored = publish.published_tables(spark, self._root)["staging"]["stored_in"]
        return spark.read.parquet(publish.table_path(self._root, stored, "staging"))

    @cached_property
    def fact(self) -> DataFrame:
        return publish_table(self._records.sparkSession, super().fact, self._root, "fact_sales")

    @cached_property
    def star(self) -> DataFrame:
        return publish_table(self._records.sparkSession, super().star, self._root, "star_sales")


def build_warehouse(spark: SparkSession, staging: DataFrame, root: str,
                    run_id: str) -> dict[str, int]:
    """Write the six dimensions, then the fact built from the written dimensions."""
    build = StarBuild(staging=staging)

    def write(entity: str) -> dict[str, int]:
        return publish.write_table(build.dim(entity), root, run_id, "dim_" + entity)

    jobs = {"dim_" + entity: partial(write, entity) for entity in (*DIMENSIONS, "date")}
    counts = {name: written["rows"] for name, written in publish.side_by_side(spark, jobs).items()}
    build.release()
    written = {e: _read(spark, root, run_id, "dim_" + e) for e in DIMENSIONS}
    keyed = star_ops.keyed_sales(staging, written)
    counts["fact_sales"] = publish.write_table(star_ops.fact_from_keyed(keyed), root, run_id,
                                               "fact_sales")["rows"]
    return counts


def read_warehouse(spark: SparkSession, root: str, run_id: str) -> dict[str, DataFrame]:
    return {n: _read(spark, root, run_id, n) for n in ["staging", *WAREHOUSE_TABLES]}


def star_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The denormalised sales relation from written fact and dimension tables."""
    joined = star_ops.join_dimensions(tables["fact_sales"], [
        (tables["dim_customer"], ["customer_key"]),
        (tables["dim_product"].drop("product_price"), ["product_key"]),
        (tables["dim_store"], ["store_key"]),
        (tables["dim_supplier"], ["supplier_key"]),
        (tables["dim_date"].select("date_key", "sale_date", "year", "month", "quarter"), ["date_key"]),
    ])
    return star_ops._layout(joined, star_ops.STAR_SALES_COLUMNS)


def check_integrity(tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` naming the first check that finds a violation."""
    if not checks.unique_violations(tables).isEmpty():
        raise IntegrityError("integrity_unique: repeated primary or unique key values")
    orphans = checks.orphan_counts(tables["fact_sales"], tables).agg(F.sum("orphans")).first()[0]
    if orphans:
        raise IntegrityError(f"integrity_fk: {orphans} fact rows point at no dimension row")
    nulls = checks.null_counts(tables).agg(F.sum("null_count")).first()[0]
    if nulls:
        raise IntegrityError(f"integrity_not_null: {nulls} NULLs in NOT NULL columns")


def build_marts(spark: SparkSession, warehouse: dict[str, DataFrame], root: str,
                run_id: str) -> tuple[dict[str, int], int]:
    """Write the six marts of a warehouse into the run; rows of each mart, and sales read.

    The star feeds 20 report sections: it is written once, then each section scans only
    the columns it needs instead of repeating the five joins. Fails when the star is empty.
    """
    sales = publish.write_table(star_from_tables(warehouse), root, run_id, "star_sales")["rows"]
    if sales == 0:
        raise EmptyStarError("the star holds no sale; the marts stay as they are")
    star = _read(spark, root, run_id, "star_sales")
    marts = {name: build(star) for name, build in MARTS.items()}
    _, _, rows = publish.publish_marts(spark, marts, root, MART_SECTIONS, run_id=run_id, commit=False)
    return rows, sales


STEPS = ("staging", "warehouse", "integrity", "marts")


def refresh(spark: SparkSession, records: DataFrame, landing: DataFrame, root: str,
            until: str | None = None, checked: bool = True, own_ids: bool = False) -> DataFrame:
    """Run the whole refresh into a new run and publish it.

    Returns one row per published table (staging, the warehouse tables and the six
    marts) with its row count. ``until`` stops after the named step without
    publishing (a partial run, which later readers and runs ignore). Unless ``checked``, ids
    that meet or other violations don't stop the run. With ``own_ids``, sales whose ids meet
    between files get new ones first, listed in the published table ``renumbered_sales``.
    """
    with publish.new_run(spark, root) as run_id:
        counts: dict[str, int] = {}
        renumbered = None
        if own_ids:
            counts["renumbered_sales"] = publish.write_table(
                clashing_ids(records, collect_source_files(landing)), root, run_id, "renumbered_sales")["rows"]
            renumbered = _read(spark, root, run_id, "renumbered_sales")
        staging, report = load_staging(spark, records, landing, root, run_id, renumbered=renumbered)
        counts["staging"] = report["rows_written"]
        if until == "staging":
            return _counts_frame(spark, counts)
        counts.update(build_warehouse(spark, staging, root, run_id))
        if until == "warehouse":
            return _counts_frame(spark, counts)
        tables = read_warehouse(spark, root, run_id)
        if checked:
            check_integrity(tables)
        if until == "integrity":
            return _counts_frame(spark, counts)
        mart_rows, sales = build_marts(spark, tables, root, run_id)
        counts.update(mart_rows)
        if until == "marts":
            return _counts_frame(spark, counts)
        publish.commit_run(spark, root, run_id, counts, {"staging": report["rows_read"], **dict.fromkeys(mart_rows, sales)})
    return _counts_frame(spark, counts)


def rebuild_marts(spark: SparkSession, warehouse_root: str, root: str) -> DataFrame:
    """Publish the six marts anew from the warehouse published under ``warehouse_root``,
    without staging or sales files: (mart, sales_read, rows_loaded)."""
    warehouse = dict(zip(WAREHOUSE_TABLES, publish.read_published(spark, warehouse_root, *WAREHOUSE_TABLES)))
    with publish.new_run(spark, root) as run_id:
        rows, sales = build_marts(spark, warehouse, root, run_id)
        publish.commit_run(spark, root, run_id, rows, dict.fromkeys(rows, sales))
    return spark.createDataFrame([(mart, sales, n) for mart, n in rows.items()],
                                 "mart string, sales_read long, rows_loaded long")


def build_star_schema(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Warehouse job: write the six dimensions and the fact from ``staging`` as one
    new run, committed only when all seven tables are complete."""
    if staging.isEmpty():
        raise EmptyStagingError("staging is empty")
    with publish.new_run(spark, root) as run_id:
        counts = build_warehouse(spark, staging, root, run_id)
        publish.commit_run(spark, root, run_id, counts)
    return _counts_frame(spark, counts)


def publish_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace one published table by ``df``, and return it as stored."""
    with publish.new_run(spark, root) as run_id:
        written = publish.write_table(df, root, run_id, name)
        publish.commit_run(spark, root, run_id, {name: written["rows"]})
    return _read(spark, root, run_id, name)


def resume(spark: SparkSession, records: DataFrame, landing: DataFrame, root: str) -> DataFrame:
    """Restart after a stopped refresh: unfinished runs have no commit record, so
    they are ignored; a fresh complete run is written and published."""
    return refresh(spark, records, landing, root)


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count long")
