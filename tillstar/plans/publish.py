"""Publishing tables as complete runs.

Every run writes its tables under ``<root>/runs/<run_id>/<table>``. A run becomes
visible only when its commit record is written to ``<root>/_commits/`` after all
of its tables are complete, so readers see either the previous run or the new one,
never a mix, and output of a run that stopped midway is never read or counted.
Run ids sort by start time, so the current run is the newest committed one. Its record
names every table readers may see, with the run that wrote it: a job that replaces some
tables leaves the others where they are.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import MART_LAYOUTS, MART_SORT_KEYS, STAGING_NAMES, struct_of

log = logging.getLogger(__name__)

COMMIT = "run_id string, table_name string, row_count long, rows_read long, stored_in string"


def new_run_id() -> str:
    """Sortable id: UTC start time plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


@contextmanager
def new_run(spark: SparkSession, root: str) -> Iterator[str]:
    """The id of a run whose output is removed again if the job fails before its commit."""
    run_id = new_run_id()
    try:
        yield run_id
    except BaseException:
        store, path = _in_store(spark, f"{root.rstrip('/')}/runs/{run_id}")
        store.delete(path, True)
        raise


def _in_store(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], dict[str, int]]]) -> dict[str, dict[str, int]]:
    """Run independent writes at the same time, so that small ones leave no executor idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def table_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{name}"


def write_table(df: DataFrame, root: str, run_id: str, name: str,
                partition_by: str | None = None, group_counts: list[str] | None = None
                ) -> dict[str, int]:
    """Write ``df`` as parquet and return its row count, observed during the write.

    ``group_counts`` lists values of ``partition_by`` whose rows are counted too
    (also during the write, so nothing is computed twice).
    """
    metrics = [F.count(F.lit(1)).alias("rows")]
    for g in group_counts or []:
        metrics.append(F.count_if(F.col(partition_by) == F.lit(g)).alias("rows:" + g))
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, *metrics).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table_path(root, run_id, name))
    return {k: int(v) for k, v in obs.get.items()}


def commit_run(spark: SparkSession, root: str, run_id: str, row_counts: dict[str, int],
               rows_read: dict[str, int] | None = None) -> None:
    """Make the run visible: one commit record per run, written after all its tables.

    Tables published earlier and not in ``row_counts`` stay published. ``rows_read`` are the
    input rows of each table, kept as the job's report beside the rows written.
    """
    rows = [(run_id, name, int(n), (rows_read or {}).get(name), run_id) for name, n in row_counts.items()]
    rows += [(run_id, *r[1:]) for name, r in published_tables(spark, root).items() if name not in row_counts]
    (spark.createDataFrame(rows, COMMIT)
     .coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_commits/{run_id}"))
    for _, name, written, read, stored_in in rows:
        if stored_in == run_id:
            log.info("%s: %s rows read, %s written", name, "-" if read is None else read, written)


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The commit records of all runs (empty when none)."""
    commits = f"{root.rstrip('/')}/_commits"
    store, path = _in_store(spark, commits)
    return spark.read.schema(COMMIT).json(commits + "/*") if store.exists(path) else spark.createDataFrame([], COMMIT)


def current_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed run, or None."""
    row = committed_runs(spark, root).agg(F.max("run_id").alias("r")).first()
    return row["r"] if row else None


def published_tables(spark: SparkSession, root: str) -> dict[str, Row]:
    """The record of every table that readers see now: rows written and read, and its run."""
    runs = committed_runs(spark, root)
    newest = runs.agg(F.max("run_id").alias("run_id"))
    return {r["table_name"]: r for r in runs.join(newest, "run_id").select(*runs.columns).collect()}


def read_published(spark: SparkSession, root: str, *names: str) -> DataFrame | list[DataFrame]:
    """A published table, or a list for several names, all of one run.

    Marts get their declared column order back (partitioning by section moves that column
    last in the files), and staging comes without the columns that tell its files.
    """
    tables = published_tables(spark, root)
    missing = [n for n in names if n not in tables]
    if missing:
        raise FileNotFoundError(f"not published under {root}: {', '.join(missing)}")
    found = [read_table(spark, table_path(root, tables[n]["stored_in"], n), n) for n in names]
    return found[0] if len(names) == 1 else found


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name not in MART_LAYOUTS:
        df = spark.read.parquet(path)
        return df.select(*STAGING_NAMES) if name == "staging" else df
    df = spark.read.schema(struct_of(MART_LAYOUTS[name])).parquet(path)  # may have no file
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in MART_LAYOUTS[name]])


def in_key_order(mart: DataFrame, name: str) -> DataFrame:
    """Rows in range partitions sorted by section and the mart's keys, a missing text before
    all others and a missing number as 0, so that lookups by key skip most of a stored file."""
    def sort_key(field: T.StructField) -> Column:
        return F.coalesce(F.col(field.name), F.lit("" if isinstance(field.dataType, T.StringType) else 0))

    keys = [F.col("section"), *(sort_key(mart.schema[k]) for k in MART_SORT_KEYS[name])]
    return mart.repartitionByRange(*keys).sortWithinPartitions(*keys)


def publish_marts(spark: SparkSession, marts: dict[str, DataFrame], root: str,
                  sections: dict[str, list[str]], run_id: str | None = None,
                  commit: bool = True) -> tuple[str, DataFrame, dict[str, int]]:
    """Write each mart partitioned by section, in key order, in a new run and commit it.

    Returns the run id, one row per (mart, section) with rows written (sections
    with no rows are not listed) and the rows per mart. Counts come from
    observations of the writes, not from reading the marts again.
    """
    run_id = run_id or new_run_id()
    out, totals = [], {}
    jobs = {name: partial(write_table, in_key_order(df, name), root, run_id, name, "section", sections[name])
            for name, df in marts.items()}
    for name, m in side_by_side(spark, jobs).items():
        totals[name] = m["rows"]
        out += [(name, s, m["rows:" + s]) for s in sections[name] if m["rows:" + s] > 0]
    if commit:
        commit_run(spark, root, run_id, totals)
    return run_id, spark.createDataFrame(out, "mart string, section string, rows long"), totals


def export_json_lines(marts: dict[str, DataFrame]) -> DataFrame:
    """One JSON object per mart row, NULL fields left out: (mart, json)."""
    parts = [df.select(F.lit(name).alias("mart"),
                       F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("json"))
             for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
