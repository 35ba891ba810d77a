"""Bringing back sales that the fact rejected for a key that other sales tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import star as star_ops
from tillstar.operators.recovery import RECOVERED_COLUMNS, rejected_sales
from tillstar.plans import publish
from tillstar.plans.build import DIMENSIONS


def recover_sales(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Add recoverable sales of ``staging`` to the fact published under ``root``, and return them.

    The sales that stay out are published as ``quarantine``, one row per failed rule. The fact and
    the recovered sales come from one run, which tells a later call that the fact has them already.
    """
    tables = publish.published_tables(spark, root)
    if "recovered_sales" in tables and tables["recovered_sales"]["stored_in"] == tables["fact_sales"]["stored_in"]:
        return publish.read_published(spark, root, "recovered_sales")
    fact, *dims = publish.read_published(spark, root, "fact_sales", *("dim_" + e for e in DIMENSIONS))
    with publish.new_run(spark, root) as run_id:
        publish.write_table(rejected_sales(staging), root, run_id, "rejected_sales")
        rejected = spark.read.parquet(publish.table_path(root, run_id, "rejected_sales"))
        recovered = rejected.where("recovered")
        added = star_ops.fact_from_keyed(star_ops.keyed_sales(recovered, dict(zip(DIMENSIONS, dims))))
        written = {
            "recovered_sales": recovered.select(*RECOVERED_COLUMNS),
            "quarantine": rejected.where("NOT recovered").select("id", F.explode("reasons").alias("reason")),
            "fact_sales": fact.unionByName(added),
        }
        publish.commit_run(spark, root, run_id, {
            name: publish.write_table(df, root, run_id, name)["rows"] for name, df in written.items()})
    return publish.read_published(spark, root, "recovered_sales")
