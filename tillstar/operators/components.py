"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id that is not itself the smallest of its component.

    ``links`` has two columns of one orderable type, in any order and direction;
    NULLs and links of an id to itself join nothing. ``component`` is the smallest
    id reachable. Ids missing from the result are their own component.

    Each round links every neighbour of an id to the smallest one, first among the
    larger neighbours, then among the smaller ones. The length of a chain about
    halves each round, so the number of rounds grows with its logarithm and needs
    no limit. Minima are aggregated before the shuffle and the joins have one side
    with unique keys, so an id with very many links can be split.
    """
    ensure_checkpoint_dir(links.sparkSession)
    x, y = (F.col(f"`{c}`") for c in links.columns)
    star = links.select(F.greatest(x, y).alias("id"), F.least(x, y).alias("to")).where(
        x.isNotNull() & y.isNotNull() & (x != y)).distinct().checkpoint()
    before = None
    while (now := _state(star)) != before:
        before = now
        both = star.unionByName(star.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.min("to").alias("low")).select(
            "id", F.least("id", "low").alias("low"))
        larger = both.join(lowest, "id").where("to > id").select(
            F.col("to").alias("id"), F.col("low").alias("to")).where("id != to").distinct()
        lowest = larger.groupBy("id").agg(F.min("to").alias("low"))
        star = larger.join(lowest, "id").where("to != low").select(
            F.col("to").alias("id"), F.col("low").alias("to")).unionByName(
            lowest.select("id", F.col("low").alias("to"))).distinct().checkpoint()
    return star.select("id", F.col("to").alias("component"))


def _state(star: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, equal only when nothing changed."""
    return tuple(star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
