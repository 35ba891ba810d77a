"""Published marts that follow the files: new deliveries are added without reading old ones."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators import totals as ops
from tillstar.plans import publish
from tillstar.plans.refresh import MART_SECTIONS, EmptyStarError
from tillstar.schemas import MART_LAYOUTS
from tillstar.sources.landing import collect_source_files, sales_files
from tillstar.sources.staging import staged_lines

LINES = {entity: f"{entity}_lines" for entity in ops.NAMED}


def update_marts(spark: SparkSession, records: DataFrame, landing: DataFrame, root: str) -> DataFrame:
    """Bring the marts published under ``root`` up to date with the files in ``landing``.

    Only lines of files that no earlier call has taken are read; what the marts need of the
    others was stored by that call. ``records`` may thus hold the new deliveries alone, while
    ``landing`` lists every delivered file, since its order decides which line names a
    customer or product. The first call publishes the marts. All tables change with one commit.
    Returns ``mart_changes`` from the marts before to those after.
    """
    before = publish.published_tables(spark, root)
    known = {n: publish.read_table(spark, publish.table_path(root, t["stored_in"], n), n) for n, t in before.items()}
    files = collect_source_files(landing)
    listed = sales_files(landing).select("file_name")
    if known:
        listed = listed.join(known["loaded_files"], "file_name", "left_anti")
    with publish.new_run(spark, root) as run_id:
        def stored(name: str) -> DataFrame:
            return publish.read_table(spark, publish.table_path(root, run_id, name), name)

        def write(**tables: DataFrame) -> dict[str, int]:
            jobs = {n: partial(publish.write_table, df, root, run_id, n) for n, df in tables.items()}
            return {n: counts["rows"] for n, counts in publish.side_by_side(spark, jobs).items()}

        write(new_files=listed)
        new_files = stored("new_files")
        read = write(new_lines=staged_lines(records, files.join(new_files, "file_name", "left_semi")))["new_lines"]
        fresh = stored("new_lines")
        state = {"loaded_files": new_files, "sales_totals": ops.sales_totals(fresh),
                 **{LINES[e]: ops.naming_lines(fresh, e) for e in LINES}}
        if known:
            state = {"loaded_files": known["loaded_files"].union(new_files),
                     "sales_totals": ops.add_totals(known["sales_totals"], state["sales_totals"]),
                     **{n: ops.first_lines(known[n].unionByName(state[n]), e) for e, n in LINES.items()}}
        counts = write(**state)
        if counts["sales_totals"] == 0:
            raise EmptyStarError("no sale to report; the marts stay as they are")
        names = {e: ops.named(stored(n), files, e) for e, n in LINES.items()}
        marts = ops.marts_from_totals(stored("sales_totals"), names)
        _, _, rows = publish.publish_marts(spark, marts, root, MART_SECTIONS, run_id, commit=False)
        publish.commit_run(spark, root, run_id, counts | rows, dict.fromkeys(rows, read))
    return mart_changes({m: known[m] for m in rows if m in known}, {m: stored(m) for m in rows})


def mart_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(mart, section, rows_before, rows_after, rows_changed) of every section in either state.

    rows_changed counts the rows after that have no equal row before.
    """
    parts = []
    for mart, new in after.items():
        old = before.get(mart, new.limit(0))
        counts = [old.select("section", F.lit(1).alias("before")), new.select("section", F.lit(1).alias("after")),
                  rows_without_equal(new, old).select("section", F.lit(1).alias("changed"))]
        sections = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("section").agg(
            *(F.count(c).alias(f"rows_{c}") for c in ("before", "after", "changed")))
        parts.append(sections.select(F.lit(mart).alias("mart"), "*"))
    return reduce(DataFrame.unionByName, parts)


def rows_without_equal(rows: DataFrame, others: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows that ``others`` has no equal of. NULLs are equal, and doubles that differ by no
    more than the tolerance, relative to the larger."""
    a, b = rows.alias("a"), others.alias("b")
    equal = F.lit(True)
    for field in rows.schema:
        x, y = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
        same = x.eqNullSafe(y)
        if isinstance(field.dataType, T.DoubleType):
            same |= F.coalesce(F.abs(x - y) <= tolerance * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
        equal &= same
    return a.join(b, equal, "left_anti")
